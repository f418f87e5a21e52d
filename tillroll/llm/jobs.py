"""One entry point for each corpus job, taking ``(spark, folder)``.

``folder`` holds the tables as ``<name>.parquet``. The functions read the
whole tables and return one row for each document, query or conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, exact, language, merkle, mixing, near, neighbours, quality, simhash, toxicity, vector_codes
from tillroll.llm.labelled import fold


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two of three folds of the labels.

    ``held_out`` marks the documents of the third fold, whose labels the model
    has not seen.
    """
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality.fit_quality(docs, labels.where(fold("doc_id", 3) != 1))
    return (docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"),
                        quality.quality_score(spark, model, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and the document that stays."""
    return exact.exact_duplicates(table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents repeated and shuffled so that small sources weigh more."""
    docs = table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.smoothed_weights(docs))


def bpe_round_trip(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = bpe.encode(table(spark, folder, "documents"), bpe.read_vocabulary(vocabulary_path), decoded=True)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: 3-word n-grams, 90 percent in common."""
    return near.near_duplicates(table(spark, folder, "documents"), words=3, percent=90)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity and toxic spans of every document, learned from four of five folds of the labels.

    ``held_out`` marks the documents of the fifth fold, whose labels the model
    has not seen.
    """
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    return (docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                        toxicity.toxicity(spark, model, "text").alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                    "found.spans"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document reads like those labelled as good."""
    good = table(spark, folder, "labels").where("quality = 1")
    return language.cross_entropy_difference(table(spark, folder, "documents"), good)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A code of four bytes for every vector, and how far the codes are from the vectors."""
    return vector_codes.compress(table(spark, folder, "embeddings"))


def fingerprint_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and the group of documents with similar ones."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def document_manifest(docs: DataFrame, found_n_chars: str) -> DataFrame:
    """Check documents against their manifest, which has a tree for each language.

    ``found_n_chars`` names the column with the lengths that are on record today; the
    manifest vouches for ``n_chars``. Proofs are returned as digests.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    checked = merkle.audit(docs, published=fields, found=[found_n_chars if f == "n_chars" else f for f in fields],
                           group="lang", order="doc_id")
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings("proof"), 256).alias("proof_sha256"),
                          "folded_root", "verified")
