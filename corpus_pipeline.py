"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables, and
returns the documents it keeps with their columns; the last returns token ids.
:func:`run` writes every stage's result as Parquet on shared storage before the
next stage reads it, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import bpe, exact, mixing, near, quality
from tillroll.llm.staging import Stage


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, learned from the table ``labels``, does not reject.

    Null texts are scored as empty ones.
    """
    model = quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.quality_score(spark, model, "text") >= 0.5)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts; null and empty texts are one group."""
    return exact.without_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 percent of its 5-word n-grams.

    Null and empty texts belong to no group and stay.
    """
    return near.one_of_each_group(docs, words=5, percent=80)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated by source so that small sources weigh more, in random order."""
    return mixing.mix_sources(docs, mixing.smoothed_weights(docs), copy_column="__copy").drop("__copy")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, by the vocabulary in ``TOKENIZER_DIR``."""
    return bpe.encode(docs, bpe.read_vocabulary())


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("n-gram Jaccard join", dissimilar_documents),
    ("source mixing", mixed_documents),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    stage, docs = Stage(spark, "corpus"), spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, function) in enumerate(STAGES):
        docs = stage.write(function(spark, docs, folder), f"stage-{i + 1}")
    return docs
