"""Labelled documents for fitting a text classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """Stable fold number of a document: crc32 of its id's digits, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_docs: int) -> DataFrame:
    """``(rank, label, text)`` of at most ``max_docs`` labelled documents.

    ``labels`` holds ``doc_id`` and a 0/1 column ``label``; rows with a null in
    either are left out. The sample takes the labels whose ids have the
    smallest hashes (``rank``), so it is the same in every run. Its size is
    bounded, which is what allows the broadcast: only the sampled texts leave
    the scan of the documents.
    """
    chosen = (labels.select(F.col("doc_id").alias("__id"), F.col(label).cast("int").alias("label"))
              .where("__id is not null and label in (0, 1)")
              .withColumn("rank", F.xxhash64("__id", F.lit(17)))
              .orderBy("rank", "__id", "label").limit(max_docs))
    return (docs.select(F.col("doc_id").alias("__doc"), F.col("text"))
            .join(F.broadcast(chosen), F.col("__doc") == F.col("__id"))
            .select("rank", "label", F.coalesce("text", F.lit("")).alias("text")))
