"""Exact deduplication of documents against immutable snapshots.

Texts are equal when they are identical after lower-casing A to Z. Each is
known by the SHA-256 of its bytes. A corpus grows by batches: what is already
there is an immutable snapshot, a table of its distinct digests in buckets,
with a binary fuse filter for each bucket. A new batch is handled in two steps:

1. its own duplicates are grouped by digest;
2. each distinct digest is screened by the filter of its bucket. Only the
   positives are joined with the snapshot's exact digests, which compares all
   32 bytes and so removes the filter's false positives.

Grouping comes before every step that works by bucket, so a text that a third
of the documents share is one row there. Documents never move, only digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import fuse
from tillroll.llm.staging import Stage

#: Distinct digests of one bucket, about; its filter takes 9 bits for each.
BUCKET_KEYS = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Snapshot:
    """``digests``: one row for each distinct text, ``(bucket, digest, top, size)``;
    ``filters``: ``(bucket, filter)``."""

    digests: DataFrame
    filters: DataFrame
    buckets: int


def text_digest(text: Column | str) -> Column:
    """Hex SHA-256 of the text after lower-casing A to Z; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), 256)


def grouped(rows: DataFrame) -> DataFrame:
    """One row for each digest of ``rows (doc_id, row, digest)``: ``top``, the
    largest ``(doc_id, row)``, and the number of rows."""
    return rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("top"),
                                      F.count("*").alias("size"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket")


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests), np.uint64)


def take_snapshot(stage: Stage, groups: DataFrame, name: str) -> Snapshot:
    """Store ``groups`` as a snapshot: digests by bucket and a filter for each."""
    stored = stage.write(groups, f"{name}-groups")
    buckets = stored.count() // BUCKET_KEYS + 1
    digests = stored.select(_bucket(buckets), "*")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": rows["bucket"][:1], "filter": [fuse.build(_keys(rows["digest"]))]})

    filters = digests.select("bucket", "digest").groupBy("bucket").applyInPandas(build, "bucket int, filter binary")
    return Snapshot(digests, stage.write(filters, f"{name}-filters"), buckets)


def add_batch(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Groups of the snapshot and a new batch together, ``(digest, top, size)``."""
    def screen(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        seen = fuse.contains(filters["filter"][0], _keys(rows["digest"])) if len(filters) else False
        return pd.DataFrame({"digest": rows["digest"], "positive": seen})

    batch = groups.select(_bucket(snapshot.buckets), "digest")
    screened = (batch.groupBy("bucket").cogroup(snapshot.filters.groupBy("bucket"))
                .applyInPandas(screen, "digest binary, positive boolean"))
    positives = groups.join(screened.where("positive").select("digest"), "digest")
    new = groups.join(screened.where("not positive").select("digest"), "digest")
    old = snapshot.digests.select("digest", F.col("top").alias("old_top"), F.col("size").alias("old_size"))
    merged = old.join(positives, "digest", "full").select(
        "digest", F.greatest("top", "old_top").alias("top"),
        (F.coalesce("size", F.lit(0)) + F.coalesce("old_size", F.lit(0))).alias("size"))
    return merged.unionByName(new)


def exact_duplicates(docs: DataFrame, is_new: Column | None = None) -> DataFrame:
    """For every row of ``docs``, the row that stays of its group of equal texts.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, dropped rows
    included. The largest ``doc_id`` stays; of repeated rows with that id, one.
    Null texts count as empty, null ids as smaller than any other, and columns
    besides ``doc_id`` and ``text`` are not read. ``is_new`` tells the incoming
    batch from the snapshot; by default half of the ids, by hash, are incoming.
    """
    stage = Stage(docs.sparkSession, "exact")
    is_new = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1 if is_new is None else is_new
    rows = stage.write(docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                                   F.unhex(text_digest("text")).alias("digest"),
                                   F.coalesce(is_new, F.lit(False)).alias("is_new")), "rows")
    snapshot = take_snapshot(stage, grouped(rows.where("not is_new")), "old")
    batch = stage.write(grouped(rows.where("is_new")), "batch")
    groups = add_batch(batch, snapshot)
    return (rows.join(groups, "digest")
            .select("doc_id", F.col("top.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
                    (F.col("row") == F.col("top.row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Rows that repeat both id and text are one document and leave one row.
    """
    key = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.lit(":"))
    kept = (exact_duplicates(docs).where("kept")
            .select(F.concat(key, F.col("text_sha256")).alias("__key")))
    return (docs.withColumn("__key", F.concat(key, text_digest("text")))
            .join(kept, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key"))
