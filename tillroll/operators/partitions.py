"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over all task slots before CPU-heavy per-row work.

    A scan yields one task per file split, so a few large files (or one file
    with a single row group) leave most cores idle while every row is
    parsed. When ``df`` has fewer than half as many partitions as the
    session's default parallelism, it is repartitioned round-robin to that
    parallelism: the shuffle costs less than the idle cores. An input read in
    more splits is left as it is and gains no shuffle, and so are streaming
    inputs.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > slots:
        return df
    return df.repartition(slots)


#: Rows that one task groups at a time where most keys are distinct.
ROWS_PER_TASK = 1_000_000


def in_parts(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal ``df`` by ``keys`` into parts of about :data:`ROWS_PER_TASK` of its ``rows``.

    Grouping by nearly distinct keys keeps all rows of a task in memory, and one split
    of a well compressed file can hold many millions. Parts of a fixed size keep that
    memory the same, however large the table is. Grouping by ``keys`` then needs no
    further shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(slots, -(-rows // ROWS_PER_TASK)), *keys)
