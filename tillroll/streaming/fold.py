"""Exactly-once state of live reports, kept outside one streaming aggregation.

Reports such as the customer report need exact distinct counts, minimums
and sums over every line ever received. Spark's streaming aggregation does
not allow distinct counts, and its output modes cannot feed a report that
joins a dimension and regroups. The reports therefore keep mergeable
*parts*, and this module holds three ways of keeping them.

Folded parts (:class:`Part`, :class:`IncrementalFold`) are small tables of
partial aggregates, such as sales per month or per product. Each micro-batch,
inside ``foreachBatch``:

1. every part's fragment is computed from the batch's lines;
2. it is merged with the part's current rows by regrouping on the part's
   keys (sums add, minimums and maximums combine, distinct rows union);
3. all parts are published together as version ``epoch-<batch id>``.

Written parts cut the lineage, so a long-running stream never builds a deep
plan. Replaying a batch after a failure finds its epoch already published and
does nothing. A batch that failed half-way is recomputed from the previous
epoch, so the state moves once per batch, whatever fails and restarts.

Batch totals (:class:`BatchTotals`) cover parts with one row per customer, which
grow with the business. Each micro-batch adds the totals of its own lines, and
readers add them up, so no earlier total is looked up or written again until the
totals of many batches are merged.

Keyed totals (:class:`KeyedTotals`, :class:`ChangeLog`) keep the latest total of
each key at hand. Spark's streaming aggregation holds them in its state store,
each batch appends the keys it changed, and periodic snapshots bound what readers scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.published import current_versions, publish, read_current

_MERGES = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Part:
    """One table of mergeable partial aggregates.

    ``fragment`` turns a batch of lines into rows at the grain ``keys``;
    ``merge`` names, for each other column, how two rows of one key combine
    (``sum``, ``min`` or ``max``). A part without other columns is a set of
    distinct key rows.
    """

    fragment: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    merge: dict[str, str] = field(default_factory=dict)

    def combine(self, rows: DataFrame) -> DataFrame:
        """Regroup ``rows`` so each key occurs once."""
        if not self.merge:
            return rows.select(*self.keys).distinct()
        return rows.groupBy(*self.keys).agg(
            *[_MERGES[how](c).alias(c) for c, how in self.merge.items()])


class IncrementalFold:
    """Folds micro-batches of lines into the parts published under ``root``."""

    def __init__(self, root: str, parts: dict[str, Part]):
        self.root = root
        self.parts = parts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = f"epoch-{batch_id:012d}"
        current = current_versions(spark, self.root)
        if all(current.get(n, (None,))[0] == version for n in self.parts):
            return
        merged = {}
        for name, part in self.parts.items():
            rows = part.fragment(batch)
            if name in current:
                rows = read_current(spark, self.root, name, current).unionByName(rows)
            merged[name] = part.combine(rows)
        publish(spark, self.root, merged, version)

    def current_parts(self, spark: SparkSession, empty_lines: DataFrame) -> dict[str, DataFrame]:
        """Current rows of every part; before the first batch, the parts of ``empty_lines``."""
        versions = current_versions(spark, self.root)
        return {name: read_current(spark, self.root, name, versions) if name in versions
                else part.fragment(empty_lines)
                for name, part in self.parts.items()}


class BatchTotals:
    """``foreachBatch`` sink that keeps ``part`` as one table of totals per micro-batch.

    The tables take turns in ``together`` places under ``root``. Before a place is used
    again, all of them are merged into one table, so a reader opens a bounded number. A
    replayed batch finds its totals published and adds nothing.
    """

    def __init__(self, root: str, part: Part, together: int = 50):
        self.root = root
        self.part = part
        self.together = together

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        place, version = f"batch-{batch_id % self.together}", f"epoch-{batch_id:012d}"
        found = current_versions(spark, self.root)
        if found.get(place, ("",))[0] == version:
            return
        unmerged = self._unmerged(found)
        if place in unmerged:
            rows = self.part.combine(self.current(spark, batch.limit(0)))
            publish(spark, self.root, {"merged": rows}, max(found[p][0] for p in unmerged))
        publish(spark, self.root, {place: self.part.fragment(batch)}, version)

    @staticmethod
    def _unmerged(found: dict[str, tuple[str, int, str]]) -> list[str]:
        """Places whose batch came after those in the merged table."""
        merged = found.get("merged", ("",))[0]
        return [place for place, entry in found.items() if place != "merged" and entry[0] > merged]

    def current(self, spark: SparkSession, empty_lines: DataFrame) -> DataFrame:
        """Totals of all batches; a key has a row for each table that holds it."""
        found = current_versions(spark, self.root)
        folders = [found[place][2] for place in [*self._unmerged(found), *(["merged"] if "merged" in found else [])]]
        empty = self.part.fragment(empty_lines)
        return spark.read.schema(empty.schema).parquet(*folders) if folders else empty


@dataclass(frozen=True)
class KeyedTotals:
    """Running aggregates per key, kept by Spark's streaming state.

    ``aggregates`` build the per-key aggregates of ``prepare(lines)``; the
    streaming aggregation runs in update mode, so each micro-batch emits only
    the keys it changed, with their new totals. :class:`ChangeLog` appends
    those rows, and :meth:`current` reads the latest row of every key. Unlike
    a folded part, a micro-batch costs what it touches, not the number of
    keys ever seen.
    """

    key: str
    aggregates: Callable[[], list[F.Column]]
    prepare: Callable[[DataFrame], DataFrame]

    def aggregate(self, lines: DataFrame) -> DataFrame:
        return self.prepare(lines).groupBy(self.key).agg(*self.aggregates())

    def current(self, spark: SparkSession, path: str, empty_lines: DataFrame) -> DataFrame:
        """Latest totals of every key written to ``path`` by a :class:`ChangeLog`."""
        return latest_rows(spark, path, self.key, self.aggregate(empty_lines))


def _snapshots(path: str) -> str:
    return f"{path}-snapshots"


def latest_rows(spark: SparkSession, path: str, key: str, empty: DataFrame) -> DataFrame:
    """The latest row of every ``key`` in the change log at ``path``.

    Starts from the newest snapshot, if any, and reads only the changes of
    later epochs; the ``epoch`` filter prunes older folders unread.
    """
    values = [c for c in empty.columns if c != key]
    snapshot = current_versions(spark, _snapshots(path)).get("rows")
    since = int(snapshot[0].removeprefix("upto-")) if snapshot else -1
    try:
        changes = spark.read.parquet(path).where(F.col("epoch") > since)
        changes = changes.select(key, *values, F.col("epoch").cast("long").alias("epoch"))
    except Exception as err:  # no micro-batch has written yet
        if not ("PATH_NOT_FOUND" in str(err) or "does not exist" in str(err)):
            raise
        changes = empty.withColumn("epoch", F.lit(None).cast("long"))
    if snapshot:
        base = spark.read.parquet(snapshot[2]).select(key, *values,
                                                      F.lit(since).cast("long").alias("epoch"))
        changes = base.unionByName(changes)
    latest = F.max_by(F.struct(*values), F.col("epoch"))
    return changes.groupBy(key).agg(latest.alias("__v")).select(key, "__v.*")


class ChangeLog:
    """``foreachBatch`` sink appending each micro-batch's changed rows.

    Every write goes to a new folder, ``epoch=<batch id>/attempt=<id>``,
    so nothing is overwritten. A replayed batch writes the same rows again
    under the same epoch, which readers taking the latest row per key see as
    one. A write that fails leaves only Spark's temporary files, which
    readers skip. Every ``snapshot_every`` batches the latest row of each key
    is published as a snapshot, so readers never go back further than that.
    """

    def __init__(self, path: str, key: str, snapshot_every: int = 50):
        self.path = path
        self.key = key
        self.snapshot_every = snapshot_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        target = f"{self.path}/epoch={batch_id}/attempt={uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(target)
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            spark = batch.sparkSession
            rows = latest_rows(spark, self.path, self.key, batch.limit(0))
            publish(spark, _snapshots(self.path), {"rows": rows}, f"upto-{batch_id:012d}")
