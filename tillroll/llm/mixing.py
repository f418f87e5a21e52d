"""Mixing sources to target weights by Poisson replication.

A source that should make up a larger share of the training data than it does
now is repeated, one that should make up less is thinned. The mean repetition
rate of a source is its target share over its present share. Each document
draws its number of copies from a Poisson distribution with that mean, by
inverting the distribution at a number hashed from the document's id, so the
draw is the same in every run and needs no coordination. Then the copies are
shuffled globally, in the order of a second hash.

Everything is built-in expressions. One pass counts documents by source; the
other joins the rates, repeats and shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import Stage

#: More sources than this are joined by a shuffle instead of a broadcast.
BROADCAST_SOURCES = 100_000
#: Documents of one source are spread over so many join keys in that case.
SALTS = 64
#: A mean above this is drawn as a sum of draws with smaller means.
MEAN_OF_DRAW = 8.0


def smoothed_weights(docs: DataFrame, power: float = 0.7) -> DataFrame:
    """``(source, weight)`` in proportion to each source's documents to ``power``.

    A power of 1 keeps the present shares and 0 makes all sources equal.
    """
    return docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """``(source, rate)``: the mean copies of each document of a source.

    The expected output has ``epochs`` times the documents of ``docs``. Repeated
    sources in ``weights`` add up; null and negative weights count as 0.
    """
    sizes = docs.groupBy(F.col("source").alias("__source")).agg(F.count("*").alias("rows"))
    wanted = weights.groupBy("source").agg(
        F.sum(F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("weight"))
    present = Stage(docs.sparkSession, "mixing").write(
        sizes.join(wanted, F.col("__source").eqNullSafe(F.col("source")), "left")
        .select(F.col("__source").alias("source"), "rows", F.coalesce("weight", F.lit(0.0)).alias("weight")), "sources")
    total = present.agg(F.sum("rows").alias("rows"), F.sum("weight").alias("weight")).first()
    scale = epochs * total["rows"] / total["weight"] if total["weight"] else 0.0
    return present.select("source", (F.col("weight") * scale / F.col("rows")).alias("rate"))


def poisson_steps(mean: Column) -> Column:
    """Values of the Poisson distribution function at 0, 1, 2, ... until it is 1."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), F.array(first).alias("steps"))

    def grow(a: Column, k: Column) -> Column:
        p = a["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(a["steps"], F.array(F.element_at(a["steps"], -1) + p)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(60)), start, grow, lambda a: a["steps"])


def uniform(*keys: Column) -> Column:
    """A number from 0 up to but not including 1, hashed from ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: DataFrame, *, epochs: float = 1.0, seed: int = 1,
                copy_column: str = "copy_no") -> DataFrame:
    """Repeat and shuffle ``docs`` so that its sources follow ``weights``.

    ``weights`` has columns ``source`` and ``weight``; null is a source of its
    own, and sources without a weight are left out. Each row is returned as
    often as it was drawn, numbered from 1 in ``copy_column`` (which replaces a
    column of that name), with all its columns. Rows that share an id share
    their draw; rows without an id draw by their text. An empty table stays empty.
    """
    rates = repetition_rates(docs, weights, epochs)
    draws = F.greatest(F.ceil(F.col("rate") / MEAN_OF_DRAW), F.lit(1)).cast("int")
    rates = rates.where("rate > 0").select(F.col("source").alias("__source"), draws.alias("__draws"),
                         poisson_steps(F.col("rate") / draws).alias("__steps"))
    identity = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    rows = docs.withColumn("__identity", identity)
    same = F.col("source").eqNullSafe(F.col("__source"))
    if rates.count() <= BROADCAST_SOURCES:
        joined = rows.join(F.broadcast(rates), same)
    else:
        rates = rates.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        salted = rows.withColumn("__salt", F.pmod(F.xxhash64("__identity", F.lit(seed)), F.lit(SALTS)).cast("int"))
        joined = salted.join(rates, same & (F.col("__salt") == F.col("__part"))).drop("__salt", "__part")
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("__draws")), F.lit(0),
        lambda n, k: n + F.size(F.filter(F.col("__steps"), lambda s: s <= uniform(F.col("__identity"), k, F.lit(seed)))))
    return (joined.withColumn("__copies", copies).where("__copies > 0")
            .withColumn(copy_column, F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .withColumn("__order", F.xxhash64("__identity", copy_column, F.lit(seed + 1)))
            .repartition("__order").sortWithinPartitions("__order")
            .select(*[c for c in docs.columns if c != copy_column], copy_column))
