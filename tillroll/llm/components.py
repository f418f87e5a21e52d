"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import Stage


def components(stage: Stage, edges: DataFrame, name: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``.

    ``component`` is one of the component's nodes. In each round every node moves
    to the neighbour, or itself, that comes first in an order, and the edges are
    redrawn between the places reached. Two rounds of three order the nodes by
    number, which folds a star around its smallest node at once. The third round
    takes a random order: that shrinks a connected part by a constant factor on
    average, also a long chain, so the rounds grow with the logarithm of the
    largest part. Each round is written to shared storage. Hubs
    are harmless: minima are taken before the shuffle, and the joins split large
    keys.
    """
    edges = stage.write(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .distinct(), f"{name}-edges-0")
    moves = []
    while not edges.isEmpty():
        k = len(moves)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        turn = lambda c: F.xxhash64(c, F.lit(k)) if k % 3 == 2 else F.col(c)
        place = lambda c: F.struct(turn(c).alias("turn"), F.col(c).alias("to"))
        moved = stage.write(both.groupBy("a").agg(F.min(place("b")).alias("next"))
                            .select(F.col("a").alias("node"), F.least("next", place("a"))["to"].alias("to")),
                            f"{name}-moves-{k}")
        moves.append(moved)
        edges = (edges.join(moved.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
                 .join(moved.select(F.col("node").alias("b"), F.col("to").alias("y")), "b").where("x <> y")
                 .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        edges = stage.write(edges, f"{name}-edges-{k + 1}")
        stage.drop(f"{name}-edges-{k}")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves.pop().withColumnRenamed("to", "component")
    while moves:
        later = found.select(F.col("node").alias("to"), "component")
        found = (moves.pop().join(later, "to", "left")
                 .select("node", F.coalesce("component", "to").alias("component")))
    return stage.write(found, f"{name}-components")
