"""Approximate nearest neighbours over small-world graphs, one for each shard.

Vectors of similar length are dealt to shards of a fixed size by hash. (Beside one
that is far longer, all others would look alike.) Each shard's graph is built in one task and stored as flat neighbour arrays. Every block of queries visits
every shard, and the shards' results are merged. Equal vectors are one entry of a
graph with its smallest ids, so a vector that occurs a million times costs as
much as any other and its copies are found in order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import hnsw
from tillroll.llm.staging import Stage

#: Distinct vectors of a shard, about, and queries that search it together.
SHARD_VECTORS = 8_192
BLOCK_QUERIES = 2_048
#: Lengths in one shard differ by at most this factor.
LENGTHS = 100
#: Vectors that a search keeps in view; more find more and take longer.
WIDTH = 96


def usable(vector: Column) -> Column:
    """Whether a vector is neither null, empty, zero nor holds a null or non-finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def length_band(vector: Column) -> Column:
    """Number of the band of lengths, each :data:`LENGTHS` times the one before, that a vector is in.

    Band 0 has length 1 in its middle. Vectors are scaled first, so no square overflows.
    """
    most = F.array_max(F.transform(vector, F.abs))
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.pow(x / most, F.lit(2)))
    return F.round((F.log(most) + F.log(squares) / 2) / F.log(F.lit(float(LENGTHS)))).cast("int")


def _pack(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in vectors])


def build_index(vectors: DataFrame, k: int, stage: Stage) -> tuple[DataFrame, int]:
    """Store one row for each shard of ``vectors (vec_id, vector)`` and return the
    table and the number of shards. Each entry keeps its ``k + 1`` smallest ids."""
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    entries = stage.write(vectors.withColumn("n", first).where(F.col("n") <= k + 1).groupBy("vector")
                          .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("band", length_band(F.col("vector"))), "entries")
    shards, shard = 0, F.lit(0)
    for band, count in entries.groupBy("band").count().collect():  # doubles have fewer than 400 bands
        of_band = count // SHARD_VECTORS + 1
        shard = F.when(F.col("band") == band, shards + F.pmod(F.xxhash64("vector"), F.lit(of_band))).otherwise(shard)
        shards += of_band

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.argsort([i[0] for i in rows["ids"]])]
        packed = _pack(rows["vector"])
        layers = hnsw.build(packed)
        return pd.DataFrame({
            "size": rows["size"][:1].to_numpy(), "shard": rows["shard"][:1].to_numpy(), "vectors": [packed.tobytes()],
            "ids": [np.concatenate(rows["ids"].to_list()).astype(np.int64).tobytes()],
            "copies": [np.array([len(i) for i in rows["ids"]], np.int64).tobytes()],
            "members": [[x.members.tobytes() for x in layers]], "links": [[x.links.tobytes() for x in layers]]})

    dealt = entries.select(F.size("vector").alias("size"), shard.cast("int").alias("shard"), "vector", "ids")
    return stage.write(dealt.groupBy("size", "shard").applyInPandas(
        build, "size int, shard int, vectors binary, ids binary, copies binary, members array<binary>, links array<binary>"),
        "index"), max(shards, 1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` nearest others found.

    ``vectors`` has ``vec_id`` and ``embedding``. Nearness is the inner product in
    double precision; ties go to the smaller id. Rows without an id and vectors
    that are not :func:`usable` take no part, and vectors of different lengths
    don't meet. Rows that repeat an id count as one candidate each.
    """
    stage = Stage(vectors.sparkSession, "neighbours")
    rows = stage.write(vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                       .select(F.col("vec_id").cast("long").alias("vec_id"),
                               F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query")), "vectors")
    index, shards = build_index(rows.select("vec_id", "vector"), k, stage)
    queries = rows.where("is_query").select(F.size("vector").alias("size"), F.col("vec_id").alias("query_id"), "vector")
    blocks = queries.count() // BLOCK_QUERIES + 1
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    asked = queries.select("*", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"), every(shards, "shard"))

    def search(keys: tuple, asked: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(graph):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        g, wanted = graph.iloc[0], _pack(asked["vector"])
        stored = np.frombuffer(g["vectors"]).reshape(-1, wanted.shape[1])
        ids, copies = np.frombuffer(g["ids"], np.int64), np.frombuffer(g["copies"], np.int64)
        layers = [hnsw.Layer(m := np.frombuffer(a, np.int32), np.frombuffer(b, np.int32).reshape(len(m), -1))
                  for a, b in zip(g["members"], g["links"], strict=True)]
        starts, results = np.cumsum(copies) - copies, []
        for query_id, vector, found in zip(asked["query_id"], wanted, hnsw.search(stored, layers, wanted, WIDTH), strict=True):
            found = found[found >= 0]
            scores = stored[found] @ vector
            own = np.concatenate([ids[starts[i]:starts[i] + copies[i]] for i in found])
            scores = np.repeat(scores, copies[found])
            others = own != query_id
            own, scores = own[others], scores[others]
            best = np.lexsort([own, -scores])[:k]
            results.append(pd.DataFrame({"query_id": query_id, "vec_id": own[best], "score": scores[best]}))
        return pd.concat(results)

    found = (asked.groupBy("size", "shard", "block")
             .cogroup(index.select("*", every(blocks, "block")).groupBy("size", "shard", "block"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
