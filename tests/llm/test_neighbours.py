import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, rank int"


def test_recall_scores_and_order(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 500)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    vectors = (centres[rng.integers(0, 12, 1_800)] + rng.normal(size=(1_800, 24)) * 0.7).astype(np.float32)
    vectors[300:700] = vectors[300]  # many copies of one vector
    bad = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] * 24]
    rows = [(i, v.tolist(), "clash", 1) for i, v in enumerate(vectors)] + [(20 * (100 + i), b, None, 0) for i, b in enumerate(bad)]
    df = spark.createDataFrame([*rows, (None, [1.0] * 24, None, 0)], SCHEMA)
    got = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 1_800, 20))
    exact, hits = vectors.astype(np.float64), 0
    for q, found in got.items():
        scores = exact @ exact[q]
        true = [i for i in np.lexsort([np.arange(len(scores)), -scores.round(9)]) if i != q][:20]
        assert len(found) == 20 and q not in dict(found)
        assert all(abs(s - scores[i]) < 1e-9 for i, s in found)
        hits += len(set(true) & set(dict(found)))
    assert hits / (20 * len(got)) > 0.95


def test_few_and_no_candidates(spark):
    few = spark.createDataFrame([(i, [1.0, float(i)], "", 0) for i in range(5)], SCHEMA)
    got = neighbours.nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [1, 2, 3, 4]
    assert neighbours.nearest(few.limit(0), F.lit(True)).count() == 0


def test_far_longer_vectors_hide_no_others(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(2_000, 16))
    vectors[[7, 8]] *= [[1e5], [1e-6]]
    vectors = vectors.astype(np.float32).astype(np.float64)
    df = spark.createDataFrame([(i, v.tolist(), "", 0) for i, v in enumerate(vectors)], SCHEMA)
    got = neighbours.nearest(df, F.col("vec_id") % 20 == 0).toPandas().groupby("query_id")["vec_id"].agg(set)
    hits = 0
    for q, found in got.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(found & set(np.argsort(-scores)[:20]))
    assert len(got) == 100 and hits / 2_000 > 0.95


def test_huge_components_are_compared(spark):
    df = spark.createDataFrame([(i, [1e20, i * 1e20], "", 0) for i in range(3)], SCHEMA)
    got = neighbours.nearest(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [1, 2]
