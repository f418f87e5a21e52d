import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.llm import mixing

SCHEMA = "doc_id long, text string, source string, rate int"


def poisson(mean, u):
    """Smallest count whose distribution function exceeds ``u``."""
    n, p = 0, math.exp(-mean)
    total = p
    while total <= u and n < 60:
        n += 1
        p *= mean / n
        total += p
    return n


def test_inversion_matches_a_loop(spark):
    rows = [(m, u / 97) for m in (0.0, 0.01, 0.5, 1.0, 3.7, 8.0) for u in range(97)]
    df = spark.createDataFrame(rows, "mean double, u double").select(
        "mean", "u", F.size(F.filter(mixing.poisson_steps(F.col("mean")), lambda s: s <= F.col("u"))).alias("n"))
    for r in df.collect():
        assert r["n"] == poisson(r["mean"], r["u"])


@pytest.mark.parametrize("limit", [100_000, 0])
def test_shares_follow_the_weights(spark, monkeypatch, limit):
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", limit)
    sources = ["hot"] * 6_000 + ["mid"] * 2_500 + ["rare"] * 100 + [None] * 1_000 + ["unlisted"] * 400
    docs = spark.createDataFrame([(i, f"t{i}", s, 0) for i, s in enumerate(sources)], SCHEMA)
    weights = spark.createDataFrame([("hot", 1.0), ("mid", 1.0), ("rare", 1.0), (None, 0.5), (None, 0.5), ("none", 9.0)],
                                    "source string, weight double")
    got = mixing.mix_sources(docs, weights).collect()
    counts = Counter(r["source"] for r in got)
    assert set(counts) == {"hot", "mid", "rare", None}
    for n in counts.values():
        assert abs(n - 2_500) < 300  # the rare source's standard deviation is 50 copies of rate 25
    assert len({(r["doc_id"], r["copy_no"]) for r in got}) == len(got)
    per = Counter(r["doc_id"] for r in got if r["source"] == "hot")
    drawn = Counter(per.get(i, 0) for i in range(6_000))
    for k in range(4):
        assert abs(drawn[k] / 6_000 - math.exp(-2500 / 6000 * 1.0) * (2500 / 6000) ** k / math.factorial(k)) < 0.03
    ids = [r["doc_id"] for r in got]
    assert sum(a < b for a, b in zip(ids, ids[1:])) / len(ids) == pytest.approx(0.5, abs=0.05)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None, 1), (None, "a", None, None), (1, "", "s", 2), (1, "", "s", 2)], SCHEMA)
    once = mixing.mix_sources(docs, mixing.smoothed_weights(docs), epochs=5.0).collect()
    assert once == mixing.mix_sources(docs, mixing.smoothed_weights(docs), epochs=5.0).collect()
    assert docs.columns + ["copy_no"] == once[0].__fields__
    empty = docs.limit(0)
    assert mixing.mix_sources(empty, mixing.smoothed_weights(empty)).count() == 0
