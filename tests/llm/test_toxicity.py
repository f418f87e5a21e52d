import itertools
import random

import numpy as np

from tillroll.llm import quality, toxicity


def test_marginals_match_all_taggings():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(3, 6)), np.exp(rng.normal(size=(2, 2)))
    got, pairs = toxicity.marginals(scores, moves)
    want, want_pairs = np.zeros((3, 6)), np.zeros((2, 2))
    for row in range(3):
        tags = np.array(list(itertools.product([0, 1], repeat=6)))
        weight = np.exp(tags @ scores[row]) * moves[tags[:, :-1], tags[:, 1:]].prod(axis=1)
        weight /= weight.sum()
        want[row] = weight @ tags
        for a, b in itertools.product([0, 1], repeat=2):
            want_pairs[a, b] += weight @ ((tags[:, :-1] == a) & (tags[:, 1:] == b)).sum(axis=1)
    assert np.allclose(got, want) and np.allclose(pairs, want_pairs)


def made_up(spark):
    """Made-up labelled documents: "grobble..." is the insult, "$$" marks low quality."""
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(700):
        words = [rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice(["é", "o", "İ"]) for _ in range(rng.randint(3, 90))]
        toxic, good = rng.random() < 0.3, rng.random() < 0.7
        if toxic:
            words.insert(rng.randrange(len(words)), "Grobble" + rng.choice("xyz"))
        if not good:
            words = [w + "$$" for w in words]
        docs.append((i, " ".join(words), "clash"))
        labels.append((i, int(good), int(toxic)))
    docs += [(700, None, None), (701, "", None), (None, "x " * 20_000, None)]
    labels += [(700, None, None), (None, 1, 1), (9_999, 1, 1)]
    return (spark.createDataFrame(docs, "doc_id long, text string, score string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_held_out_documents_and_spans(spark):
    docs, labels = made_up(spark)
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 3 <> 0"))
    rows = docs.select("doc_id", "text", toxicity.toxicity(spark, model, "text").alias("t")).join(labels, "doc_id", "left").collect()
    assert len(rows) == 703
    assert sum((r["t"]["score"] >= 0.5) == bool(r["toxic"]) for r in rows) > 690
    spans = [r["text"][s["start"]:s["start"] + s["length"]] for r in rows for s in r["t"]["spans"]]
    assert sum(s.startswith("Grobble") for s in spans) > 0.95 * len(spans) > 150
    nothing = toxicity.fit_toxicity(docs, labels.limit(0))
    assert docs.select(toxicity.toxicity(spark, nothing, "text")["score"].alias("s")).where("s >= 0.5").count() == 0


def test_quality_of_held_out_documents(spark):
    docs, labels = made_up(spark)
    model = quality.fit_quality(docs, labels.where("doc_id % 3 <> 0"), bits=14)
    rows = docs.select("doc_id", quality.quality_score(spark, model, "text").alias("s")).join(labels, "doc_id", "left").collect()
    assert all(0 <= r["s"] <= 1 for r in rows) and len(rows) == 703
    assert sum((r["s"] >= 0.5) == bool(r["quality"]) for r in rows if r["quality"] is not None) > 690
    empty = quality.fit_quality(docs.limit(0), labels)
    assert docs.select(quality.quality_score(spark, empty, "text").alias("s")).where("s = 0.5").count() == 703
