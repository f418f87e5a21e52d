"""The corpus stages and jobs on a small corpus whose right results are known.

All texts are made up for the test: readable sentences, and rows of symbols as bad ones.
"""

import os
import random
from zlib import crc32

import pytest

import corpus_pipeline
from tillroll.llm import jobs

WORDS = "the a of and river table green market window letter garden music paper winter stone bridge summer".split()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder with ``documents`` and ``labels``; odd ids below 400 are bad and, in the labels, toxic."""
    rng, folder = random.Random(3), str(tmp_path_factory.mktemp("corpus"))
    good = lambda n: " ".join(f"{rng.choice(WORDS)} {rng.randrange(10_000)}" for _ in range(n))
    bad = lambda: " ".join(rng.choice(["$$$", "zzxq", "buy!!", "%%#", "vile"]) for _ in range(60))
    texts = {i: bad() if i % 2 else good(40) for i in range(400)}
    texts |= {400: texts[0].upper(), 401: texts[2] + " end", 402: texts[4].replace(" the ", " a ", 1)}
    rows = [(i, t, "en", "web" if i % 3 else "books", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 2 == 0), i % 2) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_keeps_what_it_should(spark, corpus):
    docs = jobs.table(spark, corpus, "documents")
    stages, columns = dict(corpus_pipeline.STAGES), docs.columns
    ids = lambda df: sorted(r["doc_id"] for r in df.collect())
    docs = stages["quality classifier"](spark, docs, corpus)
    assert docs.columns == columns and ids(docs) == [*range(0, 400, 2), 400, 401, 402]
    docs = stages["exact dedup"](spark, docs, corpus)
    assert docs.columns == columns and ids(docs) == [*range(2, 400, 2), 400, 401, 402]
    docs = stages["n-gram Jaccard join"](spark, docs, corpus)
    assert docs.columns == columns and ids(docs) == [*range(2, 400, 2), 400]
    mixed = stages["source mixing"](spark, docs, corpus)
    assert mixed.columns == columns and set(ids(mixed)) <= set(ids(docs)) and mixed.count() > 100
    if "TOKENIZER_DIR" in os.environ:
        tokens = stages["BPE encoding"](spark, docs, corpus).collect()
        assert len(tokens) == docs.count() and all(len(r["token_ids"]) == 4 * r["n_tokens"] > 0 for r in tokens)


@pytest.mark.parametrize(("job", "folds", "held", "label"), [(jobs.quality_scores, 3, 1, 0), (jobs.toxicity_scores, 5, 0, 1)])
def test_scores_of_held_out_documents(spark, corpus, job, folds, held, label):
    rows = [r for r in job(spark, corpus).collect() if r["doc_id"] < 400]
    assert len(rows) == 400
    for r in rows:
        assert r["held_out"] == (crc32(str(r["doc_id"]).encode()) % folds == held)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5)
        assert r["predicted"] == (label if r["doc_id"] % 2 else 1 - label)
