import random

import numpy as np
import pytest

from tillroll.llm import components, near
from tillroll.llm.staging import Stage

SCHEMA = "doc_id long, text string, digest string, node int"


def shingles(text, n):
    low = (text or "").translate(str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}))
    for c in "\t\n\x0b\x0c\r":
        low = low.replace(c, " ")
    words = [w for w in low.split(" ") if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, n, percent):
    """Smallest id reachable by links, from every pair of rows."""
    sets = [shingles(t, n) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(find(i), []).append(doc_id)
    return {doc_id: (len(s), min(groups[find(i)])) for i, ((doc_id, _), s) in enumerate(zip(rows, sets))}


def made_up_corpus(seed):
    """Made-up texts: copies, chains of small edits, shared passages, short and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 4)))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n\t", "one", "ONE", "one two", "one two three", "a b c d", "a b c d"]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([4, 12, 40, 150, 400]))]
        if rng.random() < 0.5:
            base[len(base) // 2:len(base) // 2] = passage
        for _ in range(rng.randint(1, 9)):
            texts.append(rng.choice([" ", "\n", "  "]).join(base))
            for _ in range(rng.randint(0, 3)):
                base[rng.randrange(len(base))] = word()
            base = list(base)
    rng.shuffle(texts)
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("words, percent, block", [(3, 90, 1_500), (5, 80, 1_500), (3, 90, 3)])
def test_components_match_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(near, "BLOCK_DOCS", block)
    rows = made_up_corpus(words * percent + block)
    df = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in near.near_duplicates(df, words=words, percent=percent).collect()}
    assert got == brute_force(rows, words, percent)


def test_overlaps_count_shared_tokens():
    rng = np.random.default_rng(2)
    sets = [rng.choice(60, rng.integers(1, 50), replace=False) for _ in range(40)]
    got = near._overlaps(np.repeat(np.arange(40), [len(s) for s in sets]), np.concatenate(sets), 40)
    assert all(got[i, j] == len(set(sets[i]) & set(sets[j])) for i in range(40) for j in range(40) if i != j)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(90))
    rows = [(5, text), (3, text + " end"), (3, text + " end"), (8, "alone"), (None, text), (None, None), (9, None)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA)
    got = near.one_of_each_group(docs).collect()
    assert got[0].__fields__ == docs.columns
    assert sorted(str(r["doc_id"]) for r in got) == ["3", "8", "9", "None", "None"]
    assert near.one_of_each_group(docs.limit(0)).count() == 0


def test_a_text_without_an_id_connects_others(spark):
    words = [f"w{i}" for i in range(100)]
    ends, middle = [" ".join(words[:94]), " ".join(words[12:])], " ".join(words[6:97])
    docs = spark.createDataFrame([(4, ends[0], "", 0), (7, ends[1], "", 0), (None, middle, "", 0)], SCHEMA)
    got = {r["doc_id"]: r["component_id"] for r in near.near_duplicates(docs, words=3, percent=85).collect()}
    assert got == {4: 4, 7: 4, None: 4}
    alone = near.near_duplicates(docs.where("doc_id is not null"), words=3, percent=85).collect()
    assert {r["component_id"] for r in alone} == {4, 7}


def test_rows_that_share_an_id_are_dropped_by_text(spark):
    text = " ".join(f"w{i}" for i in range(90))
    docs = spark.createDataFrame([(1, text, "", 0), (2, text + " end", "", 0), (2, "another text", "", 0)], SCHEMA)
    assert sorted((r["doc_id"], r["text"]) for r in near.one_of_each_group(docs).collect()) == [(1, text), (2, "another text")]


def test_only_candidates_of_every_order_are_verified(monkeypatch):
    """Documents that share half of their text and nothing more are hardly ever compared."""
    rng, compared, is_linked = np.random.default_rng(7), [], near.is_linked
    passage = rng.integers(0, 1 << 60, 100, dtype=np.uint64)
    sets = [np.unique(np.r_[passage, rng.integers(0, 1 << 60, 100, dtype=np.uint64)]) for _ in range(60)]
    sets += [np.unique(np.r_[s[1:], rng.integers(0, 1 << 60, 1, dtype=np.uint64)]) for s in sets[:10]]
    monkeypatch.setattr(near, "is_linked", lambda *x: compared.append(x) or is_linked(*x))
    own = [np.setdiff1d(s, passage) for s in sets]  # rare n-grams come first
    roots = near.linked_roots(sets, own, 90)
    assert (roots == np.r_[np.arange(60), np.arange(10)]).all()
    assert len(compared) == 10


def test_components_of_paths_and_hubs(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1_000, i) for i in range(1_001, 1_400)] + [(7_000, 7_000)]
    groups = {}
    for r in components.components(Stage(spark, "test"), spark.createDataFrame(edges, "a long, b long"), "t").collect():
        groups.setdefault(r["component"], set()).add(r["node"])
    assert sorted(groups.values(), key=min) == [set(range(301)), set(range(1_000, 1_400))]


def test_a_common_passage_in_short_texts_makes_no_large_cluster(spark, monkeypatch):
    """Texts that share a third of their words are not sent to many pairs of blocks."""
    monkeypatch.setattr(near, "BLOCK_DOCS", 10)
    sent, units = [], near._work_units
    monkeypatch.setattr(near, "_work_units", lambda *x: sent.append(units(*x).count()) or units(*x))
    passage = " ".join(f"common{i}" for i in range(10))
    rows = [(i, f"{passage} " + " ".join(f"own{i}x{j}" for j in range(20)), "", 0) for i in range(300)]
    got = near.near_duplicates(spark.createDataFrame(rows, SCHEMA), words=3, percent=90).collect()
    assert all(r["component_id"] == r["doc_id"] for r in got)
    assert sent[0] <= 300
