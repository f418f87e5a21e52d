import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import hashing, simhash

SCHEMA = "doc_id long, text string, fp string, key int"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(fingerprints):
    """Smallest id reachable over pairs within four bits, from every pair."""
    root = {i: i for i in fingerprints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in fingerprints.items():
        for j, b in fingerprints.items():
            if j < i and (a ^ b).bit_count() <= 4:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i in fingerprints}


def made_up_texts(seed):
    """Made-up texts: copies, edited copies, short, empty and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeéIİ", k=rng.randint(1, 5)))
    texts = [None, "", " \n ", "One", "ONE", "one two", "a b c d", "a\x0bb\xa0c d e"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([5, 90, 500]))]
        for _ in range(rng.randint(1, 7)):
            texts.append(rng.choice([" ", "\n", "\t "]).join(base))
            base = [*base[:-1], word()]
    return texts


@pytest.mark.parametrize("piece", [1 << 20, 40])
def test_fingerprints_equal_a_plain_count(monkeypatch, piece):
    monkeypatch.setattr(hashing, "PIECE_BYTES", piece)
    for text in made_up_texts(1):
        assert simhash.text_fingerprint(text) % (1 << 64) == plain_fingerprint(text)


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_components_of_documents(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    texts = dict(enumerate(made_up_texts(2)))
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts.items()] + [(0, texts[0], "again", 2)], SCHEMA)
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    expected = {i: (f"{prints[i]:016x}", c) for i, c in plain_components(prints).items()}
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(texts) + 1 and {r["doc_id"]: tuple(r[1:]) for r in got} == expected
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [False, True])
def test_links_connect_all_near_fingerprints(spark, crowd):
    """Chains and clusters of fingerprints with up to six differing bits, at every place."""
    rng = np.random.default_rng(5)
    found = set(rng.integers(0, 2**63, 60).tolist())
    for start in list(found)[:30]:
        for _ in range(12):
            for bit in rng.choice(64, rng.integers(1, 7), replace=False).tolist():
                start ^= 1 << bit
            found.add(start)
    signed = [f - (1 << 64) if f >> 63 else f for f in found]
    entries = spark.createDataFrame([(f,) for f in signed], "fp long").select("fp", F.inline(simhash._keys(F.col("fp"))))
    links = simhash._crowd_links(entries) if crowd else entries.groupBy(F.col("key") * 0).applyInPandas(simhash._connect, "a long, b long")
    pairs = links.collect()
    root = {f: f for f in signed}
    for _ in range(len(signed)):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    expected = plain_components({f: f % (1 << 64) for f in signed})
    assert {f: r for f, r in root.items()} == expected
