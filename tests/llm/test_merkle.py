from hashlib import sha256

import pytest

from tillroll.llm import merkle

H = lambda s: sha256(s.encode()).hexdigest()
SCHEMA = "doc_id long, text string, lang string, n_chars long, found long, tree string, proof int"


def leaf(*values):
    return H("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """Root of a list of digests and each one's list of (before, after)."""
    proofs, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for proof, place in zip(proofs, places):
            pair, i = level[place & ~1:(place | 1) + 1], place & 1
            proof.append(("".join(pair[:i]), "".join(pair[i + 1:])))
        places = [p >> 1 for p in places]
        level = [H("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
    return level[0], proofs


def plain_manifest(rows):
    """(doc_id, leaf) -> (subroot, root, proof) over rows (doc_id, lang, leaf)."""
    langs = sorted({l for _, l, _ in rows}, key=lambda l: (l is not None, (l or "").encode()))
    trees = []
    for lang in langs:
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        trees.append((own, *plain_tree([r[2] for r in own])))
    root, upper = plain_tree([t[1] for t in trees])
    return sorted((str(r[0]), r[2], subroot, root, proof + above)
                  for (own, subroot, proofs), above in zip(trees, upper) for r, proof in zip(own, proofs))


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_every_proof_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rows = [(i * 37 % 101, f"text {i} é", "de") for i in range(45)] + [(200 + i, "x" * i, "") for i in range(8)]
    rows += [(300, None, None), (301, "", "zz"), (None, "no id", "zz"), (302, "twice", "en"), (302, "twice", "en"), (303, "c", "en")]
    docs = spark.createDataFrame([(i, t, l, None if i == 300 else 5, 5, "clash", 1) for i, t, l in rows], SCHEMA)
    got = merkle.prove(docs.select("*", merkle.digest("doc_id", "text", "lang").alias("leaf")),
                       group="lang", order="doc_id", leaf="leaf")
    assert got.columns == ["doc_id", "text", "lang", "n_chars", "found", "tree", "leaf", "subroot", "root", "proof"]
    expected = plain_manifest([(i, l, leaf(i, t, l)) for i, t, l in rows])
    found = sorted((str(r[0]), r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in got.collect())
    assert found == expected


def test_changed_rows_are_found(spark):
    rows = [(i, "same text", None if i % 5 == 0 else "en", None if i == 3 else 9, 10 if i in (4, 6) else None if i == 3 else 9, "", 0)
            for i in range(20)]
    got = merkle.audit(spark.createDataFrame(rows, SCHEMA), published=["doc_id", "n_chars", "text"],
                       found=["doc_id", "found", "text"], group="lang", order="doc_id").collect()
    assert {r["doc_id"] for r in got if not r["verified"]} == {4, 6}
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got) and len(got) == 20


def test_no_rows_and_one_row(spark):
    one = spark.createDataFrame([(1, "a", None, 1, 1, "", 0)], SCHEMA)
    columns = {"published": ["text"], "found": ["text"], "group": "lang", "order": "doc_id"}
    row = merkle.audit(one, **columns).first()
    assert row["leaf"] == row["subroot"] == row["root"] == leaf("a") and row["proof"] == [] and row["verified"]
    assert merkle.audit(one.limit(0), **columns).count() == 0
