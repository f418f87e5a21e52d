import hashlib

import numpy as np
import pytest

from tillroll.llm import exact, fuse


@pytest.mark.parametrize("n", [1, 2, 3, 50, 5_000, 120_000])
def test_fuse_filter_holds_its_keys_and_few_others(n):
    rng = np.random.default_rng(n)
    keys, others = (rng.integers(0, 2**63, size, dtype=np.uint64) for size in (n, 20_000))
    filter_ = fuse.build(keys)
    assert fuse.contains(filter_, keys).all()
    assert fuse.contains(filter_, others).mean() < 0.02
    if n > 100_000:
        assert len(filter_) < 1.3 * n


SCHEMA = "doc_id long, text string, digest string, kept int"


def test_groups_match_a_plain_grouping(spark):
    # Texts made up for the test: copies, case variants, nulls, a repeated row.
    texts = ["Same TEXT", "same text", "other", None, "", "É", "é", "other", "SAME text", "x" * 50_000]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts * 7)] + [(69, texts[-1], "clash", 1), (None, "other", "", 0)]
    got = exact.exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    low = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault((t or "").translate(low), []).append(-1 if i is None else i)
    assert len(got) == len(rows)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_hash[r["text_sha256"]]
        assert (r["keep_id"], r["group_size"]) == (max(ids), len(ids))
        assert not r["kept"] or r["doc_id"] == r["keep_id"]
    assert sum(r["kept"] for r in got) == len(groups)


def test_kept_rows_have_their_columns(spark):
    docs = spark.createDataFrame([(1, "a", "p", 1), (2, "A", "q", 2), (2, "A", "q", 2), (3, None, None, None)], SCHEMA)
    assert sorted(map(tuple, exact.without_copies(docs).collect())) == [(2, "A", "q", 2), (3, None, None, None)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact.exact_duplicates(docs).count() == 0
    assert exact.without_copies(docs).count() == 0
