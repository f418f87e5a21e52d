from hashlib import sha256

import numpy as np

from tillroll.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, vector int"


def plain_codes(rows, size, rounds=4):
    """Codes and errors by comparing every part with every entry, in Python's whole numbers."""
    kept = sorted((i, [int(np.floor(np.float64(x) * 1024)) for x in v]) for i, v in rows)
    width = len(kept[0][1]) // 4
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(4)]
    books = [[cut(v)[p] for _, v in kept[:size]] for p in range(4)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: {i: [min((far(part, e), k) for k, e in enumerate(books[p])) for p, part in enumerate(cut(v))] for i, v in kept}
    for _ in range(rounds):
        found = assign()
        for p in range(4):
            for k in range(len(books[p])):
                parts = [cut(v)[p] for i, v in kept if found[i][p][1] == k]
                if parts:
                    books[p][k] = [sum(c) // len(parts) for c in zip(*parts)]
    digest = sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in assign().items()}, digest


def test_codes_equal_a_plain_search(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.integers(-3, 4, (420, 8)) / 4 + rng.normal(size=(420, 8)) * 0.02).astype(np.float32)
    vectors[100:180] = rng.integers(-2, 3, (80, 8)) / 2  # many ties
    vectors[200:230] = vectors[200]
    good = [(i * 11 % 421, v.tolist()) for i, v in enumerate(vectors)]
    bad = [None, [], [None] * 8, [float("nan")] * 8, [float("-inf")] * 8, [1.0] * 5, [1.0] * 4]
    label = lambda i: None if i % 7 == 0 else i % 3
    rows = [(i, v, label(i), "clash", 1) for i, v in good] + [(500 + i, v, 1, None, 0) for i, v in enumerate(bad)]
    df = spark.createDataFrame(rows, SCHEMA)
    expected, digest = plain_codes(good, 256)
    sums = {}
    for i, (_, error) in expected.items():
        sums[label(i)] = sums.get(label(i), 0) + error
    got = vector_codes.compress(df.repartition(3)).collect()
    assert {r["vec_id"]: (r["code"], r["error"], r["label_error"], r["codebooks_sha256"]) for r in got} == {
        i: (code, error, sums[label(i)], digest) for i, (code, error) in expected.items()}


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(i, [float(i)] * 4, None, "", 0) for i in (2, 2, 1)], SCHEMA)
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in vector_codes.compress(df).collect()) == [
        (1, "00000000", 0), (2, "01010101", 0), (2, "01010101", 0)]
    assert vector_codes.compress(df.limit(0)).count() == 0


def test_tree_passes_over_subtrees(monkeypatch):
    """The search compares few entries and still finds the nearest, also among equals."""
    rng = np.random.default_rng(6)
    entries = rng.integers(-500, 500, (256, 3)).astype(np.float64)
    entries[128:160] = entries[:32]
    queries = entries[rng.integers(0, 256, 2_000)] + rng.integers(-9, 9, (2_000, 3))
    compared, squares = [], vector_codes.squares
    tree = vector_codes.plant(entries, np.arange(256))
    monkeypatch.setattr(vector_codes, "squares", lambda a, b: compared.append(len(a) * len(b)) or squares(a, b))
    found, distance = vector_codes.nearest_entries(tree, entries, queries)
    every = squares(queries, entries)
    assert (found == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert sum(compared) < 0.4 * every.size
