"""Compression of vectors to a few bytes each, by codebooks of their parts.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in that part position's codebook. The codebooks are fitted to all
vectors by rounds of assigning parts to entries and moving entries to the mean of
their parts. Everything is in whole numbers, so results don't depend on the order in
which a cluster adds them up.

The nearest entry is searched in a geometric near-neighbour access tree (GNAT) over
the entries. A node has a few split points, and every other entry belongs to its
nearest one. For each split point and each subtree the node stores how near and how far
the subtree's entries are. A subtree is passed over only if these distances, rounded
to its favour, put all its entries strictly beyond the best one so far; equal
distances are settled in whole numbers, by the lower entry number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import Stage

#: Vectors are stored as whole multiples of one over this number.
SCALE = 1024
#: Components must stay below this size, so that all squares are exact in doubles.
LARGEST = 1024
#: Split points of a tree node.
SPLITS = 8


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and holds only finite numbers below :data:`LARGEST` in size."""
    within = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return F.coalesce(within & (F.size(vector) > 0), F.lit(False))


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``: whole numbers, exact in doubles."""
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)


@dataclass(frozen=True)
class Node:
    """``splits``: entry numbers, ascending. ``low`` and ``high``: distances from each split
    point to the entries of each of ``subtrees``, rounded down and up. ``homes``: the split
    point to which each subtree belongs."""

    splits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    homes: np.ndarray
    subtrees: list[Node]


def plant(entries: np.ndarray, numbers: np.ndarray) -> Node:
    """A tree over the ``entries`` that ``numbers`` name."""
    if len(numbers) <= 2 * SPLITS:
        return Node(numbers, np.zeros((len(numbers), 0)), np.zeros((len(numbers), 0)), np.zeros(0, int), [])
    chosen, nearest = [0], np.full(len(numbers), np.inf)
    while len(chosen) < SPLITS:  # each split point as far as possible from the others
        nearest = np.minimum(nearest, squares(entries[numbers], entries[numbers[chosen[-1:]]])[:, 0])
        nearest[chosen] = -1
        chosen.append(int(nearest.argmax()))
    splits = np.sort(numbers[chosen])
    others = np.setdiff1d(numbers, splits)
    distances = squares(entries[others], entries[splits])
    home, roots = distances.argmin(axis=1), np.sqrt(distances)
    homes = np.unique(home)
    members = [home == h for h in homes]
    return Node(splits, np.stack([np.floor(roots[m].min(axis=0)) for m in members], axis=1),
                np.stack([np.ceil(roots[m].max(axis=0)) for m in members], axis=1), homes,
                [plant(entries, others[m]) for m in members])


def _search(node: Node, entries: np.ndarray, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, found: np.ndarray) -> None:
    """Improve ``best`` (squared distance) and ``found`` (entry number) of the queries ``rows`` below ``node``."""
    if not len(rows):
        return
    distances = squares(queries[rows], entries[node.splits])
    first = distances.argmin(axis=1)
    nearest, number = distances[np.arange(len(rows)), first], node.splits[first]
    better = (nearest < best[rows]) | ((nearest == best[rows]) & (number < found[rows]))
    best[rows[better]], found[rows[better]] = nearest[better], number[better]
    if not node.subtrees:
        return
    roots = np.sqrt(distances)
    at_least, at_most = np.floor(roots), np.ceil(roots)
    own = distances[:, node.homes].argmin(axis=1)
    for visit_own in (True, False):  # a good first guess lets more subtrees be passed over
        for i, subtree in enumerate(node.subtrees):
            gap = np.maximum(at_least - node.high[:, i], node.low[:, i] - at_most).max(axis=1)
            go = ((own == i) == visit_own) & (gap <= np.ceil(np.sqrt(best[rows])))
            _search(subtree, entries, queries, rows[go], best, found)


def nearest_entries(tree: Node, entries: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry for each query, ties to the lower one, and its squared distance."""
    best, found = np.full(len(queries), np.inf), np.full(len(queries), len(entries))
    _search(tree, entries, queries, np.arange(len(queries)), best, found)
    return found, best.astype(np.int64)


def _assigned(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[tuple]:
    """For each batch: the batch, its vectors' parts, and the entry and squared distance of each part."""
    parts, _, width = codebooks.shape
    trees = [plant(book, np.arange(len(book))) for book in codebooks]
    for batch in batches:
        vectors = batch.column("vector").flatten().to_numpy().astype(np.float64).reshape(-1, parts, width)
        found = [nearest_entries(tree, book, vectors[:, i]) for i, (tree, book) in enumerate(zip(trees, codebooks))]
        yield batch, vectors, np.stack([f for f, _ in found], axis=1), np.stack([d for _, d in found], axis=1)


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """``codebooks`` with every used entry at the rounded-down mean of its parts.

    Each task adds up its own vectors, so it sends one row for each entry at most.
    """
    parts, size, width = codebooks.shape
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(parts * size, np.int64), np.zeros((parts * size, width), np.int64)
        for _, held, found, _ in _assigned(batches, shared.value):
            slots = (found + np.arange(parts) * size).ravel()
            counts += np.bincount(slots, minlength=len(counts))
            np.add.at(sums, slots, held.reshape(-1, width).astype(np.int64))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         ["slot", "n", "sums"])

    total = [F.sum(F.col("sums")[i]) for i in range(width)]
    moved = (vectors.select("vector").mapInArrow(add_up, "slot long, n long, sums array<long>")
             .groupBy("slot").agg(F.sum("n").alias("n"), F.array(*total).alias("sums")).collect())
    new = codebooks.reshape(-1, width).copy()
    for r in moved:
        new[r["slot"]] = [s // r["n"] for s in r["sums"]]
    return new.reshape(codebooks.shape)


def fit_codebooks(vectors: DataFrame, *, parts: int, size: int, rounds: int) -> np.ndarray | None:
    """Codebooks ``(part, entry, component)`` of ``vectors (vec_id, vector)``; None without vectors.

    They start as the vectors with the smallest ids. ``size`` entries of each part go to
    the driver and to every task, whatever the number of vectors.
    """
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(size).collect()
    if not first:
        return None
    codebooks = np.array([r["vector"] for r in first], np.float64)
    codebooks = np.ascontiguousarray(codebooks.reshape(len(first), parts, -1).transpose(1, 0, 2))
    for _ in range(rounds):
        codebooks = _moved(vectors, codebooks)
    return codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """Hex SHA-256 of all components in order, as decimal numbers between commas."""
    return sha256(",".join(map(str, codebooks.astype(np.int64).ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, *, parts: int = 4, size: int = 256, rounds: int = 4) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of ``vectors (vec_id, embedding, label)``.

    ``code`` has two hex digits for each part, ``error`` is the squared distance between
    the vector and what its code stands for, in whole units of 1 / :data:`SCALE`, and
    ``label_error`` its sum over the vectors with the same label, null being one.

    Left out are vectors that aren't :func:`usable`, and those of another length than
    most or whose length isn't a multiple of ``parts``. Repeated rows stay as they are.
    Other columns are not read.
    """
    stage = Stage(vectors.sparkSession, "codes")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    kept = stage.write(vectors.where(usable(F.col("embedding")) & (F.size("embedding") % parts == 0))
                       .select("vec_id", "label", whole.alias("vector")), "vectors")
    usual = kept.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    kept = kept.where(F.size("vector") == (usual["length"] if usual else 0))
    codebooks = fit_codebooks(kept, parts=parts, size=size, rounds=rounds)
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, found, distances in _assigned(batches, shared.value):
            codes = pa.array([row.tobytes().hex() for row in found.astype(np.uint8)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), codes, pa.array(distances.sum(axis=1))],
                                             ["vec_id", "label", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    coded = stage.write(kept.mapInArrow(encode, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")
                        if codebooks is not None else kept.selectExpr("vec_id", "label", "'' code", "0L error"), "codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(codebooks_digest(codebooks) if codebooks is not None else None).cast("string").alias("codebooks_sha256")))
