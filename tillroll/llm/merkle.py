"""Merkle manifest of a dataset: one root digest that vouches for every row.

The rows of each group (a language, say) are the leaves of a binary hash tree in
a fixed order, and the groups' roots are the leaves of one tree above them. A
row's proof holds the sibling digests on its way up. Whoever has the row, its
proof and the root can tell whether the row is still what was published.

Every node carries the interval of leaf ranks that it covers. A leaf's ancestors
are the nodes whose intervals contain its rank, and the siblings of a node are
what its parent's interval holds besides its own. Nodes are bucketed by level:
:data:`LEVELS` levels of one stretch of leaves are a bucket, so a containment join
moves each leaf once, not once for each level, and a bucket never outgrows a task,
however large its group is.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import Stage

#: Levels of a bucket; it covers up to two to this power leaves or lower buckets.
LEVELS = 10

STEPS = "array<struct<before:string,after:string>>"
_NODE = "tree string, size long, level int, lo long, hi long, digest string"


def digest(*columns: Column | str) -> Column:
    """Hex SHA-256 of the values: each as its length in bytes, a colon and its text, null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that ``leaf`` leads to by ``proof``."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def siblings(proof: Column | str) -> Column:
    """All sibling digests of ``proof`` in one text, level by level, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


@dataclass(frozen=True)
class Forest:
    """``leaves``: ``(tree, size, lo, digest, row)``; ``strata``: the inner nodes, by bucket height.

    A node covers the leaves ``lo`` to ``hi - 1`` of its tree, which has ``size`` leaves.
    """

    leaves: DataFrame
    strata: list[DataFrame]

    def roots(self) -> DataFrame:
        """``(tree, digest)`` of the node of each tree that covers all its leaves."""
        found = self.leaves.where("size = 1").select("tree", "digest")
        for nodes in self.strata:
            found = found.unionByName(nodes.where("hi - lo = size").select("tree", "digest"))
        return found


def _ranked(stage: Stage, rows: DataFrame, name: str) -> DataFrame:
    """``rows (tree, key, digest, row)`` with their rank ``lo`` in their tree and its ``size``.

    Rows are sorted over all partitions. Each partition counts its rows of each
    tree, and these few counts turn places in a partition into ranks.
    """
    order = ["tree", "key", "digest"]
    placed = stage.write(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("at", F.monotonically_increasing_id()), name)
    part = F.shiftright("at", 33).alias("part")
    runs = placed.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    runs = runs.select("tree", "part", F.sum("n").over(tree).alias("size"),
                       (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return (placed.withColumn("part", part).join(runs, ["tree", "part"])
            .select("tree", "size", (F.col("at") + F.col("shift")).alias("lo"), "digest", "row"))


def _bucket(level: int) -> Column:
    """Number of the bucket that holds a node whose children or leaves start at ``level``."""
    return F.shiftright("lo", level + LEVELS).alias("bucket")


def _grow(below: pa.Table, level: int, top: int) -> pa.Table:
    """The inner nodes up to level ``top`` over the nodes of one bucket, which are of ``level``."""
    below = below.sort_by("lo")
    tree, size = below["tree"][0].as_py(), below["size"][0].as_py()
    lo, digests = below["lo"].to_numpy(), below["digest"].to_pylist()
    rows = []
    for up in range(level + 1, top + 1):
        if size <= 1 << up - 1:
            break
        starts = np.flatnonzero(np.r_[True, np.diff(lo >> up) > 0])
        digests = [sha256("".join(digests[a:b]).encode()).hexdigest() for a, b in zip(starts, [*starts[1:], len(lo)])]
        lo = lo[starts]
        rows += [(tree, size, up, a, min(a + (1 << up), size), d) for a, d in zip(lo.tolist(), digests)]
    names = [c.split()[0] for c in _NODE.split(", ")]
    types = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
    return pa.table({n: pa.array([r[i] for r in rows], t) for i, (n, t) in enumerate(zip(names, types))})


def _unfinished(nodes: DataFrame, level: int) -> DataFrame:
    """Nodes of ``level`` that have a parent."""
    return nodes.where((F.col("level") == level) & (F.col("size") > 1 << level))


def plant(stage: Stage, rows: DataFrame, name: str) -> Forest:
    """A tree over the rows of each ``tree`` of ``rows (tree, key, digest, row)``, ordered by ``key``."""
    leaves, strata = _ranked(stage, rows, f"{name}-leaves"), []
    largest = leaves.agg(F.max("size")).first()[0] or 0
    below = leaves
    while largest > 1 << LEVELS * len(strata):
        level, top = LEVELS * len(strata), LEVELS * (len(strata) + 1)

        def grow(bottom: pa.Table) -> pa.Table:
            return _grow(bottom, level, top)

        nodes = (below.select("tree", "size", "lo", "digest", _bucket(level)).groupBy("tree", "bucket")
                 .applyInArrow(grow, _NODE))
        strata.append(stage.write(nodes, f"{name}-nodes-{level}"))
        below = _unfinished(strata[-1], top)
    return Forest(leaves, strata)


def _climb(points: pa.Table, nodes: pa.Table) -> pa.Table:
    """``points`` of one bucket with their proofs.

    ``nodes`` holds the bucket's inner nodes and one row without a level: the root
    of the tree and the proof of the bucket's own top.
    """
    points, nodes = points.sort_by("lo"), nodes.sort_by([("level", "ascending"), ("lo", "ascending")])
    top = nodes.slice(len(nodes) - 1).to_pylist()[0]  # a missing level sorts last
    own = points["lo"].to_numpy()
    level, lo, hi = (nodes[c].slice(0, len(nodes) - 1).to_numpy() for c in ("level", "lo", "hi"))
    digests, here, names = nodes["digest"].to_pylist(), own, points["digest"].to_pylist()
    before, after, picked = [], [], []
    for up in np.unique(level):
        at = np.flatnonzero(level == up)
        parent = np.searchsorted(lo[at], here, "right") - 1
        first, last = np.searchsorted(here, lo[at])[parent], np.searchsorted(here, hi[at])[parent]
        picked.append(len(before) + np.searchsorted(here, own, "right") - 1)
        before += ["".join(names[a:i]) for i, a in enumerate(first)]
        after += ["".join(names[i + 1:b]) for i, b in enumerate(last)]
        here, names = lo[at], [digests[i] for i in at]
    for step in top["proof"]:
        picked.append(np.full(len(own), len(before)))
        before.append(step["before"])
        after.append(step["after"])
    chosen = pa.array(np.stack(picked, axis=1).ravel() if picked else np.zeros(0, np.int64))
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()).take(chosen), pa.array(after, pa.string()).take(chosen)],
                                       ["before", "after"])
    offsets = pa.array(np.arange(len(own) + 1) * len(picked), pa.int32())
    return (points.drop_columns(["bucket", "digest"]).append_column("root", pa.array([top["root"]] * len(own), pa.string()))
            .append_column("proof", pa.ListArray.from_arrays(offsets, steps)))


def _proofs(forest: Forest, tops: DataFrame) -> DataFrame:
    """``(tree, lo, row, root, proof)`` of every leaf.

    ``tops (tree, size, root, proof)`` holds each tree's root and what comes above it.
    Proofs grow downwards, one containment join for each height of buckets.
    """
    kind = forest.leaves.schema["row"].dataType.simpleString()
    above = None
    for i in reversed(range(max(1, len(forest.strata)))):
        level = LEVELS * i
        ends_here = (F.col("size") <= 1 << level + LEVELS) & ((F.col("size") > 1 << level) | F.lit(i == 0))
        paths = tops.where(ends_here).select("tree", F.lit(0).cast("long").alias("bucket"), "root", "proof")
        if above is not None:
            paths = paths.unionByName(above.select("tree", _bucket(level), "root", "proof"))
        if forest.strata:
            nodes = forest.strata[i].select("tree", _bucket(level), "level", "lo", "hi", "digest")
            paths = nodes.unionByName(paths, allowMissingColumns=True)
        else:
            paths = paths.selectExpr("*", "cast(null as int) level", "0L lo", "0L hi", "'' digest")
        points = (forest.leaves.select("tree", "lo", "digest", "row", _bucket(0)) if i == 0 else
                  _unfinished(forest.strata[i - 1], level).select("tree", "lo", "digest", _bucket(level)))
        above = (points.groupBy("tree", "bucket").cogroup(paths.groupBy("tree", "bucket"))
                 .applyInArrow(_climb, f"tree string, lo long, {f'row {kind}, ' if i == 0 else ''}root string, proof {STEPS}"))
    return above


def prove(rows: DataFrame, *, group: str, order: str, leaf: str) -> DataFrame:
    """Every row of ``rows`` with the columns ``subroot``, ``root`` and ``proof``.

    ``leaf`` holds the row's :func:`digest`. The rows of each ``group`` are ordered by
    ``order``, nulls first, and repeated values by ``leaf``; the groups are ordered by
    name, null first, by their bytes. Two neighbours have one parent, also if the second is
    missing. Repeated rows are leaves of their own. Without rows there is no root.
    Columns of ``rows`` that have the names of the three new ones are left out.
    """
    stage = Stage(rows.sparkSession, "merkle")
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    groups = plant(stage, rows.select(tree.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"),
                                      F.struct(*[F.col(c) for c in rows.columns if c not in ("subroot", "root", "proof")]).alias("row")),
                   "rows")
    roots = groups.roots().join(groups.leaves.where("lo = 0").select("tree", "size"), "tree")
    summit = plant(stage, roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest",
                                       F.struct("tree", "size", F.col("digest").alias("root")).alias("row")), "groups")
    root = summit.roots().first()
    none = F.array().cast(STEPS)
    only = summit.leaves.where("lo = 0").select("tree", "size", F.lit(root and root["digest"]).alias("root"), none.alias("proof"))
    tops = stage.write(_proofs(summit, stage.write(only, "summit")).select("row.*", "proof"), "tops")
    return _proofs(groups, tops).select("row.*", F.col("root").alias("subroot"),
                                        F.lit(root and root["digest"]).alias("root"), "proof")


def audit(rows: DataFrame, *, published: list[str], found: list[str], group: str, order: str) -> DataFrame:
    """Check rows that may have changed since their manifest was made.

    ``published`` names the columns with the values that the manifest vouches for,
    ``found`` those with the values of today, in the same order; most are usually the
    same columns. Returns ``order``'s column, ``leaf, subroot, root, proof`` and
    ``folded_root``, which today's values lead to, and whether it is the root (``verified``).
    """
    changed = F.lit(False)
    for a, b in zip(published, found, strict=True):
        changed = changed | ~F.col(a).eqNullSafe(F.col(b)) if a != b else changed
    leaves = rows.select(F.col(order), F.col(group).alias("__group"), digest(*published).alias("leaf"),
                         F.when(changed, digest(*found)).alias("__found"))
    return (prove(leaves, group="__group", order=order, leaf="leaf")
            .withColumn("folded_root", fold(F.coalesce("__found", "leaf"), "proof"))
            .select(order, "leaf", "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
