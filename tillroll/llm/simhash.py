"""Near duplicates by SimHash fingerprints and multi-index hashing.

A text's fingerprint has 64 bits; a bit is set if it is set in more than half of
the hashes of the text's word shingles. Similar texts differ in few bits.

Two fingerprints that differ in at most four of 64 bits differ in at most one bit
in the first or second of three segments, or not at all in the third. So each
fingerprint enters a table under its three segments, and looks there for those
segments and, in the first two, for all values one bit away. Its table matches are
verified on all 64 bits. Of two values one bit apart, only the one with the lower
bit value looks for the other.

A pack of keys is matched in numpy in one task, which returns no more links than
it takes to connect what belongs together. Where very many fingerprints share a key,
their number is not squared: each names the points that lie within two bits of it,
and those that name the same point are within four bits of each other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from tillroll.llm.components import components
from tillroll.llm.hashing import pieces
from tillroll.llm.staging import Stage

#: Most differing bits of two linked fingerprints, and the first bit of each segment.
DISTANCE = 4
SEGMENTS = (0, 21, 42, 64)
#: Entries of one key that are compared in pairs, and of all keys that a task matches together.
CROWD = 20_000
PACK = 500_000


def text_fingerprint(text: str | None, words: int = 4, seed: int = 42) -> int:
    """Fingerprint of ``text`` as a signed 64-bit number; 0 without words.

    A to Z are lower-cased; words are separated by spaces and the characters from tab
    to carriage return. A text of fewer than ``words`` words is one shingle.
    """
    ones, total, tail = np.zeros(64, np.int64), 0, []
    for piece in pieces((text or "").encode("utf-8", "replace").lower()):
        tail += piece.split()
        if len(tail) < words:
            continue
        ends = np.cumsum(np.fromiter(map(len, tail), np.int64, len(tail)) + 1) - 1
        starts, line = np.r_[0, ends[:-words] + 1], b" ".join(tail)
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], seed) for a, b in zip(starts.tolist(), ends[words - 1:].tolist())],
                          np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total, tail = total + len(hashes), tail[len(tail) - words + 1:] if words > 1 else []
    if not total and tail:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(tail), seed)).view(np.int64))
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


@pandas_udf(LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """:func:`text_fingerprint` of every text."""
    return pd.Series([text_fingerprint(t) for t in texts], dtype="int64")


def _keys(fp: Column) -> Column:
    """``(key, probe)`` under which a fingerprint is found, and those where it looks for others."""
    entries = []
    for number, (start, end) in enumerate(zip(SEGMENTS, SEGMENTS[1:])):
        key = (F.shiftrightunsigned(fp, start).bitwiseAND(F.lit((1 << end - start) - 1)).cast("int")
               + F.lit(number << 24))
        entries.append(F.struct(key.alias("key"), F.lit(False).alias("probe")))
        if number < 2:
            entries += [F.when(F.getbit(fp, F.lit(bit)) == 0,
                               F.struct((key + F.lit(1 << bit - start)).alias("key"), F.lit(True).alias("probe")))
                        for bit in range(start, end)]
    return F.array_compact(F.array(*entries))


def _connect(rows: pd.DataFrame) -> pd.DataFrame:
    """Links ``(a, b)`` that connect the near fingerprints of each key of a pack."""
    rows = rows.sort_values(["key", "probe"])
    key, fp, left = rows["key"].to_numpy(), rows["fp"].to_numpy(), np.flatnonzero(~rows["probe"].to_numpy())
    nodes, at = np.unique(fp, return_inverse=True)
    root, step = np.arange(len(nodes)), 0
    while len(left):
        step += 1
        left = left[left + step < len(key)]
        left = left[key[left] == key[left + step]]
        near = left[np.bitwise_count((fp[left] ^ fp[left + step]).view(np.uint64)) <= DISTANCE]
        a, b = root[at[near]], root[at[near + step]]
        apart = a != b
        for x, y in set(zip(a[apart].tolist(), b[apart].tolist())):
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            root[max(x, y)] = min(x, y)
        while apart.any() and (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return pd.DataFrame({"a": nodes[root[moved]], "b": nodes[moved]})


def _masks(number: int, bits: int) -> list[int]:
    """Every choice of at most ``bits`` bits outside segment ``number``, as signed numbers."""
    free = [b for b in range(64) if not SEGMENTS[number] <= b < SEGMENTS[number + 1]]
    found = [sum(1 << b for b in chosen) for n in range(bits + 1) for chosen in combinations(free, n)]
    return [m - (1 << 64) if m >> 63 else m for m in found]


def _crowd_links(entries: DataFrame) -> DataFrame:
    """Links between ``entries (key, probe, fp)`` of crowded keys, through points near to both.

    An entry that is found under its own segment may still differ in four other bits,
    so it names the points up to two bits away. One that looks from a bit away has
    used one of its two.
    """
    points = None
    for number, (start, end) in enumerate(zip(SEGMENTS, SEGMENTS[1:])):
        segment = F.shiftrightunsigned("fp", start).bitwiseAND(F.lit((1 << end - start) - 1))
        moved = F.shiftleft(segment.bitwiseXOR((F.col("key") - F.lit(number << 24)).cast("long")), start)
        own = entries.where(F.shiftright("key", 24) == number).withColumn("centre", F.col("fp").bitwiseXOR(moved))
        for probe, bits in ((False, 2), (True, 1)) if number < 2 else ((False, 2),):
            near = F.explode(F.transform(F.lit(_masks(number, bits)), lambda m: F.col("centre").bitwiseXOR(m)))
            found = own.where(F.col("probe") == probe).select("fp", near.alias("point"))
            points = found if points is None else points.unionByName(found)
    # At most as many fingerprints name a point as lie within two bits of it.
    return (points.groupBy("point").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
            .select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a <> b").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    ``fingerprint`` is in hex. ``component_id`` is the smallest id that a document
    reaches over fingerprints that differ in at most four bits, its own included. Null
    and empty texts have fingerprint zero and link like any other. Rows without an id
    link too but name no component. Columns besides ``doc_id`` and ``text`` are not read.
    """
    stage = Stage(docs.sparkSession, "simhash")
    rows = stage.write(docs.select("doc_id", fingerprint("text").alias("fp")), "rows")
    distinct = stage.write(rows.groupBy("fp").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    entries = distinct.select("fp", F.inline(_keys(F.col("fp"))))
    crowded = stage.write(entries.groupBy("key").count().where(F.col("count") > CROWD).select("key"), "crowded")
    packs = distinct.count() * 24 // PACK + 1
    links = (entries.join(crowded, "key", "left_anti")
             .groupBy(F.pmod(F.xxhash64("key"), F.lit(packs)).alias("pack")).applyInPandas(_connect, "a long, b long"))
    if not crowded.isEmpty():
        links = links.unionByName(_crowd_links(entries.join(crowded, "key", "left_semi")))
    linked = components(stage, links, "links")
    named = distinct.join(linked.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "doc_id", F.coalesce("component", "fp").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (rows.join(named.join(smallest, "component").select("fp", "component_id"), "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))
