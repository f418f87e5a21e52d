"""Near duplicates by the Jaccard similarity of word n-grams, without all pairs.

Two documents link when the n-grams they share are at least ``percent`` of those
that either has. The join is exact and works by prefixes under several global
orders of the n-grams:

* Sort the n-grams of every document by one order for the whole corpus. Two
  linked documents then share at least one n-gram among the first few of each
  (the prefix, about ``100 - percent`` percent of a document).
* This holds for every order, so a pair has to pass under all of them.

The first order puts rare n-grams first, so documents that only share a common
passage don't meet. To count n-grams cheaply, a fixed part of them (by hash)
comes first and is counted exactly; documents send the others only if that part
doesn't fill their prefix. Documents that reach each other by shared prefix n-grams
go to one place, a cluster. Short documents have few n-grams in the counted part, so
those with a common passage would form one cluster that grows with the corpus. Large
clusters are therefore divided by an order that counts all n-grams of their documents.
Within a cluster, a pair is a candidate only if it shares a prefix n-gram under each of
three orders. Only candidates are verified, and of those
only pairs that no earlier links connect. A spanning set of the links is returned.

Identical sets are one set from the start, so copies cost nothing. A large
cluster is cut into blocks, and pairs of blocks are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.hashing import mix, pieces
from tillroll.llm.staging import Stage

#: A block of a cluster holds at most about so many documents and n-grams.
BLOCK_DOCS = 1_500
BLOCK_NGRAMS = 2_000_000

_UPPER = 1 << 16


def ngrams(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the n-grams of ``text``.

    A to Z are lower-cased; words are separated by spaces and the characters
    from tab to carriage return. A shorter text is one n-gram, an empty one none.
    """
    data = (text or "").encode("utf-8", "replace").lower()
    hashes = np.concatenate([np.fromiter(map(xxhash.xxh3_64_intdigest, p.split()), np.uint64) for p in pieces(data)])
    size = min(words, len(hashes))
    if not size:
        return hashes
    found = hashes[:len(hashes) - size + 1]
    for k in range(1, size):
        found = mix(found, 0) ^ hashes[k:len(hashes) - size + 1 + k]
    return np.unique(mix(found, size))


def prefix_length(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """N-grams of a set of ``n`` that are its prefix under any order."""
    return n - (percent * n + 99) // 100 + 1


def _first_part(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Whether a token is of the part that the first order puts before the others."""
    return tokens % np.uint64(_UPPER) < np.uint64(_UPPER * min(100, 2 * (100 - percent)) // 100)


def _describe(batches: Iterator[pd.DataFrame], words: int, percent: int) -> Iterator[pd.DataFrame]:
    """Size and digest of each document's set, and the tokens it sends to be counted."""
    for batch in batches:
        rows = []
        for doc_id, text_hash, text in zip(batch["doc_id"], batch["text_hash"], batch["text"], strict=True):
            tokens = ngrams(text, words)
            early = _first_part(tokens, percent)
            first, rest = tokens[early], tokens[~early]
            if len(first) >= prefix_length(len(tokens), percent):
                rest = rest[:0]
            rows.append((doc_id, text_hash, len(tokens), xxhash.xxh3_128_digest(tokens.tobytes()),
                         first.view(np.int64), rest.view(np.int64)))
        yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "n_shingles", "digest", "early", "late"])


def _shared_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``node, prefix``: each set's prefix tokens under the first order that other sets have too.

    Sets that share tokens, but none of their prefix, have an empty ``prefix``.
    """
    sent = sets.select("node", F.posexplode(F.array("early", "late")).alias("late", "tokens")).select(
        "node", "late", F.explode("tokens").alias("token"))
    common = sent.groupBy("token").count().where("count > 1")
    repeated = (sent.join(common, "token").groupBy("node")
                .agg(F.sort_array(F.collect_list(F.struct("late", "count", "token"))).alias("found")))
    ranked = (sets.select("node", F.size("early").alias("n_early"), F.size("late").alias("n_late"),
                          (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).alias("prefix"))
              .join(repeated, "node")
              .withColumn("early", F.size(F.filter("found", lambda t: t["late"] == 0)))
              .withColumn("late", F.size("found") - F.col("early")))
    # Tokens of one set only come first in each part; they take ranks but have no partner.
    kept = F.filter("found", lambda t, i: F.when(t["late"] == 0, F.col("n_early") - F.col("early") + i)
                    .otherwise(F.col("n_early") + F.col("n_late") - F.col("late") + i - F.col("early")) < F.col("prefix"))
    return ranked.select("node", F.transform(kept, lambda t: t["token"]).alias("prefix"))


def _shared_prefix_edges(prefixes: DataFrame, *within: str) -> DataFrame:
    """Edges ``(a, b)`` that connect all sets sharing a prefix token and the columns ``within``."""
    tokens = prefixes.select("node", *within, F.explode("prefix").alias("token"))
    leaders = tokens.groupBy(*within, "token").agg(F.min("node").alias("a"))
    return tokens.join(leaders, [*within, "token"]).select("a", F.col("node").alias("b")).where("a <> b")


def _overlaps(rows: np.ndarray, tokens: np.ndarray, n: int) -> np.ndarray:
    """Shared tokens of every two of ``n`` sets; ``rows`` names the set of each token."""
    shared = np.zeros((n, n), np.float32)
    order = np.argsort(tokens, kind="stable")
    tokens, rows = tokens[order], rows[order]
    starts = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]]) if len(tokens) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[starts, len(tokens)])
    flat = shared.reshape(-1)
    for size in range(2, 17):
        own = rows[starts[sizes == size][:, None] + np.arange(size)]
        for i in range(size):
            for j in range(i):
                flat += np.bincount(own[:, i] * n + own[:, j], minlength=n * n) if len(own) * 4 > n * n else 0
                if len(own) * 4 <= n * n:
                    np.add.at(flat, own[:, i] * n + own[:, j], 1)
    shared += shared.T
    wide = np.flatnonzero(sizes > 16)
    for part in np.array_split(wide, len(wide) // 2048 + 1):
        column = np.repeat(np.arange(len(part)), sizes[part])
        at = np.concatenate([np.arange(s, s + k) for s, k in zip(starts[part], sizes[part], strict=True)]
                            or [np.zeros(0, np.int64)])
        present = np.zeros((n, len(part)), np.float32)
        present[rows[at], column] = 1
        shared += present @ present.T
    return shared


def is_linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` percent of what either has."""
    a, b = (a, b) if len(a) <= len(b) else (b, a)
    if 100 * len(a) < percent * len(b):
        return False
    shared = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def linked_roots(sets: list[np.ndarray], prefixes: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it reaches by links.

    ``prefixes`` holds the sets' shared prefix tokens under the first order.
    """
    n, possible = len(sets), True
    for order in range(3):
        if order:
            prefixes = [s[np.argsort(mix(s, order))[:prefix_length(len(s), percent)]] for s in sets]
        rows = np.repeat(np.arange(n), [len(p) for p in prefixes])
        possible = (_overlaps(rows, np.concatenate(prefixes), n) > 0) & possible
    a, b = np.nonzero(np.triu(possible, 1))
    roots = np.arange(n)
    while len(a):
        _, next_ = np.unique(b, return_index=True)  # one open candidate of each set
        for i, j in zip(a[next_].tolist(), b[next_].tolist()):
            if is_linked(sets[i], sets[j], percent):
                while roots[i] != i:
                    i = roots[i]
                while roots[j] != j:
                    j = roots[j]
                roots[max(i, j)] = min(i, j)
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left = roots[a] != roots[b]
        left[next_] = False
        a, b = a[left], b[left]
    return roots


def _cluster_sizes(members: DataFrame) -> DataFrame:
    """``cluster, members, ngrams, cuts``; each cluster is verified in ``cuts`` blocks."""
    cuts = F.greatest(F.ceil(F.col("members") / BLOCK_DOCS), F.ceil(F.col("ngrams") / BLOCK_NGRAMS)).cast("int")
    return (members.groupBy("cluster").agg(F.count("*").alias("members"), F.sum("n").alias("ngrams"))
            .withColumn("cuts", cuts))


def _divided(stage: Stage, members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``members`` (``node, cluster, n, prefix``) with clusters of several blocks divided.

    Their sets are ordered anew, rare n-grams first, now with all n-grams counted. Sets
    that share no prefix n-gram under this order part; those without a partner go.
    """
    large = F.broadcast(_cluster_sizes(members).where("cuts > 1").select("cluster"))
    inside = stage.write(members.join(large, "cluster", "left_semi"), "large")
    if inside.isEmpty():
        return members

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [ngrams(text, words) for text in batch["text"]]
            own = np.array([xxhash.xxh3_128_digest(s.tobytes()) == d for s, d in zip(found, batch["digest"], strict=True)], bool)
            yield pd.DataFrame({"node": batch["node"], "n": [len(s) for s in found],
                                "early": [s.view(np.int64) for s in found]})[own]

    sets = stage.write(texts.join(inside.select("node"), "node", "left_semi").dropDuplicates(["node", "text"])
                       .mapInPandas(tokens, "node long, n long, early array<long>").dropDuplicates(["node"])
                       .withColumn("late", F.array().cast("array<long>")), "large-sets")
    prefixes = stage.write(_shared_prefixes(sets, percent).join(inside.select("node", "cluster", "n"), "node"), "large-prefixes")
    parts = components(stage, _shared_prefix_edges(prefixes, "cluster"), "parts")
    divided = prefixes.drop("cluster").join(parts.withColumnRenamed("component", "cluster"), "node")
    return stage.write(members.join(large, "cluster", "left_anti").unionByName(divided), "divided")


def _work_units(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """``members`` with the ``unit`` (cluster and pair of blocks) and ``pack`` of each copy.

    Small clusters share a pack, so a task call handles many of them.
    """
    sized = members.join(clusters.select("cluster", "cuts", "ngrams"), "cluster")
    block = F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))
    packs = clusters.agg(F.sum("ngrams")).first()[0] or 0
    return (sized.withColumn("block", block).withColumn("other", other)
            .withColumn("unit", F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")))
            .withColumn("pack", F.when(F.col("ngrams") > BLOCK_NGRAMS // 20, F.col("unit"))
                        .otherwise(F.pmod("unit", F.lit(packs * 10 // BLOCK_NGRAMS + 1)))))


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles`` of every row and ``first``, the smallest
    ``(doc_id, text_hash)`` that it reaches by links; NULL for an empty text."""
    stage = Stage(docs.sparkSession, "near")
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    described = stage.write(
        docs.select(F.col("doc_id").cast("string"), "text_hash", "text")
        .mapInPandas(lambda b: _describe(b, words, percent),
                     "doc_id string, text_hash long, n_shingles long, digest binary, early array<long>, late array<long>")
        .withColumn("doc_id", F.col("doc_id").cast(kind)), "described")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash", F.col("n_shingles").alias("n"), "early", "late"))
    sets = stage.write(described.where("n_shingles > 0").groupBy("digest").agg(first.alias("s"))
                       .select(F.monotonically_increasing_id().alias("node"), "digest", "s.*"), "sets")

    prefixes = stage.write(_shared_prefixes(sets, percent), "prefixes")
    clusters = components(stage, _shared_prefix_edges(prefixes), "clusters")
    members = stage.write(clusters.select("node", F.col("component").alias("cluster")).join(prefixes, "node")
                          .join(sets.select("node", "n"), "node"), "members")
    named = sets.join(members.select("node"), "node").select("node", "digest", F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    # The members grow with the corpus, so the plan is a merge join at any size.
    texts = stage.write(docs.join(named.hint("merge"), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
                        .select("node", "digest", "text"), "texts")
    members = _divided(stage, members, texts, words, percent)

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, unit in rows.sort_values("node").groupby("unit"):
            held = {}
            for node, digest, prefix, text in zip(unit["node"], unit["digest"], unit["prefix"], unit["text"], strict=True):
                if node not in held and xxhash.xxh3_128_digest((s := ngrams(text, words)).tobytes()) == digest:
                    held[node] = s, prefix.view(np.uint64)
            nodes = np.fromiter(held, np.int64)
            if len(nodes) > 1:
                roots = linked_roots(*zip(*held.values()), percent)
                found.append(pd.DataFrame({"a": nodes[roots], "b": nodes}))
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    links = (_work_units(texts.join(members.hint("merge"), "node"), _cluster_sizes(members))
             .select("pack", "unit", "node", "digest", "prefix", "text").groupBy("pack").applyInPandas(verify, "a long, b long"))
    linked = components(stage, links, "links")
    named = (sets.select("node", "digest", F.struct("none", "doc_id", "text_hash").alias("own"))
             .join(linked, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = named.groupBy("component").agg(F.min("own").alias("first"))
    by_digest = named.join(smallest, "component").select("digest", "first")
    return described.select("doc_id", "text_hash", "n_shingles", "digest").join(by_digest, "digest", "left").drop("digest")


def near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id that a document reaches by links, its own
    included. Null texts count as empty; empty texts link with nothing. Rows with
    equal texts link whatever their ids; rows without an id link too but name no
    component. Columns besides ``doc_id`` and ``text`` are not read.
    """
    return _grouped(docs, words, percent).select("doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest id stays.

    Rows are told apart by id and text together, so a row whose id is also on a near copy
    stays. Rows that repeat both leave one row; rows without an id stay.
    """
    dropped = (_grouped(docs, words, percent)
               .where((F.col("first.doc_id") != F.col("doc_id")) | (F.col("first.text_hash") != F.col("text_hash")))
               .where(F.col("doc_id").isNotNull() & F.col("first.doc_id").isNotNull())
               .select("doc_id", F.col("text_hash").alias("__text")).distinct())
    return (docs.withColumn("__text", F.xxhash64("text")).join(dropped, ["doc_id", "__text"], "left_anti")
            .dropDuplicates(["doc_id", "__text"]).select(*docs.columns))
