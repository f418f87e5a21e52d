"""Secret scan: long tokens and assigned values, and a random forest that removes false positives.

Any run of 16 or more characters that keys and tokens are made of is a candidate,
and so is any value, however short, that is assigned or follows a credential's name.
Most are harmless: numbers, addresses, words without spaces, file hashes. A random
forest learns from labelled findings which are secrets, by

* the candidate's length and its shares of digits, capitals and symbols;
* its character transitions: how often the kind of character changes;
* dictionary coverage: the share of it that consists of the corpus's common words;
* whether it is part of a path or address;
* the words around it: hashed, and whether a credential's name is among those before it.

A commit hash and an access token look alike, so what stands around them decides.
A corpus may hold few examples of such lookalikes; reviewed sentences from
elsewhere can be given beside its own findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import Stage

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'=:,;](?:\S*[^\s,;])?))"""
#: A value after = or :, as in key=value, "key": "value" and key => 'value'.
ASSIGNED = re.compile(r"[=:]>?[ \t]*" + _VALUE)
CREDENTIALS = ("password", "passwd", "passphrase", "pwd", "secret", "token", "credential", "key")
#: A value after a credential's name alone, as in "the password is value".
NAMED = re.compile(rf"(?:{'|'.join(CREDENTIALS)})s?[ \t]+(?:is[ \t]+)?" + _VALUE, re.IGNORECASE)
WORD = re.compile(r"[^\W\d_]+")
#: Indicators for the words before and after a candidate.
NEIGHBOURS = 96
#: Dictionary coverage knows the words that at least one in so many documents contains,
#: and at least two, if they have so many letters.
RAREST, LEAST_LETTERS = 5_000, 3


def spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate in ``text``; of those with the same start, the longest."""
    found = {m.start(): m.end() for m in CANDIDATE.finditer(text)}
    low = text.lower()
    for pattern in (ASSIGNED, NAMED) if any(name in low for name in CREDENTIALS) else (ASSIGNED,):
        for m in pattern.finditer(text):
            start, end = m.span(m.lastindex)
            found[start] = max(end, found.get(start, 0))
    return sorted(found.items())


def common_words(docs: DataFrame) -> list[str]:
    """The words that at least one in :data:`RAREST` documents of ``docs`` contains.

    Their number depends on the languages, not on the size of the corpus: it can't exceed
    :data:`RAREST` times the mean number of distinct words of a document.
    """
    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            counts: dict[str, int] = {}
            for text in b["text"]:
                for word in {w for w in WORD.findall((text or "").lower()) if len(w) >= LEAST_LETTERS}:
                    counts[word] = counts.get(word, 0) + 1
            yield pd.DataFrame(list(counts.items()), columns=["word", "docs"])

    counted = docs.select("text").mapInPandas(distinct, "word string, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    least = max(2, docs.count() // RAREST)
    return [r["word"] for r in counted.where(F.col("docs") >= least).select("word").collect()]


@dataclass(frozen=True)
class Dictionary:
    """Known words and the number of letters of the longest."""

    words: frozenset[str]
    longest: int


def covered(candidate: str, known: Dictionary) -> float:
    """Share of ``candidate`` that known words cover, the longest first at each place."""
    low, found = candidate.lower(), 0
    for run in WORD.finditer(low):
        at, end = run.span()
        while at < end:
            size = next((k for k in range(min(known.longest, end - at), LEAST_LETTERS - 1, -1) if low[at:at + k] in known.words), 0)
            found += size
            at += size or 1
    return found / len(low)


def describe(text: str, start: int, end: int, known: Dictionary) -> list[float]:
    """Features of the candidate ``text[start:end]``."""
    found = text[start:end]
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s" for c in found]
    before, after = text[max(0, start - 60):start], text[end:end + 60]
    near = [0.0] * NEIGHBOURS
    earlier = WORD.findall(before.lower())[-4:]
    for word in [*earlier[-2:], *WORD.findall(after.lower())[:1]]:
        near[crc32(word.encode()) % NEIGHBOURS] = 1.0
    return [float(len(found)), *(kinds.count(k) / len(found) for k in "dus"),
            sum(a != b for a, b in zip(kinds, kinds[1:])) / len(found), len(set(found)) / len(found),
            covered(found, known), float(found.count("/")), float(before[-1:] in ("/", ".", "@", ":") or after[:1] in ("/", ".", "@")),
            float(before[-1:] in ("'", '"')), float("=" in before[-4:] or ":" in before[-4:]),
            float(any(name in word for word in earlier for name in CREDENTIALS)), *near]


def candidates(docs: DataFrame, words: list[str]) -> DataFrame:
    """``doc_id, start, length, features`` of every candidate in whole texts; null texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(Dictionary(frozenset(words), max(map(len, words), default=0)))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame([(doc_id, start, end - start, describe(text, start, end, shared.value))
                                for doc_id, text in zip(b["doc_id"], b["text"], strict=True)
                                for start, end in spans(text or "")], columns=["doc_id", "start", "length", "features"])

    return (docs.select(F.col("doc_id").cast("string"), "text")
            .mapInPandas(find, "doc_id string, start int, length int, features array<double>")
            .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)))


def _labelled(found: DataFrame, findings: DataFrame) -> DataFrame:
    """``features, label, id, start`` of the candidates that ``findings`` labels."""
    labels = findings.where("is_secret is not null").select("doc_id", "start", F.col("is_secret").cast("double").alias("label")).distinct()
    return found.join(labels, ["doc_id", "start"]).select("features", "label", F.col("doc_id").cast("string").alias("id"), "start")


def fit_forest(found: DataFrame, findings: DataFrame, max_findings: int = 20_000,
               reviewed: tuple[DataFrame, DataFrame] | None = None) -> RandomForestClassificationModel | None:
    """A forest fitted on candidates that ``findings (doc_id, start, is_secret)`` labels.

    Of secrets and of harmless findings, about half of ``max_findings`` each are used at
    most, chosen by hash. The ``reviewed`` candidates and findings are all used, so kinds
    that the corpus hardly holds are learned from as many examples however large it is.
    Findings with nulls or without a candidate are left out; if they are all of one class,
    there is nothing to learn and the result is None.
    """
    rows = Stage(found.sparkSession, "findings").write(_labelled(found, findings), "labelled")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    size = F.when(F.col("label") == 1, sizes.get(1.0, 1)).otherwise(sizes.get(0.0, 1))
    sample = rows.where(F.pmod(F.xxhash64("id", "start"), size) < max(1, max_findings // 2))
    if reviewed:
        sample = sample.unionByName(_labelled(*reviewed))
    sample = sample.select(array_to_vector("features").alias("features"), "label")
    if sample.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=60, maxDepth=12, seed=1).fit(sample)


def find_secrets(docs: DataFrame, findings: DataFrame, reviewed: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """``doc_id, start, length, probability, is_secret`` of every candidate in ``docs``.

    Offsets count characters. False positives are returned too, with ``is_secret``
    false. ``findings`` labels candidates of ``docs``; ``reviewed`` holds further texts
    and their findings, a bounded number of both, which are only learned from. Without
    labels of both kinds every candidate counts as a secret. Repeated rows are scanned
    like any other, and ids may be of any type.
    """
    words = common_words(docs)
    found = Stage(docs.sparkSession, "secrets").write(candidates(docs, words), "candidates")
    forest = fit_forest(found, findings, reviewed=(candidates(reviewed[0], words), reviewed[1]) if reviewed else None)
    if forest is None:
        scored = found.withColumn("chance", F.lit(1.0))
    else:
        scored = forest.transform(found.withColumn("features", array_to_vector("features"))).withColumn(
            "chance", vector_to_array("probability")[1])
    return scored.select("doc_id", "start", "length", F.col("chance").alias("probability"), (F.col("chance") >= 0.5).alias("is_secret"))
