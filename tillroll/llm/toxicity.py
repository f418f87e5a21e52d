"""Toxic spans by a linear-chain conditional random field (CRF).

Every word of a text is tagged toxic or not. A tag depends on the word, through
weights of its hashed beginnings of several lengths, and on the neighbouring
tags. Forward-backward gives each word's probability of being toxic; the largest
is the document's score, and the words above one half are its offending spans.

Labels are known for documents only, so the tags to learn from come first: a
word beginning counts as toxic if it occurs in toxic documents in so many
different contexts, and hardly ever in others, that chance can't explain it.
Counting contexts instead of documents makes copies of a document count once.

A chain has :data:`CHAIN` words, so many chains are computed together in numpy.
Fitting runs in one task on at most ``max_docs`` labelled documents; the weights
have a fixed size and are broadcast, and scoring is one pass without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tillroll.llm.hashing import WORD_OR_SYMBOLS, mix, pieces
from tillroll.llm.labelled import labelled_texts

CHAIN = 64
BITS = 18
#: Lengths in bytes of the word beginnings that have weights; the whole word has one too.
BEGINNINGS = (4, 5, 7)
#: A task forgets the scores of words it has seen beyond so many.
CACHED_WORDS = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` of word beginnings, then the bias; ``transitions`` between tags, as factors."""

    weights: np.ndarray
    transitions: np.ndarray


def slots(word: bytes) -> list[int]:
    """Weights that belong to ``word``."""
    return [crc32(word) >> 32 - BITS, *(crc32(word[:k], k) >> 32 - BITS for k in BEGINNINGS)]


def chains(values: np.ndarray, empty: float) -> np.ndarray:
    """``values`` as rows of :data:`CHAIN`, the last filled up with ``empty``."""
    rows = -(-len(values) // CHAIN)
    padded = np.full(rows * CHAIN, empty, values.dtype)
    padded[:len(values)] = values
    return padded.reshape(rows, CHAIN)


def marginals(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each chain of ``scores``: the probability that each word is toxic, and the
    expected number of each transition between neighbouring tags."""
    odds = np.exp(np.clip(scores, -30, 30))
    n, length = odds.shape
    local = np.stack([np.ones_like(odds), odds], axis=2)
    forward, backward = np.empty((length, n, 2)), np.ones((length, n, 2))
    forward[0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        reached = (forward[t - 1] @ transitions) * local[:, t]
        forward[t] = reached / reached.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        rest = (backward[t + 1] * local[:, t + 1]) @ transitions.T
        backward[t] = rest / rest.sum(axis=1, keepdims=True)
    both = forward * backward
    toxic = (both[..., 1] / both.sum(axis=2)).T
    after = backward[1:] * local.transpose(1, 0, 2)[1:]
    pairs = forward[:-1, :, :, None] * transitions * after[:, :, None, :]
    return toxic, (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))


def toxic_words(words: np.ndarray, toxic: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each word of ``table`` (its slots), whether one of its beginnings is toxic.

    ``words`` numbers the words of all documents in a row, and ``toxic`` tells
    whether their documents are labelled so.
    """
    context = mix(np.roll(words, 1), np.roll(words, -1))
    base = min(max(toxic.mean(), 1e-3), 0.5) if len(words) else 0.5
    found = np.zeros(len(table), bool)
    for column in table.T:
        counts = []
        for part in (toxic, ~toxic):
            slot = column[words[part]]
            _, first = np.unique(mix(context[part], slot), return_index=True)
            counts.append(np.bincount(slot[first], minlength=1 << BITS))
        bad, good = counts
        enough = math.log(20 * max(np.count_nonzero(bad), 1)) / math.log(1 / base)
        found |= ((bad >= enough) & (bad >= 9 * good))[column]
    return found


def fit_crf(texts: list[str], labels: list[int], *, epochs: int = 6, rate: float = 0.5) -> ToxicityModel:
    """Tag the words of labelled texts and fit the CRF to the tags."""
    numbers: dict[bytes, int] = {}
    docs = [np.array([numbers.setdefault(w, len(numbers)) for w in WORD_OR_SYMBOLS.findall(t.encode().lower())], np.int64)
            for t in texts]
    weights, transitions = np.zeros((1 << BITS) + 1), np.zeros((2, 2))
    weights[-1] = -4.0
    if not numbers:
        return ToxicityModel(weights.astype(np.float32), np.exp(transitions))
    table = np.array([slots(w) for w in numbers], np.int64)
    of_toxic = np.repeat(np.array(labels, bool), [len(d) for d in docs])
    bad = toxic_words(np.concatenate(docs), of_toxic, table)
    table = np.vstack([np.hstack([table, np.full((len(table), 1), 1 << BITS)]), np.full((1, table.shape[1] + 1), 1 << BITS)])
    rows = np.concatenate([chains(d, len(numbers)) for d in docs if len(d)])
    tags = np.concatenate([chains(bad[d] & bool(label), False) for d, label in zip(docs, labels, strict=True) if len(d)])
    order = np.random.default_rng(1).permutation(len(rows))
    seen, seen_moves = np.full(len(weights), 1e-6), np.full((2, 2), 1e-6)
    for _ in range(epochs):
        for at in np.array_split(order, len(order) // 256 + 1):
            used, truth = table[rows[at]], tags[at].astype(np.int64)
            found, moves = marginals(weights[used].sum(axis=2), np.exp(transitions))
            error = np.broadcast_to(((found - truth) * (rows[at] < len(numbers)))[..., None], used.shape)
            slope = np.bincount(used.ravel(), error.ravel(), len(weights)) + 1e-4 * weights
            real = np.bincount((2 * truth[:, :-1] + truth[:, 1:]).ravel(), minlength=4).reshape(2, 2)
            seen += slope * slope
            seen_moves += (moves - real) ** 2
            weights -= rate * slope / np.sqrt(seen)
            transitions -= rate * (moves - real) / np.sqrt(seen_moves)
    return ToxicityModel(weights.astype(np.float32), np.exp(np.clip(transitions, -8, 8)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, label: str = "toxic", max_docs: int = 10_000) -> ToxicityModel:
    """Fit on the documents that ``labels`` marks, at most ``max_docs`` of them.

    Null texts count as empty, and rows of ``labels`` with nulls are left out.
    Without toxic examples every score is near 0.
    """
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = sorted(x for b in batches for x in b.itertuples(index=False, name=None))
        model = fit_crf([t for *_, t in rows], [y for _, y, _ in rows])
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "transitions": [model.transitions.tobytes()]})

    found = (labelled_texts(docs, labels, label, max_docs).repartition(1)
             .mapInPandas(fit, "weights binary, transitions binary").first())
    if found is None:
        return fit_crf([], [])
    return ToxicityModel(np.frombuffer(found[0], np.float32), np.frombuffer(found[1]).reshape(2, 2))


class _Scores(dict):
    """Score of each word, computed when first asked for."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        self[word] = score = float(self.weights[slots(word)].sum() + self.weights[-1])
        return score


def _spans(text: str, data: bytes, toxic: np.ndarray) -> list[dict]:
    """Character offsets of the words that ``toxic`` marks."""
    found = [m.span() for m, bad in zip(WORD_OR_SYMBOLS.finditer(data), toxic, strict=False) if bad]
    raw, at, chars, spans = text.encode("utf-8", "replace"), 0, 0, []
    for start, end in found:
        chars += len(raw[at:start].decode("utf-8", "ignore"))
        length = len(raw[start:end].decode("utf-8", "ignore"))
        spans.append({"start": chars, "length": length})
        at, chars = end, chars + length
    return spans


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column | str) -> Column:
    """Column ``(score, spans)``: the document's score, 0 to 1, and its toxic words as
    ``(start, length)`` in characters. Null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @pandas_udf("score double, spans array<struct<start:int,length:int>>")
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        known = _Scores(model.weights)
        nothing = 1 / (1 + math.exp(-float(model.weights[-1])))
        for texts in batches:
            rows = []
            for t in texts:
                data = (t or "").encode("utf-8", "replace").lower()
                parts = [np.fromiter(map(known.__getitem__, WORD_OR_SYMBOLS.findall(p)), np.float64) for p in pieces(data)]
                scores = np.concatenate(parts)
                if len(known) > CACHED_WORDS:
                    known.clear()
                if not len(scores):
                    rows.append((nothing, []))
                    continue
                # A chain whose words all score far below zero has no toxic word.
                found = chains(scores, -30.0)
                toxic = np.zeros_like(found)
                near = found.max(axis=1) > -12
                if near.any():
                    toxic[near] = marginals(found[near], model.transitions)[0]
                toxic = toxic.ravel()[:len(scores)]
                rows.append((float(toxic.max()), _spans(t, data, toxic >= 0.5) if toxic.max() >= 0.5 else []))
            yield pd.DataFrame(rows, columns=["score", "spans"])

    return tag(F.col(text) if isinstance(text, str) else text)
