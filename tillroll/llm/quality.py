"""Quality classifier: hashed word n-grams, logistic regression, FTRL updates.

A text becomes its words, symbol runs and neighbouring pairs, each hashed to
one of ``2**bits`` weights and valued by the root of its share of the text. Logistic regression is fitted with
follow-the-regularised-leader updates (FTRL-Proximal), whose L1 term keeps most
weights at zero. A score is a sparse dot product of the text's slots with the
weights.

The labelled texts are featurised in parallel; the updates are sequential by
nature and run in one task over at most ``max_docs`` documents. The fitted
weights have a fixed size (4 bytes for each slot), so they are broadcast, and
scoring is one pass over the documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tillroll.llm.hashing import mix, word_hashes
from tillroll.llm.labelled import labelled_texts

#: Stands for any word that repeats the word before it.
_AGAIN = 0xA6A17


@dataclass(frozen=True)
class QualityModel:
    """``weights`` has one value for each slot, then the intercept."""

    weights: np.ndarray
    bits: int


def features(text: str | None, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the words, pairs and word repeats of ``text``, and their values.

    The values form a vector of length 1; an empty text has no features.
    """
    words = word_hashes(text)
    if not len(words):
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    pairs = mix(words[:-1], words[1:])
    pairs[words[:-1] == words[1:]] = _AGAIN
    found = np.concatenate([mix(words, 1), mix(pairs, 2)]) >> np.uint64(64 - bits)
    slots, counts = np.unique(found, return_counts=True)
    return slots.astype(np.int32), np.sqrt(counts / len(found)).astype(np.float32)


def probability(weights: np.ndarray, slots: np.ndarray, values: np.ndarray) -> float:
    """Logistic of the sparse dot product and the intercept."""
    total = float(weights[-1]) + float(weights[slots] @ values)
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def fit_ftrl(examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int], bits: int, *,
             epochs: int = 6, alpha: float = 1.5, beta: float = 1.0, l1: float = 0.02,
             l2: float = 0.1) -> np.ndarray:
    """Weights after ``epochs`` passes of FTRL-Proximal over the examples in order."""
    size = (1 << bits) + 1
    z, n, w = (np.zeros(size) for _ in range(3))
    for _ in range(epochs):
        for (slots, values), label in zip(examples, labels, strict=True):
            at, x = np.append(slots, size - 1), np.append(values, 1.0)
            zs, ns = z[at], n[at]
            shrink = np.where(at == size - 1, 0.0, l1)
            ws = np.where(np.abs(zs) <= shrink, 0.0,
                          -(zs - np.sign(zs) * shrink) / ((beta + np.sqrt(ns)) / alpha + l2))
            error = 1 / (1 + np.exp(-np.clip(ws @ x, -35, 35))) - label
            gradient = error * x
            grown = ns + gradient * gradient
            z[at] = zs + gradient - (np.sqrt(grown) - np.sqrt(ns)) / alpha * ws
            n[at], w[at] = grown, ws
    return w.astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, *, label: str = "quality", bits: int = 20,
                max_docs: int = 20_000) -> QualityModel:
    """Fit on the documents that ``labels`` marks, at most ``max_docs`` of them.

    Null texts count as empty, and rows of ``labels`` with nulls are left out.
    Without labelled documents every weight is zero and every score 0.5.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [features(t, bits) for t in b["text"]]
            yield pd.DataFrame({"rank": b["rank"], "label": b["label"],
                                "slots": [s.tobytes() for s, _ in found],
                                "vals": [v.tobytes() for _, v in found]})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [x for b in batches for x in b.itertuples(index=False, name=None)]
        rows.sort()
        weights = fit_ftrl([(np.frombuffer(s, np.int32), np.frombuffer(v, np.float32)) for _, _, s, v in rows],
                           [label for _, label, _, _ in rows], bits)
        yield pd.DataFrame({"weights": [weights.tobytes()]})

    sample = labelled_texts(docs, labels, label, max_docs)
    fitted = (sample.mapInPandas(encode, "rank long, label int, slots binary, vals binary")
              .repartition(1).mapInPandas(fit, "weights binary").collect())
    weights = np.frombuffer(fitted[0][0], np.float32) if fitted else np.zeros((1 << bits) + 1, np.float32)
    return QualityModel(weights, bits)


def quality_score(spark: SparkSession, model: QualityModel, text: Column | str) -> Column:
    """Score column, 0 to 1: how likely a text is labelled 1. Null counts as empty."""
    shared, bits = spark.sparkContext.broadcast(model.weights), model.bits

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = shared.value
        for texts in batches:
            yield pd.Series([probability(weights, *features(t, bits)) for t in texts], dtype="float64")

    return score(F.col(text) if isinstance(text, str) else text)
