"""Language-model scores: which documents read like a target corpus.

Two word-pair models are counted, one on the documents marked as the target and
one on all documents. They are matched: same vocabulary, same order, same
smoothing. For each word, the difference of the models' losses tells which
explains it better; the mean over a document is its cross-entropy difference, and
the lower it is, the closer the document is to the target.

Every word and every pair has a count of its own, so the models grow with the
corpus and no task holds one whole. Documents are gathered into chunks. A chunk
asks for the counts of its distinct n-grams, each at the task that adds up that
range of n-grams, and scores its documents with the answers. A frequent n-gram is
asked for once by each chunk, so it weighs no more than a rare one. N-grams are
told apart by 63-bit hashes: among a billion of them, a clash is expected in one
corpus of twenty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hashing import WORD_OR_SYMBOLS, mix, pieces

#: Pseudo-counts that a pair takes from the single word's probability.
BACKOFF = 4.0
#: A chunk is closed when it has so many words.
CHUNK_WORDS = 1 << 21
#: Rows that a task hands over at once.
ROWS = 500

ASKED = "chunk long, part int, doc_ids array<string>, words array<binary>, grams binary, counts array<binary>"
ANSWERED = "chunk long, part int, doc_ids array<string>, words array<binary>, counts array<binary>, totals array<long>"


def long_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the lower-cased words and symbol runs of ``text``, in order."""
    data = text.lower().encode("utf-8", "replace")
    return np.concatenate([pd.util.hash_array(np.array(WORD_OR_SYMBOLS.findall(p), object), categorize=False) for p in pieces(data)])


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte: first all lowest bytes, last all highest."""
    return zlib.compress(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    """The numbers that :func:`pack` was given."""
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def n_grams(known: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of a chunk, and where its words and pairs are among them.

    ``known`` are the chunk's distinct words, ``at`` the place in it of each word of
    the text, and ``sizes`` the words of each document. Returned are the sorted
    hashes, odd for words and even for pairs; the place of each word; the words
    that follow another in their document; and the place of the pair each ends.
    """
    first = np.zeros(len(at), bool)
    first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    follows = np.flatnonzero(~first)
    pairs, pair_at = np.unique(at[follows - 1] * len(known) + at[follows], return_inverse=True)
    before, after = np.divmod(pairs, max(1, len(known)))
    grams = np.concatenate([mix(known, 3) | np.uint64(1), mix(known[before], known[after]) & ~np.uint64(1)])
    order = np.argsort(grams)
    place = np.empty(len(grams), np.int64)
    place[order] = np.arange(len(grams))
    return grams[order], place[at], follows, place[len(known) + pair_at]


def ask(ids: list, texts: list[np.ndarray], is_target: list[bool], chunk: int, parts: int) -> pd.DataFrame:
    """A row for each range of n-grams: those of the chunk, and how often it and its target documents have them."""
    sizes = np.array([len(t) for t in texts])
    known, at, often = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    order = np.argsort(-often)  # frequent words get small numbers, which pack well
    known, at = known[order], np.argsort(order)[at]
    grams, words, follows, pairs = n_grams(known, at, sizes)
    wanted = np.repeat(np.array(is_target, bool), sizes)
    counts = [np.bincount(np.concatenate(x), minlength=len(grams)) for x in ([words, pairs], [words[wanted], pairs[wanted[follows]]])]
    cuts = np.searchsorted((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1).astype(np.uint64))
    rows = [(chunk, k, None, None, pack(np.diff(grams[a:b], prepend=np.uint64(0))), [pack(c[a:b]) for c in counts])
            for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    rows[chunk % parts] = (*rows[chunk % parts][:2], ids, [pack(x) for x in (known, at, sizes)], *rows[chunk % parts][4:])
    return pd.DataFrame(rows, columns=["chunk", "part", "doc_ids", "words", "grams", "counts"])


def answer(asked: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The counts in the whole corpus of what each row asks for, from all rows of a range.

    ``totals`` are the range's distinct words, and all words and target words in it.
    """
    lists = [np.cumsum(unpack(g), dtype=np.uint64) for g in asked["grams"]]
    grams, place = np.unique(np.concatenate(lists), return_inverse=True)
    sums = [np.bincount(place, np.concatenate([unpack(c[k]) for c in asked["counts"]]), len(grams)).astype(np.int64) for k in (0, 1)]
    is_word = grams & np.uint64(1) == 1
    totals = [int(is_word.sum()), *(int(s[is_word].sum()) for s in sums)]
    ends = np.cumsum([len(x) for x in lists])
    for i in range(0, len(asked), ROWS):
        some = asked.iloc[i:i + ROWS][["chunk", "part", "doc_ids", "words"]]
        found = [[pack(s[place[end - len(x):end]]) for s in sums] for x, end in zip(lists[i:i + ROWS], ends[i:i + ROWS])]
        yield some.assign(counts=found, totals=[totals] * len(some))


def score(answered: list[tuple]) -> pd.DataFrame:
    """Words and mean losses, in nats a word, of a chunk's documents, from its answers in the order of their ranges."""
    ids, packed = next((r.doc_ids, r.words) for r in answered if r.doc_ids is not None)
    known, at, sizes = map(unpack, packed)
    sizes = sizes.astype(np.int64)
    _, words, follows, pairs = n_grams(known, at.astype(np.int64), sizes)
    vocabulary, *totals = np.sum([r.totals for r in answered], axis=0)
    found = {"doc_id": list(ids), "n_words": sizes}
    document = np.repeat(np.arange(len(sizes)), sizes)
    for k, name in enumerate(("background_loss", "target_loss")):
        counts = np.concatenate([unpack(r.counts[k]) for r in answered]).astype(np.float64)
        single = (counts[words] + 1) / (totals[k] + vocabulary)
        chance = single.copy()
        chance[follows] = (counts[pairs] + BACKOFF * single[follows]) / (counts[words[follows - 1]] + BACKOFF)
        found[name] = np.bincount(document, -np.log(chance), len(sizes)) / np.maximum(sizes, 1)
    return pd.DataFrame(found)


def compressed(docs: DataFrame) -> DataFrame:
    """``docs (doc_id, text)`` with texts as compressed UTF-8, which take less room when they are shuffled."""
    def shrink(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.assign(text=[zlib.compress((t or "").encode("utf-8", "replace")) for t in b["text"]])

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(shrink, "doc_id string, text binary")


def language_scores(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss`` of ``docs (doc_id, text, is_target)``.

    Texts are :func:`compressed`. Null and empty texts have 0 in each. Rows must come in the same order when a
    task is repeated, since chunks are numbered as they are filled.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, size = TaskContext.get().partitionId() << 24, 0
        ids, texts, marks = [], [], []
        for b in batches:
            for doc_id, text, is_target in zip(b["doc_id"], b["text"], b["is_target"], strict=True):
                ids.append(doc_id)
                texts.append(long_hashes(zlib.decompress(text).decode()))
                marks.append(is_target)
                size += len(texts[-1])
                if size >= CHUNK_WORDS:
                    yield ask(ids, texts, marks, chunk, parts)
                    chunk, size, ids, texts, marks = chunk + 1, 0, [], [], []
        if ids:
            yield ask(ids, texts, marks, chunk, parts)

    def answered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if rows := list(batches):
            yield from answer(pd.concat(rows, ignore_index=True))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        for b in batches:
            for row in b.itertuples(index=False):
                rows.append(row)
                if len(rows) == parts:  # each chunk has asked every range
                    yield score(rows)
                    rows = []

    return (docs.mapInPandas(asked, ASKED).repartitionById(parts, F.col("part")).mapInPandas(answered, ANSWERED)
            .repartitionById(parts, F.expr(f"cast(((chunk >> 24) + (chunk & 16777215)) % {parts} as int)"))
            .sortWithinPartitions("chunk", "part")
            .mapInPandas(scored, "doc_id string, n_words long, target_loss double, background_loss double"))


def cross_entropy_difference(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, difference`` of every row of ``docs``.

    ``target`` lists the ``doc_id`` of the documents to resemble; nulls and
    repeats in it don't matter. Without any, the target model knows nothing but
    the vocabulary and the differences have no meaning. Other columns are not read.
    """
    wanted = target.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).cast("string").alias("__id")).where("__id is not null").distinct()
    # The list grows with the corpus, so the plan is a merge join at any size.
    marked = (compressed(docs).join(wanted.hint("merge"), F.col("doc_id") == F.col("__id"), "left")
              .select("doc_id", "text", F.col("__id").isNotNull().alias("is_target"))
              .sortWithinPartitions("doc_id", F.xxhash64("text")))
    return (language_scores(marked).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
            .withColumn("difference", F.col("target_loss") - F.col("background_loss")))
