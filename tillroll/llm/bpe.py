"""Byte-level BPE encoding and decoding through a table of distinct words.

BPE never merges across words, and most words of a corpus are repeats. So:

1. *Split.* Texts are split into words, in blocks of documents. A block keeps
   its documents as a sequence of word numbers and lists each of its distinct
   words once.
2. *Encode.* The blocks' word lists are shuffled by word, so each distinct word
   of the whole corpus is encoded exactly once.
3. *Join back.* The ids return to their blocks, where each position of a
   document takes the ids of its word.

Only word lists, word numbers and ids are shuffled, never texts. A frequent word
counts once for each block, so no key is hot. Decoding looks up every id in the
table of pieces, whose size the vocabulary fixes, and joins the bytes.

The ids equal those of the ``tokenizers`` library for byte-level BPE files with
its standard split pattern; strings of added tokens, such as ``<|endoftext|>``,
become those tokens.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tillroll.llm.staging import Stage

#: A block holds documents of about so many characters.
BLOCK_CHARS = 6_000_000
#: One group of the distinct-word table for so many documents.
DOCS_PER_GROUP = 2_000
#: A longer text is split part by part.
PART_CHARS = 1 << 20

#: The split pattern of byte-level BPE vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A word always begins at such a space.
_CUT = regex.compile(r"(?<=\S) (?=\S)")
#: Separates packed words; this byte never occurs in UTF-8.
_END = b"\xff"


def read_vocabulary(path: str | None = None) -> str:
    """JSON text of the tokenizer file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the executor runs one task for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


@lru_cache(maxsize=1)
def _unassigned() -> frozenset[str]:
    """Characters that are letters or digits only in newer versions of Unicode."""
    newer = regex.compile(r"[\p{L}\p{N}]")
    return frozenset(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn" and newer.match(c))


def split_words(text: str, vocabulary: str) -> Iterator[list[str]]:
    """The words of ``text`` in order, in lists; joined, they are the text."""
    added = [t["content"] for t in json_added(vocabulary)]
    found = [a for a in added if a in text]
    for part in regex.split("(" + "|".join(map(regex.escape, found)) + ")", text) if found else [text]:
        if part in found:
            yield [part]
        elif not part.isascii() and not _unassigned().isdisjoint(part):
            yield [part[a:b] for _, (a, b) in _tokenizer(vocabulary).pre_tokenizer.pre_tokenize_str(part)]
        else:
            at = 0
            while len(part) - at > PART_CHARS and (cut := _CUT.search(part, at + PART_CHARS)):
                yield WORDS.findall(part[at:cut.start()])
                at = cut.start()
            yield WORDS.findall(part[at:] if at else part)


@lru_cache(maxsize=2)
def json_added(vocabulary: str) -> list[dict]:
    """The added tokens that the vocabulary lists."""
    return json.loads(vocabulary)["added_tokens"]


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers; small ones take little more than a byte."""
    return zlib.compress(np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 6)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Concatenation of the runs ``flat[starts[i] : starts[i] + sizes[i]]`` for i in ``at``."""
    taken = sizes[at]
    ends = np.cumsum(taken)
    return flat[np.repeat(starts[at] - ends + taken, taken) + np.arange(ends[-1] if len(ends) else 0)]


class _Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _block(ids: list, texts: list[str], vocabulary: str, groups: int, block: int) -> pd.DataFrame:
    """Rows of one block: its documents as word numbers (group -1), then its words by group."""
    numbers = _Numbers()
    counts, codes = [], []
    for text in texts:
        found = [np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words))
                 for words in split_words(text, vocabulary)]
        counts.append(sum(map(len, found)))
        codes += found
    codes = np.concatenate(codes) if codes else np.zeros(0, np.uint32)
    common = np.argsort(-np.bincount(codes, minlength=len(numbers)), kind="stable")  # frequent words get small numbers
    rank = np.empty(len(common), np.uint32)
    rank[common] = np.arange(len(common))
    words = list(numbers)
    words = [words[i].encode() for i in common]
    group = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % groups
    order = np.argsort(group, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if words else []
    packed = [zlib.compress(_END.join(words[i] for i in p), 6) for p in parts]
    return pd.DataFrame({
        "block": block, "group": [-1, *(int(group[p[0]]) for p in parts)],
        "ids": [ids, *[None] * len(parts)], "counts": [counts, *[None] * len(parts)],
        "numbers": [_pack(rank[codes]), *(_pack(np.diff(p, prepend=0)) for p in parts)],
        "words": [None, *packed]})


def encode(docs: DataFrame, vocabulary: str, *, decoded: bool = False) -> DataFrame:
    """Token ids of every whole text: ``doc_id, n_tokens, token_ids``.

    With ``decoded``, the column ``decoded`` follows: the text read back from the
    ids, as :func:`decode` gives it, but without passing the ids to other workers.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers, the
    usual layout of training files. Null texts count as empty and have no ids.
    Every row gives a row, also when ids repeat or are null. Other columns of
    ``docs`` are not read.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    table = spark.sparkContext.broadcast(pieces(vocabulary)) if decoded else None
    groups = docs.count() // DOCS_PER_GROUP + 1

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held, ids, texts = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id)
                texts.append(text)
                held += len(text)
                if held >= BLOCK_CHARS:
                    yield _block(ids, texts, shared.value, groups, block)
                    block, held, ids, texts = block + 1, 0, [], []
        if ids:
            yield _block(ids, texts, shared.value, groups, block)

    def encode_words(rows: pd.DataFrame) -> pd.DataFrame:
        numbers, tokenizer = _Numbers(), _tokenizer(shared.value)
        used = [np.fromiter(map(numbers.__getitem__, zlib.decompress(w).split(_END)), np.int64)
                for w in rows["words"]]
        distinct = [w.decode() for w in numbers]
        found = [e.ids for i in range(0, len(distinct), 10_000)
                 for e in tokenizer.encode_batch(distinct[i:i + 10_000], add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, sizes.sum())
        starts = np.cumsum(sizes) - sizes
        return pd.DataFrame({"block": rows["block"], "numbers": rows["numbers"],
                             "sizes": [_pack(sizes[u]) for u in used],
                             "token_ids": [_pack(_gather(flat, starts, sizes, u)) for u in used]})

    def join_back(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        codes = _unpack(texts["numbers"][0]).astype(np.int64)
        ids, counts = texts["ids"][0], np.asarray(texts["counts"][0], np.int64)
        starts, sizes = np.zeros((2, codes.max(initial=-1) + 1), np.int64)
        flat, at = [], 0
        for numbers, word_sizes, token_ids in zip(words["numbers"], words["sizes"], words["token_ids"], strict=True):
            own, n = np.cumsum(_unpack(numbers)), _unpack(word_sizes).astype(np.int64)
            starts[own], sizes[own] = at + np.cumsum(n) - n, n
            flat.append(_unpack(token_ids))
            at += len(flat[-1])
        flat = np.concatenate(flat) if flat else np.zeros(0, np.uint32)
        ends = np.cumsum(counts)
        found = pd.DataFrame({"doc_id": ids, "token_ids": [
            _gather(flat, starts, sizes, codes[end - n:end]).astype("<u4").tobytes()
            for end, n in zip(ends, counts, strict=True)]})
        if decoded:
            found["decoded"] = pd.Series([_text(r, table.value) for r in found["token_ids"]], dtype=object)
        return found

    source = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    # The word numbers are the largest part. In buckets by block they stay where they are.
    blocks = Stage(spark, "bpe").write_buckets(source.mapInPandas(
        split, "block long, group int, ids array<string>, counts array<long>, numbers binary, words binary"),
        "blocks", "block")
    words = (blocks.where("group >= 0").select("block", "group", "numbers", "words").groupBy("group")
             .applyInPandas(encode_words, "block long, numbers binary, sizes binary, token_ids binary"))
    encoded = (blocks.where("group < 0").select("block", "ids", "counts", "numbers").groupBy("block")
               .cogroup(words.groupBy("block")).applyInPandas(
                   join_back, "doc_id string, token_ids binary" + ", decoded string" * decoded))
    return encoded.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"),
                          (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                          *["decoded"] * decoded)


def pieces(vocabulary: str) -> list[bytes]:
    """The bytes that each id stands for.

    Vocabulary files write bytes as characters: printable Latin-1 bytes as
    themselves, the others in order as the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    described = json.loads(vocabulary)
    table = {i: bytes(byte_of[c] for c in piece) for piece, i in described["model"]["vocab"].items()}
    table |= {t["id"]: t["content"].encode() for t in described["added_tokens"]}
    return [table.get(i, b"") for i in range(max(table) + 1)]


def _text(token_ids: bytes, table: list[bytes]) -> str:
    """The text whose ids are packed in ``token_ids``."""
    return b"".join(map(table.__getitem__, np.frombuffer(token_ids, "<u4").tolist())).decode("utf-8", "replace")


def decode(spark: SparkSession, token_ids: Column | str, vocabulary: str) -> Column:
    """Text of a ``token_ids`` column; incomplete UTF-8 becomes replacement characters."""
    table = spark.sparkContext.broadcast(pieces(vocabulary))

    @pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([None if r is None else _text(r, table.value) for r in rows], dtype=object)

    return text(F.col(token_ids) if isinstance(token_ids, str) else token_ids)
