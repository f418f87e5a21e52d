import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import bpe

SCHEMA = "doc_id long, text string, token_ids string"


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary()


def odd_texts():
    """Texts made up for the test, from characters that are hard to split."""
    rng = random.Random(5)
    alphabet = [*"ab 1²é漢 \n\t\r\x85 　'sdlrevmt!?<|>\x1ć\U0001f600\x00", "՘", "࢏", "<|endoftext|>", " the", "  "]
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(3_000)]


@pytest.mark.parametrize("block, part", [(8_000_000, 1 << 20), (500, 40)])
def test_ids_and_texts_match_the_library(spark, vocabulary, monkeypatch, block, part):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", block)
    monkeypatch.setattr(bpe, "PART_CHARS", part)
    texts = [*odd_texts(), None, "", "word " * 30_000, "x" * 5_000, " " * 999 + "a"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], None), (None, "no id", None)]
    encoded = bpe.encode(spark.createDataFrame(rows, SCHEMA).repartition(3), vocabulary, decoded=True)
    got = encoded.select("*", bpe.decode(spark, "token_ids", vocabulary).alias("text")).collect()
    assert len(got) == len(rows)
    library = Tokenizer.from_str(vocabulary)
    known = {None: "no id"} | dict(enumerate(texts))
    for r in got:
        ids = library.encode(known[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == ids
        assert r["n_tokens"] == len(ids)
        assert r["decoded"] == r["text"] == library.decode(ids, skip_special_tokens=False) == (known[r["doc_id"]] or "")


def test_incomplete_characters_decode_as_in_the_library(spark, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    rng = random.Random(3)
    rows = [rng.choices(range(50_257), k=6) for _ in range(300)]
    df = spark.createDataFrame([(np.array(r, "<u4").tobytes(),) for r in rows], "token_ids binary")
    got = df.select(bpe.decode(spark, "token_ids", vocabulary).alias("text")).collect()
    assert [r["text"] for r in got] == [library.decode(r, skip_special_tokens=False) for r in rows]


def test_empty_table(spark, vocabulary):
    assert bpe.encode(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0


def test_long_texts_split_alike_in_parts(vocabulary, monkeypatch):
    texts = odd_texts() + ["some plain words,  in   a row\n" * 9]
    whole = [[w for words in bpe.split_words(t, vocabulary) for w in words] for t in texts]
    monkeypatch.setattr(bpe, "PART_CHARS", 8)
    assert whole == [[w for words in bpe.split_words(t, vocabulary) for w in words] for t in texts]
