import math
import random
from collections import Counter

from tillroll.llm import language

SCHEMA = "doc_id long, text string, n_words string"


def test_losses_match_plain_counts(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("red green blue one two three".split(), k=rng.randint(1, 30))) for _ in range(60)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    target = spark.createDataFrame([(i,) for i in [*range(0, 60, 3), 0, None, 999]], "doc_id long")
    got = {r["doc_id"]: r for r in language.cross_entropy_difference(docs, target).collect()}
    assert len(got) == len(texts)

    def loss(words, corpus):
        single, pairs = Counter(w for t in corpus for w in t), Counter(p for t in corpus for p in zip(t, t[1:]))
        chance = lambda w: (single[w] + 1) / (sum(single.values()) + vocabulary)
        total = -math.log(chance(words[0]))
        for a, b in zip(words, words[1:]):
            total -= math.log((pairs[a, b] + language.BACKOFF * chance(b)) / (single[a] + language.BACKOFF))
        return total / len(words)

    split = [(t or "").split() for t in texts]
    vocabulary = len({w for t in split for w in t})
    for i, words in enumerate(split):
        assert got[i]["n_words"] == len(words)
        if words:
            assert math.isclose(got[i]["background_loss"], loss(words, split))
            assert math.isclose(got[i]["target_loss"], loss(words, split[0:60:3]))
            assert math.isclose(got[i]["difference"], got[i]["target_loss"] - got[i]["background_loss"])
    assert got[61]["difference"] == 0
    assert language.cross_entropy_difference(docs.limit(0), target).count() == 0


def test_every_word_and_pair_has_its_own_count(spark, monkeypatch):
    # More words and pairs than a table of a million counters keeps apart; several chunks in a task.
    monkeypatch.setattr(language, "CHUNK_WORDS", 50_000)
    per, n = 500, 1_200
    made = spark.range(n, numPartitions=3).selectExpr(
        "id as doc_id", f"array_join(transform(sequence(0, {per - 1}), i -> concat('w', id * {per} + i)), ' ') as text")
    got = language.cross_entropy_difference(made, made.where("doc_id < 10")).collect()
    assert len(got) == n
    words, wanted = n * per, 10 * per

    def loss(count, total):
        single = (count + 1) / (total + words)
        return -(math.log(single) + (per - 1) * math.log((count + language.BACKOFF * single) / (count + language.BACKOFF))) / per

    for r in got:
        assert math.isclose(r["background_loss"], loss(1, words))
        assert math.isclose(r["target_loss"], loss(int(r["doc_id"] < 10), wanted))
