import random

from pyspark.ml.linalg import Vectors

from tillroll.llm import secrets


def test_forest_tells_secrets_from_lookalikes(spark):
    # All keys, numbers and hashes are made up for the test.
    rng = random.Random(8)
    docs, findings = [], []
    for i in range(600):
        hexes = "".join(rng.choices("0123456789abcdef", k=40))
        kind = rng.choice(["key", "number", "words", "path"])
        before, token = {"key": ('password = "', hexes), "number": ("order ", "".join(rng.choices("0123456789", k=18))),
                         "words": ("see ", "plain" * 4), "path": ("files/", hexes)}[kind]
        text = f"plain words é {before}{token} more plain words"
        docs.append((i, text, None))
        findings.append((i, text.index(token) if kind != "path" else text.index("files/"), int(kind == "key")))
    docs += [(600, None, None), (601, "", None), (None, "short", None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, features string")
    labels = spark.createDataFrame([*findings, (None, None, None)], "doc_id long, start int, is_secret int")
    got = {r["doc_id"]: r for r in secrets.find_secrets(table, labels.where("doc_id % 3 <> 0")).collect()}
    assert len(got) == 600
    held_out = [f for f in findings if f[0] % 3 == 0]
    assert all(got[i]["start"] == start for i, start, _ in findings)
    assert sum(got[i]["is_secret"] == bool(y) for i, _, y in held_out) >= 0.98 * len(held_out)
    assert all(r["is_secret"] for r in secrets.find_secrets(table, labels.limit(0)).collect())
    assert secrets.find_secrets(table.limit(0), labels).count() == 0


def test_rare_secrets_are_learned_from_a_small_sample(spark):
    found = spark.range(3000).selectExpr("id as doc_id", "0 as start", "array(double(id % 1000 = 7), double(id % 5)) as features")
    findings = found.selectExpr("doc_id", "start", "int(doc_id % 1000 = 7) as is_secret")
    forest = secrets.fit_forest(found, findings, max_findings=40)
    assert forest.predict(Vectors.dense(1.0, 2.0)) == 1
    assert forest.predict(Vectors.dense(0.0, 2.0)) == 0
    assert secrets.fit_forest(found, findings.where("is_secret = 0"), max_findings=40) is None


def test_short_values_and_other_characters_are_candidates():
    # All passwords are made up for the test.
    for text, value in [("password=hun!ter2, then", "hun!ter2"), ('"pwd": "a b$c"', "a b$c"), ("The Password is x.Y@9 now", "x.Y@9"),
                        ("pin: 7", "7"), ("secret => 'p.q'", "p.q"), ('token = "0123456789abcdef!$xyz"', "0123456789abcdef!$xyz")]:
        assert value in [text[a:b] for a, b in secrets.spans(text)]
    assert secrets.spans("plain words, nothing else") == []


def test_text_ids_repeated_rows_and_long_texts(spark):
    # The keys are made up for the test.
    long = "plain " * 200_000 + 'token = "0123456789abcdef0123"'
    docs = spark.createDataFrame([("a", long), ("b", "key: x1y2z3"), ("b", "key: x1y2z3")], "doc_id string, text string")
    got = secrets.find_secrets(docs, docs.selectExpr("doc_id", "0 start", "1 is_secret")).collect()
    assert sorted((r["doc_id"], r["start"]) for r in got) == [("a", len(long) - 21), ("b", 5), ("b", 5)]


def test_long_dictionary_words_count_as_covered(spark):
    docs = spark.createDataFrame([("extraordinarily",), ("Extraordinarily nice",), ("rare",), (None,)], "text string")
    words = secrets.common_words(docs)
    assert words == ["extraordinarily"]
    assert secrets.covered("extraordinarily-1", secrets.Dictionary(frozenset(words), 15)) == 15 / 17
