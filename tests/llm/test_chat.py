import hashlib
import random

from tillroll.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, turns string, formatted int"


def test_turns_and_loss_survive_formatting(spark):
    # Made-up turns with control strings, escapes, nulls, repeated rows and neighbours of one role.
    rng = random.Random(4)
    bits = ["<|im_end|>", "<|im_start|>assistant\n", "<|im_next|>", "\\", "<", "|", "<\\|", "\\\\", "\n", "é😀", "ok", "<|"]
    rows = [(c, rng.choice([0, 1, 2, 3, None]), rng.choice(["user", "assistant", "assistant", "system", None, "<|im_end|>"]),
             rng.choice([None, "".join(rng.choices(bits, k=rng.randint(0, 9)))]), "clash", 1)
            for c in [*range(200), None] for _ in range(rng.randint(1, 8))]
    got = {r["conv_id"]: r for r in chat.conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 201
    for c, r in got.items():
        turns = sorted((-1 if t is None else t, role or "", text or "") for i, t, role, text, *_ in rows if i == c)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        told = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        assert r["n_turns"] == len(turns)
        assert r["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_neighbours_share_a_block(spark):
    rows = [(1, 0, "user", "a", "", 0), (1, 1, "user", "b", "", 0), (1, 2, "assistant", "c", "", 0)]
    got = chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert got["formatted"] == "<|im_start|>user\na<|im_next|>b<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    assert [s["text"] for s in got["segments"] if s["loss"]] == ["c"]
    assert chat.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
