"""Chat formatting: conversations as training text with a loss mask.

A formatted conversation is a run of blocks
``<|im_start|>role`` newline ``text<|im_end|>`` newline. Neighbouring turns of one
role share a block, divided by ``<|im_next|>``. Control strings inside roles and
texts are escaped: a backslash is doubled and ``<|`` becomes ``<\\|``, so a text
can't open or close a turn, and :func:`read_turns` restores every turn exactly.

All of it is built-in expressions: turns are collected as structs, sorted, merged
by an array aggregation and concatenated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``, reversibly."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _segments(turns: Column) -> Column:
    """Pieces ``(text, loss)`` of the conversation; ``loss`` marks the assistant's texts."""
    none = F.lit(None).cast("string")
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    start = F.struct(none.alias("role"), F.array().cast("array<struct<text:string,loss:boolean>>").alias("parts"))

    def add(a: Column, t: Column) -> Column:
        opening = F.concat(F.when(a["role"].isNull(), "").otherwise(END), F.lit(START), escape(t["role"]), F.lit("\n"))
        mark = F.when(a["role"] == t["role"], NEXT).otherwise(opening)
        return F.struct(t["role"].alias("role"), F.concat(a["parts"], F.array(
            segment(mark, F.lit(False)), segment(escape(t["text"]), t["role"] == "assistant"))).alias("parts"))

    return F.aggregate("turns", start, add, lambda a: F.concat(a["parts"], F.array(segment(F.lit(END), F.lit(False)))))


def format_conversations(rows: DataFrame) -> DataFrame:
    """``conv_id, formatted, segments``: one row for each conversation.

    ``rows`` has a row for each turn: ``conv_id, turn, role, text``. Turns are
    sorted by ``turn`` (null first), equal ones by role and text, and repeated
    rows are repeated turns. Null roles and texts count as empty, and null is a
    conversation of its own. ``segments`` divides ``formatted`` into pieces and
    marks those that a model is trained on.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", _segments(F.col("turns")).alias("segments"))
            .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation, in order."""
    blocks = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substr(block, F.char_length(role) + 2, F.char_length(block) - F.char_length(role) - 1 - len(END))
        return F.transform(F.split(body, r"<\|im_next\|>"),
                           lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    trained = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(trained, lambda s: unescape(s["text"])), "")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format ``rows`` and describe each conversation as read back from the output."""
    read = format_conversations(rows).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                             loss_text(F.col("segments")).alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
