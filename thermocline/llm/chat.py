"""Chat formatting: one training text per conversation, with its loss mask.

The rows of a conversation are collected as structs and sorted by turn.
Adjacent turns of one role become one message; all of it is built-in Spark SQL
array and string work, with no Python on the executors.

The template::

    <|im_start|>user
    first text<|im_sep|>second text of the same role<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Every control string starts with ``<|``. Roles and texts never contain that
pair: a backslash is put between ``<`` and ``|``, and one more where some stand
there already, so the original text can always be read back.

Defined results: a null role or text is empty; a null turn sorts first; equal
turns sort by role, then text, and repeated rows stay; a null ``conv_id`` is a
conversation of its own; other input columns are ignored; no rows give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.llm.expressions import ranges_of, running

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
LINE = "<|line|>"  # a line feed inside a role
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Keep control strings in a text from acting as control strings."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """Format rows of (conv_id, turn, role, text) as one row per conversation.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: the code point
    ranges ``(start, length)`` of ``formatted``, counted from 1, that a model
    learns to produce. They are the texts of ``learned_role``, without markers.
    """
    said = F.struct(
        F.col("turn").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def role_at(i: Column) -> Column:
        return F.get("turns", i)["role"]

    # What stands before each text: a separator inside a message, else the message's head.
    def before(turn: Column, i: Column) -> Column:
        head = F.concat(F.lit(START), F.replace(escape(turn["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
        return (
            F.when((i > 0) & (role_at(i - 1) == turn["role"]), F.lit(SEP))
            .when(i > 0, F.concat(F.lit(END), head))
            .otherwise(head)
        )

    parts = collected.select(
        "conv_id",
        F.transform(
            "turns",
            lambda t, i: F.struct(
                before(t, i).alias("head"),
                escape(t["text"]).alias("text"),
                (t["role"] == learned_role).alias("learned"),
            ),
        ).alias("parts"),
    )
    joined = F.concat(
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["text"])), ""), F.lit(END)
    )
    sizes = F.transform("parts", lambda p: F.length(p["head"]) + F.length(p["text"]))
    spans = F.zip_with(
        "parts",
        running(sizes, lambda a, b: a + b),
        lambda p, before: F.struct(
            (before + F.length(p["head"]) + 1).alias("start"), F.length(p["text"]).alias("length"), p["learned"].alias("learned")
        ),
    )
    learned = F.transform(F.filter(spans, lambda s: s["learned"]), lambda s: F.struct(s["start"], s["length"]))
    return parts.select("conv_id", joined.alias("formatted"), learned.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order, as (role, text) structs."""

    def turns(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        kept = F.length(message) - F.length(role) - 1 - len(END)
        texts = F.split(F.substring(message, F.length(role) + 2, kept), r"<\|im_sep\|>")
        name = unescape(F.replace(role, F.lit(LINE), F.lit("\n")))
        return F.transform(texts, lambda text: F.struct(name.alias("role"), unescape(text).alias("text")))

    # Nothing stands before the first start marker, and no message is empty.
    messages = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda m: m != "")
    return F.flatten(F.transform(messages, turns))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the parts."""
    return F.array_join(F.transform(ranges_of(formatted, loss_spans), unescape), "")
