"""Formats conversations as training text with a loss mask, and reads them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, NEXT, END = "<|turn|>", "<|next|>", "<|end|>"
#: Turns put together at once; longer conversations are formatted in such sections first.
SECTION = 64


def escape(text: Column) -> Column:
    """``text`` without ``<|``, so that it holds no marker; a tilde starts an escape."""
    return F.replace(F.replace(text, F.lit("~"), F.lit("~0")), F.lit("<|"), F.lit("~1"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("~1"), F.lit("<|")), F.lit("~0"), F.lit("~"))


def _role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("~2"))


def _opening(role: Column) -> Column:
    return F.concat(F.lit(TURN), _role(role), F.lit("\n"))


def _between(before: Column, role: Column) -> Column:
    return F.when(before == role, F.lit(NEXT)).otherwise(F.concat(F.lit(END), _opening(role)))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learned: str = "assistant"
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``segments``.

    Turns are sorted by ``turn`` (ties by role, then text).  Adjacent turns of one role share a
    block: ``<|turn|>role``, a line break, the texts with ``<|next|>`` between them, ``<|end|>``.
    ``segments`` cut ``formatted`` into pieces with a ``loss`` flag, which is true for exactly the
    texts of ``learned``.  Null roles and texts count as empty, a null turn comes first, rows with a
    null conversation form one.  Control strings in texts are escaped and can be read back.
    """
    turns = turns.select(
        F.col(conversation).alias("conversation"),
        F.floor(F.col(turn) / SECTION).alias("section"),
        F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")).alias("said"),
    )
    sections = turns.groupBy("conversation", "section").agg(F.sort_array(F.collect_list("said")).alias("said"))
    said = F.col("said")

    def piece(x: Column, i: Column) -> Column:
        mark = F.when(i > 0, _between(F.get(said, i - 1)["role"], x["role"])).otherwise(F.lit(""))
        return F.array(_segment(mark, F.lit(False)), _segment(escape(x["text"]), x["role"] == learned))

    sections = sections.select(
        "conversation",
        F.struct(
            "section",
            F.get(said, F.lit(0))["role"].alias("first"),
            F.element_at(said, -1)["role"].alias("last"),
            F.flatten(F.transform(said, piece)).alias("segments"),
        ).alias("part"),
    )
    whole = sections.groupBy("conversation").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    parts = F.col("parts")

    def join(x: Column, i: Column) -> Column:
        mark = F.when(i > 0, _between(F.get(parts, i - 1)["last"], x["first"])).otherwise(_opening(x["first"]))
        return F.concat(F.array(_segment(mark, F.lit(False))), x["segments"])

    segments = F.concat(F.flatten(F.transform(parts, join)), F.array(_segment(F.lit(END), F.lit(False))))
    whole = whole.select(F.col("conversation").alias(conversation), F.filter(segments, lambda s: (s["text"] != "") | s["loss"]).alias("segments"))
    return whole.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation was made from."""
    blocks = F.split(formatted, r"<\|end\|>")

    def turns(block: Column) -> Column:
        cut = F.instr(block, F.lit("\n"))
        name = F.replace(F.substring(block, F.lit(len(TURN) + 1), cut - len(TURN) - 1), F.lit("~2"), F.lit("\n"))
        texts = F.split(F.substring(block, cut + 1, F.length(block)), r"<\|next\|>")
        return F.transform(texts, lambda t: F.struct(unescape(name).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turns))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
