"""Turning conversations into training text with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings of the template. A message is TURN, its role, TEXT, its
#: texts with MORE between them, and END.
TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"
#: Starts of this template's control strings and of those that tokenizers of
#: other templates react to, with any backslashes behind the first character.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` with one more backslash inside each control string; see :func:`unescape`."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` and ``formatted``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Adjacent turns of one role become one message. ``segments``
    are the pieces of ``formatted`` in order, each with ``loss``: true for the
    assistant's texts, false for all else.

    Turns are sorted by number, then role and text, null first; repeated rows
    are turns of their own. A null role or text counts as empty; turns with a
    null ``conv_id`` form one conversation; an empty table gives an empty result.
    """
    said = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(turn: Column, i: Column) -> Column:
        begin = F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT))
        previous = F.try_element_at("turns", F.greatest(i, F.lit(1)))["role"]
        control = F.when(i == 0, begin).when(previous == turn["role"], MORE).otherwise(F.concat(F.lit(END), begin))
        return F.array(segment(control, F.lit(False)), segment(escape(turn["text"]), turn["role"] == "assistant"))

    closed = F.concat(F.flatten(F.transform("turns", pieces)), F.array(segment(F.lit(END), F.lit(False))))
    return ordered.select("conv_id", closed.alias("segments")).select(
        "conv_id", "segments", F.array_join(F.col("segments.text"), "").alias("formatted")
    )


def read_turns(formatted: Column) -> Column:
    """The turns, as structs of ``role`` and ``text``, read back from formatted text."""

    def texts(message: Column) -> Column:
        parts = F.split(message, r"<\|text\|>")
        role = unescape(parts[0])
        body = F.regexp_replace(parts[1], r"<\|end\|>$", "")
        return F.transform(
            F.split(body, r"<\|more\|>"), lambda text: F.struct(role.alias("role"), unescape(text).alias("text"))
        )

    messages = F.split(formatted, r"<\|turn\|>")
    return F.flatten(F.transform(F.slice(messages, F.lit(2), F.size(messages)), texts))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result.

    ``n_turns`` and ``turns_sha256`` (role, line feed, text, line feed of each
    turn) come from the formatted text, ``loss_chars`` and ``loss_sha256`` from
    the text under the loss mask, unescaped.
    """
    formatted = format_conversations(turns)
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = formatted.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(learned, "").alias("learned"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
