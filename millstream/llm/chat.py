"""Chat conversations as training text, with the parts that count towards the loss.

A message reads ``<|im_start|>role<|im_sep|>text<|im_end|>``; adjacent turns of
one role form one message, their texts joined by ``<|im_turn|>``. Inside roles
and texts every ``<|`` gets a backslash between its characters (one more, if
there are some), so that control strings appear only where the template puts
them and the original text can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, TURN, END = "<|im_start|>", "<|im_sep|>", "<|im_turn|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): conv_id and ``segments``.

    ``segments`` is an array of (text, loss): the texts in order are the
    training text, and ``loss`` marks those of ``trained_role``, without the
    control strings around them. Turns are ordered by number, null first; turns
    with equal numbers by role and text. Repeated rows are turns of their own.
    A null role or text is empty; rows without a conv_id form a conversation.
    Other columns are left out.
    """
    texts = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    collected = turns.groupBy("conv_id").agg(F.collect_list(F.struct("turn", *texts)).alias("turns"))
    ordered = collected.select("conv_id", F.sort_array("turns").alias("turns"))

    def of_turn(turn: Column, i: Column) -> Column:
        before = F.get(F.col("turns"), i - 1)["role"]
        opened = F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(START), escape(turn["role"]), F.lit(SEP))
        control = F.when(before == turn["role"], F.lit(TURN)).otherwise(opened)
        return F.array(
            F.struct(control.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == trained_role).alias("loss")),
        )

    last = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    return ordered.select("conv_id", F.concat(F.flatten(F.transform("turns", of_turn)), last).alias("segments"))


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """The original text under the loss mask."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns, as an array of (role, text), that a training text was made from."""

    def of_message(message: Column) -> Column:
        parts = F.split(message, rf"\Q{SEP}\E", 2)
        return F.transform(
            F.split(parts[1], rf"\Q{TURN}\E"),
            lambda t: F.struct(unescape(parts[0]).alias("role"), unescape(t).alias("text")),
        )

    messages = F.filter(F.split(text, rf"\Q{START}\E"), lambda m: m != "")
    return F.flatten(F.transform(messages, lambda m: of_message(F.substring_index(m, END, 1))))
