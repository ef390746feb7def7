"""Chat conversations as training text, with a mask for what a model is to learn.

A template says how turns of each role are marked, which of them are learned, and which turns they
may follow.  These rules make a finite-state machine whose state is the role of the turn before.
Control strings of the template that occur inside a text get a backslash, which reading takes away
again, so a text can never end its turn or pretend to be another one.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "<start>"  # the machine's state before the first turn
BLOCK = 4096  # turn numbers of a conversation that are checked in one task


class Turn(NamedTuple):
    """How the turns of a role are written, whether they are learned, and what they may follow."""

    before: str
    after: str
    learned: bool
    follows: tuple[str, ...]


TEMPLATE = {
    "system": Turn("[SYSTEM] ", " [/SYSTEM]", False, (START,)),
    "user": Turn("[INST] ", " [/INST]", False, (START, "system", "assistant")),
    "assistant": Turn(" ", "</s>", True, ("user",)),
}
# Turns of any other role name it; they are never in order and never learned.
OTHER = Turn("[ROLE] ", "</s>", False, ())
OTHER_NAMED = " [/ROLE] "


def _controls(template: Mapping[str, Turn]) -> list[str]:
    """The control strings of a template, without the spaces around them."""
    marks = [mark.strip() for turn in (*template.values(), OTHER) for mark in (turn.before, turn.after)]
    found = sorted({mark for mark in (*marks, OTHER_NAMED.strip()) if mark})
    firsts = {mark[0] for mark in found}
    if any(firsts & set(mark[1:]) for mark in found):
        raise ValueError("a control string must not contain the first character of one further on")
    return found


def escaped(text: Column, template: Mapping[str, Turn] = TEMPLATE) -> Column:
    """``text`` with a backslash after the first character of each control string.

    Control strings that already have backslashes there get one more, so that none is ambiguous.
    """
    places = (rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in _controls(template))
    return F.regexp_replace(text, "|".join(places), r"\\")


def unescaped(text: Column, template: Mapping[str, Turn] = TEMPLATE) -> Column:
    """What ``escaped`` was given."""
    places = (rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in _controls(template))
    return F.regexp_replace(text, "|".join(places), "")


def in_order(turns: DataFrame, template: Mapping[str, Turn] = TEMPLATE) -> DataFrame:
    """(conv_id, in_order) of each conversation: whether the machine accepts all its turns.

    Only turn numbers and roles are looked at, equal ones once, and a long conversation is split into
    blocks of turn numbers.  The state at the start of a block is the last role of the one before.
    """
    steps = turns.groupBy("conv_id", "turn", "role").agg((F.count("*") > 1).alias("again")).withColumn(
        "block", F.floor(F.coalesce("turn", F.lit(-(2**63))) / BLOCK)
    )
    order = Window.partitionBy("conv_id", "block").orderBy("turn", "role")
    blocks = Window.partitionBy("conv_id").orderBy("block")
    entries = (
        steps.groupBy("conv_id", "block").agg(F.max(F.struct("turn", "role"))["role"].alias("last"))
        .select(F.col("conv_id").alias("of"), F.col("block").alias("at"), F.lag("last", 1, START).over(blocks).alias("entry"))
    )
    states = steps.withColumn("state", F.lag("role").over(order)).join(
        entries, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))
    ).withColumn("state", F.coalesce("state", "entry"))
    accepted = F.lit(False)
    for role, turn in template.items():
        follows_itself = ~F.col("again") | F.lit(role in turn.follows)
        accepted = accepted | ((F.col("role") == role) & F.col("state").isin(*turn.follows) & follows_itself)
    return states.groupBy("conv_id").agg(F.every(accepted).alias("in_order"))


def format_chats(turns: DataFrame, template: Mapping[str, Turn] = TEMPLATE) -> DataFrame:
    """Each turn as marked text segments, and whether its conversation is in order.

    ``turns`` needs the columns conv_id, turn, role and text; others are ignored.  A NULL role or text
    is empty, and rows with a NULL conv_id are one conversation.  Returns conv_id, turn, role, ``segments`` (text, learned) and ``in_order``.  A
    conversation's text is that of its segments by turn, then role, then text; NULL turns come first.
    Conversations that are out of order are formatted too.  Repeated rows are turns of their own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))

    def written(turn: Turn, before: Column) -> Column:
        parts = (before, False), (escaped(F.col("text"), template), turn.learned), (F.lit(turn.after), False)
        return F.array(*(F.struct(part.alias("text"), F.lit(learned).alias("learned")) for part, learned in parts))

    segments = written(OTHER, F.concat(F.lit(OTHER.before), escaped(F.col("role"), template), F.lit(OTHER_NAMED)))
    for name, turn in template.items():
        segments = F.when(F.col("role") == name, written(turn, F.lit(turn.before))).otherwise(segments)
    checked = in_order(rows, template).withColumnRenamed("conv_id", "checked")
    return rows.join(checked, F.col("conv_id").eqNullSafe(F.col("checked"))).select(
        "conv_id", "turn", "role", segments.alias("segments"), "in_order"
    )


def read_turns(formatted: Column, template: Mapping[str, Turn] = TEMPLATE) -> Column:
    """The turns (role, text) of a conversation's formatted text."""
    ends = {turn.after for turn in (*template.values(), OTHER)}
    pieces = F.filter(F.split(formatted, "|".join(f"(?<={re.escape(end)})" for end in ends), -1), lambda x: x != "")

    def between(piece: Column, start, end: str) -> Column:
        return unescaped(piece.substr(F.lit(start) + 1, F.length(piece) - start - len(end)), template)

    def read(piece: Column) -> Column:
        named = F.instr(piece, OTHER_NAMED)
        name = piece.substr(F.lit(len(OTHER.before) + 1), named - 1 - len(OTHER.before))
        turn = F.struct(
            unescaped(name, template).alias("role"), between(piece, named - 1 + len(OTHER_NAMED), OTHER.after).alias("text")
        )
        for role, marks in sorted(template.items(), key=lambda item: len(item[1].before)):
            found = F.struct(F.lit(role).alias("role"), between(piece, F.lit(len(marks.before)), marks.after).alias("text"))
            turn = F.when(piece.startswith(marks.before) & piece.endswith(marks.after), found).otherwise(turn)
        return turn

    return F.transform(pieces, read)


def conversations(segments: DataFrame, template: Mapping[str, Turn] = TEMPLATE) -> DataFrame:
    """(conv_id, formatted, learned, in_order) of ``format_chats``' rows: each conversation's text.

    ``learned`` is all text under the mask, in order and without backslashes.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "segments")))
    flat = F.flatten(F.col("turns.segments"))
    learned = F.transform(F.filter(flat, lambda x: x["learned"]), lambda x: unescaped(x["text"], template))
    return segments.groupBy("conv_id").agg(turns.alias("turns"), F.first("in_order").alias("in_order")).select(
        "conv_id", F.array_join(flat["text"], "").alias("formatted"), F.array_join(learned, "").alias("learned"), "in_order"
    )
