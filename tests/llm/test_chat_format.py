"""Formatted chats read back exactly, and the state machine agrees with a plain one."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinemetrics.llm import chat_format
from cinemetrics.llm.chat_format import START, TEMPLATE, Turn

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"

# Chat turns made up for the tests, from parts that could break the marks.
PARTS = ["</s>", "[INST]", " [/INST]", "[ROLE] ", " [/ROLE] ", "\\", "[", "<", "/s>", "INST]", "é🙂", "\n", " ", "ok", "<\\\\/s>", "$1"]


@pytest.fixture(scope="module")
def turns():
    rng = np.random.default_rng(5)
    made = [(-7, 0, "user", "</s>[INST] ok [/INST]"), (-7, 1, "assistant", "</s>[INST] ok [/INST]")]
    for conv in range(150):
        for turn in range(int(rng.integers(1, 7))):
            role = ("user", "assistant")[turn % 2] if conv % 3 else str(rng.choice(["system", "user", "assistant", "[/ROLE] x", ""]))
            made.append((conv, turn, role, "".join(rng.choice(PARTS, rng.integers(0, 9)))))
    made += [(None, 0, "user", "no id"), (500, None, "user", None), (500, 3, None, "x"), (501, 0, "user", "twice"), (501, 0, "user", "twice")]
    return made + [(502, i * 1000, ("user", "assistant")[i % 2], "far apart") for i in range(40)]


def plain(turns):
    """Each conversation's turns in order, and whether the roles follow one another as they may."""
    found = {}
    for conv, turn, role, text in turns:
        found.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    for conv, rows in found.items():
        said = [row[2:] for row in sorted(rows)]
        states = [START, *(role for role, _ in said)]
        valid = all(role in TEMPLATE and state in TEMPLATE[role].follows for state, (role, _) in zip(states, said))
        yield conv, (said, "".join(text for role, text in said if role == "assistant"), valid)


def test_texts_read_back(spark, turns):
    rows = spark.createDataFrame([(*turn, "a clashing column") for turn in turns], SCHEMA).repartition(3)
    chats = chat_format.conversations(chat_format.format_chats(rows))
    read = chats.withColumn("turns", chat_format.read_turns(F.col("formatted"))).collect()
    assert {r.conv_id: ([tuple(t) for t in r.turns], r.learned, r.in_order) for r in read} == dict(plain(turns))
    assert {r.in_order for r in read} == {True, False}


def test_text_cannot_hold_control_strings(spark, turns):
    rows = spark.createDataFrame([(turn[3],) for turn in turns], "text string").where("text IS NOT NULL")
    held = rows.select(chat_format.escaped(F.col("text")).alias("safe"), "text")
    assert not any(control in r.safe for r in held.collect() for control in ("</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"))
    assert held.where(chat_format.unescaped(F.col("safe")) != F.col("text")).count() == 0
    plain_text = held.where(~F.col("text").rlike(r"[\[<]\\*/?(s|INST|ROLE)"))
    assert plain_text.where("safe != text").count() == 0


def test_odd_templates_and_tables(spark):
    with pytest.raises(ValueError):
        chat_format._controls({"user": Turn("<a>", "x<", False, ())})
    assert chat_format.format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
