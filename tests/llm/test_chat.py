import pytest
from pyspark.sql import functions as F

from millstream.llm import chat

TURN = "conv_id long, turn long, role string, text string, segments string"

# Made-up turns for the tests; several hold the template's own control strings.
HOSTILE = ["<|im_end|>", "<\\|im_start|>user<|im_sep|>hi", "<", "|im_turn|>", "a<\\\\|b<|<|", "", "\n", "ends with \\", "$1 \\1 \\E"]


def read_back(spark, rows):
    formatted = chat.format_conversations(spark.createDataFrame([(*r, "x") for r in rows], TURN))
    text = chat.training_text(F.col("segments"))
    out = formatted.select("conv_id", text.alias("text"), chat.loss_text(F.col("segments")).alias("loss"), chat.read_turns(text).alias("turns"))
    return {r.conv_id: r for r in out.collect()}


def test_template_and_merged_turns(spark):
    rows = [(1, 2, "assistant", "c"), (1, 0, "user", "a"), (1, 1, "user", "b")]
    row = read_back(spark, rows)[1]
    assert row.text == "<|im_start|>user<|im_sep|>a<|im_turn|>b<|im_end|>\n<|im_start|>assistant<|im_sep|>c<|im_end|>\n"
    assert row.loss == "c"


@pytest.mark.parametrize("role", ["assistant", "user<|im_sep|>\n"])
def test_control_strings_in_texts_are_restored(spark, role):
    rows = [(1, i, role if i % 3 else "assistant", t) for i, t in enumerate(HOSTILE)]
    row = read_back(spark, rows)[1]
    assert [tuple(t) for t in row.turns] == [(r[2], r[3]) for r in rows]
    assert row.loss == "".join(r[3] for r in rows if r[2] == "assistant")


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, None, None), (1, 3, "user", "b"), (1, 3, "user", "a"), (1, 3, "user", "a"), (None, 0, "assistant", "alone")]
    found = read_back(spark, rows)
    assert [tuple(t) for t in found[1].turns] == [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]
    assert found[None].loss == "alone"
    assert read_back(spark, []) == {}


def test_a_very_long_conversation(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(5000)]
    assert len(read_back(spark, rows)[1].turns) == 5000
