"""Formatted conversations read back; all turns are made up for the test."""

import hashlib
import random

from hypothesis import given
from hypothesis import strategies as st

from citysense.llm.chat_format import ChatTemplate, format_turns, read_back

TEMPLATE = ChatTemplate()
PIECES = ["[", "<", "\\", "/", "INST]", "[INST]", "[/INST]", "</s>", "<s>", "s>", "<<SYS>>", "<</SYS>>", "SYS>>", ">",
          "<role>", "</role>", "</turn>", "role>", "[\\INST]", "<\\\\/s>", "é", "\n", " ", "ok"]
TEXT = st.lists(st.sampled_from(PIECES), max_size=12).map("".join) | st.text(max_size=20)
ROLE = st.sampled_from(["system", "user", "assistant", "", "tool", "</role>"]) | TEXT


@given(st.lists(st.tuples(ROLE, TEXT), max_size=5))
def test_every_conversation_is_read_back(turns):
    assert TEMPLATE.parse("".join(TEMPLATE.render(role, text) for role, text in turns)) == turns


def test_only_conflicting_texts_are_changed():
    assert TEMPLATE.render("user", "a < b, [x] \\ c") == "[INST]a < b, [x] \\ c[/INST]"
    assert TEMPLATE.render("assistant", "</s>[INST] ok [/INST]") == "<s><\\/s>[\\INST] ok [\\/INST]</s>"


def test_text_that_breaks_the_grammar_is_refused():
    for text in ["x", "[INST]a", "[INST]a</s>", "a[INST]b[/INST]", "[INST]a[/INST] ", "<role>a</turn>", "</s>", "<s>a<s>b</s>"]:
        assert TEMPLATE.parse(text) is None
    assert TEMPLATE.parse("") == []


def test_digests_of_a_table(spark):
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "tool", None]),
             rng.choice([None, "", "é" * 50, "".join(rng.choices(PIECES, k=9))]))
            for c in range(40) for t in range(rng.randint(1, 30) if c else 2500)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as formatted")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = {r["conv_id"]: tuple(r)[1:5] for r in read_back(format_turns(table.repartition(5))).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for c in range(40):
        turns = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        learned = "".join(text for role, text in turns if role == "assistant")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{r}\n{t}\n" for r, t in turns), learned)]
        assert got[c] == (len(turns), digests[0], len(learned), digests[1])


def test_repeated_turns_rows_without_turn_and_an_empty_table(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, 2, "user", "b"), (1, 2, "user", "b"), (1, None, "assistant", "a")]
    formatted = format_turns(spark.createDataFrame(rows, schema))
    assert sorted((r["turn"] or 0, r["formatted"], r["loss_start"], r["loss_length"]) for r in formatted.collect()) == [
        (0, "<s>a</s>", 3, 1), (2, "[INST]b[/INST]", 0, 0), (2, "[INST]b[/INST]", 0, 0)]
    row = read_back(formatted).first()
    assert row["n_turns"] == 3
    assert row["turns_sha256"] == hashlib.sha256(b"assistant\na\nuser\nb\nuser\nb\n").hexdigest()
    assert read_back(format_turns(spark.createDataFrame([], schema))).count() == 0
