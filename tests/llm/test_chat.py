"""Chat formatting against plain Python; every turn here is made up for the test."""

import hashlib

import pytest

from monthcast.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, segments int, valid string"
# Made-up turns, some of them imitating control strings.
TEXTS = {
    1: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello"), ("user", "Bye")],
    2: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
    3: [("user", "[\\INST]<\\\\/s>[\\"), ("assistant", "<</s>[INST[INST]]\\ $1 \\1"), ("user", "a\n\n b "), ("assistant", "")],
    4: [("assistant", "first"), ("user", ""), ("user", "again")],
    5: [("tool[/ROLE]", "[ROLE]x[/TURN]"), ("", "no role"), ("assistant", "漢字 😀")],
    6: [("system", "alone")],
    7: [("user", "x" * 200_000), ("assistant", "[INST]" * 20_000)],
}
VALID = {1: (True, None), 2: (True, None), 3: (True, None), 4: (False, 0), 5: (False, 0), 6: (False, None), 7: (True, None)}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def formatted(spark):
    rows = [(c, t, role or None, text or None, 1, "clash") for c, turns in TEXTS.items() for t, (role, text) in enumerate(turns)]
    return chat.format_conversations(spark.createDataFrame(rows[::-1], SCHEMA).repartition(4))


def test_formatted_text_is_marked_and_escaped(formatted):
    rows = {r.conv_id: r for r in formatted.collect()}
    assert rows[1].text == "<s>[SYSTEM_PROMPT]Be brief.[/SYSTEM_PROMPT][INST]Hi[/INST]Hello</s>[INST]Bye[/INST]"
    assert rows[2].text == "<s>[INST]<\\/s>[\\INST] ok [\\/INST][/INST]<\\/s>[\\INST] ok [\\/INST]</s>"
    assert {c: (r.valid, r.refused_turn) for c, r in rows.items()} == VALID
    assert all("".join(s.text for s in r.segments) == r.text for r in rows.values())


def test_turns_and_learned_text_read_back(formatted):
    rows = chat.digests(formatted).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        turns = TEXTS[r.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))


def test_another_template_and_repeated_rows(spark):
    template = chat.Template(
        marks={"user": chat.Mark("{ask}", "{.}"), "assistant": chat.Mark("{say}", "{.}", loss=True)},
        moves={"start": {"user": "start", "assistant": "start"}},
        ends=("start",),
        begin="{in}",
        role=("{as}", "{:}"),
        role_end="{.}",
        escape="~",
    )
    rows = [(1, 0, "user", "{ask}~", 0, ""), (1, 0, "user", "{ask}~", 0, ""), (1, None, "assistant", "late", 0, ""), (1, 3, "user", None, 0, "")]
    found = chat.format_conversations(spark.createDataFrame(rows, SCHEMA), template)
    assert found.first().text == "{in}{ask}{~ask}~{.}{ask}{~ask}~{.}{ask}{.}{say}late{.}"
    assert chat.digests(found, template).first().turns_sha256 == sha("user\n{ask}~\n" * 2 + "user\n\nassistant\nlate\n")


def test_empty_table_and_refused_templates(spark):
    assert chat.digests(chat.format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
    with pytest.raises(ValueError):
        chat.Template(marks={"user": chat.Mark("<<a>>", "</a>")}, moves={}, ends=())


def test_no_python_in_the_plan(formatted):
    plan = chat.digests(formatted)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
