"""Formatting conversations for training, from a declarative template.

A template says how each role's text is marked, whether the model learns it, and which roles
may follow each other.  The roles run through that finite-state machine while the marked texts
become segments, each with a flag that says whether it counts in the loss.  Control strings
that occur inside a text are escaped, so the formatted text can be read back exactly.

Everything here is column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Mark:
    """What stands before and after a role's text, and whether the text counts in the loss."""

    before: str
    after: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Marks and turn order of a chat format.

    ``moves`` maps each state of the machine to the roles it accepts and the state each leads
    to; ``ends`` are the states in which a conversation may stop.  A role without marks of its
    own is written between ``role`` marks, its text ending as ``role_end`` says.
    """

    marks: dict[str, Mark]
    moves: dict[str, dict[str, str]]
    ends: tuple[str, ...]
    start: str = "start"
    begin: str = "<s>"
    role: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    role_end: str = "[/TURN]"
    escape: str = "\\"
    controls: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        marks = [m for mark in self.marks.values() for m in (mark.before, mark.after)]
        controls = tuple(sorted({m for m in (self.begin, *marks, *self.role, self.role_end) if m}))
        firsts = {c[0] for c in controls}
        if any(len(c) < 2 or firsts & set(c[1:]) or self.escape in c for c in controls):
            raise ValueError("a control string has two characters or more; its first occurs inside none, the escape character in none")
        if sum(not mark.before for mark in self.marks.values()) > 1 or not all(mark.after for mark in self.marks.values()):
            raise ValueError("every role's text needs an end mark, and all roles but one a start mark")
        object.__setattr__(self, "controls", controls)

    def _inner(self, escapes: str) -> str:
        """Pattern of the escape characters after the first character of a control string."""
        firsts = "".join(sorted({re.escape(c[0]) for c in self.controls}))
        rests = "|".join(sorted({re.escape(c[1:]) for c in self.controls}))
        return f"(?<=[{firsts}]){escapes}(?={re.escape(self.escape)}*(?:{rests}))"


#: Instructions between [INST] marks, answers closed by </s>.
INSTRUCT = Template(
    marks={
        "system": Mark("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
        "user": Mark("[INST]", "[/INST]"),
        "assistant": Mark("", "</s>", loss=True),
    },
    moves={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    ends=("asked", "answered"),
)


def escaped(text: Column, template: Template) -> Column:
    """One more escape character in every control string of a text, after its first character."""
    return F.regexp_replace(text, F.lit(template._inner("")), F.lit(re.sub(r"([\\$])", r"\\\1", template.escape)))


def unescaped(text: Column, template: Template) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, F.lit(template._inner(re.escape(template.escape))), F.lit(""))


def _by_role(role: Column, template: Template, value) -> Column:
    """``value(mark)`` of the role's mark; null for roles without one."""
    found = F.lit(None)
    for name, mark in template.marks.items():
        found = F.when(role == name, F.lit(value(mark))).otherwise(found)
    return found


def _final_state(roles: Column, template: Template) -> Column:
    """Run the roles through the machine: the state reached and the position of the first role that it refuses."""
    pairs = [F.lit(x) for state, moves in template.moves.items() for role, after in moves.items() for x in (f"{state}/{role}", after)]
    moves = F.create_map(*pairs)
    begin = F.struct(F.lit(template.start).alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("refused"))

    def step(so_far: Column, role: Column) -> Column:
        after = F.try_element_at(moves, F.concat_ws("/", so_far["state"], F.coalesce(role, F.lit(""))))
        refused = F.when(so_far["refused"].isNull() & after.isNull(), so_far["at"]).otherwise(so_far["refused"])
        return F.struct(F.coalesce(after, so_far["state"]).alias("state"), (so_far["at"] + 1).alias("at"), refused.alias("refused"))

    return F.aggregate(roles, begin, step)


def format_conversations(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """(conv_id, segments, text, valid, refused_turn) per conversation.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by ``turn``, null last, then
    role and text; repeated rows are repeated turns.  A null text is an empty one, a null role
    a role named "".  ``segments`` are (text, loss) pieces whose texts, joined, are ``text``.

    A conversation in an order that the template refuses is formatted all the same, with
    ``valid`` false and the position (from 0) of the first refused turn; that is null if the
    conversation only stops where it may not.  Texts are escaped and marked row by row, before
    a conversation's turns are gathered into its row.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    named = F.concat(F.lit(template.role[0]), escaped(role, template), F.lit(template.role[1]))
    rows = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").isNull().alias("late"),
            "turn",
            role.alias("role"),
            escaped(text, template).alias("text"),
            F.coalesce(_by_role(role, template, lambda m: m.before), named).alias("before"),
            F.coalesce(_by_role(role, template, lambda m: m.after), F.lit(template.role_end)).alias("after"),
            F.coalesce(_by_role(role, template, lambda m: m.loss), F.lit(False)).alias("loss"),
        ).alias("turn"),
    )
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    marked = lambda t: F.array(piece(t["before"], F.lit(False)), piece(t["text"], t["loss"]), piece(t["after"], F.lit(False)))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    pieces = F.concat(F.array(piece(F.lit(template.begin), F.lit(False))), F.flatten(F.transform("turns", marked)))
    end = _final_state(F.col("turns.role"), template)
    return (
        gathered.select("conv_id", F.filter(pieces, lambda p: p["text"] != "").alias("segments"), end.alias("end"))
        .select(
            "conv_id",
            "segments",
            F.array_join("segments.text", "").alias("text"),
            (F.col("end.refused").isNull() & F.col("end.state").isin(*template.ends)).alias("valid"),
            F.col("end.refused").alias("refused_turn"),
        )
    )


def read_turns(text: Column, template: Template = INSTRUCT) -> Column:
    """The (role, text) turns of a formatted text, without its escapes."""
    literal = lambda mark: re.escape(mark)
    other = f"{literal(template.role[0])}.*?{literal(template.role_end)}"
    # The role without a start mark comes last: whatever no other mark opens is its text.
    marks = sorted(template.marks.items(), key=lambda item: not item[1].before)
    turn = "|".join([other, *[f"{literal(m.before)}.*?{literal(m.after)}" for _, m in marks]])
    body = F.substr(text, F.lit(len(template.begin) + 1))

    def read(found: Column) -> Column:
        within = lambda before, after: F.substr(found, F.lit(len(before) + 1), F.char_length(found) - len(before) - len(after))
        named = within(template.role[0], template.role_end)
        result = F.struct(
            F.substring_index(named, template.role[1], 1).alias("role"),
            F.substr(named, F.instr(named, template.role[1]) + len(template.role[1])).alias("text"),
        )
        result = F.when(found.startswith(template.role[0]), result)
        for name, mark in marks:
            result = result.when(found.startswith(mark.before), F.struct(F.lit(name).alias("role"), within(mark.before, mark.after).alias("text")))
        return result

    plain = lambda t: F.struct(unescaped(t["role"], template).alias("role"), unescaped(t["text"], template).alias("text"))
    return F.transform(F.transform(F.regexp_extract_all(body, F.lit(f"(?s){turn}"), F.lit(0)), read), plain)


def digests(formatted: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """What a formatted table holds, read back from its texts and segments.

    Per conversation the number of turns, a SHA-256 of their roles and texts (each ended by a
    line feed), the code points and SHA-256 of the text under the loss mask, and the length of
    the formatted text.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"], template))
    read = formatted.select("*", read_turns(F.col("text"), template).alias("turns"), F.array_join(learned, "").alias("learned"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"),
        "valid",
        "refused_turn",
    )
