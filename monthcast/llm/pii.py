"""Personal data in texts, found with DataFrame expressions only.

Regular expressions propose spans, checks confirm them (Luhn for cards, mod 97 for
bank accounts, ranges for addresses), and context words shortly before a span
raise its score.  Positions count code points from 0; ends are exclusive.

The patterns use possessive quantifiers and look-behinds so that each reads a text
once: a long run of digits or letters costs time in proportion to its length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
THRESHOLD = 0.5
CONTEXT_BONUS = 0.4


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: how it is proposed and how likely a confirmed span is without context."""

    name: str
    pattern: str
    needs: str
    prior: float
    context: str


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        0.9,
        r"mail|contact|write",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", ".", 0.7, r"\bip\b|host|server|address"),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])", "", 0.8, r"card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.7, r"phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])", "", 0.8, r"iban|account|bank"),
    Kind("id_number", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", 0.2, r"\bssn\b|social security|identity|passport"),
    Kind("secret", r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])", "", 0.2, r"token|secret|password|api.?key|credential"),
)
BASE = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of a text pass the Luhn checksum."""
    digits = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, i + 1, F.lit(1)).cast("int") * (i % 2 + 1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def mod97(value: Column) -> Column:
    """Whether an account number passes its mod-97 check (letters count 10 to 35, the first four characters go last)."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


def _confirmed(kind: Kind, value: Column) -> Column:
    if kind.name == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind.name == "card":
        return luhn(value)
    if kind.name == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind.name == "iban":
        return mod97(value)
    return F.lit(True)


def _located(text: Column, found: Column, kind: Kind, rank: int) -> Column:
    """Confirmed and scored spans of one kind: the gaps between matches give the positions."""
    gaps = F.split(text, kind.pattern, -1)
    steps = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda m, g: F.struct(m.alias("value"), F.length(g).alias("gap")))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.length(x["value"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value")))).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.lit(None).cast("array<struct<start:int,end:int,value:string>>").alias("spans"))
    begin = begin.withField("spans", F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)"))
    confirmed = F.filter(F.aggregate(steps, begin, add, lambda state: state["spans"]), lambda s: _confirmed(kind, s["value"]))

    def scored(s: Column) -> Column:
        from_ = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.lower(F.substring(text, from_ + 1, s["start"] - from_))
        score = F.lit(kind.prior) + F.when(before.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(
            s["start"].alias("start"),
            F.lit(rank).alias("rank"),
            s["end"].alias("end"),
            F.lit(kind.name).alias("kind"),
            F.least(score, F.lit(1.0)).alias("score"),
        )

    spans = F.filter(F.transform(confirmed, scored), lambda s: s["score"] >= THRESHOLD)
    return F.when(F.size(found) > 0, spans).otherwise(F.expr("array()").cast(SPANS_TYPE))


def find_spans(docs: DataFrame, column: str = "text") -> DataFrame:
    """(row, text, spans): each input row as a struct, its text (null reads as empty) and its spans by start, then kind.

    Packing the row keeps its columns whatever they are called.  An empty text has no spans.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(column).cast("string"), F.lit("")).alias("text"))
    text = F.col("text")
    none = F.expr("cast(array() as array<string>)")
    found = rows.select(
        "row",
        "text",
        *[
            F.when(F.contains(text, F.lit(k.needs)), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0))).otherwise(none).alias(k.name)
            for k in KINDS
        ],
    )
    every = F.concat(*[_located(text, F.col(k.name), k, i) for i, k in enumerate(KINDS)])
    return found.select("row", "text", F.array_sort(every).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans share the first one's mark."""

    def add(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        mark = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] >= state["at"], F.concat(state["parts"], F.array(gap, mark))).otherwise(state["parts"]).alias("parts"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    joined = F.aggregate(spans, begin, add, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, joined).otherwise(text)


def redact(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced in ``text`` and ``n_chars`` (if there) counted anew.

    Texts without a span stay as they are, null ones included.
    """
    found = find_spans(docs)
    hit = F.size("spans") > 0
    clean = F.when(hit, redacted(F.col("text"), F.col("spans"))).otherwise(F.col("row.text"))
    marked = found.select("row", clean.alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return marked.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def report(docs: DataFrame) -> DataFrame:
    """Per document: spans of each basic kind counted, a checksum of those spans, and all spans as text."""
    found = find_spans(docs.select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("row.doc_id").alias("doc_id"), *map(count, BASE), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
