"""Parsing rules for raw feed text, as native Spark expressions.

Every rule returns NULL for text it cannot read instead of raising, so that a
job can route unreadable cells to a rejects table.  Rule names match the
``rule`` column of the feed contract table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthcast.functions.cells import MISSING, _col, all_match, is_missing, let, strip_ws

# Spanish month abbreviations and full names, months 1 to 12 in order.
MONTH_ABBREVIATIONS = ("ene", "feb", "mar", "abr", "may", "jun", "jul", "ago", "sep", "oct", "nov", "dic")
MONTH_NAMES = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)

_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
#: Patterns of text that a rule can read for sure; it may read other text too.
_READABLE = {
    "decimal": r"[+-]?[0-9]++(?:\.[0-9]++)?",
    "dotted_integer": r"-?[0-9][0-9.]{0,17}+",
    "index_value": r"[0-9]++(?:\.[0-9]++)++",
}
_FLOAT_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"


def _month_map() -> Column:
    pairs = []
    for i, (abbr, name) in enumerate(zip(MONTH_ABBREVIATIONS, MONTH_NAMES), start=1):
        pairs += [F.lit(abbr), F.lit(i), F.lit(name), F.lit(i)]
    return F.create_map(*pairs)


def parse_iso_day(c: Column | str) -> Column:
    """Strict year-month-day with '-' separators (month and day 1 or 2 digits) that is a real date."""
    t = strip_ws(_col(c))
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(t, "yyyy-M-d"))


def parse_period_day(c: Column | str) -> Column:
    """Date written by the first ten characters as 'YYYY-MM-DD'; the rest (time, zone) is ignored."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def is_year(c: Column | str) -> Column:
    """Trimmed text is exactly four digits."""
    return F.coalesce(strip_ws(_col(c)).rlike(r"^[0-9]{4}$"), F.lit(False))


def month_number(c: Column | str) -> Column:
    """Month 1-12 from a Spanish month abbreviation or name, any case and padding; NULL otherwise."""
    return F.try_element_at(_month_map(), F.lower(strip_ws(_col(c))))


def parse_named_month(year: Column | str, month_name: Column | str) -> Column:
    """First day of the month named by a four-digit year and a Spanish month name."""
    y = strip_ws(_col(year))
    m = month_number(month_name)
    return F.when(is_year(year) & m.isNotNull(), F.make_date(y.cast("int"), m, F.lit(1)))


def parse_decimal(c: Column | str) -> Column:
    """Optional sign, digits, optional point and digits (after trimming) as DOUBLE."""
    t = strip_ws(_col(c))
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def parse_dotted_integer(c: Column | str) -> Column:
    """Remove every '.', then an optional '-' and digits that fit a signed 64-bit integer."""
    # The cast ignores surrounding white space too.
    whole = r"\A[ \t\n\r\x0b\x0c]*+-?[0-9]++[ \t\n\r\x0b\x0c]*+\z"
    return let(F.replace(_col(c), F.lit("."), F.lit("")), lambda t: F.when(t.rlike(whole), t.try_cast("bigint")))


def parse_index_value(c: Column | str) -> Column:
    """Restore the decimal point of an index near 100 exported with dots as digit groups.

    With ``a`` and ``b`` the first two dot-separated pieces: if ``a`` starts with 1,
    a length of 3 or more gives ``a.b`` and a shorter one gives ``ab`` with the point
    after 3 digits; otherwise a length of 3 or more gives the first two digits of
    ``a``, a point and the last digit of ``a``, and a shorter one gives ``ab`` with
    the point after 2 digits.
    """
    return let(let(F.split(_col(c), r"\."), _index_text), lambda t: F.when(t.rlike(_FLOAT_TEXT), strip_ws(t).try_cast("double")))


def _index_text(parts: Column) -> Column:
    a = F.get(parts, 0)
    b = F.get(parts, 1)
    ab = F.concat(a, b)
    starts_one = a.startswith("1")
    long_a = F.length(a) >= 3
    return (
        F.when(starts_one & long_a, F.concat(a, F.lit("."), b))
        .when(starts_one, F.concat(F.substring(ab, 1, 3), F.lit("."), F.substr(ab, F.lit(4))))
        .when(long_a, F.concat(F.substring(a, 1, 2), F.lit("."), F.substring(a, -1, 1)))
        .otherwise(F.concat(F.substring(ab, 1, 2), F.lit("."), F.substr(ab, F.lit(3))))
    )


def rule_accepts(rule: str, c: Column | str, *, year_col: Column | str | None = None) -> Column:
    """True when a non-missing cell can be read by the named rule.

    ``month_name`` is checked alone (the month text is a known name); ``unused``
    accepts everything.
    """
    col = _col(c)
    if rule == "iso_date":
        ok = parse_iso_day(col).isNotNull()
    elif rule == "period_date":
        ok = parse_period_day(col).isNotNull()
    elif rule == "dotted_integer":
        ok = parse_dotted_integer(col).isNotNull()
    elif rule == "index_value":
        ok = parse_index_value(col).isNotNull()
    elif rule == "decimal":
        ok = parse_decimal(col).isNotNull()
    elif rule == "year":
        ok = is_year(col)
    elif rule == "month_name":
        ok = month_number(col).isNotNull()
    elif rule == "unused":
        return F.lit(True)
    else:
        raise ValueError(f"unknown parsing rule {rule!r}")
    return F.coalesce(ok, F.lit(False)) | is_missing(col)


def row_accepted(rule: str, columns: list[str] | tuple[str, ...]) -> Column:
    """True only when every cell of ``columns`` is missing or can be read by the rule.

    Text of an unusual form gives False even if the rule can read it, so that a row is tested
    cell by cell, with ``rule_accepts``, only where that may be needed.
    """
    if rule in _READABLE:
        return all_match(columns, f"{_READABLE[rule]}|{MISSING}")
    accepted = [rule_accepts(rule, c) for c in columns]
    return reduce(lambda a, b: a & b, accepted)
