"""Missing-cell rules shared by every feed.

A raw cell is *missing* when it is NULL or when, after trimming white space, it
is empty or one of the usual spreadsheet/pandas NA spellings.  The spellings are
matched with their exact case.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# NA spellings that mean "no value" (exact case), after trimming white space.
NA_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_WS = " \t\n\r\x0b\x0c"

# Sets cells apart where a row's cells are tested as one text.
_BETWEEN = "\x1f"

#: Pattern of a missing cell's text.
MISSING = r"[ \t\n\r\x0b\x0c]*+(?:(?:" + "|".join(re.escape(t) for t in NA_TOKENS if t) + r")[ \t\n\r\x0b\x0c]*+)?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(_WS))


def is_missing(c: Column | str) -> Column:
    """True when the raw cell is NULL, blank or an NA token; never NULL itself."""
    col = _col(c)
    return col.isNull() | strip_ws(col).isin(*NA_TOKENS)


def nullify_missing(c: Column | str) -> Column:
    """The raw text, or NULL when the cell is missing."""
    col = _col(c)
    return F.when(~is_missing(col), col)


def _in_one_text(columns: list[str] | tuple[str, ...]) -> Column:
    """The cells between separators; a NULL reads as an empty cell."""
    return F.concat(F.lit(_BETWEEN), F.array_join(F.array(*[F.col(c) for c in columns]), _BETWEEN, ""), F.lit(_BETWEEN))


def all_match(columns: list[str] | tuple[str, ...], cell: str) -> Column:
    """True when the whole text of every cell matches the pattern ``cell``, which must not match the separator.

    One search over the row's text is much cheaper than a test per cell.
    """
    return _in_one_text(columns).rlike(f"\\A(?:{_BETWEEN}(?:{cell})){{{len(columns)}}}{_BETWEEN}\\z")


def any_missing(columns: list[str] | tuple[str, ...]) -> Column:
    """True when a cell among ``columns`` is missing; never NULL.

    A row's cells are searched as one text, and one by one only if a cell holds the separator itself.
    """
    ambiguous = F.contains(F.concat_ws("", *columns), F.lit(_BETWEEN))
    one_by_one = F.exists(F.array(*[F.col(c) for c in columns]), is_missing)
    text = _in_one_text(columns)
    # Most missing cells are empty, which is found without the pattern.
    found = F.contains(text, F.lit(_BETWEEN * 2)) | text.rlike(f"{_BETWEEN}{MISSING}{_BETWEEN}")
    return F.when(ambiguous, one_by_one).otherwise(found)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)
