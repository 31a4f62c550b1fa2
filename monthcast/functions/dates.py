"""Month-key arithmetic: calendar shifts, epoch seconds and 'YYYY-MM' labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthcast.functions.cells import _col

SECONDS_PER_DAY = 86400


def shift_months(c: Column | str, n: int | Column) -> Column:
    """Move a date by whole calendar months (never by day counts)."""
    return F.add_months(_col(c), n)


def epoch_seconds(c: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00 to the start of the date, as a 64-bit integer."""
    return F.unix_date(_col(c)).cast("bigint") * F.lit(SECONDS_PER_DAY).cast("bigint")


def from_epoch_seconds(c: Column | str) -> Column:
    """The date whose start is the given number of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(c) / SECONDS_PER_DAY).cast("int"))


def month_label(c: Column | str) -> Column:
    """'YYYY-MM' with a zero-padded month."""
    return F.date_format(_col(c), "yyyy-MM")
