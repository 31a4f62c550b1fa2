"""Golden cases for the text parsing rules and month arithmetic."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthcast.functions import (
    any_missing,
    epoch_seconds,
    from_epoch_seconds,
    is_missing,
    month_label,
    parse_decimal,
    parse_dotted_integer,
    parse_index_value,
    parse_iso_day,
    parse_named_month,
    parse_period_day,
    row_accepted,
    rule_accepts,
    shift_months,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize(
    "raw,want",
    [
        ("102.662.016", 102.662),
        ("10.266.201", 102.66),
        ("1.026.620", 102.6),
        ("19.5", 195.0),
        ("942.001.892", 94.2),
        ("975.710.547", 97.5),
        ("205.3", 20.5),
        ("27308", 27.8),
        ("95.974.568", 95.974),
        ("9.597.456", 95.97),
        ("102", None),
        ("95", None),
        ("a", None),
        (None, None),
    ],
)
def test_index_values(spark, raw, want):
    got = one(spark, parse_index_value, raw)
    assert got == pytest.approx(want) if want is not None else got is None


@pytest.mark.parametrize(
    "raw,want",
    [("622.789.111", 622789111), ("30.350.135", 30350135), ("2.5", 25), ("a", None), ("1,5", None), ("-5", -5), ("99999999999999999999", None)],
)
def test_dotted_integers(spark, raw, want):
    assert one(spark, parse_dotted_integer, raw) == want


@pytest.mark.parametrize(
    "raw,want",
    [("18.56769948", 18.56769948), (" 254.1 ", 254.1), ("-5", -5.0), ("s/d", None), ("$ 120", None), ("1,5", None), ("12.3.4", None), ("-", None)],
)
def test_decimals(spark, raw, want):
    assert one(spark, parse_decimal, raw) == want


@pytest.mark.parametrize(
    "raw,want",
    [
        ("2020-05-01", dt.date(2020, 5, 1)),
        ("2020-5-1", dt.date(2020, 5, 1)),
        ("2020-05-16", dt.date(2020, 5, 16)),
        ("2019-02-30", None),
        ("31/01/2019", None),
        ("2019-06", None),
        ("2019-13-01", None),
        ("junk", None),
    ],
)
def test_iso_days(spark, raw, want):
    assert one(spark, parse_iso_day, raw) == want


@pytest.mark.parametrize(
    "raw,want",
    [
        ("2020-05-01 00:00:00 UTC", dt.date(2020, 5, 1)),
        ("2020-05-16 00:00:00 UTC", dt.date(2020, 5, 16)),
        ("2020-13-01 00:00:00 UTC", None),
        ("sin fecha", None),
        (None, None),
    ],
)
def test_period_days(spark, raw, want):
    assert one(spark, parse_period_day, raw) == want


@pytest.mark.parametrize(
    "year,name,want",
    [
        ("1979", "Ene", dt.date(1979, 1, 1)),
        ("2020", " sep ", dt.date(2020, 9, 1)),
        ("2020", "Septiembre", dt.date(2020, 9, 1)),
        (" 2021 ", "DIC", dt.date(2021, 12, 1)),
        ("2020", "Set", None),
        ("2020", "Jan", None),
        ("2020", "13", None),
        (None, "Ene", None),
        ("2020", None, None),
        ("20", "Ene", None),
    ],
)
def test_named_months(spark, year, name, want):
    df = spark.createDataFrame([(year, name)], "y string, m string")
    assert df.select(parse_named_month("y", "m").alias("o")).first()["o"] == want


@pytest.mark.parametrize("raw,want", [(None, True), ("", True), ("  NA ", True), ("n/a", True), ("N/a", False), ("0", False), ("#N/A N/A", True)])
def test_missing_cells(spark, raw, want):
    assert one(spark, is_missing, raw) is want


def test_epoch_and_shifts(spark):
    df = spark.createDataFrame([(dt.date(1979, 1, 1),), (dt.date(2020, 5, 1),), (dt.date(1965, 3, 1),), (dt.date(9999, 12, 1),)], "m date")
    out = df.select(
        "m",
        epoch_seconds("m").alias("s"),
        from_epoch_seconds(epoch_seconds("m")).alias("back"),
        shift_months("m", -1).alias("prev"),
        month_label("m").alias("label"),
    ).collect()
    by = {r["m"]: r for r in out}
    assert by[dt.date(1979, 1, 1)]["s"] == 283996800
    assert by[dt.date(2020, 5, 1)]["s"] == 1588291200
    assert by[dt.date(1965, 3, 1)]["s"] < 0
    assert all(r["back"] == r["m"] for r in out)
    assert by[dt.date(9999, 12, 1)]["s"] == 253399622400
    assert by[dt.date(1979, 1, 1)]["prev"] == dt.date(1978, 12, 1)
    assert by[dt.date(2020, 5, 1)]["label"] == "2020-05"


def test_rows_tested_as_one_text_agree_with_their_cells(spark):
    # Cells made up for the test; some hold the separator that a row's text uses.
    cells = [None, "", " NA ", "NA x", "\x1fNA\x1f", "5", " 5", "5.", "-1.204", "101.25", "98", "1..2", "12345678901234567890", "null\n", "x"]
    rows = [(a, b, "7.5") for a in cells for b in cells]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    each = F.array("a", "b", "c")
    assert df.where(~any_missing(["a", "b", "c"]).eqNullSafe(F.exists(each, is_missing))).isEmpty()
    for rule in ("decimal", "dotted_integer", "index_value", "year"):
        accepted = row_accepted(rule, ["a", "b", "c"])
        assert df.where(accepted & ~F.forall(each, lambda c: rule_accepts(rule, c))).isEmpty()
        assert df.where(accepted.isNull()).isEmpty()
