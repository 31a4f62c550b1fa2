"""Cleaning raw feeds into typed monthly rows.

A *load* is the unit that is cleaned on its own: all initial files of a series
together (``load_id`` = ``INITIAL_LOAD``), or one upload batch (``load_id`` =
its ``batch_id``).  Every operator here cleans all loads of all series in one
plan, keyed by ``(series_id, load_id, month)``, so an ingest of many batches is
one set of shuffles rather than a loop.

"First in file order" means the smallest (``uploaded_at``, ``file_name``,
``line_no``).  It is taken with ``min`` over a struct, which Spark aggregates
partially on the map side: a month that is repeated in thousands of files never
gathers its copies in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.functions import (
    any_missing,
    is_missing,
    parse_decimal,
    parse_dotted_integer,
    parse_index_value,
    parse_iso_day,
    parse_named_month,
    parse_period_day,
)
from monthcast.sources.columns import (
    BANK_PERIOD,
    FEATURE_COLUMNS,
    IMACEC_COLUMNS,
    INDEX_RAW_COLUMNS,
    IVCM,
    IVCM_RAW,
    PIB_COLUMNS,
    PRICE,
    PRICE_MONTH,
    PRICE_YEAR,
    RAIN_COLUMNS,
    RAIN_DATE,
)
from monthcast.sources.feeds import FeedContract, FeedSet, file_info

INITIAL_LOAD = -1
ORDER_FIELDS = ("uploaded_at", "file_name", "line_no")


def distinct_lines(feed: DataFrame) -> DataFrame:
    """Count every landed line once: rows equal in (file_name, line_no) are copies."""
    return feed.dropDuplicates(["file_name", "line_no"])


def load_of(per_batch: bool = False) -> Column:
    """The load of a file or feed row, from its origin and batch."""
    initial = (F.col("origin") == "initial") & F.lit(not per_batch)
    return F.when(initial, F.lit(INITIAL_LOAD).cast("bigint")).otherwise(F.col("batch_id"))


def tag_loads(feed: DataFrame, landing: DataFrame, origin: str | None = None, per_batch: bool = False) -> DataFrame:
    """Attach the file's batch, origin, arrival time and load to every feed row.

    ``origin`` restricts to 'initial' or 'upload' files; the filter reaches the
    manifest side of the join.  With ``per_batch`` every batch, initial ones
    included, is its own load (as when batches are applied as they arrive).
    """
    files = file_info(landing)
    if origin is not None:
        files = files.where(F.col("origin") == origin)
    tagged = feed.join(files.drop("file_series_id"), "file_name", "inner")
    return tagged.withColumn("load_id", load_of(per_batch))


def all_present(cols: list[str] | tuple[str, ...]) -> Column:
    """No cell among ``cols`` is missing."""
    return ~any_missing(cols)


def _first_in_file_order(payload: list[Column | str], where: Column | None = None) -> Column:
    fields = [F.col(c) for c in ORDER_FIELDS] + [F.col(c) if isinstance(c, str) else c for c in payload]
    st = F.struct(*fields)
    return F.min(F.when(where, st) if where is not None else st)


def _origin(first: str = "first") -> Column:
    """The landed line that a row's values come from."""
    return F.struct(*[F.col(f"{first}.{c}").alias(c) for c in ("batch_id", "file_name", "line_no")])


# ---------------------------------------------------------------- rain


def clean_rain(tagged_rain: DataFrame) -> DataFrame:
    """One typed rain row per (series_id, load_id, month).

    Rows whose date or a region value is missing or unreadable are dropped,
    then the first row per month is kept.  A load with any non-missing date that
    is not a real ``YYYY-M-D`` date yields no rows at all.
    """
    day = parse_iso_day(RAIN_DATE)
    # One decimal rule applied over the eight regions keeps the plan small.
    values = F.transform(F.array(*[F.col(c) for c in RAIN_COLUMNS]), parse_decimal)
    rows = tagged_rain.select(
        "series_id",
        "load_id",
        "batch_id",
        *ORDER_FIELDS,
        F.trunc(day, "month").alias("month"),
        (~is_missing(RAIN_DATE) & day.isNull()).alias("invalid_date"),
        values.alias("values"),
    )
    valid = F.col("month").isNotNull() & F.forall("values", lambda v: v.isNotNull())
    per_month = rows.groupBy("series_id", "load_id", "month").agg(
        _first_in_file_order(["batch_id", "values"], valid).alias("first"),
        F.max("invalid_date").alias("any_invalid"),
    )
    bad_loads = per_month.where(F.col("any_invalid")).select("series_id", "load_id").distinct()
    kept = per_month.where(F.col("month").isNotNull() & F.col("first").isNotNull())
    # Adaptive execution broadcasts the failed loads when they are small and
    # falls back to a sort-merge join otherwise.
    return kept.join(bad_loads, ["series_id", "load_id"], "left_anti").select(
        "series_id",
        "load_id",
        "month",
        F.col("first.batch_id").alias("batch_id"),
        F.concat_ws(":", F.col("first.file_name"), F.col("first.line_no").cast("string")).alias("rain_line"),
        _origin().alias("rain_from"),
        *[F.get(F.col("first.values"), i).alias(c) for i, c in enumerate(RAIN_COLUMNS)],
    )


def invalid_rain_loads(tagged_rain: DataFrame, uploads_only: bool = False) -> DataFrame:
    """(series_id, load_id) of loads holding a non-missing rain date that is not a real date."""
    day = parse_iso_day(RAIN_DATE)
    bad = ~is_missing(RAIN_DATE) & day.isNull()
    if uploads_only:
        bad = bad & (F.col("origin") == "upload")
    return tagged_rain.where(bad).select("series_id", "load_id").distinct()


# ---------------------------------------------------------------- bank


def bank_required(contract: FeedContract | None) -> list[str]:
    if contract is None:
        return list(PIB_COLUMNS + IMACEC_COLUMNS + (IVCM_RAW,))
    return contract.required("bank")


def first_bank_rows(tagged_bank: DataFrame, required: list[str], values: Column | None = None) -> DataFrame:
    """The first bank row per (series_id, load_id, month), if none of its required cells is missing,
    with ``values`` taken from its cells.

    Incomplete rows count as first ones too, but carry nothing.
    """
    month = F.trunc(parse_period_day(BANK_PERIOD), "month")
    carried = F.when(all_present(required), values if values is not None else F.lit(True))
    rows = tagged_bank.select("series_id", "load_id", "batch_id", *ORDER_FIELDS, month.alias("month"), carried.alias("values")).where(
        F.col("month").isNotNull()
    )
    per_month = rows.groupBy("series_id", "load_id", "month").agg(_first_in_file_order(["batch_id", "values"]).alias("first"))
    return per_month.where(F.col("first.values").isNotNull()).select(
        "series_id",
        "load_id",
        "month",
        F.concat_ws(":", F.col("first.file_name"), F.col("first.line_no").cast("string")).alias("bank_line"),
        _origin().alias("bank_from"),
        F.col("first.values").alias("values"),
    )


def clean_bank(tagged_bank: DataFrame, contract: FeedContract | None = None) -> DataFrame:
    """One typed bank row per (series_id, load_id, month): first row per month,
    dropped when a required cell is missing or a GDP or index cell is unreadable."""
    # Each parsing rule appears once, as a lambda over an array of its columns.
    pib = F.transform(F.array(*[F.col(c) for c in PIB_COLUMNS]), parse_dotted_integer)
    idx = F.transform(F.array(*[F.col(c) for c in INDEX_RAW_COLUMNS]), parse_index_value)
    parsed = first_bank_rows(tagged_bank, bank_required(contract), F.struct(pib.alias("pib"), idx.alias("idx")))
    readable = F.forall("values.pib", lambda v: v.isNotNull()) & F.forall("values.idx", lambda v: v.isNotNull())
    index_names = list(IMACEC_COLUMNS) + [IVCM]
    return parsed.where(readable).select(
        "series_id",
        "load_id",
        "month",
        "bank_from",
        *[F.get("values.pib", i).alias(c) for i, c in enumerate(PIB_COLUMNS)],
        *[F.get("values.idx", i).alias(c) for i, c in enumerate(index_names)],
    )


# ---------------------------------------------------------------- features and target


def clean_features(tagged_rain: DataFrame, tagged_bank: DataFrame, contract: FeedContract | None = None) -> DataFrame:
    """Typed feature rows per (series_id, load_id, month): rain and bank joined on month.

    ``rain_from`` and ``bank_from`` name the landed lines whose values a row holds.
    """
    rain = clean_rain(tagged_rain)
    bank = clean_bank(tagged_bank, contract)
    joined = rain.join(bank, ["series_id", "load_id", "month"], "inner")
    return joined.select("series_id", "load_id", "month", "batch_id", "rain_from", "bank_from", *FEATURE_COLUMNS)


def clean_target(tagged_price: DataFrame) -> DataFrame:
    """One price per (series_id, load_id, month): rows with an unreadable month or
    price are dropped, then the first row per month in file order is kept."""
    rows = tagged_price.select(
        "series_id",
        "load_id",
        "batch_id",
        *ORDER_FIELDS,
        parse_named_month(PRICE_YEAR, PRICE_MONTH).alias("month"),
        parse_decimal(PRICE).alias(PRICE),
    ).where(F.col("month").isNotNull() & F.col(PRICE).isNotNull())
    per_month = rows.groupBy("series_id", "load_id", "month").agg(_first_in_file_order(["batch_id", PRICE]).alias("first"))
    return per_month.select(
        "series_id", "load_id", "month", F.col("first.batch_id").alias("batch_id"), _origin().alias("price_from"), F.col(f"first.{PRICE}").alias(PRICE)
    )


def prepare_features(feeds: FeedSet, contract: FeedContract | None = None) -> DataFrame:
    """The stored feature table built from each series' initial files."""
    rain = tag_loads(feeds.rain, feeds.landing, "initial")
    bank = tag_loads(feeds.bank, feeds.landing, "initial")
    return clean_features(rain, bank, contract or feeds.contract()).select("series_id", "month", *FEATURE_COLUMNS)


def prepare_target(feeds: FeedSet) -> DataFrame:
    """The stored target table built from each series' initial price files."""
    price = tag_loads(feeds.price, feeds.landing, "initial")
    return clean_target(price).select("series_id", "month", PRICE)


def join_sources(feeds: FeedSet, contract: FeedContract | None = None) -> DataFrame:
    """Months both cleaned initial feeds hold, with the chosen rain and bank lines."""
    rain = clean_rain(tag_loads(feeds.rain, feeds.landing, "initial"))
    required = bank_required(contract or feeds.contract())
    bank = first_bank_rows(tag_loads(feeds.bank, feeds.landing, "initial"), required)
    return rain.join(bank, ["series_id", "load_id", "month"], "inner").select("series_id", "month", "rain_line", "bank_line")


# ---------------------------------------------------------------- single steps


def drop_incomplete(rain: DataFrame) -> DataFrame:
    """Rain lines whose date and eight region cells are all present (values unparsed)."""
    cols = [RAIN_DATE, *RAIN_COLUMNS]
    return distinct_lines(rain).where(all_present(cols)).select("series_id", "file_name", "line_no", *cols)


def dedup_keep_first(price: DataFrame, landing: DataFrame) -> DataFrame:
    """The first price line per (series_id, month) in file order, and how many lines had that month."""
    tagged = price.join(file_info(landing).select("file_name", "uploaded_at"), "file_name", "inner")
    rows = tagged.select(
        "series_id", *ORDER_FIELDS, PRICE, parse_named_month(PRICE_YEAR, PRICE_MONTH).alias("month")
    ).where(F.col("month").isNotNull())
    per_month = rows.groupBy("series_id", "month").agg(
        _first_in_file_order([PRICE]).alias("first"),
        F.count_distinct("file_name", "line_no").alias("n_copies"),
    )
    return per_month.select(
        "series_id",
        "month",
        F.col("first.file_name").alias("file_name"),
        F.col("first.line_no").alias("line_no"),
        F.col(f"first.{PRICE}").alias(PRICE),
        "n_copies",
    )


def select_by_pattern(bank: DataFrame, extra: tuple[str, ...] = (IVCM_RAW,)) -> DataFrame:
    """Keep the period, every column whose name contains 'PIB', then every one containing
    'Imacec' (case-sensitive substrings), then the named extra columns."""
    keep = [c for c in bank.columns if "PIB" in c] + [c for c in bank.columns if "Imacec" in c and "PIB" not in c]
    keep += [c for c in extra if c in bank.columns and c not in keep]
    return distinct_lines(bank).select("series_id", "file_name", "line_no", BANK_PERIOD, *keep)


def normalize_iso_dates(rain: DataFrame) -> DataFrame:
    day = parse_iso_day(RAIN_DATE)
    return distinct_lines(rain).select(
        "series_id",
        "file_name",
        "line_no",
        F.col(RAIN_DATE).alias("raw"),
        day.alias("day"),
        F.trunc(day, "month").alias("month"),
        F.when(is_missing(RAIN_DATE), "missing").when(day.isNotNull(), "ok").otherwise("invalid").alias("status"),
    )


def normalize_period_dates(bank: DataFrame) -> DataFrame:
    day = parse_period_day(BANK_PERIOD)
    return distinct_lines(bank.select("series_id", "file_name", "line_no", BANK_PERIOD)).select(
        "series_id",
        "file_name",
        "line_no",
        F.col(BANK_PERIOD).alias("raw"),
        day.alias("day"),
        F.trunc(day, "month").alias("month"),
    )


def normalize_named_months(price: DataFrame) -> DataFrame:
    return distinct_lines(price).select(
        "series_id",
        "file_name",
        "line_no",
        F.col(PRICE_YEAR).alias("anio"),
        F.col(PRICE_MONTH).alias("mes"),
        parse_named_month(PRICE_YEAR, PRICE_MONTH).alias("month"),
    )


def _long_cells(bank: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    lines = distinct_lines(bank.select("series_id", "file_name", "line_no", *columns))
    return lines.unpivot(["series_id", "file_name", "line_no"], list(columns), "column_name", "raw")


def normalize_dotted_integers(bank: DataFrame) -> DataFrame:
    cols = tuple(c for c in bank.columns if "PIB" in c)
    cells = _long_cells(bank, cols)
    value = parse_dotted_integer("raw")
    return cells.select(
        "*", value.alias("value"), (~is_missing("raw") & value.isNull()).alias("rejected")
    )


def normalize_index_values(bank: DataFrame) -> DataFrame:
    cols = tuple(c for c in bank.columns if "Imacec" in c) + ((IVCM_RAW,) if IVCM_RAW in bank.columns else ())
    cells = _long_cells(bank, cols)
    value = F.when(~is_missing("raw"), parse_index_value("raw"))
    return cells.select("*", value.alias("value"), (~is_missing("raw") & value.isNull()).alias("rejected"))
