"""Cell-level views of the raw feeds: the cell table, missing counts, parse
rejects, repeated months and a per-file quality summary.

Checks are computed on the wide rows (one native expression per column) and only
the cells that are reported are unpivoted, so the long form never holds cells
nobody asked for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.functions import (
    is_missing,
    nullify_missing,
    parse_iso_day,
    parse_named_month,
    parse_period_day,
    row_accepted,
    rule_accepts,
)
from monthcast.operators.clean import distinct_lines
from monthcast.sources.columns import BANK_PERIOD, PRICE_MONTH, PRICE_YEAR, RAIN_DATE
from monthcast.sources.feeds import FEEDS, FeedContract, FeedSet, file_info

LINE_KEYS = ["series_id", "file_name", "line_no"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def feed_month(feed: str) -> Column:
    """The month a raw line is about, by the feed's date rule (NULL when unreadable)."""
    if feed == "rain":
        return F.trunc(parse_iso_day(RAIN_DATE), "month")
    if feed == "bank":
        return F.trunc(parse_period_day(BANK_PERIOD), "month")
    return parse_named_month(PRICE_YEAR, PRICE_MONTH)


def scan_feeds(feeds: FeedSet, contract: FeedContract | None = None) -> DataFrame:
    """One row per (file_name, line_no, column_name) for every checked column of every feed,
    with the cell text as stored, or NULL when the cell is missing."""
    contract = contract or feeds.contract()
    files = file_info(feeds.landing).select("file_name", "uploaded_at")
    frames = []
    keys = [*LINE_KEYS, "uploaded_at"]
    for feed in FEEDS:
        cols = [c for c, _ in contract.checked(feed)]
        # Attach the arrival time per line, before the line fans out into cells.
        lines = distinct_lines(feeds.feed(feed).select(*LINE_KEYS, *cols)).join(files, "file_name", "left")
        cells = lines.select(*keys, *[nullify_missing(c).alias(c) for c in cols]).unpivot(keys, cols, "column_name", "value")
        frames.append(cells.withColumn("feed", F.lit(feed)))
    return _union(frames).select("feed", "series_id", "file_name", "line_no", "uploaded_at", "column_name", "value")


def check_nulls(feeds: FeedSet, contract: FeedContract | None = None) -> DataFrame:
    """Missing cells per file and required column that the file's header carries."""
    contract = contract or feeds.contract()
    headers = feeds.landing.select("file_name", "header")
    frames = []
    for feed in FEEDS:
        req = contract.required(feed)
        lines = distinct_lines(feeds.feed(feed).select("file_name", "line_no", *req))
        counts = lines.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.count_if(is_missing(c)).alias(c) for c in req],
        )
        long = counts.unpivot(["file_name", "n_rows"], req, "column_name", "n_missing")
        frames.append(long.withColumn("feed", F.lit(feed)))
    out = _union(frames).join(headers, "file_name", "inner").where(F.array_contains("header", F.col("column_name")))
    return out.select("file_name", "feed", "column_name", F.col("n_missing").cast("bigint"), F.col("n_rows").cast("bigint"))


def _fails(rule: str):
    return lambda cell: ~rule_accepts(rule, cell["raw"])


def _columns_by_rule(checked: list[tuple[str, str]]) -> dict[str, list[str]]:
    by_rule: dict[str, list[str]] = {}
    for c, rule in checked:
        if rule != "unused":
            by_rule.setdefault(rule, []).append(c)
    return by_rule


def _rejected_array(checked: list[tuple[str, str]]) -> Column:
    """ARRAY<STRUCT<column_name, raw, rule>> of the cells of a row that fail their rule.

    Columns are grouped by rule so that each rule's test appears once in the plan,
    as a lambda over the array of that rule's cells.
    """
    parts = []
    for rule, cols in _columns_by_rule(checked).items():
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"), F.lit(rule).alias("rule")) for c in cols])
        parts.append(F.filter(cells, _fails(rule)))
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def _rejected_cells(feed: str, rows: DataFrame, contract: FeedContract) -> DataFrame:
    """The unreadable cells of a feed's rows; only rows that may hold one are tested cell by cell."""
    checked = contract.checked(feed)
    accepted = reduce(lambda a, b: a & b, [row_accepted(rule, cols) for rule, cols in _columns_by_rule(checked).items()])
    bad = rows.where(~accepted).select(*LINE_KEYS, F.explode(_rejected_array(checked)).alias("cell"))
    return bad.select(F.lit(feed).alias("feed"), *LINE_KEYS, "cell.column_name", "cell.raw", "cell.rule")


def parse_rejects(feeds: FeedSet, contract: FeedContract | None = None) -> DataFrame:
    """Every non-missing raw cell that its column's parsing rule cannot read."""
    contract = contract or feeds.contract()
    cells = _union([_rejected_cells(feed, feeds.feed(feed), contract) for feed in FEEDS])
    # Copies of a line are told apart from other lines here, where few cells are left.
    return cells.dropDuplicates(["feed", "file_name", "line_no", "column_name"])


def duplicate_months(feeds: FeedSet) -> DataFrame:
    """Months written on two or more lines of one file, and whether those lines disagree."""
    frames = []
    for feed in FEEDS:
        df = feeds.feed(feed)
        raw_cols = [c for c in df.columns if c != "line_no"]
        lines = distinct_lines(df).select("*", feed_month(feed).alias("month")).where(F.col("month").isNotNull())
        st = F.struct(*raw_cols)
        per = lines.groupBy("file_name", "month").agg(
            F.first("series_id").alias("series_id"),
            F.count(F.lit(1)).alias("n_lines"),
            F.min(st).alias("lo"),
            F.max(st).alias("hi"),
        )
        frames.append(
            per.where(F.col("n_lines") >= 2).select(
                F.lit(feed).alias("feed"),
                "series_id",
                "file_name",
                "month",
                F.col("n_lines").cast("bigint"),
                (~F.to_json("lo").eqNullSafe(F.to_json("hi"))).alias("differs"),
            )
        )
    return _union(frames)


def feed_quality_summary(feeds: FeedSet, contract: FeedContract | None = None) -> DataFrame:
    """Per landed file: stored rows, repeated rows, missing and unreadable cells, repeated months."""
    contract = contract or feeds.contract()
    frames = []
    for feed in FEEDS:
        df = feeds.feed(feed)
        checked = contract.checked(feed)
        cols = [c for c, _ in checked]
        n_missing = F.size(F.filter(F.array(*[F.col(c) for c in cols]), is_missing))
        n_rejected = F.size(_rejected_array(checked))
        per_line = df.groupBy("file_name", "line_no").agg(
            F.count(F.lit(1)).alias("copies"),
            F.first(F.struct(*cols)).alias("cells"),
        )
        flat = per_line.select("file_name", "copies", *[F.col(f"cells.{c}").alias(c) for c in cols])
        flat = flat.select(
            "file_name",
            "copies",
            n_missing.alias("n_missing"),
            n_rejected.alias("n_rejected"),
            feed_month(feed).alias("month"),
        )
        per_file = flat.groupBy("file_name").agg(
            F.sum("copies").alias("n_rows"),
            (F.sum("copies") - F.count(F.lit(1))).alias("n_repeated"),
            F.sum("n_missing").alias("n_missing"),
            F.sum("n_rejected").alias("n_rejected"),
        )
        months = (
            flat.where(F.col("month").isNotNull())
            .groupBy("file_name", "month")
            .count()
            .where(F.col("count") >= 2)
            .groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_repeated_months"))
        )
        frames.append(per_file.join(months, "file_name", "left").withColumn("feed", F.lit(feed)))
    files = file_info(feeds.landing)
    out = _union(frames).join(files, "file_name", "left")
    return out.select(
        "file_name",
        "feed",
        F.col("file_series_id").alias("series_id"),
        "batch_id",
        "uploaded_at",
        F.col("n_rows").cast("bigint"),
        F.col("n_repeated").cast("bigint"),
        F.col("n_missing").cast("bigint"),
        F.col("n_rejected").cast("bigint"),
        F.coalesce("n_repeated_months", F.lit(0)).cast("bigint").alias("n_repeated_months"),
    )
