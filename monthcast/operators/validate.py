"""Upload validation: required columns, missing values and batch completeness.

A batch is accepted or rejected as a whole.  Everything is derived from the
landing manifest (one row per file) and one aggregate per file over the feed
rows, so the checks cost one pass over the feeds whatever the number of batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions import any_missing
from monthcast.sources.feeds import FEEDS, FeedContract, FeedSet
from monthcast.sources.routing import feed_of_header, route_files

REASONS = ("too_few_files", "not_csv", "bad_columns", "missing_feed")
MIN_FILES = 3


def required_columns(spark: SparkSession, contract: FeedContract) -> DataFrame:
    """(feed, required ARRAY<STRING>) from the contract."""
    rows = [(f, contract.required(f)) for f in FEEDS]
    return spark.createDataFrame(rows, "feed string, required array<string>")


def check_required_columns(feeds: FeedSet, contract: FeedContract | None = None) -> DataFrame:
    """Required columns of each routed file's feed that its header lacks."""
    contract = contract or feeds.contract()
    spark = feeds.landing.sparkSession
    routed = feeds.landing.select("file_name", "batch_id", "header", feed_of_header(F.col("header")).alias("feed"))
    req = required_columns(spark, contract)
    # One row per feed: a bounded table, safe to broadcast.
    lacking = routed.join(F.broadcast(req), "feed", "inner").select(
        "file_name", "batch_id", "feed", F.explode(F.array_except("required", "header")).alias("column_name")
    )
    return lacking


def check_batch_complete(landing: DataFrame) -> DataFrame:
    """Per upload batch: file count, all '.csv', distinct routed feeds and whether it is complete."""
    routed = route_files(landing.where(F.col("origin") == "upload"))
    per = routed.groupBy("batch_id").agg(
        F.first("series_id").alias("series_id"),
        F.count(F.lit(1)).cast("int").alias("n_files"),
        F.bool_and("is_csv").alias("all_csv"),
        F.array_sort(F.collect_set("feed")).alias("feeds"),
    )
    complete = (F.col("n_files") >= MIN_FILES) & F.col("all_csv") & F.forall(
        F.array(*[F.lit(f) for f in FEEDS]), lambda f: F.array_contains(F.col("feeds"), f)
    )
    return per.select("batch_id", "series_id", "n_files", "all_csv", "feeds", complete.alias("complete"))


def files_with_gaps(feeds: FeedSet, contract: FeedContract) -> DataFrame:
    """(file_name, has_gap): whether any row of the file misses a required cell of its feed.

    Copies of a line cannot change the answer, so no de-duplication is needed and
    the aggregate combines on the map side.  A required column absent from the
    header is NULL in every row and counts as a gap, which gives the same verdict
    as the missing-column check.  Only files of the manifest are read closely.
    """
    wanted = feeds.landing.select("file_name")
    frames = []
    for feed in FEEDS:
        row_gap = any_missing(contract.required(feed))
        frames.append(feeds.feed(feed).join(wanted, "file_name", "left_semi").groupBy("file_name").agg(F.bool_or(row_gap).alias("has_gap")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def validate_batches(feeds: FeedSet, contract: FeedContract | None = None, origin: str | None = "upload") -> DataFrame:
    """Accept or reject each batch with the first failing reason, in the order
    too_few_files, not_csv, bad_columns, missing_feed."""
    contract = contract or feeds.contract()
    landing = feeds.landing if origin is None else feeds.landing.where(F.col("origin") == origin)
    judged = FeedSet(feeds.rain, feeds.bank, feeds.price, landing, feeds.feed_columns)
    lacking = (
        check_required_columns(judged, contract)
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n_lacking"))
    )
    gaps = files_with_gaps(judged, contract)
    files = (
        landing.select(
            "file_name", "batch_id", "series_id", "uploaded_at", feed_of_header(F.col("header")).alias("feed")
        )
        .join(lacking, "file_name", "left")
        .join(gaps, "file_name", "left")
    )
    bad_file = F.col("feed").isNotNull() & ((F.coalesce("n_lacking", F.lit(0)) > 0) | F.coalesce("has_gap", F.lit(False)))
    per = files.groupBy("batch_id").agg(
        F.first("series_id").alias("series_id"),
        F.min(F.col("uploaded_at").cast("timestamp_ntz")).alias("uploaded_at"),
        F.count(F.lit(1)).cast("int").alias("n_files"),
        F.bool_and(F.col("file_name").endswith(".csv")).alias("all_csv"),
        F.bool_or(bad_file).alias("bad_columns"),
        F.collect_set("feed").alias("feeds"),
    )
    has_all = reduce(lambda a, b: a & b, [F.array_contains("feeds", f) for f in FEEDS])
    reason = (
        F.when(F.col("n_files") < MIN_FILES, "too_few_files")
        .when(~F.col("all_csv"), "not_csv")
        .when(F.col("bad_columns"), "bad_columns")
        .when(~has_all, "missing_feed")
    )
    return per.select(
        "batch_id", "series_id", "uploaded_at", "n_files", reason.isNull().alias("accepted"), reason.alias("reason")
    )


# Reference SQL (DuckDB) for check_batch_complete over landing_files.
CHECK_BATCH_COMPLETE_SQL = """
WITH routed AS (
  SELECT batch_id, series_id, ends_with(file_name, '.csv') AS is_csv,
         CASE WHEN list_contains(header, 'date') THEN 'rain'
              WHEN list_contains(header, 'Periodo') THEN 'bank'
              WHEN list_contains(header, 'Anio') AND list_contains(header, 'Mes') THEN 'price' END AS feed
  FROM landing_files WHERE origin = 'upload'
), per AS (
  SELECT batch_id, any_value(series_id) AS series_id, CAST(count(*) AS INTEGER) AS n_files,
         bool_and(is_csv) AS all_csv, list_sort(list_distinct(list(feed) FILTER (WHERE feed IS NOT NULL))) AS feeds
  FROM routed GROUP BY batch_id
)
SELECT batch_id, series_id, n_files, all_csv, feeds,
       n_files >= 3 AND all_csv AND list_has_all(feeds, ['bank', 'price', 'rain']) AS complete
FROM per
"""
