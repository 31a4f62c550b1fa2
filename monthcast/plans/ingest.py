"""Building and growing the stored ``features`` and ``target`` tables.

Stored values always win: a cleaned row is appended only when its (series, month)
is not yet stored.  Applying loads in order (the initial files first, then
accepted upload batches by arrival time and batch id) is therefore the same as
keeping, for every (table, series, month), the row of the *earliest* load that
has it.  That is one aggregation over all loads, so an ingest of any number of
batches costs a fixed number of shuffles, never a loop over batches, and the
result cannot depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions import month_label
from monthcast.operators.clean import (
    INITIAL_LOAD,
    clean_features,
    clean_target,
    invalid_rain_loads,
    load_of,
    tag_loads,
)
from monthcast.operators.validate import validate_batches
from monthcast.sources.columns import FEATURE_COLUMNS, PRICE
from monthcast.sources.feeds import FEEDS, FeedContract, FeedSet, file_info

TABLE_VALUES = {"features": list(FEATURE_COLUMNS), "target": [PRICE]}
#: The landed lines that a stored row's values come from, by feed.
TABLE_ORIGINS = {"features": {"rain": "rain_from", "bank": "bank_from"}, "target": {"price": "price_from"}}
#: Columns of the tables on disk.
STORED_COLUMNS = {name: ["series_id", "month", *values, "load_id", "batch_id", *TABLE_ORIGINS[name].values()] for name, values in TABLE_VALUES.items()}


@dataclass(frozen=True)
class LoadRows:
    """Cleaned rows of every load, keyed by (series_id, load_id, month), with the load order."""

    features: DataFrame
    target: DataFrame
    loads: DataFrame  # series_id, load_id, batch_id, is_upload, uploaded_at

    def table(self, name: str) -> DataFrame:
        return self.features if name == "features" else self.target


def load_order(df: DataFrame):
    """Loads apply initial first, then uploads by arrival time, then batch id."""
    return F.struct(
        F.col("is_upload").cast("int").alias("o1"),
        F.col("load_uploaded_at").alias("o2"),
        F.col("load_id").alias("o3"),
    )


def load_table(
    feeds: FeedSet, contract: FeedContract, accepted_only: bool = True, validation: DataFrame | None = None, per_batch: bool = False
) -> DataFrame:
    """One row per load: a series' initial files, or one (accepted) upload batch.

    ``validation`` is a precomputed ``validate_batches`` result; without it the
    batches are validated here.  With ``per_batch`` initial batches are loads like
    any other: they have no precedence over uploads that arrived before them."""
    files = file_info(feeds.landing)
    per = files.groupBy(F.col("file_series_id").alias("series_id"), "origin", "batch_id").agg(
        F.min("uploaded_at").alias("uploaded_at")
    )
    initial = (
        per.where(F.col("origin") == "initial")
        .groupBy("series_id")
        .agg(F.min("uploaded_at").alias("load_uploaded_at"))
        .select("series_id", F.lit(INITIAL_LOAD).cast("bigint").alias("load_id"), F.lit(False).alias("is_upload"), "load_uploaded_at")
    )
    uploads = per.where(F.col("origin") == "upload").select(
        "series_id", F.col("batch_id").alias("load_id"), F.lit(True).alias("is_upload"), F.col("uploaded_at").alias("load_uploaded_at")
    )
    if accepted_only:
        checked = validation if validation is not None else validate_batches(feeds, contract)
        ok = checked.where("accepted").select(F.col("batch_id").alias("load_id"))
        uploads = uploads.join(ok, "load_id", "left_semi")
    if per_batch:
        initial = per.where(F.col("origin") == "initial").select(
            "series_id", F.col("batch_id").alias("load_id"), F.lit(False).alias("is_upload"), F.col("uploaded_at").alias("load_uploaded_at")
        )
        uploads = uploads.withColumn("is_upload", F.lit(False))
    return initial.unionByName(uploads)


def clean_loads(
    feeds: FeedSet, contract: FeedContract | None = None, loads: DataFrame | None = None, per_batch: bool = False
) -> LoadRows:
    """Clean every load on its own, all in one plan.

    An upload batch with an invalid rain date adds nothing to either table; the
    initial load of such a series still supplies its prices.  With ``per_batch``
    each batch (initial ones included) is its own load.
    """
    contract = contract or feeds.contract()
    loads = loads if loads is not None else load_table(feeds, contract)
    # The files of wanted loads are picked from the manifest, so feed rows are joined once.
    keys = loads.select("series_id", "load_id")
    files = feeds.landing.withColumn("load_id", load_of(per_batch)).join(keys, ["series_id", "load_id"], "left_semi")
    rain, bank, price = (tag_loads(feeds.feed(feed), files, per_batch=per_batch) for feed in FEEDS)
    features = clean_features(rain, bank, contract)
    failed_uploads = invalid_rain_loads(rain, uploads_only=True)
    target = clean_target(price).join(failed_uploads, ["series_id", "load_id"], "left_anti")
    return LoadRows(features, target, loads)


def _with_order(rows: DataFrame, loads: DataFrame) -> DataFrame:
    return rows.join(loads.select("series_id", "load_id", "is_upload", "load_uploaded_at"), ["series_id", "load_id"], "inner")


def winners(rows: DataFrame, loads: DataFrame, values: list[str]) -> DataFrame:
    """For each (series_id, month), the row of the earliest load that has it."""
    ordered = _with_order(rows, loads)
    first = F.min(F.struct(load_order(ordered).alias("order"), "load_id", "batch_id", *values)).alias("w")
    return ordered.groupBy("series_id", "month").agg(first).select(
        "series_id",
        "month",
        F.col("w.load_id").alias("load_id"),
        F.col("w.batch_id").alias("batch_id"),
        F.col("w.order").alias("load_order"),
        *[F.col(f"w.{c}").alias(c) for c in values],
    )


def stored_tables(rows: LoadRows) -> dict[str, DataFrame]:
    """The stored tables after applying every load: (series_id, month, batch_id, values..., origins...)."""
    return {name: winners(rows.table(name), rows.loads, [*vals, *TABLE_ORIGINS[name].values()]) for name, vals in TABLE_VALUES.items()}


def stored_rows(stored: dict[str, DataFrame]) -> DataFrame:
    """(table_name, series_id, month, batch_id, price) for every stored row."""
    f = stored["features"].select(F.lit("features").alias("table_name"), "series_id", "month", "batch_id", F.lit(None).cast("double").alias("price"))
    t = stored["target"].select(F.lit("target").alias("table_name"), "series_id", "month", "batch_id", F.col(PRICE).alias("price"))
    return f.unionByName(t)


def stored_cells(stored: dict[str, DataFrame]) -> DataFrame:
    """(table_name, series_id, month, column_name, value) for every stored value."""
    out = []
    for name, values in TABLE_VALUES.items():
        typed = stored[name].select("series_id", "month", *[F.col(c).cast("double").alias(c) for c in values])
        cells = typed.unpivot(["series_id", "month"], list(values), "column_name", "value")
        out.append(cells.select(F.lit(name).alias("table_name"), "*"))
    return out[0].unionByName(out[1])


def provenance(stored: dict[str, DataFrame]) -> DataFrame:
    """(table_name, series_id, month, feed, batch_id, file_name, line_no): the landed lines that each
    stored row's values come from, one per feed of its table."""
    out = []
    for name, origins in TABLE_ORIGINS.items():
        lines = F.array(*[F.struct(F.lit(feed).alias("feed"), F.col(column).alias("line")) for feed, column in origins.items()])
        rows = stored[name].select(F.lit(name).alias("table_name"), "series_id", "month", F.inline(lines))
        out.append(rows.select("table_name", "series_id", "month", "feed", "line.batch_id", "line.file_name", "line.line_no"))
    return out[0].unionByName(out[1])


def new_rows(rows: LoadRows) -> DataFrame:
    """Each accepted upload's cleaned months that the initially built table lacks
    (other batches are not considered)."""
    out = []
    for name in TABLE_VALUES:
        t = rows.table(name)
        base = t.where(F.col("load_id") == INITIAL_LOAD).select("series_id", "month")
        up = t.where(F.col("load_id") != INITIAL_LOAD)
        fresh = up.join(base, ["series_id", "month"], "left_anti")
        out.append(fresh.select(F.col("load_id").alias("batch_id"), F.lit(name).alias("table_name"), "series_id", "month"))
    return out[0].unionByName(out[1])


def ignored_conflicts(rows: LoadRows, stored: dict[str, DataFrame]) -> DataFrame:
    """Upload rows not appended because the month was already stored, and whether values agree."""
    out = []
    for name, vals in TABLE_VALUES.items():
        up = rows.table(name).where(F.col("load_id") != INITIAL_LOAD).select("series_id", "load_id", "month", *vals)
        win = stored[name].select(
            "series_id", "month", F.col("load_id").alias("w_load"), F.col("batch_id").alias("stored_batch_id"), *[F.col(c).alias(f"w_{c}") for c in vals]
        )
        j = up.join(win, ["series_id", "month"], "inner").where(F.col("w_load") != F.col("load_id"))
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"w_{c}")) for c in vals])
        out.append(
            j.select(
                F.col("load_id").alias("batch_id"), F.lit(name).alias("table_name"), "series_id", "month", "stored_batch_id", same.alias("same")
            )
        )
    return out[0].unionByName(out[1])


def without_each_upload(rows: LoadRows) -> DataFrame:
    """What would become of the rows that each accepted upload supplied, had that upload alone never come.

    A month goes to the next load, in order of application, that has it too, or vanishes
    (``replaced_by`` is null).  ``n_changed`` counts the values that would differ.
    """
    out = []
    for name, values in TABLE_VALUES.items():
        ordered = _with_order(rows.table(name), rows.loads)
        row = F.struct("load_id", *values)
        turn = Window.partitionBy("series_id", "month").orderBy(load_order(ordered))
        both = ordered.select("series_id", "month", F.row_number().over(turn).alias("turn"), row.alias("now"), F.lead(row).over(turn).alias("then"))
        supplied = both.where((F.col("turn") == 1) & (F.col("now.load_id") != INITIAL_LOAD))
        changed = sum(((~F.col(f"now.{c}").eqNullSafe(F.col(f"then.{c}"))).cast("int") for c in values), F.lit(0))
        price = lambda side: F.col(f"{side}.{PRICE}") if PRICE in values else F.lit(None).cast("double")
        out.append(
            supplied.select(
                F.col("now.load_id").alias("batch_id"), F.lit(name).alias("table_name"), "series_id", "month", F.col("then.load_id").alias("replaced_by"),
                F.when(F.col("then").isNotNull(), changed).alias("n_changed"), price("now").alias("old_price"), price("then").alias("new_price"),
            )
        )
    return out[0].unionByName(out[1])


def backfilled_months(stored: dict[str, DataFrame]) -> DataFrame:
    """Months appended by an upload that are older than the latest month the series
    already had stored in that table just before the batch was applied."""
    out = []
    for name in TABLE_VALUES:
        s = stored[name]
        per_load = s.groupBy("series_id", "load_id", "load_order").agg(F.max("month").alias("max_month"))
        w = Window.partitionBy("series_id").orderBy("load_order").rowsBetween(Window.unboundedPreceding, -1)
        before = per_load.select("series_id", "load_id", F.max("max_month").over(w).alias("latest_before"))
        j = s.where(F.col("load_id") != INITIAL_LOAD).join(before, ["series_id", "load_id"], "inner")
        out.append(
            j.where(F.col("month") < F.col("latest_before")).select(
                F.col("load_id").alias("batch_id"), F.lit(name).alias("table_name"), "series_id", "month", "latest_before"
            )
        )
    return out[0].unionByName(out[1])


def ingest_report(stored: dict[str, DataFrame], accepted: DataFrame) -> DataFrame:
    """Per accepted batch and table: how many rows it appended and their months."""
    grid = accepted.select("batch_id", "series_id", F.explode(F.array(*[F.lit(t) for t in TABLE_VALUES])).alias("table_name"))
    added = stored_rows(stored).where(F.col("batch_id").isNotNull())
    per = added.groupBy("table_name", "batch_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_added"), F.array_sort(F.collect_list(month_label("month"))).alias("added_months")
    )
    j = grid.join(per, ["table_name", "batch_id"], "left")
    return j.select(
        "batch_id",
        "series_id",
        "table_name",
        F.coalesce("n_added", F.lit(0)).cast("int").alias("n_added"),
        F.coalesce("added_months", F.array().cast("array<string>")).alias("added_months"),
    )


def upload_anomalies(stored: dict[str, DataFrame]) -> DataFrame:
    """The values each upload appended, against those its series had in the table just before.

    One row per batch and value column; loads that found no stored row of their series give none.
    """
    out = []
    for name, values in TABLE_VALUES.items():
        rows = stored[name].select("series_id", "load_id", "load_order", *[F.col(c).cast("double").alias(c) for c in values])
        cells = rows.unpivot(["series_id", "load_id", "load_order"], list(values), "column_name", "value")
        v = F.col("value")
        added = cells.groupBy("series_id", "load_id", "load_order", "column_name").agg(
            F.count(F.lit(1)).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"), F.sum(v).alias("total")
        )
        earlier = Window.partitionBy("series_id", "column_name").orderBy("load_order").rowsBetween(Window.unboundedPreceding, -1)
        before = added.select(
            "series_id",
            "load_id",
            "column_name",
            F.sum("n").over(earlier).alias("n_before"),
            F.min("lo").over(earlier).alias("min_before"),
            F.max("hi").over(earlier).alias("max_before"),
            (F.sum("total").over(earlier) / F.sum("n").over(earlier)).alias("mean_before"),
        ).where((F.col("load_id") != INITIAL_LOAD) & (F.col("n_before") > 0))
        keys = ["series_id", "load_id", "column_name"]
        outside = ((v < F.col("min_before")) | (v > F.col("max_before"))).cast("int")
        joined = cells.join(before, keys).groupBy(*keys, "n_before", "min_before", "max_before", "mean_before")
        out.append(joined.agg(F.count(F.lit(1)).alias("n_new"), F.avg(v).alias("mean_new"), F.sum(outside).alias("n_outside")))
    whole = lambda c: F.col(c).cast("int").alias(c)
    return out[0].unionByName(out[1]).select(
        F.col("load_id").alias("batch_id"), "series_id", "column_name", whole("n_before"), whole("n_new"),
        "min_before", "max_before", "mean_before", "mean_new", F.coalesce("n_outside", F.lit(0)).cast("int").alias("n_outside"),
    )


def coverage(features: DataFrame, target: DataFrame) -> DataFrame:
    """Per series, the months present in both stored tables as sorted 'YYYY-MM' labels."""
    both = features.select("series_id", "month").distinct().join(target.select("series_id", "month").distinct(), ["series_id", "month"])
    return both.groupBy("series_id").agg(
        F.array_sort(F.collect_list(month_label("month"))).alias("months"),
        F.count(F.lit(1)).cast("int").alias("n_months"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )


def coverage_gaps(stored: dict[str, DataFrame]) -> DataFrame:
    """Calendar months strictly inside each series' stored span with no stored row."""
    out = []
    for name, t in stored.items():
        keys = t.select("series_id", "month")
        span = keys.groupBy("series_id").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
        cal = span.select("series_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
        gaps = cal.join(keys, ["series_id", "month"], "left_anti")
        out.append(gaps.select(F.lit(name).alias("table_name"), "series_id", "month"))
    return out[0].unionByName(out[1])


def forecastable_months(features: DataFrame, target: DataFrame, lookback: int = 3) -> DataFrame:
    """Months whose previous ``lookback`` calendar months are all in both stored tables."""
    both = features.select("series_id", "month").join(target.select("series_id", "month"), ["series_id", "month"])
    cand = both.select("series_id", F.explode(F.sequence(F.lit(1), F.lit(lookback))).alias("k"), "month").select(
        "series_id", F.add_months("month", F.col("k")).alias("month")
    )
    ok = cand.groupBy("series_id", "month").count().where(F.col("count") == lookback).select("series_id", "month")
    actual = target.select("series_id", "month", F.lit(True).alias("has_actual"))
    return ok.join(actual, ["series_id", "month"], "left").select("series_id", "month", F.coalesce("has_actual", F.lit(False)).alias("has_actual"))


def summarize_tables(features: DataFrame, target: DataFrame) -> DataFrame:
    """Per stored table and series: row count and first and last month."""
    parts = []
    for name, t in (("features", features), ("target", target)):
        parts.append(
            t.groupBy("series_id").agg(
                F.count(F.lit(1)).alias("n_rows"), F.min("month").alias("first_month"), F.max("month").alias("last_month")
            ).select(F.lit(name).alias("table_name"), "series_id", F.col("n_rows").cast("bigint"), "first_month", "last_month")
        )
    return parts[0].unionByName(parts[1])
