"""Runnable jobs over a folder of landed tables.

Every job takes a SparkSession and the folder holding the landed Parquet tables
(``rain_feed``, ``bank_feed``, ``price_feed``, ``landing_files``,
``feed_columns`` and ``forecast_requests``) and returns a DataFrame.

A job builds its inputs through a :class:`Context`, which computes each shared
intermediate (validation, cleaned loads, stored tables, training matrix,
models) once and cuts its lineage with a reliable checkpoint in the session's
shared checkpoint folder.  Downstream plans then start from small, already
materialised tables, and a lost executor never forces a recomputation from the
raw feeds.  Jobs that persist something (stored tables, coverage, settings,
models, run history) write it under a fresh store in the same shared folder and
return rows read back from what they wrote.
"""

from __future__ import annotations

import warnings
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.functions import epoch_seconds, from_epoch_seconds, month_label, shift_months
from monthcast.operators import clean, features, model, quality, requests, validate
from monthcast.operators.clean import INITIAL_LOAD
from monthcast.plans import ingest, pooled, track
from monthcast.plans.ledger import StoredTables
from monthcast.plans.registry import ModelRegistry
from monthcast.plans.store import (
    TableStore,
    append_history,
    metrics_to_history,
    save_settings,
    shared_root,
)
from monthcast.session import ship_package
from monthcast.sources.columns import FEATURE_COLUMNS, IMACEC_COLUMNS, IVCM, PRICE
from monthcast.sources.feeds import FeedSet, read_feed_set
from monthcast.sources.landing import list_uploads, read_landing
from monthcast.sources.routing import route_files
from monthcast.streaming import ingest as stream_ingest_plan
from monthcast.streaming import monitor as stream_monitor
from monthcast.streaming import requests as stream_requests

TRAIN_METRICS = ["test_rmse", "test_r2", "all_rmse", "all_r2"]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy."""
    return df.checkpoint(eager=True)


class Context:
    """The landed tables of one folder and the intermediates a job derives from them."""

    def __init__(self, spark: SparkSession, folder: str = "", feeds: FeedSet | None = None):
        self.spark = spark
        shared_root(spark)
        ship_package(spark)
        self.fs = feeds or read_feed_set(spark, folder)
        self.contract = self.fs.contract()

    # ------------------------------------------------------------ validation and loads

    @cached_property
    def validation(self) -> DataFrame:
        return materialize(validate.validate_batches(self.fs, self.contract))

    @cached_property
    def accepted(self) -> DataFrame:
        return self.validation.where("accepted")

    @cached_property
    def rows(self) -> ingest.LoadRows:
        """Cleaned rows of the initial load of every series and of every accepted upload."""
        loads = materialize(ingest.load_table(self.fs, self.contract, validation=self.validation))
        raw = ingest.clean_loads(self.fs, self.contract, loads)
        return ingest.LoadRows(materialize(raw.features), materialize(raw.target), loads)

    @cached_property
    def initial_rows(self) -> ingest.LoadRows:
        """Cleaned rows of the initial loads only (no validation needed)."""
        if "rows" in self.__dict__:
            r = self.rows
            keep = F.col("load_id") == INITIAL_LOAD
            return ingest.LoadRows(r.features.where(keep), r.target.where(keep), r.loads.where(keep))
        loads = ingest.load_table(self.fs, self.contract, accepted_only=False).where(F.col("load_id") == INITIAL_LOAD)
        raw = ingest.clean_loads(self.fs, self.contract, loads)
        return ingest.LoadRows(materialize(raw.features), materialize(raw.target), loads)

    # ------------------------------------------------------------ tables

    @cached_property
    def initial(self) -> dict[str, DataFrame]:
        """The tables as built from the initial files: (series_id, month, values..., batch_id)."""
        r = self.initial_rows
        return {name: r.table(name).select(columns) for name, columns in ingest.STORED_COLUMNS.items()}

    @cached_property
    def stored(self) -> dict[str, DataFrame]:
        """The stored tables after every accepted upload, with load provenance."""
        return {name: materialize(t) for name, t in ingest.stored_tables(self.rows).items()}

    @cached_property
    def initial_joined(self) -> DataFrame:
        return features.join_target(self.initial["features"], self.initial["target"])

    @cached_property
    def stored_joined(self) -> DataFrame:
        return features.join_target(self.stored["features"], self.stored["target"])

    @cached_property
    def matrix(self) -> DataFrame:
        """The training matrix over the initially built tables."""
        return materialize(features.training_matrix(self.initial_joined))

    @cached_property
    def split(self) -> DataFrame:
        return materialize(model.holdout_split(self.matrix))

    def models(self, settings: DataFrame | None = None) -> DataFrame:
        return materialize(model.train_models(self.split, settings))

    @cached_property
    def requests(self) -> DataFrame:
        if self.fs.requests is None:
            raise ValueError("the folder has no forecast_requests table")
        return self.fs.requests


# ---------------------------------------------------------------- sources and checks


def scan_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Every checked cell of the three feeds, NA tokens as NULL, with file order kept."""
    ctx = Context(spark, folder)
    return quality.scan_feeds(ctx.fs, ctx.contract)


def source_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed file's feed by its header, whether it is CSV and its column count."""
    return route_files(read_feed_set(spark, folder).landing)


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Required columns missing from each routed file's header."""
    ctx = Context(spark, folder)
    return validate.check_required_columns(ctx.fs, ctx.contract)


def check_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per file and required column."""
    ctx = Context(spark, folder)
    return quality.check_nulls(ctx.fs, ctx.contract)


def check_batch_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each upload batch has three CSV files covering every feed."""
    return validate.check_batch_complete(read_feed_set(spark, folder).landing)


def validate_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject each upload batch as a whole, with the first reason."""
    ctx = Context(spark, folder)
    return validate.validate_batches(ctx.fs, ctx.contract)


def feed_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, repeats, missing and unreadable cells and repeated months per landed file."""
    ctx = Context(spark, folder)
    return quality.feed_quality_summary(ctx.fs, ctx.contract)

def _saved_rejects(ctx: Context, store: TableStore) -> DataFrame:
    """Keep the unreadable cells beside the typed tables for inspection."""
    store.write(quality.parse_rejects(ctx.fs, ctx.contract), "rejects")
    return store.read("rejects")


def parse_rejects(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Non-missing cells that their column's parsing rule cannot read, as written to the rejects table."""
    return _saved_rejects(Context(spark, folder), store or TableStore.fresh(spark, "rejects"))


def duplicate_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months written on several lines of one file, and whether the copies differ."""
    return quality.duplicate_months(read_feed_set(spark, folder))


# ---------------------------------------------------------------- cleaning steps


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Rain lines whose date and region cells are all present."""
    return clean.drop_incomplete(read_feed_set(spark, folder).rain)


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first price line per series and month in file order."""
    fs = read_feed_set(spark, folder)
    return clean.dedup_keep_first(fs.price, fs.landing)


def select_by_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """The bank feed's period, GDP and index columns, chosen by name."""
    return clean.select_by_pattern(read_feed_set(spark, folder).bank)


def normalize_iso_dates(spark: SparkSession, folder: str) -> DataFrame:
    return clean.normalize_iso_dates(read_feed_set(spark, folder).rain)


def normalize_period_dates(spark: SparkSession, folder: str) -> DataFrame:
    return clean.normalize_period_dates(read_feed_set(spark, folder).bank)


def normalize_named_months(spark: SparkSession, folder: str) -> DataFrame:
    return clean.normalize_named_months(read_feed_set(spark, folder).price)


def normalize_dotted_integers(spark: SparkSession, folder: str) -> DataFrame:
    return clean.normalize_dotted_integers(read_feed_set(spark, folder).bank)


def normalize_index_values(spark: SparkSession, folder: str) -> DataFrame:
    return clean.normalize_index_values(read_feed_set(spark, folder).bank)


def prepare_features(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Typed feature rows per series and month from the initial rain and bank files.

    Cells that can't be read go to the rejects table.
    """
    ctx = Context(spark, folder)
    _saved_rejects(ctx, store or TableStore.fresh(spark, "features"))
    return ctx.initial["features"].select("series_id", "month", *FEATURE_COLUMNS)


def prepare_target(spark: SparkSession, folder: str) -> DataFrame:
    """One price per series and month from the initial price files."""
    return clean.prepare_target(read_feed_set(spark, folder))


def join_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Months both cleaned initial feeds hold, with the lines chosen from each."""
    ctx = Context(spark, folder)
    return clean.join_sources(ctx.fs, ctx.contract)


def index_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Min and max of each index column per series against the plausible range of an index at 100."""
    ctx = Context(spark, folder)
    cols = list(IMACEC_COLUMNS) + [IVCM]
    long = ctx.initial["features"].select("series_id", *cols).unpivot(["series_id"], cols, "column_name", "v")
    agg = long.groupBy("series_id", "column_name").agg(F.min("v").alias("min_value"), F.max("v").alias("max_value"))
    return agg.withColumn("passes", (F.col("max_value") > 100) & (F.col("min_value") > 30))


def epoch_time_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored month keys as epoch seconds and back."""
    t = clean.prepare_target(read_feed_set(spark, folder))
    secs = epoch_seconds("month")
    return t.select("series_id", "month", secs.alias("epoch_seconds"), from_epoch_seconds(secs).alias("month_back"))


def shift_months_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored month keys moved by whole calendar months."""
    t = clean.prepare_target(read_feed_set(spark, folder))
    return t.select(
        "series_id",
        "month",
        shift_months("month", -1).alias("prev_1"),
        shift_months("month", -2).alias("prev_2"),
        shift_months("month", -3).alias("prev_3"),
        shift_months("month", 1).alias("next_1"),
    )


def format_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored prices labelled 'YYYY-MM' and rounded to cents."""
    t = clean.prepare_target(read_feed_set(spark, folder))
    return t.select("series_id", "month", month_label("month").alias("Fecha"), F.round(PRICE, 2).alias("Precio_real"))


# ---------------------------------------------------------------- features


def join_target(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).initial_joined


def rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    return features.rolling_mean(Context(spark, folder).initial_joined)


def rolling_std(spark: SparkSession, folder: str) -> DataFrame:
    return features.rolling_std(Context(spark, folder).initial_joined)


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.lag_features(Context(spark, folder).initial_joined)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.assemble_features(Context(spark, folder).matrix)


def chronological_order(spark: SparkSession, folder: str) -> DataFrame:
    return features.chronological_order(Context(spark, folder).stored_joined)


# ---------------------------------------------------------------- stored tables and ingest


def rebuild_tables(spark: SparkSession, folder: str, store: TableStore | None = None, mode: str = "replace") -> DataFrame:
    """Reset the stored tables from the initial files, refresh coverage, summarise what is stored.

    With ``mode`` "fail", tables that exist already are left as they are, with a warning.
    """
    ctx = Context(spark, folder)
    stored = StoredTables(store or TableStore.fresh(spark))
    if mode == "fail" and stored.span()[1] >= 0:
        warnings.warn("the store already exists; its tables were left unchanged", stacklevel=2)
    else:
        stored.rebuild(ctx.fs, ctx.contract)
    return ingest.summarize_tables(**stored.tables())


def incremental_ingest(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Apply every landed batch that the store hasn't judged yet: the initial files, then accepted uploads.

    If the store holds models, their error over the grown tables is recorded.
    """
    return ingest.stored_rows(_grown(Context(spark, folder), store or TableStore.fresh(spark)).tables())


def load_csv_folder(spark: SparkSession, root: str, feed_columns: DataFrame, uploads: DataFrame | None = None, store: TableStore | None = None) -> DataFrame:
    """Build or update the stored tables from a landing folder of CSV files; one row per stored value.

    ``uploads`` names the files with their batch, series, origin and arrival time; without it
    they follow from the folder's layout, ``<root>/<series>/<batch>/<file>``.  Files of batches
    that the store has judged aren't opened.
    """
    store = store or TableStore.fresh(spark)
    stored = StoredTables(store)
    uploads = uploads if uploads is not None else list_uploads(spark, root)
    ctx = Context(spark, feeds=read_landing(spark, root, feed_columns, stored.unseen(uploads)))
    return ingest.stored_cells(_grown(ctx, store).tables())


def _grown(ctx: Context, store: TableStore) -> StoredTables:
    """The store's tables after applying what is new among the landed feeds."""
    stored = StoredTables(store)
    stored.add(ctx.fs, ctx.contract)
    if not ModelRegistry(store).is_empty():
        record_error(stored, store)
    return stored


def stored_provenance(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """The batch, file and line that every stored row's values come from, one row per feed."""
    return ingest.provenance(_grown(Context(spark, folder), store or TableStore.fresh(spark)).tables())


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted batch and table, the months it appended."""
    ctx = Context(spark, folder)
    return ingest.ingest_report(ctx.stored, ctx.accepted)


def new_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.new_rows(Context(spark, folder).rows)


def ignored_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return ingest.ignored_conflicts(ctx.rows, ctx.stored)


def withdraw_upload(spark: SparkSession, folder: str) -> DataFrame:
    """For each accepted upload, the stored rows that would change or vanish if it were withdrawn."""
    return ingest.without_each_upload(Context(spark, folder).rows)


def backfilled_months(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.backfilled_months(Context(spark, folder).stored)


def coverage(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Months in both stored tables per series; the list is saved beside the tables."""
    ctx = Context(spark, folder)
    cov = ingest.coverage(ctx.stored["features"], ctx.stored["target"])
    store = store or TableStore.fresh(spark)
    store.write_json(cov, "coverage")
    return store.read_json("coverage", cov.schema)


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.coverage_gaps(Context(spark, folder).stored)


def forecastable_months(spark: SparkSession, folder: str) -> DataFrame:
    st = Context(spark, folder).stored
    return ingest.forecastable_months(st["features"], st["target"])


def stored_as_of(spark: SparkSession, folder: str, as_of: str = "2021-12-31 23:59:59") -> DataFrame:
    """The stored target as it stood at ``as_of``, rebuilt from the loads that had arrived."""
    ctx = Context(spark, folder)
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    rows = ctx.rows
    loads = rows.loads.where(F.col("load_uploaded_at") <= cutoff)
    arrived = ingest.LoadRows(rows.features, rows.target, loads)
    return ingest.stored_tables(arrived)["target"].select("series_id", "month", PRICE, "batch_id")


# ---------------------------------------------------------------- requests


def expand_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.expand_requests(read_feed_set(spark, folder).requests)


def invalid_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests.invalid_requests(read_feed_set(spark, folder).requests)


def lookback_months(spark: SparkSession, folder: str) -> DataFrame:
    return requests.lookback_months(requests.expand_requests(read_feed_set(spark, folder).requests))


def select_months(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    lb = requests.lookback_months(requests.expand_requests(ctx.requests))
    return requests.select_months(lb, ctx.stored["target"])


def missing_history(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    lb = requests.lookback_months(requests.expand_requests(ctx.requests))
    return requests.missing_history(lb, ctx.stored["features"], ctx.stored["target"])


def attach_actuals(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return requests.attach_actuals(requests.expand_requests(ctx.requests), ctx.stored["target"])


def answer_requests(reqs: DataFrame, stored: dict[str, DataFrame], models: DataFrame) -> DataFrame:
    """One-month-ahead forecasts for every accepted request month, beside the stored actual.

    Invalid requests and requests missing any look-back month give no rows.  Only the
    stored rows of look-back months are windowed (the filter goes below the window).
    """
    feats, target = stored["features"], stored["target"]
    exp = requests.expand_requests(reqs)
    lb = requests.lookback_months(exp)
    refused = requests.missing_history(lb, feats, target).select("request_id").distinct()
    ok = exp.join(refused, "request_id", "left_anti")
    needed_hist = lb.join(refused, "request_id", "left_anti").select("series_id", "month").distinct()
    joined = features.join_target(feats, target).join(needed_hist, ["series_id", "month"], "left_semi")
    fm = features.forecast_matrix(joined)
    preds = model.score(models, fm)
    out = ok.join(preds, ["series_id", "month"], "inner")
    out = out.join(target.select("series_id", "month", F.col(PRICE).alias("actual")), ["series_id", "month"], "left")
    return out.select("request_id", "series_id", "month", month_label("month").alias("label"), "predicted", "actual")


def without_forecast(reqs: DataFrame, stored: dict[str, DataFrame], models: DataFrame) -> DataFrame:
    """Requests given no forecast, with the first reason that applies: the text can't be read,
    history is missing, or the series has no model."""
    expanded = requests.expand_requests(reqs)
    missing = requests.missing_history(requests.lookback_months(expanded), stored["features"], stored["target"])
    gone = missing.select("request_id", "month").distinct().groupBy("request_id").agg(F.count(F.lit(1)).cast("int").alias("n_missing_months"))
    readable = expanded.select("request_id", F.lit(True).alias("readable")).distinct()
    fitted = models.select("series_id", F.lit(True).alias("fitted")).distinct()
    judged = reqs.join(readable, "request_id", "left").join(gone, "request_id", "left").join(fitted, "series_id", "left")
    reason = (
        F.when(F.col("readable").isNull(), "unreadable")
        .when(F.col("n_missing_months").isNotNull(), "missing_history")
        .when(F.col("fitted").isNull(), "no_model")
    )
    return judged.select(
        "request_id", "series_id", "spec", reason.alias("reason"), F.coalesce("n_missing_months", F.lit(0)).alias("n_missing_months")
    ).where("reason is not null")


def forecast(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Answer the forecast requests against the stored tables with each series' model in force.

    New landed batches are applied first.  Models are fitted, and saved, only if the store has
    none.  Requests given no forecast are written with their reason.
    """
    ctx = Context(spark, folder)
    store = store or TableStore.fresh(spark, "forecast")
    stored = StoredTables(store)
    stored.add(ctx.fs, ctx.contract)
    tables, models = stored.tables(), saved_models(stored, store)
    store.write(without_forecast(ctx.requests, tables, models), "unanswered_requests")
    return answer_requests(ctx.requests, tables, models)


def unanswered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast requests given no forecast, with the reason and the number of missing months."""
    ctx = Context(spark, folder)
    stored = ctx.stored
    # A series gets a model exactly if its initial tables give enough training rows.
    enough = ctx.matrix.groupBy("series_id").count().where(F.col("count") >= model.MIN_MODEL_ROWS)
    return without_forecast(ctx.requests, stored, enough)


def initial_split(stored: StoredTables) -> DataFrame:
    """The hold-out split of the training matrix over what the initial files brought."""
    tables = {name: t.where(F.col("load_id") == INITIAL_LOAD) for name, t in stored.tables().items()}
    return materialize(model.holdout_split(features.training_matrix(features.join_target(**tables))))


def saved_models(stored: StoredTables, store: TableStore, tuned: bool = False) -> DataFrame:
    """The models in force; if the store has none, they are fitted on the initial files' rows and saved."""
    registry = ModelRegistry(store)
    if registry.is_empty():
        split = initial_split(stored)
        settings = save_settings(store, model.grid_search(split)) if tuned else None
        registry.publish(model.train_models(split, settings))
        append_history(store, metrics_to_history(registry.in_force(), "train", TRAIN_METRICS))
    return registry.in_force()


# ---------------------------------------------------------------- models


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    return Context(spark, folder).split.select("series_id", "month", "is_test", "fold")


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    return model.standardize(Context(spark, folder).matrix)


def mutual_information(spark: SparkSession, folder: str) -> DataFrame:
    return model.mutual_information(Context(spark, folder).matrix)


def pooled_mutual_information(spark: SparkSession, folder: str) -> DataFrame:
    return pooled.pooled_mutual_information(Context(spark, folder).matrix)


def select_top_features(spark: SparkSession, folder: str, k: int = 7) -> DataFrame:
    return model.select_top_features(model.mutual_information(Context(spark, folder).matrix), k)


def polynomial_features(spark: SparkSession, folder: str) -> DataFrame:
    feats = ("Precio_leche_shift3_mean", "Precio_leche_shift3_std", "Precio_leche_mes_anterior")
    return model.polynomial_features(Context(spark, folder).matrix, feats, 2)


def ridge_fit(spark: SparkSession, folder: str, alpha: float = 0.1) -> DataFrame:
    return model.ridge_fit(Context(spark, folder).matrix, alpha)


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    return model.cross_validate(Context(spark, folder).split)


def grid_search(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Best three-fold setting per series; the settings are saved and the best refit is recorded."""
    ctx = Context(spark, folder)
    store = store or TableStore.fresh(spark)
    store.write(model.grid_search(ctx.split), "grid")
    best = store.read("grid")
    _publish(store, model.train_models(ctx.split, save_settings(store, best)), "tune")
    return best


def _publish(store: TableStore, models: DataFrame, stage: str) -> DataFrame:
    """Put newly fitted models in force, add their metrics to the run history and return them as saved."""
    registry = ModelRegistry(store)
    release = registry.publish(models)
    saved = registry.in_force().where(F.col("release") == release)
    append_history(store, metrics_to_history(saved, stage, TRAIN_METRICS))
    return saved


def save_model_params(spark: SparkSession, folder: str) -> DataFrame:
    """Write each series' chosen settings with an explicit schema and read them back."""
    ctx = Context(spark, folder)
    return save_settings(TableStore.fresh(spark), model.grid_search(ctx.split))


def train_models(spark: SparkSession, folder: str, store: TableStore | None = None, settings: DataFrame | None = None) -> DataFrame:
    """Fit and save one model per series; metrics go to the run history."""
    ctx = Context(spark, folder)
    store = store or TableStore.fresh(spark)
    return _publish(store, model.train_models(ctx.split, settings), "train").select(*model.METRIC_COLUMNS)


def score(spark: SparkSession, folder: str) -> DataFrame:
    ctx = Context(spark, folder)
    return model.score(ctx.models(), ctx.matrix).select("series_id", "month", "predicted")


def save_load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions with the in-memory models and with the models reread from the model table."""
    ctx = Context(spark, folder)
    store = TableStore.fresh(spark)
    in_memory = ctx.models()
    before = model.score(in_memory, ctx.matrix).select("series_id", "month", F.col("predicted").alias("predicted_before"))
    store.write(in_memory, "models")
    after = model.score(store.read("models"), ctx.matrix).select("series_id", "month", F.col("predicted").alias("predicted_after"))
    return before.join(after, ["series_id", "month"], "inner")


def rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the previous-month stand-in prediction per series."""
    m = Context(spark, folder).matrix.select("series_id", "month", "label", F.col("Precio_leche_mes_anterior").alias("predicted"))
    return model.error_by_series(m).select("series_id", "n_rows", "rmse")


def r2(spark: SparkSession, folder: str) -> DataFrame:
    """R² of the previous-month stand-in prediction per series (1 - SSE/SST; a constant
    label scores 1 for a perfect fit and 0 otherwise; NULL below two rows)."""
    m = Context(spark, folder).matrix.select("series_id", "month", "label", F.col("Precio_leche_mes_anterior").alias("predicted"))
    return model.error_by_series(m).select("series_id", "n_rows", "r2")


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Label and the 141 features of every month of the initially built tables that has two earlier rows."""
    return Context(spark, folder).matrix


def forecast_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The 141 features for each month that follows three consecutive stored months."""
    return features.forecast_matrix(Context(spark, folder).stored_joined)


def monitor_error(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Apply new uploads, rescore every stored training row with the models in force and record the error."""
    ctx = Context(spark, folder)
    store = store or TableStore.fresh(spark)
    stored = StoredTables(store)
    stored.add(ctx.fs, ctx.contract)
    return record_error(stored, store)


def record_error(stored: StoredTables, store: TableStore) -> DataFrame:
    """Error of the store's models per series over its tables, added to the history."""
    matrix = features.training_matrix(features.join_target(**stored.tables()))
    store.write(model.error_by_series(model.score(saved_models(stored, store), matrix)), "monitor")
    saved = store.read("monitor")
    append_history(store, metrics_to_history(saved, "monitor", ["rmse", "r2"]))
    return saved


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """One training run and one monitoring run appended to a fresh history table."""
    store = TableStore.fresh(spark, "history")
    monitor_error(spark, folder, store)
    return store.read("history")


def _first_build(ctx: Context, store: TableStore) -> StoredTables:
    """Tables from the initial files, and models tuned and trained on them; left alone if the store has both."""
    stored = StoredTables(store)
    if stored.span()[1] < 0:
        stored.rebuild(ctx.fs, ctx.contract)
    saved_models(stored, store, tuned=True)
    return stored


def rebuild_and_train(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """First build: rebuild the tables, tune per series, train with the chosen settings and save."""
    ctx = Context(spark, folder)
    store = store or TableStore.fresh(spark, "build")
    stored = StoredTables(store)
    stored.rebuild(ctx.fs, ctx.contract)
    split = initial_split(stored)
    settings = save_settings(store, model.grid_search(split))
    return _publish(store, model.train_models(split, settings), "train").select(*model.METRIC_COLUMNS)


def retrain_models(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Tune and refit every series on its history after all uploads, beside the model it replaces.

    The new models are in force from then on; ``ModelRegistry.put_back`` returns to earlier ones.
    """
    ctx = Context(spark, folder)
    store = store or TableStore.fresh(spark, "retrain")
    stored = _first_build(ctx, store)
    old = materialize(ModelRegistry(store).in_force())
    stored.add(ctx.fs, ctx.contract)
    tables = stored.tables()
    split = materialize(model.holdout_split(features.training_matrix(features.join_target(**tables))))
    old_error = model.error_by_series(model.score(old, split.where("is_test"))).select("series_id", F.col("rmse").alias("old_test_rmse"))
    saved = _publish(store, model.train_models(split, save_settings(store, model.grid_search(split))), "retrain")
    before = initial_split(stored).groupBy("series_id").agg(F.count(F.lit(1)).cast("int").alias("n_rows_before"))
    joined = saved.join(before, "series_id", "left").join(old_error, "series_id", "left")
    return joined.select(
        "series_id", "k", "degree", "alpha", "n_train", "n_test", F.coalesce("n_rows_before", F.lit(0)).alias("n_rows_before"), "test_rmse", "test_r2", "old_test_rmse"
    )


def forecast_track_record(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """The forecast for each series' next month after every load, beside the price stored by now.

    Forecasts come from the saved models and are appended to a log; those of earlier runs are
    never made again.
    """
    ctx = Context(spark, folder)
    store = store or TableStore.fresh(spark, "track")
    stored = _first_build(ctx, store)
    stored.add(ctx.fs, ctx.contract)
    track.log_forecasts(stored, ModelRegistry(store).in_force())
    return track.track_record(stored)


def backtest(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Predict each past month with a model fitted only on the months before it.

    The error per series, of the models and of the previous month's price, is written beside it.
    """
    ctx = Context(spark, folder)
    store = store or TableStore.fresh(spark, "backtest")
    store.write(model.backtest(materialize(features.training_matrix(ctx.stored_joined))), "backtest")
    rows = store.read("backtest").withColumnRenamed("actual", "label")
    errors = [model.error_by_series(rows.select("series_id", "label", F.col(c).alias("predicted"))).withColumn("of", F.lit(c)) for c in ("predicted", "naive")]
    store.write(errors[0].unionByName(errors[1]), "backtest_errors")
    return store.read("backtest")


def upload_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """The values each upload added, against what its series had stored before."""
    return ingest.upload_anomalies(Context(spark, folder).stored)


def pooled_model(spark: SparkSession, folder: str) -> DataFrame:
    """One shared model over all series, saved as a one-row model table."""
    return pooled.pooled_model(Context(spark, folder).matrix, TableStore.fresh(spark, "pooled"))


# ---------------------------------------------------------------- streams


def _stream_store(spark: SparkSession, folder: str, store: TableStore | None = None) -> TableStore:
    """The store after ingesting what has landed; a given one resumes where its stream stopped."""
    store = store or TableStore.fresh(spark, "stream")
    stream_ingest_plan.run_stream_ingest(spark, folder, store)
    return store


def _stream_tables(store: TableStore) -> dict[str, DataFrame]:
    return StoredTables(store).with_arrival()


def stream_ingest(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Hold arriving feed lines until their batches are complete, and apply these; the stored rows after the stream."""
    return ingest.stored_rows(StoredTables(_stream_store(spark, folder, store)).tables())


def stream_request_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each request, read as a stream, judged against the history stored at its time."""
    store = _stream_store(spark, folder)
    tables = _stream_tables(store)
    return stream_requests.run_request_stream(
        spark, folder, store, {"request_checks": lambda reqs: stream_requests.check_as_of(reqs, tables)}, "request_checks"
    )


def stream_forecast(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Forecasts for requests read as a stream, from the history stored at each request's time.

    Refused and invalid requests go to ``stream_unanswered``.
    """
    ctx = Context(spark, folder)
    store = _stream_store(spark, folder, store)
    tables = _stream_tables(store)
    models = ctx.models()
    answers = {
        "stream_forecasts": lambda reqs: stream_requests.forecast_as_of(reqs, tables, models),
        "stream_unanswered": lambda reqs: stream_requests.unanswered_as_of(reqs, tables),
    }
    return stream_requests.run_request_stream(spark, folder, store, answers, "stream_forecasts")


def stream_monitor_error(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the frozen models over the history stored after each accepted upload batch."""
    ctx = Context(spark, folder)
    store = _stream_store(spark, folder)
    accepted = ctx.accepted.select("batch_id", "series_id", F.col("uploaded_at").cast("timestamp_ntz").alias("uploaded_at"))
    err = stream_monitor.error_after_each_batch(_stream_tables(store), accepted, ctx.models())
    store.write(err, "monitor_by_batch")
    saved = store.read("monitor_by_batch")
    history = metrics_to_history(saved, "stream_monitor", ["rmse", "r2"])
    append_history(store, history)
    return saved
