"""Forecasts made after every load, kept in a log and set beside the prices that arrive later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.operators import features, model
from monthcast.plans.ledger import StoredTables
from monthcast.sources.columns import PRICE

LOG = "forecast_log"
LOOKBACK = 3


def next_months(tables: dict[str, DataFrame], loads: DataFrame) -> DataFrame:
    """(series_id, load_no, batch_id, month, known): after each load, the latest month that could be forecast.

    That is the latest month whose preceding calendar months were in both tables by then;
    ``known`` says whether its price was stored too.  Stored rows never change, so the load that
    brought each row tells the state after every load, and no load has to be replayed.
    """
    at = {
        name: table.join(loads.select("series_id", "load_id", "load_no"), ["series_id", "load_id"]).select("series_id", "month", F.col("load_no").alias(name))
        for name, table in tables.items()
    }
    both = at["features"].join(at["target"], ["series_id", "month"]).select("series_id", "month", F.greatest("features", "target").alias("since"))
    later = F.explode(F.sequence(F.lit(1), F.lit(LOOKBACK)))
    asked = both.select("series_id", "month", "since", later.alias("k")).select("series_id", F.add_months("month", F.col("k")).alias("month"), "since")
    ready = asked.groupBy("series_id", "month").agg(F.count(F.lit(1)).alias("n"), F.max("since").alias("load_no")).where(F.col("n") == LOOKBACK)
    latest = ready.groupBy("series_id", "load_no").agg(F.max("month").alias("ready"))
    so_far = Window.partitionBy("series_id").orderBy("load_no")
    after = loads.join(latest, ["series_id", "load_no"], "left").select("series_id", "load_no", "batch_id", F.max("ready").over(so_far).alias("month"))
    after = after.where("month is not null").join(at["target"], ["series_id", "month"], "left")
    return after.select("series_id", "load_no", "batch_id", "month", F.coalesce(F.col("target") <= F.col("load_no"), F.lit(False)).alias("known"))


def log_forecasts(stored: StoredTables, models: DataFrame) -> None:
    """Append the forecasts of loads that the log lacks, with the models in force now.

    A run's forecasts are one folder of the log, so a stop leaves nothing half-written that counts.
    """
    base, last = stored.span()
    logged = stored.store.last_finished(LOG, "run")
    if logged >= last:
        return
    tables = stored.tables((base, last))
    due = next_months(tables, stored.loads())
    if logged >= base:
        due = due.join(stored.read(LOG, (base, logged)).select("series_id", "load_no"), ["series_id", "load_no"], "left_anti")
    scored = model.score(models, features.forecast_matrix(features.join_target(tables["features"], tables["target"])))
    rows = due.join(scored, ["series_id", "month"]).withColumn("logged_at", F.current_timestamp())
    stored.store.write(rows, f"{LOG}/run={last}")


def track_record(stored: StoredTables) -> DataFrame:
    """Every logged forecast beside the price stored for its month by now."""
    span = stored.span()
    actual = stored.read("target", span).select("series_id", "month", F.col(PRICE).alias("actual"))
    logged = stored.read(LOG, span).select("series_id", "load_no", "batch_id", "month", "predicted", "known")
    return logged.join(actual, ["series_id", "month"], "left").select("series_id", "load_no", "batch_id", "month", "predicted", "known", "actual")
