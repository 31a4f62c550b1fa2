"""Forecast requests judged, as they arrive, against the history stored at their time.

Stored values never change once appended, so the tables as they stood at time
``T`` are exactly the stored rows that arrived at or before ``T``.  Each stored
row carries its arrival time, and a request is checked with plain joins on that
time: no per-request snapshot is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.functions import month_label
from monthcast.operators import features, model, requests
from monthcast.plans.store import TableStore
from monthcast.sources.columns import PRICE
from monthcast.streaming.ingest import stream_table


def check_as_of(reqs: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Per request: 'invalid', 'refused' (a look-back month not stored at request time) or 'ok'."""
    parsed = requests.parse_requests(reqs)
    exp = requests.expand_requests(reqs)
    n_months = exp.groupBy("request_id").agg(F.count(F.lit(1)).cast("int").alias("n_months"))
    lb = requests.lookback_months(exp).join(reqs.select("request_id", "requested_at"), "request_id")
    missing = []
    for name, table in stored.items():
        arrived = table.select("series_id", "month", "arrived_at")
        j = lb.join(arrived, ["series_id", "month"], "left")
        gone = j.where(F.col("arrived_at").isNull() | (F.col("arrived_at") > F.col("requested_at").cast("timestamp_ntz")))
        missing.append(gone.select("request_id", F.lit(name).alias("table_name"), "month"))
    n_missing = missing[0].unionByName(missing[1]).groupBy("request_id").agg(F.count(F.lit(1)).cast("int").alias("n_missing"))
    out = parsed.select("request_id", "series_id", F.col("requested_at").cast("timestamp_ntz").alias("requested_at"), "reason")
    out = out.join(n_months, "request_id", "left").join(n_missing, "request_id", "left")
    n_m = F.coalesce("n_months", F.lit(0)).cast("int")
    n_x = F.coalesce("n_missing", F.lit(0)).cast("int")
    status = F.when(F.col("reason").isNotNull(), "invalid").when(n_x > 0, "refused").otherwise("ok")
    return out.select("request_id", "series_id", "requested_at", status.alias("status"), n_m.alias("n_months"), n_x.alias("n_missing"))


def forecast_as_of(reqs: DataFrame, stored: dict[str, DataFrame], models: DataFrame) -> DataFrame:
    """Forecasts for requests whose history was complete at request time, with the actual
    price stored by then (NULL otherwise)."""
    status = check_as_of(reqs, stored).where(F.col("status") == "ok").select("request_id", "requested_at")
    exp = requests.expand_requests(reqs).join(status, "request_id")
    feats, target = stored["features"], stored["target"]
    needed = requests.lookback_months(exp.select("request_id", "series_id", "month")).select("series_id", "month").distinct()
    joined = features.join_target(feats, target).join(needed, ["series_id", "month"], "left_semi")
    preds = model.score(models, features.forecast_matrix(joined))
    out = exp.join(preds, ["series_id", "month"], "inner")
    actual = target.select("series_id", "month", F.col(PRICE).alias("_price"), "arrived_at")
    out = out.join(actual, ["series_id", "month"], "left")
    seen = F.col("arrived_at") <= F.col("requested_at")
    return out.select(
        "request_id",
        "series_id",
        "month",
        month_label("month").alias("label"),
        "predicted",
        F.when(seen, F.col("_price")).alias("actual"),
    )


def unanswered_as_of(reqs: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """The requests that get no forecast: invalid ones with their reason, and those refused for missing history."""
    reasons = requests.parse_requests(reqs).select("request_id", "reason")
    return check_as_of(reqs, stored).where("status <> 'ok'").join(reasons, "request_id")


def run_request_stream(spark, folder: str, store: TableStore, answers: dict, name: str) -> DataFrame:
    """Read the requests as a stream and write what each function of ``answers`` returns to the table of its name.

    The table ``name`` is returned.  Each micro-batch has a folder of its own, so one that is replayed after a stop replaces
    its answers.
    """
    reqs = stream_table(spark, folder, "forecast_requests")

    def handle(batch: DataFrame, micro_batch: int) -> None:
        for table, answer in answers.items():
            store.write(answer(batch), f"{table}/micro_batch={micro_batch}")

    query = (
        reqs.writeStream.foreachBatch(handle)
        .option("checkpointLocation", store.path(f"_{name}_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read(name).drop("micro_batch")
