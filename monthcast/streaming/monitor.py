"""Error of the frozen models after every accepted upload, over the history stored then.

The history a batch sees is the set of stored rows that arrived no later than the
batch (by arrival time, then batch id).  Each accepted upload batch gets its own
copy of its series' rows up to that point, windowed separately, so the training
matrix of every snapshot is exactly the one a sequential run would have built.
The copies grow with the number of uploads per series, never with other series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.operators import features, model
from monthcast.sources.columns import FEATURE_COLUMNS, PRICE


def _order(at: str, batch: str):
    return F.struct(F.col(at).alias("t"), F.col(batch).alias("b"))


def error_after_each_batch(stored: dict[str, DataFrame], accepted: DataFrame, models: DataFrame) -> DataFrame:
    """(batch_id, series_id, n_rows, rmse, r2) for each accepted upload of a series with a model."""
    f = stored["features"].select("series_id", "month", *FEATURE_COLUMNS, _order("arrived_at", "batch_id").alias("fo"))
    t = stored["target"].select("series_id", "month", PRICE, _order("arrived_at", "batch_id").alias("to"))
    rows = f.join(t, ["series_id", "month"]).select(
        "*", F.when(F.col("fo") > F.col("to"), F.col("fo")).otherwise(F.col("to")).alias("row_order")
    )
    batches = accepted.join(models.select("series_id"), "series_id", "left_semi").select(
        F.col("batch_id").alias("snapshot"), "series_id", _order("uploaded_at", "batch_id").alias("snap_order")
    )
    snap = rows.join(batches, "series_id").where(F.col("row_order") <= F.col("snap_order"))
    snap = snap.drop("fo", "to", "row_order", "snap_order")
    keys = ("snapshot", "series_id")
    matrix = features.training_matrix(snap, keys=keys)
    packed = features.assemble_features(matrix, keys=keys)
    m = models.select("series_id", "positions", "means", "scales", "exponents", "coefficients", "intercept")
    pred = packed.join(m, "series_id").select("snapshot", "series_id", "label", model.prediction().alias("predicted"))
    err = model.error_by_series(pred, keys=keys)
    return err.select(F.col("snapshot").alias("batch_id"), "series_id", "n_rows", "rmse", "r2")
