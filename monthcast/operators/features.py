"""Rolling and lagged features over each series in month order.

All window expressions share one ``Window.partitionBy(keys).orderBy(month)``, so
Spark plans a single exchange and a single sort for the 141 features.  A series
after cleaning holds at most one row per calendar month, so a window partition is
bounded by the month span, never by the raw row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions import shift_months
from monthcast.sources.columns import (
    FEATURE_COLUMNS,
    LAG_SUFFIX,
    MATRIX_FEATURES,
    MEAN_SUFFIX,
    PRICE,
    STD_SUFFIX,
    VALUE_COLUMNS,
)

KEYS = ("series_id",)
WIDTH = 3


def series_window(keys=KEYS):
    return Window.partitionBy(*keys).orderBy("month")


def join_target(features: DataFrame, target: DataFrame, keys=KEYS) -> DataFrame:
    """Stored features beside the stored price of the same series and month (inner join)."""
    return features.select(*keys, "month", *FEATURE_COLUMNS).join(
        target.select(*keys, "month", PRICE), [*keys, "month"], "inner"
    )


def rolling_mean_cols(width: int = WIDTH, keys=KEYS, columns=VALUE_COLUMNS) -> list[Column]:
    w = series_window(keys).rowsBetween(-width, -1)
    return [F.avg(F.col(c)).over(w).alias(c + MEAN_SUFFIX) for c in columns]


def rolling_std_cols(width: int = WIDTH, keys=KEYS, columns=VALUE_COLUMNS) -> list[Column]:
    w = series_window(keys).rowsBetween(-width, -1)
    return [F.stddev_samp(F.col(c)).over(w).alias(c + STD_SUFFIX) for c in columns]


def lag_cols(keys=KEYS, columns=VALUE_COLUMNS) -> list[Column]:
    w = series_window(keys)
    return [F.lag(F.col(c).cast("double"), 1).over(w).alias(c + LAG_SUFFIX) for c in columns]


def rolling_mean(joined: DataFrame, width: int = WIDTH, keys=KEYS) -> DataFrame:
    """Mean of each value over the up to ``width`` rows before each row (rows, not calendar months)."""
    return joined.select(*keys, "month", *rolling_mean_cols(width, keys))


def rolling_std(joined: DataFrame, width: int = WIDTH, keys=KEYS) -> DataFrame:
    """Sample standard deviation over the up to ``width`` rows before each row; NULL below two rows."""
    return joined.select(*keys, "month", *rolling_std_cols(width, keys))


def lag_features(joined: DataFrame, keys=KEYS) -> DataFrame:
    """The previous row's value of every column, whatever its month."""
    return joined.select(*keys, "month", *lag_cols(keys))


def training_matrix(joined: DataFrame, width: int = WIDTH, keys=KEYS) -> DataFrame:
    """Label at month t with features from the rows before t; rows lacking any feature
    (a series' first two rows) are dropped."""
    # Stored rows carry no NULL values, so a row has every feature exactly when two
    # earlier rows exist (the sample deviation of one row is undefined).  Testing the
    # row number keeps the filter to one expression instead of 141.
    feats = joined.select(
        *keys,
        "month",
        F.col(PRICE).alias("label"),
        F.row_number().over(series_window(keys)).alias("_row"),
        *rolling_mean_cols(width, keys),
        *rolling_std_cols(width, keys),
        *lag_cols(keys),
    )
    return feats.where((F.col("_row") >= 3) & F.col("label").isNotNull()).drop("_row")


def forecast_matrix(joined: DataFrame, width: int = WIDTH, keys=KEYS) -> DataFrame:
    """Features for month t + 1 from the ``width`` stored rows of months t - width + 1 .. t.

    The rows must be consecutive calendar months; the output month is the month
    being forecast and no stored value of it is used.
    """
    base = series_window(keys)
    w = base.rowsBetween(-(width - 1), 0)
    feats = joined.select(
        *keys,
        "month",
        F.lag("month", width - 1).over(base).alias("_first_month"),
        *[F.avg(F.col(c)).over(w).alias(c + MEAN_SUFFIX) for c in VALUE_COLUMNS],
        *[F.stddev_samp(F.col(c)).over(w).alias(c + STD_SUFFIX) for c in VALUE_COLUMNS],
        *[F.col(c).cast("double").alias(c + LAG_SUFFIX) for c in VALUE_COLUMNS],
    )
    consecutive = F.col("_first_month") == shift_months("month", -(width - 1))
    return feats.where(consecutive).select(*keys, shift_months("month", 1).alias("month"), *MATRIX_FEATURES)


def assemble_features(matrix: DataFrame, keys=KEYS) -> DataFrame:
    """The 141 features packed in matrix order into one array beside the label."""
    label = [F.col("label")] if "label" in matrix.columns else []
    return matrix.select(*keys, "month", *label, F.array(*[F.col(c).cast("double") for c in MATRIX_FEATURES]).alias("features"))


def chronological_order(joined: DataFrame, keys=KEYS) -> DataFrame:
    """0-based position of each row among its series' rows sorted by month."""
    return joined.select(*keys, "month", (F.row_number().over(series_window(keys)) - 1).cast("int").alias("row_index"))
