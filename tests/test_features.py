"""Rolling and lagged features, training and forecast matrices."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthcast.operators import features
from monthcast.sources.columns import FEATURE_COLUMNS, PRICE

PRICES = [3.85, 4.58, 5.18, 6.06, 7.25]


def joined(spark, months=None, series=1):
    months = months or [dt.date(1979, m, 1) for m in range(1, 6)]
    rows = [(series, m, *[float(i)] * len(FEATURE_COLUMNS), PRICES[i]) for i, m in enumerate(months)]
    schema = "series_id long, month date, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS) + f", {PRICE} double"
    return spark.createDataFrame(rows, schema)


def test_training_windows_match_reference_values(spark):
    m = features.training_matrix(joined(spark)).orderBy("month").collect()
    assert [r["month"] for r in m] == [dt.date(1979, 3, 1), dt.date(1979, 4, 1), dt.date(1979, 5, 1)]
    means = [r["Precio_leche_shift3_mean"] for r in m]
    stds = [r["Precio_leche_shift3_std"] for r in m]
    lags = [r["Precio_leche_mes_anterior"] for r in m]
    assert means == pytest.approx([4.215, 4.536667, 5.273333], abs=1e-6)
    assert stds == pytest.approx([0.516188, 0.666058, 0.744401], abs=1e-6)
    assert lags == [4.58, 5.18, 6.06]
    assert [r["label"] for r in m] == [5.18, 6.06, 7.25]


def test_forecast_windows_need_consecutive_months(spark):
    fm = features.forecast_matrix(joined(spark)).orderBy("month").collect()
    assert [r["month"] for r in fm] == [dt.date(1979, 4, 1), dt.date(1979, 5, 1), dt.date(1979, 6, 1)]
    assert fm[-1]["Precio_leche_shift3_mean"] == pytest.approx(6.163333, abs=1e-6)
    assert fm[-1]["Precio_leche_shift3_std"] == pytest.approx(1.038862, abs=1e-6)
    gap = [dt.date(1979, 1, 1), dt.date(1979, 2, 1), dt.date(1979, 4, 1), dt.date(1979, 5, 1), dt.date(1979, 6, 1)]
    fm_gap = features.forecast_matrix(joined(spark, gap)).collect()
    assert [r["month"] for r in fm_gap] == [dt.date(1979, 7, 1)]


def test_training_and_forecast_agree_on_gap_free_data(spark):
    j = joined(spark)
    train = features.training_matrix(j).drop("label")
    fc = features.forecast_matrix(j)
    both = train.join(fc, "month").where(F.col("month") >= dt.date(1979, 4, 1)).collect()
    assert both, "expected overlapping months"
    cols = train.columns[2:]
    left = train.where(F.col("month") >= dt.date(1979, 4, 1)).orderBy("month").collect()
    right = fc.where(F.col("month").isin([r["month"] for r in left])).orderBy("month").collect()
    for a, b in zip(left, right):
        for c in cols:
            assert a[c] == pytest.approx(b[c])


def test_keys_run_like_separate_series(spark):
    both = joined(spark, series=1).unionByName(joined(spark, series=2))
    m = features.training_matrix(both)
    one = features.training_matrix(joined(spark, series=1)).drop("series_id").collect()
    two = m.where("series_id = 2").drop("series_id").orderBy("month").collect()
    assert [r.asDict() for r in sorted(one, key=lambda r: r["month"])] == [r.asDict() for r in two]


def test_chronological_order_ignores_storage_order(spark):
    j = joined(spark).orderBy(F.col("month").desc())
    rows = features.chronological_order(j).orderBy("month").collect()
    assert [r["row_index"] for r in rows] == [0, 1, 2, 3, 4]
