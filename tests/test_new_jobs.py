"""Backtests, upload comparisons, constant columns, pooled scores and CSV folders, on made-up rows."""

import datetime as dt
import os
import tempfile

import numpy as np

from builders import BANK_HEADER, PRICE_HEADER, RAIN_HEADER, feed_set, files_for, month_rows, ts
from conftest import data_dir
from monthcast import jobs
from monthcast.operators import kernels, model
from monthcast.plans.store import TableStore
from monthcast.sources.columns import MATRIX_FEATURES, PRICE


def made_up_matrix(spark, series, months, seed=0, change_last=0.0):
    draw = np.random.default_rng(seed)
    rows = []
    for s in range(series):
        for i in range(months):
            x = draw.normal(size=len(MATRIX_FEATURES))
            label = float(3 * x[0] + x[1] + draw.normal() * 0.1) + (change_last if i == months - 1 else 0.0)
            rows.append((s, dt.date(2000 + i // 12, i % 12 + 1, 1), label, *map(float, x)))
    return spark.createDataFrame(rows, ["series_id", "month", "label", *MATRIX_FEATURES])


def test_constant_columns_score_nothing_and_keep_scale_one():
    x = np.full((59, 1), 102.662)
    y = np.repeat([1.0, 2.0, 3.0], 20)[:59]
    assert kernels.mutual_information(x, y)[0] == 0
    mean, scale = kernels.standardize_stats(x)
    assert (mean[0], scale[0]) == (102.662, 1.0)


def test_backtest_never_looks_ahead(spark):
    first = {(r.series_id, r.month): r for r in model.backtest(made_up_matrix(spark, 2, 14)).collect()}
    second = {(r.series_id, r.month): r for r in model.backtest(made_up_matrix(spark, 2, 14, change_last=50.0)).collect()}
    assert sorted(r.n_train for r in first.values()) == [10, 10, 11, 11, 12, 12, 13, 13]
    assert all(first[k].predicted == second[k].predicted for k in first)


def test_upload_is_compared_with_what_was_stored(spark):
    initial = month_rows(1, "landing/1/10", [(2019, m) for m in range(1, 7)])
    upload = month_rows(1, "landing/1/11", [(2019, 6), (2019, 7), (2019, 8)], price=lambda i: f"{900 + i}.5")
    files = files_for(1, 10, "landing/1/10", "initial", ts(2020, 1)) + files_for(1, 11, "landing/1/11", "upload", ts(2020, 9))
    ctx = jobs.Context(spark, feeds=feed_set(spark, *[a + b for a, b in zip(initial, upload)], files))
    prices = [r for r in jobs.ingest.upload_anomalies(ctx.stored).collect() if r.column_name == PRICE]
    assert [(r.batch_id, r.n_before, r.n_new, r.min_before, r.max_before, r.mean_new, r.n_outside) for r in prices] == [(11, 6, 2, 101.5, 106.5, 903.0, 2)]


def test_wide_csv_files_reach_the_tables(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="landing-test-"), "landing")
    os.makedirs(f"{root}/5/100")
    rain, bank, price = month_rows(5, "x", [(2020, m) for m in range(1, 5)])
    extra = [f"unused_{i}" for i in range(20)] + [""] + [f"more_{i}" for i in range(17)]
    wide = [*extra, *BANK_HEADER]
    assert len(wide) == 85
    for name, header, rows in (("lluvias", RAIN_HEADER, rain), ("indicadores", wide, bank), ("precio", PRICE_HEADER, price)):
        with open(f"{root}/5/100/{name}.csv", "w") as file:
            file.write(",".join(header) + "\n")
            for r in rows:
                file.write(",".join('"a,b"' if c in extra else r[c] or "" for c in header) + "\n")
    columns = spark.read.parquet(data_dir("sf0.001") + "/feed_columns.parquet")
    found = jobs.load_csv_folder(spark, root, columns).collect()
    assert len(found) == 4 * (46 + 1)
    assert sorted({(r.table_name, r.month.month) for r in found}) == sorted((t, m) for t in ("features", "target") for m in range(1, 5))


def test_forecast_uses_saved_models(spark, monkeypatch):
    store = TableStore.fresh(spark)
    first = {tuple(r) for r in jobs.forecast(spark, data_dir("sf0.001"), store).collect()}

    def refit(*_):
        raise AssertionError("models were fitted again")

    monkeypatch.setattr(model, "train_models", refit)
    assert {tuple(r) for r in jobs.forecast(spark, data_dir("sf0.001"), store).collect()} == first
