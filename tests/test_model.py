"""Model stages through Spark: split sizes, planted signal, saving and scoring."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthcast.operators import model
from monthcast.plans.store import TableStore, save_settings
from monthcast.sources.columns import MATRIX_FEATURES


def planted_matrix(spark, n_series=3, n=120, seed=5):
    """A training matrix whose label is a known polynomial of two features (made-up data)."""
    rng = np.random.default_rng(seed)
    rows = []
    for s in range(n_series):
        x = rng.normal(size=(n, len(MATRIX_FEATURES)))
        y = 3.0 * x[:, 10] + 3.0 * x[:, 100] * np.abs(x[:, 100]) + rng.normal(scale=0.05, size=n)
        for i in range(n):
            month = dt.date(1990 + i // 12, i % 12 + 1, 1)
            rows.append((s, month, float(y[i]), *map(float, x[i])))
    schema = "series_id long, month date, label double, " + ", ".join(f"{c} double" for c in MATRIX_FEATURES)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def matrix(spark):
    return planted_matrix(spark).cache()


def test_split_sizes(spark, matrix):
    split = model.holdout_split(matrix)
    per = split.groupBy("series_id").agg(
        F.sum(F.col("is_test").cast("int")).alias("t"),
        *[F.sum((F.col("fold") == f).cast("int")).alias(f"f{f}") for f in (1, 2, 3)],
    ).collect()
    for r in per:
        assert r["t"] == math.ceil(0.2 * 120)
        assert (r["f1"], r["f2"], r["f3"]) == (32, 32, 32)
    again = model.holdout_split(matrix.repartition(7)).select("series_id", "month", "is_test", "fold")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, split.select("series_id", "month", "is_test", "fold").collect()))


def test_planted_signal_is_recovered(spark, matrix):
    split = model.holdout_split(matrix)
    settings = spark.createDataFrame([(s, 5, 2, 0.01) for s in range(3)], "series_id long, k int, degree int, alpha double")
    models = model.train_models(split, settings).collect()
    for m in models:
        assert MATRIX_FEATURES[10] in m["features"] and MATRIX_FEATURES[100] in m["features"]
        # x|x| is not a polynomial, so a degree-2 fit explains most but not all of it.
        assert m["test_r2"] > 0.75


def test_reloaded_models_predict_identically(spark, matrix):
    split = model.holdout_split(matrix)
    fitted = model.train_models(split).cache()
    store = TableStore.fresh(spark)
    store.write(fitted, "models")
    before = model.score(fitted, matrix).select("series_id", "month", F.col("predicted").alias("a"))
    after = model.score(store.read("models"), matrix).select("series_id", "month", F.col("predicted").alias("b"))
    rows = before.join(after, ["series_id", "month"]).collect()
    assert len(rows) == 360 and all(r["a"] == r["b"] for r in rows)


def test_settings_roundtrip(spark):
    store = TableStore.fresh(spark)
    best = spark.createDataFrame([(1, 7, 1, 0.1, 0.5)], "series_id long, k int, degree int, alpha double, mean_r2 double")
    back = save_settings(store, best).collect()
    assert [tuple(r) for r in back] == [(1, 7, 1, 0.1)]


def test_grid_search_picks_a_grid_setting(spark, matrix):
    best = model.grid_search(model.holdout_split(matrix), ks=(1, 5), degrees=(1, 2), alphas=(1.0, 0.01)).collect()
    assert len(best) == 3
    for r in best:
        assert r["k"] == 5 and r["mean_r2"] > 0.8


def test_ridge_fit_matches_closed_form(spark):
    rows = [(1, dt.date(2000, i + 1, 1), y, *([x] + [0.0] * (len(MATRIX_FEATURES) - 1))) for i, (x, y) in enumerate([(-1.0, 1.0), (0.0, 2.0), (1.0, 6.0)])]
    schema = "series_id long, month date, label double, " + ", ".join(f"{c} double" for c in MATRIX_FEATURES)
    m = spark.createDataFrame(rows, schema)
    coef = {r["term"]: r["coefficient"] for r in model.ridge_fit(m, alpha=1.0).collect()}
    # Standardised x is z = (-1.2247, 0, 1.2247), so w = sum(z * (y - 3)) / (sum(z^2) + 1) = 1.2247 * 5 / 4.
    assert coef[MATRIX_FEATURES[0]] == pytest.approx(math.sqrt(1.5) * 5 / 4)
    assert coef[MATRIX_FEATURES[1]] == 0.0
    assert coef["(intercept)"] == pytest.approx(3.0)
