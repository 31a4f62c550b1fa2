"""Operators on small tables with their expected rows written out (values made up for the tests)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from builders import feed_set, files_for, month_rows, ts
from conftest import data_dir
from monthcast import jobs
from monthcast.operators import clean, features, model, validate
from monthcast.plans import ingest
from monthcast.plans.ledger import StoredTables
from monthcast.plans.registry import ModelRegistry
from monthcast.plans.store import TableStore
from monthcast.sources.columns import FEATURE_COLUMNS, MATRIX_FEATURES, PRICE


def month(m, year=2020):
    return dt.date(year, m, 1)


def tuples(df):
    return sorted(tuple(r) for r in df.collect())


def target(spark, *rows):
    return spark.createDataFrame(rows, f"series_id long, month date, {PRICE} double")


def matrix(spark, rows):
    """(series, month number, label, first feature, second feature) as a training matrix, all other features 0."""
    few = spark.createDataFrame([(s, month(m), y, a, b) for s, m, y, a, b in rows], "series_id long, month date, label double, a double, b double")
    return few.select("series_id", "month", "label", *[F.col(c).alias(n) for c, n in zip("ab", MATRIX_FEATURES)], *[F.lit(0.0).alias(n) for n in MATRIX_FEATURES[2:]])


def test_sources_join_on_the_months_of_both(spark):
    rain, bank, price = month_rows(1, "landing/1/10", [(2020, m) for m in (1, 2, 3)])
    feeds = feed_set(spark, rain[:2], bank[1:], price, files_for(1, 10, "landing/1/10", "initial", ts(2020, 5)))
    assert tuples(clean.join_sources(feeds)) == [(1, month(2), "landing/1/10/lluvias.csv:2", "landing/1/10/indicadores.csv:2")]


def test_features_join_the_price_of_their_month(spark):
    stored = spark.createDataFrame([(1, month(1)), (1, month(2)), (2, month(1))], "series_id long, month date").select("*", *[F.lit(float(i)).alias(c) for i, c in enumerate(FEATURE_COLUMNS)])
    joined = features.join_target(stored, target(spark, (1, month(2), 5.5), (2, month(2), 6.5), (1, month(3), 7.5)))
    assert tuples(joined) == [(1, month(2), *map(float, range(46)), 5.5)]


def test_gaps_and_months_that_can_be_forecast(spark):
    months = lambda *ms: spark.createDataFrame([(1, month(m)) for m in ms], "series_id long, month date")
    stored = {"features": months(1, 2, 3, 6), "target": months(1, 2, 3, 4)}
    assert tuples(ingest.coverage_gaps(stored)) == [("features", 1, month(4)), ("features", 1, month(5))]
    assert tuples(ingest.forecastable_months(**stored)) == [(1, month(4), True)]


def test_errors_by_series(spark):
    rows = [(1, 1.0, 2.0), (1, 2.0, 3.0), (1, 3.0, 4.0), (2, 5.0, 5.0), (2, 5.0, 5.0), (3, 5.0, 5.0), (3, 5.0, 6.0), (4, 1.0, 3.0)]
    found = model.error_by_series(spark.createDataFrame(rows, "series_id long, label double, predicted double"))
    assert tuples(found) == [(1, 3, 1.0, -0.5), (2, 2, 0.0, 1.0), (3, 2, pytest.approx(math.sqrt(0.5)), 0.0), (4, 1, 2.0, None)]


def test_standardized_values_and_products(spark):
    rows = matrix(spark, [(1, 1, 0.0, 1.0, 4.0), (1, 2, 0.0, 3.0, 4.0), (2, 1, 0.0, 8.0, 2.0)])
    a, b = MATRIX_FEATURES[:2]
    found = tuples(model.standardize(rows, features=(a, b)))
    assert found == sorted([(1, month(1), a, -1.0), (1, month(2), a, 1.0), (1, month(1), b, 0.0), (1, month(2), b, 0.0), (2, month(1), a, 0.0), (2, month(1), b, 0.0)])
    products = tuples(model.polynomial_features(rows.where("series_id = 2"), (a, b), 2))
    assert products == [(2, month(1), e, v) for e, v in [([0, 1], 2.0), ([0, 2], 4.0), ([1, 0], 8.0), ([1, 1], 16.0), ([2, 0], 64.0)]]
    packed = features.assemble_features(rows.where("series_id = 2")).first()
    assert packed.features == [8.0, 2.0, *[0.0] * 139]


def test_best_features_and_ties(spark):
    scores = spark.createDataFrame([(1, "a", 1, 0.5), (1, "b", 2, 0.7), (1, "c", 3, 0.5 + 1e-12), (2, "a", 1, 0.0)], "series_id long, feature string, position int, score double")
    found = [(r.series_id, r.feature, r["rank"]) for r in model.select_top_features(scores, 2).orderBy("series_id", "rank").collect()]
    assert found == [(1, "b", 1), (1, "c", 2), (2, "a", 1)]


def test_folds_are_scored_by_the_others(spark):
    # Without any informative feature a model predicts the mean of the rows it saw.
    labels, folds = [1.0, 3.0, 2.0, 6.0, 5.0, 7.0, 100.0], [1, 1, 2, 2, 3, 3, None]
    rows = matrix(spark, [(1, i + 1, y, 0.0, 0.0) for i, y in enumerate(labels)])
    split = rows.withColumn("fold", F.get(F.lit([f or 0 for f in folds]), F.month("month") - 1)).withColumn("is_test", F.col("fold") == 0)
    expected = []
    for fold, seen, own in ((1, [2, 6, 5, 7], [1, 3]), (2, [1, 3, 5, 7], [2, 6]), (3, [1, 3, 2, 6], [5, 7])):
        guess, mean = sum(seen) / 4, sum(own) / 2
        expected.append((1, fold, 4, 2, pytest.approx(1 - sum((y - guess) ** 2 for y in own) / sum((y - mean) ** 2 for y in own))))
    assert tuples(model.cross_validate(split)) == expected


MODEL = "series_id long, positions array<int>, means array<double>, scales array<double>, exponents array<array<int>>, coefficients array<double>, intercept double"


def test_models_apply_to_their_own_series(spark):
    models = spark.createDataFrame([(1, [1, 2], [1.0, 0.0], [2.0, 1.0], [[1, 0], [1, 2]], [10.0, 3.0], 100.0)], MODEL)
    rows = matrix(spark, [(1, 1, 0.0, 5.0, 2.0), (2, 1, 0.0, 5.0, 2.0)])
    assert tuples(model.score(models, rows).select("series_id", "month", "predicted")) == [(1, month(1), 100.0 + 10 * 2 + 3 * 2 * 4)]


def test_monitored_error_covers_all_rows_with_two_earlier_ones(spark):
    feeds = feed_set(spark, *month_rows(1, "landing/1/10", [(2020, m) for m in range(1, 6)]), files_for(1, 10, "landing/1/10", "initial", ts(2020, 7)))
    store = TableStore.fresh(spark)
    stored = StoredTables(store)
    stored.add(feeds, feeds.contract())
    ModelRegistry(store).publish(spark.createDataFrame([(1, [], [], [], [], [], 100.5)], MODEL))
    # Prices are 101.5 to 105.5, the last three of which have a row in the matrix.
    assert tuples(jobs.record_error(stored, store)) == [(1, 3, pytest.approx(math.sqrt((9 + 16 + 25) / 3)), pytest.approx(1 - 50 / 2))]
    assert {(r.stage, r.metric) for r in store.read("history").collect()} == {("monitor", "rmse"), ("monitor", "r2")}


def test_first_failing_reason_rejects_a_batch(spark):
    names = ["lluvias.csv", "indicadores.csv", "precio.csv"]
    rain, bank, price, files = [], [], [], []
    for batch in range(1, 7):
        parts = month_rows(1, f"landing/1/{batch}", [(2020, 1)])
        for feed, rows in zip((rain, bank, price), parts):
            feed += rows
        files += files_for(1, batch, f"landing/1/{batch}", "upload", ts(2020, batch))
    keep = {1: names, 2: names[:2], 3: names, 4: names, 5: names[:2], 6: names}
    files = [f for f in files if f[0].rsplit("/")[-1] in keep[f[1]]]
    renamed = lambda f, name, header=None: (f"landing/1/{f[1]}/{name}", *f[1:5], header or f[5])
    files = [renamed(f, "precio.txt", ["Anio", "Mes"]) if f[1] == 3 and "precio" in f[0] else f for f in files]
    files = [renamed(f, "lluvias.csv", ["date"]) if f[1] == 4 and "lluvias" in f[0] else f for f in files]
    files.append(("landing/1/5/notas.csv", 5, 1, "upload", ts(2020, 5), ["notas"]))
    price[5]["Precio_leche"] = "NA"
    found = {r.batch_id: (r.accepted, r.reason) for r in validate.validate_batches(feed_set(spark, rain, bank, price, files)).collect()}
    reasons = {2: "too_few_files", 3: "not_csv", 4: "bad_columns", 5: "missing_feed", 6: "bad_columns"}
    assert found == {1: (True, None), **{b: (False, r) for b, r in reasons.items()}}


def test_columns_by_pattern_and_rounded_reports(spark):
    bank = spark.createDataFrame([(1, "f", 1, "2020", "a", "b", "c", "d")] * 2, "series_id long, file_name string, line_no int, Periodo string, Imacec_x string, pib string, PIB_y string, Otro string")
    assert clean.select_by_pattern(bank, ("Otro",)).columns[3:] == ["Periodo", "PIB_y", "Imacec_x", "Otro"]
    assert clean.select_by_pattern(bank, ()).count() == 1
    folder = data_dir("sf0.001")
    prices = {(r.series_id, r.month): r[PRICE] for r in jobs.prepare_target(spark, folder).collect()}
    report = jobs.format_report(spark, folder).collect()
    assert len(report) == len(prices)
    for r in report:
        assert r.Fecha == r.month.isoformat()[:7]
        assert abs(r.Precio_real - prices[r.series_id, r.month]) <= 0.005 + 1e-9 and round(r.Precio_real * 100, 6).is_integer()
