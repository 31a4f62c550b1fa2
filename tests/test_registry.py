"""Model releases and forecast logs on small tables (values made up for the tests)."""

import datetime as dt

import pytest

from conftest import data_dir
from monthcast import jobs
from monthcast.operators import features, model
from monthcast.plans import track
from monthcast.plans.ledger import StoredTables
from monthcast.plans.registry import ModelRegistry
from monthcast.plans.store import TableStore


def fitted(spark, **k):
    return spark.createDataFrame([(int(s[1:]), v) for s, v in k.items()], "series_id long, k int")


def in_force(registry):
    return {r.series_id: (r.k, r.release, r.version) for r in registry.in_force().collect()}


def test_releases_switch_at_once_and_can_be_put_back(spark, monkeypatch):
    registry = ModelRegistry(TableStore.fresh(spark))
    assert registry.is_empty()
    assert registry.publish(fitted(spark, s1=3, s2=4)) == 0
    assert registry.publish(fitted(spark, s2=7, s3=5)) == 1
    assert in_force(registry) == {1: (3, 0, 1), 2: (7, 1, 2), 3: (5, 1, 1)}
    registry.put_back(0, spark.createDataFrame([(2,), (3,)], "series_id long"))
    assert in_force(registry) == {1: (3, 0, 1), 2: (4, 0, 1), 3: (5, 1, 1)}
    registry.put_back(1)
    assert in_force(registry)[2] == (7, 1, 2)
    # A stop between saving models and switching to them leaves the old ones in force.
    monkeypatch.setattr(ModelRegistry, "_point_to", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        registry.publish(fitted(spark, s1=10))
    assert in_force(registry)[1] == (3, 0, 1)


def test_forecasts_use_retrained_models_until_old_ones_are_put_back(spark):
    folder, store = data_dir("sf0.001"), TableStore.fresh(spark)
    new = jobs.retrain_models(spark, folder, store).collect()
    registry, stored = ModelRegistry(store), StoredTables(store)
    matrix = features.forecast_matrix(features.join_target(**stored.tables()))

    def by(models):
        return {(r.series_id, r.month): r.predicted for r in model.score(models, matrix).collect()}

    def answered():
        return {(r.series_id, r.month): r.predicted for r in jobs.forecast(spark, folder, store).collect()}

    models = store.read("models")
    latest, first = by(models.where("release = 1")), by(models.where("release = 0"))
    assert {r.series_id for r in new} == {s for s, _ in latest}
    found = answered()
    assert found and all(found[key] == latest[key] for key in found)
    registry.put_back(0)
    found = answered()
    assert found and all(found[key] == first.get(key, latest[key]) for key in found)


def test_next_month_after_every_load(spark):
    month = lambda m: dt.date(2020, m, 1)
    rows = lambda **loads: spark.createDataFrame([(1, month(m), int(load[1:])) for load, months in loads.items() for m in months], "series_id long, month date, load_id long")
    # Load 7 brings prices only; load 8 backfills March; load 9 adds nothing.
    tables = {"features": rows(l0=[1, 2, 4, 5], l8=[3]), "target": rows(l0=[1, 2, 4], l7=[3, 5, 6])}
    loads = spark.createDataFrame([(1, n, load, load or None) for n, load in enumerate([0, 7, 8, 9])], "series_id long, load_no int, load_id long, batch_id long")
    found = track.next_months(tables, loads).orderBy("load_no").collect()
    assert [tuple(r) for r in found] == [(1, 2, 8, month(6), True), (1, 3, 9, month(6), True)]
    early = {"features": rows(l0=[1, 2, 3], l7=[4]), "target": rows(l0=[1, 2, 3, 5], l8=[4])}
    found = track.next_months(early, loads).orderBy("load_no").collect()
    assert [(r.load_no, r.month, r.known) for r in found] == [(0, month(4), False), (1, month(4), False), (2, month(5), True), (3, month(5), True)]


def test_track_record_logs_each_load_once(spark):
    folder, store = data_dir("sf0.001"), TableStore.fresh(spark)
    first = sorted(tuple(r) for r in jobs.forecast_track_record(spark, folder, store).collect())
    assert first and len(first) == len({r[:2] for r in first})
    assert sorted(tuple(r) for r in jobs.forecast_track_record(spark, folder, store).collect()) == first
    by_month = {}
    for series_id, load_no, batch_id, month, predicted, known, actual in first:
        assert (batch_id is None) == (load_no == 0) and (actual is not None or not known)
        assert by_month.setdefault((series_id, month), predicted) == predicted
