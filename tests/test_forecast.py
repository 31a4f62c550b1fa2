"""Forecast job over the smallest landed folder: answered months, refusals and consistency."""

import math

from conftest import data_dir
from monthcast import jobs
from monthcast.plans.store import TableStore


def test_forecasts_cover_only_answerable_requests(spark):
    folder = data_dir("sf0.001")
    store = TableStore.fresh(spark, "forecast-test")
    answers = jobs.forecast(spark, folder, store).collect()
    expanded = {(r["request_id"], r["month"]) for r in jobs.expand_requests(spark, folder).collect()}
    unanswered = {r["request_id"]: r["reason"] for r in store.read("unanswered_requests").collect()}
    assert answers
    by_key = {}
    for r in answers:
        assert (r["request_id"], r["month"]) in expanded
        assert r["request_id"] not in unanswered
        assert math.isfinite(r["predicted"])
        assert r["label"] == r["month"].strftime("%Y-%m")
        by_key.setdefault((r["series_id"], r["month"]), set()).add(r["predicted"])
    assert all(len(v) == 1 for v in by_key.values())
    assert set(unanswered.values()) <= {"unreadable", "missing_history", "no_model"}
