"""Stored tables: rebuild modes, repeatable rebuilds and the append-only history."""

import pytest

from conftest import data_dir
from monthcast import jobs
from monthcast.plans.ledger import StoredTables
from monthcast.plans.store import TableStore


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rebuild_modes_and_repeatability(spark):
    folder = data_dir("sf0.001")
    store = TableStore.fresh(spark, "rebuild-test")
    tables = StoredTables(store)
    first = rows(jobs.rebuild_tables(spark, folder, store))
    stored = rows(tables.read("target").drop("run"))
    again = rows(jobs.rebuild_tables(spark, folder, store, mode="replace"))
    assert again == first and rows(tables.read("target").drop("run")) == stored
    with pytest.warns(UserWarning, match="already exists"):
        jobs.rebuild_tables(spark, folder, store, mode="fail")
    assert rows(tables.read("target").drop("run")) == stored


def test_history_is_append_only(spark):
    folder = data_dir("sf0.001")
    store = TableStore.fresh(spark, "history-test")
    jobs.train_models(spark, folder, store)
    first = rows(store.read("history"))
    jobs.train_models(spark, folder, store)
    second = rows(store.read("history"))
    assert set(first) <= set(second) and len(second) == 2 * len(first)
    assert len({r[0] for r in second}) == 2
