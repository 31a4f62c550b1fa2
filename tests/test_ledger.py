"""Stored tables that grow run by run, on small landed feeds (values made up for the tests)."""

import datetime as dt

import pytest

from builders import feed_set, files_for, month_rows, ts
from monthcast.plans import ingest
from monthcast.plans.ledger import StoredTables
from monthcast.plans.store import TableStore

MONTHS = {10: [(2019, m) for m in range(1, 7)], 11: [(2019, 6), (2019, 7)], 12: [(2019, 7), (2019, 8)]}
UPLOADED = {10: ts(2020, 1), 11: ts(2020, 9), 12: ts(2020, 8)}


def landed(spark, *batches):
    """Feeds of series 1: batch 10 is its initial one, later ones are uploads."""
    parts = [month_rows(1, f"landing/1/{b}", MONTHS[b], price=lambda i, b=b: f"{b}{i}.5") for b in batches]
    files = [f for b in batches for f in files_for(1, b, f"landing/1/{b}", "initial" if b == 10 else "upload", UPLOADED[b])]
    return feed_set(spark, *[sum(rows, []) for rows in zip(*parts)], files)


def grow(store, feeds):
    return StoredTables(store).add(feeds, feeds.contract())


def rows(store):
    stored = ingest.stored_rows(StoredTables(store).tables())
    return sorted((r.table_name, r.month.month, r.batch_id, r.price or 0.0) for r in stored.collect())


def expected(suppliers):
    """The stored rows, from the 2019 months that each batch supplies."""
    price = {(b, m): float(f"{b}{i}.5") for b, months in MONTHS.items() for i, (_, m) in enumerate(months, 1)}
    supplied = [(b, m) for b, months in suppliers.items() for m in months]
    return sorted((t, m, b, price[b, m] if t == "target" else 0.0) for t in ("features", "target") for b, m in supplied)


def test_runs_apply_only_what_is_new(spark):
    store = TableStore.fresh(spark)
    assert grow(store, landed(spark, 10, 11)) == 0
    assert rows(store) == expected({10: range(1, 7), 11: [7]})
    assert grow(store, landed(spark, 10, 11)) is None
    # Batch 12 was uploaded before batch 11 but lands later: what is stored stays.
    assert grow(store, landed(spark, 10, 11, 12)) == 1
    assert rows(store) == expected({10: range(1, 7), 11: [7], 12: [8]})
    assert [(r.load_no, r.batch_id) for r in StoredTables(store).loads().orderBy("load_no").collect()] == [(0, None), (1, 11), (2, 12)]
    report = {(r.table_name, r.n_added) for r in store.read("reports/run=1").collect()}
    assert report == {("features", 1), ("target", 1)}


def test_both_uploads_at_once_apply_by_arrival(spark):
    store = TableStore.fresh(spark)
    grow(store, landed(spark, 10, 11, 12))
    assert rows(store) == expected({10: range(1, 7), 12: [7, 8]})


def test_a_second_run_reads_no_old_feed_rows(spark):
    store = TableStore.fresh(spark)
    grow(store, landed(spark, 10, 11))
    both = landed(spark, 10, 11, 12)

    # An error in any row of an old file shows that the row was read.
    fail = "if(file_name like '%/1/12/%', series_id, cast(raise_error('an old row was read') as long))"
    guarded = {f: both.feed(f).selectExpr(f"{fail} as series_id", *both.feed(f).columns[1:]) for f in ("rain", "bank", "price")}
    feeds = type(both)(**guarded, landing=both.landing, feed_columns=both.feed_columns)
    assert grow(store, feeds) == 1
    assert rows(store) == expected({10: range(1, 7), 11: [7], 12: [8]})


def test_a_stop_at_any_write_changes_nothing_and_recovers(spark, monkeypatch):
    store, feeds = TableStore.fresh(spark), landed(spark, 10)
    grow(store, feeds)
    before, more = rows(store), landed(spark, 10, 11)
    write = TableStore.write
    for stop in range(5):
        writes = []

        def stopping(self, df, name, mode="replace"):
            writes.append(name)
            write(self, df.limit(1) if len(writes) > stop else df, name, mode)
            if len(writes) > stop:
                # What a killed job leaves: some rows, and no mark that all are there.
                path, files = self._located(f"{name}/_SUCCESS")
                files.delete(path, False)
                raise RuntimeError("stopped")

        monkeypatch.setattr(TableStore, "write", stopping)
        with pytest.raises(RuntimeError):
            grow(store, more)
        assert len(writes) == stop + 1
        assert rows(store) == before
    monkeypatch.setattr(TableStore, "write", write)
    assert grow(store, more) == 1
    assert rows(store) == expected({10: range(1, 7), 11: [7]})


def test_rebuild_starts_over_from_the_initial_files(spark):
    store, feeds = TableStore.fresh(spark), landed(spark, 10, 11)
    grow(store, feeds)
    StoredTables(store).rebuild(feeds, feeds.contract())
    assert rows(store) == expected({10: range(1, 7)})
    grow(store, feeds)
    assert rows(store) == expected({10: range(1, 7), 11: [7]})


def test_stored_rows_name_the_lines_they_come_from(spark):
    feeds, store = landed(spark, 10, 11), TableStore.fresh(spark)
    again = type(feeds)(feeds.rain.union(feeds.rain), feeds.bank, feeds.price.union(feeds.price), feeds.landing, feeds.feed_columns)
    grow(store, again)
    found = ingest.provenance(StoredTables(store).tables()).collect()
    assert len(found) == len({(r.table_name, r.month, r.feed) for r in found}) == 7 * 3
    july = {(r.table_name, r.feed, r.batch_id, r.file_name, r.line_no) for r in found if r.month == dt.date(2019, 7, 1)}
    assert july == {
        ("features", "rain", 11, "landing/1/11/lluvias.csv", 2),
        ("features", "bank", 11, "landing/1/11/indicadores.csv", 2),
        ("target", "price", 11, "landing/1/11/precio.csv", 2),
    }


def test_a_withdrawn_upload_gives_way_to_the_next_and_stays_away(spark, monkeypatch):
    store, feeds = TableStore.fresh(spark), landed(spark, 10, 11, 12)
    tables, contract = StoredTables(store), feeds.contract()
    grow(store, feeds)
    assert rows(store) == expected({10: range(1, 7), 12: [7, 8]})
    # A withdrawal that stops before its ledger is written changes nothing.
    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "write_json", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tables.withdraw(12, feeds, contract)
    assert rows(store) == expected({10: range(1, 7), 12: [7, 8]})
    assert tables.withdraw(12, feeds, contract) == 1
    assert rows(store) == expected({10: range(1, 7), 11: [7]})
    assert [(r.load_no, r.batch_id) for r in tables.loads().orderBy("load_no").collect()] == [(0, None), (1, 11)]
    assert grow(store, feeds) is None
    with pytest.raises(ValueError):
        tables.withdraw(12, feeds, contract)
    tables.withdraw(11, feeds, contract)
    assert rows(store) == expected({10: range(1, 7)})
    tables.rebuild(feeds, contract)
    assert grow(store, feeds) is None
    assert rows(store) == expected({10: range(1, 7)})


def test_what_each_withdrawal_would_change(spark):
    feeds = landed(spark, 10, 11, 12)
    found = ingest.without_each_upload(ingest.clean_loads(feeds)).collect()
    # Batch 12 was uploaded first, so it supplies July and August; batch 11 has July as its second line.
    july, august = dt.date(2019, 7, 1), dt.date(2019, 8, 1)
    assert {(r.batch_id, r.table_name, r.month, r.replaced_by, r.old_price, r.new_price) for r in found} == {
        (12, "features", july, 11, None, None),
        (12, "features", august, None, None, None),
        (12, "target", july, 11, 121.5, 112.5),
        (12, "target", august, None, 122.5, None),
    }
    changed = {(r.table_name, r.month): r.n_changed for r in found}
    assert changed == {("features", july): 46, ("features", august): None, ("target", july): 1, ("target", august): None}
