"""Cleaning and ingest rules on small landed tables built here (values made up for the tests)."""

import datetime as dt

from builders import bank_row, feed_set, files_for, month_rows, price_row, rain_row, ts
from monthcast.operators import clean
from monthcast.plans import ingest

S = 11
MONTHS = [(2019, m) for m in range(1, 13)] + [(2020, m) for m in range(1, 5)]


def base(spark):
    rain, bank, price = month_rows(S, "landing/11/1", MONTHS)
    files = files_for(S, 1, "landing/11/1", "initial", ts(2020, 5))
    return rain, bank, price, files


def test_keep_first_and_order_of_drops(spark):
    rain, bank, price, files = base(spark)
    # Month 2020-05 twice in each feed: the first copy has a gap, the second is complete.
    rain += [rain_row(S, "landing/11/1/lluvias.csv", 50, "2020-05-01", Maule=None), rain_row(S, "landing/11/1/lluvias.csv", 51, "2020-5-1")]
    bank += [
        bank_row(S, "landing/11/1/indicadores.csv", 50, "2020-05-01 00:00:00 UTC", PIB=None),
        bank_row(S, "landing/11/1/indicadores.csv", 51, "2020-05-01 00:00:00 UTC"),
    ]
    price += [price_row(S, "landing/11/1/precio.csv", 50, 2020, 5, "NA"), price_row(S, "landing/11/1/precio.csv", 51, 2020, 5, "254.1")]
    fs = feed_set(spark, rain, bank, price, files)
    feats = {r["month"] for r in clean.prepare_features(fs).collect()}
    assert dt.date(2020, 5, 1) not in feats  # the bank keeps its incomplete first copy and drops it
    assert len(feats) == len(MONTHS)
    rain_months = {r["month"] for r in clean.clean_rain(clean.tag_loads(fs.rain, fs.landing)).collect()}
    assert dt.date(2020, 5, 1) in rain_months  # rain drops the incomplete copy first
    target = {r["month"]: r["Precio_leche"] for r in clean.prepare_target(fs).collect()}
    assert target[dt.date(2020, 5, 1)] == 254.1


def test_invalid_rain_date_fails_the_series(spark):
    rain, bank, price, files = base(spark)
    rain.append(rain_row(S, "landing/11/1/lluvias.csv", 99, "2019-02-30"))
    fs = feed_set(spark, rain, bank, price, files)
    assert clean.prepare_features(fs).count() == 0
    assert clean.prepare_target(fs).count() == len(MONTHS)


def test_stored_values_win_and_uploads_apply_in_order(spark):
    rain, bank, price, files = base(spark)
    # Upload 2 overlaps 2020-03..2020-06 with changed prices; upload 3 arrives later with 2020-06 again.
    months2 = [(2020, m) for m in range(3, 7)]
    r2, b2, p2 = month_rows(S, "landing/11/2", months2, price=lambda i: "999.0")
    months3 = [(2020, 6), (2020, 7)]
    r3, b3, p3 = month_rows(S, "landing/11/3", months3, price=lambda i: "555.0")
    files += files_for(S, 2, "landing/11/2", "upload", ts(2020, 7)) + files_for(S, 3, "landing/11/3", "upload", ts(2020, 9))
    fs = feed_set(spark, rain + r2 + r3, bank + b2 + b3, price + p2 + p3, files)
    c = fs.contract()
    rows = ingest.clean_loads(fs, c)
    stored = ingest.stored_tables(rows)
    target = {r["month"]: (r["Precio_leche"], r["batch_id"]) for r in stored["target"].collect()}
    assert target[dt.date(2020, 3, 1)][1] == 1 and target[dt.date(2020, 3, 1)][0] != 999.0
    assert target[dt.date(2020, 6, 1)] == (999.0, 2)
    assert target[dt.date(2020, 7, 1)] == (555.0, 3)
    report = {(r["batch_id"], r["table_name"]): r["n_added"] for r in ingest.ingest_report(stored, fs.landing.select("batch_id", "series_id").distinct().where("batch_id > 1")).collect()}
    assert report == {(2, "features"): 2, (2, "target"): 2, (3, "features"): 1, (3, "target"): 1}
    conflicts = ingest.ignored_conflicts(rows, stored).collect()
    assert {(r["batch_id"], r["month"]) for r in conflicts if r["table_name"] == "target"} == {
        (2, dt.date(2020, 3, 1)),
        (2, dt.date(2020, 4, 1)),
        (3, dt.date(2020, 6, 1)),
    }
    assert all(not r["same"] for r in conflicts if r["table_name"] == "target")


def test_stored_tables_ignore_partitioning(spark):
    from conftest import data_dir
    from monthcast.sources.feeds import FeedSet, read_feed_set

    fs = read_feed_set(spark, data_dir("odd"))
    shuffled = FeedSet(
        fs.rain.repartition(7, "line_no"), fs.bank.repartition(5), fs.price.repartition(3, "file_name"), fs.landing.repartition(4), fs.feed_columns
    )
    outs = []
    for feeds in (fs, shuffled):
        stored = ingest.stored_tables(ingest.clean_loads(feeds, feeds.contract()))
        outs.append(sorted(tuple(r) for r in ingest.stored_rows(stored).collect()))
    assert outs[0] == outs[1] and len(outs[0]) > 0


def test_upload_with_an_invalid_rain_date_adds_nothing_not_even_prices(spark):
    rain, bank, price, files = base(spark)
    uploads = [month_rows(S, f"landing/11/{b}", [(2020, m)]) for b, m in ((2, 5), (3, 6))]
    uploads[0][0].append(rain_row(S, "landing/11/2/lluvias.csv", 9, "2020-13-01"))
    for b in (2, 3):
        files += files_for(S, b, f"landing/11/{b}", "upload", ts(2020, 7, b))
    fs = feed_set(spark, *[first + uploads[0][i] + uploads[1][i] for i, first in enumerate((rain, bank, price))], files)
    found = ingest.new_rows(ingest.clean_loads(fs)).collect()
    assert {(r.batch_id, r.table_name, r.month) for r in found} == {(3, "features", dt.date(2020, 6, 1)), (3, "target", dt.date(2020, 6, 1))}
