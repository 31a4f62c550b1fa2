"""Streaming ingest: complete batches are applied once, whatever order their lines and files arrive in."""

from pyspark.sql import functions as F

from builders import feed_set, files_for, month_rows, ts
from conftest import data_dir
from monthcast import jobs
from monthcast.plans import ingest
from monthcast.plans.ledger import StoredTables
from monthcast.plans.store import TableStore
from monthcast.sources.feeds import FEEDS
from monthcast.streaming import ingest as stream_ingest

# Series 1 has its initial batch first; series 2 sent an upload before it (values made up for the test).
BATCHES = {
    10: (1, "initial", ts(2020, 1), [(2019, m) for m in (1, 2, 3)]),
    20: (2, "upload", ts(2020, 2), [(2019, 3), (2019, 4)]),
    21: (2, "initial", ts(2020, 3), [(2019, m) for m in (1, 2, 3)]),
    11: (1, "upload", ts(2020, 4), [(2019, 3), (2019, 4)]),
}
SUPPLIED = {(1, 1): 10, (1, 2): 10, (1, 3): 10, (1, 4): 11, (2, 1): 21, (2, 2): 21, (2, 3): 20, (2, 4): 20}


def landed(spark):
    parts = [month_rows(series, f"landing/{series}/{b}", months) for b, (series, _, _, months) in BATCHES.items()]
    files = [f for b, (series, origin, at, _) in BATCHES.items() for f in files_for(series, b, f"landing/{series}/{b}", origin, at)]
    return feed_set(spark, *[sum(rows, []) for rows in zip(*parts)], files)


def arriving(feeds, lines="true", files="true"):
    """One micro-batch with the feed lines and manifest rows that meet the conditions."""
    return stream_ingest.together({**{f: feeds.feed(f).where(lines) for f in FEEDS}, stream_ingest.MANIFEST: feeds.landing.where(files)})


def suppliers(store):
    tables = StoredTables(store).tables()
    found = [{(r.series_id, r.month.month): r.batch_id for r in tables[name].collect()} for name in ("features", "target")]
    assert found[0] == found[1]
    return found[0]


def keys(df):
    return sorted((r["table_name"], r["series_id"], str(r["month"]), r["batch_id"], r["price"] or 0.0) for r in df.collect())


def test_batches_apply_in_order_of_upload_and_only_once(spark):
    feeds, store = landed(spark), TableStore.fresh(spark)
    inbox = stream_ingest.Inbox(store, feeds)
    inbox.receive(arriving(feeds), 0)
    # The latest batch may still lack files, so it waits.
    assert suppliers(store) == {k: b for k, b in SUPPLIED.items() if b != 11}
    assert inbox.apply(ended=True) == 1 and suppliers(store) == SUPPLIED
    # A micro-batch that is replayed after a stop changes nothing.
    inbox.receive(arriving(feeds), 0)
    assert inbox.apply(ended=True) is None and suppliers(store) == SUPPLIED


def test_a_batch_waits_for_lines_and_files_that_come_apart(spark):
    feeds, store = landed(spark), TableStore.fresh(spark)
    inbox = stream_ingest.Inbox(store, feeds)
    inbox.receive(arriving(feeds, "file_name like '%/lluvias.csv'", "false"), 0)
    inbox.receive(arriving(feeds, "false", "batch_id = 10 and file_name like '%/lluvias.csv'"), 1)
    assert StoredTables(store).span() == (0, -1)
    inbox.receive(arriving(feeds, "file_name not like '%/lluvias.csv'", "batch_id <> 10 or file_name not like '%/lluvias.csv'"), 2)
    inbox.apply(ended=True)
    assert suppliers(store) == SUPPLIED


def test_a_late_file_with_a_gap_rejects_its_whole_batch(spark):
    feeds, store = landed(spark), TableStore.fresh(spark)
    rain, bank, price = month_rows(1, "landing/1/11/more", [(2019, 5)])
    price[0]["Precio_leche"] = None
    more = feed_set(spark, rain, bank, price, files_for(1, 11, "landing/1/11/more", "upload", ts(2020, 4)))
    inbox = stream_ingest.Inbox(store, feeds)
    inbox.receive(arriving(feeds), 0)
    inbox.receive(arriving(more, files="file_name like '%/precio.csv'"), 1)
    inbox.apply(ended=True)
    assert suppliers(store) == {k: b for k, b in SUPPLIED.items() if b != 11}
    assert [r.reason for r in StoredTables(store).read("loads").where("not accepted").collect()] == ["bad_columns"]


def test_stream_over_landed_tables_matches_batch_ingest(spark):
    folder, store = data_dir("sf0.001"), TableStore.fresh(spark)
    first = keys(jobs.stream_ingest(spark, folder, store))
    runs = StoredTables(store).span()
    # A second call resumes from the stream's checkpoint: nothing is applied twice.
    assert keys(jobs.stream_ingest(spark, folder, store)) == first and StoredTables(store).span() == runs
    context = jobs.Context(spark, folder)
    # Series that sent an upload before their initial files keep its rows in the stream only.
    first_upload = F.min(F.when(F.col("origin") == "upload", F.col("uploaded_at")))
    first_initial = F.min(F.when(F.col("origin") == "initial", F.col("uploaded_at")))
    early = context.fs.landing.groupBy("series_id").agg((first_upload < first_initial).alias("early")).where("early")
    usual = lambda rows: keys(rows.join(early, "series_id", "left_anti"))
    batch = ingest.stored_rows(context.stored)
    assert usual(batch) == usual(ingest.stored_rows(StoredTables(store).tables())) != []


def test_stream_forecast_reports_unanswered_requests(spark):
    folder = data_dir("sf0.001")
    store = TableStore.fresh(spark, "stream-requests")
    answered = {r.request_id for r in jobs.stream_forecast(spark, folder, store).select("request_id").collect()}
    unanswered = store.read("stream_unanswered").collect()
    every = {r.request_id for r in spark.read.parquet(f"{folder}/forecast_requests.parquet").select("request_id").collect()}
    assert {r.request_id for r in unanswered}.isdisjoint(answered)
    assert {r.request_id for r in unanswered} | answered <= every
    assert all((r.reason is not None) == (r.status == "invalid") for r in unanswered) and unanswered
