"""The per-file quality summary agrees with the cell-level views it summarises (odd rows included)."""

from collections import Counter

from conftest import data_dir
from monthcast import jobs


def test_summary_matches_its_parts(spark):
    folder = data_dir("odd")
    summary = {r["file_name"]: r for r in jobs.feed_quality_summary(spark, folder).collect()}
    rejects = Counter(r["file_name"] for r in jobs.parse_rejects(spark, folder).collect())
    repeated = Counter(r["file_name"] for r in jobs.duplicate_months(spark, folder).collect())
    missing = Counter(r["file_name"] for r in jobs.scan_feeds(spark, folder).where("value IS NULL").select("file_name").collect())
    assert summary
    for name, r in summary.items():
        assert r["n_rejected"] == rejects.get(name, 0)
        assert r["n_repeated_months"] == repeated.get(name, 0)
        assert r["n_missing"] == missing.get(name, 0)
        assert 0 <= r["n_repeated"] < r["n_rows"]


def test_missing_counts_match_the_cell_table(spark):
    folder = data_dir("odd")
    cells = jobs.scan_feeds(spark, folder).where("value IS NULL").groupBy("file_name", "column_name").count().collect()
    from_cells = {(r["file_name"], r["column_name"]): r["count"] for r in cells}
    for r in jobs.check_nulls(spark, folder).collect():
        assert r["n_missing"] == from_cells.get((r["file_name"], r["column_name"]), 0)


def test_ingest_views_agree(spark):
    folder = data_dir("sf0.01")
    ctx = jobs.Context(spark, folder)
    stored = jobs.ingest.stored_rows(ctx.stored).collect()
    accepted = {a["batch_id"] for a in ctx.accepted.collect()}
    appended = {(r["batch_id"], r["table_name"], r["series_id"], r["month"]) for r in stored if r["batch_id"] in accepted}
    fresh = {(r["batch_id"], r["table_name"], r["series_id"], r["month"]) for r in jobs.ingest.new_rows(ctx.rows).collect()}
    report = {(r["batch_id"], r["table_name"]): r["n_added"] for r in jobs.ingest.ingest_report(ctx.stored, ctx.accepted).collect()}
    assert appended <= fresh
    assert sum(report.values()) == len(appended)
    ignored = {(r["batch_id"], r["table_name"], r["series_id"], r["month"]) for r in jobs.ingest.ignored_conflicts(ctx.rows, ctx.stored).collect()}
    assert not (ignored & appended)
