"""Stored tables that grow run by run, and the ledger of the loads they hold.

Every run writes what it adds to folders of its own (``features/run=N``, ``target/run=N``,
``rejects/run=N``, ``reports/run=N``, ``coverage/run=N``) and then, last of all, one ledger row
per batch it judged (``loads/run=N``).  Readers see runs up to the last one whose ledger is
complete.  A run that stops at any point has therefore changed nothing: the next one takes the
same number and overwrites what it left.

A batch in the ledger is never looked at again, so a run reads the feed rows of new batches only.

An upload found to be wrong can be withdrawn.  That is a run too: it adds the rows of other
loads that take the upload's place, and its ledger names the batch, whose rows readers then
leave out.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.operators import quality, validate
from monthcast.operators.clean import INITIAL_LOAD
from monthcast.plans import ingest
from monthcast.plans.store import TableStore
from monthcast.sources.feeds import FEEDS, FeedContract, FeedSet

LEDGER = "loads"


class StoredTables:
    """The ``features`` and ``target`` tables of a store, as of its last finished run."""

    def __init__(self, store: TableStore):
        self.store = store

    def span(self) -> tuple[int, int]:
        """The runs that make up the tables: from the last rebuild to the last finished run; (0, -1) before the first."""
        last = self.store.last_finished(LEDGER, "run")
        if last < 0:
            return 0, -1
        return self.store.read(f"{LEDGER}/run={last}").agg(F.max("base")).first()[0], last

    def read(self, name: str, span: tuple[int, int] | None = None) -> DataFrame:
        """A table's rows with the run that added them, without those of withdrawn uploads."""
        base, last = span or self.span()
        rows = self.store.read(name).where(F.col("run").between(base, last))
        if name not in ingest.TABLE_VALUES or self.store.last_finished(LEDGER, "run") < 0:
            return rows
        return rows.join(self._withdrawn(last), "batch_id", "left_anti").select(rows.columns)

    def _withdrawn(self, last: int) -> DataFrame:
        """Batches that finished runs up to ``last`` withdrew; a rebuild doesn't bring them back."""
        finished = min(last, self.store.last_finished(LEDGER, "run"))
        return self.store.read(LEDGER).where((F.col("run") <= finished) & (F.col("origin") == "withdrawal")).select("batch_id")

    def tables(self, span: tuple[int, int] | None = None) -> dict[str, DataFrame]:
        span = span or self.span()
        return {name: self.read(name, span) for name in ingest.TABLE_VALUES}

    def add(self, feeds: FeedSet, contract: FeedContract, per_batch: bool = False) -> int | None:
        """Judge and apply the batches that no earlier run has judged; the run's number, or None if there are none.

        Initial files go first, then accepted uploads by arrival; a month that is stored
        already stays as it is.  With ``per_batch`` initial batches take their turn by arrival too.
        """
        return self._run(feeds, contract, self.unseen(feeds.landing), self.span(), per_batch)

    def unseen(self, uploads: DataFrame) -> DataFrame:
        """The files whose batches no run has judged."""
        span = self.span()
        if span[1] < 0:
            return uploads
        judged = self.read(LEDGER, span).select("batch_id").union(self._withdrawn(span[1]))
        return uploads.join(judged, "batch_id", "left_anti").select(uploads.columns)

    def rebuild(self, feeds: FeedSet, contract: FeedContract) -> int | None:
        """Start over from the initial files.  What earlier runs wrote stays on disk but is read no more."""
        last = self.span()[1]
        return self._run(feeds, contract, feeds.landing.where(F.col("origin") == "initial"), (last + 1, last))

    def withdraw(self, batch_id: int, feeds: FeedSet, contract: FeedContract) -> int:
        """Take an applied upload back, as if it had never come; the run's number.

        Each month that it supplied goes to the next applied load of its series that has it, or
        vanishes.  No later run brings the batch back.
        """
        (base, last), order = self.span(), self.loads()
        run = last + 1
        found = order.where(F.col("batch_id") == batch_id).first()
        if found is None:
            raise ValueError(f"batch {batch_id} is not an applied upload")
        others = order.where((F.col("series_id") == found["series_id"]) & (F.col("load_id") != batch_id)).select("series_id", "load_id", "load_no")
        judged = self.read(LEDGER, (base, last))
        landing = feeds.landing.where(F.col("series_id") == found["series_id"]).join(judged.select("batch_id"), "batch_id", "left_semi")
        fresh = _rows_of(feeds, landing.select(feeds.landing.columns).checkpoint())
        loads = ingest.load_table(fresh, contract, validation=judged).join(others, ["series_id", "load_id"], "left_semi").checkpoint()
        rows = ingest.clean_loads(fresh, contract, loads)
        for name, columns in ingest.STORED_COLUMNS.items():
            lost = self.read(name, (base, last)).where(F.col("batch_id") == batch_id).select("series_id", "month")
            spare = rows.table(name).join(lost, ["series_id", "month"], "left_semi").join(others, ["series_id", "load_id"])
            first = spare.groupBy("series_id", "month").agg(F.min_by(F.struct(*columns[2:]), "load_no").alias("row"))
            self.store.write(first.select("series_id", "month", "row.*"), f"{name}/run={run}")
        entry = judged.where((F.col("batch_id") == batch_id) & F.col("accepted")).drop("run").limit(1).checkpoint()
        now = {name: table.where(~F.col("batch_id").eqNullSafe(batch_id)) for name, table in self.tables((base, run)).items()}
        self.store.write_json(ingest.coverage(now["features"], now["target"]), f"coverage/run={run}")
        gone = {"origin": F.lit("withdrawal"), "accepted": F.lit(False), "reason": F.lit("withdrawn"), "base": F.lit(base)}
        self.store.write(entry.withColumns(gone), f"{LEDGER}/run={run}")
        return run

    def _run(self, feeds: FeedSet, contract: FeedContract, landing: DataFrame, span: tuple[int, int], per_batch: bool = False) -> int | None:
        """Apply the batches of ``landing`` to the tables that the runs of ``span`` make up."""
        landing = landing.checkpoint()
        if landing.isEmpty():
            return None
        base, run = span[0], span[1] + 1
        fresh = _rows_of(feeds, landing)
        checks = validate.validate_batches(fresh, contract).checkpoint()
        loads = ingest.load_table(fresh, contract, validation=checks, per_batch=per_batch).checkpoint()
        won = ingest.stored_tables(ingest.clean_loads(fresh, contract, loads, per_batch))
        added = {}
        for name, columns in ingest.STORED_COLUMNS.items():
            rows = won[name].select(columns)
            if base < run:
                rows = rows.join(self.read(name, span).select("series_id", "month"), ["series_id", "month"], "left_anti").select(columns)
            self.store.write(rows, f"{name}/run={run}")
            added[name] = self.store.read(f"{name}/run={run}")
        names = landing.select("file_name")
        lines = replace(fresh, **{feed: fresh.feed(feed).join(names, "file_name", "left_semi") for feed in FEEDS})
        self.store.write(quality.parse_rejects(lines, contract), f"rejects/run={run}")
        self.store.write(ingest.ingest_report(added, checks.where("accepted")), f"reports/run={run}")
        now = self.tables((base, run))
        self.store.write_json(ingest.coverage(now["features"], now["target"]), f"coverage/run={run}")
        self.store.write(_judged(landing, checks).withColumn("base", F.lit(base)), f"{LEDGER}/run={run}")
        return run

    def with_arrival(self) -> dict[str, DataFrame]:
        """The tables with ``arrived_at``, the upload time of the batch that supplied each row."""
        arrivals = self.read(LEDGER).where("accepted").select("batch_id", F.col("uploaded_at").alias("arrived_at"))
        return {name: table.join(arrivals, "batch_id") for name, table in self.tables().items()}

    def loads(self) -> DataFrame:
        """(series_id, load_no, load_id, batch_id) of every applied load.

        A series' initial files are load 0, without a batch; accepted uploads follow from 1 in
        the order in which they were applied, whether or not they added anything.
        """
        judged = self.read(LEDGER).join(self._withdrawn(self.span()[1]), "batch_id", "left_anti")
        initial = judged.where("origin = 'initial'").select("series_id", F.lit(0).alias("load_no"), F.lit(INITIAL_LOAD).cast("bigint").alias("load_id"))
        order = F.row_number().over(Window.partitionBy("series_id").orderBy("run", "uploaded_at", "batch_id"))
        uploads = judged.where("origin = 'upload' and accepted").select("series_id", order.alias("load_no"), F.col("batch_id").alias("load_id"), "batch_id")
        return initial.distinct().withColumn("batch_id", F.lit(None).cast("bigint")).unionByName(uploads)


def _rows_of(feeds: FeedSet, landing: DataFrame) -> FeedSet:
    """The feeds cut to the range of the files' names, by which a scan can skip row groups."""
    low, high = landing.agg(F.min("file_name"), F.max("file_name")).first()
    between = F.col("file_name").between(low, high)
    return replace(feeds, landing=landing, **{feed: feeds.feed(feed).where(between) for feed in FEEDS})


def _judged(landing: DataFrame, checks: DataFrame) -> DataFrame:
    """(batch_id, series_id, origin, uploaded_at, accepted, reason) of every batch; initial ones are always accepted."""
    batches = landing.groupBy("batch_id").agg(
        F.first("series_id").alias("series_id"), F.min("origin").alias("origin"), F.min(F.col("uploaded_at").cast("timestamp_ntz")).alias("uploaded_at")
    )
    return batches.join(checks.select("batch_id", "accepted", "reason"), "batch_id", "left").withColumn("accepted", F.coalesce("accepted", F.lit(True)))
