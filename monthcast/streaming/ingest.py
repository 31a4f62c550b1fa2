"""Continuous ingest: feed lines are held as they arrive and applied once their batch is complete.

The three feeds and the landing manifest are read as one stream.  Each micro-batch first
goes to the inbox (``inbox/arrival=N``), with an index of the files that it holds lines of.
Then the batches that are complete are judged and applied, in order of upload time, as one
run of the stored tables.

Nothing says how many files a batch has, so it counts as complete when the manifest has
moved on: once a batch uploaded ``wait`` later is seen, or when the sender has ended.  A file
that comes after its batch was judged is left out.

Feed lines are read again only from the arrivals that hold files of the batches to apply.

Restart safety: a micro-batch replayed after a stop replaces its own arrival, and batches
that a finished run has judged are never applied again.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthcast.plans.ledger import StoredTables
from monthcast.plans.store import TableStore
from monthcast.sources.feeds import FEED_TABLE, FEEDS, FeedContract, FeedSet, feed_schema, read_feed_set

WAIT = "INTERVAL 1 DAY"
MANIFEST = "manifest"


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """A landed table read as a stream of arriving files.

    The path is a glob so that both a single Parquet file and a folder of part
    files are picked up; by default the schema is taken from what has landed so far.
    """
    path = f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"
    schema = schema or spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
    return spark.readStream.schema(schema).parquet(path)


def together(feeds: dict[str, DataFrame]) -> DataFrame:
    """Feed lines and manifest rows as one table, told apart by ``kind``; columns of other kinds are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [rows.withColumn("kind", F.lit(kind)) for kind, rows in feeds.items()])


class Inbox:
    """Arrived feed lines and manifest rows, kept until their batches are applied to the store's tables."""

    def __init__(self, store: TableStore, feeds: FeedSet, wait: str = WAIT):
        """``feeds`` gives the column contract and the manifest's columns; its rows aren't read."""
        self.store = store
        self.tables = StoredTables(store)
        self.feeds = feeds
        self.contract: FeedContract = feeds.contract()
        self.wait = wait

    def receive(self, arrived: DataFrame, arrival: int) -> None:
        """Keep what one micro-batch brought, then apply the batches that are complete."""
        self.store.write(arrived, f"inbox/arrival={arrival}", by=("kind",))
        lines = self.store.read(f"inbox/arrival={arrival}").where(F.col("kind") != MANIFEST)
        self.store.write(lines.select("file_name").distinct(), f"inbox_files/arrival={arrival}")
        self.apply()

    def apply(self, ended: bool = False) -> int | None:
        """Apply the complete batches, or with ``ended`` all that wait; the number of the run, or None if there are none."""
        if not self.store.exists("inbox"):
            return None
        inbox = self.store.read("inbox")
        manifest = inbox.where(F.col("kind") == MANIFEST).select(self.feeds.landing.columns)
        if not ended:
            latest = manifest.agg((F.max("uploaded_at") - F.expr(self.wait)).alias("latest"))
            manifest = manifest.join(F.broadcast(latest), F.col("uploaded_at") <= F.col("latest")).drop("latest")
        due = self.tables.unseen(manifest).checkpoint()
        first = self.store.read("inbox_files").join(due, "file_name", "left_semi").agg(F.min("arrival")).first()[0]
        # Without any line the batches are judged all the same.
        held = inbox.where(F.col("arrival") >= first) if first is not None else inbox.limit(0)
        lines = {feed: held.where(F.col("kind") == feed).select(feed_schema(self.contract, feed).names) for feed in FEEDS}
        return self.tables.add(replace(self.feeds, landing=due, **lines), self.contract, per_batch=True)


def run_stream_ingest(spark: SparkSession, folder: str, store: TableStore, ended: bool = True) -> None:
    """Ingest what has landed by now, then stop (rerunnable; resumes from its checkpoint).

    With ``ended`` the batches landed so far are taken as complete; without it the latest
    ones wait for the next call.
    """
    feeds = read_feed_set(spark, folder)
    inbox = Inbox(store, feeds)
    streams = {feed: stream_table(spark, folder, FEED_TABLE[feed], feed_schema(inbox.contract, feed)) for feed in FEEDS}
    streams[MANIFEST] = stream_table(spark, folder, "landing_files")
    query = (
        together(streams)
        .writeStream.foreachBatch(inbox.receive)
        .option("checkpointLocation", store.path("_stream_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if ended:
        inbox.apply(ended=True)
