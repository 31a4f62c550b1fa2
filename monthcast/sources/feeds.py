"""The landed feed tables and the upload contract that describes their columns.

Feeds arrive as rows of CSV files with every cell kept as raw text.  Each row
carries ``series_id``, ``file_name`` and ``line_no`` (its data line within the
file, from 1); rows equal in (``file_name``, ``line_no``) are copies of one
line that was landed twice.  ``landing_files`` has one row per file with its
batch, origin (``initial`` or ``upload``), arrival time and header.
``feed_columns`` is the fixed upload contract: one row per known column with its
feed, whether it is required, its export position and its parsing rule.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEEDS = ("rain", "bank", "price")
FEED_TABLE = {"rain": "rain_feed", "bank": "bank_feed", "price": "price_feed"}
FILE_KEYS = ("series_id", "file_name", "line_no")


@dataclass(frozen=True)
class FeedContract:
    """Column rules per feed, in export order: ``{feed: ((column, rule, required), ...)}``."""

    columns: dict[str, tuple[tuple[str, str, bool], ...]] = field(default_factory=dict)

    @classmethod
    def from_table(cls, feed_columns: DataFrame) -> "FeedContract":
        """Build from a ``feed_columns`` table (a small, fixed list of known columns)."""
        rows = feed_columns.select("column_name", "feed", "required", "position", "rule").collect()
        out: dict[str, list[tuple[int, str, str, bool]]] = {f: [] for f in FEEDS}
        for r in rows:
            out.setdefault(r["feed"], []).append((r["position"], r["column_name"], r["rule"], bool(r["required"])))
        return cls({f: tuple((c, rule, req) for _, c, rule, req in sorted(v)) for f, v in out.items()})

    def checked(self, feed: str) -> list[tuple[str, str]]:
        """(column, rule) of the columns a job reads, i.e. every rule but 'unused'."""
        return [(c, rule) for c, rule, _ in self.columns[feed] if rule != "unused"]

    def required(self, feed: str) -> list[str]:
        return [c for c, _, req in self.columns[feed] if req]


@dataclass(frozen=True)
class FeedSet:
    """The landed tables of one deployment."""

    rain: DataFrame
    bank: DataFrame
    price: DataFrame
    landing: DataFrame
    feed_columns: DataFrame
    requests: DataFrame | None = None

    def feed(self, name: str) -> DataFrame:
        return {"rain": self.rain, "bank": self.bank, "price": self.price}[name]

    def contract(self) -> FeedContract:
        return FeedContract.from_table(self.feed_columns)


def feed_schema(contract: FeedContract, feed: str) -> T.StructType:
    """Explicit schema of a landed feed: its keys, then every contract column as text."""
    fields = [T.StructField("series_id", T.LongType()), T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    fields += [T.StructField(c, T.StringType()) for c, _, _ in contract.columns[feed]]
    return T.StructType(fields)


def read_feed_set(spark: SparkSession, folder: str) -> FeedSet:
    """Read the landed tables stored as Parquet under ``folder``.

    Feed rows are read with explicit all-text schemas built from the column
    contract, never with inferred types; a contract column absent from the
    landed table reads as NULL.
    """

    def path(name: str) -> str:
        return f"{folder.rstrip('/')}/{name}.parquet"

    feed_columns = spark.read.parquet(path("feed_columns"))
    contract = FeedContract.from_table(feed_columns)

    def read_feed(feed: str) -> DataFrame:
        return spark.read.schema(feed_schema(contract, feed)).parquet(path(FEED_TABLE[feed]))

    return FeedSet(
        rain=read_feed("rain"),
        bank=read_feed("bank"),
        price=read_feed("price"),
        landing=spark.read.parquet(path("landing_files")),
        feed_columns=feed_columns,
        requests=spark.read.parquet(path("forecast_requests")),
    )


def file_info(landing: DataFrame) -> DataFrame:
    """Per-file attributes used to order and group feed rows (no header array)."""
    return landing.select(
        "file_name",
        "batch_id",
        F.col("series_id").alias("file_series_id"),
        "origin",
        F.col("uploaded_at").cast("timestamp_ntz").alias("uploaded_at"),
    )
