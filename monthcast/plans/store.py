"""Stored tables on shared storage: features, target, coverage, settings, models and history.

Everything is Parquet (or JSON for the coverage list) under one root folder.  The
root is a shared folder: by default a subfolder of the session's
``spark.checkpoint.dir``, so that written tables survive the loss of any
executor and cut long lineages.
"""

from __future__ import annotations

import tempfile
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("degree", T.IntegerType()),
        T.StructField("alpha", T.DoubleType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a local master with none configured, a fresh temporary folder is set as the
    checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="monthcast-")
        sc.setCheckpointDir(folder)
        return sc._jsc.sc().getCheckpointDir().get()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables")


class TableStore:
    """Named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "store") -> "TableStore":
        """A new, empty store under the session's shared folder."""
        return cls(spark, f"{shared_root(spark)}/monthcast/{name}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _located(self, name: str):
        """A table's path and file system."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        path, files = self._located(name)
        return files.exists(path)

    def last_finished(self, name: str, part: str) -> int:
        """The highest number N for which ``<name>/<part>=N`` was written to its end; -1 without any."""
        path, files = self._located(name)
        if not files.exists(path):
            return -1
        found = [f.getPath().getName() for f in files.listStatus(path)]
        numbers = sorted((int(n.partition("=")[2]) for n in found if n.startswith(f"{part}=")), reverse=True)
        return next((n for n in numbers if self.exists(f"{name}/{part}={n}/_SUCCESS")), -1)

    def write(self, df: DataFrame, name: str, mode: str = "replace", by: tuple[str, ...] = ()) -> bool:
        """Write a table, in folders ``by`` columns if any are named.  ``replace`` overwrites; ``fail`` keeps
        an existing table and warns; ``append`` adds rows.  Returns whether anything was written."""
        if mode == "fail" and self.exists(name):
            warnings.warn(f"table {name!r} already exists; it was left unchanged", stacklevel=2)
            return False
        spark_mode = {"replace": "overwrite", "fail": "errorifexists", "append": "append"}[mode]
        df.write.mode(spark_mode).partitionBy(*by).parquet(self.path(name))
        return True

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def write_json(self, df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").json(self.path(name))

    def read_json(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).json(self.path(name))


def save_settings(store: TableStore, settings: DataFrame, name: str = "settings") -> DataFrame:
    """Write the chosen model settings with an explicit schema and read them back."""
    typed = settings.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SETTINGS_SCHEMA.fields])
    typed.write.mode("overwrite").json(store.path(name))
    return store.read_json(name, SETTINGS_SCHEMA)


def append_history(store: TableStore, rows: DataFrame, name: str = "history") -> None:
    """Append metric rows to the run history (never rewrites earlier runs)."""
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA.fields])
    typed.write.mode("append").parquet(store.path(name))


def metrics_to_history(metrics: DataFrame, stage: str, names: list[str], run_id: str | None = None) -> DataFrame:
    """(run_id, stage, series_id, metric, value, recorded_at) rows from a wide metrics table."""
    run_id = run_id or uuid.uuid4().hex
    long = metrics.select("series_id", *[F.col(n).cast("double").alias(n) for n in names]).unpivot(
        ["series_id"], names, "metric", "value"
    )
    return long.select(
        F.lit(run_id).alias("run_id"), F.lit(stage).alias("stage"), "series_id", "metric", "value", F.current_timestamp().alias("recorded_at")
    )
