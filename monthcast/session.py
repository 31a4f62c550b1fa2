"""Session helpers: making the package importable on executors."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _local_workers_see(spark: SparkSession, root: str) -> bool:
    """On a local master, Python workers inherit this process's path and working folder."""
    if not spark.sparkContext.master.startswith("local"):
        return False
    paths = [os.path.abspath(p) for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    return root in paths or os.path.abspath(os.getcwd()) == root


def ship_package(spark: SparkSession) -> None:
    """Zip this package and add it to the executors' Python path (once per application).

    Skipped on a local master whose workers already import the package from the
    same checkout.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    _SHIPPED.add(app)
    if _local_workers_see(spark, root):
        return
    out = os.path.join(tempfile.mkdtemp(prefix="monthcast-py-"), "monthcast.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(out)
