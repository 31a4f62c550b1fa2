"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from monthcast.plans.store import shared_root
from monthcast.session import ship_package


def shared_path(df: DataFrame, name: str) -> str:
    """A new path under the session's checkpoint folder."""
    return f"{shared_root(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which ends its lineage."""
    ship_package(df.sparkSession)
    path = shared_path(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
