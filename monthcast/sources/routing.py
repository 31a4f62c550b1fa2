"""Routing landed files to feeds by the column names in their header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feed_of_header(header: Column) -> Column:
    """'rain' if the header has 'date', else 'bank' if it has 'Periodo', else 'price'
    if it has both 'Anio' and 'Mes', else NULL.  Names compare exactly."""
    return (
        F.when(F.array_contains(header, "date"), F.lit("rain"))
        .when(F.array_contains(header, "Periodo"), F.lit("bank"))
        .when(F.array_contains(header, "Anio") & F.array_contains(header, "Mes"), F.lit("price"))
    )


def route_files(landing: DataFrame) -> DataFrame:
    """One row per landed file: its feed, whether it is a '.csv' file and its column count."""
    return landing.select(
        "file_name",
        "batch_id",
        "series_id",
        feed_of_header(F.col("header")).alias("feed"),
        F.col("file_name").endswith(".csv").alias("is_csv"),
        F.size("header").cast("int").alias("n_columns"),
    )


# Reference SQL (DuckDB) for route_files over landing_files.
SOURCE_ROUTING_SQL = """
SELECT file_name, batch_id, series_id,
       CASE WHEN list_contains(header, 'date') THEN 'rain'
            WHEN list_contains(header, 'Periodo') THEN 'bank'
            WHEN list_contains(header, 'Anio') AND list_contains(header, 'Mes') THEN 'price' END AS feed,
       ends_with(file_name, '.csv') AS is_csv,
       CAST(len(header) AS INTEGER) AS n_columns
FROM landing_files
"""
