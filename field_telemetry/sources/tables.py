"""Scans of the layer tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from field_telemetry import schemas
from field_telemetry.functions.timeparse import wall_clock


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` datasets."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table of a folder with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def scan_layer(df: DataFrame, time_column: str | None = None, start=None, end=None,
               **equals) -> DataFrame:
    """Filter a stored table on a half-open time range and exact column values.

    The predicates are plain comparisons on stored columns, so Catalyst pushes
    them into the Parquet scan (row-group statistics skip what cannot match)
    and, on a date-partitioned table, prunes whole partitions.
    """
    cond: Column | None = None

    def _and(c: Column):
        nonlocal cond
        cond = c if cond is None else cond & c

    if time_column is not None:
        if start is not None:
            _and(F.col(time_column) >= wall_clock(start))
        if end is not None:
            _and(F.col(time_column) < wall_clock(end))
    for name, value in equals.items():
        _and(F.col(name) == F.lit(value))
    return df if cond is None else df.where(cond)
