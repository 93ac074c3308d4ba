"""Jobs that refresh the trusted table from raw readings.

Each job stages the pivoted batch once (so every later step reads the same
rows and an executor loss never recomputes the whole pivot), refuses to
write anything if a metric cannot be stored, then publishes through a
staged copy. Ids derive from the key and the run time is a parameter, so a
rerun or a restart after a stop yields the same table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from field_telemetry import schemas
from field_telemetry.functions.timeparse import wall_clock
from field_telemetry.operators import trusted as T
from field_telemetry.plans import DEFAULT_RUN_TS
from field_telemetry.session import new_path
from field_telemetry.sources import layers
from field_telemetry.sources.tables import read_table


@dataclass
class TrustedRefresh:
    """Outcome of a trusted refresh: the table afterwards and the groups that blocked it."""

    table: DataFrame
    overflows: DataFrame
    written: bool


def store_trusted(df: DataFrame, path: str) -> None:
    """Write a whole trusted table in the date-partitioned layer layout."""
    layers.write_layer(df.select(*schemas.TRUSTED_COLUMNS), path, "event_timestamp",
                       dynamic=False)


def refresh_trusted(spark: SparkSession, readings: DataFrame, target: DataFrame, out_path: str,
                    run_ts=DEFAULT_RUN_TS) -> TrustedRefresh:
    """Upsert the rated groups of ``readings`` into ``target`` and publish at ``out_path``.

    If any pivoted metric does not fit its trusted column, the returned table
    is ``target`` unchanged, and the offending groups are written to
    ``out_path`` with ``-overflows`` added to its name.
    """
    batch = layers.stage(T.trusted_batch(readings), out_path + "-batch")
    overflows = T.overflowing_groups(batch)
    if not overflows.isEmpty():
        return TrustedRefresh(target, layers.stage(overflows, out_path + "-overflows"), False)
    merged = T.upsert_trusted(target, batch, run_ts)
    store_trusted(merged, out_path)
    return TrustedRefresh(layers.read_layer(spark, out_path, schemas.TRUSTED_READINGS),
                          overflows, True)


def raw_to_trusted(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Pivot all raw readings and upsert them into the trusted table; the table afterwards."""
    readings = read_table(spark, tables_dir, "readings")
    target = read_table(spark, tables_dir, "trusted_readings")
    return refresh_trusted(spark, readings, target, new_path(spark, "trusted"), run_ts).table


def rebuild_trusted(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                    out_path: str | None = None) -> DataFrame:
    """Recreate the trusted table from all raw readings, ignoring any existing one.

    Raises :class:`~field_telemetry.operators.trusted.MetricOverflow`
    without writing when a metric cannot be stored.
    """
    out_path = out_path or new_path(spark, "trusted")
    readings = read_table(spark, tables_dir, "readings")
    batch = layers.stage(T.trusted_batch(readings), out_path + "-batch")
    T.check_overflow(batch)
    store_trusted(T.new_trusted_rows(batch, run_ts), out_path)
    return layers.read_layer(spark, out_path, schemas.TRUSTED_READINGS)


def refresh_trusted_dates(spark: SparkSession, readings: DataFrame, table_path: str,
                          start_date: dt.date, end_date: dt.date,
                          run_ts=DEFAULT_RUN_TS) -> TrustedRefresh:
    """Refresh only the event dates ``start_date``..``end_date`` of a stored trusted table.

    Whole groups are recomputed from all their raw readings (a group's rows
    share one instant, so they all fall in the range), merged with the
    stored rows of those dates only, staged, and published by overwriting
    just those date partitions. Other dates are neither read nor written.
    """
    lo = wall_clock(start_date)
    hi = wall_clock(end_date + dt.timedelta(days=1))
    in_range = readings.where((F.col("event_timestamp") >= lo) & (F.col("event_timestamp") < hi))
    staging = new_path(spark, "trusted-staging")
    batch = layers.stage(T.trusted_batch(in_range), staging + "-batch")
    overflows = T.overflowing_groups(batch)
    current = layers.read_layer_dates(spark, table_path, schemas.TRUSTED_READINGS, start_date, end_date)
    if not overflows.isEmpty():
        return TrustedRefresh(current, overflows, False)
    merged = layers.stage(T.upsert_trusted(current, batch, run_ts), staging + "-merged")
    layers.write_layer(merged, table_path, "event_timestamp", mode="overwrite", dynamic=True)
    after = layers.read_layer_dates(spark, table_path, schemas.TRUSTED_READINGS, start_date, end_date)
    return TrustedRefresh(after, overflows, True)


def incremental_raw_to_trusted(spark: SparkSession, tables_dir: str,
                               start_date: dt.date = dt.date(2025, 6, 1),
                               end_date: dt.date = dt.date(2025, 6, 7),
                               run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Load the trusted table into the layer layout, refresh one date range of it,
    and return that range afterwards."""
    table_path = new_path(spark, "trusted")
    store_trusted(read_table(spark, tables_dir, "trusted_readings"), table_path)
    readings = read_table(spark, tables_dir, "readings")
    return refresh_trusted_dates(spark, readings, table_path, start_date, end_date, run_ts).table
