"""Read-only reports over raw readings and the trusted table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from field_telemetry.operators import grid, kpis, pivot, quality, reshape, trusted_reports
from field_telemetry.operators import trusted as trusted_ops
from field_telemetry.plans import DEFAULT_RUN_TS
from field_telemetry.sources.tables import read_table, scan_layer


def _readings(spark, folder, *cols):
    df = read_table(spark, folder, "readings")
    return df.select(*cols) if cols else df


def _trusted(spark, folder):
    return read_table(spark, folder, "trusted_readings")


def field_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated conditions per field and instant, straight from raw readings."""
    return pivot.field_conditions(_readings(spark, tables_dir))


def pivot_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide records with row and type counts per group."""
    w = pivot.pivot_readings(_readings(spark, tables_dir), with_counts=True)
    return w.select(*pivot.KEYS, *pivot.schemas.METRIC_COLUMNS, "is_record_complete",
                    "n_rows", "n_types")


def incomplete_instants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.incomplete_instants(_readings(spark, tables_dir))


def repeated_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_measurements(_readings(spark, tables_dir))


def unknown_measurement_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_measurement_types(_readings(spark, tables_dir))


def measurement_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.measurement_value_profile(_readings(spark, tables_dir))


def measurement_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.measurement_quantiles(_readings(spark, tables_dir))


def approx_instants_per_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_instants_per_field(_readings(spark, tables_dir))


def rate_raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rate_raw_readings(_readings(spark, tables_dir))


def sensor_payload_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sensor_payload_extract(_readings(spark, tables_dir))


def audit_trusted_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.audit_trusted_statuses(_trusted(spark, tables_dir))


def latest_field_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trusted_reports.latest_field_status(_trusted(spark, tables_dir))


def status_counts_by_field_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trusted_reports.status_counts_by_field_day(_trusted(spark, tables_dir))


def daily_precipitation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trusted_reports.daily_precipitation_totals(_trusted(spark, tables_dir))


def critical_soil_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trusted_reports.critical_soil_episodes(_trusted(spark, tables_dir))


def expected_instants(spark: SparkSession, tables_dir: str, start: dt.datetime = grid.GRID_START,
                      days: int = grid.GRID_DAYS) -> DataFrame:
    return grid.expected_instants(_readings(spark, tables_dir, "field_id"), start=start, days=days)


def missing_instants(spark: SparkSession, tables_dir: str, start: dt.datetime = grid.GRID_START,
                     days: int = grid.GRID_DAYS) -> DataFrame:
    return grid.missing_instants(_readings(spark, tables_dir, "field_id", "event_timestamp"),
                                 start=start, days=days)


def daily_coverage(spark: SparkSession, tables_dir: str, start: dt.datetime = grid.GRID_START,
                   days: int = grid.GRID_DAYS) -> DataFrame:
    return grid.daily_coverage(_readings(spark, tables_dir), start=start, days=days)


def unpivot_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape.unpivot_trusted(_trusted(spark, tables_dir))


def rebuild_raw_from_trusted(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    return reshape.rebuild_raw_from_trusted(_trusted(spark, tables_dir), run_ts)


def trusted_merge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trusted_ops.trusted_merge_summary(_readings(spark, tables_dir), _trusted(spark, tables_dir))


def stale_trusted_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trusted_ops.stale_trusted_keys(_readings(spark, tables_dir), _trusted(spark, tables_dir))


def reconcile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trusted_ops.reconcile_layers(_readings(spark, tables_dir), _trusted(spark, tables_dir))


def scan_new_readings(spark: SparkSession, tables_dir: str,
                      start: dt.datetime = dt.datetime(2025, 6, 20),
                      end: dt.datetime = dt.datetime(2025, 6, 21)) -> DataFrame:
    """Raw rows loaded in a half-open window of ingestion time."""
    return scan_layer(_readings(spark, tables_dir), "ingestion_timestamp", start, end)


def scan_readings_window(spark: SparkSession, tables_dir: str,
                         start: dt.datetime = dt.datetime(2025, 6, 1),
                         end: dt.datetime = dt.datetime(2025, 6, 2),
                         measurement_type: str = "soil_moisture") -> DataFrame:
    """Raw rows of one type in a half-open window of event time."""
    return scan_layer(_readings(spark, tables_dir), "event_timestamp", start, end,
                      measurement_type=measurement_type)


def scan_trusted_field_range(spark: SparkSession, tables_dir: str, field_id: str = "EXP-STATION-01",
                             start: dt.datetime = dt.datetime(2025, 5, 10),
                             end: dt.datetime = dt.datetime(2025, 5, 17)) -> DataFrame:
    """One field's trusted rows over a half-open time range."""
    return scan_layer(_trusted(spark, tables_dir), "event_timestamp", start, end, field_id=field_id)


def scan_trusted_soil_status(spark: SparkSession, tables_dir: str,
                             status: str = "critical_low") -> DataFrame:
    """Trusted rows with a given stored soil-moisture status."""
    return (scan_layer(_trusted(spark, tables_dir), soil_moisture_status=status)
            .select("trusted_id", "field_id", "event_timestamp", "soil_moisture_pct"))


def refined_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily agronomic KPIs per field from the trusted table."""
    return kpis.daily_field_kpis(_trusted(spark, tables_dir))
