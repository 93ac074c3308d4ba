"""Jobs over all storage layers: declaring their tables, and the way from landed files to daily KPIs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from field_telemetry.operators import kpis, quarantine
from field_telemetry.plans import DEFAULT_RUN_TS
from field_telemetry.plans.sensor_ingest import ingest_files, loaded_rows
from field_telemetry.plans.trusted_jobs import refresh_trusted
from field_telemetry.session import new_path
from field_telemetry.sources import catalog
from field_telemetry.sources.layers import stage
from field_telemetry.sources.tables import read_table, table_path


def set_up_layers(spark: SparkSession, database: str) -> DataFrame:
    """Declares the three tables in ``database`` and describes them.

    The raw and trusted tables start empty, in new folders; a forecast table
    that exists keeps its rows.
    """
    for name in ("readings", "trusted_readings"):
        catalog.recreate_table(spark, database, name, new_path(spark, name))
    catalog.declare_table(spark, database, "forecasts", new_path(spark, "forecasts"))
    return catalog.describe_tables(spark, database)


def declare_tables(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Registers a folder's tables in a database and sets up the layers there; files in the folder stay as they are."""
    database = database or "field_layers_" + uuid.uuid4().hex
    catalog.create_database(spark, database, new_path(spark, "database"))
    for name in catalog.COMMENTS:
        catalog.declare_table(spark, database, name, table_path(tables_dir, name))
    return set_up_layers(spark, database)


def landing_to_refined(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS, out_path: str | None = None) -> DataFrame:
    """Loads landed sensor files, refreshes the trusted table from plausible readings, and writes the daily KPIs.

    Below ``out_path`` are then ``raw`` (accepted files, with every file's
    verdict), ``quarantine`` (readings set aside, with reasons), ``trusted``
    and ``kpis``. A rerun over the same path loads no file twice and gives the
    same tables.
    """
    out_path = out_path or new_path(spark, "refined")
    stored = read_table(spark, tables_dir, "readings")
    ingest_files(spark, read_table(spark, tables_dir, "sensor_csv_lines"), stored, f"{out_path}/raw", run_ts)
    raw = stored.unionByName(loaded_rows(spark, f"{out_path}/raw"))
    plausible, faulty = quarantine.split_readings(raw)
    stage(faulty, f"{out_path}/quarantine")
    trusted = refresh_trusted(spark, plausible, read_table(spark, tables_dir, "trusted_readings"), f"{out_path}/trusted",
                              run_ts).table
    return stage(kpis.field_day_kpis(trusted), f"{out_path}/kpis")
