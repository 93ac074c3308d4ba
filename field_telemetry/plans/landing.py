"""The scheduled ingest: files in a landing folder into both raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from field_telemetry.plans import DEFAULT_RUN_TS
from field_telemetry.plans.forecast_jobs import ingest_responses
from field_telemetry.plans.sensor_ingest import ingest_files, logged_verdicts
from field_telemetry.session import new_path
from field_telemetry.sources.csv_files import landed_files, read_landed_lines, read_landed_responses


def ingest_landing(spark: SparkSession, landing: str, readings: DataFrame, forecasts: DataFrame, raw_path: str,
                   forecast_path: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Loads what lies below ``landing`` and reports on every file there.

    Sensor CSV files lie below ``sensor``; forecast responses are files
    ``forecast/<location name>/<fetch time in epoch seconds>.json``. Either
    folder may be missing. ``readings`` and ``forecasts`` are the rows stored so
    far. Accepted sensor files are appended to the raw table at ``raw_path``,
    each once, however often this runs; the forecast table with all accepted
    responses is written to ``forecast_path``.

    Returns ``source`` (sensor or forecast), ``file_name``, ``accepted``, the
    ``reasons`` why not, and ``rows_loaded``.
    """
    lines = read_landed_lines(spark, f"{landing}/sensor", new_path(spark, "landing"))
    ingest_files(spark, lines, readings, raw_path, run_ts)
    here = landed_files(spark, f"{landing}/sensor").select("file_name")
    sensor = logged_verdicts(spark, raw_path).join(here, "file_name", "left_semi").select(
        F.lit("sensor").alias("source"), "file_name", "accepted", F.col("violations").alias("reasons"),
        F.when(F.col("accepted"), F.col("data_rows")).otherwise(0).alias("rows_loaded"))
    responses = ingest_responses(spark, read_landed_responses(spark, f"{landing}/forecast"), forecasts, forecast_path, run_ts)
    return sensor.unionByName(responses.verdicts.select(
        F.lit("forecast").alias("source"), F.concat_ws("", "location_name", F.lit("/"), "fetched_at", F.lit(".json")).alias("file_name"),
        "accepted", "reasons", F.when(F.col("accepted"), F.col("items")).otherwise(0).cast("long").alias("rows_loaded")))
