"""Sensor CSV ingest: landed lines to the raw readings table, all or nothing per file.

Files are judged in ascending name order against the raw table's contract.
A run's accepted rows and all its verdicts become visible in one step, or
not at all if the run is stopped. Files with a verdict are not judged
again, so a rerun or a restart never loads a file twice; a corrected file
is landed under a new name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from field_telemetry import schemas
from field_telemetry.operators import csv_lines as C
from field_telemetry.operators.file_order import accept_in_order
from field_telemetry.operators.pivot import field_conditions, metric_overflows
from field_telemetry.plans import DEFAULT_RUN_TS
from field_telemetry.plans.trusted_jobs import refresh_trusted
from field_telemetry.session import new_path
from field_telemetry.sources import layers
from field_telemetry.sources.loads import LoadTable
from field_telemetry.sources.tables import read_table

VERDICTS = "file_name string, data_rows long, accepted boolean, violations array<string>"


@dataclass
class SensorIngest:
    """Outcome of one ingest run: the rows it appended, its files' verdicts and their counts."""

    appended: DataFrame
    verdicts: DataFrame
    counts: dict[str, int]


def file_verdicts(lines: DataFrame, stored_ids: DataFrame, work_path: str,
                  parsed: DataFrame | None = None, header_rows: DataFrame | None = None) -> DataFrame:
    """One row per file: data_rows, accepted and the sorted list of broken rules."""
    files, ids = C.local_verdicts(lines, stored_ids, work_path, parsed, header_rows)
    files = layers.stage(files, f"{work_path}/files")
    local_rules = [F.col(r) for r in C.ALL_RULES]
    ok = None
    for r in local_rules:
        ok = ~r if ok is None else ok & ~r
    candidates = files.where(ok).select("file_name")
    order = accept_in_order(candidates, ids, f"{work_path}/order")
    # Every file, rejected for other reasons or not, is held against the ids
    # of the accepted files before it.
    taken = (ids.join(order.where("accepted"), "file_name", "left_semi")
             .select("uuid", F.col("file_name").alias("owner")))
    repeats = (ids.join(taken, "uuid").where(F.col("file_name") > F.col("owner"))
               .select("file_name", F.lit(True).alias("repeats")).distinct())
    j = files.join(repeats, "file_name", "left")
    v = C.violations_column(F.coalesce("repeats", F.lit(False)))
    return j.select("file_name", "data_rows", (F.size(v) == 0).alias("accepted"),
                    v.alias("violations"))


def loaded_rows(spark: SparkSession, raw_path: str) -> DataFrame:
    """The rows of the raw table at ``raw_path``, which may not exist yet."""
    stored = layers.scan_stored(spark, LoadTable(spark, raw_path).folders("rows"), schemas.RAW_READINGS)
    return stored.select(*schemas.RAW_COLUMNS)


def logged_verdicts(spark: SparkSession, raw_path: str) -> DataFrame:
    """The verdict of every file that was judged for the raw table at ``raw_path``."""
    folders = LoadTable(spark, raw_path).folders("verdicts")
    return spark.read.schema(VERDICTS).parquet(*folders) if folders else spark.createDataFrame([], VERDICTS)


def ingest_files(spark: SparkSession, lines: DataFrame, stored: DataFrame, raw_path: str,
                 run_ts=DEFAULT_RUN_TS) -> SensorIngest:
    """Append the accepted files of ``lines`` to the raw table at ``raw_path``.

    ``stored`` is the raw readings already stored elsewhere (the ids a new
    file must not repeat); rows already at ``raw_path`` count as stored too.
    Files that have a verdict at ``raw_path`` are skipped.
    """
    work = new_path(spark, "sensor-ingest")
    raw = LoadTable(spark, raw_path)
    stored_ids = stored.select("reading_id")
    if raw.folders("rows"):
        lines = lines.join(logged_verdicts(spark, raw_path).select("file_name"), "file_name", "left_anti")
        stored_ids = stored_ids.unionByName(loaded_rows(spark, raw_path).select("reading_id"))
    # Parse once: the verdicts and the appended rows both read the staged lines.
    header_rows = layers.stage(C.headers(lines), f"{work}/headers")
    parsed = layers.stage(C.parse_lines(lines, header_rows), f"{work}/parsed")
    load = raw.new_folder()
    verdicts, counts = layers.stage_counted(
        file_verdicts(lines, stored_ids, work, parsed, header_rows), f"{load}/verdicts",
        files=F.count(F.lit(1)), accepted_files=F.count_if("accepted"), rejected_files=F.count_if(~F.col("accepted")),
        data_lines=F.sum("data_rows"))
    accepted = verdicts.where("accepted").select("file_name")
    rows = C.typed_rows(parsed.join(accepted, "file_name", "left_semi"), run_ts)
    counts["appended_rows"] = layers.write_layer(rows.select(*schemas.RAW_COLUMNS), f"{load}/rows", "event_timestamp")
    if counts["files"]:
        raw.publish(load)
    return SensorIngest(layers.read_layer(spark, f"{load}/rows", schemas.RAW_READINGS), verdicts, counts)


def _lines(spark, d):
    return read_table(spark, d, "sensor_csv_lines")


def _readings(spark, d):
    return read_table(spark, d, "readings")


def read_readings_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV lines as text fields bound by header name."""
    return C.read_readings_csv(_lines(spark, tables_dir))


def reading_file_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file's verdict against the raw table's contract."""
    return file_verdicts(_lines(spark, tables_dir), _readings(spark, tables_dir).select("reading_id"),
                         new_path(spark, "verdicts"))


def repeated_reading_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ids of the batch found on several lines or already stored."""
    parsed = C.parse_lines(_lines(spark, tables_dir))
    ids = parsed.select("file_name", C.canonical_uuid(F.col("reading_id")).alias("reading_id")) \
        .where(F.col("reading_id").isNotNull())
    per_id = ids.groupBy("reading_id").agg(F.count(F.lit(1)).alias("lines"),
                                           F.count_distinct("file_name").alias("files"))
    stored = C.stored_matches(_readings(spark, tables_dir).select("reading_id"),
                              per_id.select(F.col("reading_id").alias("uuid")))
    j = per_id.join(stored.select(F.col("uuid").alias("reading_id"), F.lit(True).alias("stored")),
                    "reading_id", "left")
    s = F.coalesce(F.col("stored"), F.lit(False))
    return j.where((F.col("lines") >= 2) | s).select("reading_id", "lines", "files", s.alias("stored"))


def ingest_readings(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Load the landed files into a raw table; the rows appended."""
    raw_path = new_path(spark, "raw")
    return ingest_files(spark, _lines(spark, tables_dir), _readings(spark, tables_dir), raw_path,
                        run_ts).appended


def affected_dates(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Event dates the accepted rows touch, which bound an incremental refresh."""
    rows = ingest_readings(spark, tables_dir, run_ts)
    return (rows.groupBy(F.to_date("event_timestamp").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("new_rows"),
                 F.count_distinct("field_id", "event_timestamp").alias("groups")))


def sensor_load_summary(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Files and lines read, files accepted and rejected, rows appended, all counted while they were written."""
    counts = ingest_files(spark, _lines(spark, tables_dir), _readings(spark, tables_dir), new_path(spark, "raw"), run_ts).counts
    names = ["files", "accepted_files", "rejected_files", "data_lines", "appended_rows"]
    return spark.createDataFrame([tuple(counts[n] or 0 for n in names)], ", ".join(f"{n} long" for n in names))


def trusted_overflow_check(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Groups and metrics that cannot be stored once the landed files are loaded."""
    rows = ingest_readings(spark, tables_dir, run_ts)
    all_rows = _readings(spark, tables_dir).unionByName(rows)
    return metric_overflows(field_conditions(all_rows))


def ingest_and_refresh_trusted(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Load the landed files into raw, then refresh the trusted table from all raw rows."""
    readings = _readings(spark, tables_dir)
    appended = ingest_files(spark, _lines(spark, tables_dir), readings, new_path(spark, "raw"),
                            run_ts).appended
    target = read_table(spark, tables_dir, "trusted_readings")
    return refresh_trusted(spark, readings.unionByName(appended), target,
                           new_path(spark, "trusted"), run_ts).table
