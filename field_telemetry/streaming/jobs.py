"""Continuous sensor ingest, forecast ingest and trusted refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from field_telemetry import schemas
from field_telemetry.functions.timeparse import wall_clock
from field_telemetry.operators import forecast as FC
from field_telemetry.operators import trusted as T
from field_telemetry.operators.upsert import keyed_upsert
from field_telemetry.plans import DEFAULT_RUN_TS
from field_telemetry.plans.sensor_ingest import ingest_files, loaded_rows
from field_telemetry.plans.trusted_jobs import store_trusted
from field_telemetry.session import new_path
from field_telemetry.sources import layers
from field_telemetry.sources.streams import stream_table
from field_telemetry.sources.tables import read_table


def _run(stream: DataFrame, apply, checkpoint: str, once: bool = True):
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


# -- sensor CSV files ---------------------------------------------------------

def ingest_readings_stream(spark: SparkSession, lines: DataFrame, stored: DataFrame, raw_path: str,
                           checkpoint: str, run_ts=DEFAULT_RUN_TS, once: bool = True):
    """Append each landed file's accepted rows to the raw table as files arrive.

    Files of a micro-batch are judged in name order against ``stored`` and
    everything already in the raw table, so earlier accepted files count as
    stored for later ones. A replayed batch skips files already judged.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        ingest_files(spark, batch, stored, raw_path, run_ts)

    return _run(lines, apply, checkpoint, once)


def stream_ingest_readings(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                           raw_path: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream the landed lines into a raw table; the rows appended once all have arrived.

    Given the same ``raw_path`` and ``checkpoint`` again, it goes on where it stopped.
    """
    raw_path = raw_path or new_path(spark, "raw")
    ingest_readings_stream(spark, stream_table(spark, tables_dir, "sensor_csv_lines"),
                           read_table(spark, tables_dir, "readings"), raw_path,
                           checkpoint or new_path(spark, "checkpoint"), run_ts)
    return loaded_rows(spark, raw_path)


# -- forecast responses -------------------------------------------------------

FETCHED = "source_fetched_at"


def merge_latest_fetch(current: DataFrame, batch: DataFrame, run_ts) -> DataFrame:
    """Upsert the latest item per key, never letting an earlier fetch overwrite a later one.

    ``current`` carries the fetch time its values came from (NULL for rows
    written before streaming); a batch item replaces them only when it
    comes from the same or a later fetch.
    """
    keys = FC.KEYS
    newer = batch.alias("b").join(current.select(*keys, FETCHED).alias("c"), keys, "left") \
        .where(F.col(FETCHED).isNull() | (F.col("fetched_at") >= F.col(FETCHED))) \
        .select(*keys, *FC.REPLACED, F.col("fetched_at").alias(FETCHED))
    # Keys of accepted responses always get the run's load time.
    touched = batch.select(*keys).withColumn("_touched", F.lit(True))
    merged = keyed_upsert(current, newer, keys, FC.REPLACED + [FETCHED], "ingestion_timestamp",
                          run_ts, inserted={"forecast_id": FC.forecast_id(F.col("location_name"),
                                                                           F.col("forecast_timestamp"))})
    merged = merged.join(touched, keys, "left")
    return merged.withColumn(
        "ingestion_timestamp",
        F.when(F.col("_touched"), wall_clock(run_ts))
        .otherwise(F.col("ingestion_timestamp"))).drop("_touched")


def ingest_forecasts_stream(spark: SparkSession, docs: DataFrame, table_path: str, checkpoint: str,
                            run_ts=DEFAULT_RUN_TS, once: bool = True):
    """Upsert landed responses into the forecast table at ``table_path`` as they arrive.

    Each micro-batch is judged, its verdicts appended to the table's
    verdict log, and only the dates its accepted items touch are rewritten.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        work = new_path(spark, f"forecast-batch-{batch_id}")
        judged = layers.stage(FC.response_verdicts(batch), f"{work}/verdicts")
        FC.verdicts_only(judged).write.mode("overwrite").parquet(
            f"{table_path}/_response_verdicts/batch={batch_id}")
        items = layers.stage(FC.latest_per_key(FC.forecast_items(judged)), f"{work}/items")
        if items.isEmpty():
            return
        table = layers.scan_stored(spark, table_path, StructType([*schemas.FORECASTS.fields]).add(FETCHED, "long"))
        dates = items.select(F.to_date("forecast_timestamp").alias(layers.PARTITION_COLUMN)).distinct()
        current = table.join(dates, layers.PARTITION_COLUMN, "left_semi").drop(layers.PARTITION_COLUMN)
        merged = layers.stage(merge_latest_fetch(current, items, run_ts), f"{work}/merged")
        layers.write_layer(merged, table_path, "forecast_timestamp", mode="overwrite", dynamic=True)

    return _run(docs, apply, checkpoint, once)


def stream_ingest_forecasts(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                            table_path: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream landed responses into a copy of the forecast table; the table afterwards.

    Given the same ``table_path`` and ``checkpoint`` again, it goes on where it stopped.
    """
    table_path = table_path or new_path(spark, "forecasts")
    if not layers.is_stored(spark, table_path):
        start = read_table(spark, tables_dir, "forecasts").withColumn(FETCHED, F.lit(None).cast("long"))
        layers.write_layer(start, table_path, "forecast_timestamp", dynamic=False)
    ingest_forecasts_stream(spark, stream_table(spark, tables_dir, "forecast_docs"), table_path,
                            checkpoint or new_path(spark, "checkpoint"), run_ts)
    return layers.read_layer(spark, table_path, schemas.FORECASTS)


# -- raw readings to trusted --------------------------------------------------

def _trusted_dates(spark: SparkSession, trusted_path: str) -> DataFrame:
    """The streamed table with its partition date: refreshed dates from ``current``, the others from ``start``."""
    start = layers.scan_stored(spark, f"{trusted_path}/start", schemas.TRUSTED_READINGS)
    if not layers.is_stored(spark, f"{trusted_path}/current"):
        return start
    current = layers.scan_stored(spark, f"{trusted_path}/current", schemas.TRUSTED_READINGS)
    refreshed = [row[0] for row in current.select(layers.PARTITION_COLUMN).distinct().collect()]
    return current.unionByName(start.where(~F.col(layers.PARTITION_COLUMN).isin(refreshed)))


def _received(spark: SparkSession, raw_path: str, dates: DataFrame) -> DataFrame:
    """All readings received so far on the dates of ``dates``; other dates are not read."""
    days = [row[0] for row in dates.select(F.to_date("event_timestamp")).distinct().collect()]
    return layers.scan_stored(spark, raw_path, schemas.RAW_READINGS).where(F.col(layers.PARTITION_COLUMN).isin(days))


def raw_to_trusted_stream(spark: SparkSession, readings: DataFrame, raw_path: str, trusted_path: str,
                          checkpoint: str, run_ts=DEFAULT_RUN_TS, once: bool = True):
    """Keep the trusted table current while raw readings stream in.

    Each micro-batch is first stored in the received-readings table under
    its batch id (a replay overwrites the same folder, so nothing is
    counted twice). Every group it touches is then recomputed from all of
    that group's readings received so far and upserted into its date. The new
    dates are staged first; after a stop, they are published again from there.

    Groups with a metric that the table cannot hold wait: they are listed below
    ``waiting``, and later readings of theirs may make them fit. Read the
    table with :func:`streamed_trusted`.
    """
    keys = schemas.TRUSTED_KEYS

    def apply(batch: DataFrame, batch_id: int) -> None:
        layers.with_partition(batch, "event_timestamp").write.mode("overwrite").partitionBy(layers.PARTITION_COLUMN).parquet(
            f"{raw_path}/batch={batch_id}")
        staged = f"{trusted_path}/staged/batch={batch_id}"
        if not layers.is_stored(spark, f"{staged}/_SUCCESS"):
            work = new_path(spark, f"trusted-batch-{batch_id}")
            touched = layers.stage(batch.select(*keys).distinct(), f"{work}/keys")
            groups = _received(spark, raw_path, touched).join(touched, keys, "left_semi")
            rated = layers.stage(T.trusted_batch(groups), f"{work}/rated")
            overflows = T.overflowing_groups(rated)
            if not overflows.isEmpty():
                overflows.write.mode("overwrite").parquet(f"{trusted_path}/waiting/batch={batch_id}")
            fitting = rated.join(overflows.select(*keys), keys, "left_anti")
            dates = rated.select(F.to_date("event_timestamp").alias(layers.PARTITION_COLUMN)).distinct()
            before = _trusted_dates(spark, trusted_path).join(dates, layers.PARTITION_COLUMN, "left_semi")
            layers.stage(T.upsert_trusted(before.select(*schemas.TRUSTED_COLUMNS), fitting, run_ts), staged)
        layers.write_layer(spark.read.schema(schemas.TRUSTED_READINGS).parquet(staged), f"{trusted_path}/current",
                           "event_timestamp", mode="overwrite", dynamic=True)

    return _run(readings, apply, checkpoint, once)


def streamed_trusted(spark: SparkSession, raw_path: str, trusted_path: str) -> DataFrame:
    """The trusted table that :func:`raw_to_trusted_stream` keeps.

    As in a batch refresh, a metric that does not fit holds everything up:
    while any group waits, this is the table that the stream started from. Once
    none does, it holds all readings received, those of the meantime too.
    """
    if layers.is_stored(spark, f"{trusted_path}/waiting"):
        waiting = spark.read.parquet(f"{trusted_path}/waiting").select(*schemas.TRUSTED_KEYS).distinct()
        groups = _received(spark, raw_path, waiting).join(waiting, schemas.TRUSTED_KEYS, "left_semi")
        if not T.overflowing_groups(T.trusted_batch(groups)).isEmpty():
            return layers.read_layer(spark, f"{trusted_path}/start", schemas.TRUSTED_READINGS)
    return _trusted_dates(spark, trusted_path).select(*schemas.TRUSTED_COLUMNS)


def stream_raw_to_trusted(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                          trusted_path: str | None = None, received_path: str | None = None,
                          checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Stream the raw readings into a copy of the trusted table; the table afterwards.

    Given the same three paths again, it goes on where it stopped.
    """
    trusted_path = trusted_path or new_path(spark, "trusted")
    received_path = received_path or new_path(spark, "received")
    if not layers.is_stored(spark, f"{trusted_path}/start/_SUCCESS"):
        store_trusted(read_table(spark, tables_dir, "trusted_readings"), f"{trusted_path}/start")
    raw_to_trusted_stream(spark, stream_table(spark, tables_dir, "readings", files_per_batch), received_path, trusted_path,
                          checkpoint or new_path(spark, "checkpoint"), run_ts)
    return streamed_trusted(spark, received_path, trusted_path)


__all__ = ["stream_ingest_readings", "stream_ingest_forecasts", "stream_raw_to_trusted"]
