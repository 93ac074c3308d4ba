"""Reports over the trusted table: current status, daily counts, rain, episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from field_telemetry import schemas

KEYS = schemas.TRUSTED_KEYS


def latest_field_status(trusted: DataFrame) -> DataFrame:
    """Each field's most recent trusted record, columns as stored.

    ``max_by`` is an ordinary aggregate with a map-side partial step, so a
    field holding a large share of the rows is reduced inside each split
    instead of being sorted whole in one task.
    """
    cols = ["air_temperature_status", "soil_moisture_status", "precipitation_status",
            "is_record_complete"]
    latest = F.max_by(F.struct("event_timestamp", *cols), "event_timestamp")
    return (trusted.groupBy("field_id").agg(latest.alias("r"))
            .select("field_id", "r.event_timestamp", *[f"r.{c}" for c in cols]))


def _stack_statuses(trusted: DataFrame) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("status_column"), F.col(c).alias("status"))
               for c in schemas.STATUS_COLUMNS]
    return trusted.select("field_id", F.to_date("event_timestamp").alias("event_date"),
                          F.explode(F.array(*entries)).alias("s"))


def status_counts_by_field_day(trusted: DataFrame) -> DataFrame:
    """How often each stored status text (NULL included) occurs per field and day."""
    return (_stack_statuses(trusted)
            .groupBy("field_id", "event_date", F.col("s.status_column").alias("status_column"),
                     F.col("s.status").alias("status"))
            .agg(F.count(F.lit(1)).alias("instants")))


def daily_precipitation_totals(trusted: DataFrame) -> DataFrame:
    """Rain per field and day over rated (non-negative) precipitation values."""
    p = F.col("precipitation_mm")
    rated = p >= 0
    return (trusted.groupBy("field_id", F.to_date("event_timestamp").alias("event_date"))
            .agg(F.coalesce(F.sum(F.when(rated, p)), F.lit(0)).cast("decimal(16,2)").alias("total_mm"),
                 F.count_if(rated).alias("rated_instants"),
                 F.count_if(p > 0).alias("rainy_instants")))


def status_runs(trusted: DataFrame, status_column: str, label: str, value_column: str) -> DataFrame:
    """Maximal runs of consecutive records of each field whose status is ``label``.

    Consecutive means adjacent in the field's time order, whatever the gap.
    Windows never span a whole field: rows are ordered within (field, day)
    slices, and only one summary row per field and day is carried across
    days, so a field with a large share of the data is still split over
    many tasks.
    """
    day = F.to_date("event_timestamp")
    rows = trusted.select("field_id", "event_timestamp", value_column,
                          F.coalesce(F.col(status_column) == label, F.lit(False)).alias("hit"),
                          day.alias("_day"))
    in_day = Window.partitionBy("field_id", "_day").orderBy("event_timestamp")
    rows = rows.withColumn("_prev_hit", F.lag("hit").over(in_day))
    # A run starts at a hit whose predecessor is not a hit; the first row of a
    # day looks back to the last row of the field's previous day.
    local_start = F.col("hit") & F.coalesce(~F.col("_prev_hit"), F.lit(False))
    first_of_day = F.col("_prev_hit").isNull()
    rows = rows.withColumn("_local_start", F.when(local_start, F.col("event_timestamp")))

    days = rows.groupBy("field_id", "_day").agg(
        F.max_by("hit", "event_timestamp").alias("last_hit"),
        F.min_by("hit", "event_timestamp").alias("first_hit"),
        F.min("event_timestamp").alias("first_ts"),
        F.max("_local_start").alias("last_local_start"))
    by_field = Window.partitionBy("field_id").orderBy("_day")
    days = days.withColumn("prev_day_last_hit", F.lag("last_hit").over(by_field))
    first_starts = F.col("first_hit") & ~F.coalesce(F.col("prev_day_last_hit"), F.lit(False))
    days = days.withColumn(
        "day_last_start",
        F.coalesce(F.col("last_local_start"), F.when(first_starts, F.col("first_ts"))))
    days = days.withColumn(
        "carried_start",
        F.max("day_last_start").over(by_field.rowsBetween(Window.unboundedPreceding, -1)))

    rows = rows.join(days.select("field_id", "_day", "prev_day_last_hit", "carried_start"),
                     ["field_id", "_day"])
    start_here = F.col("hit") & F.when(
        first_of_day, ~F.coalesce(F.col("prev_day_last_hit"), F.lit(False))).otherwise(
        F.coalesce(~F.col("_prev_hit"), F.lit(False)))
    rows = rows.withColumn("_start", F.when(start_here, F.col("event_timestamp")))
    running = F.max("_start").over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    runs = (rows.where("hit")
            .withColumn("episode_start", F.coalesce(running, F.col("carried_start"))))
    return (runs.groupBy("field_id", "episode_start")
            .agg(F.max("event_timestamp").alias("episode_end"),
                 F.count(F.lit(1)).alias("instants"),
                 F.min(value_column).alias("min_value")))


def critical_soil_episodes(trusted: DataFrame) -> DataFrame:
    """Episodes of critically dry soil per field."""
    runs = status_runs(trusted, "soil_moisture_status", "critical_low", "soil_moisture_pct")
    return runs.select("field_id", "episode_start", "episode_end", "instants",
                       F.col("min_value").cast("decimal(5,2)").alias("min_soil_moisture_pct"))
