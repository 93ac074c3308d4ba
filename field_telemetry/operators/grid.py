"""The expected reading grid: five-minute instants per field, gaps and coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from field_telemetry import schemas
from field_telemetry.operators.pivot import pivot_readings

# Monitoring period of the expected grid: start instant, days and step.
GRID_START = dt.datetime(2025, 5, 1)
GRID_DAYS = 60
STEP_MINUTES = 5


def _start_lit(start: dt.datetime):
    return F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def time_grid(fields: DataFrame, start: dt.datetime = GRID_START, days: int = GRID_DAYS,
              step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Expected instants for each row of ``fields``: start included, end excluded.

    Two small explodes (days, then ticks of a day) generate the grid from
    each field row, so no array ever holds more than one day of ticks and
    the work spreads with the field rows.
    """
    ticks = (24 * 60) // step_minutes
    day = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_d")
    tick = F.explode(F.sequence(F.lit(0), F.lit(ticks - 1))).alias("_t")
    # The days are dealt to all tasks before each grows by its ticks.
    days_of = fields.select("*", day).repartition(fields.sparkSession.sparkContext.defaultParallelism)
    g = days_of.select("*", tick)
    minutes = F.col("_d") * (24 * 60) + F.col("_t") * step_minutes
    return (g.withColumn("event_timestamp", F.timestamp_add("MINUTE", minutes, _start_lit(start)))
            .drop("_d", "_t"))


def expected_instants(readings: DataFrame, **grid) -> DataFrame:
    fields = readings.select("field_id").distinct()
    return time_grid(fields, **grid).select("field_id", "event_timestamp")


def on_grid(ts, start: dt.datetime = GRID_START, days: int = GRID_DAYS,
            step_minutes: int = STEP_MINUTES):
    """True when a timestamp is exactly one of the grid instants."""
    micros = F.timestamp_diff("MICROSECOND", _start_lit(start), ts)
    return ((micros >= 0) & (micros < days * 86400 * 1000000)
            & (micros % (step_minutes * 60 * 1000000) == 0))


def missing_instants(readings: DataFrame, **grid) -> DataFrame:
    """Grid instants at which a field sent no reading at exactly that time."""
    seen = (readings.where(on_grid(F.col("event_timestamp"), **grid))
            .select("field_id", "event_timestamp").distinct())
    return expected_instants(readings, **grid).join(
        seen, ["field_id", "event_timestamp"], "left_anti")


def daily_coverage(readings: DataFrame, start: dt.datetime = GRID_START, days: int = GRID_DAYS,
                   step_minutes: int = STEP_MINUTES) -> DataFrame:
    """Per field and period day: grid instants with readings, complete records, all instants."""
    ticks = (24 * 60) // step_minutes
    groups = pivot_readings(readings.select("field_id", "event_timestamp", "measurement_type",
                                            "value"))
    hit = on_grid(F.col("event_timestamp"), start, days, step_minutes)
    counts = (groups.withColumn("event_date", F.to_date("event_timestamp"))
              .groupBy("field_id", "event_date")
              .agg(F.count_if(hit).alias("grid_instants"),
                   F.count_if(hit & F.col("is_record_complete")).alias("complete_instants"),
                   F.count(F.lit(1)).alias("all_instants")))
    field_days = (readings.select("field_id").distinct()
                  .select("field_id", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_d"))
                  .select("field_id", F.date_add(F.lit(start.date()), F.col("_d")).alias("event_date")))
    out = field_days.join(counts, ["field_id", "event_date"], "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "field_id", "event_date",
        F.coalesce("grid_instants", zero).alias("grid_instants"),
        F.coalesce("complete_instants", zero).alias("complete_instants"),
        F.coalesce("all_instants", zero).alias("all_instants"),
        (F.coalesce("grid_instants", zero) / F.lit(float(ticks))).alias("coverage"))
