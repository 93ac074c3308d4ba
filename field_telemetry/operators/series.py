"""Regular series and events made of unevenly timed field records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from field_telemetry import schemas
from field_telemetry.functions.timeparse import ZERO, floor_to, micros_of, wall_clock

FILLED = [c for c in schemas.METRIC_COLUMNS if c != "precipitation_mm"]
HOUR = 3_600


def hourly_series(trusted: DataFrame, widest_gap: int = 6) -> DataFrame:
    """One row per field and clock hour from its first record to its last.

    Metrics are means of the hour's values. An hour without one lies on the
    line between the nearest hours that have one, if these are at most
    ``widest_gap`` hours apart; ``filled`` names such metrics. Rain is summed
    and never filled. Records are reduced to hours first, so a station that
    reports every second weighs no more than others afterwards.
    """
    rain = F.col("precipitation_mm")
    micros = micros_of(F.col("event_timestamp"))
    hour = ((micros - F.pmod(micros, F.lit(HOUR * 1_000_000))) / (HOUR * 1_000_000)).cast("long")
    hours = trusted.groupBy("field_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.when(rain >= 0, rain)).cast("decimal(16,2)").alias("rain_mm"),
        *[(F.sum(c).cast("double") / F.count(c)).alias(c) for c in FILLED])
    every = hours.groupBy("field_id").agg(F.explode(F.sequence(F.min("hour"), F.max("hour"))).alias("hour"))
    series = every.join(hours, ["field_id", "hour"], "left")
    in_field = Window.partitionBy("field_id").orderBy("hour")
    before = in_field.rowsBetween(Window.unboundedPreceding, 0)
    after = in_field.rowsBetween(0, Window.unboundedFollowing)
    ends = {}
    for c in FILLED:
        known = F.when(F.col(c).isNotNull(), F.struct("hour", F.col(c).alias("value")))
        ends |= {f"{c}_before": F.last(known, True).over(before), f"{c}_after": F.first(known, True).over(after)}
    series = series.withColumns(ends)
    values, names = {}, []
    for c in FILLED:
        a, b = F.col(f"{c}_before"), F.col(f"{c}_after")
        near = F.col(c).isNull() & (b["hour"] - a["hour"] <= widest_gap)
        line = a["value"] + (b["value"] - a["value"]) * (F.col("hour") - a["hour"]) / (b["hour"] - a["hour"])
        values[c] = F.when(near, line).otherwise(F.col(c))
        names.append(F.when(near, F.lit(c)))
    return series.select(
        "field_id", F.timestamp_add("HOUR", F.col("hour"), wall_clock(ZERO)).alias("hour_start"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"), *[values[c].alias(c) for c in FILLED], "rain_mm",
        F.array_sort(F.array_compact(F.array(*names))).alias("filled"))


def rain_events(trusted: DataFrame, gap_hours: int = 6) -> DataFrame:
    """Each field's rain events, with soil moisture in the day before and the day after.

    Wet records belong to one event while each comes less than ``gap_hours``
    after the one before. Those of one hour always do, so hours are summed
    up first and only they are looked at in order.
    """
    at = F.col("event_timestamp")
    wet = trusted.filter("precipitation_mm > 0").groupBy("field_id", floor_to(at, HOUR).alias("hour")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n"),
        F.sum("precipitation_mm").alias("rain"), F.max("precipitation_mm").alias("peak"))
    in_field = Window.partitionBy("field_id").orderBy("hour")
    apart = F.timestamp_diff("MICROSECOND", F.lag("last").over(in_field), F.col("first")) >= gap_hours * HOUR * 1_000_000
    events = (wet.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("event", F.sum("begins").over(in_field)).groupBy("field_id", "event")
              .agg(F.min("first").alias("event_start"), F.max("last").alias("event_end"), F.sum("n").alias("wet_records"),
                   F.sum("rain").cast("decimal(16,2)").alias("rain_mm"), F.max("peak").alias("peak_mm")))

    # Events meet the soil records of the days that they look at.
    day_before = F.timestamp_add("DAY", F.lit(-1), F.col("event_start"))
    day_after = F.timestamp_add("DAY", F.lit(1), F.col("event_end"))
    dates = lambda start, end: F.sequence(F.to_date(start), F.to_date(end))
    wanted = events.withColumn("date", F.explode(F.array_union(dates(day_before, "event_start"), dates("event_end", day_after))))
    soil = trusted.filter("soil_moisture_pct is not null").select("field_id", at.alias("at"), F.to_date(at).alias("date"), "soil_moisture_pct")
    before = (F.col("at") >= day_before) & (F.col("at") < F.col("event_start"))
    after = (F.col("at") > F.col("event_end")) & (F.col("at") <= day_after)
    found = wanted.select("field_id", "event", "event_start", "event_end", "date").join(soil, ["field_id", "date"]).groupBy("field_id", "event").agg(
        F.max(F.when(before, F.struct("at", "soil_moisture_pct")))["soil_moisture_pct"].alias("soil_before_pct"),
        F.max(F.when(after, F.col("soil_moisture_pct"))).alias("soil_after_pct"))
    return events.join(found, ["field_id", "event"], "left").drop("event")
