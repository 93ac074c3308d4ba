"""Failing sensors that range checks miss: silent, stuck, or drifting away from their neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from field_telemetry.functions.timeparse import floor_to, micros_of
from field_telemetry.operators.reshape import unpivot_trusted

SENSOR = ["field_id", "measurement_type"]


def longest_stuck_runs(values: DataFrame) -> DataFrame:
    """The most successive equal values of each sensor that are not 0.

    Runs are found within days, in parallel. A sensor's days, a few numbers
    each, are then joined in order, so runs across midnight stay whole.
    """
    day = [*SENSOR, "date"]
    in_day = Window.partitionBy(*day).orderBy("event_timestamp")
    known = values.filter("value is not null").withColumn("date", F.to_date("event_timestamp"))
    changed = known.withColumn("changed", (~F.col("value").eqNullSafe(F.lag("value").over(in_day))).cast("int"))
    runs = changed.withColumn("run", F.sum("changed").over(in_day)).groupBy(*day, "run", "value").agg(
        F.when(F.col("value") == 0, 0).otherwise(F.count(F.lit(1))).cast("long").alias("size"))
    ends = F.struct("value", "size")
    days = runs.groupBy(*day).agg(F.min_by(ends, "run").alias("first"), F.max_by(ends, "run").alias("last"),
                                  F.max("size").alias("longest"), F.count(F.lit(1)).alias("runs"))

    def add_day(state: Column, day: Column) -> Column:
        goes_on = F.when(state["value"] == day["first"]["value"], state["size"]).otherwise(0) + day["first"]["size"]
        return F.struct(day["last"]["value"].alias("value"), F.when(day["runs"] == 1, goes_on).otherwise(day["last"]["size"]).alias("size"),
                        F.greatest(state["longest"], day["longest"], goes_on).alias("longest"))

    start = F.struct(F.lit(None).cast("decimal(10,2)").alias("value"), F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("longest"))
    in_order = F.array_sort(F.collect_list(F.struct("date", "first", "last", "longest", "runs")))
    return days.groupBy(*SENSOR).agg(in_order.alias("days")).select(
        *SENSOR, F.aggregate("days", start, add_day, lambda state: state["longest"]).alias("longest_stuck_run"))


def neighbour_deviations(values: DataFrame, field_locations: DataFrame) -> DataFrame:
    """Per sensor and UTC hour: its mean less the median of its neighbours' means.

    Neighbours are the other fields of the same location. With a location's
    means sorted once, the median without any one of them is among three.
    """
    places = field_locations.filter("location_name is not null").select("field_id", "location_name", "utc_offset_minutes")
    utc = F.timestamp_add("MINUTE", -F.col("utc_offset_minutes"), F.col("event_timestamp"))
    hour = ["location_name", "measurement_type", "hour"]
    means = values.filter("value is not null").join(places, "field_id").groupBy(*hour[:2], floor_to(utc, 3600).alias("hour"), "field_id").agg(
        (F.sum("value").cast("double") / F.count("value")).alias("mean"))
    sets = means.groupBy(*hour).agg(F.array_sort(F.collect_list(F.struct("mean", "field_id"))).alias("all")).filter("size(all) > 1")
    middle = F.expr("(size(all) - 2) div 2").cast("int")
    near = [F.get("all", middle + i)["mean"].alias(f"near_{i}") for i in range(3)]
    each = sets.select("measurement_type", "hour", (F.size("all") % 2 == 0).alias("odd"), middle.alias("middle"), *near,
                       F.posexplode("all").alias("place", "own"))
    lower = F.when(F.col("middle") < F.col("place"), F.col("near_0")).otherwise(F.col("near_1"))
    upper = F.when(F.col("middle") + 1 < F.col("place"), F.col("near_1")).otherwise(F.col("near_2"))
    median = F.when(F.col("odd"), lower).otherwise((lower + upper) / 2)
    return each.select(F.col("own.field_id").alias("field_id"), "measurement_type", "hour", (F.col("own.mean") - median).alias("deviation"))


def sensor_health(trusted: DataFrame, field_locations: DataFrame) -> DataFrame:
    """One row per field and measurement type: missing values, last one, longest stuck run, and deviation from neighbours."""
    values = unpivot_trusted(trusted).drop("unit")
    known = F.col("value").isNotNull()
    seen = values.groupBy(*SENSOR).agg(F.count(F.lit(1)).alias("records"), F.count_if(~known).alias("missing"),
                                       F.max(F.when(known, F.col("event_timestamp"))).alias("last_value_at"))
    days = micros_of(F.col("hour")) / 86_400_000_000
    apart = neighbour_deviations(values, field_locations).groupBy(*SENSOR).agg(
        F.count(F.lit(1)).alias("compared_hours"), F.avg("deviation").alias("mean_deviation"),
        F.regr_slope("deviation", days).alias("drift_per_day"))
    return seen.join(longest_stuck_runs(values), SENSOR, "left").join(apart, SENSOR, "left").select(
        *SENSOR, "records", "missing", "last_value_at", F.coalesce("longest_stuck_run", F.lit(0)).cast("long").alias("longest_stuck_run"),
        F.coalesce("compared_hours", F.lit(0)).cast("long").alias("compared_hours"), "mean_deviation", "drift_per_day")
