"""Long-to-wide pivot of raw readings and the trusted-layer record it feeds.

A group is one field and one exact instant (text and microseconds count).
Each metric is the largest non-NULL value among the group's rows of exactly
that measurement type; units and sources are ignored. A record is complete
when the group holds exactly six distinct measurement-type texts, known or
not, whatever their values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from field_telemetry import schemas
from field_telemetry.functions.bands import status_columns

KEYS = schemas.TRUSTED_KEYS


def _metric_aggs() -> list[Column]:
    return [F.max(F.when(F.col("measurement_type") == t, F.col("value"))).alias(c)
            for t, _, c in schemas.MEASUREMENTS]


def pivot_readings(readings: DataFrame, with_counts: bool = False) -> DataFrame:
    """One row per (field_id, event_timestamp) with the six metrics and the flag.

    One hash aggregate with a map-side partial step: every group's rows are
    combined inside each input split before the single shuffle on the group
    key, so a hot field or instant never lands whole in one task. The
    distinct-type count is the size of a set of type texts, whose buffer is
    bounded by the vocabulary, not by the number of rows.
    """
    aggs = _metric_aggs() + [F.collect_set("measurement_type").alias("_types")]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias("n_rows"))
    wide = readings.groupBy(*KEYS).agg(*aggs)
    n_types = F.size("_types").cast("long")
    out = wide.withColumn("is_record_complete", n_types == len(schemas.KNOWN_TYPES))
    if with_counts:
        out = out.withColumn("n_types", n_types)
    return out.drop("_types")


def rate_record(wide: DataFrame) -> DataFrame:
    """Add the three status columns and the phenological phase to wide records."""
    return wide.withColumns(status_columns()).withColumn(
        "phenological_phase", F.lit(schemas.DEFAULT_PHASE))


FIELD_CONDITION_COLUMNS = (KEYS + schemas.METRIC_COLUMNS + schemas.STATUS_COLUMNS
                           + ["phenological_phase", "is_record_complete"])


def field_conditions(readings: DataFrame) -> DataFrame:
    """Pivoted, rated field records straight from raw readings, without storage."""
    return rate_record(pivot_readings(readings)).select(*FIELD_CONDITION_COLUMNS)


def overflow_condition(prefix: str = "") -> Column:
    """True when any pivoted metric cannot be stored in its trusted column."""
    cond = None
    for c in schemas.METRIC_COLUMNS:
        t = schemas.METRIC_TYPES[c]
        bound = 10 ** (t.precision - t.scale)
        bad = F.abs(F.col(prefix + c)) >= bound
        cond = bad if cond is None else cond | bad
    return F.coalesce(cond, F.lit(False))


def metric_overflows(conditions: DataFrame) -> DataFrame:
    """One row per group and metric whose value does not fit the trusted table."""
    stacked = conditions.select(*KEYS, F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("decimal(10,2)").alias("value"),
                 (F.abs(F.col(c)) >= 10 ** (schemas.METRIC_TYPES[c].precision
                                            - schemas.METRIC_TYPES[c].scale)).alias("bad"))
        for c in schemas.METRIC_COLUMNS])).alias("m"))
    return (stacked.where(F.col("m.bad"))
            .select(*KEYS, F.col("m.metric").alias("metric"), F.col("m.value").alias("value")))


def to_trusted_types(df: DataFrame) -> DataFrame:
    """Narrow the metric columns to their trusted storage types.

    Callers check :func:`overflow_condition` first; here an out-of-range
    value would become NULL rather than fail.
    """
    return df.withColumns({c: F.col(c).try_cast(schemas.METRIC_TYPES[c])
                           for c in schemas.METRIC_COLUMNS})
