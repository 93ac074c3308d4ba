"""Raw readings to trusted records: pivot, rate, narrow and upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from field_telemetry import schemas
from field_telemetry.functions.ids import key_text, key_uuid
from field_telemetry.functions.timeparse import wall_clock
from field_telemetry.operators.pivot import field_conditions, overflow_condition, to_trusted_types
from field_telemetry.operators.upsert import keyed_upsert, merge_actions

KEYS = schemas.TRUSTED_KEYS
REPLACED = (schemas.METRIC_COLUMNS + schemas.STATUS_COLUMNS + ["is_record_complete"])


class MetricOverflow(ValueError):
    """A pivoted metric does not fit its trusted column; nothing was written."""

    def __init__(self, offending: DataFrame, sample: list):
        super().__init__(f"pivoted metrics out of trusted range, e.g. {sample}")
        self.offending = offending


def trusted_batch(readings: DataFrame) -> DataFrame:
    """Rated field records in raw precision: keys, six metrics, statuses, flag."""
    return field_conditions(readings).select(*KEYS, *REPLACED)


def trusted_id(field_id, event_timestamp):
    return key_uuid("trusted", field_id, key_text(event_timestamp))


def overflowing_groups(batch: DataFrame) -> DataFrame:
    return batch.where(overflow_condition())


def check_overflow(batch: DataFrame) -> None:
    """Raise :class:`MetricOverflow` when any metric of the batch cannot be stored."""
    bad = overflowing_groups(batch)
    sample = bad.select(*KEYS, *schemas.METRIC_COLUMNS).limit(5).collect()
    if sample:
        raise MetricOverflow(bad, [r.asDict() for r in sample])


def new_trusted_rows(batch: DataFrame, run_ts) -> DataFrame:
    """Trusted rows for a batch rebuilt from scratch (fresh ids, default phase)."""
    b = to_trusted_types(batch)
    return b.select(
        trusted_id(F.col("field_id"), F.col("event_timestamp")).alias("trusted_id"),
        *KEYS, *schemas.METRIC_COLUMNS, *schemas.STATUS_COLUMNS,
        F.lit(schemas.DEFAULT_PHASE).alias("phenological_phase"),
        wall_clock(run_ts).alias("processing_timestamp"),
        "is_record_complete").select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.TRUSTED_READINGS.fields])


def upsert_trusted(target: DataFrame, batch: DataFrame, run_ts) -> DataFrame:
    """Insert-or-update rated records on (field_id, event_timestamp).

    Matched keys keep ``trusted_id`` and ``phenological_phase`` and take the
    batch's metrics, statuses and flag; new keys get a key-derived id and
    the default phase.
    """
    return keyed_upsert(
        target, to_trusted_types(batch), KEYS, REPLACED, "processing_timestamp", run_ts,
        inserted={
            "trusted_id": trusted_id(F.col("field_id"), F.col("event_timestamp")),
            "phenological_phase": F.lit(schemas.DEFAULT_PHASE),
        })


def trusted_merge_summary(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    groups = readings.select(*KEYS).distinct()
    return merge_actions(trusted, groups, KEYS)


def stale_trusted_keys(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """Trusted rows with readings loaded after the row was processed."""
    r = readings.where(F.col("ingestion_timestamp").isNotNull()).select(
        *KEYS, "ingestion_timestamp")
    t = trusted.select("trusted_id", *KEYS, "processing_timestamp")
    j = t.join(r, KEYS)
    late = (F.col("processing_timestamp").isNull()
            | (F.col("ingestion_timestamp") > F.col("processing_timestamp")))
    return (j.where(late)
            .groupBy("trusted_id", *KEYS, "processing_timestamp")
            .agg(F.count(F.lit(1)).alias("late_readings"),
                 F.max("ingestion_timestamp").alias("last_ingested")))


def reconcile_layers(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """Raw rows, raw groups and trusted rows side by side, and the 6-to-1 check."""
    raw = readings.agg(F.count(F.lit(1)).alias("raw_rows"),
                       F.count_distinct(*KEYS).alias("groups"))
    wide = trusted.agg(F.count(F.lit(1)).alias("trusted_rows"))
    both = (raw.select("raw_rows", "groups", F.lit(None).cast("long").alias("trusted_rows"))
            .unionByName(wide.select(F.lit(None).cast("long").alias("raw_rows"),
                                     F.lit(None).cast("long").alias("groups"), "trusted_rows")))
    out = both.agg(*[F.max(c).alias(c) for c in ["raw_rows", "groups", "trusted_rows"]])
    return out.withColumn("six_to_one", F.col("raw_rows") == 6 * F.col("groups"))
