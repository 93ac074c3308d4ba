"""Wide-to-long reshaping and rebuilding raw-shaped readings from wide records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from field_telemetry import schemas
from field_telemetry.functions.ids import key_text, key_uuid
from field_telemetry.functions.timeparse import wall_clock

KEYS = schemas.TRUSTED_KEYS


def unpivot_trusted(wide: DataFrame) -> DataFrame:
    """Six (measurement_type, value, unit) rows per wide record, NULL values kept."""
    entries = [F.struct(F.lit(t).alias("measurement_type"),
                        F.col(c).cast("decimal(10,2)").alias("value"),
                        F.lit(u).alias("unit"))
               for t, u, c in schemas.MEASUREMENTS]
    return (wide.select(*KEYS, F.explode(F.array(*entries)).alias("m"))
            .select(*KEYS, "m.measurement_type", "m.value", "m.unit"))


def clamp_and_round(value, lo=None, hi=None, scale: int = 2):
    """Bound a value to [lo, hi] and round half away from zero; NULL stays NULL."""
    x = value
    if lo is not None:
        x = F.when(x < lo, F.lit(lo)).otherwise(x)
    if hi is not None:
        x = F.when(x > hi, F.lit(hi)).otherwise(x)
    return F.round(x, scale)


def build_reading_envelope(long: DataFrame, run_ts) -> DataFrame:
    """Complete long rows to raw readings: id, source, load time and JSON payload."""
    t = F.col("measurement_type")
    value = F.col("value")
    for mtype, (lo, hi) in schemas.CLAMPS.items():
        value = F.when(t == mtype, clamp_and_round(F.col("value"), lo, hi)).otherwise(value)
    value = F.round(value, 2).cast("decimal(10,2)")
    out = long.withColumn("value", value)
    payload = F.to_json(F.struct(F.col("value").cast("double").alias("value"),
                                 F.col("unit").alias("unit"), t.alias("sensor")),
                        {"ignoreNullFields": "false"})
    return out.select(
        key_uuid("reading", F.col("field_id"), key_text(F.col("event_timestamp")), t)
        .alias("reading_id"),
        "field_id",
        F.lit(schemas.SENSOR_SOURCE_TYPE).alias("source_type"),
        F.concat(F.lit("sensor_"), t).alias("source_name"),
        t.alias("measurement_type"),
        "value", "unit", "event_timestamp",
        wall_clock(run_ts).alias("ingestion_timestamp"),
        payload.alias("raw_payload"))


def rebuild_raw_from_trusted(wide: DataFrame, run_ts) -> DataFrame:
    return build_reading_envelope(unpivot_trusted(wide), run_ts)
