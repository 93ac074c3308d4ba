"""Data-quality reports over raw readings and stored trusted records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from field_telemetry import schemas
from field_telemetry.functions import jsonfields as J
from field_telemetry.functions.bands import STATUS_OF_METRIC, rate_by_type, RATED_TYPES

KEYS = schemas.TRUSTED_KEYS


def _known() -> F.Column:
    return F.array(*[F.lit(t) for t in schemas.KNOWN_TYPES])


def incomplete_instants(readings: DataFrame) -> DataFrame:
    """Groups without exactly six distinct type texts: which known types are
    missing (whatever their values) and which unexpected texts are present."""
    g = readings.groupBy(*KEYS).agg(F.collect_set("measurement_type").alias("types"))
    n_types = F.size("types").cast("long")
    return (g.where(n_types != len(schemas.KNOWN_TYPES))
            .select(*KEYS,
                    F.array_sort(F.array_except(_known(), F.col("types"))).alias("missing_types"),
                    F.array_sort(F.array_except(F.col("types"), _known())).alias("extra_types"),
                    n_types.alias("n_types")))


def repeated_measurements(readings: DataFrame) -> DataFrame:
    """Measurements sent more than once for one field, instant and type."""
    keys = KEYS + ["measurement_type"]
    return (readings.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("value").alias("distinct_values"),
                 F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"))
            .where(F.col("copies") >= 2))


def unknown_measurement_types(readings: DataFrame) -> DataFrame:
    """Type texts outside the known six (case and spacing variants included)."""
    return (readings.where(~F.col("measurement_type").isin(schemas.KNOWN_TYPES))
            .groupBy("measurement_type")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("field_id").alias("fields")))


def measurement_value_profile(readings: DataFrame) -> DataFrame:
    """Volume, missing values, range and mean of the values of each type text.

    The mean is the exact decimal sum over the count, converted once to a
    double, so it does not depend on summation order.
    """
    return (readings.groupBy("measurement_type")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("value").isNull()).alias("null_values"),
                 F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"),
                 (F.sum("value").cast("double") / F.count("value")).alias("mean_value"),
                 F.count_distinct("field_id").alias("fields")))


def measurement_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per known type.

    ``percentile_approx`` keeps a bounded-size sketch per group and merges
    sketches across partitions, so its memory does not grow with the data;
    the rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    return (readings.where(F.col("measurement_type").isin(schemas.KNOWN_TYPES)
                           & F.col("value").isNotNull())
            .groupBy("measurement_type")
            .agg(F.count("value").alias("n"), q.alias("q"))
            .select("measurement_type", "n",
                    *[F.col("q")[i].cast("decimal(10,2)").alias(name)
                      for i, name in enumerate(["p05", "p50", "p95"])]))


def approx_instants_per_field(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct instants per field and its exact row count."""
    return (readings.groupBy("field_id")
            .agg(F.approx_count_distinct("event_timestamp", rsd).cast("long").alias("instants"),
                 F.count(F.lit(1)).alias("rows")))


def rate_raw_readings(readings: DataFrame) -> DataFrame:
    """Each reading of a rated type, rated by its own value before any pivot."""
    return (readings.where(F.col("measurement_type").isin(list(RATED_TYPES)))
            .select("reading_id", "field_id", "event_timestamp", "measurement_type", "value",
                    rate_by_type(F.col("measurement_type"), F.col("value")).alias("status")))


def sensor_payload_extract(readings: DataFrame) -> DataFrame:
    """Read the retained payload back into columns, schema on read."""
    spark = readings.sparkSession
    with J.repeated_keys_allowed(spark):
        p = readings.select("reading_id", J.parse_json(F.col("raw_payload")).alias("p"))
        obj = J.is_object(F.col("p"))
        out = p.select(
            "reading_id",
            F.when(obj, J.number_or_null(J.node(F.col("p"), "$.value"))).alias("payload_value"),
            F.when(obj, J.string_or_null(J.node(F.col("p"), "$.unit"))).alias("payload_unit"),
            F.when(obj, J.string_or_null(J.node(F.col("p"), "$.sensor"))).alias("payload_sensor"),
            F.when(obj, F.array_sort(F.array_except(
                J.object_keys(F.col("p")), F.array(F.lit("value"), F.lit("unit"), F.lit("sensor")))))
            .alias("extra_keys"))
    return out


def audit_trusted_statuses(trusted: DataFrame) -> DataFrame:
    """Stored status labels that disagree with the stored values under the bands."""
    checks = [F.struct(F.lit(status).alias("status_column"),
                       F.col(status).alias("stored_status"),
                       rate(F.col(metric)).alias("expected_status"))
              for metric, (status, rate) in STATUS_OF_METRIC.items()]
    s = trusted.select("trusted_id", *KEYS, F.explode(F.array(*checks)).alias("c"))
    return (s.where(F.col("c.stored_status").isNull()
                    | (F.col("c.stored_status") != F.col("c.expected_status")))
            .select("trusted_id", *KEYS, "c.status_column", "c.stored_status", "c.expected_status"))
