"""Cleaned trusted records: spelling and clock jitter evened out, impossible values set aside."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from field_telemetry import schemas
from field_telemetry.functions.timeparse import floor_to
from field_telemetry.operators.pivot import pivot_readings, rate_record, to_trusted_types
from field_telemetry.operators.quarantine import split_readings


def clean_readings(readings: DataFrame) -> DataFrame:
    """Fields and types without spaces at their ends, types in lower case (A-Z), times to the second."""
    kind = F.translate(F.trim("measurement_type"), string.ascii_uppercase, string.ascii_lowercase)
    return readings.withColumns({"field_id": F.trim("field_id"), "measurement_type": kind,
                                 "event_timestamp": floor_to(F.col("event_timestamp"), 1)})


def cleaned_records(readings: DataFrame, field_locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rated records of plausible readings, with place and UTC time, and the readings set aside with their ``reasons``.

    ``n_rows`` counts a record's readings. Fields without a location have
    neither place nor UTC time.
    """
    plausible, faulty = split_readings(clean_readings(readings))
    rated = to_trusted_types(rate_record(pivot_readings(plausible, with_counts=True)))
    places = field_locations.select("field_id", "location_name", "utc_offset_minutes")
    records = rated.join(places, "field_id", "left").withColumn(
        "event_utc", F.timestamp_add("MINUTE", -F.col("utc_offset_minutes"), F.col("event_timestamp")))
    return records.select("field_id", "event_timestamp", "event_utc", "location_name", *schemas.METRIC_COLUMNS,
                          *schemas.STATUS_COLUMNS, "is_record_complete", "n_rows"), faulty
