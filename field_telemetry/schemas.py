"""Table contracts, the measurement vocabulary and the agronomic bands."""

from __future__ import annotations

from pyspark.sql import types as T

# The six measurement types the trusted layer knows, with the unit the sensors
# report and the wide column each one feeds (in trusted column order).
MEASUREMENTS = [
    ("air_temperature", "°C", "air_temperature_c"),
    ("air_humidity", "%", "air_humidity_pct"),
    ("soil_temperature", "°C", "soil_temperature_c"),
    ("soil_moisture", "%", "soil_moisture_pct"),
    ("precipitation", "mm", "precipitation_mm"),
    ("solar_radiation", "W/m²", "solar_radiation_wm2"),
]
KNOWN_TYPES = [m for m, _, _ in MEASUREMENTS]
METRIC_COLUMNS = [c for _, _, c in MEASUREMENTS]
UNIT_OF = {m: u for m, u, _ in MEASUREMENTS}
COLUMN_OF = {m: c for m, _, c in MEASUREMENTS}

# Storage types of the wide metric columns in the trusted table.
METRIC_TYPES = {
    "air_temperature_c": T.DecimalType(5, 2),
    "air_humidity_pct": T.DecimalType(5, 2),
    "soil_temperature_c": T.DecimalType(5, 2),
    "soil_moisture_pct": T.DecimalType(5, 2),
    "precipitation_mm": T.DecimalType(6, 2),
    "solar_radiation_wm2": T.DecimalType(6, 2),
}

# Physical range each measurement is clamped to when readings are rebuilt
# from wide records: percentages to [0, 100], radiation to 0 or more.
CLAMPS = {
    "air_humidity": (0, 100),
    "soil_moisture": (0, 100),
    "solar_radiation": (0, None),
}

DEFAULT_PHASE = "vegetative"
SENSOR_SOURCE_TYPE = "sensor"

STATUS_COLUMNS = ["air_temperature_status", "soil_moisture_status", "precipitation_status"]

RAW_READINGS = T.StructType([
    T.StructField("reading_id", T.StringType()),
    T.StructField("field_id", T.StringType()),
    T.StructField("source_type", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("measurement_type", T.StringType()),
    T.StructField("value", T.DecimalType(10, 2)),
    T.StructField("unit", T.StringType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("ingestion_timestamp", T.TimestampNTZType()),
    T.StructField("raw_payload", T.StringType()),
])
RAW_COLUMNS = [f.name for f in RAW_READINGS.fields]

# Required raw columns and the longest text each bounded column may hold.
RAW_REQUIRED = ["reading_id", "field_id", "source_type", "measurement_type", "event_timestamp"]
RAW_MAX_LENGTH = {
    "field_id": 50,
    "source_type": 20,
    "source_name": 50,
    "measurement_type": 50,
    "unit": 20,
}

TRUSTED_READINGS = T.StructType([
    T.StructField("trusted_id", T.StringType()),
    T.StructField("field_id", T.StringType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    *[T.StructField(c, METRIC_TYPES[c]) for c in METRIC_COLUMNS],
    *[T.StructField(c, T.StringType()) for c in STATUS_COLUMNS],
    T.StructField("phenological_phase", T.StringType()),
    T.StructField("processing_timestamp", T.TimestampNTZType()),
    T.StructField("is_record_complete", T.BooleanType()),
])
TRUSTED_COLUMNS = [f.name for f in TRUSTED_READINGS.fields]
TRUSTED_KEYS = ["field_id", "event_timestamp"]

FORECASTS = T.StructType([
    T.StructField("forecast_id", T.StringType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("forecast_timestamp", T.TimestampNTZType()),
    T.StructField("temperature_c", T.DecimalType(5, 2)),
    T.StructField("humidity_pct", T.DecimalType(5, 2)),
    T.StructField("rain_mm_3h", T.DecimalType(6, 2)),
    T.StructField("weather_condition", T.StringType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampNTZType()),
])
FORECAST_COLUMNS = [f.name for f in FORECASTS.fields]
FORECAST_KEYS = ["location_name", "forecast_timestamp"]
WEATHER_CONDITION_MAX_LENGTH = 100

FORECAST_DOCS = T.StructType([
    T.StructField("location_name", T.StringType()),
    T.StructField("fetched_at", T.LongType()),
    T.StructField("body", T.StringType()),
])

SENSOR_CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

FIELD_LOCATIONS = T.StructType([
    T.StructField("field_id", T.StringType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("utc_offset_minutes", T.IntegerType()),
])

TABLES = {
    "field_locations": FIELD_LOCATIONS,
    "readings": RAW_READINGS,
    "trusted_readings": TRUSTED_READINGS,
    "forecasts": FORECASTS,
    "forecast_docs": FORECAST_DOCS,
    "sensor_csv_lines": SENSOR_CSV_LINES,
}

# Cell texts the CSV reader treats as a missing value (the usual pandas
# NA tokens), matched exactly, quoted or not.
NA_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
]
