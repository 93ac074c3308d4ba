"""Raw readings with impossible values, told apart from clean ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a failed sensor sends instead of a value.
SENTINEL = -999

# Possible values per measurement type: lowest and highest.
RANGES = {"air_humidity": (0, 100), "soil_moisture": (0, 100), "solar_radiation": (0, None)}

# Magnitudes from which on the trusted table cannot hold a value.
LIMITS = {"air_temperature": 1000, "air_humidity": 1000, "soil_temperature": 1000, "soil_moisture": 1000,
          "precipitation": 10000, "solar_radiation": 10000}


def fault_reasons() -> Column:
    """Sorted reasons why a reading's value is impossible; empty for clean and for missing values."""
    kind, value = F.col("measurement_type"), F.col("value")
    outside, beyond = F.lit(False), F.lit(False)
    for name, (low, high) in RANGES.items():
        outside = outside | ((kind == name) & ((value < low) | (value > high if high is not None else F.lit(False))))
    for name, limit in LIMITS.items():
        beyond = beyond | ((kind == name) & (F.abs(value) >= limit))
    return F.array_compact(F.array(F.when(outside, "out_of_range"), F.when(beyond, "overflow"),
                                   F.when(value == SENTINEL, "sentinel")))


def split_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean readings, unchanged, and the faulty ones with their ``reasons``."""
    judged = readings.withColumn("reasons", fault_reasons())
    return judged.filter("size(reasons) = 0").drop("reasons"), judged.filter("size(reasons) > 0")
