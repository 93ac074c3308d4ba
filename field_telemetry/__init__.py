"""Batch and streaming Spark jobs for soybean field monitoring.

Sensor readings arrive long-format (one row per measurement) in a raw layer,
are pivoted into one rated row per field and instant in a trusted layer, and
weather-forecast API responses are flattened into a forecast table. Every job
is a plan of built-in DataFrame operations over Parquet.
"""

__all__ = ["schemas", "session"]
