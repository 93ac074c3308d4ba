"""Streaming file sources over landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from field_telemetry import schemas
from field_telemetry.sources.tables import table_path


def stream_table(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name``, a file or folder in ``folder``, as they land.

    Each landed file arrives whole in one micro-batch.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # As a pattern, the path may name a single file as well as a folder.
    path = table_path(folder, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
