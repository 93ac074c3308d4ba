"""Writing and reading the date-partitioned layer tables.

Each layer table is a Parquet dataset partitioned by a date derived from
its key timestamp. The date comes from the key, so a row never moves
between partitions, and a refresh rewrites only the dates it touched
through dynamic partition overwrite; other dates are left untouched.
A table that is being read is never overwritten in the same job: merged
rows are staged in a fresh folder first and published from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTITION_COLUMN = "event_date"


def with_partition(df: DataFrame, time_column: str) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, F.to_date(F.col(time_column)))


# What rows of a date are looked up by, besides their time: files are sorted by it.
LOOKUPS = ["measurement_type", "soil_moisture_status", "field_id", "location_name"]


def write_layer(df: DataFrame, path: str, time_column: str, mode: str = "overwrite",
                dynamic: bool = True) -> int:
    """Write rows into a date-partitioned table; gives their number.

    With ``dynamic`` overwrite only the dates present in ``df`` are
    replaced; ``dynamic=False`` replaces the whole table. Rows are range
    partitioned on the date, the columns of LOOKUPS that they have, and the
    time, so a busy date is split over several tasks and files. Scans for a
    stretch of time read its dates only, and the sorted files' statistics let
    lookups by type, status, field or place skip most of their row groups.
    """
    order = [PARTITION_COLUMN, *[c for c in LOOKUPS if c in df.columns], time_column]
    written = Observation()
    (with_partition(df, time_column).repartitionByRange(*order)
     .sortWithinPartitions(*order)
     .observe(written, F.count(F.lit(1)).alias("rows"))
     .write.mode(mode)
     .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
     .partitionBy(PARTITION_COLUMN)
     .parquet(path))
    return written.get["rows"]


def read_layer(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan a layer table with its logical schema (the partition date is dropped)."""
    return scan_stored(spark, path, schema).select(*[F.col(f.name) for f in schema.fields])


def scan_stored(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Scan a layer table, empty or not, in one or several folders, with its partition date."""
    paths = [path] if isinstance(path, str) else path
    dated = StructType([*schema.fields]).add(PARTITION_COLUMN, "date")
    return spark.read.schema(dated).parquet(*paths) if paths else spark.createDataFrame([], dated)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether anything has been written at ``path``. Storage faults are raised, not taken for a no."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def read_layer_dates(spark: SparkSession, path: str, schema: StructType, start_date, end_date) -> DataFrame:
    """Scan only the partitions of an inclusive date range."""
    df = scan_stored(spark, path, schema)
    df = df.where((F.col(PARTITION_COLUMN) >= F.lit(start_date)) & (F.col(PARTITION_COLUMN) <= F.lit(end_date)))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def stage_counted(df: DataFrame, path: str, **figures: Column) -> tuple[DataFrame, dict[str, int]]:
    """As :func:`stage`, with aggregates over the rows that are taken while they are written."""
    seen = Observation()
    staged = stage(df.observe(seen, *[value.alias(name) for name, value in figures.items()]), path)
    return staged, seen.get


def stage(df: DataFrame, path: str) -> DataFrame:
    """Persist a batch to a fresh folder and return it read back.

    The staged copy cuts the lineage, is what every later check and the
    publish read, and survives the loss of any executor.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
