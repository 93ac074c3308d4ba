"""The storage tables declared in Spark's catalog, with required columns and defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from field_telemetry import schemas

COMMENTS = {
    "readings": "Raw sensor readings, one row per measurement",
    "trusted_readings": "Rated records, one row per field and instant",
    "forecasts": "Weather forecasts, one row per location and time",
}
REQUIRED = {
    "readings": schemas.RAW_REQUIRED,
    "trusted_readings": ["trusted_id", *schemas.TRUSTED_KEYS],
    "forecasts": ["forecast_id", "forecast_timestamp"],
}
# What a write that leaves the column out stores: a new id, the current time, or this value.
DEFAULTS = {
    "trusted_id": "uuid",
    "forecast_id": "uuid",
    "ingestion_timestamp": "now",
    "processing_timestamp": "now",
    "is_record_complete": "false",
    "rain_mm_3h": "0.0",
    "location_name": "Ames-IA",
}


def _column(field) -> str:
    default = DEFAULTS.get(field.name)
    if default in (None, "uuid"):  # column defaults must be constant within a statement; ids are added by append_rows
        return f"{field.name} {field.dataType.simpleString()}"
    value = "localtimestamp()" if default == "now" else f"'{default}'" if field.dataType.typeName() == "string" else default
    return f"{field.name} {field.dataType.simpleString()} DEFAULT {value}"


def declare_table(spark: SparkSession, database: str, name: str, location: str) -> None:
    """Declares table ``name`` over the Parquet files at ``location``, unless the database has it."""
    columns = ", ".join(map(_column, schemas.TABLES[name].fields))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet "
              f"LOCATION {_quoted(location)} COMMENT '{COMMENTS[name]}'")


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def recreate_table(spark: SparkSession, database: str, name: str, location: str) -> None:
    """Declares table ``name`` anew over the new folder ``location``.

    Files of an earlier table of this name stay where they are.
    """
    spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
    declare_table(spark, database, name, location)


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quoted(location)}")


def _checked(name: str, column: str) -> Column:
    value = F.col(column)
    return F.when(value.isNull(), F.raise_error(F.lit(f"{name}.{column} must have a value"))).otherwise(value).alias(column)


def append_rows(rows: DataFrame, database: str, name: str) -> None:
    """Adds rows to a declared table, all or none.

    Columns that ``rows`` lacks get their defaults; an explicit NULL stays
    NULL. A required column without a default must be there, and a NULL in any
    required column makes the write fail.
    """
    for column in REQUIRED[name]:
        if column in rows.columns:
            continue
        if DEFAULTS.get(column) != "uuid":
            raise ValueError(f"{name}.{column} must be given")
        rows = rows.withColumn(column, F.expr("uuid()"))
    checked = rows.select(*[_checked(name, c) if c in REQUIRED[name] else c for c in rows.columns])
    rows.sparkSession.sql(f"INSERT INTO {database}.{name} BY NAME SELECT * FROM {{rows}}", rows=checked)


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """One row per table and column: type, whether required, default, and the table's row count."""
    columns = [(name, place, field.name, field.dataType.simpleString(), field.name in REQUIRED[name], DEFAULTS.get(field.name))
               for name in COMMENTS for place, field in enumerate(spark.table(f"{database}.{name}").schema.fields, 1)]
    described = spark.createDataFrame(columns, "table_name string, position int, column_name string, data_type string, "
                                               "required boolean, default_value string")
    counts = None
    for name in COMMENTS:
        one = spark.table(f"{database}.{name}").agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("table_rows"))
        counts = one if counts is None else counts.unionByName(one)
    return described.join(counts, "table_name")
