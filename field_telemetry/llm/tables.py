"""Steps the operators of this package share: reading, staging and ranking tables."""

from __future__ import annotations

import atexit

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from field_telemetry.session import new_path

_made: list[str] = []


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a tables folder, stored as a Parquet file or folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder in the shared work folder, removed when the program ends."""
    path = new_path(spark, name)
    _made.append(path)
    return path


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: later steps see one fixed set of rows, whatever
    executors are lost, and nothing upstream is computed twice.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@atexit.register
def _remove_made() -> None:
    sc = SparkContext._active_spark_context
    if sc is None or sc._jsc is None:
        return
    for name in _made:
        path = sc._jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def cell_count(rows: int) -> int:
    """How many cells to rank ``rows`` rows by: a power of two near 4 * sqrt(rows).

    Both the rows of one cell and the table of cells then grow with the
    square root of the input, so neither becomes one task's burden.
    """
    return 1 << max(10, (16 * max(rows, 1)).bit_length() // 2)


def rank_by_cells(rows: DataFrame, group: Column, cell: Column, order: list[Column], rank: str, total: str) -> DataFrame:
    """Adds each row's 0-based ``rank`` within its group, and the group's row count as ``total``.

    ``cell`` is a non-null integer that never falls as the order rises. Rows are numbered
    inside their (group, cell), and a running sum over the small table of
    cell counts gives the ranks before each cell, so a group that holds most
    rows is still spread over many tasks. ``group`` must not be null.
    """
    rows = rows.withColumns({"_group": group, "_cell": cell})
    counts = rows.groupBy("_group", "_cell").agg(F.count("*").alias("_count"))
    whole = Window.partitionBy("_group")
    before = whole.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_group", "_cell", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"),
                            F.sum("_count").over(whole).alias(total))
    inside = Window.partitionBy("_group", "_cell").orderBy(*order)
    return (rows.withColumn("_inside", F.row_number().over(inside) - 1)
            .join(offsets, ["_group", "_cell"])
            .withColumn(rank, F.col("_before") + F.col("_inside"))
            .drop("_group", "_cell", "_before", "_inside"))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], parts: int = 16) -> DataFrame:
    """``rows`` left-joined with ``groups``, which has one small row for each group.

    A group's rows are dealt over ``parts`` tasks, each of which gets a copy of
    the group's row, so one that holds most rows is no single task's burden.
    """
    part = F.pmod(F.xxhash64(*[c for c in rows.columns if c not in keys]), F.lit(parts)).cast("int")
    copies = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.withColumn("_part", part).join(copies, [*keys, "_part"], "left").drop("_part")


def row_key() -> Column:
    """Tells rows of a documents table apart by ``doc_id`` and text, nulls included."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def drop_rows(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``documents`` without the rows that ``verdicts`` (``doc_id``, ``row_key``, ``kept``) reject.

    Of kept rows that repeat a ``doc_id`` and its text, one stays.
    """
    keys = verdicts.select(F.col("doc_id").alias("_doc_id"), F.col("row_key").alias("_row_key"), "kept")
    keyed = documents.withColumn("_key", row_key())
    same = F.col("_key").eqNullSafe(F.col("_row_key")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    kept = keyed.join(keys.filter("not kept"), same, "left_anti")
    repeated = keys.filter("kept").groupBy("_doc_id", "_row_key").agg(F.count("*").alias("_rows")).filter("_rows > 1")
    if not repeated.isEmpty():
        once = keyed.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_key"])
        kept = kept.join(repeated, same, "left_anti").unionByName(once)
    return kept.drop("_key")
