"""Landed files: sensor CSV files, written and read line by line, and forecast responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from field_telemetry import schemas
from field_telemetry.sources.layers import is_stored, stage


def wall_clock_text(ts: Column) -> Column:
    """``YYYY-MM-DD hh:mm:ss``, plus a six-digit fraction when it is not zero."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    frac = F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.when(F.date_format(ts, "SSSSSS") == "000000", whole).otherwise(frac)


def write_readings_csv(readings: DataFrame, path: str) -> None:
    """Write raw readings as UTF-8 CSV files with a header of the ten columns.

    Every field is quoted (so commas, quotes and edge spaces survive), inner
    quotes are doubled, NULL is an empty field, values keep two decimals.
    One file per partition, each with its own header.
    """
    text = readings.select(*[
        (wall_clock_text(F.col(f.name)) if f.name.endswith("timestamp")
         else F.col(f.name).cast("string")).alias(f.name)
        for f in schemas.RAW_READINGS.fields])
    (text.write.mode("overwrite")
     .option("header", True).option("quoteAll", True)
     .option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8")
     .csv(path))


def read_landed_lines(spark: SparkSession, path: str, work_path: str) -> DataFrame:
    """Lines of the text files below ``path``, as (file_name, line_no, line) rows.

    ``file_name`` is the file's path below ``path``. A file of any size is read
    by many tasks. Each numbers the lines of its stretch of the file; how many
    lines precede the stretch is a running sum over one small row per stretch.
    A missing folder has no lines. An empty file counts as one empty line, and
    a final line feed does not start another.
    """
    if not is_stored(spark, path):
        return spark.createDataFrame([], schemas.SENSOR_CSV_LINES)
    # Written once, since another scan could cut the files at other places.
    found = stage(spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path).select(
        relative_name(spark, path, F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("stretch"), F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line")), f"{work_path}/landed-lines")
    before = Window.partitionBy("file_name").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = found.groupBy("file_name", "stretch").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
    offsets = stretches.select("file_name", "stretch", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1)
                               .alias("shift"))
    lines = found.join(offsets, ["file_name", "stretch"]).select(
        "file_name", (F.col("row") + F.col("shift")).cast("int").alias("line_no"), "line")
    return lines.unionByName(landed_files(spark, path).filter("length = 0").select(
        "file_name", F.lit(1).alias("line_no"), F.lit("").alias("line")))


def relative_name(spark: SparkSession, folder: str, file_path: Column) -> Column:
    """The part of a file's location that is below ``folder``, as it was named."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath().rstrip("/") + "/"
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.substring(decoded, F.locate(root, decoded) + F.lit(len(root)), F.length(decoded))


def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name``, ``length`` and ``content`` of each file below ``path``. Contents are read only where they are used."""
    if not is_stored(spark, path):
        return spark.createDataFrame([], "file_name string, length long, content binary")
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    files = found.select(relative_name(spark, path, F.col("_metadata.file_path")).alias("file_name"), "length", "content")
    # Spark lists empty files but leaves them out of its scans.
    listed = spark.createDataFrame([(name,) for name in found.inputFiles()], "path string").select(
        relative_name(spark, path, F.col("path")).alias("file_name"))
    empty = listed.join(files.select("file_name"), "file_name", "left_anti")
    return files.unionByName(empty.select("file_name", F.lit(0).cast("long").alias("length"), F.lit("").cast("binary").alias("content")))


def read_landed_responses(spark: SparkSession, path: str) -> DataFrame:
    """Forecast responses landed as ``<location name>/<fetch time in epoch seconds>.json`` below ``path``.

    Returns ``location_name``, ``fetched_at`` and ``body``. Files named
    otherwise are not read. A missing folder has no responses.
    """
    name = F.col("file_name")
    return landed_files(spark, path).filter(name.rlike(r"/[0-9]{1,18}\.json$")).select(
        F.regexp_extract(name, r"^(.*)/[0-9]+\.json$", 1).alias("location_name"),
        F.regexp_extract(name, r"([0-9]+)\.json$", 1).cast("long").alias("fetched_at"),
        F.col("content").cast("string").alias("body"))
