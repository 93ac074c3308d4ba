"""Web pages as WARC archives, and archives read back by verified record boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from field_telemetry.llm.tables import scratch_path, staged, table

MAGIC, VERSION, BREAK = "WARC/", "1.1\r\n", "\r\n\r\n"
PAGE = "urn:page:"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest of binary data in upper-case base32, as WARC digests are written."""
    digest = F.sha1(data)
    # Ten hexadecimal digits, 40 bits, make eight base32 digits.
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, least_revisit: int = 0, date: str = "2025-01-01T00:00:00Z") -> None:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files below ``path``.

    Of pages with equal payloads (the html in UTF-8, null: empty) of at least
    ``least_revisit`` bytes, the one with the smallest ``page_id`` becomes a
    response record and the others revisit records that refer to it. Shorter
    payloads are all responses. Every row becomes a record; a null
    ``page_id`` is written without a number and never referred to. Line
    breaks in a url are percent-encoded, a null url is empty.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    read = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("payload"),
                        base32_sha1(html).alias("digest"))
    firsts = (pages.select("page_id", base32_sha1(html).alias("digest"), F.octet_length(html).alias("size"))
              .filter(f"size >= {least_revisit}").groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages")).filter("pages > 1")
              .select("digest", "first_id"))
    joined = read.join(firsts, "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    uri = lambda page: F.concat(F.lit(f"<{PAGE}"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">\r\n"))
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                     F.octet_length("payload"), F.lit(BREAK),
                     F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string")))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(MAGIC + VERSION + "WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), uri(F.col("page_id")),
        F.lit(f"WARC-Date: {date}\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\n"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), uri(F.col("first_id")), F.lit(
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block"),
        F.lit(BREAK), F.col("block"))
    (joined.withColumn("block", block).select(record.alias("value")).write
     .option("lineSep", BREAK).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", 50_000).text(path))


def _field(head: Column, name: str) -> Column:
    return F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """The text behind each occurrence of the magic, its place in the file and the lengths it states.

    The first row of a file is what stands before the first magic. Text that
    doesn't begin with a version number states no length.
    """
    value, name = F.col("value"), F.substring_index("value", BREAK, 1)
    return (spark.read.option("lineSep", MAGIC).text(path)
            .select("value", F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("line"),
                    F.octet_length(value).cast("long").alias("size"), F.octet_length(name).alias("head_size"),
                    F.when(value.rlike(r"\A[0-9]+\.[0-9]+\r\n"), _field(name, "Content-Length").try_cast("long")).alias("content")))


def _with_offsets(candidates: DataFrame) -> DataFrame:
    """Adds ``offset``, where the magic begins, and ``next``, where the following record should.

    Both are null for what stands before the first magic.
    """
    in_file = Window.partitionBy("file").orderBy("split", "line")
    before = F.sum(F.col("size") + len(MAGIC)).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    return (candidates.withColumn("offset", before - len(MAGIC))
            .withColumn("next", F.expr(f"offset + {len(MAGIC)} + head_size + content + {2 * len(BREAK)}")))


def record_offsets(candidates: DataFrame) -> DataFrame:
    """The candidates that are records: those reached from the start of their file.

    ``candidates`` has ``file``, ``offset`` and ``next``, the offset at which
    the candidate's lengths say that its successor starts. A payload may hold
    the magic, even whole records, but no chain from the file's start leads
    there. Neighbours that follow each other are first joined to runs; then
    pointers between runs are jumped, doubling the reach each round.
    """
    in_file = Window.partitionBy("file").orderBy("offset")
    broken = F.coalesce(F.lag("next").over(in_file) != F.col("offset"), F.lit(True)).cast("long")
    members = staged(candidates.select("file", "offset", "next", broken.alias("broken"))
                     .withColumn("run", F.sum("broken").over(in_file)).drop("broken"), "warc-candidates")
    runs = members.groupBy("file", "run").agg(F.max("next").alias("next"), F.min("offset").alias("first"))
    starts = members.select("file", F.col("offset").alias("next"), F.col("run").alias("to"))
    jumps = staged(runs.join(starts, ["file", "next"]).select("file", "run", "to", F.col("next").alias("entry")), "warc-jumps")
    reached = runs.filter("first = 0").select("file", "run", F.lit(0).cast("long").alias("entry"))
    while not jumps.isEmpty():
        step = reached.select("file", "run").join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
        reached = staged(reached.unionByName(step).distinct(), "warc-reached")
        onward = jumps.select("file", F.col("run").alias("to"), F.col("to").alias("beyond"), F.col("entry").alias("at"))
        jumps = staged(jumps.join(onward, ["file", "to"]).select("file", "run", F.col("beyond").alias("to"),
                                                                F.col("at").alias("entry")), "warc-jumps")
    return members.join(reached, ["file", "run"]).filter("offset >= entry").select("file", "offset", "next")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files below ``path``, one row each.

    Returns ``head``, the record's version and named fields, and ``block``, its
    content in binary. Any version of the format is read. What the chain of
    records from the start of the file does not reach is no record, nor is one
    without a length; a file that is no archive has none.
    """
    found = _candidates(spark, path)
    placed = staged(_with_offsets(found.drop("value")), "warc-marks")
    marks = placed.filter("offset is not null")
    records = staged(record_offsets(marks).filter("next is not null"), "warc-records")
    # Most files hold a record per magic. Only where payloads hold the magic
    # do texts have to be joined again, file by file.
    own = F.expr(f"content is null or size != head_size + content + {2 * len(BREAK)}")
    torn = staged(marks.join(records, ["file", "offset"], "left_anti").select("file")
                  .union(marks.filter(own).select("file"))
                  .union(placed.filter("offset is null and size > 0").select("file")).distinct(), "warc-torn")
    whole = found.filter("content is not null").join(torn, "file", "left_anti").select("value", "head_size", "content")
    if not torn.isEmpty():
        parts = _with_offsets(found.join(torn, "file", "left_semi")).filter("offset is not null").drop("next")
        starts = records.select("file", "offset", F.col("next").alias("end"))
        so_far = Window.partitionBy("file").orderBy("offset")
        owned = (parts.join(starts, ["file", "offset"], "left")
                 .withColumn("start", F.last(F.when(F.col("end").isNotNull(), F.col("offset")), True).over(so_far))
                 .withColumn("until", F.last("end", True).over(so_far)).filter("offset < until"))
        texts = F.array_sort(F.collect_list(F.struct("offset", "value")))
        joined = owned.groupBy("file", "start").agg(
            F.array_join(F.transform(texts, lambda t: t["value"]), MAGIC).alias("value"),
            F.min_by("head_size", "offset").alias("head_size"), F.min_by("content", "offset").alias("content"))
        whole = whole.unionByName(joined.drop("file", "start"))
    return whole.select(F.substring_index("value", BREAK, 1).alias("head"), F.substring(
        F.col("value").cast("binary"), F.col("head_size") + len(BREAK) + 1, F.col("content").cast("int")).alias("block"))


def archived_pages(records: DataFrame) -> DataFrame:
    """Page id, payload size and digest, record type and reference of records made by :func:`write_warc`.

    Sizes and digests are those of the full payload: measured on responses,
    as stated by revisits, which do not repeat it.
    """
    page = lambda name: F.regexp_extract(_field(F.col("head"), name), f"{PAGE}(-?[0-9]+)", 1).try_cast("long")
    http = F.substring_index(F.col("block").cast("string"), BREAK, 1)
    payload = F.substring("block", F.octet_length(http) + len(BREAK) + 1, F.octet_length("block"))
    kind = _field(F.col("head"), "WARC-Type")
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(kind == "revisit", _field(http, "Content-Length").try_cast("long"))
        .otherwise(F.octet_length(payload).cast("long")).alias("payload_bytes"),
        F.when(kind == "revisit", F.substring_index(_field(F.col("head"), "WARC-Payload-Digest"), ":", -1))
        .otherwise(base32_sha1(payload)).alias("payload_digest"),
        kind.alias("record_type"), page("WARC-Refers-To").alias("refers_to"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC archives in the shared work folder and read back."""
    path = scratch_path(spark, "warc")
    write_warc(table(spark, folder, "pages"), path)
    return archived_pages(read_warc(spark, path))
