"""Landed sensor CSV files, one row per physical line, to raw readings.

Parsing, judging and typing are column expressions over the line rows, so
every file is processed in parallel across its splits. The only per-file
state, the header, is one small row per file joined back to the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from field_telemetry import schemas
from field_telemetry.functions import jsonfields as J
from field_telemetry.functions.ids import canonical_uuid, is_uuid_text
from field_telemetry.functions.timeparse import parse_wall_clock, wall_clock
from field_telemetry.sources.layers import stage

TEN = schemas.RAW_COLUMNS
REQUIRED = schemas.RAW_REQUIRED

# One field followed by its comma (a comma is appended to every line): a
# quoted field running to its closing quote, a quoted field left open to
# the end of the line, or plain text up to the next comma. Possessive
# quantifiers consume runs of characters without backtracking, so long
# payloads cost linear time and no stack.
_FIELD = r'("(?:[^"]++|"")*+"|"(?:[^",]++|""|,(?!$))*+(?=,$)|[^,]*+),'
_CLOSED = r'^"(?:[^"]++|"")*+"\z'

# A decimal number as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# Largest magnitude the raw value column stores: decimal(10,2).
VALUE_LIMIT = 10 ** 8


def split_fields(line: Column) -> Column:
    """Unquoted fields of one CSV line; NA tokens become NULL."""
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)
    tokens = F.array(*[F.lit(t) for t in schemas.NA_TOKENS])

    def unquote(f: Column) -> Column:
        closed = F.substring(f, F.lit(2), F.length(f) - 2)
        opened = F.substring(f, F.lit(2), F.length(f))
        text = (F.when(f.rlike(_CLOSED), closed)
                .when(f.startswith('"'), opened)
                .otherwise(f))
        text = F.when(f.startswith('"'), F.replace(text, F.lit('""'), F.lit('"'))).otherwise(text)
        return F.when(F.array_contains(tokens, text), F.lit(None).cast("string")).otherwise(text)

    return F.transform(raw, unquote)


def _clean(lines: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    return lines.select("file_name", "line_no", text.alias("text"))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names as written (quotes removed)."""
    h = _clean(lines).where(F.col("line_no") == 1)
    return h.select("file_name", split_fields(F.col("text")).alias("header"))


def parse_lines(lines: DataFrame, header_rows: DataFrame | None = None) -> DataFrame:
    """Data lines bound to their file's header names, as text, before any validation.

    One row per non-empty data line: file_name, line_no, the ten raw columns
    (NULL when absent from the header or missing at the line's end), and
    helpers ``_header`` (the header names) and ``_n_fields``.
    """
    header_rows = header_rows if header_rows is not None else headers(lines)
    data = _clean(lines).where((F.col("line_no") > 1) & (F.length("text") > 0))
    data = data.select("file_name", "line_no", split_fields(F.col("text")).alias("_fields"))
    # Spark broadcasts the headers, one short row per file, while their size
    # allows; beyond it, it splits the partitions of very large files.
    j = data.join(header_rows, "file_name")
    cols = [F.get(F.col("_fields"), F.array_position(F.col("header"), c).cast("int") - 1).alias(c)
            for c in TEN]
    return j.select("file_name", "line_no", *cols, F.col("header").alias("_header"),
                    F.size("_fields").alias("_n_fields"))


def read_readings_csv(lines: DataFrame) -> DataFrame:
    """Text fields of every data line, bound by header name."""
    return parse_lines(lines).select("file_name", "line_no", *TEN)


def _too_long() -> Column:
    cond = None
    for c, n in schemas.RAW_MAX_LENGTH.items():
        bad = F.coalesce(F.length(c) > n, F.lit(False))
        cond = bad if cond is None else cond | bad
    return cond


def _value_decimal(text: Column) -> Column:
    return F.round(text.try_cast("decimal(38,18)"), 2)


def _bad_value() -> Column:
    v = F.col("value")
    parsed = _value_decimal(v)
    return v.isNotNull() & (~v.rlike(DECIMAL_TEXT) | parsed.isNull() | (F.abs(parsed) >= VALUE_LIMIT))


def _bad_timestamp() -> Column:
    cond = None
    for c in ["event_timestamp", "ingestion_timestamp"]:
        bad = F.col(c).isNotNull() & parse_wall_clock(F.col(c)).isNull()
        cond = bad if cond is None else cond | bad
    return cond


# Rules a file can break on its own, each with the line-level test behind it.
LINE_RULES = ["unknown_column", "null_required", "bad_id", "too_long", "bad_value",
              "bad_timestamp", "bad_json"]


def line_checks(parsed: DataFrame) -> DataFrame:
    """Per data line: the canonical id and one boolean per broken rule."""
    spark = parsed.sparkSession
    null_required = None
    for c in REQUIRED:
        n = F.col(c).isNull()
        null_required = n if null_required is None else null_required | n
    with J.repeated_keys_allowed(spark):
        out = parsed.select(
            "file_name", "line_no",
            canonical_uuid(F.col("reading_id")).alias("uuid"),
            (F.col("_n_fields") > F.size("_header")).alias("unknown_column"),
            null_required.alias("null_required"),
            (F.col("reading_id").isNotNull() & ~is_uuid_text(F.col("reading_id"))).alias("bad_id"),
            _too_long().alias("too_long"),
            _bad_value().alias("bad_value"),
            _bad_timestamp().alias("bad_timestamp"),
            (F.col("raw_payload").isNotNull()
             & J.parse_json(F.col("raw_payload")).isNull()).alias("bad_json"))
    return out


def header_checks(header_rows: DataFrame) -> DataFrame:
    ten = F.array(*[F.lit(c) for c in TEN])
    h = F.col("header")
    unknown = (F.size(F.array_distinct(h)) != F.size(h)) | F.exists(
        h, lambda x: x.isNull() | ~F.array_contains(ten, x))
    # A header with a missing name gives NULL instead of false where a name is not found.
    missing = F.exists(F.array(*[F.lit(c) for c in REQUIRED]), lambda c: ~F.coalesce(F.array_contains(h, c), F.lit(False)))
    return header_rows.select("file_name", unknown.alias("h_unknown"), missing.alias("h_missing"))


def stored_matches(stored_ids: DataFrame, batch_ids: DataFrame) -> DataFrame:
    """The distinct batch ids (column ``uuid``) that the stored table already holds.

    Only the stored table's ``reading_id`` column is read. Spark broadcasts the
    batch's ids while their size allows, and then never shuffles the history.
    """
    probe = batch_ids.select("uuid").distinct()
    hits = stored_ids.select(F.col("reading_id").alias("uuid")).join(probe, "uuid", "left_semi")
    return hits.distinct()


def local_verdicts(lines: DataFrame, stored_ids: DataFrame, work_path: str | None = None,
                   parsed: DataFrame | None = None,
                   header_rows: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Per-file rule flags that do not depend on other files of the batch.

    Returns (files, file_ids): one row per file with ``data_rows`` and a
    flag per rule (``repeated_id`` covering ids repeated in the file or
    already stored), and the distinct (file_name, uuid) pairs of valid ids.
    Lines are reduced per file by a partial aggregate before the shuffle,
    so a very large file never gathers its lines in one task.
    """
    own_headers = header_rows is None
    header_rows = headers(lines) if own_headers else header_rows
    parsed = parsed if parsed is not None else parse_lines(lines, header_rows)
    checks = line_checks(parsed)
    if work_path is not None:
        # Check once: the per-file flags, the id pairs and the order
        # resolution all read the staged line checks.
        checks = stage(checks, f"{work_path}/line-checks")
        if own_headers:
            header_rows = stage(header_rows, f"{work_path}/file-headers")
    per_file = checks.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_rows"),
        *[F.max(F.col(r)).alias(r) for r in LINE_RULES])
    ids = checks.where(F.col("uuid").isNotNull()).groupBy("file_name", "uuid").agg(
        F.count(F.lit(1)).alias("copies"))
    if work_path is not None:
        ids = stage(ids, f"{work_path}/ids")
    stored = stored_matches(stored_ids, ids.select("uuid"))
    ids = ids.join(stored.withColumn("stored", F.lit(True)), "uuid", "left")
    repeated = ids.groupBy("file_name").agg(
        F.max((F.col("copies") > 1) | F.col("stored").isNotNull()).alias("repeated_id"))
    files = (header_rows.select("file_name")
             .join(header_checks(header_rows), "file_name", "left")
             .join(per_file, "file_name", "left")
             .join(repeated, "file_name", "left"))
    flags = {r: F.coalesce(F.col(r), F.lit(False)) for r in LINE_RULES + ["repeated_id"]}
    flags["unknown_column"] = flags["unknown_column"] | F.col("h_unknown")
    flags["missing_column"] = F.col("h_missing")
    files = files.select("file_name", F.coalesce("data_rows", F.lit(0)).cast("long").alias("data_rows"),
                         *[v.alias(k) for k, v in flags.items()])
    return files, ids.select("file_name", "uuid")


ALL_RULES = ["bad_id", "bad_json", "bad_timestamp", "bad_value", "missing_column",
             "null_required", "repeated_id", "too_long", "unknown_column"]


def violations_column(repeated_across: Column) -> Column:
    """Sorted list of broken rules from the rule flags."""
    names = [F.when(F.col(r) | repeated_across if r == "repeated_id" else F.col(r), F.lit(r))
             for r in ALL_RULES]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def typed_rows(parsed: DataFrame, run_ts) -> DataFrame:
    """Raw readings from parsed text: canonical ids, rounded values, wall-clock times.

    A column missing from the header stays NULL, except
    ``ingestion_timestamp``, which then gets the run's load time.
    """
    has_ingestion = F.array_contains(F.col("_header"), "ingestion_timestamp")
    ingestion = F.when(has_ingestion, parse_wall_clock(F.col("ingestion_timestamp"))).otherwise(
        wall_clock(run_ts))
    return parsed.select(
        "file_name", "line_no",
        canonical_uuid(F.col("reading_id")).alias("reading_id"),
        "field_id", "source_type", "source_name", "measurement_type",
        _value_decimal(F.col("value")).cast("decimal(10,2)").alias("value"),
        "unit",
        parse_wall_clock(F.col("event_timestamp")).alias("event_timestamp"),
        ingestion.alias("ingestion_timestamp"),
        "raw_payload")
