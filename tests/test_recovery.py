"""Landed files of any kind, stops between writes, chains of files, and overflows in a stream, on small rows made up here."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from field_telemetry import schemas
from field_telemetry.operators import file_order
from field_telemetry.plans import landing, sensor_ingest, trusted_jobs
from field_telemetry.session import new_path
from field_telemetry.sources import layers
from field_telemetry.sources.csv_files import read_landed_lines
from field_telemetry.sources.loads import LoadTable
from field_telemetry.streaming import jobs as streaming
from tests.compare import normalise
from tests.test_acceptance_rules import HEADER, ITEM, SAME, row


def test_lines_of_split_files_are_numbered(spark, tmp_path):
    texts = {"a b/é+1%20.csv": "".join(f"line {i}\r\n" for i in range(900)), "empty.csv": "", "open.csv": "x\n\ny"}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = sorted(map(tuple, read_landed_lines(spark, str(tmp_path), new_path(spark, "lines")).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = [("a b/é+1%20.csv", i + 1, f"line {i}\r") for i in range(900)]
    assert found == [*want, ("empty.csv", 1, ""), ("open.csv", 1, "x"), ("open.csv", 2, ""), ("open.csv", 3, "y")]


@pytest.fixture
def empty(spark):
    return {name: spark.createDataFrame([], schemas.TABLES[name]) for name in ("readings", "forecasts")}


def test_landing_folder_loads_each_file_once(spark, tmp_path, empty):
    paths = [new_path(spark, name) for name in ("raw", "forecasts")]
    run = lambda: {tuple(r)[:2]: tuple(r)[2:] for r in landing.ingest_landing(
        spark, str(tmp_path / "landing"), empty["readings"], empty["forecasts"], *paths).collect()}
    assert run() == {}
    files = {"sensor/a.csv": "\n".join([HEADER, row(SAME), row(), ""]), "sensor/b.csv": "\n".join([HEADER, row(SAME)]), "sensor/c.csv": "",
             "forecast/Île d'Été/1750000000.json": '{"list": [%s]}' % ITEM % (1750000000, 20, 1), "forecast/Ames/1.json": "", "forecast/Ames/notes.txt": "x"}
    for name, text in files.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    want = {("sensor", "a.csv"): (True, [], 2), ("sensor", "b.csv"): (False, ["repeated_id"], 0),
            ("sensor", "c.csv"): (False, ["missing_column", "unknown_column"], 0),
            ("forecast", "Île d'Été/1750000000.json"): (True, [], 1), ("forecast", "Ames/1.json"): (False, ["malformed_json"], 0)}
    for _ in range(2):
        assert run() == want
        assert sensor_ingest.loaded_rows(spark, paths[0]).count() == 2
        assert layers.read_layer(spark, paths[1], schemas.FORECASTS).count() == 1


class Stopped(Exception):
    pass


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize("step", ["stage_counted", "write_layer", "publish"])
def test_a_stopped_ingest_starts_over(spark, monkeypatch, empty, step, after):
    lines = spark.createDataFrame([(f, n, text) for f, rows in (("a.csv", [HEADER, row(SAME), row()]), ("b.csv", [HEADER, row(SAME)]))
                                   for n, text in enumerate(rows, 1)], schemas.SENSOR_CSV_LINES)
    whole, raw = new_path(spark, "raw"), new_path(spark, "raw")
    sensor_ingest.ingest_files(spark, lines, empty["readings"], whole)
    place = LoadTable if step == "publish" else layers
    write = getattr(place, step)

    def stopping(*args, **named):
        if after:
            write(*args, **named)
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(place, step, stopping)
        with pytest.raises(Stopped):
            sensor_ingest.ingest_files(spark, lines, empty["readings"], raw)
    for _ in range(2):
        sensor_ingest.ingest_files(spark, lines, empty["readings"], raw)
        for read in (sensor_ingest.loaded_rows, sensor_ingest.logged_verdicts):
            assert normalise(read(spark, raw).collect()) == normalise(read(spark, whole).collect())


@pytest.mark.parametrize("one_task", [0, 10**6])
def test_a_chain_of_files_is_settled_in_order(spark, one_task):
    files = [f"f{i:03}" for i in range(60)]
    shared = [(f, f"id{i + k}") for i, f in enumerate(files) for k in (0, 1)] + [("x", "other"), ("y", "other"), ("z", "own")]
    ids = spark.createDataFrame(shared, "file_name string, uuid string")
    found = file_order.accept_in_order(ids.select("file_name").distinct(), ids, new_path(spark, "order"), one_task)
    want = {f: i % 2 == 0 for i, f in enumerate(files)} | {"x": True, "y": False, "z": True}
    assert {r["file_name"]: r["accepted"] for r in found.collect()} == want


def test_a_stream_with_an_overflow_ends_like_the_batch_job(spark, tmp_tables):
    def readings(hour, value, kind="air_temperature"):
        rows = [(f"{hour}-{i}", "P1", "sensor", None, kind, Decimal(v), None, None) for i, v in enumerate(value)]
        frame = spark.createDataFrame(rows, "reading_id string, field_id string, source_type string, source_name string, "
                                            "measurement_type string, value decimal(10,2), unit string, raw_payload string")
        at = F.lit(f"2025-05-01 {hour:02}:00:00").cast("timestamp_ntz")
        return frame.select("*", at.alias("event_timestamp"), at.alias("ingestion_timestamp")).select(*schemas.RAW_COLUMNS)

    start = trusted_jobs.T.new_trusted_rows(trusted_jobs.T.trusted_batch(readings(1, [5])), "2025-05-02 00:00:00")
    start.write.parquet(f"{tmp_tables}/trusted_readings.parquet")
    paths = dict(zip(("trusted_path", "received_path", "checkpoint"), (new_path(spark, n) for n in ("trusted", "received", "checkpoint"))))
    # -1000 does not fit, until a larger value of the same instant arrives.
    for batch in (readings(1, [20]), readings(2, [-1000]).union(readings(3, [21])), readings(4, [22]), readings(2, [7])):
        batch.coalesce(1).write.mode("append").parquet(f"{tmp_tables}/readings.parquet")
        streamed = streaming.stream_raw_to_trusted(spark, tmp_tables, **paths)
        assert normalise(streamed.collect()) == normalise(trusted_jobs.raw_to_trusted(spark, tmp_tables).collect())
    assert streamed.count() == 4


def test_lookups_skip_row_groups(spark, tmp_tables):
    import pyarrow.parquet as pq

    rows = spark.range(20000).select(F.concat(F.lit("P"), F.col("id") % 50).alias("field_id"), F.expr(
        "timestampadd(SECOND, cast(id as int), timestamp_ntz '2025-05-01 00:00:00')").alias("event_timestamp"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that few rows make several files
    try:
        layers.write_layer(rows, tmp_tables, "event_timestamp")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = [pq.ParquetFile(os.path.join(folder, name)).metadata.row_group(0).column(0).statistics
              for folder, _, names in os.walk(tmp_tables) for name in names if name.endswith(".parquet")]
    assert len(groups) > 4 and sum(g.min <= "P7" <= g.max for g in groups) <= 2
