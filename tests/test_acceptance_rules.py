"""File rules, forecast reasons, restarts and time zones on small rows made up here."""

from __future__ import annotations

import os
import uuid

import pytest

from field_telemetry import schemas
from field_telemetry.operators import  kpis, quarantine
from field_telemetry.plans import sensor_ingest, sensor_reports, trusted_jobs
from field_telemetry.session import new_path
from tests.compare import normalise
from tests.conftest import data_dir

HEADER = ("reading_id,field_id,source_type,source_name,measurement_type,value,unit,event_timestamp,"
          "ingestion_timestamp,raw_payload")


def row(id_: str | None = None, **changed) -> str:
    cells = dict(reading_id=id_ or str(uuid.uuid4()), field_id="P1", source_type="sensor", source_name="s",
                 measurement_type="air_humidity", value="50", unit="%", event_timestamp="2025-05-01 00:00:00",
                 ingestion_timestamp="2025-05-01 00:01:00", raw_payload='"{""v"":1}"')
    return ",".join((cells | changed).values())


SAME = "11111111-1111-1111-1111-111111111111"
FILES = {
    "a.csv": ([HEADER, row(SAME)], []),
    "b.csv": ([HEADER, row(SAME), row(value="x")], ["bad_value", "repeated_id"]),
    "c.csv": ([HEADER + ",device_fw", row() + ",1"], ["unknown_column"]),
    "d.csv": ([HEADER.replace("field_id,", ""), row().replace("P1,", "")], ["missing_column", "null_required"]),
    "e.csv": ([HEADER, row(measurement_type="")], ["null_required"]),
    "f.csv": ([HEADER, row("123")], ["bad_id"]),
    "g.csv": ([HEADER, row(source_type="s" * 21)], ["too_long"]),
    "h.csv": ([HEADER, row(raw_payload='"{""v"":1} more"')], ["bad_json"]),
    "i.csv": ([HEADER, row(event_timestamp="2025-02-30 00:00:00")], ["bad_timestamp"]),
}


def test_each_file_rule(spark):
    lines = spark.createDataFrame([(name, i + 1, line) for name, (rows, _) in FILES.items() for i, line in enumerate(rows)],
                                  schemas.SENSOR_CSV_LINES)
    stored = spark.createDataFrame([], "reading_id string")
    found = sensor_ingest.file_verdicts(lines, stored, new_path(spark, "rules"))
    assert {r["file_name"]: r["violations"] for r in found.collect()} == {name: broken for name, (_, broken) in FILES.items()}


ITEM = '{"dt": %s, "main": {"temp": %s, "humidity": 50}, "weather": [{"main": "Rain"}], "rain": {"3h": %s}}'
BODIES = [
    ('{"list": [%s]}' % ITEM % (1750000000, 20, 1), []),
    ('{"list": []} trailing', ["malformed_json"]),
    ('{"list": []}, {"list": []}', ["malformed_json"]),
    ('{"list": [%s]}' % ITEM % (1750000000, "1e25", 1), ["overflow"]),
    ('{"list": [%s]}' % ITEM % (1750000000, 20, "1e30"), ["overflow"]),
    ('{"list": [%s]}' % ITEM % ("1e30", 20, 1), ["bad_item"]),
    *[('{"list": [{"dt": 1750000000, "main": {"temp": 1, "humidity": 1}, "weather": [{"main": "x"}], "rain": %s}]}' % rain, reasons)
      for rain, reasons in [("3", ["bad_item"]), ("null", ["bad_item"]), ('[{"3h": 1}]', ["bad_item"]), ("{}", [])]],
    ('{"list": {}}', ["bad_list"]),
    ('{"list": [%s, %s]}' % (ITEM % (1750000000, 20, 1), ITEM % (1750000000, 21, 1)), ["repeated_time"]),
]


@pytest.fixture(scope="module")
def split_tables(spark):
    """The smallest tables as folders of several part files."""
    folder = new_path(spark, "split")
    for name in schemas.TABLES:
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_times_do_not_depend_on_the_session_zone(spark, split_tables):
    def results():
        return [normalise(job(spark, split_tables).collect()) for job in (
            sensor_reports.scan_readings_window, sensor_reports.scan_new_readings, trusted_jobs.incremental_raw_to_trusted)]

    utc = results()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert results() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def trusted(spark, rows):
    names = ["field_id", "event_timestamp", "air_temperature_c", "soil_moisture_pct", "precipitation_mm", "is_record_complete"]
    full = [{**{f.name: None for f in schemas.TRUSTED_READINGS}, **dict(zip(names, r))} for r in rows]
    frame = spark.createDataFrame([tuple(None if r[f.name] is None else str(r[f.name]) for f in schemas.TRUSTED_READINGS) for r in full],
                                  ", ".join(f"{f.name} string" for f in schemas.TRUSTED_READINGS))
    return frame.select(*[frame[f.name].cast(f.dataType) for f in schemas.TRUSTED_READINGS])


def test_daily_kpis_skip_missing_metrics(spark):
    rows = trusted(spark, [("A", "2025-05-01 00:00:00", 36, 39, -1, True), ("A", "2025-05-01 01:00:00", 20, None, None, None),
                           ("B", "2025-05-01 00:00:00", None, 50, 2, False)])
    found = {r["field_id"]: tuple(r)[2:] for r in kpis.field_day_kpis(rows).collect()}
    assert [float(x) if x is not None else None for x in found["A"]] == [2, 18, 0.5, 1, 1, None, 0.5]
    assert [float(x) if x is not None else None for x in found["B"]] == [1, None, None, None, 0, 2, 0]
    assert {r["field_id"]: r["growing_degree_days"] for r in kpis.daily_field_kpis(rows).collect()} == {"A": 18.0, "B": None}


def test_quarantine_splits_every_reading(spark):
    rows = [("air_humidity", "-999", ["out_of_range", "sentinel"]), ("air_temperature", "-999", ["sentinel"]), ("precipitation", "-1", []),
            ("soil_moisture", "1000", ["out_of_range", "overflow"]), ("solar_radiation", "10000", ["overflow"]), ("Air_Humidity", "200", []),
            ("air_humidity", None, [])]
    frame = spark.createDataFrame([(k, v, r) for k, v, r in rows], "measurement_type string, v string, want array<string>")
    clean, faulty = quarantine.split_readings(frame.selectExpr("measurement_type", "cast(v as decimal(10,2)) value", "want"))
    assert all(r["reasons"] == r["want"] for r in faulty.collect())
    assert clean.count() == 3 and faulty.count() == 4 and clean.filter("size(want) > 0").count() == 0
