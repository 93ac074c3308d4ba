"""Hand-made edge cases for bands, pivot, upsert, forecasts and file verdicts.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from field_telemetry import schemas
from field_telemetry.functions.bands import (classify_air_temperature, classify_precipitation,
                                             classify_soil_moisture)
from field_telemetry.operators import trusted as T
from field_telemetry.operators.pivot import field_conditions
from field_telemetry.plans import sensor_ingest, trusted_jobs

T0 = dt.datetime(2025, 5, 1, 0, 0)
RUN = dt.datetime(2025, 7, 1)


def _readings(spark, rows):
    full = []
    for i, (field, ts, mtype, value) in enumerate(rows):
        full.append((f"00000000-0000-4000-8000-{i:012d}", field, "sensor", f"sensor_{mtype}", mtype,
                     None if value is None else D(str(value)), "u", ts, T0, None))
    return spark.createDataFrame(full, schemas.RAW_READINGS)


@pytest.mark.parametrize("value,label", [
    ("14.99", "critical_low"), ("15.00", "alert_low"), ("19.99", "alert_low"), ("20.00", "ideal"),
    ("30.00", "ideal"), ("30.01", "alert_high"), ("35.00", "alert_high"), ("35.01", "critical_high"),
    (None, "unknown")])
def test_air_temperature_bands(spark, value, label):
    df = spark.createDataFrame([(None if value is None else D(value),)], "v decimal(10,2)")
    assert df.select(classify_air_temperature("v")).first()[0] == label


@pytest.mark.parametrize("value,label", [
    ("39.99", "critical_low"), ("40.00", "alert_low"), ("59.99", "alert_low"), ("60.00", "ideal"),
    ("80.00", "ideal"), ("80.01", "critical_high"), (None, "unknown")])
def test_soil_moisture_bands(spark, value, label):
    df = spark.createDataFrame([(None if value is None else D(value),)], "v decimal(10,2)")
    assert df.select(classify_soil_moisture("v")).first()[0] == label


@pytest.mark.parametrize("value,label", [
    ("-0.01", "unknown"), ("0.00", "dry"), ("0.01", "light_rain"), ("10.00", "light_rain"),
    ("10.01", "heavy_rain"), (None, "unknown")])
def test_precipitation_bands(spark, value, label):
    df = spark.createDataFrame([(None if value is None else D(value),)], "v decimal(10,2)")
    assert df.select(classify_precipitation("v")).first()[0] == label


SIX = schemas.KNOWN_TYPES


def _group(field, types, ts=T0, value=25):
    return [(field, ts, t, value) for t in types]


def test_pivot_completeness_rules(spark):
    rows = (_group("six", SIX) + _group("five", SIX[:5]) + _group("five_plus", SIX[:5] + ["wind_speed"])
            + _group("seven", SIX + ["wind_speed"]) + _group("only_unknown", ["wind_speed"])
            + _group("nulls", SIX, value=None)
            + [("dupe", T0, "air_temperature", 31), ("dupe", T0, "air_temperature", 18)]
            + [("micro", T0, "air_temperature", 20),
               ("micro", T0 + dt.timedelta(microseconds=1), "air_temperature", 20)])
    out = {(r.field_id, r.event_timestamp): r
           for r in field_conditions(_readings(spark, rows)).collect()}
    assert out[("six", T0)].is_record_complete
    assert not out[("five", T0)].is_record_complete and out[("five", T0)].solar_radiation_wm2 is None
    assert out[("five_plus", T0)].is_record_complete
    assert not out[("seven", T0)].is_record_complete
    unk = out[("only_unknown", T0)]
    assert unk.air_temperature_c is None and unk.air_temperature_status == "unknown"
    nulls = out[("nulls", T0)]
    assert nulls.is_record_complete and nulls.precipitation_status == "unknown"
    assert out[("dupe", T0)].air_temperature_c == D("31.00")
    assert out[("dupe", T0)].air_temperature_status == "alert_high"
    assert len([k for k in out if k[0] == "micro"]) == 2


def _trusted_row(field, ts, tid, phase, air):
    return (tid, field, ts, D(air) if air else None, None, None, None, None, None,
            "ideal", "unknown", "unknown", phase, dt.datetime(2025, 6, 1), True)


def test_upsert_keeps_ids_and_phase_and_overwrites_with_null(spark):
    target = spark.createDataFrame([
        _trusted_row("A", T0, "id-a", "reproductive", "25.00"),
        _trusted_row("B", T0, "id-b", None, "22.00"),
    ], schemas.TRUSTED_READINGS)
    readings = _readings(spark, [("A", T0, "air_humidity", 50), ("C", T0, "air_temperature", 21)])
    batch = T.trusted_batch(readings)
    merged = {r.field_id: r for r in T.upsert_trusted(target, batch, RUN).collect()}
    a = merged["A"]
    assert a.trusted_id == "id-a" and a.phenological_phase == "reproductive"
    assert a.air_temperature_c is None and a.air_humidity_pct == D("50.00")
    assert a.processing_timestamp == RUN
    b = merged["B"]
    assert b.trusted_id == "id-b" and b.processing_timestamp == dt.datetime(2025, 6, 1)
    c = merged["C"]
    assert c.phenological_phase == "vegetative" and c.trusted_id not in ("id-a", "id-b")
    again = {r.field_id: r for r in T.upsert_trusted(
        T.upsert_trusted(target, batch, RUN), batch, RUN).collect()}
    assert again == merged


def _write_tables(spark, folder, **tables):
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_overflow_leaves_trusted_unchanged(spark, tmp_tables):
    target = spark.createDataFrame([_trusted_row("A", T0, "id-a", "vegetative", "25.00")],
                                   schemas.TRUSTED_READINGS)
    readings = _readings(spark, [("A", T0, "air_temperature", 1000), ("B", T0, "air_humidity", 40)])
    _write_tables(spark, tmp_tables, readings=readings, trusted_readings=target)
    out = trusted_jobs.raw_to_trusted(spark, tmp_tables).collect()
    assert [r.trusted_id for r in out] == ["id-a"] and out[0].air_temperature_c == D("25.00")
    with pytest.raises(T.MetricOverflow):
        trusted_jobs.rebuild_trusted(spark, tmp_tables)


def _item(dt_, temp=10.0, hum=50, cond="Clear", **extra):
    item = {"dt": dt_, "main": {"temp": temp, "humidity": hum}, "weather": [{"main": cond}]}
    item.update(extra)
    return item


def _docs(spark, bodies):
    rows = [("Loc", 1000 + i, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.FORECAST_DOCS)


def _csv_lines(files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line))
    return rows


HEADER = ",".join(schemas.RAW_COLUMNS)


def _line(uuid, value="1.5", ts="2025-05-01 00:00:00", payload='"{""value"": 1.5}"'):
    return f"{uuid},F1,sensor,s,air_temperature,{value},C,{ts},,{payload}"


U1 = "11111111-1111-4111-8111-111111111111"
U2 = "22222222-2222-4222-8222-222222222222"
U3 = "33333333-3333-4333-8333-333333333333"


def test_files_accepted_in_name_order(spark, tmp_tables):
    files = {
        "a.csv": [HEADER, _line(U1)],
        "b.csv": [HEADER, _line(U1.upper()), _line(U2)],   # repeats an id of accepted a.csv
        "c.csv": [HEADER, _line("{" + U2 + "}")],          # shares only with rejected b.csv
        "d.csv": [HEADER, _line(U3, value="1e9")],        # value too large
        "e.csv": [HEADER, _line(U3.replace("-", ""), ts="2025-02-30 00:00:00")],
    }
    lines = spark.createDataFrame(_csv_lines(files), schemas.SENSOR_CSV_LINES)
    _write_tables(spark, tmp_tables, sensor_csv_lines=lines, readings=_readings(spark, []))
    v = {r.file_name: r for r in sensor_ingest.reading_file_verdicts(spark, tmp_tables).collect()}
    assert v["a.csv"].accepted and not v["b.csv"].accepted
    assert list(v["b.csv"].violations) == ["repeated_id"]
    assert v["c.csv"].accepted
    assert list(v["d.csv"].violations) == ["bad_value"]
    assert list(v["e.csv"].violations) == ["bad_timestamp"]
    rows = sensor_ingest.ingest_readings(spark, tmp_tables).collect()
    assert sorted(r.reading_id for r in rows) == [U1, U2]
    assert all(r.ingestion_timestamp is None for r in rows)
