"""Cleaned records and sensor figures on small rows made up here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from field_telemetry import schemas
from field_telemetry.operators import cleaning, sensor_health, series

NOON = dt.datetime(2025, 5, 1, 12)


def test_spelling_and_jitter_do_not_split_records(spark):
    rows = [("P1", "air_temperature", "20", 0), (" P1 ", "Air_Temperature ", "21", 400_000), ("P1", "SOIL_MOISTURE", "39", 999_999),
            ("P1", "air_humidity", "-999", 0), ("P1", "air_temperature", "22", 1_000_000), ("P2", "precipitation", "10000", 0),
            ("p1", "Übung", "1", 0)]
    readings = spark.createDataFrame([(f, k, Decimal(v), NOON + dt.timedelta(microseconds=us)) for f, k, v, us in rows],
                                     "field_id string, measurement_type string, value decimal(10,2), event_timestamp timestamp_ntz")
    places = spark.createDataFrame([("P1", "Ames", -300)], schemas.FIELD_LOCATIONS)
    records, faulty = cleaning.cleaned_records(readings, places)
    found = {(r["field_id"], r["event_timestamp"]): r for r in records.collect()}
    first = found.pop(("P1", NOON))
    assert (first["air_temperature_c"], first["soil_moisture_pct"], first["air_humidity_pct"], first["n_rows"]) == (21, 39, None, 3)
    assert (first["event_utc"], first["location_name"], first["soil_moisture_status"]) == (NOON + dt.timedelta(hours=5), "Ames", "critical_low")
    assert {key: (r["n_rows"], r["event_utc"]) for key, r in found.items()} == {
        ("P1", NOON + dt.timedelta(seconds=1)): (1, NOON + dt.timedelta(hours=5, seconds=1)), ("p1", NOON): (1, None)}
    assert sorted(r["reasons"] for r in faulty.collect()) == [["out_of_range", "sentinel"], ["overflow"]]


def _trusted(spark, rows):
    """Records of (field, hours after noon, air temperature, rain, soil moisture)."""
    full = [tuple({"field_id": f, "event_timestamp": NOON + dt.timedelta(hours=h), "air_temperature_c": t, "precipitation_mm": r,
                   "soil_moisture_pct": s}.get(c) for c in schemas.TRUSTED_COLUMNS) for f, h, t, r, s in rows]
    return spark.createDataFrame(full, schemas.TRUSTED_READINGS)


def test_runs_across_midnight_and_zeros(spark):
    D = Decimal
    rows = [("A", h, D(7), None, None) for h in (9, 10, 11, 12, 30)] + [("A", 31, D(0), None, None), ("A", 32, D(0), None, None), ("A", 33, D(7), None, None)]
    found = {r["measurement_type"]: r["longest_stuck_run"] for r in sensor_health.sensor_health(
        _trusted(spark, rows), spark.createDataFrame([], schemas.FIELD_LOCATIONS)).collect()}
    assert found == {kind: 5 if kind == "air_temperature" else 0 for kind in schemas.KNOWN_TYPES}


def test_rain_exactly_six_hours_later_is_another_event(spark):
    D = Decimal
    rows = [("A", -24, None, None, D(30)), ("A", 0, None, D(1), D(31)), ("A", 5.9, None, D(2), None), ("A", 11.9, None, D(4), D(50)),
            ("A", 35.9, None, D(0), D(60))]
    found = sorted(map(tuple, series.rain_events(_trusted(spark, rows)).collect()), key=lambda r: r[1])
    assert [r[3:] for r in found] == [(2, 3, 2, 30, 50), (1, 4, 4, 31, 60)]


def test_only_gaps_of_six_hours_are_filled(spark):
    D = Decimal
    rows = [("A", 0, D(1), None, None), ("A", 6, D(7), None, D(5)), ("A", 13, D(0), D(2), None)]
    found = series.hourly_series(_trusted(spark, rows)).orderBy("hour_start").collect()
    assert [r["air_temperature_c"] for r in found] == [1, 2, 3, 4, 5, 6, 7, *[None] * 6, 0]
    assert found[1]["filled"] == ["air_temperature_c"] and found[0]["filled"] == [] and found[13]["rain_mm"] == 2
