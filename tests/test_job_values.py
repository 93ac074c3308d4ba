"""Results of ingest, forecast and payload jobs on small tables made up here, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from field_telemetry import schemas
from field_telemetry.plans import sensor_ingest, sensor_reports
from tests.test_acceptance_rules import HEADER, row

ONE, TWO, THREE, STORED = (f"{n}0000000-0000-0000-0000-00000000000a" for n in (1, 2, 3, 4))
DAY = dt.datetime(2025, 5, 1)
EPOCH = int(DAY.replace(tzinfo=dt.timezone.utc).timestamp())


def item(hours: int, temp, cond: str = "Clear") -> dict:
    return {"dt": EPOCH + hours * 3600, "main": {"temp": temp, "humidity": 50}, "weather": [{"main": cond}]}


def reading(id_: str, kind: str, value: str, payload: str | None) -> tuple:
    return (id_, "P1", "sensor", "s", kind, D(value), "%", DAY, DAY, payload)


def trusted(hour: int, air, soil, rain, sun, complete: bool) -> tuple:
    status = ("ideal" if air is not None else "unknown", "critical_low" if soil is not None and soil < 40 else "ideal", "dry")
    return (f"t{hour}", "P1", DAY + dt.timedelta(hours=hour), air, D("101.50"), D(20), soil, rain, sun, *status,
            "vegetative", DAY, complete)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    files = {
        # Loaded: two rows of one instant, and one on the next day.
        "a.csv": [HEADER, row(ONE), row(TWO, measurement_type="air_temperature", value="1000"),
                  row(THREE, event_timestamp="2025-05-02 00:00:00")],
        # Rejected: repeats an id of a.csv, written in another form, and a stored one.
        "b.csv": [HEADER, row("{" + ONE.upper() + "}"), row(STORED)],
    }
    rows = {
        "sensor_csv_lines": [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)],
        "readings": [
            reading(STORED, "soil_moisture", "50", json.dumps({"value": 5, "unit": "°C", "sensor": 7, "b": 1, "a": None})),
            reading("r2", "soil_moisture", "10", '{"value": "5"}'), reading("r3", "soil_moisture", "30", "[1]"),
            reading("r4", "soil_moisture", "20", None)],
        "forecast_docs": [
            ("A", EPOCH, json.dumps({"list": [item(3, 10.0), item(6, 11.0)]})),
            ("A", EPOCH, json.dumps({"list": [item(3, 10.0), item(6, 11.0)]})),
            ("A", EPOCH + 60, json.dumps({"list": [item(3, 12.5, "Rain")]})),
            ("A", EPOCH + 120, '{"list": []} more'), ("B", EPOCH, '{"cod": 401}')],
        "forecasts": [
            ("f1", "A", DAY + dt.timedelta(hours=3), D(1), D(1), D(0), "old",
             json.dumps({"wind": {"speed": 2.5, "deg": 90}, "main": {"pressure": 1000.5}, "cloud_cover": "9", "rain_chance": 0}), DAY),
            ("f2", "C", DAY, D(1), D(1), D(0), "old", "{", DAY)],
        "trusted_readings": [trusted(0, D(18), D(30), D(1), D(5), True), trusted(1, D(26), D(70), D(-1), D(-3), False),
                             trusted(2, None, None, None, None, True)],
    }
    for name, found in rows.items():
        spark.createDataFrame(found, schemas.TABLES[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def found(df) -> set:
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


def test_repeated_ids_compare_by_value_and_know_stored_ones(spark, folder):
    assert found(sensor_ingest.repeated_reading_ids(spark, folder)) == {(ONE, 2, 2, False), (STORED, 1, 1, True)}


def test_only_loaded_rows_touch_dates(spark, folder):
    assert found(sensor_ingest.affected_dates(spark, folder)) == {(dt.date(2025, 5, 1), 2, 1), (dt.date(2025, 5, 2), 1, 1)}


def test_load_summary_counts_rejected_files_but_not_their_rows(spark, folder):
    assert found(sensor_ingest.sensor_load_summary(spark, folder)) == {(2, 1, 1, 5, 3)}


def test_overflow_names_group_metric_and_value(spark, folder):
    assert found(sensor_ingest.trusted_overflow_check(spark, folder)) == {("P1", DAY, "air_temperature_c", D("1000.00"))}


def test_refresh_after_ingest_changes_nothing_on_overflow(spark, folder):
    after = sensor_ingest.ingest_and_refresh_trusted(spark, folder)
    assert {r["trusted_id"] for r in after.collect()} == {"t0", "t1", "t2"}


def test_payload_values_need_their_type(spark, folder):
    assert found(sensor_reports.sensor_payload_extract(spark, folder)) == {
        (STORED, 5.0, "°C", None, ("a", "b")), ("r2", None, None, None, ()), ("r3", None, None, None, None),
        ("r4", None, None, None, None)}


def test_rebuilt_readings_are_clamped(spark, folder):
    rebuilt = sensor_reports.rebuild_raw_from_trusted(spark, folder).collect()
    values = {(r["event_timestamp"].hour, r["measurement_type"]): r["value"] for r in rebuilt}
    assert len(rebuilt) == len({r["reading_id"] for r in rebuilt}) == 18
    assert (values[0, "air_humidity"], values[1, "solar_radiation"], values[1, "precipitation"], values[2, "air_temperature"]) == (
        D(100), D(0), D(-1), None)
    one = next(r for r in rebuilt if r["measurement_type"] == "air_humidity")
    assert json.loads(one["raw_payload"]) == {"value": 100, "unit": "%", "sensor": "air_humidity"}
    assert (one["source_type"], one["source_name"]) == ("sensor", "sensor_air_humidity")


def test_daily_kpis_leave_missing_values_out(spark, folder):
    day, = sensor_reports.refined_kpis(spark, folder).collect()
    assert (day["instants"], day["growing_degree_days"], day["ideal_air_share"], day["precipitation_total_mm"]) == (3, 12.0, 1.0, D(1))
    assert day["complete_share"] == pytest.approx(2 / 3)


def test_quantiles_and_distinct_instants_of_few_rows_are_exact(spark, folder):
    quantiles, = sensor_reports.measurement_quantiles(spark, folder).collect()
    assert (quantiles["measurement_type"], quantiles["n"], quantiles["p05"], quantiles["p95"]) == ("soil_moisture", 4, D(10), D(50))
    instants, = sensor_reports.approx_instants_per_field(spark, folder).collect()
    assert (instants["field_id"], instants["instants"], instants["rows"]) == ("P1", 1, 4)
