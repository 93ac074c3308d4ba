"""Declared tables, the way from landed files to KPIs, and forecast errors, on small rows made up here."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from field_telemetry import schemas
from field_telemetry.plans import layer_jobs
from field_telemetry.session import new_path
from field_telemetry.sources import catalog
from tests.test_acceptance_rules import HEADER, row

NOON = dt.datetime(2025, 5, 1, 12)


@pytest.fixture
def database(spark):
    name = "layers_" + uuid.uuid4().hex
    catalog.create_database(spark, name, new_path(spark, "database"))
    layer_jobs.set_up_layers(spark, name)
    return name


def test_omitted_columns_get_defaults_and_nulls_stay(spark, database):
    rows = spark.createDataFrame([(NOON, None)], "forecast_timestamp timestamp_ntz, rain_mm_3h decimal(6,2)")
    catalog.append_rows(rows, database, "forecasts")
    catalog.append_rows(rows.drop("rain_mm_3h"), database, "forecasts")
    found = spark.table(f"{database}.forecasts").collect()
    assert {r["rain_mm_3h"] for r in found} == {None, Decimal("0.00")}
    assert {r["location_name"] for r in found} == {"Ames-IA"}
    assert len({uuid.UUID(r["forecast_id"]) for r in found}) == 2
    assert all(r["ingestion_timestamp"] is not None for r in found)


def test_writes_without_required_values_are_refused(spark, database):
    rows = spark.createDataFrame([("P1", NOON), (None, NOON)], "field_id string, event_timestamp timestamp_ntz")
    with pytest.raises(Exception, match="field_id must have a value"):
        catalog.append_rows(rows, database, "trusted_readings")
    with pytest.raises(ValueError, match="field_id must be given"):
        catalog.append_rows(rows.drop("field_id"), database, "trusted_readings")
    assert spark.table(f"{database}.trusted_readings").count() == 0


def test_set_up_empties_raw_and_trusted_and_keeps_forecasts(spark, database):
    catalog.append_rows(spark.createDataFrame([(NOON,)], "forecast_timestamp timestamp_ntz"), database, "forecasts")
    catalog.append_rows(spark.createDataFrame([("P1", NOON)], "field_id string, event_timestamp timestamp_ntz"),
                        database, "trusted_readings")
    for _ in range(2):
        found = layer_jobs.set_up_layers(spark, database).collect()
        assert {(r["table_name"], r["table_rows"]) for r in found} == {("readings", 0), ("trusted_readings", 0), ("forecasts", 1)}
    assert spark.catalog.getTable(f"{database}.readings").description == catalog.COMMENTS["readings"]


def test_landed_files_become_kpis_without_impossible_readings(spark, tmp_tables):
    lines = [HEADER, row(measurement_type="air_temperature", value="20"), row(measurement_type="air_temperature", value="1000"),
             row(measurement_type="precipitation", value="3")]
    inputs = {"sensor_csv_lines": [("a.csv", n, line) for n, line in enumerate(lines, 1)], "readings": [], "trusted_readings": []}
    for name, rows in inputs.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{tmp_tables}/{name}.parquet")
    out = new_path(spark, "refined")
    for _ in range(2):
        found = layer_jobs.landing_to_refined(spark, tmp_tables, out_path=out).collect()
        assert [(r["field_id"], r["event_date"], r["records"], r["growing_degree_days"], r["rain_mm"], r["complete_share"])
                for r in found] == [("P1", dt.date(2025, 5, 1), 1, Decimal("10.000"), Decimal("3.00"), 0.0)]
        assert [r["reasons"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == [["overflow"]]
