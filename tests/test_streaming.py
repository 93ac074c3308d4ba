"""The streaming jobs end with the same tables as their batch versions."""

from __future__ import annotations

from field_telemetry.plans import sensor_ingest, trusted_jobs
from field_telemetry.streaming import jobs as streaming
from tests.compare import normalise
from tests.conftest import data_dir


def _same(a, b):
    assert normalise(a.collect()) == normalise(b.select(*a.columns).collect())


def test_stream_ingest_readings_equals_batch(spark):
    d = data_dir("sf0.001")
    _same(streaming.stream_ingest_readings(spark, d), sensor_ingest.ingest_readings(spark, d))


def test_stream_raw_to_trusted_equals_batch(spark):
    d = data_dir("sf0.001")
    _same(streaming.stream_raw_to_trusted(spark, d), trusted_jobs.raw_to_trusted(spark, d))
