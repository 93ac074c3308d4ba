"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["readings", "trusted_readings", "sensor_csv_lines", "forecast_docs", "forecasts", "field_locations"]


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places: int = 9) -> Counter:
    return Counter(tuple(_norm(x, places) for x in r) for r in rows)


def assert_same_rows(spark_df, folder: str, sql: str, places: int = 9) -> None:
    got = normalise(spark_df.collect(), places)
    want = normalise(duckdb_rows(folder, sql), places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]}, unexpected {list(extra)[:3]}")
