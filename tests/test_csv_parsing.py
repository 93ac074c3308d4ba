"""CSV line parsing against a plain-Python reading of the same rules."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from field_telemetry import schemas
from field_telemetry.operators.csv_lines import read_readings_csv, split_fields
from tests.conftest import data_dir


def py_split(line: str) -> list:
    """Split one CSV line: quoted fields run to the closing quote, "" is a quote."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if closed and (j == n or line[j] == ","):
                out.append("".join(buf))
                i = j
            elif not closed:
                out.append("".join(buf))
                i = n
            else:
                k = line.find(",", i)
                k = n if k < 0 else k
                text = line[i:k]
                out.append(text[1:].replace('""', '"'))
                i = k
        else:
            k = line.find(",", i)
            k = n if k < 0 else k
            out.append(line[i:k])
            i = k
        if i >= n:
            break
        i += 1
        if i == n:
            out.append("")
            break
    return [None if f in schemas.NA_TOKENS else f for f in out]


def py_parse(rows):
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append(r)
    out = []
    for name, lines in files.items():
        lines.sort(key=lambda r: r["line_no"])
        header = None
        for r in lines:
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            if r["line_no"] == 1:
                header = py_split(text)
                continue
            if text == "":
                continue
            fields = py_split(text)
            bound = []
            for c in schemas.RAW_COLUMNS:
                pos = header.index(c) if c in header else -1
                bound.append(fields[pos] if 0 <= pos < len(fields) else None)
            out.append((name, r["line_no"], *bound))
    return out


# Made-up lines covering quoting, open quotes, NA tokens and empty fields.
SAMPLES = [
    "a,,b", ",a", '"x,""y""",z', 'a,"{""v"": 1, ""u', '"abc"def,g', '"",NA,"NA", x ',
    '"""",q', "a,", "N/A,#N/A,1.#QNAN,<NA>,None,nan", '"only open',
]


@pytest.mark.parametrize("line", SAMPLES)
def test_split_matches_plain_python(spark, line):
    got = spark.createDataFrame([(line,)], "line string").select(
        split_fields(F.col("line")).alias("f")).first().f
    assert list(got) == py_split(line)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_table_matches_plain_python(spark, scale):
    path = os.path.join(data_dir(scale), "sensor_csv_lines.parquet")
    if not os.path.exists(path):
        pytest.skip("no landed lines at this scale")
    rows = pq.read_table(path).to_pylist()
    want = sorted(py_parse(rows), key=repr)
    got = read_readings_csv(spark.read.parquet(path)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == want
