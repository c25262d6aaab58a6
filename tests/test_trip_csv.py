"""Trip CSV load and rejects against Python's csv module."""

from __future__ import annotations

import csv
import os
import re
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from spokeline.plans import loads as jobs
from spokeline.schemas import RAW_TRIPS
from spokeline.sources import trip_csv

KINDS = [type(f.dataType).__name__ for f in RAW_TRIPS.fields]


def typed(text, kind):
    if kind == "LongType":
        if not re.fullmatch(r"[+-]?[0-9]+(\.0+)?", text):
            raise ValueError(text)
        v = int(text.split(".")[0])
        if not -2**63 <= v < 2**63:
            raise ValueError(text)
        return v
    if kind == "DoubleType":
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
            raise ValueError(text)
        return float(text)
    if kind == "TimestampNTZType":
        m = re.fullmatch(r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d{1,6})?", text)
        if not m:
            raise ValueError(text)
        return datetime.strptime(m.group(1) + (m.group(2) or ".0"), "%Y-%m-%d %H:%M:%S.%f")
    return text


def expected(folder):
    lines = pq.read_table(os.path.join(folder, "trip_csv_lines.parquet")).to_pylist()
    loaded, rejected = Counter(), Counter()
    for r in lines:
        if not re.fullmatch(".*csv", r["file_path"]) or r["line_number"] == 1 or r["line"] == "":
            continue
        fields = next(csv.reader([r["line"]]))
        fields = (fields + [""] * 16)[:16]
        try:
            row = tuple(None if f in ("", "NULL", "null") else typed(f, k) for f, k in zip(fields, KINDS))
            loaded[row] += 1
        except ValueError:
            rejected[(r["file_path"], r["line_number"], r["line"])] += 1
    return loaded, rejected


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_load_and_rejects_match_csv_module(spark, folder):
    loaded, rejected = expected(folder)
    assert Counter(tuple(r) for r in jobs.trip_csv_load(spark, folder).collect()) == loaded
    assert Counter(tuple(r) for r in jobs.trip_csv_rejects(spark, folder).collect()) == rejected


def test_made_up_lines(spark):
    # Made-up file lines: a header, a short row, a long row, null tokens, text in a number.
    header = ",".join(RAW_TRIPS.fieldNames())
    good = "60,2024-07-01 00:00:00.100,2024-07-01 00:01:00,1,\"A, B\",1.5,2.5,2,C,1,2,7,Subscriber,1,1985.0,1"
    rows = [("a.csv", 1, header), ("a.csv", 2, good), ("a.csv", 3, "60,2024-07-01 00:00:00,,1"),
            ("a.csv", 4, good + ",extra"), ("a.csv", 5, "NULL,null,,12O4"), ("a.csv", 6, ""),
            ("b.txt", 2, good), ("c.csv.gz", 2, good)]
    lines = spark.createDataFrame(rows, "file_path string, line_number long, line string")
    loaded = trip_csv.load_trips(lines).collect()
    assert len(loaded) == 3
    assert loaded[0].start_station_name == "A, B" and loaded[0].birth_year == 1985
    assert [r.line_number for r in trip_csv.rejected_lines(lines).collect()] == [5]


def test_load_from_files_in_storage(spark):
    from spokeline.config import new_work_dir
    # Made-up landed files: two CSV files, a text note and a compressed name the pattern skips.
    root = new_work_dir(spark, "csv-files")
    header = ",".join(RAW_TRIPS.fieldNames())
    good = "60,2024-07-01 00:00:00.100,2024-07-01 00:01:00,1,A,1.5,2.5,2,C,1,2,7,Subscriber,1,1985.0,1"
    files = {"2024-07/a.csv": [header, good, "NULL,null,,12O4", ""],
             "2024-07/b.csv": [header, good, good],
             "2024-07/notes.txt": ["just prose"],
             "2024-07/c.csv.gz.txt": [header, good]}
    for name, lines in files.items():
        path = os.path.join(root, "landing", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("\n".join(lines) + "\n")
    n = trip_csv.load_trip_files(spark, os.path.join(root, "landing"), os.path.join(root, "trips"))
    assert n == 3
    loaded = spark.read.parquet(os.path.join(root, "trips")).collect()
    assert {r.birth_year for r in loaded} == {1985}
