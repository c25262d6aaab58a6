"""Recurring runs over stored tables: what they store, and that a second run changes nothing."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date

import duckdb
import pytest
from pyspark.sql import functions as F

from spokeline import schemas as S
from spokeline.config import new_work_dir
from spokeline.operators import history as H
from spokeline.plans import landed, loads, runs
from spokeline.sources import sinks, tables


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def daily_tables(spark, database: str) -> list[str]:
    names = [f"{database}.info_daily", f"{database}.status_daily"]
    schema = S.T.StructType([S.LANDED_STATUS[c] for c in landed.STATUS_EXTRACT_COLUMNS])
    for name, fields in zip(names, (S.LANDED_INFO, schema)):
        sinks.ensure_table(spark, name, fields, new_work_dir(spark, "daily"), "batch_run_date")
    return names


def test_daily_runs_add_up_and_can_be_repeated(spark, folder):
    with tables.named_tables(spark, folder, ["info_history", "status_history", "pricing_plans"]) as database:
        names, history = daily_tables(spark, database), new_work_dir(spark, "history")
        first = runs.run_days(spark, database, *names, history).collect()
        stored = [rows(spark.table(n)) for n in names]
        assert stored[0] == rows(tables.info_history(spark, folder).select(*S.LANDED_INFO_COLUMNS))
        assert stored[1] == rows(tables.status_history(spark, folder).select(*landed.STATUS_EXTRACT_COLUMNS))
        again = runs.run_days(spark, database, *names, history, dates=[first[0].run_date]).collect()
        assert [rows(spark.table(n)) for n in names] == stored
        assert again[0][1:3] == first[0][1:3] and again[0][3:] == first[-1][3:]
        plans = tables.pricing_plans(spark, folder)
        for run in first:
            versions = H.snapshot_history(plans.where(F.col("loaded_on") <= F.lit(run.run_date)))
            assert (run.plan_versions, run.open_plans) == (versions.count(), versions.where("valid_to IS NULL").count())
    assert rows(runs.daily_run_backfill(spark, folder)) == Counter(map(tuple, first))


def test_a_date_without_rows_is_emptied_and_others_stay(spark):
    def landed_rows(days):
        return spark.createDataFrame([(None, f"s{d}", 1.0, 2.0, "n", "-1", 5, None, date(2024, 6, d)) for d in days], S.LANDED_INFO)

    with tables.named_tables(spark, new_work_dir(spark, "none"), []) as database:
        table = daily_tables(spark, database)[0]
        runs.store_dates(landed_rows([1, 2, 3]), table, S.LANDED_INFO_COLUMNS, [date(2024, 6, d) for d in (1, 2, 3)])
        runs.store_dates(landed_rows([2]), table, S.LANDED_INFO_COLUMNS, [date(2024, 6, d) for d in (1, 2, 4)])
        assert sorted(r.station_id for r in spark.table(table).collect()) == ["s2", "s3"]


def test_an_extract_that_comes_late_is_merged_once(spark):
    plan = lambda loaded, price, since: (True, "n", "d", price, 0.1, "p", "USD", date(2024, 1, since), date(2024, 1, loaded))
    columns = "is_taxable boolean, name string, description string, price double, price_per_min double, plan_id string, " \
              "currency string, curr_date date, loaded_on date"
    target = new_work_dir(spark, "history")
    early = spark.createDataFrame([plan(1, 1.0, 1), plan(5, 3.0, 4)], columns)
    assert runs.merge_due_plans(spark, early, target, date(2024, 1, 3)).count() == 1
    assert runs.merge_due_plans(spark, early, target, date(2024, 1, 9)).count() == 2
    late = early.union(spark.createDataFrame([plan(2, 9.0, 9)], columns))
    assert runs.merge_due_plans(spark, late, target, date(2024, 1, 9)).count() == 3
    assert runs.merge_due_plans(spark, late, target, date(2024, 1, 9)).count() == 3


MONTHS_SQL = """
WITH t AS (SELECT * FROM trips WHERE bikeid IS NOT NULL AND starttime IS NOT NULL), m AS (SELECT *, strftime(starttime, '%Y-%m') AS month FROM t)
SELECT month, count(*), count(*) / count(DISTINCT starttime::DATE),
       (SELECT hour(starttime) FROM m x WHERE x.month = m.month GROUP BY ALL ORDER BY count(*) DESC, hour(starttime) LIMIT 1),
       (SELECT start_station_id FROM m x WHERE x.month = m.month AND start_station_id IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC, start_station_id LIMIT 1)
FROM m GROUP BY month ORDER BY month
"""


def test_months_of_history_and_new_files(spark, folder):
    got = runs.monthly_trip_report(spark, folder).orderBy("month").collect()
    trips = duckdb.connect()
    loaded = loads.trip_csv_load(spark, folder).unionByName(tables.trip_records(spark, folder).select(*S.RAW_TRIP_COLUMNS)).toArrow()
    trips.register("trips", loaded)
    want = trips.sql(MONTHS_SQL).fetchall()
    assert [(r.month, r.trips, r.busiest_hour, r.top_station_id) for r in got] == [(w[0], w[1], w[3], w[4]) for w in want]
    assert [r.trips_per_day for r in got] == pytest.approx([w[2] for w in want])


def test_no_trip_file_is_loaded_twice(spark, folder):
    with tables.named_tables(spark, folder, []) as database:
        table = f"{database}.trips"
        sinks.ensure_table(spark, table, runs.STORED_TRIPS, new_work_dir(spark, "trips"))
        one = "second.csv"  # the later lines as a file of their own
        lines = tables.trip_csv_lines(spark, folder).withColumn("file_path", F.when(
            F.col("file_path").endswith(".csv") & (F.col("line_number") > 50), one).otherwise(F.col("file_path")))
        runs.add_trip_files(spark, lines.where(F.col("file_path") == one), table)
        part = spark.table(table).count()
        for _ in range(2):
            runs.add_trip_files(spark, lines, table)
        assert 0 < part < spark.table(table).count()
        assert rows(spark.table(table).drop("file_path")) == rows(loads.trip_csv_load(spark, folder))
