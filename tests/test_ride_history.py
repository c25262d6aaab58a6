"""The repaired ride history and the station stock match their SQL statements and made-up cases."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from spokeline import schemas as S
from spokeline.config import new_work_dir
from spokeline.operators.ride_history import station_stock
from spokeline.plans import ride_history as jobs
from spokeline.sources import sinks, tables
from tests.oracle import assert_same

CASES = [(jobs.trip_history_cleaning, jobs.TRIP_HISTORY_CLEANING_SQL), (jobs.station_stock_history, jobs.STATION_STOCK_HISTORY_SQL)]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=["cleaning", "stock"])
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), folder, sql)


def trips(spark, *rows):
    """Made-up trips from the fields that a test names; the others are null."""
    return spark.createDataFrame([tuple(row.get(c) for c in S.RAW_TRIP_COLUMNS) for row in rows], S.RAW_TRIPS)


def test_every_row_is_cleaned_or_set_aside(spark, folder):
    rows, target = tables.trip_records(spark, folder), new_work_dir(spark, "cleaning")
    for _ in range(2):
        clean, aside = jobs.clean_history(rows, target)
        assert sum(r.copies for r in clean.select("copies").collect()) + aside.count() == rows.count()
    assert sinks.read_newest(spark, os.path.join(target, "clean")).count() == clean.count()


def test_rows_set_aside_name_every_check(spark):
    good = {"bikeid": 1, "tripduration": 60, "start_station_id": 7, "start_station_name": "Pier", "membership_type": " SUBSCRIBER "}
    bad = {"tripduration": 0, "membership_type": "Staff", "usertype": "9", "gender": 9}
    clean, aside = jobs.clean_history(trips(spark, good, good | {"membership_type": "Subscriber"}, good | {"start_station_name": "pier"},
                                            bad, {"bikeid": 1}), new_work_dir(spark, "checks"))
    assert [(r.start_station_name, r.membership_type, r.copies) for r in clean.collect()] == [("Pier", "Subscriber", 3)]
    assert sorted(r.failed_checks for r in aside.collect()) == [
        ["missing_bike", "duration_below_1", "unknown_membership_type", "unknown_usertype", "unknown_gender"], ["missing_duration"]]


def test_stock_around_midnight(spark):
    def ride(bike, start, stop, station):
        return {"bikeid": bike, "starttime": datetime.fromisoformat(start), "stoptime": stop and datetime.fromisoformat(stop),
                "end_station_id": station}

    rides = trips(spark, ride(1, "2024-01-01T23:50", "2024-01-02T00:00", 7), ride(2, "2024-01-01T23:50", "2024-01-02T00:01", 7),
                  ride(2, "2024-01-03T08:00", None, 7), ride(3, "2024-01-01T10:00", "2024-01-04T10:00", 8), ride(1, "2024-01-03T09:00", "2024-01-03T09:10", 8))
    assert sorted(tuple(r) for r in station_stock(rides).collect()) == [
        (7, date(2024, 1, 1), 1, 0), (7, date(2024, 1, 2), 2, 2), (8, date(2024, 1, 3), 1, 0)]
    assert station_stock(trips(spark)).count() == 0
