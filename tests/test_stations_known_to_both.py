"""Stations known to trips and feeds, lost demand, and the availability forecast."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from spokeline.operators import forecasting, stations
from spokeline.plans import landed as jobs
from tests.oracle import assert_same, duckdb_rows


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_conformed_stations_match_sql(spark, folder):
    assert_same(jobs.conformed_station_dimension(spark, folder), folder, jobs.CONFORMED_STATION_DIMENSION_SQL)


def test_unmet_demand_matches_sql(spark, folder):
    assert_same(jobs.unmet_bike_demand(spark, folder), folder, jobs.UNMET_BIKE_DEMAND_SQL)


STATUS = ("window_start timestamp_ntz, station_id string, legacy_id long, num_ebikes_available long, num_bikes_available long, "
          "num_bikes_disabled long, is_installed long, is_returning long, is_renting long, eightd_has_available_keys boolean, "
          "num_docks_available long, num_docks_disabled long, num_scooters_available long, num_scooters_unavailable long, "
          "max_last_reported timestamp_ntz, max_last_updated timestamp_ntz, batch_run_date date")
MIDNIGHT = datetime(2024, 6, 25)


def status_rows(spark, rows):
    """Made-up landed rows: (minutes after midnight, station, trip station id, bikes, renting)."""
    full = []
    for minutes, station, legacy, bikes, renting in rows:
        at = MIDNIGHT + timedelta(minutes=minutes)
        full.append((at, station, legacy, 0, bikes, 0, 1, 1, renting, True, 5, 0, None, None, at, at, at.date()))
    return spark.createDataFrame(full, STATUS)


def test_two_feed_stations_of_one_trip_station_each_keep_a_row(spark):
    status = status_rows(spark, [(0, "a", 7, 1, 1), (0, "b", 7, 1, 1), (0, "c", None, 1, 1), (0, "d", 9, 1, 1)])
    info = spark.createDataFrame([(MIDNIGHT, "a", None, 41.0, "A", "71", 5, MIDNIGHT, MIDNIGHT.date())],
                                 "window_start timestamp_ntz, station_id string, longitude double, latitude double, name string, "
                                 "region_id string, capacity long, last_updated_tmp timestamp_ntz, batch_run_date date")
    dimension = spark.createDataFrame([(7, "Seven", 40.0, -72.0), (8, "Eight", 1.0, 2.0)],
                                      "station_id long, name string, latitude double, longitude double")
    got = {(r.station_id, r.feed_station_id): (r.name, r.latitude, r.longitude, r.in_trips, r.in_feed)
           for r in stations.conformed_stations(dimension, status, info).collect()}
    assert got == {(7, "a"): ("A", 41.0, -72.0, True, True), (7, "b"): ("Seven", 40.0, -72.0, True, True),
                   (None, "c"): (None, None, None, False, True), (9, "d"): (None, None, None, False, True),
                   (8, None): ("Eight", 1.0, 2.0, True, False)}


def test_lost_departures_by_hand(spark):
    status = status_rows(spark, [(0, "a", 7, 0, 1), (10, "a", 7, 0, 1), (10, "a", 7, 0, 1), (20, "a", 7, 0, 0), (30, "a", 7, 0, 1),
                                 (30, "a", 7, 2, 1), (0, "b", None, 0, 1), (0, "c", 9, 0, 1), (0, "d", 7, None, 1)])
    trips = spark.createDataFrame([(7, datetime(2024, 6, 1, 0, 5)), (7, datetime(2024, 6, 4, 0, 55)), (7, datetime(2024, 6, 2, 1, 0)),
                                   (None, datetime(2024, 6, 2)), (7, None)], "start_station_id long, starttime timestamp_ntz")
    got = {r.station_id: (r.empty_windows, r.lost_departures) for r in stations.unmet_demand(status, trips).collect()}
    assert got == {"a": (2, pytest.approx(2 * 2 / 4 / 6)), "b": (1, None), "c": (1, 0.0)}


def plain_latest(folder: str) -> tuple[dict, dict]:
    """Each station's level per window, and for each later window what was known an hour before it."""
    _, rows = duckdb_rows(folder, """SELECT station_id, window_start, avg(num_bikes_available) FROM (
        SELECT DISTINCT * FROM status_history WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL) GROUP BY ALL""")
    _, windows = duckdb_rows(folder, "SELECT DISTINCT window_start FROM status_history WHERE window_start >= '2024-06-25'")
    levels, by_station = {}, defaultdict(list)
    for station, at, level in sorted(rows):
        levels[station, at] = level
        by_station[station].append((at, level))
    known = {}
    for station, held in by_station.items():
        for (at,) in windows:
            old = [level for when, level in held if when <= at - timedelta(hours=1)]
            if old:
                known[station, at] = old[-3:]
    return levels, known


def test_forecast_uses_old_levels_only_and_beats_the_latest_one(spark, folder):
    levels, known = plain_latest(folder)
    got = {(r.station_id, r.window_start): r.predicted for r in jobs.bike_availability_forecast(spark, folder).collect()}
    assert got.keys() == known.keys()
    assert all(min(old[-1], sum(old) / len(old)) - 1e-9 <= got[k] <= max(old[-1], sum(old) / len(old)) + 1e-9 for k, old in known.items())
    judged = [k for k in got if k in levels]
    error = lambda guess: sum(abs(guess(k) - levels[k]) for k in judged)
    assert error(lambda k: got[k]) <= error(lambda k: known[k][-1])


def test_forecast_without_history_repeats_the_latest_level(spark):
    status = status_rows(spark, [(0, "a", 7, 4, 1), (10, "a", 7, 8, 1), (70, "b", 7, 1, 1), (90, "b", 7, 1, 1)])
    got = {(r.station_id, (r.window_start - MIDNIGHT).seconds // 60): r.predicted
           for r in forecasting.availability_forecast(status, "2024-06-25 00:00:00").collect()}
    assert got == {("a", 70): 8.0, ("a", 90): 8.0}
