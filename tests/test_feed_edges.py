"""Feeds that are clean, empty, or end in a record that can't be read (records made up for the tests)."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

from spokeline import schemas as S
from spokeline.operators.feed_audit import dead_letters
from spokeline.operators.history import fares_as_of
from spokeline.operators.clustering import HOURS, kmeans_clusters
from spokeline.plans import landed

START = datetime(2024, 6, 25, 10, 0, tzinfo=timezone.utc)


def status(minute: int, value: str | None = None, broken: bool = False, offset: int | None = None):
    stations = [{"station_id": "a", "legacy_id": "1", "num_bikes_available": 3, "last_reported": 1719309600}]
    text = value or json.dumps({"data": {"stations": stations}, "last_updated": 1719309600, "ttl": 60, "version": "2.3"})
    return (None if broken else bytearray(text.encode()), S.STATUS_TOPIC, 0, minute if offset is None else offset,
            START + timedelta(minutes=minute))


def folder_of(spark, tmp_path, rows) -> str:
    spark.createDataFrame(rows, S.MESSAGE).coalesce(1).write.parquet(f"{tmp_path}/feed_messages.parquet")
    return str(tmp_path)


def test_extract_replaces_a_day_that_has_become_empty(spark, sf001, tmp_path):
    day, table = landed.STATUS_EXTRACT_DAY, "status_daily_emptied"
    assert landed.status_daily_extract(spark, sf001, day, table).count() > 0
    spark.createDataFrame([], S.LANDED_STATUS).write.parquet(f"{tmp_path}/status_history.parquet")
    assert landed.status_daily_extract(spark, str(tmp_path), day, table).count() == 0


def test_fewer_profiles_than_clusters(spark):
    columns = ", ".join(["station_id long", *(f"h{h} double" for h in HOURS)])
    rows = [(i, *([1.0 / 24] * 24)) for i in range(3)] + [(9, 1.0, *([0.0] * 23))]
    clusters = {r.station_id: r.cluster for r in kmeans_clusters(spark.createDataFrame(rows, columns), 6).collect()}
    assert clusters[0] == clusters[1] == clusters[2] != clusters[9]


def test_fares_join_by_date(spark):
    trips = spark.createDataFrame([(datetime(2024, 3, 2, 5), 1, 1, 600)],
                                  "starttime timestamp_ntz, bikeid long, start_station_id long, tripduration long")
    versions = spark.createDataFrame([("p", datetime(2024, 3, 1), None, 1.0, 0.1)],
                                     "plan_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, price double, price_per_min double")
    fares = fares_as_of(trips, versions)
    assert [r.plan_id for r in fares.collect()] == ["p"]
    plan = fares._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"(HashJoin|SortMergeJoin) \[cast\(starttime", plan)
