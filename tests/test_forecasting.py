"""Forecast and classifier meet their held-out quality bars."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from spokeline.config import session_setting
from spokeline.plans import trips as jobs

JUNE = date(2024, 6, 1)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def staged(folder):
    return [r for r in pq.read_table(os.path.join(folder, "trip_records.parquet")).to_pylist()
            if r["bikeid"] is not None]


def test_forecast_beats_hourly_mean_baseline(spark, folder):
    rows = [r for r in staged(folder) if r["start_station_id"] is not None and r["starttime"] is not None]
    train = [r for r in rows if r["starttime"].date() < JUNE]
    days = (JUNE - min(r["starttime"].date() for r in train)).days
    base = defaultdict(float)
    for r in train:
        base[(r["start_station_id"], r["starttime"].hour)] += 1 / days
    actual = defaultdict(int)
    for r in rows:
        if JUNE <= r["starttime"].date() <= date(2024, 6, 30):
            actual[(r["start_station_id"], r["starttime"].replace(minute=0, second=0, microsecond=0))] += 1
    got = {(r.station_id, r.hour_start): r.predicted for r in jobs.hourly_demand_forecast(spark, folder).collect()}
    stations = {r["start_station_id"] for r in train}
    hours = [datetime(2024, 6, 1) + timedelta(hours=i) for i in range(720)]
    assert set(got) == {(s, h) for s in stations for h in hours}
    assert all(v >= 0 for v in got.values())
    mae = sum(abs(got[(s, h)] - actual.get((s, h), 0)) for s in stations for h in hours)
    mae_base = sum(abs(base[(s, h.hour)] - actual.get((s, h), 0)) for s in stations for h in hours)
    assert mae <= mae_base


def auc(scores: list[tuple[float, int]]) -> float:
    scores.sort()
    pos = sum(y for _, y in scores)
    neg = len(scores) - pos
    rank_sum, i = 0.0, 0
    while i < len(scores):
        j = i
        while j < len(scores) and scores[j][0] == scores[i][0]:
            j += 1
        rank_sum += (i + j + 1) / 2 * sum(y for _, y in scores[i:j])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_classifier_scores_every_june_ride_with_auc(spark, folder):
    rides = staged(folder)
    june = [r for r in rides if r["starttime"] is not None and JUNE <= r["starttime"].date() <= date(2024, 6, 30)]
    out = jobs.membership_type_classifier(spark, folder).collect()
    assert len(out) == len(june)
    assert all(0.0 <= r.p_customer <= 1.0 for r in out)
    assert all(r.predicted == ("Customer" if r.p_customer >= 0.5 else "Subscriber") for r in out)
    labels = {}
    for r in june:
        if r["membership_type"] in ("Subscriber", "Customer"):
            labels.setdefault((r["starttime"], r["bikeid"], r["start_station_id"], r["end_station_id"],
                               r["tripduration"]), []).append(int(r["membership_type"] == "Customer"))
    scored = []
    for r in out:
        key = (r.starttime, r.bikeid, r.start_station_id, r.end_station_id, r.tripduration)
        if key in labels and labels[key]:
            scored.append((r.p_customer, labels[key].pop()))
    assert auc(scored) >= 0.60


def test_rides_are_not_shuffled_to_meet_their_station(spark, folder):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):  # as if the tables were large
        plan = jobs.membership_type_classifier(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
