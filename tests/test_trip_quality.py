"""Trip quality reports match their SQL statements."""

from __future__ import annotations

import os

import pytest

from spokeline.plans import trip_quality as jobs
from tests.oracle import assert_same

CASES = [
    ("trip_time_anomalies", jobs.trip_time_anomalies, jobs.TRIP_TIME_ANOMALIES_SQL),
    ("exact_duplicate_trips", jobs.exact_duplicate_trips, jobs.EXACT_DUPLICATE_TRIPS_SQL),
    ("trip_key_collisions", jobs.trip_key_collisions, jobs.TRIP_KEY_COLLISIONS_SQL),
    ("station_name_variants", jobs.station_name_variants, jobs.STATION_NAME_VARIANTS_SQL),
    ("station_coordinate_drift", jobs.station_coordinate_drift, jobs.STATION_COORDINATE_DRIFT_SQL),
]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    assert_same(job(spark, folder), folder, sql)
