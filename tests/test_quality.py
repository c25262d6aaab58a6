"""Data checks against SQL, planted violations, and the nightly build."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from spokeline.operators import models
from spokeline.operators import quality as Q
from spokeline.plans import quality as jobs
from tests.oracle import assert_same

CASES = [
    ("not_null_violations", jobs.not_null_violations, jobs.NOT_NULL_VIOLATIONS_SQL),
    ("positive_value_violations", jobs.positive_value_violations, jobs.POSITIVE_VALUE_VIOLATIONS_SQL),
    ("accepted_values_violations", jobs.accepted_values_violations, jobs.ACCEPTED_VALUES_VIOLATIONS_SQL),
    ("relationship_violations", jobs.relationship_violations, jobs.RELATIONSHIP_VIOLATIONS_SQL),
    ("dim_station_null_rows", jobs.dim_station_null_rows, jobs.DIM_STATION_NULL_ROWS_SQL),
]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    assert_same(job(spark, folder), folder, sql)


def test_planted_violations(spark):
    # Made-up rows, each planting one kind of violation.
    rows = [(0, "Customer", "0", 0), (1, "null", "1", None), (None, "Staff", "x", 9), (2, None, None, 2)]
    df = spark.createDataFrame(rows, "trip_duration long, membership_type string, user_type string, gender long")
    checks = [Q.Check("not_null", "trip_duration"), Q.Check("positive_value", "trip_duration"),
              Q.Check("accepted_values", "membership_type", Q.MEMBERSHIP_TYPES),
              Q.Check("accepted_values", "user_type", Q.USER_TYPES),
              Q.Check("accepted_values", "gender", Q.GENDERS), Q.Check("no_nulls", "*")]
    got = {(r.check_name, r.column_name): r.violations for r in Q.count_violations(df, "m", checks).collect()}
    assert got == {("not_null", "trip_duration"): 1, ("positive_value", "trip_duration"): 1,
                   ("accepted_values", "membership_type"): 1, ("accepted_values", "user_type"): 1,
                   ("accepted_values", "gender"): 1, ("no_nulls", "*"): 3}


def test_relationships_find_removed_parents(spark, sf001):
    staged = models.stage_trips(spark.read.parquet(os.path.join(sf001, "trip_records.parquet")))
    dim = models.station_dimension(staged)
    dropped = [r.station_id for r in dim.orderBy("station_id").limit(3).collect()]
    missing = Q.missing_parents(staged, "start_station_id", dim.where(~F.col("station_id").isin(dropped)),
                                "station_id")
    expected = {sid: staged.where(F.col("start_station_id") == sid).count() for sid in dropped}
    assert {r.station_id: r.rows for r in missing.collect()} == {k: v for k, v in expected.items() if v}


def test_nightly_build_reports_21_checks(spark, folder):
    report = jobs.nightly_model_build(spark, folder)
    rows = {(r.model, r.check_name, r.column_name): r.violations for r in report.collect()}
    assert len(rows) == 21
    nn = {(r.model, r.column_name): r.violations for r in jobs.not_null_violations(spark, folder).collect()}
    for (model, column), n in nn.items():
        assert rows[(model, "not_null", column)] == n
    assert rows[("trip_facts", "relationships", "start_station_id")] == 0
