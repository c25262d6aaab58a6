"""Whole-table properties: nothing lost in the load, the fact's fan-out is exact."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from spokeline.operators import models
from spokeline.sources import trip_csv


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_loaded_plus_rejected_equals_data_lines(spark, folder):
    lines = spark.read.parquet(os.path.join(folder, "trip_csv_lines.parquet"))
    data = trip_csv.data_lines(lines).count()
    assert trip_csv.load_trips(lines).count() + trip_csv.rejected_lines(lines).count() == data


def test_fact_rows_are_trips_times_current_plan_rows(spark, folder):
    raw = spark.read.parquet(os.path.join(folder, "trip_records.parquet"))
    plans = spark.read.parquet(os.path.join(folder, "pricing_plans.parquet"))
    staged = models.stage_trips(raw)
    latest = plans.where(F.col("loaded_on") == plans.select(F.max("loaded_on")).scalar())
    assert models.trip_facts(staged, plans).count() == staged.count() * latest.count()


def test_no_plans_means_no_facts(spark, folder):
    raw = spark.read.parquet(os.path.join(folder, "trip_records.parquet"))
    plans = spark.read.parquet(os.path.join(folder, "pricing_plans.parquet")).limit(0)
    assert models.trip_facts(models.stage_trips(raw), plans).count() == 0
