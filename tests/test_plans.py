"""Physical plans: pruned scans, pushed filters, bounded broadcasts, no Python rows."""

from __future__ import annotations

import os

from spokeline.operators import models
from spokeline.plans import trips as jobs
from spokeline.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_expands_plan_terms_without_joining_trips(spark, sf001):
    plan = plan_text(models.trip_facts(models.stage_trips(tables.trip_records(spark, sf001)),
                                       tables.pricing_plans(spark, sf001)))
    assert "Generate inline(Subquery" in plan
    for join in ("SortMergeJoin", "CartesianProduct", "BroadcastNestedLoopJoin", "ShuffledHashJoin"):
        assert join not in plan
    assert "Exchange hashpartitioning" not in plan
    assert "EvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(jobs.trips_by_hour(spark, sf001))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "starttime" in schema and "bikeid" in schema
    assert "start_station_name" not in schema and "tripduration" not in schema
    assert "IsNotNull(bikeid)" in plan


def test_hub_counts_aggregate_before_the_shuffle(spark, sf001):
    plan = plan_text(jobs.popular_destinations(spark, sf001))
    assert "partial_count" in plan


def test_dimension_sorts_only_distinct_endpoints(spark, sf001):
    plan = plan_text(models.station_dimension(models.stage_trips(tables.trip_records(spark, sf001))))
    first_exchange = plan.rfind("Exchange")
    assert "HashAggregate" in plan[first_exchange:], "endpoints are reduced before the first shuffle"


def test_date_extract_prunes_partitions(spark, sf001):
    status = spark.read.parquet(os.path.join(sf001, "status_history.parquet"))
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "partitioned-status")
    status.write.mode("overwrite").partitionBy("batch_run_date").parquet(path)
    from spokeline.plans.landed import STATUS_EXTRACT_COLUMNS, extract_day
    df = extract_day(spark.read.parquet(path), "2024-06-25", STATUS_EXTRACT_COLUMNS)
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(batch_run_date" in plan


def test_no_python_in_trip_reports(spark, sf001):
    for job in (jobs.popular_stations_revenue, jobs.revenue_by_plan_month, jobs.bike_relocations,
                jobs.trip_duration_percentiles, jobs.station_daily_net_flow):
        assert "EvalPython" not in plan_text(job(spark, sf001))
