"""History jobs: plan snapshots and fares under the plan in force."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.config import new_work_dir
from spokeline.operators import history as H
from spokeline.operators import models
from spokeline.schemas import PLAN_HISTORY
from spokeline.sources import tables
from spokeline.sources.sinks import path_exists


def plan_history_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Type-2 history of pricing plans: extracts not yet applied are merged into the history stored at ``target``."""
    return update_plan_history(spark, tables.pricing_plans(spark, folder), target or new_work_dir(spark, "plan-history"))


def update_plan_history(spark: SparkSession, plans: DataFrame, target: str) -> DataFrame:
    """Merge the extracts later than the stored history into it, in order; returns the new history.

    Every run is stored beside the earlier ones as ``run=<loaded_on>``, so a
    run that fails leaves the last history whole. The first run computes the
    history of all extracts at once.
    """
    def stored(run) -> DataFrame:
        return spark.read.schema(PLAN_HISTORY).parquet(os.path.join(target, f"run={run}"))

    last = None
    if path_exists(spark, target):
        last = spark.read.schema("run date").parquet(target).agg(F.max("run")).first()[0]
    later = plans.where("loaded_on IS NOT NULL" if last is None else F.col("loaded_on") > F.lit(last))
    runs = sorted(row[0] for row in later.select("loaded_on").distinct().collect())
    if last is None and runs:
        last, runs = runs[-1], []
        H.snapshot_history(plans).write.mode("overwrite").parquet(os.path.join(target, f"run={last}"))
    for run in runs:
        merged = H.merge_snapshot(stored(last), plans.where(F.col("loaded_on") == F.lit(run)), str(run))
        merged.write.mode("overwrite").parquet(os.path.join(target, f"run={run}"))
        last = run
    return H.empty_history(spark) if last is None else stored(last)


def pay_as_you_go_versions(plans: DataFrame) -> DataFrame:
    """History versions of every plan id ever named pay-as-you-go."""
    ids = plans.where(F.col("name") == models.PAY_AS_YOU_GO).select("plan_id").distinct()
    return H.snapshot_history(plans).join(F.broadcast(ids), "plan_id", "left_semi")


def trip_fares_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged trip priced under the pay-as-you-go version in force at its start."""
    plans = tables.pricing_plans(spark, folder)
    trips = models.rides_with_bike(tables.trip_records(spark, folder))
    return H.fares_as_of(trips, pay_as_you_go_versions(plans))
