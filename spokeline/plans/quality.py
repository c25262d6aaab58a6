"""Check jobs and the nightly model build."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.config import new_work_dir
from spokeline.operators import models
from spokeline.operators import quality as Q
from spokeline.plans.history import update_plan_history
from spokeline.plans.trips import STAGED_TRIPS_SQL, STATION_DIMENSION_SQL, TRIP_FACTS_SQL
from spokeline.sources import tables
from spokeline.sources.sinks import replace_table


def _models(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    staged = models.stage_trips(tables.trip_records(spark, folder))
    facts = models.trip_facts(staged, tables.pricing_plans(spark, folder))
    dim = models.station_dimension(staged)
    return staged, facts, dim


def _only(checks: list[Q.Check], name: str) -> list[Q.Check]:
    return [c for c in checks if c.check_name == name]


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts for the nine not-null columns of the three models."""
    staged, facts, dim = _models(spark, folder)
    parts = [Q.count_violations(staged, "trips_staged", _only(Q.TRIP_CHECKS, "not_null")),
             Q.count_violations(facts, "trip_facts", _only(Q.FACT_CHECKS, "not_null")),
             Q.count_violations(dim, "station_dimension", _only(Q.DIMENSION_CHECKS, "not_null"))]
    return _union(parts).select("model", "column_name", "violations")


def positive_value_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of values below 1 in staged and fact durations and fact amounts."""
    staged, facts, _ = _models(spark, folder)
    parts = [Q.count_violations(staged, "trips_staged", _only(Q.TRIP_CHECKS, "positive_value")),
             Q.count_violations(facts, "trip_facts", _only(Q.FACT_CHECKS, "positive_value"))]
    return _union(parts).select("model", "column_name", "violations")


def accepted_values_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Each unaccepted membership type, user type and gender value, with its rows."""
    staged, facts, _ = _models(spark, folder)
    parts = [Q.unaccepted_values(staged, "trips_staged", _only(Q.TRIP_CHECKS, "accepted_values")),
             Q.unaccepted_values(facts, "trip_facts", _only(Q.FACT_CHECKS, "accepted_values"))]
    return _union(parts)


def relationship_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Fact station ids missing from the station dimension, per side."""
    _, facts, dim = _models(spark, folder)
    return _union([
        Q.missing_parents(facts, f"{side}_station_id", dim, "station_id")
        .select(F.lit(side).alias("side"), "station_id", "rows")
        for side in ("start", "end")])


def dim_station_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Station dimension rows with a null in any column."""
    dim = models.station_dimension(models.stage_trips(tables.trip_records(spark, folder)))
    return dim.where(Q.any_null(dim))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_checks(staged: DataFrame, facts: DataFrame, dim: DataFrame) -> DataFrame:
    """All 21 declared checks as (model, check_name, column_name, violations)."""
    relationships = [
        Q.missing_parents(facts, f"{side}_station_id", dim, "station_id")
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit("trip_facts").alias("model"), F.lit("relationships").alias("check_name"),
                F.lit(f"{side}_station_id").alias("column_name"), "violations")
        for side in ("start", "end")]
    return _union([Q.count_violations(staged, "trips_staged", Q.TRIP_CHECKS),
                   Q.count_violations(facts, "trip_facts", Q.FACT_CHECKS),
                   *relationships,
                   Q.count_violations(dim, "station_dimension", Q.DIMENSION_CHECKS)])


def build_models(spark: SparkSession, folder: str, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stage the sources as views, rebuild dimension and fact under ``out`` and update its plan history.

    Returns staged trips, facts and dimension. The latter two are new versions
    of the tables at ``out``, read back from what was written, so a failed run
    leaves the last night's tables whole (``sources.sinks.read_newest`` finds them).
    """
    plans = tables.pricing_plans(spark, folder)
    staged = models.stage_trips(tables.trip_records(spark, folder))
    staged.createOrReplaceTempView("trips_staged")
    models.stage_plans(plans).createOrReplaceTempView("plans_staged")
    tables.status_history(spark, folder).createOrReplaceTempView("status_staged")
    tables.info_history(spark, folder).createOrReplaceTempView("info_staged")
    dim = replace_table(models.station_dimension(staged), os.path.join(out, "station_dimension"))
    facts = replace_table(models.trip_facts(staged, plans), os.path.join(out, "trip_facts"))
    update_plan_history(spark, plans, os.path.join(out, "plan_history"))
    return staged, facts, dim


def nightly_model_build(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The daily build into ``out`` (a new folder unless named): models first, then all 21 checks over what was written."""
    return run_checks(*build_models(spark, folder, out or new_work_dir(spark, "nightly")))


def _model_ctes() -> str:
    return (f"WITH s AS ({STAGED_TRIPS_SQL}), f AS ({TRIP_FACTS_SQL}), "
            f"d AS ({STATION_DIMENSION_SQL})")


NOT_NULL_VIOLATIONS_SQL = _model_ctes() + """
SELECT 'trips_staged' AS model, 'trip_key' AS column_name, count(*) FILTER (WHERE trip_key IS NULL) AS violations FROM s
UNION ALL SELECT 'trips_staged', 'trip_duration', count(*) FILTER (WHERE trip_duration IS NULL) FROM s
UNION ALL SELECT 'trip_facts', 'trip_key', count(*) FILTER (WHERE trip_key IS NULL) FROM f
UNION ALL SELECT 'trip_facts', 'trip_duration', count(*) FILTER (WHERE trip_duration IS NULL) FROM f
UNION ALL SELECT 'trip_facts', 'trip_amount', count(*) FILTER (WHERE trip_amount IS NULL) FROM f
UNION ALL SELECT 'station_dimension', 'station_id', count(*) FILTER (WHERE station_id IS NULL) FROM d
UNION ALL SELECT 'station_dimension', 'name', count(*) FILTER (WHERE name IS NULL) FROM d
UNION ALL SELECT 'station_dimension', 'latitude', count(*) FILTER (WHERE latitude IS NULL) FROM d
UNION ALL SELECT 'station_dimension', 'longitude', count(*) FILTER (WHERE longitude IS NULL) FROM d
"""

POSITIVE_VALUE_VIOLATIONS_SQL = _model_ctes() + """
SELECT 'trips_staged' AS model, 'trip_duration' AS column_name, count(*) FILTER (WHERE trip_duration < 1) AS violations FROM s
UNION ALL SELECT 'trip_facts', 'trip_duration', count(*) FILTER (WHERE trip_duration < 1) FROM f
UNION ALL SELECT 'trip_facts', 'trip_amount', count(*) FILTER (WHERE trip_amount < 1) FROM f
"""

ACCEPTED_VALUES_VIOLATIONS_SQL = _model_ctes() + """,
m AS (SELECT 'trips_staged' AS model, membership_type, user_type, gender FROM s
      UNION ALL SELECT 'trip_facts', membership_type, user_type, gender FROM f),
v AS (SELECT model, 'membership_type' AS column_name, membership_type AS value FROM m
        WHERE membership_type NOT IN ('null', 'Customer', 'Subscriber')
      UNION ALL SELECT model, 'user_type', user_type FROM m WHERE user_type NOT IN ('0', '1', '2')
      UNION ALL SELECT model, 'gender', CAST(gender AS VARCHAR) FROM m WHERE gender NOT IN (0, 1, 2))
SELECT model, column_name, value, count(*) AS rows FROM v GROUP BY 1, 2, 3
"""

RELATIONSHIP_VIOLATIONS_SQL = _model_ctes() + """
SELECT 'start' AS side, start_station_id AS station_id, count(*) AS rows FROM f
WHERE start_station_id IS NOT NULL AND start_station_id NOT IN (SELECT station_id FROM d) GROUP BY 2
UNION ALL
SELECT 'end', end_station_id, count(*) FROM f
WHERE end_station_id IS NOT NULL AND end_station_id NOT IN (SELECT station_id FROM d) GROUP BY 2
"""

DIM_STATION_NULL_ROWS_SQL = _model_ctes() + """
SELECT * FROM d WHERE station_id IS NULL OR name IS NULL OR latitude IS NULL OR longitude IS NULL
"""
