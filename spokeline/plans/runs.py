"""Recurring runs over stored tables: each builds on what the last one left, and may run again without changing it."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline import schemas as S
from spokeline.config import in_utc, new_work_dir
from spokeline.operators import history as H
from spokeline.operators import models
from spokeline.operators import trip_analytics as ta
from spokeline.plans.landed import STATUS_EXTRACT_COLUMNS
from spokeline.sources import sinks, tables, trip_csv

STORED_TRIPS = S.T.StructType([*S.RAW_TRIPS.fields, S.T.StructField("file_path", S.T.StringType())])
RUNS = "run_date date, info_rows bigint, status_rows bigint, plan_versions bigint, open_plans bigint"


def store_dates(landed: DataFrame, table: str, columns: list[str], dates: list[date]) -> None:
    """Replace the dates of a stored table with those of a landed one, also where a date has no rows left."""
    spark = landed.sparkSession
    day = F.col("batch_run_date")
    rows = landed.where(day.isin(dates)).select(*columns)
    sinks.overwrite_by_position(rows, table, only_present_partitions=True)
    filled = {r[0] for r in rows.select(day).distinct().collect()}
    stored = {r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for gone in sorted({str(d) for d in dates if d not in filled} & stored):
        sinks.overwrite_partition(rows.where(F.lit(False)), table, "batch_run_date", gone)


def merge_due_plans(spark: SparkSession, plans: DataFrame, target: str, through: date) -> DataFrame:
    """Merge the pricing extracts up to a date that the history at ``target`` hasn't seen, oldest first; returns the history.

    The list of merged extracts grows after the history does. A run that stops
    in between merges an extract again, which changes nothing.
    """
    versions, merged_path = os.path.join(target, "history"), os.path.join(target, "merged")
    merged = spark.read.schema("loaded_on date").parquet(merged_path) if sinks.path_exists(spark, merged_path) else None
    due = plans.where(F.col("loaded_on") <= F.lit(through)).select("loaded_on").distinct()
    due = sorted(r[0] for r in (due if merged is None else due.join(merged, "loaded_on", "left_anti")).collect())
    if due and merged is None:
        sinks.replace_table(H.snapshot_history(plans.where(F.col("loaded_on").isin(due))), versions)
    elif due:
        for run in due:
            extract = plans.where(F.col("loaded_on") == F.lit(run))
            sinks.replace_table(H.merge_snapshot(sinks.read_newest(spark, versions), extract, str(run)), versions)
    if due:
        spark.createDataFrame([(d,) for d in due], "loaded_on date").coalesce(1).write.mode("append").parquet(merged_path)
    return sinks.read_newest(spark, versions) if due or merged is not None else H.empty_history(spark)


@in_utc
def run_days(spark: SparkSession, landed: str, info_table: str, status_table: str, history: str,
             dates: list[date] | None = None) -> DataFrame:
    """The daily run for some dates, or all that have landed, oldest first; returns what is stored after each.

    ``landed`` is the database or folder of the landed tables. Both extracts go
    to tables named by the caller, which hold one partition for each date. A
    date's extracts don't depend on other dates, so all are written at once;
    the plan history at ``history`` then takes one run after the other.
    """
    info, status = tables.info_history(spark, landed), tables.status_history(spark, landed)
    if dates is None:
        found = info.select("batch_run_date").union(status.select("batch_run_date")).distinct().collect()
        dates = sorted(r[0] for r in found if r[0] is not None)
    for table, rows, columns in ((info_table, info, S.LANDED_INFO_COLUMNS), (status_table, status, STATUS_EXTRACT_COLUMNS)):
        store_dates(rows, table, columns, dates)
    held = [dict(spark.table(t).where(F.col("batch_run_date").isin(dates)).groupBy("batch_run_date").count().collect())
            for t in (info_table, status_table)]
    plans, runs = tables.pricing_plans(spark, landed), []
    for day in dates:
        versions = merge_due_plans(spark, plans, history, day)
        runs.append((day, *(h.get(day, 0) for h in held),
                     *versions.agg(F.count("*"), F.count_if(F.col("valid_to").isNull())).first()))
    return spark.createDataFrame(runs, RUNS)


@in_utc
def daily_run_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run for every landed date, on tables of its own."""
    work = new_work_dir(spark, "daily-runs")
    with tables.named_tables(spark, folder, ["info_history", "status_history", "pricing_plans"]) as database:
        names = []
        for name, schema in (("info_daily", S.LANDED_INFO), ("status_daily", S.LANDED_STATUS)):
            columns = S.LANDED_INFO_COLUMNS if schema is S.LANDED_INFO else STATUS_EXTRACT_COLUMNS
            names.append(f"{database}.{name}")
            sinks.ensure_table(spark, names[-1], S.T.StructType([schema[c] for c in columns]), os.path.join(work, name), "batch_run_date")
        return run_days(spark, database, *names, os.path.join(work, "plan-history"))


def add_trip_files(spark: SparkSession, lines: DataFrame, trips_table: str) -> None:
    """Append the trips of files that the stored table doesn't hold yet.

    Every stored trip names its file, so a load that fails leaves neither its
    trips nor a mark that it was done. A file without any valid line is read
    again each time, and adds nothing.
    """
    known = spark.table(trips_table).where("file_path IS NOT NULL").select("file_path").distinct()
    new = lines.join(known, "file_path", "left_anti")
    trip_csv.load_trips(new, more_columns=("file_path",)).write.insertInto(trips_table)
    spark.catalog.refreshTable(trips_table)


@in_utc
def refresh_trip_models(spark: SparkSession, lines: DataFrame, plans: DataFrame, trips_table: str, dimension_table: str,
                        facts_table: str) -> DataFrame:
    """Add new trip files to the stored trips, rebuild the station dimension and trip facts, and report by month."""
    add_trip_files(spark, lines, trips_table)
    staged = models.stage_trips(spark.table(trips_table))
    sinks.overwrite_by_position(models.station_dimension(staged), dimension_table)
    sinks.overwrite_by_position(models.trip_facts(staged, plans), facts_table)
    return ta.monthly_report(models.rides_with_bike(spark.table(trips_table)), spark.table(dimension_table))


@in_utc
def monthly_trip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Months of the stored trips and the newly landed files, on tables of its own."""
    work = new_work_dir(spark, "monthly-trips")
    with tables.named_tables(spark, folder, ["trip_records", "trip_csv_lines", "pricing_plans"]) as database:
        plans, lines = tables.pricing_plans(spark, database), tables.trip_csv_lines(spark, database)
        records = tables.trip_records(spark, database)
        staged = models.stage_trips(records)
        schemas = {"trips": STORED_TRIPS, "stations": models.station_dimension(staged).schema,
                   "trip_facts": models.trip_facts(staged, plans).schema}
        for name, schema in schemas.items():
            sinks.ensure_table(spark, f"{database}.{name}", schema, os.path.join(work, name))
        records.select(*S.RAW_TRIP_COLUMNS, F.lit(None).cast("string")).write.insertInto(f"{database}.trips")
        report = refresh_trip_models(spark, lines, plans, *(f"{database}.{name}" for name in schemas))
        return sinks.replace_table(report, os.path.join(work, "report"))
