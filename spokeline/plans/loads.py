"""Trip file loading jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.config import in_utc, new_work_dir
from spokeline.schemas import RAW_TRIPS
from spokeline.sources import tables, trip_csv


def load_into(spark: SparkSession, lines: DataFrame, target: str,
              pattern: str = trip_csv.DEFAULT_PATTERN) -> int:
    """Replace the raw trips table at ``target`` with the accepted lines; returns rows loaded.

    The write overwrites the whole table, so a rerun replaces earlier
    contents; rejected lines are skipped and the load goes on.
    """
    trip_csv.load_trips(lines, pattern).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).count()


@in_utc
def trip_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed trip files into a fresh raw trips table and return it."""
    target = new_work_dir(spark, "trip-csv-load")
    load_into(spark, tables.trip_csv_lines(spark, folder), target)
    return spark.read.schema(RAW_TRIPS).parquet(target)


@in_utc
def trip_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The landed trip file lines that the load rejects."""
    return trip_csv.rejected_lines(tables.trip_csv_lines(spark, folder))
