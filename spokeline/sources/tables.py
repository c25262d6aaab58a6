"""Table scans over a folder of Parquet tables (one ``<name>.parquet`` each) or a database of the catalog.

Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spokeline.config import new_work_dir


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def table_source(spark: SparkSession, place: str, name: str) -> str:
    """Where a table of ``place`` is: ``<database>.<name>`` if ``place`` is a database of the catalog, else its path."""
    if "/" not in place and spark.catalog.databaseExists(place):
        return f"{place}.{name}"
    return table_path(place, name)


def read_table(spark: SparkSession, place: str, name: str) -> DataFrame:
    """Scan one table of a folder or database."""
    source = table_source(spark, place, name)
    return spark.read.parquet(source) if source == table_path(place, name) else spark.table(source)


@contextmanager
def named_tables(spark: SparkSession, folder: str, names: list[str]) -> Iterator[str]:
    """A database for one run, with the folder's tables under their names.

    It is dropped afterwards, with the folder made for it here. The files of
    tables that lie elsewhere stay, the given ones among them.
    """
    database = f"run_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{new_work_dir(spark, 'database')}'")
    try:
        for name in names:
            spark.sql(f"CREATE TABLE {database}.{name} USING parquet LOCATION '{table_path(folder, name)}'")
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table whose files gained columns over time; older files read them as null."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def trip_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_records")


def pricing_plans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pricing_plans")


def status_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "status_history")


def info_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "info_history")


def feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_messages")


def trip_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_csv_lines")
