"""Table sinks: catalog tables over Parquet folders, positional overwrite, compaction.

Tables are external (their data lives at a path the caller chooses under the
shared working root), so they survive the session and any executor.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline.config import session_setting

TARGET_FILE_BYTES = 134_217_728


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, path: str,
                 partition_by: str | None = None) -> None:
    """Create an external Parquet table at ``path`` unless it exists."""
    parts = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet{parts} "
              f"LOCATION '{path}'")


def overwrite_by_position(df: DataFrame, table: str, only_present_partitions: bool = False) -> None:
    """Replace a table's rows with ``df``, binding columns by position.

    With ``only_present_partitions`` only the partitions present in ``df``
    are replaced (dynamic partition overwrite); other partitions stay.
    """
    mode = "dynamic" if only_present_partitions else "static"
    with session_setting(df.sparkSession, "spark.sql.sources.partitionOverwriteMode", mode):
        df.write.insertInto(table, overwrite=True)


def overwrite_partition(df: DataFrame, table: str, column: str, value: str) -> None:
    """Replace one partition of a table with ``df``, also where ``df`` has no rows; other partitions stay."""
    rows = df.drop(column)
    df.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({column} = '{value}') SELECT * FROM {{rows}}", rows=rows)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def replace_table(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``target``; returns that version.

    Each run writes a folder ``version=<time>`` of its own, so a run that
    fails leaves the last version whole, and readers of an older one are not
    disturbed. Old versions stay for the caller to expire.
    """
    path = f"{target}/version={time.time_ns()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_newest(spark: SparkSession, target: str) -> DataFrame:
    """The newest version of a table that ``replace_table`` wrote in full, known by its ``_SUCCESS`` mark."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/version=*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = [status.getPath().getParent().toString() for status in files.globStatus(pattern) or ()]
    if not versions:
        raise FileNotFoundError(f"No finished version of a table at {target}")
    return spark.read.parquet(max(versions))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def compact_partitioned(spark: SparkSession, df: DataFrame, source_bytes: int, target: str,
                        partition_by: str, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite ``df`` into ``target`` with files of about ``target_file_bytes`` per partition.

    Rows per file follow from the source's bytes per row. Each date gets
    ``ceil(rows / rows_per_file)`` files, numbered across dates; a hash of a
    row's values picks one of its date's files, and each file is one task's
    output, so a large date spreads over many tasks. Should one row repeat so
    often that its file doubles, the file is split. The rows are written
    unchanged. Returns the number of files planned.
    """
    counts = df.groupBy(partition_by).agg(F.count(F.lit(1)).alias("_rows")).cache()
    total_rows = counts.agg(F.sum("_rows")).first()[0] or 0
    rows_per_file = max(1, int(target_file_bytes / max(1.0, source_bytes / max(total_rows, 1))))
    files = F.ceil(F.col("_rows") / rows_per_file)
    per_date = counts.select(F.col(partition_by).alias("_date"), files.alias("_files"),
                             (F.sum(files).over(Window.orderBy(partition_by)) - files).alias("_first"))
    planned = int(counts.agg(F.sum(files)).first()[0] or 1)
    file = F.col("_first") + F.pmod(F.xxhash64(*df.columns), F.col("_files"))
    (df.join(per_date, F.col(partition_by).eqNullSafe(F.col("_date")))
     .repartitionById(planned, file.cast("int")).select(*df.columns)
     .write.mode("errorifexists").option("maxRecordsPerFile", 2 * rows_per_file)
     .partitionBy(partition_by).parquet(target))
    counts.unpersist()
    return planned


def compact_dates(spark: SparkSession, table: str, partition_column: str, dates: list[str],
                  target: str, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact chosen date partitions of a partitioned catalog table in place.

    The chosen dates are rewritten (rows unchanged, files of about
    ``target_file_bytes``) into ``target``; then each date's partition is
    pointed at its new folder, one catalog change per date, so readers see
    a date's old files or its new ones, never a mix. Other dates are not
    touched. The old files stay for the caller to expire.
    """
    wanted = [F.lit(d).cast("date") for d in dates]
    rows = spark.table(table).where(F.col(partition_column).isin(wanted))
    source_bytes = 0
    for d in dates:
        location = (spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION ({partition_column}='{d}')")
                    .where(F.col("col_name") == "Location").first())
        if location is not None:
            source_bytes += folder_bytes(spark, location["data_type"])
    compact_partitioned(spark, rows, max(source_bytes, 1), target, partition_column, target_file_bytes)
    for d in dates:
        spark.sql(f"ALTER TABLE {table} PARTITION ({partition_column}='{d}') "
                  f"SET LOCATION '{target}/{partition_column}={d}'")
    spark.catalog.refreshTable(table)
