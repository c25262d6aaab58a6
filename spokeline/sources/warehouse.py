"""Read the result of a query run inside an external warehouse over JDBC.

The query text is sent to the warehouse (``query`` option), which runs it
and returns the rows; Spark reads them in parallel when a numeric partition
column and its bounds are given, else in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, properties: dict | None = None,
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Run ``query`` in the warehouse at ``url`` and return its rows as a DataFrame."""
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        # Partitioned reads need a table expression rather than a bare query.
        reader = (reader.option("dbtable", f"({query}) q")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions or 8)))
    else:
        reader = reader.option("query", query)
    return reader.load()
