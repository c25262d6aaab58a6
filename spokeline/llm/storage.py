"""Written tables that cut a long lineage and survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokeline.config import new_work_dir


def written(frame: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write the frame below the shared working folder and read it back."""
    spark = frame.sparkSession
    path = new_work_dir(spark, purpose)
    frame.write.option("compression", compression).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
