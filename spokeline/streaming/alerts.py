"""Alerts for stations that hold fewer bikes than riders usually take there at that hour.

The stream keeps two tables by day: the readings that have landed, and the
*runs* that follow from them, each an unbroken series of readings that are all
short or all not. A batch rewrites the runs of the days it has readings for,
so the result doesn't depend on how records were split into batches, late
ones count, and a batch that runs again changes nothing. ``read_alerts`` joins
the runs across midnights: a later reading thus closes an alert that was open.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.config import session_setting
from spokeline.operators import feeds
from spokeline.operators.models import rides_with_bike
from spokeline.sources.sinks import replace_table
from spokeline.streaming import ingest
from spokeline.streaming.reports import read_batches, read_partitions, write_batch

READINGS = "station_id string, timestamp timestamp, num_bikes_available int, legacy_id bigint, day date, batch_id bigint"
RUNS = "station_id string, started_at timestamp, short boolean, usual_departures double, fewest_bikes int, day date"


def usual_departures(trips: DataFrame) -> DataFrame:
    """Mean departures a day of each station in each hour of day, over all dates from the first ride to the last."""
    rides = rides_with_bike(trips).where(F.col("starttime").isNotNull())
    dates = rides.select(F.datediff(F.max(F.to_date("starttime")), F.min(F.to_date("starttime"))) + 1).scalar()
    return (rides.where(F.col("start_station_id").isNotNull())
            .groupBy(F.col("start_station_id").alias("legacy_id"), F.hour("starttime").alias("hour"))
            .agg((F.count("*") / dates).alias("usual_departures")))


def bike_readings(records: DataFrame) -> DataFrame:
    """Station, time, bikes and numeric station id of each status object that has them all."""
    return (feeds.status_stations(records)
            .select("station_id", "timestamp", "num_bikes_available", F.col("legacy_id").try_cast("bigint").alias("legacy_id"))
            .dropna())


def judge(readings: DataFrame, usual: DataFrame) -> DataFrame:
    """Each reading as a run of its own; of several at one time, that with the fewest bikes counts."""
    least = readings.groupBy("station_id", "timestamp", "day").agg(F.min(F.struct("num_bikes_available", "legacy_id")).alias("r"))
    rate = F.coalesce("usual_departures", F.lit(0.0))
    return (least.select("station_id", F.col("timestamp").alias("started_at"), "day", "r.*", F.hour("timestamp").alias("hour"))
            .join(usual, ["legacy_id", "hour"], "left")
            .select("station_id", "started_at", (F.col("num_bikes_available") < rate).alias("short"), rate.alias("usual_departures"),
                    F.col("num_bikes_available").alias("fewest_bikes"), "day"))


def join_runs(runs: DataFrame, *within: str) -> DataFrame:
    """Neighbouring runs of a station that are both short, or both not, as one; ``within`` keeps runs of other groups apart."""
    order = Window.partitionBy("station_id", *within).orderBy("started_at")
    turns = F.coalesce(F.col("short") != F.lag("short").over(order), F.lit(True))
    return (runs.withColumn("_turns", turns.cast("int")).withColumn("_run", F.sum("_turns").over(order))
            .groupBy("station_id", *within, "_run", "short")
            .agg(F.min(F.struct("started_at", "usual_departures")).alias("first"), F.min("fewest_bikes").alias("fewest_bikes"))
            .select("station_id", "first.started_at", "short", "first.usual_departures", "fewest_bikes", *within))


def alert_batch_writer(target: str, usual: DataFrame):
    """A ``foreachBatch`` function that lands a batch's readings and rewrites the runs of their days."""
    landed = f"{target}-readings"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        readings = bike_readings(batch).withColumn("day", feeds.utc_date(F.col("timestamp")))
        write_batch(readings, landed, batch_id, "day")
        days = [r.day for r in readings.select("day").distinct().collect()]
        runs = join_runs(judge(read_partitions(spark, landed, READINGS, "day", days), usual), "day")
        with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            runs.write.mode("overwrite").partitionBy("day").parquet(target)
    return write


def land_alerts(spark: SparkSession, records: DataFrame, trips: DataFrame, work_dir: str, until_caught_up: bool = True) -> str:
    """Stream records into the runs below ``work_dir``; returns the folder for ``read_alerts``.

    The usual departures are counted anew at each start and written first, so that Spark knows their size.
    """
    target, checkpoint = ingest.landing_paths(work_dir, "shortages")
    usual = replace_table(usual_departures(trips), os.path.join(work_dir, "usual-departures"))
    query = (records.writeStream.option("checkpointLocation", checkpoint).trigger(**ingest.trigger_options(until_caught_up))
             .foreachBatch(alert_batch_writer(target, usual)).start())
    if until_caught_up:
        ingest.run_to_end(query)
    return target


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """All alerts: start, end (null while open), usual departures at the start, and the fewest bikes meanwhile."""
    ended = F.lead("started_at").over(Window.partitionBy("station_id").orderBy("started_at"))
    return (join_runs(read_batches(spark, target, RUNS)).withColumn("ended_at", ended).where("short")
            .select("station_id", "started_at", "ended_at", "usual_departures", "fewest_bikes"))
