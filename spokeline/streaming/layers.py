"""Both station feeds in three layers, each built from the one before.

Bronze holds every record as it came. Silver holds a row per station object,
and lists the records with a digest of their payload. Gold holds one row per
station and hour, and one for the name it got in that hour, written anew whenever silver gains a record that can change
the hour. A layer's batch that runs again replaces what it wrote, so a restart
loses and doubles nothing, and the result doesn't depend on how records were
split into batches or in which order they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline import schemas as S
from spokeline.config import session_setting
from spokeline.operators import feed_fields, feeds
from spokeline.sources.sinks import path_exists
from spokeline.streaming import ingest
from spokeline.streaming.reports import hour_of, read_batches, write_batch

STATION_ROWS = ("topic string, partition int, offset bigint, timestamp timestamp, station_id string, num_bikes_available int, "
                "name string, hour bigint, batch_id bigint")
RECORDS = ("topic string, digest string, size int, timestamp timestamp, partition int, offset bigint, hour bigint, "
           "batch_id bigint")
UNREADABLE = "topic string, partition int, offset bigint, timestamp timestamp, value binary, batch_id bigint"
HOURLY = ("station_id string, polls bigint, avg_bikes double, min_bikes int, empty_polls bigint, "
          "latest struct<timestamp: timestamp, partition: int, offset: bigint, name: string>, hour bigint")
PAYLOAD = ["topic", "digest", "size"]
BRONZE = S.T.StructType([*S.MESSAGE.fields, S.T.StructField("record_date", S.T.DateType())])


def start_batches(rows: DataFrame, checkpoint: str, write, until_caught_up: bool) -> None:
    """Run a stream whose batches ``write`` lands."""
    query = (rows.writeStream.option("checkpointLocation", checkpoint)
             .trigger(**ingest.trigger_options(until_caught_up)).foreachBatch(write).start())
    if until_caught_up:
        ingest.run_to_end(query)


RECORD_KEY = ["topic", "partition", "offset"]


def record_digests(records: DataFrame) -> DataFrame:
    """A small row for each record with a payload: its place, and the payload's digest and size.

    Digests are made before repeated records are dropped, so no payload is shuffled or sorted.
    """
    digests = records.select("topic", F.sha2("value", 256).alias("digest"), F.length("value").alias("size"),
                             "timestamp", "partition", "offset", hour_of("timestamp").alias("hour"))
    return digests.dropDuplicates(RECORD_KEY).where("digest IS NOT NULL")


def silver_batch_writer(silver: str):
    """A ``foreachBatch`` function that lands a batch's station objects, its records' digests, and what can't be read."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # A log names each record once. Only if it doesn't, whole payloads are shuffled to drop the copies.
        repeated = not batch.groupBy(*RECORD_KEY).count().where("count > 1").isEmpty()
        records = batch.dropDuplicates(RECORD_KEY) if repeated else batch
        # Both topics in one parse: each document has the fields of its own stations, and null for the others.
        station = S.T.StructType([S.STATUS_STATION["station_id"], S.STATUS_STATION["num_bikes_available"], S.INFO_STATION["name"]])
        parsed = feeds.parse_documents(records, S.document(station), keep_value=True)
        write_batch(feeds.explode_stations(parsed, station).drop("last_updated", "version")
                    .withColumn("hour", hour_of("timestamp")), silver, batch_id, "hour")
        write_batch(parsed.where("doc IS NULL").drop("doc"), f"{silver}-unreadable", batch_id)
        write_batch(record_digests(batch), f"{silver}-records", batch_id)
    return write


def first_copies(records: DataFrame) -> DataFrame:
    """Of records with equal payloads the one with the smallest (timestamp, partition, offset)."""
    place = F.struct("timestamp", "partition", "offset", "batch_id")
    return records.groupBy(*PAYLOAD).agg(F.min(place).alias("first")).select("topic", "first.*")


def gold_batch_writer(silver: str, gold: str):
    """A ``foreachBatch`` function, fed with silver's new records, that writes the hours they can change.

    Those are the hours of the new records and of all copies of them, since an
    earlier copy takes the place of a later one.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = read_batches(spark, f"{silver}-records", RECORDS)
        hours = [r.hour for r in records.join(batch.select(*PAYLOAD).distinct(), PAYLOAD, "left_semi").select("hour").distinct().collect()]
        due = F.col("hour").isin(hours)
        first = first_copies(records.join(records.where(due).select(*PAYLOAD).distinct(), PAYLOAD, "left_semi"))
        rows = (read_batches(spark, silver, STATION_ROWS).where(due & F.col("station_id").isNotNull())
                .join(first.drop("timestamp"), ["topic", "partition", "offset", "batch_id"]))
        status = F.col("topic") == S.STATUS_TOPIC
        bikes = F.col("num_bikes_available")
        # Names are text, whose aggregation sorts its input; polls, most of the rows, are counted without that.
        polls = rows.where(status).groupBy("station_id", "hour").agg(
            F.count("*").alias("polls"), F.avg(bikes).alias("avg_bikes"), F.min(bikes).alias("min_bikes"),
            F.count_if(bikes == 0).alias("empty_polls"))
        names = rows.where(~status).groupBy("station_id", "hour").agg(
            F.max(F.struct("timestamp", "partition", "offset", "name")).alias("latest"))
        hourly = polls.unionByName(names, allowMissingColumns=True)
        # A row without a station for each hour, so that an hour whose records all gave way to copies is emptied too.
        marks = spark.createDataFrame([(hour,) for hour in hours], "hour bigint")
        with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            (hourly.unionByName(marks, allowMissingColumns=True).write.mode("overwrite").partitionBy("hour").parquet(gold))
    return write


def read_gold(spark: SparkSession, gold: str) -> DataFrame:
    """Polls, bikes and empty polls per station and hour, under the station's latest name."""
    hourly = (spark.read.schema(HOURLY).parquet(gold) if path_exists(spark, gold) else spark.createDataFrame([], HOURLY))
    names = hourly.where("latest IS NOT NULL").groupBy("station_id").agg(F.max("latest").alias("newest"))
    return hourly.where("polls > 0").join(names, "station_id", "left").select(
        "station_id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "polls", "avg_bikes", "min_bikes", "empty_polls",
        F.col("newest.name").alias("name"))


def build_layers(spark: SparkSession, source: str, work_dir: str, until_caught_up: bool = True) -> str:
    """Carry new records of the log through all layers below ``work_dir``; returns the gold table's folder."""
    bronze = ingest.land_raw(spark, source, work_dir, until_caught_up)
    silver, silver_checkpoint = ingest.landing_paths(work_dir, "silver")
    gold, gold_checkpoint = ingest.landing_paths(work_dir, "gold")
    start_batches(spark.readStream.schema(BRONZE).parquet(bronze), silver_checkpoint, silver_batch_writer(silver), until_caught_up)
    if path_exists(spark, f"{silver}-records"):
        # A silver batch that ran again has replaced its files; its hours are then written once more.
        new = spark.readStream.schema(RECORDS).option("ignoreMissingFiles", "true").parquet(f"{silver}-records")
        start_batches(new, gold_checkpoint, gold_batch_writer(silver, gold), until_caught_up)
    return gold


FIELD_LEVELS = 8


def field_batch_writer(target: str):
    """A ``foreachBatch`` function that registers the fields of a batch's documents, however deep they are."""
    def write(batch: DataFrame, batch_id: int) -> None:
        levels = FIELD_LEVELS
        while True:
            write_batch(feed_fields.document_fields(batch, levels), target, batch_id)
            if read_batches(batch.sparkSession, target, f"{feed_fields.REGISTRY}, batch_id bigint").where(
                    (F.col("batch_id") == batch_id) & F.col("json_type").isNull()).isEmpty():
                return
            levels *= 2
    return write


def register_fields(spark: SparkSession, records: DataFrame, work_dir: str, until_caught_up: bool = True) -> DataFrame:
    """Add the fields of the log's new records to the registry below ``work_dir``; returns the whole registry."""
    target, checkpoint = ingest.landing_paths(work_dir, "fields")
    start_batches(records, checkpoint, field_batch_writer(target), until_caught_up)
    return feed_fields.merged_fields(read_batches(spark, target, f"{feed_fields.REGISTRY}, batch_id bigint"))
