"""Feed audit jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.config import in_utc, new_work_dir
from spokeline.operators import feed_audit as audit
from spokeline.plans.feeds import status_backfill_rows
from spokeline.sources import tables
from spokeline.streaming import ingest, layers


def feed_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets missing between present offsets of each topic partition."""
    return audit.offset_gaps(tables.feed_messages(spark, folder))


FEED_OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM feed_messages),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" AS after_offset, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""


def duplicate_feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads delivered more than once per topic, with copy counts."""
    return audit.duplicate_messages(tables.feed_messages(spark, folder))


DUPLICATE_FEED_MESSAGES_SQL = """
SELECT topic, arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset,
       count(*) AS copies, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM feed_messages WHERE value IS NOT NULL
GROUP BY topic, value HAVING count(*) >= 2
"""


@in_utc
def feed_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and hour: records, mean and greatest lag, and late arrivals."""
    return audit.delivery_lag(tables.feed_messages(spark, folder))


@in_utc
def late_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Status records whose window had closed when they arrived."""
    return audit.late_status_records(tables.feed_messages(spark, folder))


def feed_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Records set aside with the first reason they fail to parse cleanly, in their own table.

    The dead letters are written to a table of their own (partitioned by
    topic) and returned as read back; ``audit.clean_records`` gives the
    records that pass, for the ingest jobs.
    """
    target = new_work_dir(spark, "dead-letters")
    letters = audit.dead_letters(tables.feed_messages(spark, folder))
    letters.write.partitionBy("topic").parquet(target)
    return spark.read.schema(letters.schema).parquet(target).select("topic", "partition", "offset", "timestamp", "reason", "value")


@in_utc
def landed_status_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per window: rows that the landed status table lacks, holds without cause, or holds more than once."""
    messages = tables.feed_messages(spark, folder)
    return audit.audit_landed_status(messages, status_backfill_rows(messages), tables.status_history(spark, folder))


@in_utc
def feed_schema_registry(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Every field and JSON type of the feed documents, with when it was seen.

    ``work_dir`` holds the registry; a later run adds the records that it has
    not seen yet.
    """
    records = ingest.read_feed_stream(spark, tables.table_source(spark, folder, "feed_messages"))
    return layers.register_fields(spark, records, work_dir or new_work_dir(spark, "feed-fields"))
