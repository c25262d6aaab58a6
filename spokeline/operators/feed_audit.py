"""Audits of the message log: gaps, repeats, delivery lag, lateness and dead letters.

Orderings within a topic partition (offset gaps, running maxima) are split
into fixed offset buckets: each bucket is ordered on its own, and only one
summary row per bucket is carried across buckets, so a busy partition never
has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeline import schemas as S
from spokeline.functions.barriers import evaluated_once

OFFSET_BUCKET = 1 << 20
PARTITION_KEYS = ["topic", "partition"]


def _bucket() -> Column:
    return F.floor(F.col("offset") / F.lit(OFFSET_BUCKET)).cast("bigint").alias("_bucket")


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Missing offsets between consecutive present offsets of each topic partition."""
    offs = messages.select("topic", "partition", "offset", _bucket()).distinct()
    in_bucket = Window.partitionBy(*PARTITION_KEYS, "_bucket").orderBy("offset")
    inner = (offs.withColumn("_next", F.lead("offset").over(in_bucket))
             .select("topic", "partition", F.col("offset").alias("after_offset"), "_next"))
    per_bucket = offs.groupBy(*PARTITION_KEYS, "_bucket").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    across = Window.partitionBy(*PARTITION_KEYS).orderBy("_bucket")
    boundary = (per_bucket.withColumn("_next", F.lead("_lo").over(across))
                .select("topic", "partition", F.col("_hi").alias("after_offset"), "_next"))
    pairs = inner.where(F.col("_next").isNotNull()).unionByName(boundary.where(F.col("_next").isNotNull()))
    return (pairs.where(F.col("_next") > F.col("after_offset") + 1)
            .select("topic", "partition", "after_offset",
                    (F.col("_next") - F.col("after_offset") - 1).alias("missing")))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Payloads delivered two or more times per topic, with the first copy's position.

    Copies group on the SHA-256 digest and length of the payload, so the
    shuffle carries 40 bytes per record instead of the document itself.
    """
    keyed = messages.where(F.col("value").isNotNull()).select(
        "topic", F.sha2(F.col("value"), 256).alias("_digest"), F.length("value").alias("_len"),
        F.struct("timestamp", "partition", "offset").alias("_pos"), "timestamp")
    return (keyed.groupBy("topic", "_digest", "_len")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("_pos").alias("_first"),
                 F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))
            .where(F.col("copies") >= 2)
            .select("topic", F.col("_first.partition").alias("first_partition"),
                    F.col("_first.offset").alias("first_offset"), "copies",
                    "first_timestamp", "last_timestamp"))


def document_last_updated(value: Column) -> Column:
    """The document's ``last_updated`` when the value is one JSON document, and nothing more, with an integer there."""
    v = only_document(value.cast("string"))
    field = F.try_variant_get(v, "$.last_updated", "variant")
    return F.when(F.schema_of_variant(field) == "BIGINT", F.try_variant_get(field, "$", "bigint"))


def prior_max_timestamp(messages: DataFrame) -> DataFrame:
    """Each record (all its columns) with the greatest timestamp among earlier offsets of its partition."""
    rows = messages.withColumn("_bucket", _bucket())
    in_bucket = (Window.partitionBy(*PARTITION_KEYS, "_bucket").orderBy("offset")
                 .rowsBetween(Window.unboundedPreceding, -1))
    per_bucket = rows.groupBy(*PARTITION_KEYS, "_bucket").agg(F.max("timestamp").alias("_bmax"))
    earlier = (Window.partitionBy(*PARTITION_KEYS).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select(*PARTITION_KEYS, "_bucket", F.max("_bmax").over(earlier).alias("_carry"))
    return (rows.withColumn("_inner", F.max("timestamp").over(in_bucket))
            .join(carry, [*PARTITION_KEYS, "_bucket"], "left")
            .withColumn("prior_max", F.greatest("_inner", "_carry"))
            .drop("_inner", "_carry", "_bucket"))


def delivery_lag(messages: DataFrame, late_seconds: int = 30) -> DataFrame:
    """Per topic and UTC hour: records, document-to-log lag and records arriving late."""
    lagged = prior_max_timestamp(
        messages.select("topic", "partition", "offset", "timestamp",
                        document_last_updated(F.col("value")).alias("_lu")))
    lag = (F.unix_micros("timestamp") - F.col("_lu") * 1_000_000) / 1e6
    late = F.col("timestamp") < F.col("prior_max") - F.expr(f"INTERVAL {late_seconds} SECONDS")
    return (lagged.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"), F.avg(lag).alias("avg_lag_seconds"),
                 F.max(lag).alias("max_lag_seconds"),
                 F.count_if(F.coalesce(late, F.lit(False))).alias("late_records")))


def late_status_records(messages: DataFrame, window_minutes: int = 10,
                        watermark_seconds: int = 30) -> DataFrame:
    """Status records a watermarked ingest drops: their window closed before they arrived.

    Arrival order is offset order within a partition; the watermark a record
    meets is the greatest earlier timestamp of its partition less the delay,
    and the record is dropped when its window ends at or before it.
    """
    status = messages.where(F.col("topic") == S.STATUS_TOPIC)
    seen = prior_max_timestamp(status)
    window_start = F.window("timestamp", f"{window_minutes} minutes").start
    watermark = F.col("prior_max") - F.expr(f"INTERVAL {watermark_seconds} SECONDS")
    with_window = seen.select("topic", "partition", "offset", "timestamp",
                              window_start.alias("window_start"), watermark.alias("watermark"))
    closed = (F.col("window_start") + F.expr(f"INTERVAL {window_minutes} MINUTES")) <= F.col("watermark")
    return with_window.where(closed)


# Expected JSON type per declared field: integer, number, boolean, text,
# array of text, or object of text.
def _kinds(schema) -> dict[str, str]:
    out = {}
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, (T.IntegerType, T.LongType)):
            out[f.name] = "integer"
        elif isinstance(t, T.DoubleType):
            out[f.name] = "number"
        elif isinstance(t, T.BooleanType):
            out[f.name] = "boolean"
        elif isinstance(t, T.StringType):
            out[f.name] = "text"
        elif isinstance(t, T.ArrayType):
            out[f.name] = "text_array"
        elif isinstance(t, T.MapType):
            out[f.name] = "text_object"
    return out


ENVELOPE_KINDS = {"data": "object", "last_updated": "integer", "ttl": "integer", "version": "text"}


def _type_ok(value: Column, kind: Column) -> Column:
    """Whether a variant value is null or of the expected JSON kind (a string column)."""
    t = F.schema_of_variant(value)
    text_values = F.forall(F.map_values(F.try_variant_get(value, "$", "map<string,variant>")),
                           lambda e: F.schema_of_variant(e).isin("STRING", "VOID"))
    return (t == "VOID") | (
        F.when(kind == "integer", t == "BIGINT")
        .when(kind == "number", (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL"))
        .when(kind == "boolean", t == "BOOLEAN")
        .when(kind == "text", t == "STRING")
        .when(kind == "text_array", t.isin("ARRAY<STRING>", "ARRAY<VOID>"))
        .when(kind == "text_object", t.startswith("OBJECT") & text_values)
        .when(kind == "object", t.startswith("OBJECT"))
        .otherwise(F.lit(False)))


def _kind_map(kinds: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in kinds.items() for x in kv])


def _entries(obj: Column) -> Column:
    """Key/value entries of a JSON object held in a variant (null if not an object)."""
    return F.map_entries(F.try_variant_get(obj, "$", "map<string,variant>"))


def only_document(text: Column) -> Column:
    """The JSON value that is all of ``text`` (null if it isn't JSON or more follows), read as an array's only element."""
    found = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(found) == 1, F.element_at(found, 1))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Records that fail to parse cleanly, with the first failing reason.

    Reasons in order: empty, invalid_json, no_stations, unknown_field,
    wrong_type. JSON types are read from the parsed VARIANT, so a text
    ``"12"`` in an integer field is caught even though the ingest parser
    would only null it. Each document is parsed once; each object (the
    envelope, ``data`` and every station) is turned into its entries once,
    and every entry is checked against one lookup of its declared kind. The
    job is a single pass over the records, with no shuffle.
    """
    parsed = evaluated_once(messages.select("topic", "partition", "offset", "timestamp", "value"),
                            only_document(F.col("value").cast("string")), "_v")
    objects = parsed.select(
        "*",
        F.try_variant_get("_v", "$.data.stations", "array<variant>").alias("_stations"),
        _entries(F.col("_v")).alias("_envelope"),
        _entries(F.try_variant_get("_v", "$.data", "variant")).alias("_data"))
    with_entries = objects.withColumn("_st_entries", F.transform("_stations", lambda st: F.struct(
        F.schema_of_variant(st).alias("t"), _entries(st).alias("e"))))

    kinds = F.when(F.col("topic") == S.STATUS_TOPIC, _kind_map(_kinds(S.STATUS_STATION))).otherwise(
        _kind_map(_kinds(S.INFO_STATION)))
    envelope_kinds = _kind_map(ENVELOPE_KINDS)
    unknown = (F.exists("_envelope", lambda e: ~F.map_contains_key(envelope_kinds, e["key"]))
               | F.exists("_data", lambda e: e["key"] != "stations")
               | F.exists("_st_entries", lambda st: F.exists(
                   st["e"], lambda e: ~F.map_contains_key(kinds, e["key"]))))
    wrong = (F.exists("_envelope", lambda e: ~_type_ok(e["value"], envelope_kinds[e["key"]]))
             | F.exists("_st_entries", lambda st: (st["t"] != "VOID") & (
                 ~st["t"].startswith("OBJECT")
                 | F.exists(st["e"], lambda e: ~_type_ok(e["value"], kinds[e["key"]])))))
    not_object = ~F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    reason = (F.when(F.col("value").isNull(), "empty")
              .when(F.col("_v").isNull() | not_object, "invalid_json")
              .when(F.coalesce(F.size("_stations"), F.lit(0)) <= 0, "no_stations")
              .when(F.coalesce(unknown, F.lit(False)), "unknown_field")
              .when(F.coalesce(wrong, F.lit(False)), "wrong_type"))
    judged = evaluated_once(with_entries, reason, "reason")
    return (judged.where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "timestamp", "reason", "value"))


def clean_records(messages: DataFrame) -> DataFrame:
    """The records that pass every dead-letter check, for the ingest jobs."""
    bad = dead_letters(messages).select("topic", "partition", "offset")
    return messages.join(bad, ["topic", "partition", "offset"], "left_anti")


def audit_landed_status(messages: DataFrame, expected: DataFrame, landed: DataFrame) -> DataFrame:
    """Per window: how the landed status rows differ from those that the records give.

    ``expected`` and ``landed`` have the landed table's columns; all but the
    run date count, null equal to null. Both sides go through one aggregation
    that counts each distinct row, so repeats of a row meet before the
    shuffle. Windows without a status record are left out, since nothing says
    what they should hold.
    """
    columns = [c for c in S.LANDED_STATUS_COLUMNS if c != "batch_run_date"]
    windows = (messages.where(F.col("topic") == S.STATUS_TOPIC)
               .select(F.window("timestamp", "10 minutes").start.cast("timestamp_ntz").alias("window_start")).distinct())
    side = lambda rows, due, there: rows.select(*columns, F.lit(due).alias("due"), F.lit(there).alias("there"))
    rows = (side(expected, 1, 0).unionByName(side(landed, 0, 1)).groupBy(*columns)
            .agg(F.max("due").alias("due"), F.sum("there").alias("there")))
    counts = rows.groupBy("window_start").agg(
        F.sum("due").alias("expected"), F.sum("there").alias("landed"),
        F.count_if(F.expr("due = 1 and there = 0")).alias("missing"), F.count_if(F.col("due") == 0).alias("unexpected"),
        F.sum(F.greatest(F.col("there") - 1, F.lit(0))).alias("repeated"))
    return windows.join(counts, "window_start", "left").na.fill(0).select(
        "window_start", *[F.col(c).cast("bigint").alias(c) for c in ("expected", "landed", "missing", "unexpected", "repeated")])
