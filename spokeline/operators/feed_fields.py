"""Which fields and JSON types feed documents carry, whatever their depth.

Documents are walked inside the JVM as VARIANT values. Each step opens the
objects and arrays that the step before found, one row for each value, so all
levels are one pass over the records. Repeats within a record are dropped
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline import schemas as S
from spokeline.operators.feed_audit import ENVELOPE_KINDS, only_document

REGISTRY = ("topic string, path string, json_type string, declared boolean, records bigint, first_seen timestamp, "
            "last_seen timestamp")


def _scalar_type(value: Column) -> Column:
    name = F.schema_of_variant(value)
    return (F.when(name == "VOID", "null").when(name == "BOOLEAN", "boolean")
            .when(name.isin("BIGINT", "DOUBLE", "FLOAT") | name.startswith("DECIMAL"), "number").otherwise("string"))


def _node(path: Column, json_type: Column, place: Column, declared: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), json_type.alias("json_type"), place.alias("place"), declared.alias("declared"),
                    value.alias("value"))


def _members(topic: Column, place: Column, declared: Column, path: Column, value: Column) -> Column:
    """The values of an object, each with its path and whether the topic's schema declares it."""
    fields = F.when(topic == S.STATUS_TOPIC, F.array(*map(F.lit, S.STATUS_FIELDS))).otherwise(
        F.array(*map(F.lit, S.INFO_FIELDS)))

    def member(entry: Column) -> Column:
        key = entry["key"]
        known = (F.when(place == "document", key.isin(*ENVELOPE_KINDS)).when(place == "data", key == "stations")
                 .when(place == "station", F.array_contains(fields, key)).otherwise(declared))
        inside = (F.when((place == "document") & (key == "data"), "data")
                  .when((place == "data") & (key == "stations"), "station").otherwise("field"))
        return _node(F.concat(path, key), F.lit(None).cast("string"), inside, known, entry["value"])

    return F.transform(F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")), member)


def _opened(topic: Column, node: Column) -> Column:
    """The node with its type, and what it holds; a node that has its type already is left alone."""
    value, path = node["value"], node["path"]
    members = _members(topic, node["place"], node["declared"], F.concat(path, F.lit(".")), value)
    elements = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda e: _node(
        F.concat(path, F.lit("[]")), F.lit(None).cast("string"), node["place"], node["declared"], e))
    typed = lambda name: F.array(_node(path, name, node["place"], node["declared"], F.lit(None).cast("variant")))
    return (F.when(node["json_type"].isNotNull(), F.array(node))
            .when(members.isNotNull(), F.concat(typed(F.lit("object")), members))
            .when(elements.isNotNull(), F.concat(typed(F.lit("array")), elements))
            .otherwise(typed(_scalar_type(value))))


def document_fields(messages: DataFrame, levels: int) -> DataFrame:
    """Per topic, path and JSON type: the records that hold it, when first and last, and whether it is declared.

    Only records whose value is one JSON object count. Values below ``levels``
    have a null type: a sign to look deeper.
    """
    document = only_document(F.col("value").cast("string"))
    rows = messages.select(F.monotonically_increasing_id().alias("record"), "topic", "timestamp", document.alias("document"))
    first = _members(F.col("topic"), F.lit("document"), F.lit(False), F.lit(""), F.col("document"))
    rows = rows.select("record", "topic", "timestamp", F.explode(first).alias("node"))
    for _ in range(levels):
        rows = rows.select("record", "topic", "timestamp", F.explode(_opened(F.col("topic"), F.col("node"))).alias("node"))
    once = rows.select("record", "topic", "timestamp", "node.path", "node.json_type", "node.declared").distinct()
    return once.groupBy("topic", "path", "json_type").agg(
        F.bool_or("declared").alias("declared"), F.count("*").alias("records"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))


def merged_fields(registry: DataFrame) -> DataFrame:
    """One row per topic, path and JSON type from the rows of several runs."""
    return registry.groupBy("topic", "path", "json_type").agg(
        F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.bool_or("declared").alias("declared"))
