"""Connected components of a graph given as pairs, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.storage import written


def contract(pairs: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the least node next to it."""
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else (
        pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    linked = both.join(least, "a")
    out = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger else (
        linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
        .unionByName(least.select("a", F.col("least").alias("b"))))
    return out.where("a != b").distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Each node of the pairs (columns a and b) with the least node it is connected to: node, root.

    Every round maps the pairs to stars around smaller nodes; it ends when a
    round changes nothing, which means that each component is one star.
    """
    def digest(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    pairs = written(pairs.select("a", "b").where("a != b").distinct(), "links")
    before = None
    while (now := digest(pairs)) != before:
        before = now
        pairs = written(contract(contract(pairs, True), False), "links")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        pairs.select("b", F.col("b").alias("c")).distinct().toDF("node", "root"))
