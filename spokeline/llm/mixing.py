"""Mix sources to target weights, cut at each source's exact budget of words.

Documents get hash-random keys. Within each source they are put in key order,
dealt into key ranges, and given the number of words before them: a sum over
ranges plus a sum within the range, so that no task holds a whole source. The
mix takes whole passes over a source while its budget lasts, then documents in
key order until the budget is used up, the last one in part.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.llm.storage import written
from spokeline.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_PASSES = 2.0
WORD = r"[^\x20\x09-\x0D]+"


def share_out(sizes: DataFrame, share: float = SHARE, most: float = MOST_PASSES,
              weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Each source's target: ``share`` of all words by weight, at most ``most`` times its size.

    What a source can't take goes to the others by weight. The sources that
    reach their limit are those with the lowest limit per weight, so one
    ordered pass finds them. Sources take the weights in turn, by code point,
    null last.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * F.lit(most))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", level)
    full = F.col("limit") <= F.col("weight") * F.col("level")
    # The first source below its limit sets the level for all that follow.
    common = F.min(F.when(~full, F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    return rows.select("source", "source_size", F.when(full, F.col("limit")).otherwise(
        F.col("weight") * F.coalesce(common, F.col("level"))).alias("target"))


def mix_sources(documents: DataFrame, share: float = SHARE, most: float = MOST_PASSES, weights: tuple[int, ...] = WEIGHTS,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How many words the mix takes of each document.

    Returns doc_id, size (words, that is runs of anything but ASCII white
    space), source, source_size, target, taken (repeats counted) and checksum
    (of the text, which tells rows apart that repeat an id). Null text has no
    words; null is a source of its own. Reruns give the same result, whatever
    the order of the rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = written(documents.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), F.xxhash64(text).alias("checksum"))
        .withColumn("key", F.xxhash64("doc_id", "checksum")), "mix-keys")
    # About as many ranges as each then has rows, so neither the ranges nor their rows pile up.
    ranges = max(1, math.isqrt(rows.count()))
    rows = rows.withColumn("range", F.floor((F.col("key") / F.lit(2.0**64) + 0.5) * ranges).cast("int"))
    sums = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = share_out(sums.groupBy("source").agg(F.sum("words").alias("source_size")), share, most, weights)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    inside = (Window.partitionBy("source", "range").orderBy("key", F.asc_nulls_last("doc_id"), "checksum")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = offsets.alias("o").join(targets.alias("t"), F.expr("o.source <=> t.source")).select(
        "o.source", "range", "offset", "source_size", "target")
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("r").join(
        offsets.alias("o"), F.expr("r.source <=> o.source and r.range = o.range"))
    budget = F.round("target").cast("long")
    passes = F.floor(budget / F.greatest("source_size", F.lit(1)))
    rest = budget - passes * F.col("source_size") - F.col("offset") - F.col("inside")
    return placed.select("doc_id", "size", "r.source", "source_size", "target", (
        passes * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).cast("long").alias("taken"), "checksum")


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its word number ``count``."""
    gaps = F.regexp_extract_all(text, F.lit(rf"([\x20\x09-\x0D]*{WORD})"), F.lit(1))
    return F.array_join(F.slice(gaps, F.lit(1), count), "")


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with their own columns: repeated as often as taken, the last one of a source cut.

    Documents without words use up no budget and stay once.
    """
    taken = mix_sources(documents, **options).where("taken > 0 or size = 0").select(
        F.col("doc_id").alias("_id"), F.col("checksum").alias("_checksum"), F.col("size").alias("_size"),
        F.col("taken").alias("_taken"))
    # Rows equal in id and text take equal amounts but for the one that is cut; number them to pair them up.
    turn = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(*by))
    taken = taken.withColumn("_turn", F.row_number().over(
        Window.partitionBy("_id", "_checksum").orderBy(F.desc("_taken"))))
    rows = documents.withColumn("_key", F.xxhash64(F.coalesce("text", F.lit("")))).withColumn("_row", turn("doc_id", "_key"))
    joined = rows.join(taken, F.expr("doc_id <=> _id and _key = _checksum and _row = _turn"))
    times = F.when(F.col("_size") == 0, 1).otherwise(F.ceil(F.col("_taken") / F.col("_size"))).cast("int")
    copies = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), times)))
    words = F.least(F.col("_size"), F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")).cast("int")
    text = F.when(words == F.col("_size"), F.col("text")).otherwise(first_words(F.col("text"), words))
    return copies.withColumn("text", text).select(*documents.columns)


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all documents takes, with weights 5, 2 and 1 and half as many words again as there are."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")
