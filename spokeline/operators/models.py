"""The star-schema models: staged trips, staged plans, station dimension, trip fact.

Staging is a narrow transformation (no shuffle). The station dimension is an
aggregation per station id; the fact is the staged trips priced under each
plan row of the current pricing extract, a broadcast of a size-checked side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeline.functions.fares import cents_to_amount, fare_cents_from_units, fare_units
from spokeline.functions.keys import surrogate_key
from spokeline.schemas import PLAN_COLUMNS

TRIP_RENAMES = {
    "tripduration": "trip_duration",
    "starttime": "start_time",
    "stoptime": "stop_time",
    "bikeid": "bike_id",
    "usertype": "user_type",
}

# Ride fields that make up the trip key, in key order (staged names).
TRIP_KEY_FIELDS = ["start_time", "stop_time", "start_station_id", "end_station_id",
                   "bike_id", "user_type", "birth_year", "gender"]

STAGED_TRIP_COLUMNS = [
    "trip_key", "trip_duration", "start_time", "stop_time",
    "start_station_id", "start_station_name", "start_station_latitude", "start_station_longitude",
    "end_station_id", "end_station_name", "end_station_latitude", "end_station_longitude",
    "bike_id", "membership_type", "user_type", "birth_year", "gender",
]

FACT_COLUMNS = ["trip_key", "trip_duration", "start_time", "stop_time", "start_station_id",
                "end_station_id", "bike_id", "membership_type", "user_type", "birth_year", "gender"]

PAY_AS_YOU_GO = "Pay As You Go"

# Plan rows that a task holds at once while it prices trips; an extract holds about a dozen.
PLANS_PER_BLOCK = 100_000


def rides_with_bike(raw_trips: DataFrame) -> DataFrame:
    """Raw trips that name a bike: the only cleaning staging does."""
    return raw_trips.where(F.col("bikeid").isNotNull())


def stage_trips(raw_trips: DataFrame) -> DataFrame:
    """Staged trips: rides with a bike, five columns renamed, keyed first.

    Repeats and zero durations stay; the key is not unique and is never
    used to deduplicate.
    """
    renamed = rides_with_bike(raw_trips).withColumnsRenamed(TRIP_RENAMES)
    keyed = renamed.withColumn("trip_key", surrogate_key(renamed, TRIP_KEY_FIELDS))
    return keyed.select(*STAGED_TRIP_COLUMNS)


def latest_extract(plans: DataFrame) -> DataFrame:
    """Plan rows of the most recent extract (greatest ``loaded_on``), all of them."""
    latest = plans.select(F.max("loaded_on").alias("_latest"))
    return (plans.join(F.broadcast(latest), F.col("loaded_on") == F.col("_latest"), "left_semi"))


def stage_plans(plans: DataFrame) -> DataFrame:
    """Staged plans: the eight plan columns of the current extract, as they are."""
    return latest_extract(plans).select(*PLAN_COLUMNS)


def pay_as_you_go(plans: DataFrame) -> DataFrame:
    """At most one row: the pay-as-you-go terms of the current extract.

    Repeated rows count once; should the extract hold several different
    rows of that name, the one with the latest ``curr_date`` (then greatest
    ``plan_id``) is taken.
    """
    rows = latest_extract(plans).where(F.col("name") == PAY_AS_YOU_GO)
    best = rows.agg(F.max(F.struct("curr_date", "plan_id", "price", "price_per_min")).alias("p"))
    return best.where(F.col("p").isNotNull()).select("p.plan_id", "p.price", "p.price_per_min")


def _endpoint(side: str) -> Column:
    return F.struct(
        F.lit(side == "start").alias("is_start"),
        F.col(f"{side}_station_id").alias("station_id"),
        F.col(f"{side}_station_name").alias("name"),
        F.col(f"{side}_station_latitude").alias("latitude"),
        F.col(f"{side}_station_longitude").alias("longitude"),
    )


def station_dimension(staged_trips: DataFrame) -> DataFrame:
    """One row per trip station id: name, latitude and longitude.

    Semantics: every start tuple of a station is paired with every end tuple
    of it (a one-sided station keeps its tuples unpaired); in a pair each
    column takes the start value, or the end value when the start value is
    null; each column is then the greatest over the pairs, independently.

    The pairs are never materialised. Per column, the greatest over pairs is
    the greatest start value, joined by the greatest end value only when some
    start tuple is null in that column (or the station has no start side).
    So one scan emits both endpoints; a hash-aggregated ``distinct`` reduces
    them to the few spellings and positions of each station (partial
    aggregation runs before the shuffle, so the busiest station costs one
    row per variant and task), and a small aggregation per station id gives
    the answer. String maxima need a sort-based aggregate, which thus only
    sorts the distinct variants, never the trips. The explicit repartition on
    the station id stands where the aggregation's own exchange would be, and
    keeps the optimizer from folding the ``distinct`` into the maxima.
    """
    ends = (staged_trips
            .select(F.inline(F.array(_endpoint("start"), _endpoint("end"))))
            .where(F.col("station_id").isNotNull())
            .distinct()
            .repartition("station_id"))
    s, e = F.col("is_start"), ~F.col("is_start")
    aggs = [F.max(s.cast("int")).alias("has_s"), F.max(e.cast("int")).alias("has_e")]
    for c in ("name", "latitude", "longitude"):
        aggs += [
            F.max(F.when(s, F.col(c))).alias(f"s_{c}"),
            F.max((s & F.col(c).isNull()).cast("int")).alias(f"s_{c}_null"),
            F.max(F.when(e, F.col(c))).alias(f"e_{c}"),
        ]
    per_station = ends.groupBy("station_id").agg(*aggs)

    def pick(c: str) -> Column:
        from_pairs = F.greatest(F.col(f"s_{c}"),
                                F.when(F.col(f"s_{c}_null") == 1, F.col(f"e_{c}")))
        return (F.when(F.col("has_e") == 0, F.col(f"s_{c}"))
                .when(F.col("has_s") == 0, F.col(f"e_{c}"))
                .otherwise(from_pairs).alias(c))

    return per_station.select("station_id", pick("name"), pick("latitude"), pick("longitude"))


def plan_blocks(plan_rows: DataFrame, block_rows: int = PLANS_PER_BLOCK) -> list[Column]:
    """Plan rows as array values of about ``block_rows`` structs each: one for any usual extract, at least one."""
    blocks = max(1, -(-plan_rows.count() // block_rows))
    block = F.pmod(F.xxhash64(*plan_rows.columns), F.lit(blocks))
    return [plan_rows.where(block == number).select(F.collect_list(F.struct(*plan_rows.columns))).scalar()
            for number in range(blocks)]


def trip_facts(staged_trips: DataFrame, plans: DataFrame, with_plan_id: bool = False,
               block_rows: int = PLANS_PER_BLOCK) -> DataFrame:
    """Every staged trip priced under every plan row of the current extract.

    The fact grain is (trip, plan row): with n plan rows each trip appears n
    times, and with no plan rows the fact is empty. The plan side is one
    extract of the plan catalogue: its terms become an array value (a scalar
    subquery, computed once) and each trip row expands over it; an extract of
    more than ``block_rows`` rows takes several such passes. There is no join: trips stream through without a
    shuffle, and per-trip work (the key) runs once per trip rather than once
    per (trip, plan) pair, which a nested-loop join would not guarantee.
    """
    fee60, rate = fare_units(F.col("price"), F.col("price_per_min"))
    plan_rows = latest_extract(plans).select(
        fee60.alias("_fee60"), rate.alias("_rate"), F.col("plan_id").alias("_plan_id"))
    priced = reduce(DataFrame.unionAll, [staged_trips.select(*FACT_COLUMNS, F.inline(terms))
                                         for terms in plan_blocks(plan_rows, block_rows)])
    cols = [F.col(c) for c in FACT_COLUMNS]
    cents = fare_cents_from_units(F.col("_fee60"), F.col("_rate"), F.col("trip_duration"))
    cols.append(cents_to_amount(cents, 16).alias("trip_amount"))
    if with_plan_id:
        cols.append(F.col("_plan_id").alias("plan_id"))
    return priced.select(*cols)
