"""Truck moves of bikes between stations to meet expected demand.

1. Expected demand: per station and hour of day, mean departures and
   arrivals per day over the trip history; summed over the next ``horizon``
   hours from the station's latest report, the expected net outflow.
2. Each station wants its expected net outflow plus a safety stock, within
   its capacity; bikes above that (plus a slack) are surplus, bikes short
   of it are a deficit.
3. Within each region, surplus and deficit stations are laid end to end on
   a common axis (cumulative sums, ordered west to east), and a move is the
   overlap of a surplus interval with a deficit interval. Every station
   gives at most its surplus, receives at most its deficit, and the region
   moves min(total surplus, total deficit) bikes in at most
   (surplus stations + deficit stations) moves.

All steps are aggregations and joins on per-station rows, whose count is
bounded by the network, not by the trip history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions.geo import haversine


def hourly_rates(trips: DataFrame) -> DataFrame:
    """(station_id, h, dep, arr): mean departures and arrivals per day in each hour of day."""
    days = (trips.where(F.col("starttime").isNotNull())
            .select(F.datediff(F.max(F.to_date("starttime")), F.min(F.to_date("starttime"))) + 1).scalar())
    events = trips.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.hour("starttime").alias("h"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"), F.hour("stoptime").alias("h"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")))))
    counts = (events.where(F.col("station_id").isNotNull() & F.col("h").isNotNull())
              .groupBy("station_id", "h").agg(F.sum("dep").alias("dep"), F.sum("arr").alias("arr")))
    return counts.select("station_id", "h", (F.col("dep") / days).alias("dep"), (F.col("arr") / days).alias("arr"))


def station_needs(stations: DataFrame, rates: DataFrame, horizon: int = 3,
                  safety: int = 2, slack: int = 2) -> DataFrame:
    """Per station: surplus (> 0) or deficit (< 0) bikes over the coming ``horizon`` hours.

    ``stations`` has station_id, legacy_id, region_id, latitude, longitude,
    capacity, num_bikes_available and max_last_updated.
    """
    start_hour = F.hour("max_last_updated")
    ahead = stations.select("*", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("_k"))
    ahead = ahead.withColumn("h", ((start_hour + F.col("_k")) % 24).cast("int"))
    outflow = (ahead.join(rates.withColumnRenamed("station_id", "legacy_id"), ["legacy_id", "h"], "left")
               .groupBy("station_id").agg(F.sum(F.coalesce(F.col("dep"), F.lit(0.0))
                                                - F.coalesce(F.col("arr"), F.lit(0.0))).alias("net_out")))
    want = F.least(F.greatest(F.ceil(F.col("net_out")) + safety, F.lit(0)),
                   F.coalesce(F.col("capacity"), F.lit(1 << 30)))
    bikes = F.coalesce(F.col("num_bikes_available"), F.lit(0))
    balance = (F.when(bikes > want + slack, bikes - want - slack)
               .when(bikes < want, bikes - want).otherwise(F.lit(0)))
    return stations.join(outflow, "station_id", "left").select(
        "station_id", "region_id", "latitude", "longitude", balance.cast("bigint").alias("balance"))


def _intervals(side: DataFrame, amount: str) -> DataFrame:
    order = Window.partitionBy("region_id").orderBy("longitude", "latitude", "station_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return side.withColumn("_hi", F.sum(amount).over(order)).withColumn("_lo", F.col("_hi") - F.col(amount))


def plan_moves(needs: DataFrame) -> DataFrame:
    """Moves (region_id, from, to, bikes, distance_km) balancing surplus against deficit per region."""
    give = _intervals(needs.where(F.col("balance") > 0).withColumn("amount", F.col("balance")), "amount")
    take = _intervals(needs.where(F.col("balance") < 0).withColumn("amount", -F.col("balance")), "amount")
    g = give.select("region_id", F.col("station_id").alias("from_station_id"),
                    F.col("latitude").alias("from_latitude"), F.col("longitude").alias("from_longitude"),
                    F.col("_lo").alias("g_lo"), F.col("_hi").alias("g_hi"))
    t = take.select(F.col("region_id").alias("t_region"), F.col("station_id").alias("to_station_id"),
                    F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude"),
                    F.col("_lo").alias("t_lo"), F.col("_hi").alias("t_hi"))
    overlap = F.least("g_hi", "t_hi") - F.greatest("g_lo", "t_lo")
    pairs = g.join(t, g.region_id.eqNullSafe(t.t_region) & (F.col("g_lo") < F.col("t_hi"))
                   & (F.col("t_lo") < F.col("g_hi")))
    return pairs.select(
        "region_id", "from_station_id", "to_station_id", overlap.cast("bigint").alias("bikes"),
        haversine(F.col("from_latitude"), F.col("from_longitude"),
                  F.col("to_latitude"), F.col("to_longitude")).alias("distance_km")).where(F.col("bikes") > 0)
