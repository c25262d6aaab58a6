"""Quality reports on raw trips: time anomalies, repeats, key collisions, names, positions.

Each report aggregates first (per distinct row, spelling or position), so
per-station steps only see the reduced rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions.geo import EARTH_RADIUS_M, haversine, is_usable_position
from spokeline.operators.models import TRIP_KEY_FIELDS, TRIP_RENAMES
from spokeline.schemas import RAW_TRIP_COLUMNS

DAY_SECONDS = 86400


def elapsed_seconds(start: Column, stop: Column) -> Column:
    """Whole seconds from start to stop, rounded toward zero."""
    micros = F.unix_micros(stop.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return (micros / F.lit(1_000_000)).cast("bigint")


def time_anomalies(trips: DataFrame) -> DataFrame:
    """Raw trips whose duration or times are missing, impossible or inconsistent; first reason wins."""
    d, start, stop = F.col("tripduration"), F.col("starttime"), F.col("stoptime")
    anomaly = (F.when(d.isNull(), "missing_duration")
               .when(start.isNull() | stop.isNull(), "missing_time")
               .when(stop < start, "stop_before_start")
               .when(d <= 0, "non_positive")
               .when(d > DAY_SECONDS, "over_one_day")
               .when(F.abs(d - elapsed_seconds(start, stop)) > 1, "mismatch"))
    return (trips.select("starttime", "stoptime", "tripduration", "bikeid", "start_station_id",
                         anomaly.alias("anomaly"))
            .where(F.col("anomaly").isNotNull()))


def exact_duplicates(trips: DataFrame) -> DataFrame:
    """Distinct raw rows that occur two or more times, with their copy counts."""
    return (trips.groupBy(*RAW_TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def key_collisions(trips: DataFrame) -> DataFrame:
    """Groups of staged trips sharing the eight key fields: rows and distinct full rows.

    Rows first fold to distinct full rows with counts; the key grouping then
    sums those, so no group's rows are ever collected.
    """
    raw_key = [next((raw for raw, new in TRIP_RENAMES.items() if new == f), f) for f in TRIP_KEY_FIELDS]
    distinct_rows = (trips.where(F.col("bikeid").isNotNull())
                     .groupBy(*RAW_TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("_n")))
    grouped = (distinct_rows.groupBy(*raw_key)
               .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
               .where(F.col("rows") >= 2))
    return grouped.select(*[F.col(r).alias(n) for r, n in zip(raw_key, TRIP_KEY_FIELDS)],
                          "rows", "distinct_rows")


def fold_name(name: Column) -> Column:
    """A spelling lower-cased, trimmed, with inner white space collapsed."""
    return F.lower(F.trim(F.regexp_replace(name, r"\s+", " ")))


def _sides(trips: DataFrame, fields: list[str]) -> DataFrame:
    """Start and end side of every trip as rows of (station_id, *fields), from one scan."""
    def side(prefix: str) -> Column:
        return F.struct(F.col(f"{prefix}_station_id").alias("station_id"),
                        *[F.col(f"{prefix}_station_{f}").alias(f) for f in fields])
    return trips.select(F.inline(F.array(side("start"), side("end"))))


def name_variants(trips: DataFrame) -> DataFrame:
    """Stations spelled more than one way, with each spelling's uses and a folded-match flag."""
    spellings = (_sides(trips, ["name"])
                 .where(F.col("station_id").isNotNull() & F.col("name").isNotNull())
                 .groupBy("station_id", "name").agg(F.count(F.lit(1)).alias("rows")))
    per_station = Window.partitionBy("station_id")
    per_fold = Window.partitionBy("station_id", "_folded")
    return (spellings.withColumn("_folded", fold_name(F.col("name")))
            .withColumn("_spellings", F.count(F.lit(1)).over(per_station))
            .withColumn("_same", F.count(F.lit(1)).over(per_fold))
            .where(F.col("_spellings") >= 2)
            .select("station_id", "name", "rows", (F.col("_same") >= 2).alias("same_folded")))


def _positions(trips: DataFrame) -> DataFrame:
    """Each station's distinct usable positions, with their uses."""
    return (_sides(trips, ["latitude", "longitude"])
            .where(F.col("station_id").isNotNull()
                   & is_usable_position(F.col("latitude"), F.col("longitude")))
            .groupBy("station_id", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n")))


def _most_used(positions: DataFrame) -> DataFrame:
    usual = positions.groupBy("station_id").agg(
        F.max(F.struct("n", (-F.col("latitude")).alias("nlat"), (-F.col("longitude")).alias("nlon")))
        .alias("u"), F.count(F.lit(1)).alias("positions"))
    return usual.select("station_id", (-F.col("u.nlat")).alias("usual_latitude"),
                        (-F.col("u.nlon")).alias("usual_longitude"), "positions")


def usual_positions(trips: DataFrame) -> DataFrame:
    """Per station: its most used position (ties: the smallest), and the number of distinct ones."""
    return _most_used(_positions(trips))


def usual_names(trips: DataFrame) -> DataFrame:
    """Per station: its most used name, compared exactly (ties: the greatest)."""
    names = (_sides(trips, ["name"]).where(F.col("station_id").isNotNull() & F.col("name").isNotNull())
             .groupBy("station_id", "name").agg(F.count(F.lit(1)).alias("n")))
    return names.groupBy("station_id").agg(F.max(F.struct("n", "name")).alias("u")).select(
        "station_id", F.col("u.name").alias("usual_name"))


def coordinate_drift(trips: DataFrame) -> DataFrame:
    """Per station: its most used position, distinct positions, and the farthest one from it (m)."""
    positions = _positions(trips)
    dist = haversine(F.col("usual_latitude"), F.col("usual_longitude"),
                     F.col("latitude"), F.col("longitude"), EARTH_RADIUS_M)
    return (positions.join(_most_used(positions), "station_id")
            .groupBy("station_id", "usual_latitude", "usual_longitude", "positions")
            .agg(F.max(dist).alias("spread_m")))
