"""The ride history repaired, and the station stock that it implies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.operators import quality
from spokeline.operators.trip_quality import usual_names, usual_positions
from spokeline.schemas import RAW_TRIP_COLUMNS


def usual_stations(trips: DataFrame) -> DataFrame:
    """One row per station id: its usual name and position, null where no ride has a usable one."""
    return usual_names(trips).join(usual_positions(trips), "station_id", "full").select(
        "station_id", "usual_name", "usual_latitude", "usual_longitude")


def accepted_spelling(value: Column, accepted: tuple[str, ...]) -> Column:
    """The accepted value that ``value`` equals apart from case and outer spaces, else ``value`` itself."""
    folded = F.lower(F.trim(value))
    return F.coalesce(*[F.when(folded == a.lower(), F.lit(a)) for a in accepted], value)


def repair_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Raw trips with each station's usual name and position, and accepted spellings of rider types.

    ``stations`` is ``usual_stations`` of the whole history. What it leaves
    null, and sides without a station id, keep the row's own value.
    """
    for side in ("start", "end"):
        known = stations.select(F.col("station_id").alias(f"{side}_station_id"), F.col("usual_name").alias("_name"),
                                F.col("usual_latitude").alias("_latitude"), F.col("usual_longitude").alias("_longitude"))
        trips = trips.join(known, f"{side}_station_id", "left").withColumns(
            {f"{side}_station_{f}": F.coalesce(f"_{f}", f"{side}_station_{f}") for f in ("name", "latitude", "longitude")}
        ).drop("_name", "_latitude", "_longitude")
    return trips.withColumns({
        "membership_type": accepted_spelling(F.col("membership_type"), quality.MEMBERSHIP_TYPES),
        "usertype": accepted_spelling(F.col("usertype"), quality.USER_TYPES)}).select(*RAW_TRIP_COLUMNS)


def failed_checks(trips: DataFrame) -> Column:
    """Names of the checks that a repaired trip fails, as an array."""
    checks = {
        "missing_bike": F.col("bikeid").isNull(),
        "missing_duration": F.col("tripduration").isNull(),
        "duration_below_1": F.col("tripduration") < 1,
        "unknown_membership_type": quality.accepted_violation(trips, "membership_type", quality.MEMBERSHIP_TYPES),
        "unknown_usertype": quality.accepted_violation(trips, "usertype", quality.USER_TYPES),
        "unknown_gender": quality.accepted_violation(trips, "gender", quality.GENDERS),
    }
    return F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()]))


def distinct_with_copies(trips: DataFrame) -> DataFrame:
    """Each distinct trip once, with the number of rows it stands for."""
    return trips.groupBy(*RAW_TRIP_COLUMNS).agg(F.count("*").alias("copies"))


def station_stock(trips: DataFrame) -> DataFrame:
    """Bikes standing at each station at the end of each day, as the rides before it tell.

    A bike stands where its latest ride ended, from the day that ride was over
    until the day it leaves again. ``idle_bikes`` are those not ridden that
    day. Each ride that decides a day's end opens and closes one stay, so the
    work grows with the rides and with the result, not with bikes times days.
    """
    rides = trips.where(F.col("bikeid").isNotNull() & F.col("starttime").isNotNull())
    last_day = rides.agg(F.max(F.to_date("starttime"))).scalar()
    deciding = rides.groupBy("bikeid", F.to_date("starttime").alias("day")).agg(
        F.max(F.struct("starttime", "stoptime", "end_station_id")).alias("ride"))
    leaves = F.lead("day").over(Window.partitionBy("bikeid").orderBy("day"))
    # A ride that is over at midnight sharp is over on the day before.
    over = F.to_date(F.col("ride.stoptime") - F.expr("INTERVAL 1 MICROSECOND"))
    stays = (deciding.select("day", "ride", leaves.alias("leaves"))
             .where(F.col("ride.end_station_id").isNotNull() & F.col("ride.stoptime").isNotNull())
             .select(F.col("ride.end_station_id").alias("station_id"), F.greatest("day", over).alias("since"),
                     F.greatest(F.date_add("day", 1), over).alias("idle_since"),
                     F.coalesce("leaves", F.date_add(last_day, 1)).alias("until"))
             .where("since < until"))

    def change(day: str, bikes: int, idle: int) -> Column:
        return F.struct(F.col(day).alias("day"), F.lit(bikes).alias("bikes"), F.lit(idle).alias("idle"))

    changes = (stays.select("station_id", F.inline(F.array(change("since", 1, 0), change("idle_since", 0, 1), change("until", -1, -1))))
               .groupBy("station_id", "day").agg(F.sum("bikes").alias("bikes"), F.sum("idle").alias("idle")))
    by_day = Window.partitionBy("station_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = changes.select("station_id", "day", F.lead("day").over(by_day).alias("next"),
                            F.sum("bikes").over(so_far).alias("bikes"), F.sum("idle").over(so_far).alias("idle_bikes"))
    return levels.where("bikes > 0").select(
        "station_id", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"), "bikes", "idle_bikes")
