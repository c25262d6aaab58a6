"""Station availability reports over the landed status and information tables.

"Latest" picks are aggregations (the greatest struct of ordering keys and
values per station), so they partially aggregate before the shuffle instead
of sorting every row of a station's history in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.schemas import LANDED_STATUS_COLUMNS

LATEST_STATE_COLUMNS = ["station_id", "window_start", "legacy_id", "num_ebikes_available",
                        "num_bikes_available", "num_bikes_disabled", "is_installed", "is_renting",
                        "num_docks_available", "max_last_reported", "max_last_updated"]

INFO_ATTRIBUTES = ["name", "latitude", "longitude", "region_id", "capacity"]


def _latest_candidates(rows: DataFrame, time_column: str) -> DataFrame:
    """Rows holding their station's greatest ``time_column`` (null-safe), found without sorting.

    The greatest time per station is a fixed-width hash aggregate; a semi
    join then keeps the few rows that reach it, by broadcast or shuffle as
    the aggregate's size suggests at run time. Only those candidates go on to
    the sort-based pick of a whole row.
    """
    latest = (rows.groupBy(F.col("station_id").alias("_sid"))
              .agg(F.max(time_column).alias("_latest")))
    return rows.join(latest, (F.col("station_id") == F.col("_sid"))
                     & F.col(time_column).eqNullSafe(F.col("_latest")), "left_semi")


def latest_station_state(status: DataFrame) -> DataFrame:
    """Each station's most recent landed status row.

    Rows compare by ``max_last_updated``, then ``window_start``, then
    ``max_last_reported``, then the remaining columns in table order, greatest
    first with nulls lowest (the struct ordering of Spark).
    """
    order = ["max_last_updated", "window_start", "max_last_reported"]
    rest = [c for c in LANDED_STATUS_COLUMNS if c not in order and c != "station_id"]
    rows = _latest_candidates(status.where(F.col("station_id").isNotNull()), "max_last_updated")
    best = rows.groupBy("station_id").agg(F.max(F.struct(*order, *rest)).alias("s"))
    return best.select("station_id", *[F.col(f"s.{c}").alias(c) for c in LATEST_STATE_COLUMNS[1:]])


def latest_station_info(info: DataFrame) -> DataFrame:
    """Each station's most recent landed information row."""
    order = ["last_updated_tmp", "window_start", "name", "latitude", "longitude", "region_id", "capacity"]
    rows = _latest_candidates(info.where(F.col("station_id").isNotNull()), "last_updated_tmp")
    best = rows.groupBy("station_id").agg(F.max(F.struct(*order)).alias("s"))
    return best.select("station_id", *[F.col(f"s.{c}").alias(c) for c in INFO_ATTRIBUTES])


def station_map(status: DataFrame, info: DataFrame) -> DataFrame:
    """Current availability per station with its name, position, region and capacity."""
    latest = latest_station_state(status)
    return (latest.join(latest_station_info(info), "station_id", "left")
            .select("station_id", *INFO_ATTRIBUTES, "num_bikes_available", "num_ebikes_available",
                    "num_docks_available", "is_renting", "max_last_updated"))


def ebike_distribution(status: DataFrame) -> DataFrame:
    """Each station's current e-bikes and its share of all current e-bikes."""
    latest = latest_station_state(status).select("station_id", "num_ebikes_available")
    total = latest.select(F.sum("num_ebikes_available")).scalar()
    share = F.when(total != 0, F.col("num_ebikes_available") / total)
    return latest.select("station_id", "num_ebikes_available", share.alias("share"))


def availability_by_region(station_map_rows: DataFrame) -> DataFrame:
    """Bikes, e-bikes and docks per region, plus a grand-total row."""
    sums = [F.count(F.lit(1)).alias("stations"), F.sum("num_bikes_available").alias("bikes"),
            F.sum("num_ebikes_available").alias("ebikes"), F.sum("num_docks_available").alias("docks")]
    rolled = station_map_rows.rollup("region_id").agg(F.grouping("region_id").alias("_g"), *sums)
    return rolled.select("region_id", (F.col("_g") == 1).alias("is_total"),
                         "stations", "bikes", "ebikes", "docks")


def supply_vs_demand(status: DataFrame, trips: DataFrame) -> DataFrame:
    """Bikes now at each station against mean departures in its busiest hour of day.

    ``trips`` are rides with a bike. Demand counts per (station, hour) are
    aggregated before meeting the station list; ``days`` spans the first to
    the last start date of all trips.
    """
    starts = trips.where(F.col("starttime").isNotNull())
    days = starts.select(
        F.datediff(F.max(F.to_date("starttime")), F.min(F.to_date("starttime"))) + 1).scalar()
    hourly = (starts.where(F.col("start_station_id").isNotNull())
              .groupBy("start_station_id", F.hour("starttime").alias("h"))
              .agg(F.count(F.lit(1)).alias("n")))
    busiest = hourly.groupBy("start_station_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("h")).alias("neg_h"))).alias("b"))
    status_rows = latest_station_state(status).where(F.col("legacy_id").isNotNull()).select(
        "station_id", "legacy_id", "num_bikes_available")
    joined = status_rows.join(busiest, status_rows.legacy_id == busiest.start_station_id, "left")
    mean = F.col("b.n") / days
    return joined.select(
        "station_id", "legacy_id", "num_bikes_available",
        (-F.col("b.neg_h")).cast("int").alias("busiest_hour"),
        mean.alias("mean_departures"),
        (F.col("num_bikes_available") - mean).alias("gap"))


def empty_full_windows(status: DataFrame) -> DataFrame:
    """Windows per station and day, and how many were empty or full."""
    per_window = (status.where(F.col("station_id").isNotNull())
                  .groupBy("station_id", "window_start")
                  .agg(F.max((F.col("num_bikes_available") == 0).cast("int")).alias("_empty"),
                       F.max((F.col("num_docks_available") == 0).cast("int")).alias("_full")))
    return (per_window.groupBy("station_id", F.to_date("window_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.count_if(F.col("_empty") == 1).alias("empty_windows"),
                 F.count_if(F.col("_full") == 1).alias("full_windows")))


def outage_episodes(status: DataFrame, window_minutes: int = 10) -> DataFrame:
    """Maximal runs of consecutive empty windows per station.

    A window is empty when it has a non-null bike count and every non-null
    count in it is 0. Runs are found with the gaps-and-islands trick: over a
    station's empty windows in time order, window index minus row number is
    constant along a run, so one grouping closes the episodes.
    """
    step = window_minutes * 60
    per_window = (status.where(F.col("station_id").isNotNull())
                  .groupBy("station_id", "window_start")
                  .agg(F.max("num_bikes_available").alias("_hi"), F.min("num_bikes_available").alias("_lo")))
    empty = per_window.where((F.col("_hi") == 0) & (F.col("_lo") == 0))
    index = F.floor(F.unix_seconds(F.col("window_start").cast("timestamp")) / step)
    w = Window.partitionBy("station_id").orderBy("window_start")
    runs = empty.withColumn("_run", index - F.row_number().over(w))
    return (runs.groupBy("station_id", "_run")
            .agg(F.min("window_start").alias("episode_start"), F.max("window_start").alias("_last"),
                 F.count(F.lit(1)).alias("windows"))
            .select("station_id", "episode_start",
                    (F.col("_last") + F.expr(f"INTERVAL {window_minutes} MINUTES")).alias("episode_end"),
                    "windows"))


def stale_reports(status: DataFrame, freshness_seconds: int = 300) -> DataFrame:
    """Per station and day, rows whose report lags the feed by more than the freshness."""
    staleness = (F.unix_seconds(F.col("max_last_updated").cast("timestamp"))
                 - F.unix_seconds(F.col("max_last_reported").cast("timestamp")))
    rows = (status.where(F.col("station_id").isNotNull() & F.col("max_last_reported").isNotNull()
                         & F.col("max_last_updated").isNotNull())
            .select("station_id", F.to_date("window_start").alias("day"), staleness.alias("_s")))
    return (rows.where(F.col("_s") > freshness_seconds).groupBy("station_id", "day")
            .agg(F.count(F.lit(1)).alias("stale_rows"), F.max("_s").alias("max_staleness_seconds")))


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def station_info_changes(info: DataFrame) -> DataFrame:
    """Type-2 history of station attributes from landed information windows.

    Each (station, window) first reduces to one description (the greatest
    when several differ); a new version starts wherever a window's
    description differs from the previous window's, null equal to null.
    """
    per_window = (info.where(F.col("station_id").isNotNull())
                  .groupBy("station_id", "window_start")
                  .agg(F.max(F.struct(*INFO_ATTRIBUTES)).alias("a"))
                  .select("station_id", "window_start", *[F.col(f"a.{c}").alias(c) for c in INFO_ATTRIBUTES]))
    w = Window.partitionBy("station_id").orderBy("window_start")
    flagged = per_window.select(
        "*", *[F.lag(c).over(w).alias(f"_p_{c}") for c in INFO_ATTRIBUTES],
        F.row_number().over(w).alias("_rn"))
    unchanged = None
    for c in INFO_ATTRIBUTES:
        same = _same(F.col(c), F.col(f"_p_{c}"))
        unchanged = same if unchanged is None else unchanged & same
    starts = flagged.where((F.col("_rn") == 1) | ~unchanged)
    return starts.select(
        "station_id", *INFO_ATTRIBUTES, F.col("window_start").alias("valid_from"),
        F.lead("window_start").over(w).alias("valid_to"))


def conformed_stations(dimension: DataFrame, status: DataFrame, info: DataFrame) -> DataFrame:
    """Every station that trips or feeds know, with both ids.

    ``dimension`` has the trip stations. A feed station is the trip station
    whose id equals the ``legacy_id`` of its latest status; several may share
    one, and each keeps its row. The feed's description comes first, the trip
    side fills what it lacks.
    """
    feed = (latest_station_state(status).select("station_id", "legacy_id")
            .join(latest_station_info(info), "station_id", "left").withColumnRenamed("station_id", "feed_station_id"))
    f, t = feed.alias("f"), dimension.alias("t")
    first = lambda c: F.coalesce(f"f.{c}", f"t.{c}").alias(c)
    return f.join(t, F.col("f.legacy_id") == F.col("t.station_id"), "full").select(
        F.coalesce("t.station_id", "f.legacy_id").alias("station_id"), "f.feed_station_id",
        first("name"), first("latitude"), first("longitude"), "f.region_id", "f.capacity",
        F.col("t.station_id").isNotNull().alias("in_trips"), F.col("f.feed_station_id").isNotNull().alias("in_feed"))


def unmet_demand(status: DataFrame, trips: DataFrame, windows_per_hour: int = 6) -> DataFrame:
    """Departures that each station loses per day while it rents but has no bikes.

    ``trips`` are rides with a bike. An empty window loses what the station's
    trips of that hour of day come to in one window, on average over the days
    from the first trip to the last. Demand is counted per station and hour
    before it meets the windows. A station without a trip station id has no
    known demand (null); one without trips at those hours loses none.
    """
    per_window = (status.where(F.col("station_id").isNotNull()).groupBy("station_id", "window_start")
                  .agg(F.max((F.col("is_renting") == 1).cast("int")).alias("renting"),
                       F.max("num_bikes_available").alias("most"), F.min("num_bikes_available").alias("least")))
    empty = (per_window.where("renting = 1 and most = 0 and least = 0")
             .groupBy("station_id", F.to_date("window_start").alias("day"), F.hour("window_start").alias("hour"))
             .agg(F.count("*").alias("windows")))
    starts = trips.where(F.col("starttime").isNotNull())
    days = starts.select(F.datediff(F.max(F.to_date("starttime")), F.min(F.to_date("starttime"))) + 1).scalar()
    usual = (starts.where(F.col("start_station_id").isNotNull())
             .groupBy(F.col("start_station_id").alias("legacy_id"), F.hour("starttime").alias("hour")).agg(F.count("*").alias("trips")))
    ids = latest_station_state(status).select("station_id", "legacy_id")
    lost = F.sum(F.col("windows") * F.coalesce("trips", F.lit(0)))
    return (empty.join(ids, "station_id").join(usual, ["legacy_id", "hour"], "left").groupBy("station_id", "legacy_id", "day")
            .agg(F.sum("windows").alias("empty_windows"), lost.alias("lost"))
            .select("station_id", "day", "empty_windows", F.when(
                F.col("legacy_id").isNotNull(), F.coalesce(F.col("lost") / (days * windows_per_hour), F.lit(0.0))).alias("lost_departures")))
