"""Demand reports over trips: top stations, distances, time profiles, fares.

Every report is a DataFrame expression. Counts aggregate map-side before any
shuffle, so a hub station that starts a large share of rides costs one
partial row per task; top-k reports sort only the aggregated rows.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions.fares import cents_to_amount, fare_cents
from spokeline.functions.geo import EARTH_RADIUS_KM, haversine, is_usable_position
from spokeline.operators.models import PLANS_PER_BLOCK, plan_blocks


def ranked_top(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of
    k rows per task, so the full input is never sorted.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def trip_distance_km(trips: DataFrame) -> Column:
    return haversine(F.col("start_station_latitude"), F.col("start_station_longitude"),
                     F.col("end_station_latitude"), F.col("end_station_longitude"),
                     EARTH_RADIUS_KM)


def with_usable_positions(trips: DataFrame) -> DataFrame:
    return trips.where(
        is_usable_position(F.col("start_station_latitude"), F.col("start_station_longitude"))
        & is_usable_position(F.col("end_station_latitude"), F.col("end_station_longitude")))


def popular_stations_revenue(trips: DataFrame, dimension: DataFrame, payg: DataFrame,
                             k: int = 10) -> DataFrame:
    """Top-k departure stations with their names and pay-as-you-go revenue.

    ``trips`` are raw-named rides with a bike; ``payg`` has at most one row
    (plan terms). Each trip's fare is rounded to cents before summing.
    """
    fee, rate = payg.select("price").scalar(), payg.select("price_per_min").scalar()
    priced = (trips.where(F.col("start_station_id").isNotNull())
              .select("start_station_id", "tripduration"))
    cents = fare_cents(fee, rate, F.col("tripduration"))
    per_station = priced.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("departures"),
        cents_to_amount(F.sum(cents)).alias("revenue"))
    top = ranked_top(per_station, k, [F.col("departures").desc(), F.col("station_id").asc()])
    names = dimension.select("station_id", "name")
    return (top.join(names, "station_id", "left")
            .select("rank", "station_id", "name", "departures", "revenue"))


def popular_destinations(trips: DataFrame, dimension: DataFrame, k: int = 10) -> DataFrame:
    """Top-k arrival stations with their names."""
    per_station = (trips.where(F.col("end_station_id").isNotNull())
                   .groupBy(F.col("end_station_id").alias("station_id"))
                   .agg(F.count(F.lit(1)).alias("arrivals")))
    top = ranked_top(per_station, k, [F.col("arrivals").desc(), F.col("station_id").asc()])
    return (top.join(dimension.select("station_id", "name"), "station_id", "left")
            .select("rank", "station_id", "name", "arrivals"))


def longest_trips(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k trips with the greatest great-circle distance between endpoints."""
    measured = (with_usable_positions(trips)
                .select("starttime", "stoptime", "bikeid", "start_station_id", "end_station_id",
                        trip_distance_km(trips).alias("distance_km")))
    order = [F.col("distance_km").desc(), F.col("starttime").asc(), F.col("bikeid").asc(),
             F.col("start_station_id").asc(), F.col("end_station_id").asc()]
    return ranked_top(measured, k, order).select(
        "rank", "starttime", "stoptime", "bikeid", "start_station_id", "end_station_id", "distance_km")


def average_trip_distance(trips: DataFrame) -> DataFrame:
    """Mean great-circle trip distance per start station."""
    measured = with_usable_positions(trips.where(F.col("start_station_id").isNotNull()))
    return measured.groupBy("start_station_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(trip_distance_km(measured)).alias("avg_distance_km"))


def average_trips_per_period(trips: DataFrame) -> DataFrame:
    """Mean trips per calendar day, ISO week and calendar month.

    One aggregation per day gives daily counts; weeks and months roll up
    from those few rows rather than from the trips again.
    """
    daily = (trips.where(F.col("starttime").isNotNull())
             .groupBy(F.to_date("starttime").alias("d")).agg(F.count(F.lit(1)).alias("n")))
    grains = {
        "day": F.col("d"),
        "week": F.date_trunc("week", F.col("d")),
        "month": F.date_trunc("month", F.col("d")),
    }
    per_grain = [
        daily.groupBy(expr.alias("p")).agg(F.sum("n").alias("n"))
        .agg(F.lit(name).alias("grain"), F.count(F.lit(1)).alias("periods"),
             (F.sum("n") / F.count(F.lit(1))).alias("avg_trips"))
        for name, expr in grains.items()
    ]
    out = per_grain[0]
    for other in per_grain[1:]:
        out = out.unionByName(other)
    return out


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per hour of day of departure."""
    return (trips.where(F.col("starttime").isNotNull())
            .groupBy(F.hour("starttime").alias("hour")).agg(F.count(F.lit(1)).alias("trips")))


def station_seasonality(trips: DataFrame) -> DataFrame:
    """Departures per start station and calendar month."""
    return (trips.where(F.col("start_station_id").isNotNull() & F.col("starttime").isNotNull())
            .groupBy(F.col("start_station_id").alias("station_id"),
                     F.month("starttime").alias("month"))
            .agg(F.count(F.lit(1)).alias("departures")))


def iso_day_of_week(d: Column) -> Column:
    """ISO day of week: 1 Monday to 7 Sunday."""
    return (F.weekday(d) + 1).cast("int")


def calendar(trips: DataFrame) -> DataFrame:
    """One row per date from the least to the greatest start date, with date parts."""
    bounds = (trips.where(F.col("starttime").isNotNull())
              .agg(F.min(F.to_date("starttime")).alias("lo"), F.max(F.to_date("starttime")).alias("hi")))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date_day"))
    d = F.col("date_day")
    return days.select(
        d, F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), iso_day_of_week(d).alias("day_of_week"),
        F.weekofyear(d).alias("week_of_year"),
        (iso_day_of_week(d) >= 6).alias("is_weekend"))


def top_station_pairs(trips: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent ordered (start, end) station pairs."""
    pairs = (trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
             .groupBy("start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("trips")))
    order = [F.col("trips").desc(), F.col("start_station_id").asc(), F.col("end_station_id").asc()]
    return ranked_top(pairs, k, order).select("rank", "start_station_id", "end_station_id", "trips")


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Share of each station's departures that end where they started."""
    round_trip = (F.col("end_station_id") == F.col("start_station_id"))
    return (trips.where(F.col("start_station_id").isNotNull())
            .groupBy(F.col("start_station_id").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.coalesce(round_trip, F.lit(False))).alias("round_trips"))
            .withColumn("share", F.col("round_trips") / F.col("trips")))


def station_daily_net_flow(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per station and day.

    Both sides come from one scan: each trip emits a departure and an
    arrival event, and one aggregation counts them.
    """
    events = trips.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"),
                 F.to_date("starttime").alias("day"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_id").alias("station_id"),
                 F.to_date("stoptime").alias("day"), F.lit(0).alias("dep"), F.lit(1).alias("arr")))))
    flow = (events.where(F.col("station_id").isNotNull() & F.col("day").isNotNull())
            .groupBy("station_id", "day")
            .agg(F.sum("dep").cast("bigint").alias("departures"),
                 F.sum("arr").cast("bigint").alias("arrivals")))
    return flow.withColumn("net", F.col("arrivals") - F.col("departures"))


def bike_daily_utilization(trips: DataFrame) -> DataFrame:
    """Trips and riding seconds per bike and start date."""
    return (trips.where(F.col("bikeid").isNotNull() & F.col("starttime").isNotNull())
            .groupBy("bikeid", F.to_date("starttime").alias("day"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("tripduration").alias("ride_seconds")))


def exact_quantiles(trips: DataFrame, group: str, value: str,
                    quantiles: dict[str, str]) -> DataFrame:
    """Exact lower quantiles per group: the least value v with count(<= v) >= ceil(q n).

    The trips reduce to one count per (group, distinct value) before the
    shuffle; the running count per group then runs over distinct values
    only, so a group's size never lands in one task. ``quantiles`` maps an
    output name to q as decimal text, kept exact.
    """
    counts = (trips.where(F.col(value).isNotNull())
              .groupBy(group, value).agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy(group)
    ordered = w.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (counts.withColumn("n", F.sum("c").over(w))
           .withColumn("cum", F.sum("c").over(ordered)))
    picks = []
    for name, q in quantiles.items():
        need = F.ceil(F.col("n") * F.lit(Decimal(q)))
        picks.append(F.min(F.when(F.col("cum") >= need, F.col(value))).alias(name))
    return cum.groupBy(group).agg(F.max("n").alias("trips"), *picks)


DURATION_QUANTILES = {"p50": "0.5", "p90": "0.9", "p99": "0.99"}


def trip_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile duration per membership type."""
    return exact_quantiles(trips, "membership_type", "tripduration", DURATION_QUANTILES)


def approx_duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate duration quantiles per membership type, in one sketch pass.

    ``percentile_approx`` keeps a bounded summary per group and task; its
    rank error is at most n / accuracy.
    """
    qs = [float(q) for q in DURATION_QUANTILES.values()]
    approx = F.percentile_approx("tripduration", qs, accuracy)
    return (trips.where(F.col("tripduration").isNotNull())
            .groupBy("membership_type")
            .agg(F.count(F.lit(1)).alias("trips"), approx.alias("q"))
            .select("membership_type", "trips",
                    *[F.col("q")[i].alias(name) for i, name in enumerate(DURATION_QUANTILES)]))


def top_start_stations(trips: DataFrame, k: int) -> DataFrame:
    """The k stations with the most departures.

    A count per station is small wherever it is held: tasks count before the
    shuffle, so a summary with error bounds would save nothing.
    """
    return (trips.where(F.col("start_station_id").isNotNull())
            .groupBy(F.col("start_station_id").alias("station_id"))
            .agg(F.count(F.lit(1)).cast("double").alias("est_departures"))
            .orderBy(F.desc("est_departures"), "station_id").limit(k))


def approx_distinct_bikes_per_day(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct bikes per start date."""
    return (trips.where(F.col("bikeid").isNotNull() & F.col("starttime").isNotNull())
            .groupBy(F.to_date("starttime").alias("day"))
            .agg(F.approx_count_distinct("bikeid", rsd).cast("double").alias("distinct_bikes")))


def rider_age_profile(trips: DataFrame, as_of_year: int = 2024) -> DataFrame:
    """Trips by ten-year age band and gender; implausible birth years band as null."""
    plausible = F.col("birth_year").between(1901, 2014)
    band = F.when(plausible, (F.floor((F.lit(as_of_year) - F.col("birth_year")) / 10) * 10).cast("int"))
    return trips.groupBy(band.alias("age_band"), "gender").agg(F.count(F.lit(1)).alias("trips"))


def membership_mix_by_station(trips: DataFrame) -> DataFrame:
    """Subscribers, customers and others among each station's departures."""
    kind = F.lower(F.trim(F.col("membership_type")))
    return (trips.where(F.col("start_station_id").isNotNull())
            .groupBy(F.col("start_station_id").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(kind == "subscriber").alias("subscribers"),
                 F.count_if(kind == "customer").alias("customers"))
            .withColumn("other", F.col("trips") - F.col("subscribers") - F.col("customers"))
            .withColumn("subscriber_share", F.col("subscribers") / F.col("trips")))


def trip_counts_cube(trips: DataFrame) -> DataFrame:
    """Trip counts over the cube of membership type, gender and month."""
    counts = trips.groupBy("membership_type", "gender", F.month("starttime").alias("month")).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.cube("membership_type", "gender", "month")
            .agg(F.grouping_id().cast("int").alias("grouping_id"), F.sum("_n").alias("trips")))


def revenue_by_plan_month(trips: DataFrame, plan_rows: DataFrame,
                          block_rows: int = PLANS_PER_BLOCK) -> DataFrame:
    """Trips and revenue per current plan row and month, pricing every trip under each plan.

    Fares depend only on the plan and the duration, so trips first reduce to
    counts per (month, duration); only those rows expand over the
    plan rows, carried in array values of about ``block_rows`` each, and
    revenue is fare times count.
    """
    per_duration = (trips.where(F.col("starttime").isNotNull())
                    .groupBy(F.date_format("starttime", "yyyy-MM").alias("month"), "tripduration")
                    .agg(F.count(F.lit(1)).alias("c")))
    plans = plan_rows.select("plan_id", F.col("name").alias("plan_name"), "price", "price_per_min")
    # Block and position keep plan rows apart that are equal in all reported columns.
    expanded = reduce(DataFrame.unionAll, [
        per_duration.select("month", "tripduration", "c", F.lit(block).alias("_block"), F.posexplode(terms).alias("_row", "_plan"))
        .select("month", "tripduration", "c", "_block", "_row", "_plan.*")
        for block, terms in enumerate(plan_blocks(plans, block_rows))])
    cents = fare_cents(F.col("price"), F.col("price_per_min"), F.col("tripduration"))
    return (expanded
            .groupBy("_block", "_row", "plan_id", "plan_name", "price", "month")
            .agg(F.sum("c").alias("trips"),
                 cents_to_amount(F.sum(cents * F.col("c"))).alias("revenue")).drop("_block", "_row"))


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Mean departures per ISO weekday and hour, over the calendar days in range.

    All 168 weekday-hour cells appear; ``days`` counts the dates of that
    weekday between the first and last start date.
    """
    starts = trips.where(F.col("starttime").isNotNull())
    counts = starts.groupBy(iso_day_of_week(F.col("starttime")).alias("day_of_week"),
                            F.hour("starttime").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    days = calendar(trips).groupBy("day_of_week").agg(F.count(F.lit(1)).alias("days"))
    cells = trips.sparkSession.range(1, 8).select(
        F.col("id").cast("int").alias("day_of_week"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return (cells.join(counts, ["day_of_week", "hour"], "left")
            .join(days, "day_of_week", "left")
            .select("day_of_week", "hour",
                    F.coalesce("trips", F.lit(0)).alias("trips"),
                    F.coalesce("days", F.lit(0)).alias("days"))
            .withColumn("avg_trips", F.try_divide(F.col("trips").cast("double"), F.col("days"))))


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Moves of a bike between rides: a ride starting away from where the last one ended.

    A bike's rides are ordered per day first, and only each day's last ride
    is carried to the next day with rides, so the window over one bike's
    whole history holds one row per day, never all its rides.
    """
    rides = (trips.where(F.col("bikeid").isNotNull() & F.col("starttime").isNotNull()).distinct()
             .select("bikeid", "starttime", "stoptime", "start_station_id", "end_station_id",
                     F.to_date("starttime").alias("_day")))
    order = [F.col("starttime").asc_nulls_first(), F.col("stoptime").asc_nulls_first(),
             F.col("start_station_id").asc_nulls_first(), F.col("end_station_id").asc_nulls_first()]
    in_day = Window.partitionBy("bikeid", "_day").orderBy(*order)
    ranked = (rides
              .withColumn("_prev_end", F.lag("end_station_id").over(in_day))
              .withColumn("_prev_stop", F.lag("stoptime").over(in_day))
              .withColumn("_first", F.row_number().over(in_day) == 1))
    # The last ride of each (bike, day), then the previous day's last ride.
    # Struct ordering puts nulls first, matching the ride order above.
    last_of_day = (rides.groupBy("bikeid", "_day").agg(F.max(F.struct(
        "starttime", "stoptime", "start_station_id", "end_station_id")).alias("last")))
    by_day = Window.partitionBy("bikeid").orderBy("_day")
    carried = last_of_day.select(
        "bikeid", "_day",
        F.lag(F.col("last.end_station_id")).over(by_day).alias("_carry_end"),
        F.lag(F.col("last.stoptime")).over(by_day).alias("_carry_stop"))
    joined = ranked.join(carried, ["bikeid", "_day"], "left")
    prev_end = F.when(F.col("_first"), F.col("_carry_end")).otherwise(F.col("_prev_end"))
    prev_stop = F.when(F.col("_first"), F.col("_carry_stop")).otherwise(F.col("_prev_stop"))
    moved = (prev_end.isNotNull() & F.col("start_station_id").isNotNull()
             & (prev_end != F.col("start_station_id")))
    return joined.where(moved).select(
        "bikeid", prev_end.alias("from_station_id"), F.col("start_station_id").alias("to_station_id"),
        prev_stop.alias("left_at"), F.col("starttime").alias("picked_at"))


def monthly_report(trips: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per calendar month: trips, trips per day with trips, the longest ride, the busiest hour and the busiest station.

    ``trips`` are raw-named rides with a bike. Counts per hour and per station
    are added up before each month picks its greatest, ties to the earliest
    hour and the smallest station id.
    """
    month = F.date_format("starttime", "yyyy-MM").alias("month")
    dated = trips.where(F.col("starttime").isNotNull())
    hourly = dated.groupBy(month, F.to_date("starttime").alias("day"), F.hour("starttime").alias("hour")).agg(F.count("*").alias("n"))
    days = hourly.groupBy("month").agg(F.sum("n").alias("trips"), F.count_distinct("day").alias("days"))
    busiest = hourly.groupBy("month", "hour").agg(F.sum("n").alias("n")).groupBy("month").agg(
        (-F.max(F.struct("n", -F.col("hour")))["col2"]).alias("busiest_hour"))
    stations = (dated.where(F.col("start_station_id").isNotNull()).groupBy(month, "start_station_id").agg(F.count("*").alias("n"))
                .groupBy("month").agg((-F.max(F.struct("n", -F.col("start_station_id")))["col2"]).alias("top_station_id")))
    measured = with_usable_positions(dated)
    longest = measured.groupBy(month).agg(F.max(trip_distance_km(measured)).alias("longest_km"))
    names = dimension.select(F.col("station_id").alias("top_station_id"), F.col("name").alias("top_station_name"))
    return (days.join(busiest, "month").join(stations, "month", "left").join(longest, "month", "left")
            .join(names, "top_station_id", "left")
            .select("month", "trips", (F.col("trips") / F.col("days")).alias("trips_per_day"), "longest_km",
                    F.col("busiest_hour").cast("int").alias("busiest_hour"), "top_station_id", "top_station_name"))
