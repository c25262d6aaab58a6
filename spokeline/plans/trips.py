"""Trip jobs: the star-schema models and the demand reports, over a table folder.

Each job takes ``(spark, folder)``, reads the tables it needs and returns a
DataFrame. The ``*_SQL`` constants state, in DuckDB SQL over the same tables,
what a job returns; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.config import new_work_dir
from spokeline.operators import models, trip_analytics as ta
from spokeline.operators.clustering import hourly_profiles, kmeans_clusters
from spokeline.operators.forecasting import classify_membership, hourly_forecast
from spokeline.operators.network import pagerank, trip_graph
from spokeline.sources import sinks, tables

STAGED_VIEW = "trips_staged"


def _rides(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-named trips with a bike (the staged rows, before renaming)."""
    return models.rides_with_bike(tables.trip_records(spark, folder))


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return models.stage_trips(tables.trip_records(spark, folder))


def _dimension(spark: SparkSession, folder: str) -> DataFrame:
    return models.station_dimension(_staged(spark, folder))


# DuckDB text of the trip key: MD5 over length-prefixed field texts.
def _key_part(expr: str, ts: bool = False) -> str:
    text = f"strftime({expr}, '%Y-%m-%d %H:%M:%S.%f')" if ts else f"CAST({expr} AS VARCHAR)"
    return f"CASE WHEN {expr} IS NULL THEN '~' ELSE CAST(length({text}) AS VARCHAR) || ':' || {text} END"


TRIP_KEY_SQL = "md5(concat_ws(',', " + ", ".join([
    _key_part("starttime", True), _key_part("stoptime", True), _key_part("start_station_id"),
    _key_part("end_station_id"), _key_part("bikeid"), _key_part("usertype"),
    _key_part("birth_year"), _key_part("gender")]) + "))"

STAGED_TRIPS_SQL = f"""
SELECT {TRIP_KEY_SQL} AS trip_key, tripduration AS trip_duration, starttime AS start_time,
       stoptime AS stop_time, start_station_id, start_station_name, start_station_latitude,
       start_station_longitude, end_station_id, end_station_name, end_station_latitude,
       end_station_longitude, bikeid AS bike_id, membership_type, usertype AS user_type,
       birth_year, gender
FROM trip_records WHERE bikeid IS NOT NULL
"""


def trips_staged(spark: SparkSession, folder: str) -> DataFrame:
    """Staged trips, also exposed as the ``trips_staged`` view for later models."""
    staged = _staged(spark, folder)
    staged.createOrReplaceTempView(STAGED_VIEW)
    return staged


# Brute force: pair every start tuple with every end tuple of a station.
STATION_DIMENSION_SQL = """
WITH t AS (SELECT * FROM trip_records WHERE bikeid IS NOT NULL),
s AS (SELECT DISTINCT start_station_id AS id, start_station_name AS n,
             start_station_latitude AS la, start_station_longitude AS lo
      FROM t WHERE start_station_id IS NOT NULL),
e AS (SELECT DISTINCT end_station_id AS id, end_station_name AS n,
             end_station_latitude AS la, end_station_longitude AS lo
      FROM t WHERE end_station_id IS NOT NULL),
j AS (SELECT coalesce(s.id, e.id) AS id, coalesce(s.n, e.n) AS n,
             coalesce(s.la, e.la) AS la, coalesce(s.lo, e.lo) AS lo
      FROM s FULL OUTER JOIN e ON s.id = e.id)
SELECT id AS station_id, max(n COLLATE "C") AS name, max(la) AS latitude, max(lo) AS longitude
FROM j GROUP BY id
"""


def station_dimension(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuild the station dimension at ``target`` (a new table unless named): one row per trip station."""
    return sinks.replace_table(_dimension(spark, folder), target or new_work_dir(spark, "station-dimension"))


# Fare in whole cents from integer ten-thousandths: half up, divided last.
def fare_cents_sql(price: str, rate: str, seconds: str) -> str:
    n = (f"(CAST(CAST({price} AS DECIMAL(12,4)) * 10000 AS HUGEINT) * 60 + "
         f"CAST(CAST({rate} AS DECIMAL(12,4)) * 10000 AS HUGEINT) * {seconds})")
    return f"(sign({n}) * ((abs({n}) * 2 + 6000) // 12000))"


def fare_sql(price: str, rate: str, seconds: str) -> str:
    return f"CAST(CAST({fare_cents_sql(price, rate, seconds)} AS DECIMAL(20,0)) / 100 AS DECIMAL(16,2))"


LATEST_PLANS_SQL = "(SELECT * FROM pricing_plans WHERE loaded_on = (SELECT max(loaded_on) FROM pricing_plans))"

TRIP_FACTS_SQL = f"""
SELECT t.trip_key, t.trip_duration, t.start_time, t.stop_time, t.start_station_id,
       t.end_station_id, t.bike_id, t.membership_type, t.user_type, t.birth_year, t.gender,
       {fare_sql('p.price', 'p.price_per_min', 't.trip_duration')} AS trip_amount
FROM ({STAGED_TRIPS_SQL}) t CROSS JOIN {LATEST_PLANS_SQL} p
"""


def trip_facts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuild the fact table at ``target`` (a new one unless named): every staged trip under every current plan row."""
    facts = models.trip_facts(_staged(spark, folder), tables.pricing_plans(spark, folder))
    return sinks.replace_table(facts, target or new_work_dir(spark, "trip-facts"))


PAYG_SQL = f"""(SELECT max({{'c': curr_date, 'i': plan_id, 'p': price, 'r': price_per_min}}) AS p
   FROM {LATEST_PLANS_SQL} WHERE name = 'Pay As You Go')"""

POPULAR_STATIONS_REVENUE_SQL = f"""
WITH terms AS (SELECT p.p AS fee, p.r AS rate FROM {PAYG_SQL} WHERE p IS NOT NULL),
per AS (
  SELECT t.start_station_id AS station_id, count(*) AS departures,
         CAST(sum({fare_cents_sql('terms.fee', 'terms.rate', 't.tripduration')}) AS DECIMAL(38,0)) / 100 AS revenue
  FROM trip_records t LEFT JOIN terms ON TRUE
  WHERE t.bikeid IS NOT NULL AND t.start_station_id IS NOT NULL
  GROUP BY t.start_station_id),
top AS (SELECT * FROM per ORDER BY departures DESC, station_id LIMIT 10),
dim AS ({STATION_DIMENSION_SQL})
SELECT CAST(row_number() OVER (ORDER BY departures DESC, top.station_id) AS INTEGER) AS rank,
       top.station_id, dim.name, top.departures, CAST(revenue AS DECIMAL(26,2)) AS revenue
FROM top LEFT JOIN dim ON top.station_id = dim.station_id
"""


def popular_stations_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    plans = tables.pricing_plans(spark, folder)
    return ta.popular_stations_revenue(_rides(spark, folder), _dimension(spark, folder),
                                       models.pay_as_you_go(plans), k)


POPULAR_DESTINATIONS_SQL = f"""
WITH per AS (SELECT end_station_id AS station_id, count(*) AS arrivals FROM trip_records
             WHERE bikeid IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1),
top AS (SELECT * FROM per ORDER BY arrivals DESC, station_id LIMIT 10),
dim AS ({STATION_DIMENSION_SQL})
SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, top.station_id) AS INTEGER) AS rank,
       top.station_id, dim.name, top.arrivals
FROM top LEFT JOIN dim ON top.station_id = dim.station_id
"""


def popular_destinations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return ta.popular_destinations(_rides(spark, folder), _dimension(spark, folder), k)


def _haversine_sql(r: str) -> str:
    return (f"2 * {r} * asin(sqrt(least(1.0, pow(sin((radians(end_station_latitude) - "
            "radians(start_station_latitude)) / 2), 2) + cos(radians(start_station_latitude)) * "
            "cos(radians(end_station_latitude)) * pow(sin((radians(end_station_longitude) - "
            "radians(start_station_longitude)) / 2), 2))))")


USABLE_POSITIONS_SQL = """start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
  AND end_station_latitude IS NOT NULL AND end_station_longitude IS NOT NULL
  AND NOT (start_station_latitude = 0 AND start_station_longitude = 0)
  AND NOT (end_station_latitude = 0 AND end_station_longitude = 0)"""

LONGEST_TRIPS_SQL = f"""
WITH d AS (SELECT starttime, stoptime, bikeid, start_station_id, end_station_id,
                  {_haversine_sql('6371.0')} AS distance_km
           FROM trip_records WHERE bikeid IS NOT NULL AND {USABLE_POSITIONS_SQL})
SELECT CAST(row_number() OVER (ORDER BY distance_km DESC, starttime, bikeid, start_station_id,
            end_station_id) AS INTEGER) AS rank, *
FROM d ORDER BY distance_km DESC, starttime, bikeid, start_station_id, end_station_id LIMIT 10
"""


def longest_trips(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return ta.longest_trips(_rides(spark, folder), k)


AVERAGE_TRIP_DISTANCE_SQL = f"""
SELECT start_station_id, count(*) AS trips, avg({_haversine_sql('6371.0')}) AS avg_distance_km
FROM trip_records WHERE bikeid IS NOT NULL AND start_station_id IS NOT NULL AND {USABLE_POSITIONS_SQL}
GROUP BY start_station_id
"""


def average_trip_distance(spark: SparkSession, folder: str) -> DataFrame:
    return ta.average_trip_distance(_rides(spark, folder))


AVERAGE_TRIPS_PER_PERIOD_SQL = """
WITH t AS (SELECT CAST(starttime AS DATE) AS d FROM trip_records
           WHERE bikeid IS NOT NULL AND starttime IS NOT NULL)
SELECT 'day' AS grain, count(DISTINCT d) AS periods, count(*) / count(DISTINCT d) AS avg_trips FROM t
UNION ALL
SELECT 'week', count(DISTINCT date_trunc('week', d)), count(*) / count(DISTINCT date_trunc('week', d)) FROM t
UNION ALL
SELECT 'month', count(DISTINCT date_trunc('month', d)), count(*) / count(DISTINCT date_trunc('month', d)) FROM t
"""


def average_trips_per_period(spark: SparkSession, folder: str) -> DataFrame:
    return ta.average_trips_per_period(_rides(spark, folder))


TRIPS_BY_HOUR_SQL = """
SELECT CAST(hour(starttime) AS INTEGER) AS hour, count(*) AS trips FROM trip_records
WHERE bikeid IS NOT NULL AND starttime IS NOT NULL GROUP BY 1
"""


def trips_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return ta.trips_by_hour(_rides(spark, folder))


STATION_SEASONALITY_SQL = """
SELECT start_station_id AS station_id, CAST(month(starttime) AS INTEGER) AS month, count(*) AS departures
FROM trip_records WHERE bikeid IS NOT NULL AND start_station_id IS NOT NULL AND starttime IS NOT NULL
GROUP BY 1, 2
"""


def station_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return ta.station_seasonality(_rides(spark, folder))


DATE_DIMENSION_SQL = """
WITH b AS (SELECT min(CAST(starttime AS DATE)) AS lo, max(CAST(starttime AS DATE)) AS hi
           FROM trip_records WHERE bikeid IS NOT NULL AND starttime IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_day FROM b WHERE lo IS NOT NULL)
SELECT date_day, CAST(year(date_day) AS INTEGER) AS year, CAST(quarter(date_day) AS INTEGER) AS quarter,
       CAST(month(date_day) AS INTEGER) AS month, CAST(day(date_day) AS INTEGER) AS day,
       CAST(isodow(date_day) AS INTEGER) AS day_of_week, CAST(week(date_day) AS INTEGER) AS week_of_year,
       isodow(date_day) >= 6 AS is_weekend
FROM d
"""


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return ta.calendar(_rides(spark, folder))


TOP_STATION_PAIRS_SQL = """
WITH p AS (SELECT start_station_id, end_station_id, count(*) AS trips FROM trip_records
           WHERE bikeid IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
           GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER) AS rank,
       start_station_id, end_station_id, trips
FROM p ORDER BY trips DESC, start_station_id, end_station_id LIMIT 20
"""


def top_station_pairs(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return ta.top_station_pairs(_rides(spark, folder), k)


ROUND_TRIP_SHARE_SQL = """
SELECT start_station_id AS station_id, count(*) AS trips,
       count(*) FILTER (WHERE end_station_id = start_station_id) AS round_trips,
       (count(*) FILTER (WHERE end_station_id = start_station_id)) / count(*) AS share
FROM trip_records WHERE bikeid IS NOT NULL AND start_station_id IS NOT NULL GROUP BY 1
"""


def round_trip_share(spark: SparkSession, folder: str) -> DataFrame:
    return ta.round_trip_share(_rides(spark, folder))


STATION_DAILY_NET_FLOW_SQL = """
WITH t AS (SELECT * FROM trip_records WHERE bikeid IS NOT NULL),
ev AS (SELECT start_station_id AS station_id, CAST(starttime AS DATE) AS day, 1 AS dep, 0 AS arr FROM t
       UNION ALL
       SELECT end_station_id, CAST(stoptime AS DATE), 0, 1 FROM t)
SELECT station_id, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM ev WHERE station_id IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
"""


def station_daily_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    return ta.station_daily_net_flow(_rides(spark, folder))


BIKE_RELOCATIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM trip_records WHERE bikeid IS NOT NULL AND starttime IS NOT NULL),
o AS (SELECT bikeid, starttime, start_station_id,
             lag(end_station_id) OVER w AS prev_end, lag(stoptime) OVER w AS prev_stop
      FROM r WINDOW w AS (PARTITION BY bikeid ORDER BY starttime NULLS FIRST, stoptime NULLS FIRST,
                          start_station_id NULLS FIRST, end_station_id NULLS FIRST))
SELECT bikeid, prev_end AS from_station_id, start_station_id AS to_station_id,
       prev_stop AS left_at, starttime AS picked_at
FROM o WHERE prev_end IS NOT NULL AND start_station_id IS NOT NULL AND prev_end <> start_station_id
"""


def bike_relocations(spark: SparkSession, folder: str) -> DataFrame:
    return ta.bike_relocations(tables.trip_records(spark, folder))


BIKE_DAILY_UTILIZATION_SQL = """
SELECT bikeid, CAST(starttime AS DATE) AS day, count(*) AS trips, CAST(sum(tripduration) AS BIGINT) AS ride_seconds
FROM trip_records WHERE bikeid IS NOT NULL AND starttime IS NOT NULL GROUP BY 1, 2
"""


def bike_daily_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return ta.bike_daily_utilization(tables.trip_records(spark, folder))


TRIP_DURATION_PERCENTILES_SQL = """
WITH c AS (SELECT membership_type, tripduration AS v, count(*) AS c FROM trip_records
           WHERE bikeid IS NOT NULL AND tripduration IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, sum(c) OVER (PARTITION BY membership_type) AS n,
             sum(c) OVER (PARTITION BY membership_type ORDER BY v ROWS UNBOUNDED PRECEDING) AS cum FROM c)
SELECT membership_type, CAST(max(n) AS BIGINT) AS trips,
       min(v) FILTER (WHERE cum >= ceil(n * 0.5)) AS p50,
       min(v) FILTER (WHERE cum >= ceil(n * 0.9)) AS p90,
       min(v) FILTER (WHERE cum >= ceil(n * 0.99)) AS p99
FROM r GROUP BY membership_type
"""


def trip_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return ta.trip_duration_percentiles(_rides(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ta.approx_duration_quantiles(_rides(spark, folder))


def approx_distinct_bikes_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return ta.approx_distinct_bikes_per_day(tables.trip_records(spark, folder))


RIDER_AGE_PROFILE_SQL = """
SELECT CASE WHEN birth_year BETWEEN 1901 AND 2014
            THEN CAST(floor((2024 - birth_year) / 10) * 10 AS INTEGER) END AS age_band,
       gender, count(*) AS trips
FROM trip_records WHERE bikeid IS NOT NULL GROUP BY 1, 2
"""


def rider_age_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ta.rider_age_profile(_rides(spark, folder))


MEMBERSHIP_MIX_BY_STATION_SQL = """
WITH t AS (SELECT start_station_id, lower(trim(membership_type)) AS k FROM trip_records
           WHERE bikeid IS NOT NULL AND start_station_id IS NOT NULL)
SELECT start_station_id AS station_id, count(*) AS trips,
       count(*) FILTER (WHERE k = 'subscriber') AS subscribers,
       count(*) FILTER (WHERE k = 'customer') AS customers,
       count(*) - count(*) FILTER (WHERE k = 'subscriber') - count(*) FILTER (WHERE k = 'customer') AS other,
       (count(*) FILTER (WHERE k = 'subscriber')) / count(*) AS subscriber_share
FROM t GROUP BY 1
"""


def membership_mix_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return ta.membership_mix_by_station(_rides(spark, folder))


TRIP_COUNTS_CUBE_SQL = """
SELECT membership_type, gender, CAST(month(starttime) AS INTEGER) AS month,
       CAST(grouping(membership_type, gender, month(starttime)) AS INTEGER) AS grouping_id,
       count(*) AS trips
FROM trip_records WHERE bikeid IS NOT NULL
GROUP BY CUBE (membership_type, gender, month(starttime))
"""


def trip_counts_cube(spark: SparkSession, folder: str) -> DataFrame:
    return ta.trip_counts_cube(_rides(spark, folder))


REVENUE_BY_PLAN_MONTH_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM {LATEST_PLANS_SQL} WHERE plan_id IS NOT NULL),
p AS (SELECT *, row_number() OVER () AS plan_row FROM d),
t AS (SELECT strftime(starttime, '%Y-%m') AS month, tripduration FROM trip_records
      WHERE bikeid IS NOT NULL AND starttime IS NOT NULL)
SELECT p.plan_id, p.name AS plan_name, p.price, t.month, count(*) AS trips,
       CAST(CAST(sum({fare_cents_sql('p.price', 'p.price_per_min', 't.tripduration')}) AS DECIMAL(38,0)) / 100
            AS DECIMAL(26,2)) AS revenue
FROM t CROSS JOIN p GROUP BY p.plan_row, p.plan_id, p.name, p.price, t.month
"""


def revenue_by_plan_month(spark: SparkSession, folder: str) -> DataFrame:
    plan_rows = models.latest_extract(tables.pricing_plans(spark, folder)).where(
        "plan_id IS NOT NULL").distinct()
    return ta.revenue_by_plan_month(_rides(spark, folder), plan_rows).select(
        "plan_id", "plan_name", "price", "month", "trips", "revenue")


WEEKDAY_HOUR_PROFILE_SQL = """
WITH t AS (SELECT starttime FROM trip_records WHERE bikeid IS NOT NULL AND starttime IS NOT NULL),
b AS (SELECT min(CAST(starttime AS DATE)) AS lo, max(CAST(starttime AS DATE)) AS hi FROM t),
d AS (SELECT isodow(CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE)) AS dow FROM b),
days AS (SELECT dow, count(*) AS days FROM d GROUP BY 1),
cells AS (SELECT w AS dow, h FROM range(1, 8) r1(w), range(0, 24) r2(h)),
c AS (SELECT isodow(starttime) AS dow, hour(starttime) AS h, count(*) AS trips FROM t GROUP BY 1, 2)
SELECT CAST(cells.dow AS INTEGER) AS day_of_week, CAST(cells.h AS INTEGER) AS hour,
       coalesce(c.trips, 0) AS trips, coalesce(days.days, 0) AS days,
       coalesce(c.trips, 0) / NULLIF(coalesce(days.days, 0), 0) AS avg_trips
FROM cells LEFT JOIN c ON cells.dow = c.dow AND cells.h = c.h LEFT JOIN days ON cells.dow = days.dow
"""


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ta.weekday_hour_profile(_rides(spark, folder))


def approx_top_start_stations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Busiest departure stations; ties go to the smaller id."""
    return ta.top_start_stations(tables.trip_records(spark, folder), k)


def station_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of stations in the trip network, links weighted by trip counts."""
    nodes, edges = trip_graph(_rides(spark, folder))
    return pagerank(nodes, edges)


def station_usage_clusters(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    """Stations grouped by the shape of their hourly departure profile (k-means fixed point)."""
    return kmeans_clusters(hourly_profiles(_rides(spark, folder)), k)


def hourly_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly departures per station for June 2024, learned from trips before June."""
    return hourly_forecast(_rides(spark, folder))


def membership_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each June ride is a casual customer's, learned from earlier rides."""
    return classify_membership(_rides(spark, folder))
