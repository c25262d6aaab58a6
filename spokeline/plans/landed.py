"""Jobs over the landed feed tables: daily extracts, compaction, station reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline import schemas as S
from spokeline.config import in_utc, new_work_dir
from spokeline.operators import models, stations as st
from spokeline.operators import rebalancing as rb
from spokeline.operators.forecasting import availability_forecast
from spokeline.plans.trips import STATION_DIMENSION_SQL
from spokeline.sources import sinks, tables

INFO_EXTRACT_DAY = "2024-06-24"
STATUS_EXTRACT_DAY = "2024-06-25"
STATUS_EXTRACT_COLUMNS = [c for c in S.LANDED_STATUS_COLUMNS if c != "legacy_id"]


def extract_day(landed: DataFrame, day: str, columns: list[str]) -> DataFrame:
    """Rows of one run date, repeats kept, columns in landed order."""
    return landed.where(F.col("batch_run_date") == F.lit(day).cast("date")).select(*columns)


def _table_name(prefix: str, work_dir: str) -> str:
    return f"{prefix}_{os.path.basename(work_dir).replace('-', '_')}"


def info_daily_extract(spark: SparkSession, folder: str, day: str = INFO_EXTRACT_DAY, table: str | None = None) -> DataFrame:
    """Copy one run date of landed information into a daily table (a new one unless named), replacing its rows."""
    rows = extract_day(tables.info_history(spark, folder), day, S.LANDED_INFO_COLUMNS)
    work = new_work_dir(spark, "info-daily")
    name = table or _table_name("info_daily", work)
    sinks.ensure_table(spark, name, S.LANDED_INFO, work)
    sinks.overwrite_by_position(rows, name)
    return spark.table(name)


def status_daily_extract(spark: SparkSession, folder: str, day: str = STATUS_EXTRACT_DAY, table: str | None = None) -> DataFrame:
    """Copy one run date of landed status (no legacy_id) into a daily table (a new one unless named), replacing that date."""
    rows = extract_day(tables.status_history(spark, folder), day, STATUS_EXTRACT_COLUMNS)
    schema = S.T.StructType([f for f in S.LANDED_STATUS.fields if f.name != "legacy_id"])
    work = new_work_dir(spark, "status-daily")
    name = table or _table_name("status_daily", work)
    sinks.ensure_table(spark, name, schema, work, partition_by="batch_run_date")
    sinks.overwrite_partition(rows, name, "batch_run_date", day)
    return spark.table(name).where(F.col("batch_run_date") == F.lit(day).cast("date"))


EXTRACT_INFO_SQL = f"""
SELECT window_start, station_id, longitude, latitude, name, region_id, capacity, last_updated_tmp,
       batch_run_date
FROM info_history WHERE batch_run_date = DATE '{INFO_EXTRACT_DAY}'
"""

EXTRACT_STATUS_SQL = f"""
SELECT {', '.join(STATUS_EXTRACT_COLUMNS)}
FROM status_history WHERE batch_run_date = DATE '{STATUS_EXTRACT_DAY}'
"""


def landed_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the landed status table into ~128 MiB files per date, then switch readers over.

    The compacted copy is written to a new folder while the table still
    points at the old one; one metadata statement then moves the table to
    the new folder, so readers see the old files or the new, never a mix.
    """
    source = tables.table_path(folder, "status_history")
    work = new_work_dir(spark, "status-compaction")
    name = _table_name("status_landed", work)
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{source}'")
    target = os.path.join(work, "v2")
    sinks.compact_partitioned(spark, spark.table(name), sinks.folder_bytes(spark, source), target,
                              "batch_run_date")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{target}'")
    spark.catalog.refreshTable(name)
    return spark.read.schema(S.LANDED_STATUS).parquet(target).select(*S.LANDED_STATUS_COLUMNS)


def trip_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """A few raw trips, as they are."""
    return tables.trip_records(spark, folder).limit(n)


def latest_station_state(spark: SparkSession, folder: str) -> DataFrame:
    return st.latest_station_state(tables.status_history(spark, folder))


LATEST_STATION_STATE_SQL = f"""
SELECT {', '.join(st.LATEST_STATE_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY
    max_last_updated DESC NULLS LAST, window_start DESC NULLS LAST, max_last_reported DESC NULLS LAST,
    {', '.join(f'{c} DESC NULLS LAST' for c in S.LANDED_STATUS_COLUMNS
               if c not in ('station_id', 'max_last_updated', 'window_start', 'max_last_reported'))}) AS rn
  FROM status_history WHERE station_id IS NOT NULL) WHERE rn = 1
"""

LATEST_STATION_INFO_SQL = """
SELECT station_id, name, latitude, longitude, region_id, capacity FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY last_updated_tmp DESC NULLS LAST,
    window_start DESC NULLS LAST, name DESC NULLS LAST, latitude DESC NULLS LAST,
    longitude DESC NULLS LAST, region_id DESC NULLS LAST, capacity DESC NULLS LAST) AS rn
  FROM info_history WHERE station_id IS NOT NULL) WHERE rn = 1
"""


def station_map(spark: SparkSession, folder: str) -> DataFrame:
    return st.station_map(tables.status_history(spark, folder), tables.info_history(spark, folder))


STATION_MAP_SQL = f"""
SELECT s.station_id, i.name, i.latitude, i.longitude, i.region_id, i.capacity, s.num_bikes_available,
       s.num_ebikes_available, s.num_docks_available, s.is_renting, s.max_last_updated
FROM ({LATEST_STATION_STATE_SQL}) s LEFT JOIN ({LATEST_STATION_INFO_SQL}) i ON s.station_id = i.station_id
"""


def ebike_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return st.ebike_distribution(tables.status_history(spark, folder))


EBIKE_DISTRIBUTION_SQL = f"""
WITH l AS ({LATEST_STATION_STATE_SQL}), t AS (SELECT sum(num_ebikes_available) AS total FROM l)
SELECT station_id, num_ebikes_available,
       CASE WHEN total <> 0 THEN num_ebikes_available / total END AS share
FROM l, t
"""


def availability_by_region_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return st.availability_by_region(station_map(spark, folder))


AVAILABILITY_BY_REGION_ROLLUP_SQL = f"""
WITH m AS ({STATION_MAP_SQL})
SELECT region_id, false AS is_total, count(*) AS stations, CAST(sum(num_bikes_available) AS BIGINT) AS bikes,
       CAST(sum(num_ebikes_available) AS BIGINT) AS ebikes, CAST(sum(num_docks_available) AS BIGINT) AS docks
FROM m GROUP BY region_id
UNION ALL
SELECT NULL, true, count(*), CAST(sum(num_bikes_available) AS BIGINT), CAST(sum(num_ebikes_available) AS BIGINT),
       CAST(sum(num_docks_available) AS BIGINT) FROM m
"""


def supply_vs_demand(spark: SparkSession, folder: str) -> DataFrame:
    trips = models.rides_with_bike(tables.trip_records(spark, folder))
    return st.supply_vs_demand(tables.status_history(spark, folder), trips)


SUPPLY_VS_DEMAND_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_STATION_STATE_SQL}) WHERE legacy_id IS NOT NULL),
t AS (SELECT * FROM trip_records WHERE bikeid IS NOT NULL AND starttime IS NOT NULL),
d AS (SELECT date_diff('day', min(CAST(starttime AS DATE)), max(CAST(starttime AS DATE))) + 1 AS days FROM t),
h AS (SELECT start_station_id, hour(starttime) AS h, count(*) AS n FROM t
      WHERE start_station_id IS NOT NULL GROUP BY 1, 2),
b AS (SELECT start_station_id, h, n FROM (
        SELECT *, row_number() OVER (PARTITION BY start_station_id ORDER BY n DESC, h) AS rn FROM h) WHERE rn = 1)
SELECT l.station_id, l.legacy_id, l.num_bikes_available, CAST(b.h AS INTEGER) AS busiest_hour,
       b.n / d.days AS mean_departures, l.num_bikes_available - b.n / d.days AS gap
FROM l LEFT JOIN b ON l.legacy_id = b.start_station_id CROSS JOIN d
"""


def station_empty_full_time(spark: SparkSession, folder: str) -> DataFrame:
    return st.empty_full_windows(tables.status_history(spark, folder))


STATION_EMPTY_FULL_TIME_SQL = """
WITH w AS (SELECT station_id, window_start, bool_or(num_bikes_available = 0) AS e,
                  bool_or(num_docks_available = 0) AS f
           FROM status_history WHERE station_id IS NOT NULL GROUP BY 1, 2)
SELECT station_id, CAST(window_start AS DATE) AS day, count(*) AS windows,
       count(*) FILTER (WHERE e) AS empty_windows, count(*) FILTER (WHERE f) AS full_windows
FROM w GROUP BY 1, 2
"""


@in_utc
def station_outage_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return st.outage_episodes(tables.status_history(spark, folder))


STATION_OUTAGE_EPISODES_SQL = """
WITH w AS (SELECT station_id, window_start FROM status_history WHERE station_id IS NOT NULL
           GROUP BY 1, 2 HAVING max(num_bikes_available) = 0 AND min(num_bikes_available) = 0),
r AS (SELECT *, epoch(window_start) // 600 - row_number() OVER (PARTITION BY station_id ORDER BY window_start) AS g
      FROM w)
SELECT station_id, min(window_start) AS episode_start, max(window_start) + INTERVAL 10 MINUTE AS episode_end,
       count(*) AS windows
FROM r GROUP BY station_id, g
"""


@in_utc
def stale_station_reports(spark: SparkSession, folder: str) -> DataFrame:
    return st.stale_reports(tables.status_history(spark, folder))


STALE_STATION_REPORTS_SQL = """
WITH s AS (SELECT station_id, CAST(window_start AS DATE) AS day,
                  CAST(epoch(max_last_updated) - epoch(max_last_reported) AS BIGINT) AS lag
           FROM status_history WHERE station_id IS NOT NULL AND max_last_reported IS NOT NULL
             AND max_last_updated IS NOT NULL)
SELECT station_id, day, count(*) AS stale_rows, max(lag) AS max_staleness_seconds
FROM s WHERE lag > 300 GROUP BY 1, 2
"""


def station_info_changes(spark: SparkSession, folder: str) -> DataFrame:
    return st.station_info_changes(tables.info_history(spark, folder))


STATION_INFO_CHANGES_SQL = """
WITH w AS (SELECT station_id, window_start,
                  max({'n0': name IS NOT NULL, 'n': name, 'la0': latitude IS NOT NULL, 'la': latitude,
                       'lo0': longitude IS NOT NULL, 'lo': longitude, 'r0': region_id IS NOT NULL,
                       'r': region_id, 'c0': capacity IS NOT NULL, 'c': capacity}) AS a
           FROM info_history WHERE station_id IS NOT NULL GROUP BY 1, 2),
f AS (SELECT station_id, window_start, a, lag(a) OVER (PARTITION BY station_id ORDER BY window_start) AS p,
             row_number() OVER (PARTITION BY station_id ORDER BY window_start) AS rn FROM w),
v AS (SELECT * FROM f WHERE rn = 1 OR a IS DISTINCT FROM p)
SELECT station_id, a.n AS name, a.la AS latitude, a.lo AS longitude, a.r AS region_id, a.c AS capacity,
       window_start AS valid_from, lead(window_start) OVER (PARTITION BY station_id ORDER BY window_start) AS valid_to
FROM v
"""


def rebalancing_needs(spark: SparkSession, folder: str, horizon: int = 3) -> DataFrame:
    """Each station's surplus or deficit of bikes for the next ``horizon`` hours."""
    stations = st.station_map(tables.status_history(spark, folder), tables.info_history(spark, folder))
    latest = st.latest_station_state(tables.status_history(spark, folder)).select("station_id", "legacy_id")
    rates = rb.hourly_rates(models.rides_with_bike(tables.trip_records(spark, folder)))
    return rb.station_needs(stations.join(latest, "station_id"), rates, horizon)


def station_rebalancing_plan(spark: SparkSession, folder: str, horizon: int = 3) -> DataFrame:
    """Truck moves that bring each region's stations to their expected demand for the next hours."""
    return rb.plan_moves(rebalancing_needs(spark, folder, horizon))


def conformed_station_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One station table for trips and feeds, with the ids of both."""
    dimension = models.station_dimension(models.stage_trips(tables.trip_records(spark, folder)))
    return st.conformed_stations(dimension, tables.status_history(spark, folder), tables.info_history(spark, folder))


CONFORMED_STATION_DIMENSION_SQL = f"""
WITH t AS ({STATION_DIMENSION_SQL}), f AS (
  SELECT s.station_id AS feed_station_id, s.legacy_id, i.* EXCLUDE (station_id)
  FROM ({LATEST_STATION_STATE_SQL}) s LEFT JOIN ({LATEST_STATION_INFO_SQL}) i USING (station_id))
SELECT coalesce(t.station_id, f.legacy_id) AS station_id, f.feed_station_id, coalesce(f.name, t.name) AS name,
       coalesce(f.latitude, t.latitude) AS latitude, coalesce(f.longitude, t.longitude) AS longitude, f.region_id, f.capacity,
       t.station_id IS NOT NULL AS in_trips, f.feed_station_id IS NOT NULL AS in_feed
FROM f FULL JOIN t ON f.legacy_id = t.station_id
"""


def unmet_bike_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Departures lost per station and day while a station has no bikes."""
    return st.unmet_demand(tables.status_history(spark, folder), models.rides_with_bike(tables.trip_records(spark, folder)))


UNMET_BIKE_DEMAND_SQL = f"""
WITH starts AS (SELECT * FROM trip_records WHERE bikeid IS NOT NULL AND starttime IS NOT NULL),
span AS (SELECT date_diff('day', min(starttime)::DATE, max(starttime)::DATE) + 1 AS days FROM starts),
empty AS (SELECT station_id, window_start FROM status_history WHERE station_id IS NOT NULL GROUP BY ALL
  HAVING bool_or(is_renting = 1) AND max(num_bikes_available) = 0 AND min(num_bikes_available) = 0),
priced AS (SELECT e.station_id, e.window_start::DATE AS day, CASE WHEN l.legacy_id IS NOT NULL THEN
    (SELECT count(*) FROM starts t WHERE t.start_station_id = l.legacy_id AND hour(t.starttime) = hour(e.window_start))
    / (SELECT days FROM span) / 6 END AS lost
  FROM empty e JOIN ({LATEST_STATION_STATE_SQL}) l USING (station_id))
SELECT station_id, day, count(*) AS empty_windows, sum(lost) AS lost_departures FROM priced GROUP BY ALL
"""


FORECAST_WINDOWS_FROM = "2024-06-25 00:00:00"


def bike_availability_forecast(spark: SparkSession, folder: str, since: str = FORECAST_WINDOWS_FROM) -> DataFrame:
    """Each station's bikes an hour ahead, for every landed window from ``since`` on."""
    return availability_forecast(tables.status_history(spark, folder), since)
