"""Jobs over the whole ride history: its repair, and the station stock that it implies."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.config import in_utc, new_work_dir
from spokeline.operators import ride_history as R
from spokeline.schemas import RAW_TRIP_COLUMNS
from spokeline.sources import sinks, tables


def clean_history(trips: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Repair the ride history into new versions of two tables below ``target``: ``clean`` and ``set_aside``.

    Rows set aside keep their repaired columns and name every check they fail
    (``failed_checks``). Each input row is in one of the two: ``copies`` of
    the clean rows and the rows set aside add up to the input. The stations
    are written first, so that Spark knows their size when it joins them.
    """
    stations = sinks.replace_table(R.usual_stations(trips), os.path.join(target, "usual_stations"))
    repaired = R.repair_trips(trips, stations)
    checked = repaired.withColumn("failed_checks", R.failed_checks(repaired))
    aside = sinks.replace_table(checked.where(F.size("failed_checks") > 0), os.path.join(target, "set_aside"))
    passed = checked.where(F.size("failed_checks") == 0)
    return sinks.replace_table(R.distinct_with_copies(passed), os.path.join(target, "clean")), aside


def trip_history_cleaning(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every distinct ride that passes the checks after repair, with the number of rows it stands for."""
    return clean_history(tables.trip_records(spark, folder), target or new_work_dir(spark, "clean-trips"))[0]


def _repaired_side(station: str, side: str) -> str:
    return ", ".join(f"coalesce({station}.{field}, {side}_station_{field}) AS {side}_station_{field}"
                     for field in ("name", "latitude", "longitude"))


REPAIRED_TRIPS_SQL = f"""
WITH sides AS (
  SELECT start_station_id AS id, start_station_name AS name, start_station_latitude AS la, start_station_longitude AS lo
  FROM trip_records UNION ALL
  SELECT end_station_id, end_station_name, end_station_latitude, end_station_longitude FROM trip_records),
names AS (SELECT id, arg_max(name, (n, name)) AS name FROM (
  SELECT id, name, count(*) AS n FROM sides WHERE id IS NOT NULL AND name IS NOT NULL GROUP BY ALL) GROUP BY id),
places AS (SELECT id, arg_max(la, (n, -la, -lo)) AS latitude, arg_max(lo, (n, -la, -lo)) AS longitude FROM (
  SELECT id, la, lo, count(*) AS n FROM sides
  WHERE id IS NOT NULL AND la IS NOT NULL AND lo IS NOT NULL AND NOT (la = 0 AND lo = 0) GROUP BY ALL) GROUP BY id),
stations AS (SELECT coalesce(n.id, p.id) AS id, name, latitude, longitude FROM names n FULL JOIN places p ON n.id = p.id)
SELECT tripduration, starttime, stoptime, start_station_id, {_repaired_side('s', 'start')},
       end_station_id, {_repaired_side('e', 'end')}, bikeid,
       CASE lower(trim(membership_type)) WHEN 'null' THEN 'null' WHEN 'customer' THEN 'Customer'
            WHEN 'subscriber' THEN 'Subscriber' ELSE membership_type END AS membership_type,
       CASE WHEN trim(usertype) IN ('0', '1', '2') THEN trim(usertype) ELSE usertype END AS usertype, birth_year, gender
FROM trip_records LEFT JOIN stations s ON s.id = start_station_id LEFT JOIN stations e ON e.id = end_station_id
"""

TRIP_HISTORY_CLEANING_SQL = f"""
SELECT {', '.join(RAW_TRIP_COLUMNS)}, count(*) AS copies FROM ({REPAIRED_TRIPS_SQL})
WHERE bikeid IS NOT NULL AND tripduration >= 1
  AND (membership_type IS NULL OR membership_type IN ('null', 'Customer', 'Subscriber'))
  AND (usertype IS NULL OR usertype IN ('0', '1', '2')) AND (gender IS NULL OR gender IN (0, 1, 2))
GROUP BY ALL
"""


@in_utc
def station_stock_history(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes standing at each station at the end of each day, rebuilt from the rides."""
    return R.station_stock(tables.trip_records(spark, folder))


STATION_STOCK_HISTORY_SQL = """
WITH t AS (SELECT DISTINCT bikeid, starttime, stoptime, end_station_id FROM trip_records
           WHERE bikeid IS NOT NULL AND starttime IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(starttime)::DATE, max(starttime)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM t),
latest AS (SELECT DISTINCT ON (day, bikeid) * FROM days JOIN t ON starttime < day + INTERVAL 1 DAY
           ORDER BY day, bikeid, starttime DESC, stoptime DESC NULLS LAST, end_station_id DESC NULLS LAST)
SELECT end_station_id AS station_id, day, count(*) AS bikes, count(*) FILTER (starttime < day) AS idle_bikes
FROM latest WHERE end_station_id IS NOT NULL AND stoptime <= day + INTERVAL 1 DAY GROUP BY ALL
"""
