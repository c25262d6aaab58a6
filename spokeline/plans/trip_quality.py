"""Trip quality report jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeline.config import in_utc
from spokeline.operators import trip_quality as tq
from spokeline.schemas import RAW_TRIP_COLUMNS
from spokeline.sources import tables


@in_utc
def trip_time_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return tq.time_anomalies(tables.trip_records(spark, folder))


TRIP_TIME_ANOMALIES_SQL = """
SELECT starttime, stoptime, tripduration, bikeid, start_station_id,
  CASE WHEN tripduration IS NULL THEN 'missing_duration'
       WHEN starttime IS NULL OR stoptime IS NULL THEN 'missing_time'
       WHEN stoptime < starttime THEN 'stop_before_start'
       WHEN tripduration <= 0 THEN 'non_positive'
       WHEN tripduration > 86400 THEN 'over_one_day'
       WHEN abs(tripduration - trunc((epoch_us(stoptime) - epoch_us(starttime)) / 1000000)) > 1 THEN 'mismatch'
  END AS anomaly
FROM trip_records WHERE anomaly IS NOT NULL
"""


def exact_duplicate_trips(spark: SparkSession, folder: str) -> DataFrame:
    return tq.exact_duplicates(tables.trip_records(spark, folder))


EXACT_DUPLICATE_TRIPS_SQL = f"""
SELECT {', '.join(RAW_TRIP_COLUMNS)}, count(*) AS copies FROM trip_records
GROUP BY ALL HAVING count(*) >= 2
"""


def trip_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return tq.key_collisions(tables.trip_records(spark, folder))


TRIP_KEY_COLLISIONS_SQL = f"""
WITH d AS (SELECT {', '.join(RAW_TRIP_COLUMNS)}, count(*) AS n FROM trip_records
           WHERE bikeid IS NOT NULL GROUP BY ALL)
SELECT starttime AS start_time, stoptime AS stop_time, start_station_id, end_station_id, bikeid AS bike_id,
       usertype AS user_type, birth_year, gender, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM d GROUP BY starttime, stoptime, start_station_id, end_station_id, bikeid, usertype, birth_year, gender
HAVING sum(n) >= 2
"""


def station_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return tq.name_variants(tables.trip_records(spark, folder))


STATION_NAME_VARIANTS_SQL = """
WITH s AS (SELECT start_station_id AS station_id, start_station_name AS name FROM trip_records
           UNION ALL SELECT end_station_id, end_station_name FROM trip_records),
c AS (SELECT station_id, name, count(*) AS rows,
             lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))) AS f
      FROM s WHERE station_id IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, count(*) OVER (PARTITION BY station_id) AS k,
             count(*) OVER (PARTITION BY station_id, f) AS same FROM c)
SELECT station_id, name, rows, same >= 2 AS same_folded FROM w WHERE k >= 2
"""


def station_coordinate_drift(spark: SparkSession, folder: str) -> DataFrame:
    return tq.coordinate_drift(tables.trip_records(spark, folder))


STATION_COORDINATE_DRIFT_SQL = """
WITH s AS (SELECT start_station_id AS id, start_station_latitude AS la, start_station_longitude AS lo FROM trip_records
           UNION ALL SELECT end_station_id, end_station_latitude, end_station_longitude FROM trip_records),
p AS (SELECT id, la, lo, count(*) AS n FROM s
      WHERE id IS NOT NULL AND la IS NOT NULL AND lo IS NOT NULL AND NOT (la = 0 AND lo = 0) GROUP BY 1, 2, 3),
u AS (SELECT id, arg_max(la, (n, -la, -lo)) AS ula, arg_max(lo, (n, -la, -lo)) AS ulo, count(*) AS positions
      FROM p GROUP BY id)
SELECT u.id AS station_id, ula AS usual_latitude, ulo AS usual_longitude, positions,
       max(2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin((radians(p.la) - radians(ula)) / 2), 2)
           + cos(radians(ula)) * cos(radians(p.la)) * pow(sin((radians(p.lo) - radians(ulo)) / 2), 2))))) AS spread_m
FROM u JOIN p ON u.id = p.id GROUP BY u.id, ula, ulo, positions
"""
