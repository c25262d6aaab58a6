"""Declared schemas of the feeds, the landed tables, trips and plans.

Feeds are parsed with these fixed schemas (never inferred), so a mistyped
field reads as null on its own and unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Record of the message log (the Kafka source's own columns).
MESSAGE = T.StructType([
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

STATUS_TOPIC = "gbfs.station_status"
INFO_TOPIC = "gbfs.station_information"

# The 14 fields of a station object in the status document.
STATUS_STATION = T.StructType([
    T.StructField("legacy_id", T.StringType()),
    T.StructField("num_docks_available", T.IntegerType()),
    T.StructField("is_renting", T.IntegerType()),
    T.StructField("is_installed", T.IntegerType()),
    T.StructField("num_ebikes_available", T.IntegerType()),
    T.StructField("num_docks_disabled", T.IntegerType()),
    T.StructField("last_reported", T.LongType()),
    T.StructField("eightd_has_available_keys", T.BooleanType()),
    T.StructField("num_bikes_available", T.IntegerType()),
    T.StructField("num_bikes_disabled", T.IntegerType()),
    T.StructField("num_scooters_unavailable", T.IntegerType()),
    T.StructField("is_returning", T.IntegerType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("num_scooters_available", T.IntegerType()),
])
STATUS_FIELDS = [f.name for f in STATUS_STATION.fields]

# Newer status documents add one field; older ones read it as null.
STATUS_STATION_EVOLVED = T.StructType(
    STATUS_STATION.fields + [T.StructField("num_docks_reserved", T.IntegerType())])

# The 15 fields of a station object in the information document.
INFO_STATION = T.StructType([
    T.StructField("short_name", T.StringType()),
    T.StructField("rental_methods", T.ArrayType(T.StringType())),
    T.StructField("has_kiosk", T.BooleanType()),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("station_type", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("electric_bike_surcharge_waiver", T.BooleanType()),
    T.StructField("name", T.StringType()),
    T.StructField("region_id", T.StringType()),
    T.StructField("eightd_has_key_dispenser", T.BooleanType()),
    T.StructField("eightd_station_services", T.ArrayType(T.StringType())),
    T.StructField("lat", T.DoubleType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("rental_uris", T.MapType(T.StringType(), T.StringType())),
    T.StructField("external_id", T.StringType()),
])
INFO_FIELDS = [f.name for f in INFO_STATION.fields]

# Only the fields the information jobs use: a narrow parse schema keeps the
# JSON parser from materialising arrays and maps nobody reads.
INFO_STATION_NARROW = T.StructType([
    f for f in INFO_STATION.fields
    if f.name in ("station_id", "lon", "lat", "name", "region_id", "capacity")])


def document(station: T.StructType) -> T.StructType:
    """The feed envelope around an array of station objects."""
    return T.StructType([
        T.StructField("data", T.StructType([
            T.StructField("stations", T.ArrayType(station))])),
        T.StructField("last_updated", T.LongType()),
        T.StructField("ttl", T.IntegerType()),
        T.StructField("version", T.StringType()),
    ])


STATUS_DOCUMENT = document(STATUS_STATION)
INFO_DOCUMENT = document(INFO_STATION)

LANDED_STATUS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("legacy_id", T.LongType()),
    T.StructField("num_ebikes_available", T.LongType()),
    T.StructField("num_bikes_available", T.LongType()),
    T.StructField("num_bikes_disabled", T.LongType()),
    T.StructField("is_installed", T.LongType()),
    T.StructField("is_returning", T.LongType()),
    T.StructField("is_renting", T.LongType()),
    T.StructField("eightd_has_available_keys", T.BooleanType()),
    T.StructField("num_docks_available", T.LongType()),
    T.StructField("num_docks_disabled", T.LongType()),
    T.StructField("num_scooters_available", T.LongType()),
    T.StructField("num_scooters_unavailable", T.LongType()),
    T.StructField("max_last_reported", T.TimestampNTZType()),
    T.StructField("max_last_updated", T.TimestampNTZType()),
    T.StructField("batch_run_date", T.DateType()),
])
LANDED_STATUS_COLUMNS = [f.name for f in LANDED_STATUS.fields]

LANDED_INFO = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("name", T.StringType()),
    T.StructField("region_id", T.StringType()),
    T.StructField("capacity", T.LongType()),
    T.StructField("last_updated_tmp", T.TimestampNTZType()),
    T.StructField("batch_run_date", T.DateType()),
])
LANDED_INFO_COLUMNS = [f.name for f in LANDED_INFO.fields]

RAW_TRIPS = T.StructType([
    T.StructField("tripduration", T.LongType()),
    T.StructField("starttime", T.TimestampNTZType()),
    T.StructField("stoptime", T.TimestampNTZType()),
    T.StructField("start_station_id", T.LongType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("start_station_latitude", T.DoubleType()),
    T.StructField("start_station_longitude", T.DoubleType()),
    T.StructField("end_station_id", T.LongType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("end_station_latitude", T.DoubleType()),
    T.StructField("end_station_longitude", T.DoubleType()),
    T.StructField("bikeid", T.LongType()),
    T.StructField("membership_type", T.StringType()),
    T.StructField("usertype", T.StringType()),
    T.StructField("birth_year", T.LongType()),
    T.StructField("gender", T.LongType()),
])
RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIPS.fields]

PLAN_COLUMNS = ["is_taxable", "name", "description", "price", "price_per_min",
                "plan_id", "currency", "curr_date"]

PLANS = T.StructType([
    T.StructField("is_taxable", T.BooleanType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("price_per_min", T.DoubleType()),
    T.StructField("plan_id", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("curr_date", T.DateType()),
])

PLAN_HISTORY = T.StructType(PLANS.fields + [
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
])
