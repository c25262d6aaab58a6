"""Trip models and demand reports match their SQL statements at sf0.01."""

from __future__ import annotations

import pytest

from spokeline.plans import trips as jobs
from tests.oracle import assert_same

CASES = [
    ("trips_staged", jobs.trips_staged, jobs.STAGED_TRIPS_SQL),
    ("station_dimension", jobs.station_dimension, jobs.STATION_DIMENSION_SQL),
    ("trip_facts", jobs.trip_facts, jobs.TRIP_FACTS_SQL),
    ("popular_stations_revenue", jobs.popular_stations_revenue, jobs.POPULAR_STATIONS_REVENUE_SQL),
    ("popular_destinations", jobs.popular_destinations, jobs.POPULAR_DESTINATIONS_SQL),
    ("longest_trips", jobs.longest_trips, jobs.LONGEST_TRIPS_SQL),
    ("average_trip_distance", jobs.average_trip_distance, jobs.AVERAGE_TRIP_DISTANCE_SQL),
    ("average_trips_per_period", jobs.average_trips_per_period, jobs.AVERAGE_TRIPS_PER_PERIOD_SQL),
    ("trips_by_hour", jobs.trips_by_hour, jobs.TRIPS_BY_HOUR_SQL),
    ("station_seasonality", jobs.station_seasonality, jobs.STATION_SEASONALITY_SQL),
    ("date_dimension", jobs.date_dimension, jobs.DATE_DIMENSION_SQL),
    ("top_station_pairs", jobs.top_station_pairs, jobs.TOP_STATION_PAIRS_SQL),
    ("round_trip_share", jobs.round_trip_share, jobs.ROUND_TRIP_SHARE_SQL),
    ("station_daily_net_flow", jobs.station_daily_net_flow, jobs.STATION_DAILY_NET_FLOW_SQL),
    ("bike_relocations", jobs.bike_relocations, jobs.BIKE_RELOCATIONS_SQL),
    ("bike_daily_utilization", jobs.bike_daily_utilization, jobs.BIKE_DAILY_UTILIZATION_SQL),
    ("trip_duration_percentiles", jobs.trip_duration_percentiles, jobs.TRIP_DURATION_PERCENTILES_SQL),
    ("rider_age_profile", jobs.rider_age_profile, jobs.RIDER_AGE_PROFILE_SQL),
    ("membership_mix_by_station", jobs.membership_mix_by_station, jobs.MEMBERSHIP_MIX_BY_STATION_SQL),
    ("trip_counts_cube", jobs.trip_counts_cube, jobs.TRIP_COUNTS_CUBE_SQL),
    ("revenue_by_plan_month", jobs.revenue_by_plan_month, jobs.REVENUE_BY_PLAN_MONTH_SQL),
    ("weekday_hour_profile", jobs.weekday_hour_profile, jobs.WEEKDAY_HOUR_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)
