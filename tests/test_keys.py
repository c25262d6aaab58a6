"""Trip keys are equal exactly when the eight key fields are equal."""

from __future__ import annotations

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spokeline.functions.keys import surrogate_key
from spokeline.operators import models
from spokeline.schemas import RAW_TRIPS
from spokeline.config import session_setting

# Made-up key fields, including texts that look like the key's own separators and markers.
texts = st.one_of(st.none(), st.sampled_from(["", "~", ",", "1:", "1:,", "0", "1", "2", "Subscriber", "a,b", "3:abc"]))
ints = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
times = st.one_of(st.none(), st.sampled_from([datetime(2024, 1, 1), datetime(2024, 1, 1, 0, 0, 0, 1000)]))
rows = st.lists(st.tuples(times, times, ints, ints, st.integers(1, 3), texts, ints, ints), min_size=2, max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_keys_equal_exactly_when_fields_equal(spark, fields):
    full = [(60, a, b, c, "n", 1.0, 1.0, d, "m", 1.0, 1.0, bike, "Customer", u, y, g)
            for a, b, c, d, bike, u, y, g in fields]
    staged = models.stage_trips(spark.createDataFrame(full, RAW_TRIPS)).collect()
    by_key: dict = {}
    for r in staged:
        fields_of_row = tuple(r[f] for f in models.TRIP_KEY_FIELDS)
        by_key.setdefault(r.trip_key, set()).add(fields_of_row)
    assert all(len(v) == 1 for v in by_key.values())
    assert len(by_key) == len({tuple(r[f] for f in models.TRIP_KEY_FIELDS) for r in staged})


def test_keys_do_not_depend_on_the_session_zone(spark):
    # The first two times fall in an hour that New York skips.
    times = [datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 3, 30), datetime(2024, 1, 1, 0, 0, 0, 120000)]
    frame = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    keys = {}
    for zone in ("UTC", "America/New_York"):
        with session_setting(spark, "spark.sql.session.timeZone", zone):
            keys[zone] = [r[0] for r in frame.select(surrogate_key(frame, ["t"])).collect()]
    assert keys["UTC"] == keys["America/New_York"] and len(set(keys["UTC"])) == 3
