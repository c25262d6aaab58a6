"""Plan history: the whole-history rebuild, the one-run merge, and a plain-Python fold."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spokeline import schemas as S
from spokeline.operators import history as H

COLS = S.PLAN_COLUMNS


def midnight(d: date | None) -> datetime | None:
    return None if d is None else datetime(d.year, d.month, d.day)


def later(a, b) -> bool:
    """SQL ``a > b``: unknown (false) when either side is null."""
    return a is not None and b is not None and a > b


def python_fold(rows: list[dict]) -> Counter:
    """Apply each extract in loaded_on order to a history held in plain lists."""
    versions: list[dict] = []
    for run in sorted({r["loaded_on"] for r in rows}):
        extract = {tuple(r[c] for c in COLS) for r in rows if r["loaded_on"] == run and r["plan_id"]}
        by_key: dict = {}
        for t in extract:
            by_key.setdefault(t[COLS.index("plan_id")], []).append(t)
        open_by_key = {v["plan_id"]: v for v in versions if v["valid_to"] is None}
        for key, v in open_by_key.items():
            if key not in by_key:
                v["valid_to"] = midnight(run)
        for key, ts in by_key.items():
            if len(ts) > 1:
                continue
            row = dict(zip(COLS, ts[0]))
            v = open_by_key.get(key)
            if v is not None:
                if later(row["curr_date"], v["curr_date"]):
                    v["valid_to"] = midnight(row["curr_date"])
                    versions.append(dict(row, valid_from=midnight(row["curr_date"]), valid_to=None))
                continue
            closes = [x["valid_to"] for x in versions if x["plan_id"] == key and x["valid_to"] is not None]
            start = midnight(row["curr_date"])
            if closes:
                start = max(closes) if start is None else max(start, max(closes))
            versions.append(dict(row, valid_from=start, valid_to=None))
    return Counter(tuple(v[c] for c in COLS + ["valid_from", "valid_to"]) for v in versions)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_rebuild_matches_plain_fold(spark, folder):
    rows = pq.read_table(os.path.join(folder, "pricing_plans.parquet")).to_pylist()
    plans = spark.read.parquet(os.path.join(folder, "pricing_plans.parquet"))
    got = Counter(tuple(r) for r in H.snapshot_history(plans).collect())
    assert got == python_fold(rows)


def test_merge_fold_matches_rebuild_on_first_extracts(spark, folder):
    plans = spark.read.parquet(os.path.join(folder, "pricing_plans.parquet"))
    runs = [r[0] for r in plans.select("loaded_on").distinct().orderBy("loaded_on").limit(8).collect()]
    hist = H.empty_history(spark)
    for run in runs:
        hist = H.merge_snapshot(hist, plans.where(F.col("loaded_on") == F.lit(run)), str(run)).checkpoint()
    expected = H.snapshot_history(plans.where(F.col("loaded_on").isin(runs)))
    assert Counter(tuple(r) for r in hist.collect()) == Counter(tuple(r) for r in expected.collect())
    again = H.merge_snapshot(hist, plans.where(F.col("loaded_on") == F.lit(runs[-1])), str(runs[-1]))
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in hist.collect())


def _plan(pid, price, curr, name="Plan"):
    return (True, name, "d", price, 0.1, pid, "USD", curr)


def test_merge_rules(spark):
    # Made-up plan extracts: a new key, a later date, a new price on the same date,
    # a conflicting key, a missing key and its return.
    d = date.fromisoformat

    def extract(*rows):
        return spark.createDataFrame(list(rows), S.PLANS)

    h = H.empty_history(spark)
    h = H.merge_snapshot(h, extract(_plan("a", 1.0, d("2024-01-01")), _plan("b", 2.0, d("2024-01-01"))),
                         "2024-02-01")
    # Later curr_date: new version; same date with a new price: no change; b missing: closed.
    h = H.merge_snapshot(h, extract(_plan("a", 1.5, d("2024-02-05")), _plan("c", 3.0, d("2024-01-01")),
                                    _plan("c", 3.5, d("2024-01-01"))), "2024-02-10")
    h = H.merge_snapshot(h, extract(_plan("a", 9.0, d("2024-02-05")), _plan("b", 2.0, d("2024-01-01"))),
                         "2024-02-11")
    got = sorted((r.plan_id, r.price, r.valid_from, r.valid_to) for r in h.collect())
    ts = datetime.fromisoformat
    assert got == [
        ("a", 1.0, ts("2024-01-01"), ts("2024-02-05")),
        ("a", 1.5, ts("2024-02-05"), None),
        ("b", 2.0, ts("2024-01-01"), ts("2024-02-10")),
        ("b", 2.0, ts("2024-02-10"), None),
    ]


def test_fares_as_of_match_a_scan_of_versions(spark, folder):
    from spokeline.plans import history as jobs
    plans = spark.read.parquet(os.path.join(folder, "pricing_plans.parquet"))
    versions = [r.asDict() for r in jobs.pay_as_you_go_versions(plans).collect()]
    got = jobs.trip_fares_as_of(spark, folder)
    trips = pq.read_table(os.path.join(folder, "trip_records.parquet")).to_pylist()
    from decimal import ROUND_HALF_UP, Decimal
    want = Counter()
    for t in trips:
        if t["bikeid"] is None:
            continue
        s = t["starttime"]
        live = [v for v in versions if s is not None and v["valid_from"] is not None and v["valid_from"] <= s
                and (v["valid_to"] is None or s < v["valid_to"])]
        live.sort(key=lambda v: (-v["valid_from"].timestamp(), v["plan_id"]))
        v = live[0] if live else None
        fare = None
        if v and t["tripduration"] is not None and v["price"] is not None and v["price_per_min"] is not None:
            fee = Decimal(repr(v["price"])).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            rate = Decimal(repr(v["price_per_min"])).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            fare = ((fee * 60 + rate * t["tripduration"]) / 60).quantize(Decimal("0.01"), ROUND_HALF_UP)
        want[(s, t["bikeid"], t["start_station_id"], t["tripduration"],
              v["plan_id"] if v else None, v["valid_from"] if v else None, fare)] += 1
    assert Counter(tuple(r) for r in got.collect()) == want


def test_stored_history_takes_each_extract_once(spark, sf0001):
    from spokeline.config import new_work_dir
    from spokeline.plans.history import update_plan_history
    plans = spark.read.parquet(os.path.join(sf0001, "pricing_plans.parquet"))
    runs = sorted(r[0] for r in plans.select("loaded_on").distinct().collect())
    target = new_work_dir(spark, "stored-history")
    update_plan_history(spark, plans.where(F.col("loaded_on") < F.lit(runs[-2])), target)
    update_plan_history(spark, plans, target)
    got = Counter(tuple(r) for r in update_plan_history(spark, plans, target).collect())
    assert got == Counter(tuple(r) for r in H.snapshot_history(plans).collect())


def test_plans_are_priced_the_same_in_blocks(spark, sf0001):
    from spokeline.operators import models
    from spokeline.operators.trip_analytics import revenue_by_plan_month
    trips = spark.read.parquet(os.path.join(sf0001, "trip_records.parquet"))
    plans = models.latest_extract(spark.read.parquet(os.path.join(sf0001, "pricing_plans.parquet")))
    assert plans.count() > 3
    for build in (lambda **size: models.trip_facts(models.stage_trips(trips), plans, with_plan_id=True, **size),
                  lambda **size: revenue_by_plan_month(trips, plans, **size)):
        assert Counter(tuple(r) for r in build(block_rows=3).collect()) == Counter(tuple(r) for r in build().collect())
