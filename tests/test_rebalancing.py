"""Rebalancing moves conserve bikes and respect every station's surplus and deficit."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from spokeline.operators import rebalancing as rb
from spokeline.plans import landed as jobs


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def check(moves, needs):
    balance = {r.station_id: r.balance for r in needs}
    region = {r.station_id: r.region_id for r in needs}
    given, taken = defaultdict(int), defaultdict(int)
    for m in moves:
        assert m.bikes > 0
        assert region[m.from_station_id] == m.region_id == region[m.to_station_id]
        given[m.from_station_id] += m.bikes
        taken[m.to_station_id] += m.bikes
    for s, n in given.items():
        assert n <= balance[s]
    for s, n in taken.items():
        assert n <= -balance[s]
    for r in set(region.values()):
        surplus = sum(b for s, b in balance.items() if region[s] == r and b > 0)
        deficit = sum(-b for s, b in balance.items() if region[s] == r and b < 0)
        moved = sum(m.bikes for m in moves if m.region_id == r)
        assert moved == min(surplus, deficit)


def test_plan_on_tables(spark, folder):
    moves = jobs.station_rebalancing_plan(spark, folder).collect()
    assert moves
    assert all(m.distance_km >= 0 for m in moves)
    check(moves, jobs.rebalancing_needs(spark, folder).collect())


def test_moves_balance_made_up_needs(spark):
    # Made-up station balances in two regions and one without a region.
    rows = [("a", "r1", 1.0, 1.0, 5), ("b", "r1", 1.0, 2.0, -3), ("c", "r1", 1.0, 3.0, -4),
            ("d", "r1", 1.0, 4.0, 1), ("e", None, 2.0, 1.0, 2), ("f", None, 2.0, 2.0, -1),
            ("g", "r2", 0.0, 0.0, 0)]
    needs = spark.createDataFrame(rows, "station_id string, region_id string, latitude double, "
                                        "longitude double, balance long")
    check(rb.plan_moves(needs).collect(), needs.collect())
