"""Station PageRank against a dense power iteration with numpy."""

from __future__ import annotations

import os

import numpy as np
import pytest

from spokeline.operators.network import next_ranks, pagerank, trip_graph
from spokeline.plans import trips as jobs


def numpy_pagerank(edges: list[tuple[int, int, int]], damping: float = 0.85) -> dict[int, float]:
    ids = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {s: i for i, s in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[index[b], index[a]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = (1 - damping) / n + damping * (m @ r + r[dangling].sum() / n)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    return {s: r[index[s]] for s in ids}


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_flow_rank_matches_numpy(spark, folder):
    raw = spark.read.parquet(os.path.join(folder, "trip_records.parquet")).where(
        "bikeid IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL")
    edges = [(r[0], r[1], r[2]) for r in raw.groupBy("start_station_id", "end_station_id").count().collect()]
    want = numpy_pagerank(edges)
    got = {r.station_id: r.rank for r in jobs.station_flow_rank(spark, folder).collect()}
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    assert all(abs(got[s] - want[s]) < 1e-9 for s in want)


def test_dangling_node_spreads_evenly(spark):
    # A made-up three-node graph where node 3 has no outgoing edge.
    df = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (1, 3)], "start_station_id long, end_station_id long")
    nodes, edges = trip_graph(df)
    got = {r.station_id: r.rank for r in pagerank(nodes, edges).collect()}
    want = numpy_pagerank([(1, 2, 1), (2, 1, 1), (2, 3, 1), (1, 3, 1)])
    assert all(abs(got[s] - want[s]) < 1e-9 for s in want)


def test_a_step_sends_no_ranks_through_the_driver(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0)], "src long, dst long, share double")
    ranks = spark.createDataFrame([(1, True, 0.5), (2, True, 0.5)], "station_id long, has_out boolean, rank double")
    step = next_ranks(ranks, edges, 2)
    assert {r.station_id: r.rank for r in step.collect()} == pytest.approx({1: 0.5, 2: 0.5})
    assert "Broadcast" not in step._jdf.queryExecution().executedPlan().toString()
