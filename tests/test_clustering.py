"""Station clusters form a k-means fixed point with no empty cluster."""

from __future__ import annotations

import os

import numpy as np
import pytest

from spokeline.operators.clustering import HOURS, hourly_profiles
from spokeline.plans import trips as jobs


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_clusters_are_a_fixed_point(spark, folder):
    raw = spark.read.parquet(os.path.join(folder, "trip_records.parquet")).where("bikeid IS NOT NULL")
    profiles = {r.station_id: np.array([r[f"h{h}"] for h in HOURS]) for r in hourly_profiles(raw).collect()}
    clusters = {r.station_id: r.cluster for r in jobs.station_usage_clusters(spark, folder).collect()}
    assert set(clusters) == set(profiles)
    k = min(6, len(profiles))
    assert set(clusters.values()) == set(range(k))
    centroids = {c: np.mean([profiles[s] for s in clusters if clusters[s] == c], axis=0) for c in range(k)}
    for s, p in profiles.items():
        d = {c: float(((p - m) ** 2).sum()) for c, m in centroids.items()}
        assert d[clusters[s]] <= min(d.values()) + 1e-9
