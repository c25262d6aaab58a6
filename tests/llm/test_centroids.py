"""Clusters against plain k-means over whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from spokeline.llm import centroids


def vectors(size: int = 64) -> list[tuple[int | None, list | None]]:
    rng = random.Random(3)
    rows: list[tuple[int | None, list | None]] = []
    for i in range(300):
        middle = random.Random(i % 7)
        rows.append((i, [middle.uniform(-1, 1) + rng.gauss(0, 0.2) for _ in range(size)]))
    rows += [(1000 + i, rows[5][1]) for i in range(40)]  # many equal vectors
    bad = [None, [], [0.5] * (size - 1), [0.5] * (size + 1), [None, *[0.5] * (size - 1)], [math.nan, *[0.5] * (size - 1)],
           [math.inf, *[0.5] * (size - 1)]]
    return [*rows, *((2000 + i, v) for i, v in enumerate(bad)), (7, rows[9][1]), (None, rows[11][1]), (3000, [0.0] * size)]


def plain_clusters(rows, clusters=16, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda i: hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    middle = [v for _, v in sorted(kept, key=lambda r: (digest(r[0]), r[1]))[:clusters]]
    apart = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    for number in range(rounds + 1):
        best = [min((apart(v, c), k) for k, c in enumerate(middle)) for _, v in kept]
        if number < rounds:
            for k in range(len(middle)):
                own = [v for (_, v), (_, q) in zip(kept, best) if q == k]
                middle[k] = [sum(x) // len(own) for x in zip(*own)] if own else middle[k]
    within = [sum(d for d, q in best if q == k) for k in range(len(middle))]
    return [(i, k, d, within[k], sum(within), middle[k]) for (i, _), (d, k) in zip(kept, best)]


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, r[1:]))


@pytest.mark.parametrize("rows", [vectors(), vectors()[:9], vectors()[5:6] * 5], ids=["many", "few", "equal"])
def test_clusters_match_plain_rounds(spark, rows):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    assert ordered(centroids.cluster_vectors(frame).collect()) == ordered(plain_clusters(rows))


def test_no_vectors(spark):
    frame = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id long, embedding array<float>")
    assert centroids.cluster_vectors(frame).count() == 0


def test_components_past_exact_distances_are_an_error(spark):
    frame = spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="must not exceed"):
        centroids.cluster_vectors(frame).collect()
