"""Source shares against repeated resharing, and budgets that are used up to the word."""

from __future__ import annotations

from collections import defaultdict

import pytest

from spokeline.llm.mixing import mix_sources, mixed_documents
from tests.llm.samples import SCHEMA, prose


def plain_targets(sizes: dict) -> dict:
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, target, full = 1.5 * sum(sizes.values()), {}, set()
    while True:
        rest = [s for s in names if s not in full]
        total = sum(weight[s] for s in rest)
        target |= {s: left * weight[s] / total for s in rest}
        if not (over := [s for s in rest if target[s] > 2 * sizes[s]]):
            return target
        for s in over:
            target[s] = 2.0 * sizes[s]
            left -= target[s]
            full.add(s)


def rows():
    out = []
    for k, source in enumerate(["b", "a", "é", "Z", None, "c"]):
        out += [(100 * k + i, prose(100 * k + i, 5 + (i * 7) % 40 * (k + 1)), "en", source, 0) for i in range(3 + 9 * k)]
    return out + [(1, None, "en", "a", 0), (2, "", None, "b", None), (None, "x y z", "en", "b", 0), (500, "dup dup", "en", "c", 0),
                  (500, "dup dup", "en", "c", 0), (500, "other", "en", "c", 0), (900, "", "en", "empty", 0)]


def test_budgets_are_met(spark):
    got = mix_sources(spark.createDataFrame(rows(), SCHEMA)).collect()
    assert len(got) == len(rows())
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    want = plain_targets(dict(sizes))
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)


def test_order_of_rows_does_not_matter(spark):
    one = mix_sources(spark.createDataFrame(rows(), SCHEMA)).collect()
    other = mix_sources(spark.createDataFrame(rows()[::-1], SCHEMA).repartition(3)).collect()
    assert sorted(map(str, one)) == sorted(map(str, other))


def test_mixed_texts_hold_the_words_taken(spark):
    frame = spark.createDataFrame(rows(), SCHEMA)
    words = sum(len((r.text or "").encode().split()) for r in mixed_documents(frame).collect())
    assert words == sum(r.taken for r in mix_sources(frame).collect())
    assert mixed_documents(frame).columns == frame.columns


def test_documents_without_words_stay_once(spark):
    mixed = mixed_documents(spark.createDataFrame([*rows(), (901, " \n", "en", "a", 0)], SCHEMA)).collect()
    assert sorted((r.doc_id, r.text or "") for r in mixed if not (r.text or "").split()) == [
        (1, ""), (2, ""), (900, ""), (901, " \n")]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mix_sources(none).count() == mixed_documents(none).count() == 0
