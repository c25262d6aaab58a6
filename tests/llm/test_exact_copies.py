"""Exact copies against a plain grouping, over one batch and two."""

from __future__ import annotations

import uuid
from collections import Counter

from spokeline.config import new_work_dir
from spokeline.llm.exact_copies import drop_copies
from tests.llm.samples import documents, odd_texts


def target(spark):
    name = f"digests_{uuid.uuid4().hex[:8]}"
    return name, new_work_dir(spark, name)


def test_largest_id_stays(spark):
    texts = odd_texts()
    rows = drop_copies(documents(spark, texts), *target(spark)).collect()
    size = Counter(t or "" for _, t in texts)
    keep = {t: max((i for i, u in texts if (u or "") == t and i is not None), default=None) for t in size}
    assert sorted((r.doc_id is None, r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows) == sorted(
        (i is None, i or 0, keep[t or ""] or 0, size[t or ""], i == keep[t or ""]) for i, t in texts)


def test_later_batches_are_held_against_the_index(spark):
    name, path = target(spark)
    drop_copies(documents(spark, [(1, "a"), (2, "b"), (3, "b")]), name, path).collect()
    rows = drop_copies(documents(spark, [(4, "b"), (5, "c")]), name, path).collect()
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in rows) == [(4, 3, False), (5, 5, True)]
    assert spark.table(name).count() == 3


def test_empty_table(spark):
    assert drop_copies(documents(spark, []), *target(spark)).count() == 0
