"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import re

from spokeline.llm.decontamination import find_benchmark
from tests.llm.samples import documents, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_matches_plain_search(spark):
    texts = [*odd_texts(5), (70, "Ünïcode İ, QUICK-brown fox; jumps1 over"), (71, "quick"), (72, "a b " * 30)]
    passage = texts[8][1].split()
    items = [("i1", " ".join(passage[3:20])), ("i2", " ".join(passage[10:20]).upper()), ("i3", "brown FOX"), ("i4", None), ("i5", ""),
             ("i6", prose(77, 30)), ("i10", " ".join(passage[3:20])), (None, " ".join(passage[25:36])), ("i7", "b a " * 9)]
    found = find_benchmark(documents(spark, texts), spark.createDataFrame(items, "item_id string, text string")).collect()
    want = []
    for i, text in texts:
        own, hit, named = words(text), set(), set()
        for item, passage_text in items:
            w = words(passage_text)
            n = min(10, len(w))
            windows = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if w else set()
            for k in range(len(own) - n + 1 if n else 0):
                if tuple(own[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    named.add(item)
        want.append((i is None, i or 0, len(own), len(hit), sorted(named - {None})))
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in found) == sorted(want)
    assert any(w[3] for w in want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_benchmark(documents(spark, [(1, "some words")]), none).collect()] == [0]
    assert find_benchmark(documents(spark, []), none).count() == 0
