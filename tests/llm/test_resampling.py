"""Weights and the draw against plain counting of word runs."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from spokeline.llm import resampling
from tests.llm.samples import documents, odd_texts, prose

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> list[bytes]:
    words = WORD.findall((text or "").encode().lower())
    return [b" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def plain_draw(texts, target, percent=5):
    bucket = lambda f: zlib.crc32(f) % 10000
    corpus = Counter(bucket(f) for _, t in texts for f in features(t))
    wanted = Counter(bucket(f) for t in target for f in features(t))
    s_all, t_all = sum(corpus.values()) + 10000, sum(wanted.values()) + 10000
    rows = []
    for i, t in texts:
        own = features(t)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in map(bucket, own))
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(own), weight, score, None, len(WORD.findall((t or "").encode().lower())) >= 20])
    able = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in rows]


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is None, x or 0) for x in r))


@pytest.mark.parametrize("percent", [5, 50, 100])
def test_draw_matches_plain_counting(spark, percent):
    texts = [*odd_texts(4), *((1000 + i, prose(i, 15 + i)) for i in range(60)), (5000, "long" * 100 + "-" + "w" * 700 + " É é x9"),
             (5001, "!?"), (5002, "A1-b2_c3")]
    target = [prose(3, 40), None, "", "some other words é"]
    frame = documents(spark, texts).repartition(5)
    wanted = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    got = resampling.draw_towards(frame, wanted, percent=percent).collect()
    assert ordered(got) == ordered(plain_draw(texts, target, percent))


def test_run_crcs_are_those_of_their_text():
    text = b"one " + b"x" * 63 + b" " + b"y" * 64 + b" " + b"z" * 5000 + b" ab c"
    ends, lengths = resampling.running_crcs(text)
    ends, lengths = np.frombuffer(ends, np.uint32), np.frombuffer(lengths, np.uint32).astype(np.int64)
    words = text.split()
    for k in range(1, 5):
        assert resampling.run_crcs(ends, lengths, np.array([0]), k).tolist() == [
            zlib.crc32(b" ".join(words[i:i + k])) for i in range(len(words) - k + 1)]


def test_empty_target(spark):
    texts = [(i, prose(i, 50)) for i in range(30)]
    frame, none = documents(spark, texts), spark.createDataFrame([], "text string")
    whole = ordered(resampling.draw_towards(frame, none).collect())
    assert whole == ordered(plain_draw(texts, []))


def test_empty_table(spark):
    none = documents(spark, [])
    assert resampling.draw_towards(none, none).count() == 0
