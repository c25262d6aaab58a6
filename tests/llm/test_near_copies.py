"""SimHash groups against all pairs, and components against a plain search."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from spokeline.llm import simhash
from spokeline.llm.components import connected_components
from spokeline.llm.hashing import U64
from tests.llm.samples import documents, odd_texts


def plain_fingerprint(text: str) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(g, seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[int], distance: int) -> list[int]:
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_groups_match_all_pairs(spark):
    texts = odd_texts(3)
    prints = [plain_fingerprint(t) for _, t in texts]
    root = groups(prints, 4)
    least = {r: min((i for (i, _), q in zip(texts, root) if q == r and i is not None), default=None) for r in root}
    got = simhash.near_copies(documents(spark, texts)).collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got), key=key) == sorted(
        ((i, p, least[r]) for (i, _), p, r in zip(texts, prints, root)), key=key)


def test_links_connect_every_close_pair(spark):
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(500):  # chains of fingerprints a few bits apart
        value = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randrange(1, 7)):
            value ^= 1 << bit
        prints.append(value)
    prints = sorted(set(prints))
    signed = [int(np.array(p, U64).view(np.int64)) for p in prints]
    links = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    assert all(((a ^ b) % 2**64).bit_count() <= 4 for a, b in links)
    place = {p: i for i, p in enumerate(signed)}
    root = list(range(len(prints)))
    for a, b in links:
        x, y = root[place[a]], root[place[b]]
        root = [min(x, y) if r in (x, y) else r for r in root]
    assert root == groups(prints, 4)


def test_allowances_cover_the_distance():
    together = np.outer(np.full(64, 0.5), np.full(64, 0.5)) * 1e6
    np.fill_diagonal(together, 5e5)
    for total in (10, 10**6, 10**11):
        parts = simhash.allocate(together / 1e6 * total, total, 4)
        assert sorted(b for bits, _ in parts for b in bits) == list(range(64))
        assert sum(t + 1 for _, t in parts) == 5


def test_components_of_a_long_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(pairs, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}}


def test_empty_table(spark):
    assert simhash.near_copies(documents(spark, [])).count() == 0
