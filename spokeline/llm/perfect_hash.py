"""Minimal perfect hash of 64-bit keys: n keys to the n slots 0 to n - 1, by hash and displace."""

from __future__ import annotations

import numpy as np

from spokeline.llm.hashing import U64, mix

KEYS_PER_BUCKET = 4
TRIES = 4096  # seeds tried at a time, over all buckets


def slots_of(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    return (mix(keys + seeds.astype(U64) * U64(0x9E3779B97F4A7C15)) % U64(n)).astype(np.int64)


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(keys ^ U64(0x5851F42D4C957F2D)) % U64(buckets)).astype(np.int64)


def build(keys: np.ndarray) -> np.ndarray:
    """One number per bucket of the distinct keys: a seed that puts its keys in free slots, or -1 - slot for a single key."""
    n = len(keys)
    buckets = n // KEYS_PER_BUCKET + 1
    bucket = bucket_of(keys, buckets)
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=buckets)
    begins = np.cumsum(sizes) - sizes
    free, table, owner = np.ones(n, bool), np.zeros(buckets, np.int32), np.zeros(n, np.int64)
    for size in np.unique(sizes[sizes > 1])[::-1].tolist():  # large buckets first, those of one size together
        left, seed = np.flatnonzero(sizes == size), 1
        own = keys[order[begins[left][:, None] + np.arange(size)]]
        while len(left):
            seeds, number = np.arange(seed, seed + max(1, TRIES // len(left))), np.arange(len(left))
            tries = slots_of(own[:, None, :], seeds[None, :, None], n)
            good = free[tries].all(axis=2)
            good[good] = np.diff(np.sort(tries[good], axis=1), axis=1).all(axis=1)
            first, fits = good.argmax(axis=1), good.any(axis=1)
            wanted = tries[number, first]
            owner[wanted[fits]] = number[fits, None]  # of buckets that want the same slot, one gets it
            placed = fits & (owner[wanted] == number[:, None]).all(axis=1)
            table[left[placed]] = seeds[first[placed]]
            free[wanted[placed]] = False
            left, own, seed = left[~placed], own[~placed], seed + len(seeds)
    table[sizes == 1] = -1 - np.flatnonzero(free)
    return table


def find(keys: np.ndarray, table: np.ndarray, n: int) -> np.ndarray:
    """The slot of each key; any slot for a key that wasn't built in, which the caller tells by a stored fingerprint."""
    seed = table[bucket_of(keys, len(table))].astype(np.int64)
    return np.where(seed < 0, -1 - seed, slots_of(keys, np.maximum(seed, 0), n))
