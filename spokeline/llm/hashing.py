"""NumPy primitives over many texts at once: words, and hashes of any span of units.

Texts are joined into one array so that each step is a handful of vector
operations, whatever the number of texts. All hashes are fixed functions of
the content, so equal spans get equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

# Bytes that separate words when words are runs of anything but ASCII white space.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xBF58476D1CE4E5B9)
    return x ^ (x >> U64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for at least n units."""
    size = 1 << max(16, int(n).bit_length())
    if size not in _powers:
        _powers.clear()
        up, down = np.full(size, _BASE, U64), np.full(size, _INVERSE, U64)
        up[0] = down[0] = 1
        _powers[size] = np.cumprod(up, out=up), np.cumprod(down, out=down)
    return _powers[size]


class SpanHash:
    """Hash of any span [a, b) of a sequence of unit codes, from one running sum."""

    def __init__(self, codes: np.ndarray):
        self.up, down = powers(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, U64)
        np.cumsum(codes * down[:len(codes)], out=self.sums[1:])

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix((self.sums[b] - self.sums[a]) * self.up[a] + (b - a).astype(U64))

    def every(self, width: int) -> np.ndarray:
        """Hashes of all spans of one width, by start."""
        count = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:count]) * self.up[:count] + U64(width))


def byte_table(members: Iterable[int]) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


IS_SPACE = byte_table(WHITE_SPACE)


def find_words(texts: list[bytes], is_gap: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts: the joined bytes, each word's start and end in them, and the words per text.

    Words are runs of bytes that ``is_gap`` doesn't mark. The byte that joins
    two texts must be a gap: a line feed is one for every table used here.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    gap = is_gap[data]
    edges = np.flatnonzero(np.diff(gap.astype(np.int8), prepend=1))
    starts, ends = edges[::2], edges[1::2]
    bounds = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, bounds), prepend=0)
    return data, starts, ends, counts


def word_codes(texts: list[bytes], is_gap: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for each word of the texts, and the number of words per text."""
    data, starts, ends, counts = find_words(texts, is_gap)
    return SpanHash(BYTE_CODES[data])(starts, ends), counts


def byte_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for each byte of the texts, and the number of bytes per text."""
    return BYTE_CODES[np.frombuffer(b"".join(texts), np.uint8)], np.array([len(t) for t in texts], np.int64)


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with about ``limit`` bytes of text each (one row at least); null counts as empty."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
        first = size = 0
        for i, text in enumerate(texts):
            if i > first and size + len(text) > limit:
                yield batch.slice(first, i - first), texts[first:i]
                first, size = i, 0
            size += len(text)
        if texts[first:]:
            yield batch.slice(first), texts[first:]


def column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)
