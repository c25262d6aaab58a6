"""Remove byte strings that an earlier place in the corpus already holds, found with suffix arrays.

Texts are cut at content-chosen anchors and dealt to shards by them, so that
every pair of equal strings meets in one shard (``repeats``). A shard sorts
the suffixes of its open segments by Larsson-Sadakane refinement: ranks by
the first eight bytes, then doubled, touching only groups that are still
tied. Neighbours in that order that share the full length are one string, and
all but its earliest place are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.hashing import U64, SpanHash, byte_codes
from spokeline.llm.repeats import covered, keyed, repeated_windows, window_minimum
from spokeline.sources.tables import read_table

LENGTH = 100
ANCHOR = 24  # bytes whose hash places a segment; shorter ones recur by chance, longer ones cut more segments
PLACE_BITS = 24  # low bits of a hash that give way to its place while the least is sought


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in the order of their first ``depth`` bytes or more, and the ranks by 8, 16, 32, ... bytes."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    first = np.zeros(n, U64)
    for k in range(8):
        first = (first << U64(8)) | padded[k:k + n].astype(U64)
    order = np.argsort(first, kind="stable")
    key = first[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    rank = np.empty(n, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    ranks, length = [rank], 8
    tied = np.flatnonzero(~(new & np.append(new[1:], True)))
    while length < depth:
        following = np.append(rank + 1, np.zeros(length, np.int64))
        rank = rank.copy()
        if len(tied):
            members = order[tied]
            key = rank[members] * (n + 1) + following[members + length]
            by = np.argsort(key, kind="stable")
            order[tied], key = members[by], key[by]
            new = np.concatenate([[True], key[1:] != key[:-1]])
            rank[order[tied]] = tied[np.flatnonzero(new)[np.cumsum(new) - 1]]
            tied = tied[~(new & np.append(new[1:], True))]
        ranks.append(rank)
        length *= 2
    return order, ranks


def common_prefixes(order: np.ndarray, ranks: list[np.ndarray], data: np.ndarray, most: int) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it, up to ``most``.

    Read from the kept ranks, longest step first, then byte by byte for less than eight.
    """
    n = len(order)
    shared = np.zeros(n, np.int64)
    if n < 2:
        return shared
    a, b = order[1:], order[:-1]
    length = np.zeros(n - 1, np.int64)
    for step in range(len(ranks) - 1, -1, -1):
        rank = np.append(ranks[step], [-1])
        i, j = np.minimum(a + length, n), np.minimum(b + length, n)
        same = (rank[i] == rank[j]) & (i < n) & (j < n)
        length += same * (8 << step)
    for _ in range(7):
        i, j = a + length, b + length
        inside = (i < n) & (j < n) & (length < most)
        same = inside & (data[np.minimum(i, n - 1)] == data[np.minimum(j, n - 1)])
        length += same
    shared[1:] = np.minimum(length, most)
    return shared


def last_least(values: np.ndarray, width: int, place_bits: int = PLACE_BITS) -> np.ndarray:
    """The place of the last least value of each stretch of ``width``, by start.

    Values are compared without their lowest bits, which hold the place. It
    counts from the start of a block of stretches, so that it fits however
    many values there are.
    """
    place_bits = max(place_bits, (2 * width).bit_length())
    low, block = U64((1 << place_bits) - 1), (1 << place_bits) - width
    found = np.zeros(max(0, len(values) - width + 1), np.int64)
    for begin in range(0, len(found), block):
        part = values[begin:begin + block + width - 1]
        least = window_minimum((part & ~low) | (low - np.arange(len(part), dtype=U64)), width)
        found[begin:begin + block] = begin + (low - (least & low)).astype(np.int64)
    return found


def byte_anchors(length: int, size: int = ANCHOR, place_bits: int = PLACE_BITS):
    """The anchor of each window: its last least hash of ``size`` bytes (fewer in very short windows)."""
    size = min(size, length)

    def choose(codes, counts, spans: SpanHash, starts):
        grams = spans.every(size)
        anchor = last_least(grams, length - size + 1, place_bits)[starts]
        return grams[anchor], anchor

    return choose


def window_starts(contents: list[bytes], windows: np.ndarray) -> np.ndarray:
    """Where each window starts once the contents are joined."""
    sizes = np.array([len(c) for c in contents])
    begins = np.cumsum(sizes) - sizes
    return np.repeat(begins, windows) + np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)


def name_windows(length: int):
    def names(contents: list[bytes], windows: np.ndarray) -> np.ndarray:
        return SpanHash(byte_codes(contents)[0]).every(length)[window_starts(contents, windows)].view(np.int64)

    return names


def equal_windows(length: int):
    def classes(contents: list[bytes], windows: np.ndarray) -> np.ndarray:
        data = np.frombuffer(b"".join(contents), np.uint8)
        order, ranks = sort_suffixes(data, length)
        label = np.empty(len(data), np.int64)
        label[order] = np.cumsum(common_prefixes(order, ranks, data, length) < length)
        return label[window_starts(contents, windows)]

    return classes


def remove_repeated_strings(documents: DataFrame, length: int = LENGTH, id_column: str = "doc_id",
                            text_column: str = "text") -> DataFrame:
    """Every text without the bytes that a string of ``length`` bytes covers which also starts earlier.

    Earlier is a smaller id, or the same text before. Overlapping strings
    count, and all are judged on the input. Returns doc_id, n_bytes,
    removed (array of [start, end) byte spans) and kept (binary, since a span
    may cut a character). Null and empty texts keep nothing; texts under
    ``length`` bytes stay whole; rows with a null id rank last; repeated rows
    get equal results.
    """

    def cut(text: bytes, segments: list[dict]) -> Iterator[tuple]:
        for s in segments:
            yield s["anchor"], s["start"], s["windows"], text[s["start"]:s["start"] + s["windows"] - 1 + length]

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
                data, spans = text.encode(), covered(found, length)
                edges = [0, *(x for span in spans for x in span), len(data)]
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    texts = keyed(documents, id_column, text_column)
    found = repeated_windows(texts, length, byte_codes, byte_anchors(length), cut, equal_windows(length),
                             name_windows(length), within=True)
    kind = documents.schema[id_column].dataType.simpleString()
    return found.select("doc_id", "text", "found").mapInArrow(
        strip, f"doc_id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def repeated_string_report(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once strings of 100 bytes that occur earlier are gone."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeated_strings(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
