"""Remove passages of words that an earlier document already holds, found by recompression.

Recompression shortens every text in rounds: runs of one symbol, then pairs
of neighbouring symbols, get a new symbol. A symbol's name is a hash of what
it stands for, so all tasks name equal content alike without exchanging
names. How a stretch is parsed depends only on words near it; each symbol
carries the stretch it depends on, and a passage's *interior* symbols, whose
stretch lies within it, are the same wherever the passage stands. Shared
interior symbols bring equal passages together, and their words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.hashing import U64, SpanHash, find_words, mix, word_codes
from spokeline.llm.repeats import covered, keyed, repeated_windows
from spokeline.sources.tables import read_table

PASSAGE = 50
ROUNDS = 3


def first_of_runs(name: np.ndarray, text: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], (name[1:] != name[:-1]) | (text[1:] != text[:-1])])


def with_neighbours(low, high, text, left: np.ndarray, right: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches widened by those of the symbol before (where ``left``) and after (where ``right``).

    At a text's edge there is no such symbol, which no passage can know: the stretch then gets longer than ``most``.
    """
    edge = np.concatenate([[True], text[1:] != text[:-1]])
    before = np.where(edge, low - most, np.concatenate([[0], low[:-1]]))
    after = np.where(np.append(edge[1:], True), high + most, np.append(high[1:], 0))
    return np.where(left, np.minimum(low, before), low), np.where(right, np.maximum(high, after), high)


def recompress(codes: np.ndarray, counts: np.ndarray, most: int, rounds: int = ROUNDS) -> Iterator[tuple]:
    """The symbols after each round, from single words on: name, and the stretch [low, high) that decides it."""
    name, text = codes, np.repeat(np.arange(len(counts)), counts)
    low = np.arange(len(codes))
    high = low + 1
    yield name, low, high
    for step in range(rounds):
        low, high = with_neighbours(low, high, text, np.ones(len(name), bool), np.ones(len(name), bool), most)
        new = np.flatnonzero(first_of_runs(name, text))
        length = np.diff(np.append(new, len(name))).astype(U64)
        high = np.maximum.reduceat(high, new)
        low = np.minimum.reduceat(low, new)
        name, text = np.where(length > 1, mix(name[new] * U64(2 * step + 3) + length), name[new]), text[new]

        side = (mix(name + U64(step)) & U64(1)).astype(bool)
        same = np.append(text[1:] == text[:-1], False)
        head = ~side & np.append(side[1:], False) & same
        tail = np.concatenate([[False], head[:-1]])
        low, high = with_neighbours(low, high, text, side | tail, ~side | head, most)
        pair = mix(name * U64(0x9E3779B97F4A7C15) + np.append(name[1:], U64(0)))
        high = np.where(head, np.append(high[1:], 0), high)
        name, text, low, high = np.where(head, pair, name)[~tail], text[~tail], low[~tail], high[~tail]
        yield name, low, high


def least_over(first: np.ndarray, last: np.ndarray, value: np.ndarray, size: int) -> np.ndarray:
    """For each place below ``size``, the least value of the stretches [first, last] that hold it."""
    none = np.iinfo(U64).max
    levels = np.log2(np.maximum(last - first + 1, 1)).astype(np.int64)
    table = np.full((levels.max(initial=0) + 1, size), none, U64)
    np.minimum.at(table, (levels, first), value)
    np.minimum.at(table, (levels, last + 1 - (1 << levels)), value)
    for level in range(len(table) - 1, 0, -1):
        half = 1 << (level - 1)
        np.minimum(table[level - 1], table[level], out=table[level - 1])
        np.minimum(table[level - 1][half:], table[level][:-half], out=table[level - 1][half:])
    return table[0]


def symbol_anchors(width: int):
    """The anchor of each window: of its interior symbols of the highest round, the last with the least name."""

    def choose(codes, counts, spans: SpanHash, starts):
        anchor, place = np.zeros(len(codes), U64), np.full(len(codes), -1)
        rounds = list(recompress(codes, counts, width))
        for step in range(len(rounds) - 1, -1, -1):
            name, left, right = rounds[step]
            ok = right - left <= width
            name, left, right = name[ok], left[ok], right[ok]
            if len(name):
                number = len(name) - 1 - np.argsort(name[::-1], kind="stable")  # by name, the last of equal ones first
                best = least_over(np.maximum(right - width, 0), left, np.argsort(number).astype(U64), len(codes))
                fresh = (place < 0) & (best < U64(len(name)))
                at = number[best[fresh].astype(np.int64)]
                anchor[fresh], place[fresh] = mix(name[at] + U64(step)), left[at]
            if (place[starts] >= 0).all():
                break
        return anchor[starts], place[starts]

    return choose


def number_windows(contents: list[bytes], windows: np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join(contents), np.int64)


def remove_repeated_passages(documents: DataFrame, length: int = PASSAGE, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """Every text without the words of passages of ``length`` words that also start in a text with a smaller id.

    Words are runs of anything but ASCII white space. Overlapping passages
    count, and all are judged on the input. Returns doc_id, n_words, removed
    (array of [start, end) word spans) and kept (the words left, one space
    between). Null and empty texts have no words; texts under ``length``
    words stay whole; rows with a null id rank last; repeated rows get equal
    results.
    """

    def cut(text: bytes, segments: list[dict]) -> Iterator[tuple]:
        hashes = SpanHash(word_codes([text])[0]).every(length).view(np.int64)
        for s in segments:
            yield s["anchor"], s["start"], s["windows"], hashes[s["start"]:s["start"] + s["windows"]].tobytes()

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
                words, spans = text.encode().split(), covered(found, length)
                edges = [0, *(x for span in spans for x in span), len(words)]
                sizes.append(len(words))
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(b" ".join(w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.string())], ["doc_id", "n_words", "removed", "kept"])

    texts = keyed(documents, id_column, text_column)
    found = repeated_windows(texts, length, word_codes, symbol_anchors(length), cut, number_windows,
                             number_windows, within=False)
    kind = documents.schema[id_column].dataType.simpleString()
    return found.select("doc_id", "text", "found").mapInArrow(
        strip, f"doc_id {kind}, n_words long, removed array<struct<start: long, end: long>>, kept string")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages of 50 words from earlier documents are gone."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", size.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
