"""Draw documents towards a target distribution by importance resampling.

Features are runs of one to three words, counted in hashed buckets. A feature
that is more common in the target than in the corpus gains weight, and the
documents with the highest sum of gains and Gumbel noise are drawn, which is
sampling without replacement in proportion to the importance weights.

The hash of a feature is its CRC. A document is scanned once, with single
spaces between its words, and the running CRC after each word is stored. CRCs
are linear over GF(2): the CRC of any run of words is that of the prefix which
ends with it, less that of the prefix before it moved on by the run's length.
So all features, of any number of words, come out of one stored number a word.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.llm.hashing import column, text_chunks
from spokeline.llm.repeats import to_batch
from spokeline.llm.storage import written
from spokeline.sources.tables import read_table

LONGEST = 3
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
WORDS_AT_ONCE = 1 << 18  # words whose features a task holds at a time; a longer document is held alone

# All ASCII but digits and letters parts words; every such byte becomes a space.
TO_SPACES = bytes(c if 0x30 <= c < 0x3A or 0x61 <= c < 0x7B or c >= 0x80 else 0x20 for c in range(256))

# What one byte does to a CRC, as in its usual table: the remainders of single bytes, without the part that all share.
CRC_TABLE = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
NEAR = 64  # runs shorter than this are moved in one step


def move_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Tables that move a CRC on by n zero bytes, one for each byte of the CRC: for n below 64, and for 64, 128, 256, ..."""
    def then(table: np.ndarray, values: np.ndarray) -> np.ndarray:
        return table[0][values & 255] ^ table[1][values >> 8 & 255] ^ table[2][values >> 16 & 255] ^ table[3][values >> 24]

    still = np.arange(256, dtype=np.uint32)[None, :] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    near = [still]
    for _ in range(NEAR):
        near.append(CRC_TABLE[near[-1] & 255] ^ near[-1] >> 8)
    far = [near.pop()]
    while len(far) < 32:
        far.append(then(far[-1], far[-1]))
    return np.stack(near).ravel(), [table.ravel() for table in far]


NEAR_MOVES, FAR_MOVES = move_tables()


def moved(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC moved on by its number of zero bytes."""
    def through(table: np.ndarray, base: np.ndarray | int, values: np.ndarray) -> np.ndarray:
        return (table[base + (values & 255)] ^ table[base + 256 + (values >> 8 & 255)]
                ^ table[base + 512 + (values >> 16 & 255)] ^ table[base + 768 + (values >> 24)])

    out = through(NEAR_MOVES, (lengths % NEAR) * 1024, crcs)
    rest = lengths // NEAR
    for table in FAR_MOVES:
        if not rest.any():
            break
        odd = np.flatnonzero(rest & 1)
        out[odd] = through(table, 0, out[odd])
        rest = rest >> 1
    return out


def running_crcs(text: bytes) -> tuple[bytes, bytes]:
    """The CRC of the normalised text up to each word's end, and each word's length (in bytes of equal width)."""
    words = text.lower().translate(TO_SPACES).split()
    if not words:
        return b"", b""
    crcs = accumulate([words[0], *[b" " + w for w in words[1:]]], lambda crc, word: zlib.crc32(word, crc), initial=0)
    lengths = np.fromiter(map(len, words), np.uint32, len(words))
    return (np.fromiter(crcs, np.uint32, len(words) + 1)[1:].tobytes(),
            lengths.astype(np.uint8 if lengths.max() < 256 else np.uint32).tobytes())


def run_crcs(ends: np.ndarray, lengths: np.ndarray, first: np.ndarray, words: int) -> np.ndarray:
    """CRCs of all runs of ``words`` words, by the place of their first word; runs that leave their text are wrong.

    ``first`` marks the words that begin a text.
    """
    count = max(0, len(ends) - words + 1)
    before = np.zeros(len(ends), np.uint32)  # the CRC up to each word's start, after the space
    spaced = ~ends[:-1]
    before[1:] = ~(CRC_TABLE[(spaced ^ np.uint32(0x20)) & 255] ^ spaced >> 8)
    before[first] = 0
    size = sum((lengths[k:count + k] for k in range(words)), np.full(count, words - 1))
    return ends[words - 1:] ^ moved(before[:count], size)


def scan_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task that reads texts once and keeps their running CRCs."""
    for batch, texts in text_chunks(batches):
        ends, lengths = zip(*map(running_crcs, texts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(e) // 4 for e in ends], pa.int64()), pa.array(ends, pa.binary()),
             pa.array(lengths, pa.binary())], ["doc_id", "n_words", "ends", "lengths"])


def feature_buckets(batches: Iterator[pa.RecordBatch], buckets: int, longest: int) -> Iterator[tuple]:
    """Slices of scanned texts with, for each length of run, the bucket of each run and the text that holds it."""
    for batch in batches:
        total = np.cumsum(column(batch, "n_words"))
        at = 0
        while at < len(total):
            done = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, done + WORDS_AT_ONCE, "right")))
            part, at = batch.slice(at, end - at), end
            counts = column(part, "n_words")
            ends = np.frombuffer(b"".join(part.column("ends").to_pylist()), np.uint32)
            lengths = np.concatenate([np.zeros(0, np.int64), *(
                np.frombuffer(x, np.uint8 if len(x) == n else np.uint32).astype(np.int64)
                for x, n in zip(part.column("lengths").to_pylist(), counts.tolist()))])
            owner = np.repeat(np.arange(len(counts)), counts)
            first = (np.cumsum(counts) - counts)[counts > 0]
            runs = []
            for words in range(1, longest + 1):
                inside = owner[:max(0, len(owner) - words + 1)] == owner[words - 1:]
                runs.append((run_crcs(ends, lengths, first, words)[inside] % buckets, owner[words - 1:][inside]))
            yield part, runs


def bucket_counts(scanned: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How often the features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(buckets, np.int64)
        for _, runs in feature_buckets(batches, buckets, longest):
            for bucket, _ in runs:
                times += np.bincount(bucket, minlength=buckets)
        seen = np.flatnonzero(times)
        yield to_batch("bucket int, times long", bucket=seen, times=times[seen])

    times = np.zeros(buckets, np.int64)
    for bucket, count in scanned.mapInArrow(run, "bucket int, times long").groupBy("bucket").agg(F.sum("times")).collect():
        times[bucket] = count
    return times


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share of the target and of the corpus, each bucket counted once more."""
    size, wanted = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * size / ((s + 1) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel(id_column: str, seed: int) -> Column:
    """Thousandths of Gumbel noise that depend on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def draw_towards(documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
                 longest: int = LONGEST, buckets: int = BUCKETS, seed: int = SEED, id_column: str = "doc_id",
                 text_column: str = "text", target_text_column: str = "text") -> DataFrame:
    """Each document's weight, score and place in the draw.

    Returns doc_id, n_features, weight, score and rank. Of the documents with
    ``least_words`` or more, ``percent`` in a hundred are drawn, highest scores
    first, ties to the smaller id (null last); the others have a null rank.
    Null and empty texts have no features and weigh nothing. Rows that repeat
    an id count one by one. An empty target makes common features lose weight.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    scan = lambda rows, k: written(rows.mapInArrow(scan_texts, f"doc_id {k}, n_words long, ends binary, lengths binary"),
                                   "running-crcs")
    scanned = scan(documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")), kind)
    wanted = scan(target.select(F.lit(0).alias("doc_id"), F.col(target_text_column).alias("text")), "int")
    gain = gains(bucket_counts(scanned, buckets, longest), bucket_counts(wanted, buckets, longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, runs in feature_buckets(batches, buckets, longest):
            weight, features = np.zeros((2, part.num_rows), np.int64)
            for bucket, owner in runs:
                number = np.bincount(owner, minlength=part.num_rows)
                sums = np.append(0, np.cumsum(gain[bucket]))
                last = np.cumsum(number)
                weight += sums[last] - sums[last - number]
                features += number
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("n_words"), pa.array(features), pa.array(weight)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    weighed = scanned.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    able = F.col("n_words") >= least_words
    scored = weighed.withColumn("score", F.col("weight") + gumbel("doc_id", seed))
    return ranked(scored.withColumn("able", able), [F.desc("able"), F.desc("score"), F.asc_nulls_last("doc_id")], percent)


def ranked(scored: DataFrame, order: list[Column], percent: int) -> DataFrame:
    """The rows with their rank, null beyond the share drawn of those able to be drawn, which ``order`` puts first.

    One sort over all tasks; a row's rank is its place in its sorted part and
    the rows of the parts before, so no task sees them all.
    """
    placed = written(scored.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "drawn-order")
    part = F.shiftright("place", 33)
    parts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.count_if("able").alias("able_rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
                         F.floor(F.sum("able_rows").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    rank = F.col("place").bitwiseAND((1 << 33) - 1) + F.col("before") + 1
    return placed.join(parts, part == F.col("part")).select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= F.col("drawn"), rank).alias("rank"))


def benchmark_draw_report(spark: SparkSession, folder: str) -> DataFrame:
    """One document in twenty, drawn towards the language of the benchmark texts."""
    return draw_towards(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
