"""Group near copies by SimHash, with a generalised pigeonhole search for close fingerprints.

A fingerprint has 64 bits. Two that differ in at most d bits must, for any
split of the bits into parts with allowances t1, t2, ... where the sum of
(t + 1) is d + 1, differ by no more than its allowance in some part. The
parts and allowances are chosen by dynamic programming for the least expected
work, from how often each bit is set and which bits go together. Fingerprints
that agree in a part, up to its allowance, are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.components import connected_components
from spokeline.llm.hashing import U64, column, text_chunks
from spokeline.llm.repeats import to_batch, whole_groups
from spokeline.llm.storage import written
from spokeline.sources.tables import read_table

SHINGLE = 4
DISTANCE = 4
SEED = 42
CELL = 4096  # fingerprints that one comparison holds at a time; larger groups are split into pairs of cells
BITS = np.arange(64, dtype=U64)


def fingerprints(texts: list[bytes], shingle: int = SHINGLE) -> np.ndarray:
    """The fingerprint of each text: bits set in over half of the XXH64 hashes of its shingles.

    Words are runs of anything but ASCII white space, with A to Z in lower
    case. Fewer words than a shingle count as one; no words give zero.
    """
    hashes, counts = [], []
    digest = xxhash.xxh64_intdigest
    for text in texts:
        words = text.lower().split()
        if len(words) <= shingle:
            hashes += [digest(b" ".join(words), SEED)] if words else []
            counts.append(int(bool(words)))
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        begins = np.concatenate([[0], ends[:-shingle]]).tolist()
        hashes += [digest(joined[a:b], SEED) for a, b in zip(begins, (ends[shingle - 1:] - 1).tolist())]
        counts.append(len(begins))
    counts = np.array(counts)
    out = np.zeros(len(texts), U64)
    full = np.flatnonzero(counts)
    if len(full):
        bits = np.unpackbits(np.array(hashes, U64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        begins = (np.cumsum(counts) - counts)[full]
        ones = np.add.reduceat(bits, begins, axis=0, dtype=np.int64)
        out[full] = ((ones * 2 > counts[full, None]).astype(U64) << BITS).sum(axis=1, dtype=U64)
    return out


def group_bits(together: np.ndarray, total: int) -> list[int]:
    """The bits in an order that keeps those next to each other that are most often equal or most often opposite."""
    share = np.diag(together) / total
    tie = np.abs(together / total - np.outer(share, share))
    order, left = [int(np.argmin(np.abs(share - 0.5)))], set(range(64))
    left.remove(order[0])
    while left:
        order.append(max(sorted(left), key=lambda b: tie[order[-1], b]))
        left.remove(order[-1])
    return order


def allocate(together: np.ndarray, total: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts (bits, allowance) with the least expected number of probes and candidates for ``total`` fingerprints."""
    order = group_bits(together, total)
    share = np.diag(together)[order] / total
    agree = np.concatenate([[0], np.cumsum(np.log(share**2 + (1 - share)**2))])

    def cost(a: int, b: int, allowance: int) -> float:
        ball = sum(math.comb(b - a, k) for k in range(allowance + 1))
        return ball * (20 + total * math.exp(agree[b] - agree[a]))

    best: dict[tuple[int, int], tuple[float, list]] = {(0, 0): (0.0, [])}
    for end in range(1, 65):
        for spent in range(1, distance + 2):
            best[end, spent] = min(
                ((best[a, spent - t - 1][0] + cost(a, end, t), [*best[a, spent - t - 1][1], (a, end, t)])
                 for a in range(end) for t in range(min(spent, 3)) if (a, spent - t - 1) in best),
                default=(math.inf, []), key=lambda x: x[0])
    return [(sorted(order[a:b]), t) for a, b, t in best[64, distance + 1][1]]


def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each two bits are set together in this task's fingerprints."""
    together, total = np.zeros((64, 64)), 0
    for batch in batches:
        bits = ((column(batch, "fingerprint").view(U64)[:, None] >> BITS) & U64(1)).astype(np.float32)
        together += bits.T @ bits
        total += len(bits)
    yield to_batch("cell long, times long", cell=np.arange(4097), times=np.append(together.ravel(), total))


def probes(parts: list[tuple[list[int], int]]):
    """The task that lists, for each fingerprint, its value in each part (home) and the values near it (not home)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = column(batch, "fingerprint").view(U64)
            for number, (bits, allowance) in enumerate(parts):
                mask = U64(sum(1 << b for b in bits))
                for k in range(allowance + 1):
                    for flipped in combinations(bits, k):
                        yield to_batch("part int, value long, fingerprint long, home boolean",
                                       part=np.full(len(prints), number), fingerprint=prints.view(np.int64),
                                       value=((prints & mask) ^ U64(sum(1 << b for b in flipped))).view(np.int64),
                                       home=np.full(len(prints), k == 0))

    return run


def link_close(distance: int):
    """The task that compares the fingerprints of each group, and keeps just enough links to connect them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, least=20_000):
            prints = table.column("fingerprint").to_numpy().view(U64)
            anchor, home = table.column("anchor").to_numpy(), table.column("home").to_numpy()
            last = np.searchsorted(anchor, anchor, "right")
            root, links = np.arange(len(prints)), []
            rows = np.arange(len(prints))
            step = 1
            while len(rows := rows[rows + step < last[rows]]):
                other = rows + step
                near = ((np.bitwise_count(prints[rows] ^ prints[other]) <= distance) & (root[rows] != root[other])
                        & (home[rows] | home[other]))
                for a, b in zip(rows[near].tolist(), other[near].tolist()):
                    x, y = a, b
                    while root[x] != x:
                        x = root[x]
                    while root[y] != y:
                        y = root[y]
                    if x != y:
                        root[max(x, y)] = min(x, y)
                        links.append((a, b))
                while near.any() and (root[root] != root).any():
                    root = root[root]
                step += 1
            pairs = np.array(links, np.int64).reshape(-1, 2)
            yield to_batch("a long, b long", a=prints[pairs[:, 0]].view(np.int64), b=prints[pairs[:, 1]].view(np.int64))

    return run


def close_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits of each other, directly or by others."""
    counts = dict(prints.mapInArrow(count_bits, "cell long, times long").groupBy("cell").agg(F.sum("times")).collect())
    total = counts.pop(4096, 0)
    if total < 2:
        return prints.sparkSession.createDataFrame([], "a long, b long")
    together = np.array([counts[i] for i in range(4096)], float).reshape(64, 64)
    probe = prints.mapInArrow(probes(allocate(together, total, distance)),
                              "part int, value long, fingerprint long, home boolean")
    # A large group is dealt out as pairs of cells, each small enough for one comparison.
    sizes = probe.groupBy("part", "value").agg(F.count("*").alias("members")).where("members > 1")
    cells = F.ceil(F.col("members") / CELL).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), cells).cast("int")
    dealt = (probe.join(sizes, ["part", "value"]).withColumn("own", own)
             .select("part", "value", "fingerprint", "home", "own", F.explode(F.sequence(F.lit(0), cells - 1)).alias("other"))
             .select(F.xxhash64("part", "value", F.least("own", "other"), F.greatest("own", "other")).alias("anchor"),
                     "fingerprint", "home"))
    return dealt.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(link_close(distance), "a long, b long")


def near_copies(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's fingerprint and the smallest id in its group of linked near copies.

    Returns doc_id, fingerprint (long) and component_id. Null and text without
    words have fingerprint zero and are linked like any other. Null ids count
    only where a group has no other; repeated rows get equal results.
    """
    kind = documents.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(fingerprints(texts, shingle).view(np.int64))], ["doc_id", "fingerprint"])

    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    prints = written(rows.mapInArrow(run, f"doc_id {kind}, fingerprint long"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(close_fingerprints(distinct.select("fingerprint"), distance))
    grouped = (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(grouped.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents: fingerprints of 4-word shingles that differ in at most 4 bits."""
    return near_copies(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
