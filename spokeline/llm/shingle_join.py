"""Link documents whose word shingles mostly agree, by a blocked product of the document by shingle matrix.

Two documents link when the shingles they share are at least a given part of
those that either has. Counting shared shingles for all pairs is the product
of the incidence matrix with its transpose; most of it can't matter:

1. Documents with equal sets are one row of the matrix.
2. Shingles fall into parts by their hash, some three to a part. Rows that link
   differ in so few shingles that some parts are equal as a whole. If parts are
   put in one order for all rows, fuller and rarer ones first, two rows can link
   only if they share one of their first few, whose number follows from the
   row's size. Unrelated rows may share a shingle by chance, but hardly a part.
   Where many rows of similar size share such a part, they form a block with the
   first of them. Where few do, each two are a pair, given up if their shingles
   can't overlap enough: of those that fall into one slot, two rows share no more
   than the one with fewer has. The rest join the block of their first row.
3. Within a block, overlaps are added up over blocks of columns. Pairs of rows
   whose overlap can't reach the bound that their sizes set are given up, and
   with the last of them the rest of the columns.

A block of many rows is dealt out as pairs of cells, so that no task holds it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeline.llm.components import connected_components
from spokeline.llm.hashing import U64, SpanHash, mix, text_chunks, word_codes
from spokeline.llm.repeats import to_batch, whole_groups
from spokeline.llm.storage import written
from spokeline.sources.tables import read_table

SHINGLE = 5
PERCENT = 80
SLOTS, SLOT_PART = 1 << 20, 1 << 16  # counters that find common shingles, whatever the size of the corpus
FEW = 16  # rows that share a part and are paired one by one; more form a block
CELL_ROWS = 2048  # a larger block is split, as is one with more shingles than this:
CELL_SHINGLES = 1 << 22
ROWS, COLUMNS = 512, 2048  # what one partial product holds


def shingle_sets(texts: list[bytes], shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, as sorted 64-bit hashes in one array, and their number per text.

    Words are runs of anything but ASCII white space, with A to Z in lower
    case. Fewer words than a shingle count as one; no words give none.
    """
    codes, counts = word_codes([t.lower() for t in texts])
    number = np.where(counts < shingle, np.minimum(counts, 1), counts - shingle + 1)
    owner = np.repeat(np.arange(len(counts)), number)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number) + (np.cumsum(counts) - counts)[owner]
    hashes = SpanHash(codes)(start, start + np.minimum(counts, shingle)[owner])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(texts))


def count_slots(shingle: int):
    """The task that counts how many of its sets' shingles fall into each slot, in parts of the table of slots."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(SLOTS, np.int64)
        for _, texts in text_chunks(batches):
            times += np.bincount((shingle_sets(texts, shingle)[0] & U64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        yield to_batch("part int, times binary", part=np.arange(SLOTS // SLOT_PART),
                       times=[np.minimum(t, 65535).astype(np.uint16).tobytes() for t in times.reshape(-1, SLOT_PART)])
    return run


def add_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task that adds up the counts of whole parts."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, times in zip(batch.column("part").to_pylist(), batch.column("times").to_pylist()):
            sums[part] = sums.get(part, 0) + np.frombuffer(times, np.uint16).astype(np.int64)
    yield to_batch("part int, times binary", part=list(sums), times=[t.tobytes() for t in sums.values()])


def common_slots(texts: DataFrame, shingle: int) -> np.ndarray:
    """How far each slot's count stands out from chance, in steps that double it; only shingles that many texts share do so."""
    parts = texts.select("text").mapInArrow(count_slots(shingle), "part int, times binary")
    times = np.zeros((SLOTS // SLOT_PART, SLOT_PART))
    for part, sums in parts.repartition("part").mapInArrow(add_slots, "part int, times binary").collect():
        times[part] = np.frombuffer(sums, np.int64)
    times = times.ravel()
    return np.log2(np.maximum(1, (times - times.mean()) / (2 * math.sqrt(times.mean()) + 1))).astype(np.uint8)


def size_bands(counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Each set's band of sizes, that of the largest set it could link to (the same or the next), and the bands' ratio."""
    ratio = max(2, 100 / percent) * 1.000001
    own, largest = (np.floor(np.log(np.maximum(n, 1)) / math.log(ratio)).astype(np.int64) for n in (counts, 100 * counts // percent))
    return own, largest, ratio


def first_parts(hashes: np.ndarray, counts: np.ndarray, band: np.ndarray, ratio: float, common: np.ndarray,
                percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each set the names of the parts of which one must be shared with any set of the band it links to; their number.

    Linked sets differ in at most ``spare`` shingles, hence in as many parts.
    So of any ``spare + 1`` parts that come first in both, not all can differ.
    """
    spare = (100 - percent) * counts // percent
    # Enough parts that most sets have more than ``spare`` with two shingles or more.
    share = (100 - percent) / percent
    parts = np.where(counts > 0, np.ceil(1.1 * share / max(0.1, 1 - share) * ratio ** (band + 1)).astype(np.int64) + 8, 0)
    begins = np.cumsum(parts) - parts
    owner = np.repeat(np.arange(len(counts)), counts)
    part = ((hashes >> U64(32)) * parts[owner].astype(U64) >> U64(32)).astype(np.int64) + begins[owner]
    rarity = 16 >> np.minimum(common[(hashes & U64(SLOTS - 1)).astype(np.int64)], 4)
    total = int(parts.sum())
    sizes, weight = np.bincount(part, minlength=total), np.bincount(part, rarity, minlength=total)
    sums, ends = np.append(U64(0), np.cumsum(mix(hashes))), np.cumsum(sizes)  # hashes are sorted, so parts are in order
    text = np.repeat(np.arange(len(counts)), parts)
    place = np.arange(total) - begins[text]
    names = mix(sums[ends] - sums[ends - sizes] + mix((band[text] << 40).astype(U64) + place.astype(U64)))
    order = np.lexsort((names, -weight, text))
    wanted = np.minimum(spare + 1, parts)
    return names[order][place < wanted[text]], wanted


def slot_sizes(hashes: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """How many shingles of each set fall into each of 64 slots, or more so that about 8 to 16 do; empty if one holds over 255."""
    bits = np.maximum(6, np.ceil(np.log2(np.maximum(counts, 1) / 16))).astype(np.int64)
    ends = np.cumsum(1 << bits)
    begins = ends - (1 << bits)
    slot = (hashes >> np.repeat(64 - bits, counts).astype(U64)).astype(np.int64) + np.repeat(begins, counts)
    sizes = np.bincount(slot, minlength=int(ends[-1]) if len(ends) else 0)
    return [b"" if part.max() > 255 else part.astype(np.uint8).tobytes() for part in np.split(sizes, ends[:-1]) if len(part)]


def overlap_at_most(one: bytes, other: bytes) -> float:
    """A bound on what two sets share, from their slots' sizes."""
    if not one or not other:
        return math.inf
    a, b = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    return int(np.minimum(a, b.reshape(len(a), -1).sum(axis=1)).sum())


def possible_pairs(percent: int):
    """The task that keeps the pairs of rows that their slots' sizes allow to link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(n).to_pylist() for n in ("size", "other_size", "slots", "other_slots")))
            keep = [100 * min(n, m) >= percent * max(n, m) and (100 + percent) * overlap_at_most(a, b) >= percent * (n + m)
                    for n, m, a, b in rows]
            yield batch.select(["block", "row"]).filter(pa.array(keep, pa.bool_()))
    return run


def possible_rows(percent: int):
    """The task that keeps the rows of each block that could link with another one, by their slots' sizes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, least=5000):
            anchor, size, slots = table.column("anchor").to_numpy(), table.column("size").to_numpy(), table.column("slots").to_pylist()
            begins = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
            keep = np.zeros(len(anchor), bool)
            for a, b in zip(begins, np.append(begins[1:], len(anchor))):
                width = min(map(len, slots[a:b]))
                if not width:
                    keep[a:b] = True  # a set without slots could link with any
                    continue
                held = np.stack([np.frombuffer(s, np.uint8).reshape(width, -1).sum(axis=1, dtype=np.uint16) for s in slots[a:b]])
                step = max(1, (1 << 23) // held.size)
                for first in range(0, b - a, step):
                    some = slice(first, first + step)
                    most = np.minimum(held[some, None], held[None]).sum(axis=2, dtype=np.int64)
                    able = (100 + percent) * most >= percent * (size[a:b][some, None] + size[None, a:b])
                    keep[a:b][some] = able.sum(axis=1) > 1  # each row could link with itself
            yield table.select(["anchor", "row"]).filter(pa.array(keep)).combine_chunks().to_batches()[0] if keep.any() else (
                to_batch("anchor long, row long", anchor=[], row=[]))
    return run


def list_sets(shingle: int, percent: int, common: np.ndarray):
    """The task that reduces each text to its set's size, a 128-bit key, slots and first parts; the text stays for later."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            hashes, counts = shingle_sets(texts, shingle)
            ends = np.cumsum(counts)
            keys = np.zeros((len(texts), 2), U64)
            for half, twist in enumerate((U64(0), U64(0x5851F42D4C957F2D))):
                sums = np.append(U64(0), np.cumsum(mix(hashes ^ twist)))
                keys[:, half] = mix(sums[ends] - sums[ends - counts] + counts.astype(U64))
            own, largest, ratio = size_bands(counts, percent)
            above = np.where(largest > own, counts, 0)
            first = [first_parts(hashes, counts, own, ratio, common, percent),
                     first_parts(hashes[np.repeat(above > 0, counts)], above, largest, ratio, common, percent)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), pa.array(counts), pa.array([k.tobytes() for k in keys], pa.binary()),
                 pa.array(slot_sizes(hashes, counts), pa.binary()),
                 *(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(number)).astype(np.int32)), pa.array(names.view(np.int64)))
                   for names, number in first)],
                ["doc_id", "text", "size", "key", "slots", "first", "above"])
    return run


def linked_rows(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set of a block, the least place of a set that it is linked to, directly or by others."""
    order = np.argsort(sizes, kind="stable")
    rank = np.argsort(order)
    row = np.repeat(rank, sizes)
    sizes = sizes[order]
    # Columns of one row can't add to an overlap.
    _, column, times = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    if not shared.any():
        return np.arange(len(sizes))
    column = (np.cumsum(times > 1) - 1)[column[shared]]
    row = row[shared]
    by_block = np.lexsort((row, column // COLUMNS))
    row, column = row[by_block], column[by_block]
    blocks = int(column[-1]) // COLUMNS + 1
    # Where each row's entries begin in each block of columns.
    begins = np.searchsorted((column // COLUMNS) * (len(sizes) + 1) + row,
                             (np.arange(blocks)[:, None] * (len(sizes) + 1) + np.arange(len(sizes) + 1)).ravel()).reshape(blocks, -1)
    entries = np.diff(begins, axis=1)
    left = entries.sum(axis=0) - np.cumsum(entries, axis=0)  # what comes after each block of columns

    def dense(block: int, a: int, b: int) -> np.ndarray:
        out = np.zeros((b - a, COLUMNS), np.float32)
        part = slice(begins[block, a], begins[block, b])
        out[row[part] - a, column[part] % COLUMNS] = 1
        return out

    root = np.arange(len(sizes))
    for a in range(0, len(sizes), ROWS):
        to_a = min(a + ROWS, len(sizes))
        for b in range(a, len(sizes), ROWS):
            to_b = min(b + ROWS, len(sizes))
            if 100 * sizes[to_a - 1] < percent * sizes[b]:
                break  # this and all later rows are too large for any of the first
            bound = percent * (sizes[a:to_a, None] + sizes[None, b:to_b])
            overlap = np.zeros(bound.shape, np.int64)
            alive = np.ones(bound.shape, bool)
            for block in range(blocks):
                overlap += (dense(block, a, to_a) @ dense(block, b, to_b).T).astype(np.int64)
                most = overlap + np.minimum(left[block, a:to_a, None], left[block, None, b:to_b])
                alive = (100 + percent) * most >= bound
                if not alive.any():
                    break
            if alive.any():
                root = joined(root, *(x + y for x, y in zip(np.nonzero(alive), (a, b))))
    least = np.full(len(sizes), len(sizes))
    np.minimum.at(least, root, order)
    return least[root][rank]


def joined(root: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Each place's group, a number no greater than before, once the groups of each two places are one."""
    label = np.arange(len(root))
    one, other = root[one], root[other]
    while (label[one] != label[other]).any():
        low = np.minimum(label[one], label[other])
        np.minimum.at(label, one, low)
        np.minimum.at(label, other, low)
        label = label[label]
    return label[root]


def link_blocks(shingle: int, percent: int):
    """The task that multiplies whole blocks of rows and returns just enough links to connect what is linked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            anchor = table.column("anchor").to_numpy()
            begins = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
            for a, b in zip(begins, np.append(begins[1:], len(anchor))):
                part = table.slice(a, b - a)
                rows = part.column("row").to_numpy()
                least = linked_rows(*shingle_sets([t.encode() for t in part.column("text").to_pylist()], shingle), percent)
                linked = np.flatnonzero(least != np.arange(len(least)))
                if len(linked):
                    yield to_batch("a long, b long", a=rows[least[linked]], b=rows[linked])
    return run


def only_rows(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts whose row is wanted, found by a bit for each row, so that no other text is shuffled."""
    bits = wanted.groupBy(F.bitmap_bucket_number("row").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("row")).alias("bits"))
    place = F.bitmap_bit_position("row")
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (texts.join(F.broadcast(bits), F.bitmap_bucket_number("row") == F.col("bucket"))
            .where(F.getbit(byte, (place % 8).cast("int")) == 1).select(texts.columns))


def similar_documents(documents: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Each document's number of distinct shingles and the smallest id in its group of linked documents.

    Two documents link when ``100 * shared >= percent * (shingles of either)``.
    Returns doc_id, n_shingles and component_id. Null texts and those without
    words have no shingles, link with nothing and are their own component.
    Null ids count only where a group has no other; repeated rows get equal
    results.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    common = common_slots(texts, shingle)
    sets = written(texts.mapInArrow(list_sets(shingle, percent, common),
                                    f"doc_id {kind}, text string, size long, key binary, slots binary, first array<long>, above array<long>")
                   .withColumn("row", F.monotonically_increasing_id()), "shingle-sets", compression="zstd")
    # One row of the matrix for each distinct set. Copies go once the many parts that only one row has are gone.
    classes = sets.where("size > 0").groupBy("key").agg(F.min("row").alias("row"), F.min("doc_id").alias("least"), F.first("size").alias("size"))
    # Sets that link differ by one size band at most: those near the top of a band have parts in the next one too.
    entries = sets.select("row", F.explode(F.concat("first", "above")).alias("part"))
    shared = entries.withColumn("rows", F.count("*").over(Window.partitionBy("part"))).where("rows > 1").select("part", "row")
    placed = written(shared.join(classes.select("row"), "row"), "shared-parts")
    groups = placed.groupBy("part").agg(F.min("row").alias("block"), F.count("*").alias("rows")).where("rows > 1")
    grouped = placed.join(groups, "part")
    few = (grouped.where(F.col("rows") <= FEW).groupBy("part").agg(F.sort_array(F.collect_list("row")).alias("all"))
           .select("all").distinct()
           .select("all", F.explode("all").alias("block")).select("block", F.explode("all").alias("row"))
           .where("block < row").distinct())
    about = lambda row, size, slots: sets.select(F.col("row").alias(row), F.col("size").alias(size), F.col("slots").alias(slots))
    pairs = (few.join(about("block", "size", "slots"), "block").join(about("row", "other_size", "other_slots"), "row")
             .mapInArrow(possible_pairs(percent), "block long, row long"))
    # Written, so that Spark knows how few rows are left and needn't shuffle the others' texts to join them.
    members = written(grouped.where(F.col("rows") > FEW).select("block", "row").unionByName(
        pairs.select("block", F.explode(F.array("block", "row")).alias("row"))).distinct(), "shingle-blocks")
    cells = members.join(sets.select("row", "size"), "row").groupBy("block").agg(F.ceil(F.greatest(
        F.count("*") / CELL_ROWS, F.sum("size") / CELL_SHINGLES)).cast("int").alias("cells"))
    own = F.pmod(F.xxhash64("row"), "cells").cast("int")
    dealt = (members.join(cells, "block").withColumn("own", own)
             .select("block", "row", "own", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("other"))
             .select(F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other")).alias("anchor"), "row"))
    dealt = written(dealt.join(about("row", "size", "slots"), "row").repartition("anchor").sortWithinPartitions("anchor")
                    .mapInArrow(possible_rows(percent), "anchor long, row long"), "shingle-cells")
    links = (dealt.join(only_rows(sets.select("row", "text"), dealt), "row").repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(link_blocks(shingle, percent), "a long, b long"))
    roots = connected_components(links)
    parts = (classes.join(roots, F.col("row") == F.col("node"), "left")
             .select("key", "least", F.coalesce("root", "row").alias("root")))
    smallest = parts.groupBy("root").agg(F.min("least").alias("component_id"))
    found = parts.join(smallest, "root").select("key", "component_id")
    return sets.select("doc_id", "size", "key").join(found, "key", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_document_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 in 100 of their five-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"))
