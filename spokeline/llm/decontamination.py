"""Find benchmark passages in documents by winnowing.

Of the five-word hashes in each window of ten words the least is kept as its
fingerprint, so any shared window has a shared fingerprint. Windows whose
fingerprint no benchmark item can have are dropped in the task that reads the
text; the rest are joined with the items' windows on all ten words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.hashing import U64, SpanHash, byte_table, text_chunks, word_codes
from spokeline.llm.repeats import keyed, to_batch, window_minimum
from spokeline.llm.storage import written
from spokeline.sources.tables import read_table

WINDOW = 10
GRAM = 5
SLOTS = 1 << 22  # size of the table of possible fingerprints that each task gets, whatever the number of items

# Bytes between words once A to Z are in lower case: all ASCII but digits and letters.
IS_GAP = byte_table([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def find_windows(texts: list[bytes], lengths: list[int], window: int = WINDOW, gram: int = GRAM) -> Iterator[tuple]:
    """For each window length, all windows of the texts: text, place, length, hash of the window, fingerprint."""
    codes, counts = word_codes([t.lower() for t in texts], IS_GAP)
    spans = SpanHash(codes)
    ends = np.cumsum(counts)
    for length in lengths:
        number = np.maximum(counts - length + 1, 0)
        owner = np.repeat(np.arange(len(counts)), number)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
        hashes = spans.every(length)
        least = window_minimum(spans.every(gram), window - gram + 1) if length == window else hashes
        at = place + (ends - counts)[owner]
        yield owner, place, np.full(len(owner), length), hashes[at], least[at]


def item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of benchmark items; an item with fewer words is one window."""
    for batch, texts in text_chunks(batches):
        counts = word_codes([t.lower() for t in texts], IS_GAP)[1]
        items = batch.column("item")
        for owner, _, length, window, print_ in find_windows(texts, sorted({*np.minimum(counts, WINDOW).tolist()} - {0})):
            whole = (length == WINDOW) | (counts[owner] == length)
            yield pa.RecordBatch.from_arrays(
                [items.take(pa.array(owner[whole])), pa.array(length[whole].astype(np.int32)),
                 pa.array(window[whole].view(np.int64)), pa.array(print_[whole].view(np.int64))],
                ["item", "length", "window", "fingerprint"])


def find_benchmark(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Each document's words, the words inside any benchmark window, and the items with such windows.

    Returns doc_id, checksum (of the text), n_words, n_hit and items (their
    ids as text, sorted). Null and empty texts have no words and no window;
    a null item id is ignored in ``items``, its words count. Repeated rows
    get equal results.
    """
    items = written(benchmark.select(F.col(item_column).cast("string").alias("item"),
                                     F.col(item_text_column).alias("text"))
                    .mapInArrow(item_windows, "item string, length int, window long, fingerprint long"), "item-windows")
    slots = items.select(F.pmod("fingerprint", F.lit(SLOTS)).cast("int").alias("slot")).distinct().toPandas()["slot"]
    possible = np.zeros(SLOTS, bool)
    possible[slots] = True
    lengths = sorted(r.length for r in items.select("length").distinct().collect())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("place", pa.int32()), ("length", pa.int32()), ("window", pa.int64())])
        for batch, texts in text_chunks(batches):
            counts = word_codes([t.lower() for t in texts], IS_GAP)[1]
            parts = [[np.zeros(0, np.int64)] * 3 + [np.zeros(0, U64)]]
            for owner, place, length, window, print_ in find_windows(texts, lengths):
                hit = possible[(print_ & U64(SLOTS - 1)).astype(np.int64)]
                parts.append([owner[hit], place[hit], length[hit], window[hit]])
            owner, place, length, window = (np.concatenate(p) for p in zip(*parts))
            order = np.argsort(owner, kind="stable")
            values = pa.StructArray.from_arrays(
                [pa.array(place[order].astype(np.int32)), pa.array(length[order].astype(np.int32)),
                 pa.array(window[order].view(np.int64))], fields=list(kind))
            offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=len(texts)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("version"), batch.column("doc_id"), pa.array(counts.astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(offsets), values)], ["doc", "version", "doc_id", "n_words", "windows"])

    kind = documents.schema[id_column].dataType.simpleString()
    seen = written(keyed(documents, id_column, text_column).mapInArrow(
        scan, f"doc long, version int, doc_id {kind}, n_words long, "
              "windows array<struct<place: int, length: int, window: long>>"), "document-windows")
    hits = (seen.where(F.size("windows") > 0).select("doc", "version", F.inline("windows")).distinct()
            .join(items.select("item", "length", "window").distinct(), ["length", "window"]))
    # Spread each window over its words: a word is hit once, however many windows hold it.
    words = (hits.select("doc", "version", "place", "length").distinct()
             .select("doc", "version", F.explode(F.sequence(F.col("place"), F.col("place") + F.col("length") - 1)).alias("word"))
             .distinct().groupBy("doc", "version").agg(F.count("*").alias("n_hit")))
    named = hits.groupBy("doc", "version").agg(F.sort_array(F.collect_set("item")).alias("items"))
    found = words.join(named, ["doc", "version"])
    return seen.drop("windows").join(found, ["doc", "version"], "left").select(
        "doc_id", F.col("version").alias("checksum"), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def benchmark_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more in all documents."""
    found = find_benchmark(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
