"""Find every window of a text that an earlier text already holds, over a whole corpus.

Each window picks one anchor inside itself by a rule that looks at nothing but
its own content, so equal windows pick equal anchors. Neighbouring windows
mostly share their anchor; such a run of windows is one *segment* of a few
dozen bytes or words, and only its hashes travel:

1. Segments are shuffled by the hash of their anchor. Of equal segments the
   earliest stays and the others are repeats. Copies that meet in one chunk of
   texts are settled before the shuffle.
2. Where an anchor has different segments, as at the edge of a shared passage,
   the first copy of each is compared window by window (the *open* segments).
3. Open segments of a very common anchor are split into groups. What is left
   of each group is settled between them by the hash of each window.

Memory is bounded by one chunk of text and one group of open segments,
whatever the corpus holds; sorted rows stream through each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.hashing import U64, SpanHash, column, mix, text_chunks
from spokeline.llm.storage import written

SEGMENT = "anchor long, content long, doc long, version int, start long, windows int"
MARK = "anchor long, doc long, version int, start long, windows int, open boolean"
OPEN = 1 << 14  # open segments of one anchor that a task compares at once; more are split and settled in a further step
LAST = 2**63 - 1  # stands for a null document id, which ranks after all others


def keyed(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The two columns that identify a text: its id (null ranks last) and a checksum of its content.

    The checksum keeps rows apart that repeat an id with another text; rows
    equal in both are the same text and get the same result.
    """
    return documents.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    ).select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"),
        (F.crc32(F.encode("text", "UTF-8")) - 2**31).cast("int").alias("version"), "doc_id", "text")


def to_batch(schema: str, **columns) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [f.strip().split() for f in schema.split(",")]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[n] if k == "binary" else np.asarray(columns[n]).astype(kinds[k].to_pandas_dtype()), kinds[k])
         for n, k in fields], [n for n, _ in fields])


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each stretch of ``width``, by start."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - (width - step)], values[width - step:]) if step < width else values


def with_context(choose: Callable, width: int) -> Callable:
    """Anchors widened to half a window: what precedes the chosen place if the window holds that much, else what follows it.

    A word or two that ``choose`` picks recur all over a large corpus; half a
    window does so only where texts share a passage. One unit repeated that
    often is no passage, so the whole window is then the anchor.
    """
    half = max(1, width // 2)

    def widened(codes, counts, spans: SpanHash, starts):
        _, place = choose(codes, counts, spans, starts)
        first = np.where(place - starts >= half, place - half, place)
        changes = np.append(0, np.cumsum(codes[1:] != codes[:-1]))
        one_unit = changes[first] == changes[first + half - 1]
        return spans(np.where(one_unit, starts, first), np.where(one_unit, starts + width, first + half)), (
            np.where(one_unit, -1 - starts, first))

    return widened


def find_segments(codes: np.ndarray, counts: np.ndarray, width: int, choose: Callable) -> tuple[np.ndarray, ...]:
    """Segments of a chunk of texts: anchor hash, content hash, index of the text, start in it, number of windows."""
    spans = SpanHash(codes)
    ends = np.cumsum(counts)
    windows = np.maximum(counts - width + 1, 0)
    owner = np.repeat(np.arange(len(counts)), windows)
    starts = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows) + np.repeat(ends - counts, windows)
    if not len(starts):
        return tuple(np.zeros(0, kind) for kind in (U64, U64, int, int, int))
    anchors, place = choose(codes, counts, spans, starts)
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])]))
    number = np.diff(np.append(new, len(starts)))
    first, owner = starts[new], owner[new]
    content = spans(first, first + number + width - 1)
    return anchors[new], content, owner, first - (ends - counts)[owner], number


def segment_rows(units: Callable, choose: Callable, width: int, within: bool) -> Callable:
    """The task that turns texts into segments, settling repeats inside each chunk at once (negative windows)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            anchor, content, owner, start, number = find_segments(*units(texts), width, choose)
            doc, version = column(batch, "doc")[owner], column(batch, "version")[owner]
            order = np.lexsort((start, version, doc, content, anchor))
            anchor, content, doc, version, start, number = (
                x[order] for x in (anchor, content, doc, version, start, number))
            _, repeat = repeated(anchor, content, doc, version, start, within)
            # Repeats need no partner any more, so they are dealt out evenly.
            anchor = np.where(repeat, mix(anchor + doc.astype(U64) + start.astype(U64)), anchor)
            yield to_batch(SEGMENT, anchor=anchor.view(np.int64), content=np.where(repeat, 0, content).view(np.int64),
                           doc=doc, version=version, start=start, windows=np.where(repeat, -number, number))

    return run


def repeated(anchor, content, doc, version, start, within: bool) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted segments: where a new content begins, and which rows repeat an earlier one.

    ``within``: an earlier place in the same text counts too.
    """
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    repeat = doc != doc[first]
    if within:
        repeat |= (version != version[first]) | (start != start[first])
    return new, repeat


def whole_groups(batches: Iterator[pa.RecordBatch], least: int = 1) -> Iterator[pa.Table]:
    """Sorted batches, cut so that no anchor is split between two tables; ``least`` rows or more in all but the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor = column(batch, "anchor")
        begins = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        if held and column(held[-1], "anchor")[-1] != anchor[0]:
            begins = np.append(0, begins)
        if len(begins) and sum(b.num_rows for b in held) + begins[-1] >= least:
            yield pa.Table.from_batches([*held, batch.slice(0, begins[-1])])
            held = [batch.slice(begins[-1])]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def settle(within: bool) -> Callable:
    """The task that marks repeated segments, and leaves those open that share an anchor with other contents.

    Rows stream through in order. Only the first segment of the current
    content is held, so an anchor may have any number of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {n: np.zeros(0, np.int64) for n in ("anchor", "content", "doc", "version", "start", "windows")}
        alone = True  # no other content of the held segment's anchor has come yet
        for batch in batches:
            rows = {n: column(batch, n) for n in held}
            done = rows["windows"] < 0
            yield mark({n: v[done] for n, v in rows.items()}, np.zeros(done.sum(), bool))
            rows = {n: np.concatenate([held[n], v[~done]]) for n, v in rows.items()}
            if not len(rows["doc"]):
                continue
            new, repeat = repeated(*(rows[n] for n in ("anchor", "content", "doc", "version", "start")), within)
            first = np.flatnonzero(new)
            anchor = rows["anchor"][first]
            group = np.cumsum(np.concatenate([[True], anchor[1:] != anchor[:-1]])) - 1
            several = np.bincount(group)[group] > 1
            keep = repeat.copy()
            if alone:
                keep[first[several]] = True
            else:  # the held segment is marked already, and what follows under its anchor is open too
                several |= group == 0
                keep[first[several]] = True
                keep[0] = False
            yield mark({n: v[keep] for n, v in rows.items()}, ~repeat[keep])
            held = {n: v[first[-1]:first[-1] + 1] for n, v in rows.items()}
            alone = not several[-1]

    return run


def mark(rows: dict[str, np.ndarray], is_open: np.ndarray) -> pa.RecordBatch:
    return to_batch(MARK, anchor=rows["anchor"], doc=rows["doc"], version=rows["version"], start=rows["start"],
                    windows=np.abs(rows["windows"]), open=is_open)


def settle_open(classes: Callable, names: Callable, within: bool) -> Callable:
    """The task that compares open segments window by window; ``classes`` numbers equal windows alike.

    Returns repeats as settled segments (negative windows). Of an anchor that
    is split over several groups, the windows that its group doesn't settle
    follow one by one, under their ``names``, to be settled between groups.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, least=4000):
            doc, version, start, windows, home = (
                table.column(n).to_numpy() for n in ("doc", "version", "start", "windows", "home"))
            contents = table.column("content").to_pylist()
            label = classes(contents, windows)
            row = np.repeat(np.arange(len(doc)), windows)
            place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            order = np.lexsort((place, version[row], doc[row], label))
            zero = np.zeros(len(row), np.int64)
            _, repeat = repeated(zero, label[order], doc[row][order], version[row][order], place[order], within)
            found = np.sort(order[repeat])
            new = np.ones(len(found), bool)
            new[1:] = (np.diff(found) != 1) | (np.diff(row[found]) != 0)
            at = np.flatnonzero(new)
            yield to_batch(SEGMENT, anchor=np.zeros(len(at)), content=np.zeros(len(at)), doc=doc[row[found[at]]],
                           version=version[row[found[at]]], start=place[found[at]], windows=-np.diff(np.append(at, len(found))))
            if home.any():
                left = home[row] != 0
                left[found] = False
                yield to_batch(SEGMENT, anchor=home[row][left], content=names(contents, windows)[left], doc=doc[row][left],
                               version=version[row][left], start=place[left], windows=np.ones(left.sum()))

    return run


def repeated_windows(texts: DataFrame, width: int, units: Callable, choose: Callable, cut: Callable,
                     classes: Callable, names: Callable, within: bool) -> DataFrame:
    """Each text of ``keyed`` with ``found``: the runs (start, windows) of its windows that occur earlier.

    units: texts to unit codes and their number per text. choose: an anchor
    for each window, and its place. cut: a text and its open segments to the content to
    compare. classes: numbers windows of such contents, equal ones alike.
    names: a hash of each window, the same in every task. ``found`` is null
    where nothing repeats.
    """
    segments = texts.select("doc", "version", "text").mapInArrow(
        segment_rows(units, with_context(choose, width), width, within), SEGMENT)
    sort = ["anchor", "content", "doc", "version", "start"]
    marks = written(segments.repartition("anchor").sortWithinPartitions(*sort).mapInArrow(settle(within), MARK),
                    "repeated-segments")
    columns = "anchor long, doc long, version int, start long, windows int, home long, content binary"

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {n: batch.column(n).to_pylist() for n in ("doc", "version", "text", "segments")}
            out: dict[str, list] = {n: [] for n in ("anchor", "doc", "version", "start", "windows", "home", "content")}
            for doc, version, text, wanted in zip(*rows.values()):
                for s, (anchor, start, windows, content) in zip(wanted, cut(text.encode(), wanted)):
                    home = 0
                    if s["groups"] > 1:
                        home, anchor = anchor | 1, hash((anchor, (doc + version + start) % s["groups"]))
                    for name, value in zip(out, (anchor, doc, version, start, windows, home, content)):
                        out[name].append(value)
            yield to_batch(columns, **out)

    is_open = marks.where("open")
    # Written first: Spark then knows how small it is, and doesn't shuffle the segments by anchor to join it.
    split = written(is_open.groupBy("anchor").agg(F.ceil(F.count("*") / OPEN).cast("int").alias("groups")).where("groups > 1"),
                    "common-anchors")
    wanted = (is_open.join(split, "anchor", "left").groupBy("doc", "version")
              .agg(F.collect_set(F.struct("anchor", "start", "windows", F.coalesce("groups", F.lit(1)).alias("groups"))).alias("segments")))
    opened = written(texts.join(wanted, ["doc", "version"]).select("doc", "version", "text", "segments")
                     .mapInArrow(contents, columns).repartition("anchor").sortWithinPartitions("anchor")
                     .mapInArrow(settle_open(classes, names, within), SEGMENT), "compared-segments")
    between = (opened.where("windows > 0").repartition("anchor", "content").sortWithinPartitions(*sort)
               .mapInArrow(settle(within), MARK).where("not open"))
    runs = [marks.where("not open").select("doc", "version", "start", "windows"),
            opened.where("windows < 0").select("doc", "version", "start", (-F.col("windows")).alias("windows")),
            between.select("doc", "version", "start", "windows")]
    found = (runs[0].union(runs[1]).union(runs[2]).groupBy("doc", "version")
             .agg(F.collect_list(F.struct("start", "windows")).alias("found")))
    return texts.join(found, ["doc", "version"], "left")


def covered(found: list[dict] | None, width: int) -> list[tuple[int, int]]:
    """The maximal stretches [start, end) of units that the runs of windows cover."""
    spans: list[list[int]] = []
    for start, end in sorted((f["start"], f["start"] + f["windows"] - 1 + width) for f in found or ()):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return [tuple(s) for s in spans]
