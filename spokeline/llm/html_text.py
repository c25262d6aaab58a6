"""Extract the main text of web pages.

Markup says most: text in an article or main element is kept, and menus,
footers, forms, adverts, comments and the like are dropped wherever they
stand. For pages that declare no main part, the boilerplate of their host is
found in the text of all its pages: long strings that several pages share are
removed, and unique runs stay. Strings are counted by hash over all tasks, so
a host may have any number of pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.hashing import U64, SpanHash, byte_codes, column, mix, text_chunks
from spokeline.llm.repeats import covered, find_segments, to_batch
from spokeline.llm.storage import written
from spokeline.llm.suffix_arrays import byte_anchors
from spokeline.sources.tables import read_table

SHARED_BYTES = 30  # length from which a string that other pages of the host share counts as boilerplate
SHARED_PAGES = 3
ANCHOR_BYTES = 12  # length of the part by which a string is first sought on other pages
PLACES = "string long, page long, start int, windows int"

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                    r"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead
tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
DROPPED = frozenset("nav footer aside form button select menu dialog head".split())
MAIN = frozenset(("article", "main"))
# Names in a class, id or role that mark something other than the article, and words that may go with them (site-footer).
ASIDE = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary
contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related replies
search share sharing sidebar social sponsor sponsored subscribe widget""".split())
BESIDE = ASIDE | frozenset("""area article bar block bottom box buttons container left list links main page posts primary
right secondary section site top wrapper""".split())
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
NAMED = ("class", "id", "role")
SPACE = re.compile(r"\s+")


def roles(attributes: str) -> tuple[bool, bool]:
    """Whether an element's attributes declare it the main part, and whether they name something beside it.

    A name counts as a whole: ``comments`` or ``site-footer``, but neither
    ``has-comments`` nor ``notice-board``.
    """
    main = beside = False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, names = name.lower(), "".join(values).lower().split()
        main |= name == "role" and "main" in names or name == "itemprop" and "articlebody" in names
        if name in NAMED:
            parts = [set(re.split("[-_]+", n)) for n in names]
            beside |= any(p <= BESIDE and not p.isdisjoint(ASIDE) for p in parts)
    return main, beside and not main


def read_blocks(page: str) -> tuple[list[str], bool]:
    """The page's blocks of text outside dropped elements, and whether they come from a declared main part."""
    main_blocks: list[str] = []
    loose: list[str] = []
    text: list[str] = []
    dropped, depth = "", 0  # the element that is being dropped, and how deep in others of its name
    mains: list[str] = []
    at = 0

    def close() -> None:
        block = SPACE.sub(" ", html.unescape("".join(text))).strip()
        text.clear()
        if block:
            (main_blocks if mains else loose).append(block)

    for m in MARKUP.finditer(page):
        if not dropped:
            text.append(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if dropped and not (name in MAIN and not m[2] and not mains and not main_blocks):  # the main part ends what was never closed
            if name == dropped:
                depth += -1 if m[2] else 1
                if not depth:
                    dropped = ""
            continue
        dropped = ""
        if name in BLOCKS:
            close()
        elif name == "br":
            text.append(" ")
        if m[2]:
            if name in mains:
                del mains[mains.index(name):]
        elif name in VOID or m[4].endswith("/"):
            continue
        main, beside = roles(m[4])
        if main or name in MAIN and name not in mains:
            close()
            mains.append(name)
        elif name in DROPPED or name == "header" and not mains or name not in ("body", "html") and beside:
            close()
            dropped, depth = name, 1
        elif name in MAIN:
            mains.append(name)  # an article in an article: its end isn't that of the outer one
    if not dropped:
        text.append(page[at:])
    close()
    return (main_blocks, True) if main_blocks else (loose, False)


def on_several_pages(places: DataFrame, least: int) -> DataFrame:
    """The places of strings that ``least`` or more pages hold."""
    often = places.select("string", "page").distinct().groupBy("string").count().where(F.col("count") >= least)
    return places.join(often, "string", "left_semi")


def shared_strings(pages: DataFrame, length: int = SHARED_BYTES, least: int = SHARED_PAGES) -> DataFrame:
    """Where pages (host, page, text) hold strings of ``length`` bytes that ``least`` or more pages of their host hold.

    Returns page and found, an array of runs (start, windows) of such strings.
    Each string has an anchor, a part chosen by its content alone. Where few
    pages of the host have the anchor, few have the string, so only the
    others are counted one by one.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            anchor, _, owner, start, windows = find_segments(*byte_codes(texts), length, byte_anchors(length, ANCHOR_BYTES))
            host = column(batch, "host").view(U64)[owner]
            yield to_batch(PLACES, string=mix(anchor ^ host).view(np.int64), page=column(batch, "page")[owner],
                           start=start, windows=windows)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            hosts, keys = column(batch, "host").view(U64), column(batch, "page")
            for host, page, text, found in zip(hosts, keys, texts, batch.column("found").to_pylist()):
                start = np.concatenate([np.arange(f["start"], f["start"] + f["windows"]) for f in found])
                string = mix(SpanHash(byte_codes([text])[0]).every(length)[start] ^ host)
                yield to_batch(PLACES, string=string.view(np.int64), page=np.full(len(start), page), start=start,
                               windows=np.ones(len(start)))

    def by_page(places: DataFrame) -> DataFrame:
        return on_several_pages(places, least).groupBy("page").agg(F.collect_set(F.struct("start", "windows")).alias("found"))

    likely = by_page(written(pages.mapInArrow(anchors, PLACES), "page-anchors"))
    return by_page(written(pages.join(likely, "page").select("host", "page", "text", "found").mapInArrow(strings, PLACES),
                           "page-strings"))


def unique_runs(block: bytes, shared: np.ndarray) -> str:
    """The words of a block that are not shared as a whole."""
    return " ".join(w.group().decode() for w in re.finditer(rb"\S+", block) if not shared[w.start():w.end()].all())


def strip_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the host's boilerplate from pages without a declared main part."""
    for batch in batches:
        texts = []
        for blocks, found in zip(batch.column("blocks").to_pylist(), batch.column("found").to_pylist()):
            page = [b.encode() for b in blocks]
            shared = np.zeros(sum(len(b) + 1 for b in page), bool)
            for start, end in covered(found, SHARED_BYTES):
                shared[start:end] = True
            at, kept = 0, []
            for block in page:
                kept.append(unique_runs(block, shared[at:at + len(block)]))
                at += len(block) + 1
            texts.append("\n\n".join(k for k in kept if k))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Each page's main text: page_id, url, text.

    Character references are decoded, white space in a block becomes one
    space, and blocks are joined by an empty line. Null and empty pages give
    an empty text; pages with a null address count as one host; repeated rows
    stay repeated, and count as one page.
    """
    kind = pages.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [read_blocks(page or "") for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(["\n\n".join(b) if m else "" for b, m in found], pa.string()),
                     pa.array([None if m else b for b, m in found], pa.list_(pa.string()))], ["page_id", "url", "text", "blocks"])

    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    read = written(rows.mapInArrow(run, f"page_id {kind}, url string, text string, blocks array<string>"), "page-blocks")
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    loose = read.where("blocks is not null").withColumn("page", F.xxhash64("page_id", "url", "blocks"))
    shared = shared_strings(loose.select(F.xxhash64(host).alias("host"), "page", F.array_join("blocks", "\n").alias("text")))
    stripped = (loose.join(shared, "page", "left").select("page_id", "url", "blocks", "found")
                .mapInArrow(strip_shared, f"page_id {kind}, url string, text string"))
    return read.where("blocks is null").select("page_id", "url", "text").unionByName(stripped)


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages and its length."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
