"""Main text of small made-up pages."""

from __future__ import annotations

import html
import random
import re

from spokeline.llm.html_text import extract_text, read_blocks
from tests.llm.samples import prose

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie notice">We use cookies</div>
<!-- note --><article><header><h1>Big &amp; small</h1></header><p><b>One<br>two&nbsp;three<p>Four
 <i>fi</i>ve</p><div class='ad'>Buy <div>now</div></div><form>Mail</form><section id="comments"><p>First!</p></section></article>
<aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_declared_article():
    assert read_blocks(PAGE) == (["Big & small", "One two three", "Four five"], True)
    assert read_blocks("<nav>menu<article><p>text") == (["text"], True)
    assert read_blocks("a &lt;b&gt; c <1 > 2") == (["a <b> c <1 > 2"], False)
    assert read_blocks("") == ([], False)


def test_articles_stay_whatever_their_class_says():
    assert read_blocks('<article class="post has-comments"><p>Body text.</p></article>') == (["Body text."], True)
    assert read_blocks('<article class="notice"><p class="notice-board-history">A</p><p id=intro data-x=share>B</p></article>') == (["A", "B"], True)
    assert read_blocks('<main class=no-sidebar><article id="ad"><p>C</p><div class="site-footer">x</div></article></main>') == (["C"], True)
    assert read_blocks('<article>D</article><div id="comments"><article class="comment">Nice</article></div>') == (["D"], True)


def random_page(rng: random.Random) -> tuple[str, list[str]]:
    """A made-up page and the blocks that belong to its article, whose parts nest, lack quotes and lack end tags."""
    words = lambda: " ".join(rng.choice(("tea", "Salt &amp; sea", "r&eacute;d", "<b>bold</b>", "a\n  b", "5 &lt; 6")) for _ in range(rng.randrange(1, 6)))
    plain = lambda text: " ".join(html.unescape(re.sub("<[^>]*>", "", text)).split())
    quote = lambda name: rng.choice((f'"{name}"', f"'{name}'", name))
    kept = ("post", "has-comments", "notice-board", "with-sidebar", "adsorption", "shared", "research")
    gone = ("ad", "comments", "site-footer", "cookie-notice", "share", "sidebar-right")

    def inside(depth: int) -> tuple[str, list[str]]:
        out, blocks = "", []
        for _ in range(rng.randrange(1, 5)):
            text, kind = words(), rng.randrange(6)
            if kind < 2:
                out += f"<p class={quote(rng.choice(kept))} data-x=share>{text}" + rng.choice(("", "</p>"))
                blocks.append(plain(text))
            elif kind == 2:
                out += f"<div {rng.choice(('class', 'id'))}={quote(rng.choice(gone))}><div>{text}</div><p>{words()}</div>"
            elif kind == 3:
                out += rng.choice(("<nav>{}</nav>", "<aside><ul><li>{}</ul></aside>", "<form>{}</form>", "<script>{}</script>")).format(text)
            elif depth:
                part, more = inside(depth - 1)
                out += f"<section id={quote(rng.choice(kept))}>{part}</section>"
                blocks += more
        return out, blocks

    body, blocks = inside(3)
    return (f"<html><head><title>{words()}</title></head><body class={quote('page')}><header>{words()}</header><nav>{words()}</nav>"
            f"<article class={quote(rng.choice(kept + gone))}>{body}</article><footer>{words()}</footer></body></html>"), blocks


def test_random_pages():
    rng = random.Random(8)
    for _ in range(500):
        page, blocks = random_page(rng)
        assert read_blocks(page)[0] == blocks or not blocks, page


def test_host_boilerplate_goes_where_nothing_is_declared(spark):
    banner = "Welcome to the one and only page about everything"
    rows = [(i, f"http://h.example/{i}", f"<div>{banner}</div><p>{prose(i, 30)}</p>") for i in range(8)]
    rows += [(20, "http://o.example/", f"<p>{banner}</p>"), (21, None, None), (22, "", ""), (None, "x", PAGE), (23, "y", PAGE), (23, "y", PAGE)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = {r.page_id: r.text for r in got}
    assert len(got) == len(rows)
    assert all(text[i] == prose(i, 30) for i in range(8))
    assert text[20] == banner and text[21] == text[22] == "" and text[None] == text[23] == "Big & small\n\nOne two three\n\nFour five"


def test_boilerplate_on_few_pages_of_a_large_host(spark):
    banners = {i: f"Notice {prose(5000 + i // 3, 12)}" for i in range(30)}  # each on three pages
    pairs = {i: f"Series {prose(6000 + i // 2, 12)}" for i in range(30, 40)}  # each on two, so not boilerplate
    rows = [(i, f"http://h.example/{i}", f"<div>{banners.get(i) or pairs.get(i, '')}</div><p>{prose(i, 30)}</p>") for i in range(1200)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {
        i: f"{pairs[i]}\n\n{prose(i, 30)}" if i in pairs else prose(i, 30) for i in range(1200)}


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
