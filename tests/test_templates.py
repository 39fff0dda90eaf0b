"""Page templates against plain counting, and the text that is left."""

from __future__ import annotations

from collections import Counter, defaultdict

from shelfwise.functions.blocks import block_digests, shown_text, text_without
from shelfwise.functions.html import parse_html
from shelfwise.operators import templates
from shelfwise.plans import crawl
from shelfwise.sources.tables import read_table
from tests.helpers import data_root

SCHEMA = "page_id long, url string, http_status int, html string"
MENU = '<div class="menu"><a href="/">Home</a> <a href="/all">All</a></div>'


def pages_of(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "timestamp_ntz'2022-01-01 00:00:00' AS fetched_at")


def made_up_pages():
    """Made-up site: a menu on all pages, a notice on six of twenty, and own articles."""
    for i in range(20):
        notice = "<p>Closed on <b>Sunday</b></p>" if i < 6 else ""
        yield (i, f"https://a.example/{i}", 200,
               f"<head><title>Same</title></head><body>\n{MENU}{notice}<div><p>Article {i}<p>on {i} things</div>"
               f"<script>var page = {i}</script></body>")
    yield 100, "https://b.example/0", 200, MENU
    yield 101, "https://b.example/1", 404, MENU
    yield 102, "no host", 200, MENU
    yield 103, "https://b.example/2", 200, None
    yield 104, "https://b.example/3", 200, "<![odd[ markup ]]>Text"


def test_shared_blocks_are_found_and_own_text_is_left(spark):
    pages = pages_of(spark, list(made_up_pages()))
    found = templates.page_templates(pages).collect()
    assert {(r.host, r.element, r.text, r.pages, r.host_pages) for r in found} == {
        ("a.example", '<div class="menu">', "Home All", 20, 20), ("a.example", "<p>", "Closed on Sunday", 6, 20)}
    assert len(found) == 2
    texts = {r.page_id: (r.text, r.template_chars) for r in templates.page_texts(pages, min_share=0.1).collect()}
    assert texts == {i: (f"Article {i}\non {i} things", 26 if i < 6 else 9) for i in range(20)} | {
        100: ("Home All", 0), 102: ("Home All", 0), 104: ("Text", 0)}


def test_stored_pages_equal_plain_counting(spark):
    root = data_root()
    latest = {}
    for r in read_table(spark, root, "crawl_pages").collect():
        if r.http_status == 200 and r.html and (r.url not in latest or
                                                (r.fetched_at, r.page_id) > latest[r.url][:2]):
            latest[r.url] = r.fetched_at, r.page_id, r.html
    host_pages, on_pages, around = Counter(), Counter(), defaultdict(set)
    for url, (_, _, html) in latest.items():
        host = url.split("/")[2].lower()
        tree = parse_html(html)
        digests = block_digests(tree)
        host_pages[host] += 1
        on_pages.update({(host, block) for el, block in digests.items() if el is not tree})
        for el, block in digests.items():
            if el is not tree:
                around[host, block].add((host, digests[el.parent] if el.parent is not tree else None))
    shared = {k for k, n in on_pages.items() if n >= 5 and n >= host_pages[k[0]] / 10}
    want = {k: on_pages[k] for k in shared if around[k] - shared}
    rows = crawl.page_templates(spark, root).collect()
    assert {(r.host, r.block): r.pages for r in rows} == want and len(rows) == len(want) > 5
    assert any("site-logo.png" in r.element for r in rows)


def test_empty_table(spark):
    pages = pages_of(spark, [])
    assert templates.page_templates(pages).count() == templates.page_texts(pages).count() == 0


def test_text_follows_lines_and_skips_what_is_not_shown():
    tree = parse_html("<body>a<b>b</b>c\n d<p>x<br>y<style>p {}</style><div> <i></i> </div>z")
    assert shown_text(tree) == "abc d\nx\ny\nz"
    deep = "<div>" * 5000 + "end"
    assert text_without(deep, []) == "end"
    assert len(block_digests(parse_html(deep))) == 5001


def test_digests_ignore_white_space_but_not_attributes():
    first, same, other = (block_digests(parse_html(html)) for html in (
        "<p class='a'>one  two</p>", "<p class='a'>\none two </p>", "<p class='b'>one two</p>"))
    assert [*first.values()] == [*same.values()] != [*other.values()]
