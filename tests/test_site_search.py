"""Article search against plain BM25 over all articles."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from shelfwise.operators import search
from shelfwise.plans import crawl
from shelfwise.sources.tables import read_table
from tests.helpers import data_root


def plain_words(text: str) -> list[str]:
    kept = [c if unicodedata.category(c)[0] in "LMN" else " " for c in text.lower()]
    return "".join(kept).split()


def plain_search(docs: list[tuple[str, str, list[str]]], queries: set[tuple[str, str]], top: int) -> dict:
    sites = defaultdict(list)
    for site, url, words in docs:
        sites[site].append((url, Counter(words), len(words)))
    out = {}
    for site, query in queries:
        held = sites[site]
        mean = sum(n for _, _, n in held) / len(held)
        found = []
        for url, counts, length in held:
            score = 0.0
            for word in set(plain_words(query)):
                n, f = sum(word in c for _, c, _ in held), counts[word]
                score += math.log(1 + (len(held) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)
            if score > 0:
                found.append((-round(score, 6), url, score))
        for rank, (_, url, score) in enumerate(sorted(found)[:top], 1):
            out[site, query, rank] = url, score
    return out


def assert_found(df, want: dict) -> None:
    rows = df.collect()
    assert {(r.site, r.query, r.rank): r.page_url for r in rows} == {k: url for k, (url, _) in want.items()}
    assert len(rows) == len(want)
    for r in rows:
        assert r.score == pytest.approx(want[r.site, r.query, r.rank][1], rel=1e-9)


def test_stored_articles(spark):
    root = data_root()
    docs = [(r.site, r.page_url, r.page_name, list(r.words))
            for r in search.article_words(read_table(spark, root, "crawl_pages")).collect()]
    want = plain_search([(s, u, w) for s, u, _, w in docs], {(s, n) for s, _, n, _ in docs}, 10)
    assert_found(crawl.site_search(spark, root), want)
    assert len(want) > 100


@pytest.mark.parametrize("common_docs", [0, 2, 1000])
def test_common_words_change_only_the_work(spark, common_docs):
    texts = ["the red fox", "the fox", "the the the", "", "red fox red", "the end of the red fox", "fox", "the"]
    docs = [("a", f"u{i}", t.split()) for i, t in enumerate(texts)] + [("b", "u0", ["the", "fox"])]
    queries = {("a", "The Fox"), ("a", "fox, the"), ("a", "the"), ("a", "red"), ("a", "unknown"), ("a", "!"), ("b", "fox")}
    found = search.search(spark.createDataFrame(docs, "site string, page_url string, words array<string>"),
                          spark.createDataFrame(sorted(queries), "site string, query string"), 3, common_docs)
    assert_found(found, plain_search(docs, queries, 3))


def test_one_common_word_needs_few_of_its_articles(spark):
    """Many articles with the common word, equal ones too, whose URLs are not in their order."""
    texts = ["the " * (i % 7 + 1) + "end " * (i % 3) for i in range(200)] + ["the rare", "rare end"]
    docs = [("a", f"u{i * 37 % 211:03}", t.split()) for i, t in enumerate(texts)]
    queries = {("a", "the rare"), ("a", "end the rare"), ("a", "the end"), ("a", "the")}
    stored = search.numbered(spark.createDataFrame(docs, "site string, page_url string, words array<string>"))
    assert "page_url" not in search.word_index(stored).columns
    for common_docs in (5, 150):
        found = search.search(stored, spark.createDataFrame(sorted(queries), "site string, query string"), 10, common_docs)
        assert_found(found, plain_search(docs, queries, 10))


def test_words_end_at_tags_and_scripts_do_not_count(spark):
    # Made-up page with markup inside and between words.
    html = ('<h1 class="page-header__title"> Sea  Fort </h1><div id="WikiaArticle">Old<b>stone</b>s'
            '<script>var x = "hidden";</script><p>Émile’s 2nd caf&eacute;</div><p>outside')
    pages = spark.createDataFrame(
        [(1, "https://x.wikihub.example/wiki/F", 200, html)],
        "page_id long, url string, http_status int, html string").selectExpr(
        "*", "timestamp_ntz'2022-01-01 00:00:00' AS fetched_at")
    row = search.article_words(pages).first()
    assert sorted(row.words) == ["2nd", "café", "old", "s", "s", "stone", "émile"]
    assert (row.page_name, row.site) == ("Sea  Fort", "x")
    assert re.fullmatch("https.*F", row.page_url)
