"""Crawl, traversal and asset jobs: SQL statements of their results, brute-force checks and
small made-up graphs and pages."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import extractors as ex
from shelfwise.functions.columns import full_size_url, image_format, link_kind
from shelfwise.operators import extract as X
from shelfwise.operators import graph
from shelfwise.plans import crawl, harvest
from shelfwise.sources.ledger import clean_urls, pending
from tests.helpers import assert_same, data_root, duck_rows

ROOT = data_root("sf0.01")

CASES = [
    (crawl.url_ledger, crawl.URL_LEDGER_SQL),
    (crawl.pending_work, crawl.PENDING_WORK_SQL),
    (crawl.site_name, crawl.SITE_NAME_SQL),
    (crawl.image_format, crawl.IMAGE_FORMAT_SQL),
    (crawl.latest_pages, crawl.LATEST_PAGES_SQL),
    (crawl.crawl_fetch_summary, crawl.CRAWL_FETCH_SUMMARY_SQL),
    (crawl.site_fetch_timeline, crawl.SITE_FETCH_TIMELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql):
    assert assert_same(job(spark, ROOT), ROOT, sql) > 0


def test_column_examples(spark):
    df = spark.createDataFrame([("a.JPG/revision",), ("a.jpg.png",), ("a.jpeg",), ("a.gif",)],
                               "u string")
    assert [r.f for r in df.select(image_format(F.col("u")).alias("f")).collect()] == [
        "jpg", "png", "jpeg", None]
    thumb = spark.createDataFrame([("x/latest/scale-to-width-down/185?cb=1",), ("x/latest",)],
                                  "s string")
    assert [r.f for r in thumb.select(full_size_url(F.col("s")).alias("f")).collect()] == [
        "x/latest/?cb=1", "x/latest"]
    links = spark.createDataFrame([("Category:File:X",), ("File:X",), ("X",), (None,), ("",)],
                                  "d string")
    assert [r.k for r in links.select(link_kind(F.col("d")).alias("k")).collect()] == [
        "category", None, "page", None, None]


def test_pending_sites_example(spark):
    # Made-up ledger lines: seven found sites, two finished, with CRLF debris.
    found = [f"https://s{i}.wikihub.example/\r" for i in range(7)] + ["\r", "  "]
    finished = ["https://s1.wikihub.example/", " https://s4.wikihub.example/\r\n"]
    rows = ([("found", i, u) for i, u in enumerate(found)]
            + [("finished", i, u) for i, u in enumerate(finished)])
    raw = spark.createDataFrame(rows, "list_name string, line_no long, line string")
    got = sorted(r.url for r in pending(clean_urls(raw)).collect())
    assert got == [f"https://s{i}.wikihub.example/" for i in (0, 2, 3, 5, 6)]


def _edges(spark, rows):
    return spark.createDataFrame(rows, "src string, dst string, kind string")


def test_category_walk_example_with_cycle(spark):
    seeds = spark.createDataFrame([("S", "c1")], "site string, url string")
    edges = _edges(spark, [("c1", "c2", "category"), ("c1", "p1", "page"),
                           ("c2", "c1", "category"), ("c2", "p2", "page"),
                           ("c3", "p3", "page")])
    walk = {(r.url, r.kind, r.depth) for r in graph.category_walk(seeds, edges).collect()}
    assert walk == {("c1", "category", 0), ("c2", "category", 1), ("p1", "page", 1),
                    ("p2", "page", 2)}


def test_category_walk_depth_is_fewest_hops(spark):
    seeds = spark.createDataFrame([("S", "a")], "site string, url string")
    chain = [(f"c{i}", f"c{i + 1}", "category") for i in range(6)]
    edges = _edges(spark, [("a", "c0", "category"), *chain, ("a", "c5", "category"),
                           ("c6", "p", "page"), ("c5", "p", "page")])
    depth = {r.url: r.depth for r in graph.category_walk(seeds, edges).collect()}
    assert depth["c5"] == 1 and depth["c6"] == 2 and depth["p"] == 2


def test_category_walk_cap_raises(spark):
    seeds = spark.createDataFrame([("S", "c0")], "site string, url string")
    edges = _edges(spark, [(f"c{i}", f"c{i + 1}", "category") for i in range(5)])
    with pytest.raises(graph.TraversalLimitError):
        graph.category_walk(seeds, edges, max_levels=3)


def test_follow_chains_stops_at_missing_and_cycles(spark):
    starts = spark.createDataFrame([("s",)], "start_url string")
    nexts = spark.createDataFrame([("s", "a"), ("a", "b"), ("b", "a"), ("x", "y")],
                                  "url string, next_url string")
    fetched = spark.createDataFrame([("s",), ("a",), ("b",)], "url string")
    chain = {(r.url, r.depth) for r in graph.follow_chains(starts, nexts, fetched).collect()}
    assert chain == {("s", 0), ("a", 1), ("b", 2)}
    fetched_short = spark.createDataFrame([("s",), ("a",)], "url string")
    chain = {r.url for r in graph.follow_chains(starts, nexts, fetched_short).collect()}
    assert chain == {"s", "a"}


def test_stop_at_empty_page_example(spark):
    # Made-up search result pages: hits 3, 2, 0, 4 on pages 1 to 4.
    base = "https://search.wikihub.example/wiki/Special:SearchCommunity?query=t&page="
    rows = []
    for page, hits in zip(range(1, 5), (3, 2, 0, 4)):
        html = "".join(f'<a class="result-link" href="https://w{i}.wikihub.example/">x</a>'
                       for i in range(hits))
        rows.append((page, f"{base}{page}", dt.datetime(2021, 1, page), 200, html))
    pages = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, "
                                        "http_status int, html string")
    got = sorted((r.term, r.page_no, r.hits) for r in X.stop_at_empty_page(pages).collect())
    assert got == [("t", 1, 3), ("t", 2, 2)]


def test_resolve_urls_matches_brute_force(spark):
    got = {(r.page_id, r.link) for r in crawl.resolve_urls(spark, ROOT).collect()}
    want = set()
    from urllib.parse import urlsplit

    for pid, url, html in duck_rows(ROOT, "SELECT page_id, url, html FROM crawl_pages "
                                          "WHERE http_status = 200 AND length(html) > 0"):
        host = (urlsplit(url).hostname or "").lower()
        for _, link in ex.page_links(url, html):
            if (urlsplit(link).hostname or "").lower() == host and host:
                want.add((pid, link))
    assert got == want and got


def test_distinct_urls_first_occurrence(spark):
    got = {r.link: (r.first_page_id, r.first_pos) for r in crawl.distinct_urls(spark, ROOT).collect()}
    first = {}
    for pid, url, fetched, html in sorted(
            duck_rows(ROOT, "SELECT page_id, url, fetched_at, html FROM crawl_pages "
                            "WHERE http_status = 200 AND length(html) > 0"),
            key=lambda r: (r[2], r[0])):
        for pos, link in ex.page_links(url, html):
            first.setdefault(link, (pid, pos))
    assert got == first


def test_store_assets_rerun_adds_nothing(spark, tmp_path):
    target = str(tmp_path / "assets")
    first = harvest.store_assets(spark, ROOT, target).count()
    second = harvest.store_assets(spark, ROOT, target).count()
    assert first == second > 0


def test_collect_sprites_second_run_adds_nothing(spark, tmp_path):
    store = str(tmp_path / "sprites")
    first = harvest.collect_sprites(spark, ROOT, store).count()
    assert harvest.collect_sprites(spark, ROOT, store).count() == first > 0


def test_follow_chains_matches_sequential_walk(spark):
    import random

    rng = random.Random(11)
    nodes = [f"n{i}" for i in range(120)]
    succ = {v: rng.choice(nodes) for v in nodes if rng.random() < 0.9}
    for i in range(40):
        succ[f"long{i}"] = f"long{i + 1}"
    fetched = {v for v in nodes if rng.random() < 0.95} | {f"long{i}" for i in range(41)}
    starts = ["n0", "n5", "n17", "long0", "missing"]

    want = set()
    for s in starts:
        seen, v, d = set(), s, 0
        while True:
            seen.add(v)
            want.add((s, v, d))
            nxt = succ.get(v)
            if nxt is None or nxt not in fetched or nxt in seen:
                break
            v, d = nxt, d + 1

    got = graph.follow_chains(
        spark.createDataFrame([(s,) for s in starts], "start_url string"),
        spark.createDataFrame(list(succ.items()), "url string, next_url string"),
        spark.createDataFrame([(v,) for v in fetched], "url string"))
    assert {(r.start_url, r.url, r.depth) for r in got.collect()} == want


def test_category_walk_deep_chain_compacts(spark):
    seeds = spark.createDataFrame([("S", "c0")], "site string, url string")
    chain = [(f"c{i}", f"c{i + 1}", "category") for i in range(20)]
    edges = _edges(spark, [*chain, ("c20", "page", "page"), ("c20", "c3", "category")])
    depth = {r.url: r.depth for r in graph.category_walk(seeds, edges).collect()}
    assert len(depth) == 22 and depth["c20"] == 20 and depth["page"] == 21


def test_approx_site_page_counts_close_to_exact(spark):
    from urllib.parse import urlsplit

    est = {r.host: (r.fetched_est, r.linked_est)
           for r in crawl.approx_site_page_counts(spark, ROOT).collect()}
    fetched, linked = {}, {}
    for (url,) in duck_rows(ROOT, "SELECT DISTINCT url FROM crawl_pages"):
        fetched.setdefault((urlsplit(url).hostname or "").lower() or None, set()).add(url)
    for pid, url, html in duck_rows(ROOT, "SELECT page_id, url, html FROM crawl_pages "
                                          "WHERE http_status = 200 AND length(html) > 0"):
        for _, link in ex.page_links(url, html):
            linked.setdefault((urlsplit(link).hostname or "").lower() or None, set()).add(link)
    assert set(est) == set(fetched)
    for host, (f_est, l_est) in est.items():
        assert abs(f_est - len(fetched[host])) <= 0.05 * len(fetched[host])
        exact_linked = len(linked.get(host, ()))
        assert abs(l_est - exact_linked) <= 0.05 * exact_linked


def test_listing_prefilter_loses_no_links(spark):
    from pyspark.sql import types as T

    pages = spark.read.parquet(f"{ROOT}/crawl_pages.parquet")
    filtered = {tuple(r) for r in X.listing_links(pages).collect()}
    everything = X.records(X.run_extractor(
        X.successful(pages), ex.listing_links,
        [("kind", T.StringType()), ("pos", T.IntegerType()), ("link", T.StringType())]))
    everything = everything.select("page_id", "kind", "pos", "link")
    assert filtered == {tuple(r) for r in everything.collect()} and filtered
