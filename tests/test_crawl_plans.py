"""What to crawl next, sites per search term and images named after their pages."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F
from shelfwise.operators import extract as X
from shelfwise.plans import crawl, harvest
from shelfwise.sources.ledger import SiteLedger
from shelfwise.sources.tables import read_table
from tests.helpers import data_root

ROOT = data_root("sf0.001")


def test_fetch_queue_holds_what_has_no_usable_copy(spark):
    pages = read_table(spark, ROOT, "crawl_pages")
    blobs = read_table(spark, ROOT, "image_blobs")
    sources = defaultdict(set)
    url_of = {r.page_id: r.url for r in pages.select("page_id", "url").collect()}
    for r in X.resolve_urls(pages).collect():
        sources["page", r.link].add(url_of[r.page_id])
    for r in X.article_images(pages).collect():
        sources["image", r.image_url].add(r.page_url)
    for r in X.sprite_manifest(pages).collect():
        sources["image", r.image_url].add(f"https://{r.host}{r.page_path}")
    tries, held = defaultdict(list), set()
    for kind, rows, body in (("page", pages, "html"), ("image", blobs, "content")):
        for r in rows.select("url", "fetched_at", "http_status", body).collect():
            tries[kind, r.url].append(r.fetched_at)
            if r.http_status == 200 and (r[body] if kind == "page" else r[body] is not None):
                held.add((kind, r.url))
    want = {(*key, len(tries[key]), max(tries[key], default=None), len(named))
            for key, named in sources.items() if key not in held}
    got = [tuple(r) for r in crawl.fetch_queue(spark, ROOT).collect()]
    assert len(got) == len(want) and set(got) == want


def test_sites_by_search_term_extend_the_found_list(spark, tmp_path):
    terms = ["anime 0", "folk horror 3", "no such term", "anime 0"]
    ledger = SiteLedger(spark, str(tmp_path / "ledger"))
    ledger.initialize(read_table(spark, ROOT, "site_ledger"))

    def found():
        return [r.url for r in ledger.clean().where("list_name = 'found'").collect()]

    before = set(found())
    rows = harvest.sites_by_search_term(spark, ROOT, terms, ledger_path=ledger.path).collect()
    kept = {(r.term, r.page_no) for r in crawl.stop_at_empty_page(spark, ROOT).collect()}
    pages = read_table(spark, ROOT, "crawl_pages")
    want = {}
    for r in X.result_hits(pages).join(X.search_terms(pages).distinct(), "url").collect():
        if r.term in ("anime_0", "folk_horror_3") and (r.term, r.page_no) in kept:
            frame = {h for h in r.hrefs if h}
            for url in frame:
                want[r.term, url] = min(r.page_no, want.get((r.term, url), r.page_no))
    sites = {r.url for r in X.discover_sites(pages).collect()}
    want = {(t, u, n, u not in before) for (t, u), n in want.items() if u in sites}
    assert {tuple(r) for r in rows} == want and len(rows) == len(want) and want
    after = found()
    assert len(after) == len(set(after)) and set(after) == before | {r.url for r in rows}
    assert harvest.sites_by_search_term(spark, ROOT, terms, search_new=False).isEmpty()


def test_named_images_are_whole_and_unique(spark, tmp_path):
    path = str(tmp_path / "images")
    first = harvest.store_named_images(spark, ROOT, path).drop("content").collect()
    again = harvest.store_named_images(spark, ROOT, path).drop("content").collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert len({(r.site, r.file_name) for r in first}) == len(first)
    usable = read_table(spark, ROOT, "image_blobs").where("http_status = 200 AND content IS NOT NULL")
    want = (crawl.article_images(spark, ROOT).select("site", "page_name", "image_url").distinct()
            .join(usable.select(F.col("url").alias("image_url")), "image_url", "left_semi"))
    assert len(first) == want.count() > 0


def stored_fetches(spark):
    """URL to its successful fetches (time, page_id), empty when all failed."""
    fetches = defaultdict(list)
    for r in read_table(spark, ROOT, "crawl_pages").select("page_id", "url", "fetched_at", "http_status", "html").collect():
        fetches[r.url] += [(r.fetched_at, r.page_id)] if r.http_status == 200 and r.html else []
    return fetches


def test_resolved_pages_and_broken_links(spark):
    fetches = stored_fetches(spark)

    def state(url):
        return "missing" if url not in fetches else "ok" if fetches[url] else "failed"

    members = {r.dst for r in crawl.category_members(spark, ROOT).collect()}
    want = sorted((u, max(fetches[u])[1] if state(u) == "ok" else None, state(u)) for u in members)
    assert sorted(tuple(r) for r in crawl.resolve_pages(spark, ROOT).collect()) == want and want
    links = [(r.page_id, r.link) for r in crawl.resolve_urls(spark, ROOT).collect()]
    broken = sorted((p, u, state(u)) for p, u in links if state(u) != "ok")
    assert sorted(tuple(r) for r in crawl.broken_links(spark, ROOT).collect()) == broken and broken


def test_merged_sites_are_known_and_new_ones_once(spark, tmp_path):
    # A made-up ledger that knows another site in place of one that searches find.
    root = str(tmp_path)
    read_table(spark, ROOT, "crawl_pages").write.parquet(f"{root}/crawl_pages.parquet")
    ledger = read_table(spark, ROOT, "site_ledger")
    ledger.withColumn("line", F.replace("line", F.lit("grandlore"), F.lit("oldlore"))).write.parquet(
        f"{root}/site_ledger.parquet")
    known = {r.url for r in crawl.url_ledger(spark, root).where("list_name = 'found'").collect()}
    new = {r.url for r in crawl.discover_sites(spark, root).collect()}
    assert sorted(r.url for r in crawl.merge_sites(spark, root).collect()) == sorted(known | new)
    assert sorted(r.url for r in crawl.merge_sites(spark, root, search_new=False).collect()) == sorted(known)
    assert known & new and known - new and new - known


def test_inventory_summary_counts_the_collected_vehicles(spark):
    groups = defaultdict(list)
    for r in harvest.collect_vehicles(spark, ROOT).collect():
        groups[r.model and r.model.split(" ")[0], r.year, r.new_or_used].append(r)
    want = {}
    for key, cars in groups.items():
        miles = [r.odometer for r in cars if r.odometer is not None]
        want[key] = (len(cars), len({r.vin for r in cars} - {None}),
                     round(sum(miles) / len(miles), 6) if miles else None, max(miles, default=None))
    got = {tuple(r)[:3]: (*tuple(r)[3:5], r.avg_odometer and round(r.avg_odometer, 6), r.max_odometer)
           for r in harvest.vehicle_inventory_summary(spark, ROOT).collect()}
    assert got == want and want
