"""Stored-crawl jobs: URL sets, fetch status, links, extraction and traversal.

Each job takes ``(spark, root)`` and reads ``crawl_pages``, ``image_blobs``
and ``site_ledger`` from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import full_size_url as full_size
from shelfwise.functions.columns import image_format as format_of
from shelfwise.functions.columns import site_name as short_site_name
from shelfwise.functions.columns import url_host
from shelfwise.operators import assets as asset_ops
from shelfwise.operators import extract as X
from shelfwise.operators import graph, recrawl, search, templates
from shelfwise.sources import ledger as ledger_src
from shelfwise.sources.storage import checkpoint
from shelfwise.sources.tables import read_table

# Listing start pages of the dealer and realty sites (URL endings).
DEALER_START_SUFFIXES = ("/new-inventory/index.htm", "/used-inventory/index.htm")
REALTY_START_SUFFIXES = ("/listings/all",)


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_pages")


def url_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Clean (list_name, url) sets of the found and finished site lists."""
    return ledger_src.clean_urls(read_table(spark, root, "site_ledger"))


def pending_work(spark: SparkSession, root: str) -> DataFrame:
    """Found sites not yet finished."""
    return ledger_src.pending(url_ledger(spark, root))


def discover_sites(spark: SparkSession, root: str) -> DataFrame:
    """Wiki site roots linked from stored search results, less blocked hosts."""
    return X.discover_sites(_pages(spark, root))


def merge_sites(spark: SparkSession, root: str, search_new: bool = True) -> DataFrame:
    """Known found sites, plus newly discovered ones when ``search_new``."""
    known = url_ledger(spark, root).where(F.col("list_name") == ledger_src.FOUND).select("url")
    if not search_new:
        return known.distinct()
    return known.unionByName(discover_sites(spark, root)).distinct()


def site_name(spark: SparkSession, root: str) -> DataFrame:
    """Short site name of every ledger URL."""
    urls = url_ledger(spark, root).select("url").distinct()
    return urls.select("url", short_site_name(F.col("url")).alias("site_name"))


def image_format(spark: SparkSession, root: str) -> DataFrame:
    """Image format named in every stored image URL."""
    urls = read_table(spark, root, "image_blobs").select("url").distinct()
    return urls.select("url", format_of(F.col("url")).alias("format"))


def full_size_url(spark: SparkSession, root: str) -> DataFrame:
    """Full-size form of every img src on successful article pages."""
    srcs = X.article_sources(_pages(spark, root))
    return srcs.select("src", full_size(F.col("src")).alias("full_url"))


def latest_pages(spark: SparkSession, root: str) -> DataFrame:
    """One current copy per URL: its latest successful fetch."""
    return X.latest_pages(_pages(spark, root))


def resolve_pages(spark: SparkSession, root: str) -> DataFrame:
    """Category member targets resolved to stored pages, or marked."""
    pages = _pages(spark, root)
    frontier = X.category_members(pages).select(F.col("dst").alias("url")).distinct()
    return X.resolve_pages(frontier, pages)


def resolve_urls(spark: SparkSession, root: str) -> DataFrame:
    """Absolute same-host links of every successful page."""
    return X.resolve_urls(_pages(spark, root))


def distinct_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct link target with where it was first seen."""
    return X.distinct_urls(_pages(spark, root))


def broken_links(spark: SparkSession, root: str) -> DataFrame:
    """Same-host links whose target never had a successful fetch."""
    return X.broken_links(_pages(spark, root))


def fetch_queue(spark: SparkSession, root: str) -> DataFrame:
    """Known pages and images that the next crawl must fetch."""
    return X.fetch_queue(_pages(spark, root), read_table(spark, root, "image_blobs"))


def crawl_fetch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per host: how the crawl went."""
    return X.crawl_fetch_summary(_pages(spark, root))


def site_fetch_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per host and month: how the crawl covered each site over time."""
    return X.site_fetch_timeline(_pages(spark, root))


def approx_site_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per host: estimated distinct URLs fetched and linked."""
    return X.approx_site_page_counts(_pages(spark, root))


def stop_at_empty_page(spark: SparkSession, root: str, pages_deep: int = 100) -> DataFrame:
    """Per search term, result pages taken before the first empty one."""
    return X.stop_at_empty_page(_pages(spark, root), pages_deep)


def seed_categories(spark: SparkSession, root: str) -> DataFrame:
    """Character and gallery category URLs of each wiki site."""
    return X.seed_categories(_pages(spark, root))


def category_members(spark: SparkSession, root: str) -> DataFrame:
    """Member links of every stored category page."""
    return X.category_members(_pages(spark, root))


def category_member_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Category pages without a member list."""
    return X.rejects(X.category_member_pages(_pages(spark, root)))


def classify_links(spark: SparkSession, root: str) -> DataFrame:
    """Category member links sorted into categories and pages."""
    return X.classify_links(category_members(spark, root))


def article_images(spark: SparkSession, root: str) -> DataFrame:
    """The image manifest of wiki articles."""
    return X.article_images(_pages(spark, root))


def article_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Articles without a body."""
    return X.rejects(X.article_image_rows(_pages(spark, root)))


def sprite_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Sprite image and file name of every index entry of each sprite site."""
    return X.sprite_manifest(_pages(spark, root))


def listing_links(spark: SparkSession, root: str) -> DataFrame:
    """Detail, next-page and menu links of listing pages."""
    return X.listing_links(_pages(spark, root))


def vehicle_records(spark: SparkSession, root: str) -> DataFrame:
    """Structured vehicle records from dealer vehicle pages."""
    return X.vehicle_records(_pages(spark, root))


def property_records(spark: SparkSession, root: str) -> DataFrame:
    """Property records with a label-to-value detail map."""
    return X.property_records(_pages(spark, root))


def property_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Property pages without an address."""
    return X.rejects(X.property_pages(_pages(spark, root)))


def _category_graph(pages: DataFrame, seeds: DataFrame | None = None,
                    max_levels: int = graph.DEFAULT_MAX_LEVELS) -> DataFrame:
    seeds = X.seed_categories(pages) if seeds is None else seeds
    edges = X.classify_links(X.category_members(pages))
    return graph.category_walk(seeds.select("site", F.col("category_url").alias("url")),
                               edges.select("src", "dst", "kind"), max_levels)


def category_depth(spark: SparkSession, root: str) -> DataFrame:
    """Every page and category reachable from a site's seeds, with depth."""
    return _category_graph(_pages(spark, root))


def category_closure(spark: SparkSession, root: str) -> DataFrame:
    """Distinct article pages reachable from each site's seed categories."""
    walk = _category_graph(_pages(spark, root))
    return (walk.where(F.col("kind") == "page")
            .select("site", F.col("url").alias("page_url")).distinct())


def pagination(pages: DataFrame, starts: DataFrame) -> DataFrame:
    """(start_url, detail_url, list_depth) along the next-page chains from
    ``starts`` (one column ``start_url``); links come from each page's latest
    successful fetch."""
    latest = X.latest_pages(pages).withColumn("http_status", F.lit(200))
    links = X.listing_links(latest).withColumnRenamed("url", "link")
    typed = checkpoint(links.join(latest.select("page_id", "url"), "page_id"))
    nexts = typed.where(F.col("kind") == "next").select("url", F.col("link").alias("next_url"))
    details = typed.where(F.col("kind") == "detail").select(
        "url", F.col("link").alias("detail_url"))
    chain = graph.follow_chains(starts, nexts, latest.select("url"))
    return graph.chain_details(chain, details)


def listing_starts(pages: DataFrame, suffixes=DEALER_START_SUFFIXES + REALTY_START_SUFFIXES
                   ) -> DataFrame:
    cond = None
    for s in suffixes:
        c = F.col("url").endswith(s)
        cond = c if cond is None else cond | c
    return pages.where(cond).select(F.col("url").alias("start_url")).distinct()


def follow_pagination(spark: SparkSession, root: str) -> DataFrame:
    """Detail links along the next-page chains of all listing start pages."""
    pages = _pages(spark, root)
    return pagination(pages, listing_starts(pages))


def site_image_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per wiki site and format: how far image harvesting got."""
    return asset_ops.site_image_inventory(article_images(spark, root),
                                          read_table(spark, root, "image_blobs"))


def site_search(spark: SparkSession, root: str) -> DataFrame:
    """For every article title, the ten articles of its site that match it best."""
    return search.site_search(_pages(spark, root))


def page_templates(spark: SparkSession, root: str) -> DataFrame:
    """Menus, logos and notices that hosts repeat on their stored pages."""
    return templates.page_templates(_pages(spark, root))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The text of every stored page without what its host repeats on many pages."""
    return templates.page_texts(_pages(spark, root))


def recrawl_schedule(spark: SparkSession, root: str, now: str) -> DataFrame:
    """When each stored page is worth fetching again, and whether that is before ``now``."""
    return recrawl.recrawl_schedule(_pages(spark, root), now)


def page_authority(spark: SparkSession, root: str) -> DataFrame:
    """How important each stored page is, judged by its host's own links."""
    latest = checkpoint(X.latest_pages(_pages(spark, root)).withColumn("http_status", F.lit(200)))
    pages = latest.select(url_host(F.col("url")).alias("host"), "url", "page_id").where("host IS NOT NULL")
    links = (X.resolve_urls(latest).join(pages, "page_id")
             .select("host", F.col("url").alias("src"), F.col("link").alias("dst")).where("src <> dst")
             .join(pages.select("host", F.col("url").alias("dst")), ["host", "dst"], "left_semi"))
    return graph.page_authority(pages.select("host", "url"), links)


def category_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Wiki categories that contain each other in a circle."""
    return graph.category_cycles(classify_links(spark, root).where("kind = 'category'"))


# --- Expected results as SQL (DuckDB) ----------------------------------------------------------

URL_LEDGER_SQL = """
SELECT DISTINCT list_name, trim(line, E' \\t\\r\\n') AS url FROM site_ledger
WHERE trim(line, E' \\t\\r\\n') <> ''"""

PENDING_WORK_SQL = f"""
WITH l AS ({URL_LEDGER_SQL})
SELECT DISTINCT url FROM l WHERE list_name = 'found'
  AND url NOT IN (SELECT url FROM l WHERE list_name = 'finished')"""

SITE_NAME_SQL = f"""
WITH u AS (SELECT DISTINCT url FROM ({URL_LEDGER_SQL})),
h AS (SELECT url, lower(regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:@]*)', 1)) AS host
      FROM u)
SELECT url, CASE WHEN host LIKE '%.wikihub.example' AND length(host) > 16
                 THEN left(host, length(host) - 16) END AS site_name
FROM h"""

IMAGE_FORMAT_SQL = """
SELECT url, CASE WHEN contains(lower(url), '.png') THEN 'png'
                 WHEN contains(lower(url), '.jpg') THEN 'jpg'
                 WHEN contains(lower(url), '.jpeg') THEN 'jpeg'
                 WHEN contains(lower(url), '.bmp') THEN 'bmp' END AS format
FROM (SELECT DISTINCT url FROM image_blobs)"""

LATEST_PAGES_SQL = """
WITH ranked AS (
    SELECT url, page_id, fetched_at, html,
           ROW_NUMBER() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM crawl_pages WHERE http_status = 200 AND html IS NOT NULL AND length(html) > 0),
counts AS (SELECT url, COUNT(*) AS fetches FROM crawl_pages GROUP BY url)
SELECT r.url, r.page_id, r.fetched_at, r.html, c.fetches
FROM ranked r JOIN counts c ON r.url = c.url WHERE r.rn = 1"""

CRAWL_FETCH_SUMMARY_SQL = """
WITH p AS (SELECT *, lower(regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:@]*)', 1))
                     AS host FROM crawl_pages),
per_url AS (SELECT host, url, COUNT(*) AS n FROM p GROUP BY host, url)
SELECT p.host, COUNT(*) AS fetches, COUNT(DISTINCT p.url) AS urls,
       COUNT(*) FILTER (WHERE http_status = 200 AND html IS NOT NULL AND length(html) > 0) AS ok,
       COUNT(*) FILTER (WHERE http_status <> 200) AS failed,
       COUNT(*) FILTER (WHERE http_status = 200 AND (html IS NULL OR length(html) = 0)) AS empty,
       (SELECT COUNT(*) FROM per_url u WHERE u.host = p.host AND u.n > 1) AS refetched_urls,
       MIN(fetched_at) AS first_fetch, MAX(fetched_at) AS last_fetch
FROM p GROUP BY p.host"""

SITE_FETCH_TIMELINE_SQL = """
WITH p AS (SELECT lower(regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:@]*)', 1)) AS host,
                  CAST(date_trunc('month', fetched_at) AS DATE) AS month, url, http_status,
                  http_status = 200 AND html IS NOT NULL AND length(html) > 0 AS ok
           FROM crawl_pages),
per_url AS (SELECT host, month, url, COUNT(*) AS n, COUNT(*) FILTER (WHERE ok) AS ok,
                   COUNT(*) FILTER (WHERE http_status <> 200) AS failed
            FROM p GROUP BY host, month, url)
SELECT host, month, SUM(n)::BIGINT AS fetches, SUM(ok)::BIGINT AS ok,
       SUM(failed)::BIGINT AS failed, COUNT(*) AS urls,
       COUNT(*) FILTER (WHERE n > 1) AS refetched_urls
FROM per_url GROUP BY host, month"""


#: Element rules: page titles, article images, next-page links and form options.
ELEMENT_RULES = {
    "heading": {"tag": "h1", "class_token": "page-header__title", "value": "text", "first": True},
    "image": {"tag": "img", "attr_patterns": {"src": r"(?i)\.(?:png|jpg|jpeg|bmp)"},
              "within": {"tag": "div", "attrs": {"id": "WikiaArticle"}}, "value": "src"},
    "next": {"tag": "a", "attrs": {"rel": "next"}, "value": "href", "first": True},
    "entry": {"tag": "option", "value": "value"},
}


def extract_elements(spark: SparkSession, root: str,
                     rules: dict[str, dict] | None = None) -> DataFrame:
    """What each named rule selects on every stored page: (page_id, rule, pos, value)."""
    chosen = ELEMENT_RULES if rules is None else rules
    return X.extract_elements(read_table(spark, root, "crawl_pages"), chosen)
