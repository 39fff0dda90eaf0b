"""Extraction jobs over a stored crawl ``pages(page_id, url, fetched_at,
http_status, html, ...)``.

Spark selects the pages (successful fetches, URL and markup filters, which
are pushed into the scan or evaluated in generated code) and projects only
``page_id, url, html`` before handing Arrow batches to the per-page rules of
:mod:`shelfwise.functions.extractors`.  Their output comes back as flat rows;
URL arithmetic, joins and aggregation after that are native Spark.

Every extraction result carries an ``error`` column: NULL for records, the
reason for rejected or unparseable pages.  :func:`records` and
:func:`rejects` split the two, so one bad page never fails a job or hides
the records of other pages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from shelfwise.functions import extractors as ex
from shelfwise.functions.columns import (full_size_url, image_format, link_kind, site_name, url_host,
                                         url_host_as_written, url_parameter, url_path)

OK_STATUS = 200
#: Pages that an extraction task holds as Python objects.
PAGES_AT_ONCE = 100
SEARCH_PREFIX = "https://search.wikihub.example/wiki/Special:SearchCommunity?"
# Paths of the two category index pages of a wiki site.
INDEX_PAGE_SUFFIXES = ("index.php?title=Special%3ACategories&from=character",
                       "index.php?title=Special%3ACategories&from=gallery")
# Words that mark a discovered host as not a wiki site.
BLOCKED_HOST_WORDS = ("www", "community-search", "anime-database")
WIKI_ROOT_PATTERN = r"^https://([^/]+)\.wikihub\.example/\z"
SPRITE_START_PATH = "/dex-bw/001.shtml"

VEHICLE_FIELDS = [
    ("model", T.StringType()), ("year", T.StringType()), ("new_or_used", T.StringType()),
    ("vin", T.StringType()), ("stock_num", T.StringType()), ("odometer", T.LongType()),
    *[(f, T.StringType()) for f in ex.SPEC_FIELDS],
    ("dealer_notes", T.StringType()),
]


def ok_fetch(pages: DataFrame) -> Column:
    """A fetch that succeeded: status 200 with a non-empty body."""
    return ((F.col("http_status") == OK_STATUS) & F.col("html").isNotNull()
            & (F.length("html") > 0))


def successful(pages: DataFrame) -> DataFrame:
    return pages.where(ok_fetch(pages))


def _schema(fields: Iterable[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def run_extractor(pages: DataFrame, rule: Callable, fields: list[tuple[str, T.DataType]],
                  keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Apply a per-page rule to every page, one output row per record.

    The output has ``keep`` columns, the rule's fields and ``error``.  Only
    ``keep`` + ``html`` travel to Python; a failing page yields one row with
    the error and NULL fields."""
    keep_fields = [pages.schema[c] for c in keep]
    out_schema = T.StructType([*keep_fields, *_schema(fields).fields,
                               T.StructField("error", T.StringType(), True)])
    kinds = [to_arrow_type(f.dataType) for f in out_schema.fields[len(keep):]]
    names = out_schema.names
    limits = [2 ** 31 if isinstance(kind, T.IntegerType) else 2 ** 63 for _, kind in fields]
    nothing = (None,) * len(fields)

    def found(url, html):
        """The records of a page, each followed by None, or one row with what went wrong."""
        try:
            for rec in rule(url, html or ""):
                if any(isinstance(v, int) and not -most <= v < most for v, most in zip(rec, limits)):
                    raise ex.Reject("a number is out of range")
                yield (*rec, None)
        except ex.Reject as reason:
            yield (*nothing, str(reason))
        except Exception as err:  # a malformed page must not fail the job
            yield (*nothing, f"{type(err).__name__}: {err}")

    def apply(batches):
        for batch in batches:
            # A batch may hold very many pages; only a few at a time become Python strings.
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                pages = batch.slice(at, PAGES_AT_ONCE)
                html = pages.column("html").to_pylist()
                urls = pages.column("url").to_pylist() if "url" in keep else [None] * len(html)
                rows = [(i, *row) for i, page in enumerate(zip(urls, html)) for row in found(*page)]
                if rows:
                    origin, *columns = zip(*rows)
                    kept = [pages.column(name).take(pa.array(origin)) for name in keep]
                    yield pa.RecordBatch.from_arrays(
                        kept + [pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    return pages.select(*keep, "html").mapInArrow(apply, out_schema)


def records(extracted: DataFrame) -> DataFrame:
    return extracted.where(F.col("error").isNull()).drop("error")


def rejects(extracted: DataFrame, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    return extracted.where(F.col("error").isNotNull()).select(*keep, "error")


def extract_elements(pages: DataFrame, rules: dict[str, dict]) -> DataFrame:
    """(page_id, rule, pos, value) for the elements that each rule picks on every
    successful page; a rule holds the keywords of
    :func:`shelfwise.functions.extractors.element_rule`."""
    selectors = {name: ex.element_rule(**selector) for name, selector in rules.items()}

    def select(url: str, html: str):
        return [(name, *found) for name, rule in selectors.items() for found in rule(url, html)]

    rows = run_extractor(successful(pages), select, [
        ("rule", T.StringType()), ("pos", T.IntegerType()), ("value", T.StringType())], ("page_id",))
    return records(rows)


# --- page selection ------------------------------------------------------------------

def latest_pages(pages: DataFrame) -> DataFrame:
    """Per URL, its latest successful fetch (greatest fetched_at, then page_id)
    and the number of fetches of any status.

    The choice is made on (url, fetched_at, page_id) alone, aggregated
    map-side, so a URL fetched very many times is reduced in parallel and no
    page body goes through an aggregation buffer; the bodies of the chosen
    fetches are then taken with one join on the unique page_id."""
    latest = F.max(F.when(ok_fetch(pages), F.struct("fetched_at", "page_id")))
    chosen = (pages.groupBy("url").agg(latest.alias("m"), F.count(F.lit(1)).alias("fetches"))
              .where(F.col("m").isNotNull())
              .select("url", F.col("m.page_id").alias("page_id"),
                      F.col("m.fetched_at").alias("fetched_at"), "fetches"))
    bodies = pages.select("page_id", "html")
    return (chosen.join(bodies, "page_id")
            .select("url", "page_id", "fetched_at", "html", "fetches"))


def fetch_outcomes(pages: DataFrame) -> DataFrame:
    """Per URL: the latest successful page_id (NULL if none) and whether any
    fetch happened.  Small per-URL table for marking frontiers."""
    latest = F.max(F.when(ok_fetch(pages), F.struct("fetched_at", "page_id")))
    return pages.groupBy("url").agg(latest.page_id.alias("page_id"))


def resolve_pages(frontier: DataFrame, pages: DataFrame) -> DataFrame:
    """Frontier URLs with the page of their latest successful fetch and a
    status: 'ok', 'failed' (fetched, never succeeded) or 'missing'."""
    outcomes = fetch_outcomes(pages).withColumn("fetched", F.lit(True))
    joined = frontier.select("url").distinct().join(outcomes, "url", "left")
    status = (F.when(F.col("page_id").isNotNull(), F.lit("ok"))
              .when(F.col("fetched"), F.lit("failed"))
              .otherwise(F.lit("missing")))
    return joined.select("url", "page_id", status.alias("status"))


# --- links -----------------------------------------------------------------------------

def page_links(pages: DataFrame) -> DataFrame:
    """(page_id, fetched_at, url, pos, link) for every a[href] of every
    successful fetch, resolved against the page URL."""
    extracted = run_extractor(successful(pages), ex.page_links,
                              [("pos", T.IntegerType()), ("link", T.StringType())],
                              keep=("page_id", "url", "fetched_at"))
    return records(extracted)


def resolve_urls(pages: DataFrame) -> DataFrame:
    """Distinct (page_id, link) whose host equals the page's host."""
    links = page_links(pages)
    same = url_host(F.col("link")) == url_host(F.col("url"))
    return links.where(same).select("page_id", "link").distinct()


def distinct_urls(pages: DataFrame) -> DataFrame:
    """Every distinct link with its first occurrence (by fetched_at, page_id,
    position).  A min over a struct is a map-side partial aggregate."""
    first = F.min(F.struct("fetched_at", "page_id", "pos")).alias("f")
    return (page_links(pages).groupBy("link").agg(first)
            .select("link", F.col("f.page_id").alias("first_page_id"),
                    F.col("f.pos").alias("first_pos")))


def broken_links(pages: DataFrame) -> DataFrame:
    """Same-host links whose target never had a successful fetch, with
    reason 'failed' (fetched) or 'missing' (never fetched)."""
    links = resolve_urls(pages)
    outcomes = (pages.groupBy("url")
                .agg(F.max(ok_fetch(pages).cast("int")).alias("good"))
                .withColumnRenamed("url", "link"))
    joined = links.join(outcomes, "link", "left")
    return (joined.where(F.coalesce(F.col("good"), F.lit(0)) == 0)
            .select("page_id", "link",
                    F.when(F.col("good").isNull(), F.lit("missing"))
                    .otherwise(F.lit("failed")).alias("reason")))


def fetch_queue(pages: DataFrame, blobs: DataFrame) -> DataFrame:
    """What the next crawl must fetch: every same-host link and every image of an
    article or sprite page without a usable copy, with its failed attempts and the
    number of stored pages that name it."""
    links = page_links(pages)
    linked = links.where(url_host(F.col("link")) == url_host(F.col("url"))).select(
        F.lit("page").alias("kind"), F.col("link").alias("target"), F.col("url").alias("source"))
    images = article_images(pages).select(F.lit("image"), "image_url", "page_url")
    sprites = sprite_manifest(pages).select(
        F.lit("image"), "image_url", F.concat(F.lit("https://"), "host", "page_path"))
    known = (linked.union(images).union(sprites).where(F.col("target").isNotNull())
             .groupBy("kind", F.col("target").alias("url"))
             .agg(F.countDistinct("source").alias("sources")))
    usable = (F.col("http_status") == OK_STATUS) & F.col("content").isNotNull()
    fetches = pages.select(F.lit("page").alias("kind"), "url", "fetched_at", ok_fetch(pages).alias("held")).union(
        blobs.select(F.lit("image"), "url", "fetched_at", usable))
    outcomes = fetches.groupBy("kind", "url").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("fetched_at").alias("last_attempt"), F.max("held").alias("held"))
    return (known.join(outcomes, ["kind", "url"], "left").where(~F.coalesce("held", F.lit(False)))
            .select("kind", "url", F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts"),
                    "last_attempt", "sources"))


def crawl_fetch_summary(pages: DataFrame) -> DataFrame:
    """Per host: fetches, URLs, successes, failures, empty bodies, refetched
    URLs and the fetch time range.  Two-level aggregation (URL, then host)
    with no distinct aggregate."""
    ok = ok_fetch(pages)
    empty = (F.col("http_status") == OK_STATUS) & (F.col("html").isNull()
                                                   | (F.length("html") == 0))
    per_url = (pages.withColumn("host", url_host(F.col("url")))
               .groupBy("host", "url")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(ok).alias("ok"),
                    F.count_if(F.col("http_status") != OK_STATUS).alias("failed"),
                    F.count_if(empty).alias("empty"),
                    F.min("fetched_at").alias("first_fetch"),
                    F.max("fetched_at").alias("last_fetch")))
    return per_url.groupBy("host").agg(
        F.sum("n").cast("long").alias("fetches"), F.count(F.lit(1)).alias("urls"),
        F.sum("ok").cast("long").alias("ok"), F.sum("failed").cast("long").alias("failed"),
        F.sum("empty").cast("long").alias("empty"),
        F.count_if(F.col("n") > 1).alias("refetched_urls"),
        F.min("first_fetch").alias("first_fetch"), F.max("last_fetch").alias("last_fetch"))


def site_fetch_timeline(pages: DataFrame) -> DataFrame:
    """Per host and month of fetch: fetches, successes, failures, distinct
    URLs and URLs fetched more than once in that month, to see how the crawl
    covered each site over time.  Aggregated per URL first, then per host."""
    month = F.trunc(F.col("fetched_at").cast("date"), "month")
    per_url = (pages.select(url_host(F.col("url")).alias("host"), month.alias("month"), "url",
                            ok_fetch(pages).alias("ok"), "http_status")
               .groupBy("host", "month", "url")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("ok")).alias("ok"),
                    F.count_if(F.col("http_status") != OK_STATUS).alias("failed")))
    return per_url.groupBy("host", "month").agg(
        F.sum("n").cast("long").alias("fetches"), F.sum("ok").cast("long").alias("ok"),
        F.sum("failed").cast("long").alias("failed"), F.count(F.lit(1)).alias("urls"),
        F.count_if(F.col("n") > 1).alias("refetched_urls"))


def approx_site_page_counts(pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per host of the crawl: estimated distinct URLs fetched and distinct
    links pointing at it, from mergeable HyperLogLog++ sketches."""
    fetched = (pages.withColumn("host", url_host(F.col("url"))).groupBy("host")
               .agg(F.approx_count_distinct("url", rsd).alias("fetched_est")))
    linked = (page_links(pages).withColumn("host", url_host(F.col("link")))
              .groupBy("host").agg(F.approx_count_distinct("link", rsd).alias("linked_est")))
    return (fetched.join(linked, "host", "left")
            .select("host", F.col("fetched_est").cast("long"),
                    F.coalesce(F.col("linked_est"), F.lit(0)).cast("long").alias("linked_est")))


# --- wiki search and discovery --------------------------------------------------------

def search_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("url").startswith(SEARCH_PREFIX))


def search_terms(pages: DataFrame) -> DataFrame:
    """(url, term, page_no) for every fetched search URL."""
    url = F.col("url")
    return search_pages(pages).select(
        "url", url_parameter(url, "query").alias("term"),
        url_parameter(url, "page").try_cast("int").alias("page_no"))


def result_hits(pages: DataFrame) -> DataFrame:
    """(page_id, url, hrefs) of the result links of every successful search page fetch."""
    extracted = run_extractor(successful(search_pages(pages)), ex.result_links,
                              [("hrefs", T.ArrayType(T.StringType()))])
    return records(extracted)


def is_wiki_root(href: Column, blocked: Iterable[str] = BLOCKED_HOST_WORDS) -> Column:
    """Whether an href is exactly a wiki site root whose host part holds no
    blocked word (anywhere) and no slash."""
    name = F.regexp_extract(href, WIKI_ROOT_PATTERN, 1)
    cond = href.rlike(WIKI_ROOT_PATTERN)
    for word in blocked:
        cond = cond & ~name.contains(word)
    return cond


def discover_sites(pages: DataFrame, kept_pages: DataFrame | None = None) -> DataFrame:
    """Distinct wiki site roots linked from search results; optionally only
    from the search URLs in ``kept_pages`` (a one-column ``url`` frame)."""
    hits = result_hits(pages)
    if kept_pages is not None:
        hits = hits.join(kept_pages.select("url"), "url", "left_semi")
    hrefs = hits.select(F.explode("hrefs").alias("href"))
    return hrefs.where(is_wiki_root(F.col("href"))).select(F.col("href").alias("url")).distinct()


def stop_at_empty_page(pages: DataFrame, pages_deep: int = 100) -> DataFrame:
    """Per search term, the result pages 1..k-1 before the first page k
    without hits; pages 1..pages_deep-1 are considered.  Hits are the links to
    wiki sites that are not blocked, repeats included; of several fetches the
    one with most counts.  A page never fetched or only failed has none."""
    terms = search_terms(pages).where(F.col("term").isNotNull()).select("term").distinct()
    grid = terms.select("term", F.explode(F.sequence(F.lit(1), F.lit(pages_deep - 1)))
                        .alias("page_no"))
    found = result_hits(pages).withColumn("hits", F.size(F.filter("hrefs", lambda href: is_wiki_root(href))))
    hits = (found.join(search_terms(pages).distinct(), "url")
            .groupBy("term", "page_no").agg(F.max("hits").alias("hits")))
    full = grid.join(hits, ["term", "page_no"], "left").withColumn(
        "hits", F.coalesce(F.col("hits"), F.lit(0)).cast("long"))
    first_empty = (full.where(F.col("hits") == 0).groupBy("term")
                   .agg(F.min("page_no").alias("stop")))
    return (full.join(first_empty, "term", "left")
            .where(F.col("stop").isNull() | (F.col("page_no") < F.col("stop")))
            .select("term", F.col("page_no").cast("int"), "hits"))


def sites_by_term(pages: DataFrame, terms: Iterable[str], pages_deep: int = 100) -> DataFrame:
    """(term, url, first_page): the wiki sites that each given search term finds on its
    result pages before the first empty one, and the first page showing each."""
    query = url_parameter(F.col("url"), "query")
    asked = search_pages(pages).where(query.isin(*{t.replace(" ", "_") for t in terms}))
    kept = (search_terms(asked).distinct()
            .join(stop_at_empty_page(asked, pages_deep).select("term", "page_no"), ["term", "page_no"]))
    hrefs = result_hits(asked).join(kept, "url").select("term", "page_no", F.explode("hrefs").alias("href"))
    return (hrefs.where(is_wiki_root(F.col("href"))).groupBy("term", F.col("href").alias("url"))
            .agg(F.min("page_no").alias("first_page")))


# --- wiki categories and articles ------------------------------------------------------

def seed_categories(pages: DataFrame) -> DataFrame:
    """(site, category_url) from every successful fetch of a site's
    character and gallery category index pages."""
    cond = None
    for suffix in INDEX_PAGE_SUFFIXES:
        c = F.col("url").endswith("/" + suffix)
        cond = c if cond is None else cond | c
    index = successful(pages).where(cond)
    extracted = records(run_extractor(index, ex.seed_categories,
                                      [("category_url", T.StringType())]))
    site = F.regexp_extract(F.col("url"), r"^(https?://[^/]+/)", 1)
    return extracted.select(site.alias("site"), "category_url").distinct()


def category_member_pages(pages: DataFrame) -> DataFrame:
    """Raw member extraction with rejects (pages without a member list)."""
    category = successful(pages).where(F.col("url").contains("/wiki/Category:"))
    return run_extractor(category, ex.category_members, [("dst", T.StringType())])


def category_members(pages: DataFrame) -> DataFrame:
    """Distinct (site, src, dst) edges of the category graph."""
    rows = records(category_member_pages(pages))
    site = F.concat(F.lit("https://"), url_host_as_written(F.col("url")), F.lit("/"))
    return rows.select(site.alias("site"), F.col("url").alias("src"), "dst").distinct()


def classify_links(edges: DataFrame) -> DataFrame:
    """Edges with kind 'category' or 'page'; file links and empties dropped."""
    return (edges.withColumn("kind", link_kind(F.col("dst")))
            .where(F.col("kind").isNotNull()).select("site", "src", "dst", "kind"))


def wiki_pages(pages: DataFrame) -> DataFrame:
    return successful(pages).where(site_name(F.col("url")).isNotNull())


def article_image_rows(pages: DataFrame) -> DataFrame:
    """Raw article extraction with rejects (articles without a body)."""
    articles = wiki_pages(pages).where(F.col("html").contains("page-header__title"))
    return run_extractor(articles, ex.article_images,
                         [("page_name", T.StringType()), ("pos", T.IntegerType()),
                          ("src", T.StringType())])


def article_images(pages: DataFrame) -> DataFrame:
    """The image manifest: full-size image URLs in each article body."""
    rows = records(article_image_rows(pages))
    image_url = full_size_url(F.col("src"))
    return rows.select("page_id", F.col("url").alias("page_url"),
                       site_name(F.col("url")).alias("site"), "page_name", "pos",
                       image_url.alias("image_url"), image_format(image_url).alias("format"))


def article_sources(pages: DataFrame) -> DataFrame:
    """Distinct img src values of successful article pages."""
    articles = successful(pages).where(F.col("html").contains("page-header__title"))
    rows = records(run_extractor(articles, ex.article_sources, [("src", T.StringType())]))
    return rows.select("src").distinct()


# --- sprites --------------------------------------------------------------------------

def sprite_manifest(pages: DataFrame) -> DataFrame:
    """(host, page_path, image_url, file_name) for every index entry listed on
    a sprite site's start page whose stored entry page shows a sprite."""
    ok = successful(pages).withColumn("host", url_host_as_written(F.col("url")))
    start = ok.where(url_path(F.col("url")) == SPRITE_START_PATH)
    entries = records(run_extractor(start, ex.sprite_entries, [("page_path", T.StringType())],
                                    keep=("page_id", "url", "host")))
    entries = entries.select("host", "page_path").distinct()
    entry_urls = entries.withColumn("url", F.concat(F.lit("https://"), "host", "page_path"))
    latest = latest_pages(pages.join(entry_urls.select("url").distinct(), "url", "left_semi"))
    images = records(run_extractor(latest, ex.sprite_image,
                                   [("src", T.StringType()), ("file_name", T.StringType())]))
    return (entry_urls.join(images.select("url", "src", "file_name"), "url")
            .select("host", "page_path",
                    F.concat(F.lit("https://"), "host", "src").alias("image_url"),
                    "file_name"))


# --- dealer and realty --------------------------------------------------------------

def listing_links(pages: DataFrame) -> DataFrame:
    """(page_id, kind, pos, url) detail, next-page and menu links.

    Only pages carrying one of the listing markers reach the parser; the
    next-page marker needs both the word and a ``rel`` attribute, since the
    bare word is common in text."""
    html = F.col("html")
    cond = (html.contains("inventoryList") | html.contains("ia_contents")
            | html.contains("ia_btn_next") | html.contains("menu2")
            | (html.contains("next") & html.rlike(r"(?i)\brel\s*=")))
    rows = records(run_extractor(successful(pages).where(cond), ex.listing_links,
                                 [("kind", T.StringType()), ("pos", T.IntegerType()),
                                  ("link", T.StringType())]))
    return rows.select("page_id", "kind", "pos", F.col("link").alias("url"))


def vehicle_records(pages: DataFrame) -> DataFrame:
    """One structured record per dealer vehicle page."""
    candidates = successful(pages).where(F.col("html").contains("vehicle-title1-app-root"))
    rows = records(run_extractor(candidates, ex.vehicle_record, VEHICLE_FIELDS))
    return rows.select("page_id", "url", *[n for n, _ in VEHICLE_FIELDS])


def property_pages(pages: DataFrame) -> DataFrame:
    """Raw property extraction with rejects; marketeval pages are skipped."""
    candidates = (successful(pages).where(~F.col("url").contains("marketeval"))
                  .where(F.col("html").contains("ia_address")))
    return run_extractor(candidates, ex.property_record,
                         [("address", T.StringType()),
                          ("labels", T.ArrayType(T.StringType())),
                          ("values", T.ArrayType(T.StringType()))])


def property_records(pages: DataFrame) -> DataFrame:
    """(page_id, url, address, details) with details as a label -> value map."""
    rows = records(property_pages(pages))
    return rows.select("page_id", "url", "address",
                       F.map_from_arrays("labels", "values").alias("details"))
