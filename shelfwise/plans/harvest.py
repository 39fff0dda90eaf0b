"""End-to-end crawl jobs that write: image harvest, asset store, sprite
store, dealer and realty record tables, and site discovery.

Each job writes into a folder it is given (or a fresh run folder under the
shared ``spark.checkpoint.dir``) and returns what it wrote, read back.  All
writes are idempotent: assets replace whole site partitions, stores skip
what they hold, ledgers are rewritten as new versions or appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import assets as asset_ops
from shelfwise.operators import extract as X
from shelfwise.plans import crawl
from shelfwise.session import new_run_dir
from shelfwise.sources.ledger import SiteLedger
from shelfwise.sources.storage import materialize
from shelfwise.sources.tables import read_table


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_pages")


def _blobs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "image_blobs")


def name_assets(spark: SparkSession, root: str) -> DataFrame:
    """File names of every article image with a usable blob."""
    manifest = X.article_images(_pages(spark, root))
    usable = asset_ops.usable_blobs(_blobs(spark, root)).withColumnRenamed("url", "image_url")
    images = manifest.select("site", "image_url", "format").distinct().join(usable, "image_url")
    return asset_ops.name_assets(images)


def store_assets(spark: SparkSession, root: str, assets_path: str | None = None) -> DataFrame:
    """Store the bytes of every article image with a usable blob, per site."""
    assets_path = assets_path or f"{new_run_dir(spark, 'assets')}/assets"
    rows = asset_ops.asset_rows(X.article_images(_pages(spark, root)), _blobs(spark, root))
    asset_ops.write_assets(rows, assets_path)
    return asset_ops.read_assets(spark, assets_path)


def store_named_images(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Store each wiki image under the name of the page that shows it, per site.  A
    rerun replaces the sites it writes, so it adds nothing."""
    store_path = store_path or f"{new_run_dir(spark, 'named_images')}/images"
    rows = asset_ops.named_image_rows(X.article_images(_pages(spark, root)), _blobs(spark, root))
    asset_ops.write_assets(rows, store_path)
    return (spark.read.schema(asset_ops.NAMED_SCHEMA).parquet(store_path)
            .select(*asset_ops.NAMED_COLUMNS))


def harvest_images(spark: SparkSession, root: str, ledger_path: str | None = None,
                   assets_path: str | None = None) -> DataFrame:
    """Harvest images of every unfinished wiki site, then mark it finished.

    Pending sites come from the ledger kept at ``ledger_path`` (seeded from
    the ``site_ledger`` table on first use).  For those sites: seed
    categories -> category closure -> every stored copy of each article ->
    image manifest -> names and bytes.  Assets are written partitioned by
    site (replacing only those sites), and only then are the sites appended
    to the finished list, so a stopped run repeats only unfinished sites and
    a rerun adds nothing.  Returns the assets of the sites of this run.
    """
    run_dir = new_run_dir(spark, "harvest")
    ledger = SiteLedger(spark, ledger_path or f"{run_dir}/ledger")
    ledger.initialize(read_table(spark, root, "site_ledger"))
    assets_path = assets_path or f"{run_dir}/assets"
    pending = materialize(ledger.pending(), f"{run_dir}/pending")
    if pending.isEmpty():
        return asset_ops.read_assets(spark, assets_path).where(F.lit(False))

    # Only pages of pending sites are parsed: a rerun after most sites are
    # finished reads the crawl but runs no extraction for finished sites.
    root_of = F.regexp_extract(F.col("url"), r"^(https?://[^/]+/)", 1)
    pages = (_pages(spark, root).withColumn("_site_root", root_of)
             .join(pending.select(F.col("url").alias("_site_root")), "_site_root", "left_semi")
             .drop("_site_root"))
    seeds = X.seed_categories(pages)
    walk = crawl._category_graph(pages, seeds)
    closure = walk.where(F.col("kind") == "page").select(
        F.col("site").alias("root"), F.col("url").alias("page_url")).distinct()
    articles = pages.join(closure.select(F.col("page_url").alias("url")), "url", "left_semi")
    manifest = X.article_images(articles)
    rows = materialize(asset_ops.asset_rows(manifest, _blobs(spark, root)),
                       f"{run_dir}/harvested")
    asset_ops.write_assets(rows, assets_path)
    ledger.append_finished(pending)
    sites = rows.select("site").distinct()
    return asset_ops.read_assets(spark, assets_path).join(sites, "site", "left_semi")


def collect_sprites(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Store every sprite of the manifest not yet in the sprite store; return
    the store after the run (a second run adds nothing)."""
    store_path = store_path or f"{new_run_dir(spark, 'sprites')}/store"
    store = asset_ops.read_sprite_store(spark, store_path)
    todo = asset_ops.new_sprites(X.sprite_manifest(_pages(spark, root)),
                                 _blobs(spark, root), store)
    todo = materialize(todo, f"{store_path}_staging/{_token()}")
    todo.write.mode("append").parquet(store_path)
    return asset_ops.read_sprite_store(spark, store_path)


def _token() -> str:
    import uuid

    return uuid.uuid4().hex[:12]


def _collect_records(spark: SparkSession, root: str, starts: DataFrame, extract,
                     out_dir: str, columns: list[str]) -> DataFrame:
    pages = _pages(spark, root)
    details = crawl.pagination(pages, starts).select(
        F.col("detail_url").alias("url")).distinct()
    latest = (X.latest_pages(pages.join(details, "url", "left_semi"))
              .withColumn("http_status", F.lit(200)))
    stored = latest
    records = extract(stored).select(*columns)
    details.join(latest.select("url"), "url", "left_anti").write.mode("overwrite").parquet(
        f"{out_dir}/missing")
    records.write.mode("overwrite").parquet(f"{out_dir}/records")
    return spark.read.parquet(f"{out_dir}/records")


def collect_vehicles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Dealer crawl: inventory start pages -> pagination -> one vehicle record
    per detail URL with a stored page.  Detail URLs without a stored page are
    written to ``<out_dir>/missing``."""
    out_dir = out_dir or new_run_dir(spark, "vehicles")
    pages = _pages(spark, root)
    starts = crawl.listing_starts(pages, crawl.DEALER_START_SUFFIXES)
    cols = ["url", *[n for n, _ in X.VEHICLE_FIELDS]]
    return _collect_records(spark, root, starts, X.vehicle_records, out_dir, cols)


def collect_properties(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Realty crawl: home-page menu link -> pagination -> one property record
    per detail page.  Missing pages go to ``<out_dir>/missing`` and pages
    without an address to ``<out_dir>/rejects``."""
    out_dir = out_dir or new_run_dir(spark, "properties")
    pages = _pages(spark, root)
    homes = X.successful(pages).where(F.col("html").contains("menu2"))
    starts = (X.listing_links(homes).where(F.col("kind") == "menu")
              .select(F.col("url").alias("start_url")).distinct())

    def extract(stored: DataFrame) -> DataFrame:
        raw = materialize(X.property_pages(stored), f"{out_dir}/extracted")
        X.rejects(raw).write.mode("overwrite").parquet(f"{out_dir}/rejects")
        return X.records(raw).select("url", "address",
                                     F.map_from_arrays("labels", "values").alias("details"))

    return _collect_records(spark, root, starts, extract, out_dir, ["url", "address", "details"])


def vehicle_inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dealer stock per model family, year and condition."""
    vehicles = collect_vehicles(spark, root)
    group = F.substring_index(F.col("model"), " ", 1).alias("model_group")
    return (vehicles.groupBy(group, "year", "new_or_used")
            .agg(F.count(F.lit(1)).alias("vehicles"),
                 F.countDistinct("vin").alias("distinct_vins"),
                 F.avg("odometer").cast("double").alias("avg_odometer"),
                 F.max("odometer").alias("max_odometer")))


def discover_wiki_sites(spark: SparkSession, root: str, ledger_path: str | None = None,
                        terms: list[str] | None = None) -> DataFrame:
    """Read stored search results term by term up to the first empty page (all
    stored terms, or the given ones), merge the sites found with the known ones and rewrite the found list.
    Returns the new found list."""
    ledger = SiteLedger(spark, ledger_path or f"{new_run_dir(spark, 'discover')}/ledger")
    ledger.initialize(read_table(spark, root, "site_ledger"))
    pages = _pages(spark, root)
    kept = X.stop_at_empty_page(pages).select("term", "page_no")
    if terms is not None:
        kept = kept.where(F.col("term").isin(terms))
    kept_urls = X.search_terms(pages).join(kept, ["term", "page_no"], "left_semi").select("url")
    new_sites = X.discover_sites(pages, kept_urls)
    known = ledger.clean().where(F.col("list_name") == "found").select("url")
    merged = materialize(known.unionByName(new_sites).distinct(),
                         f"{ledger.path}_merged/{_token()}")
    ledger.rewrite_found(merged)
    return ledger.clean().where(F.col("list_name") == "found").select("url")


def sites_by_search_term(spark: SparkSession, root: str, terms: list[str], pages_deep: int = 100,
                         search_new: bool = True, ledger_path: str | None = None) -> DataFrame:
    """Sites that the given search terms find, on which result page, and whether each is
    new; the found list then holds the known and the new sites.  With ``search_new``
    off nothing is searched and the list stays as it is."""
    run_dir = new_run_dir(spark, "search")
    ledger = SiteLedger(spark, ledger_path or f"{run_dir}/ledger")
    ledger.initialize(read_table(spark, root, "site_ledger"))
    if not search_new:
        return spark.createDataFrame([], "term string, url string, first_page int, is_new boolean")
    known = ledger.clean().where(F.col("list_name") == "found").select("url")
    hits = X.sites_by_term(_pages(spark, root), terms, pages_deep)
    found = materialize(
        hits.join(known.withColumn("known", F.lit(True)), "url", "left")
        .select("term", "url", "first_page", F.col("known").isNull().alias("is_new")), f"{run_dir}/sites")
    ledger.rewrite_found(known.union(found.select("url")))
    return found
