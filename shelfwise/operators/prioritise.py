"""Which catalog items should each client review first.

The chain is: client scope -> needs-review listings joined to their sales ->
lifetime sales per (client, product, status) -> own-item flag -> removal of
pairs assigned in past batches -> the share cut (top 95% of each client's
sales, own items always kept) -> per-client summary and client ranking.

Status patterns, share and labels are arguments with the business defaults
below.  Every step is a DataFrame transformation; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.ordered import row_number, running_sum

# The two client-sheet status values that mean "active" (exact match).
ACTIVE_STATUSES = ("Active", "Active - OCR to Send to Client First")
# Listing statuses that are up for review (SQL LIKE, case-insensitive).
NEEDS_REVIEW_PATTERN = "%need%review%"
# Statuses whose groups stay in the pool even without positive sales:
# one fixed label (case-insensitive equality) and one LIKE pattern.
SALES_REPORT_LABEL = "Needs Review - Sales Report"
VENDOR_CENTRAL_PATTERN = "%vendor%central%"
# Substrings of the lower-cased status that mark a client's own item.
OWN_ITEM_MARKERS = ("sales report", "vendor central")
OWN_ITEM = "OWN ITEM"

MONEY = T.DecimalType(18, 2)
POOL_COLUMNS = ("client_id", "track_item", "asin", "total_sales")
HISTORY_KEYS = ("client_id", "asin")


class EmptyScopeError(ValueError):
    """Raised when the client scope has no client left."""


def money(c: Column) -> Column:
    return c.cast(MONEY)


def active_clients(sheet: DataFrame, statuses: Iterable[str] = ACTIVE_STATUSES) -> DataFrame:
    """Distinct client ids with at least one sheet row in an active status."""
    return (sheet.where(F.col("status").isin(*statuses))
            .select("client_id").distinct())


def _id_frame(spark: SparkSession, ids) -> DataFrame | None:
    if ids is None:
        return None
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("long").alias("client_id"))
    return spark.createDataFrame([(int(i),) for i in ids], "client_id long")


def scope_clients(active: DataFrame, only=None, exclude=None,
                  check_empty: bool = True) -> DataFrame:
    """The client scope.

    A non-empty only-list replaces the active list (its ids count whether or
    not they are active); the exclude-list is then removed.  Either list may
    be a Python list or a one-column DataFrame of ids; NULL ids are ignored.
    An empty scope raises :class:`EmptyScopeError`.
    """
    spark = active.sparkSession

    def given(ids) -> DataFrame | None:
        # NULL entries are ignored, so a list or frame of only NULLs counts as empty.
        if not isinstance(ids, DataFrame):
            ids = [i for i in ids or () if i is not None]  # read once: it may be a generator
            return _id_frame(spark, ids) if ids else None
        found = _id_frame(spark, ids).where(F.col("client_id").isNotNull()).distinct()
        return None if found.isEmpty() else found

    wanted, unwanted = given(only), given(exclude)
    base = active if wanted is None else wanted.distinct()
    if unwanted is not None:
        base = base.join(unwanted, "client_id", "left_anti")
    if check_empty and base.isEmpty():
        raise EmptyScopeError("the client scope is empty")
    return base


def needs_review_listings(catalog: DataFrame, scope: DataFrame | None = None,
                          pattern: str = NEEDS_REVIEW_PATTERN) -> DataFrame:
    """Listings whose status matches the needs-review pattern, optionally
    restricted to the scoped clients (a semi-join on the small scope)."""
    listings = catalog.where(F.col("status").ilike(pattern))
    if scope is not None:
        listings = listings.join(scope.select("client_id"), "client_id", "left_semi")
    return listings.select("catalog_key", "client_id", "asin",
                           F.col("status").alias("track_item"))


def catalog_sales(catalog: DataFrame, sales: DataFrame, scope: DataFrame) -> DataFrame:
    """Each needs-review listing of the scope with each of its sales rows;
    a listing without sales gives one row with NULL sales."""
    listings = needs_review_listings(catalog, scope)
    rows = sales.select("catalog_key", "period_month", "sales")
    return (listings.join(rows, "catalog_key", "left")
            .select("catalog_key", "client_id", "asin", "track_item",
                    "period_month", "sales"))


def listing_totals(sales: DataFrame) -> DataFrame:
    """Lifetime sales per listing: NULL counted as 0, every row counted.

    Aggregating sales before joining them to listings shrinks the largest
    input to one row per key before any shuffle of the join."""
    return (sales.groupBy("catalog_key")
            .agg(F.sum(F.coalesce(F.col("sales"), F.lit(0))).alias("listing_sales")))


def keep_pool_group(track_item: Column, total: Column,
                    label: str = SALES_REPORT_LABEL,
                    pattern: str = VENDOR_CENTRAL_PATTERN) -> Column:
    return ((total > 0)
            | (F.lower(track_item) == F.lit(label.lower()))
            | track_item.ilike(pattern))


def review_pool(catalog: DataFrame, sales: DataFrame, scope: DataFrame | None,
                sales_report_label: str = SALES_REPORT_LABEL,
                vendor_pattern: str = VENDOR_CENTRAL_PATTERN) -> DataFrame:
    """Lifetime sales per (client, product, status as stored) over the scoped
    needs-review listings; keeps groups that sold, plus own-item statuses."""
    listings = needs_review_listings(catalog, scope)
    per_listing = listings.join(listing_totals(sales), "catalog_key", "left")
    pool = (per_listing.groupBy("client_id", "asin", "track_item")
            .agg(money(F.sum(F.coalesce(F.col("listing_sales"), F.lit(0))))
                 .alias("total_sales")))
    return (pool.where(keep_pool_group(F.col("track_item"), F.col("total_sales"),
                                       sales_report_label, vendor_pattern))
            .select(*POOL_COLUMNS))


def own_item_flag(track_item: Column, markers: Iterable[str] = OWN_ITEM_MARKERS) -> Column:
    lowered = F.lower(track_item)
    hit = None
    for m in markers:
        cond = lowered.contains(m)
        hit = cond if hit is None else (hit | cond)
    return F.when(hit, F.lit(OWN_ITEM)).otherwise(F.lit(""))


def flag_own_items(pool: DataFrame) -> DataFrame:
    """Adds vc_status: 'OWN ITEM' for sales-report / vendor-central statuses,
    else the empty string (also for a NULL status)."""
    return pool.withColumn("vc_status", own_item_flag(F.col("track_item")))


def union_history(batches: list[DataFrame], spark: SparkSession | None = None) -> DataFrame:
    """Stack past batches by column name, keeping duplicates; a column missing
    from a batch is NULL there.  A batch without client_id or asin is an
    error; no batch at all is an empty history."""
    base_schema = "client_id long, asin string, vc_status string, batch_date date"
    if not batches:
        if spark is None:
            raise ValueError("pass spark to build an empty history")
        return spark.createDataFrame([], base_schema)
    for i, batch in enumerate(batches):
        missing = [k for k in HISTORY_KEYS if k not in batch.columns]
        if missing:
            raise ValueError(f"history batch {i} lacks key column(s) {missing}")
    stacked = batches[0]
    for batch in batches[1:]:
        stacked = stacked.unionByName(batch, allowMissingColumns=True)
    for name, dtype in (("vc_status", "string"), ("batch_date", "date")):
        if name not in stacked.columns:
            stacked = stacked.withColumn(name, F.lit(None).cast(dtype))
    first = ["client_id", "asin", "vc_status", "batch_date"]
    return stacked.select(*first, *[c for c in stacked.columns if c not in first])


def exclude_history(flagged: DataFrame, history: DataFrame) -> DataFrame:
    """Drop pool rows whose (client_id, asin) appears in the history.
    Exact matching; NULL keys never match (plain equi anti-join)."""
    keys = history.select(*HISTORY_KEYS)
    return flagged.join(keys, list(HISTORY_KEYS), "left_anti").select(*flagged.columns)


def top_share(flagged: DataFrame, share: float | Decimal = Decimal("0.95"),
              num_slices: int | None = None) -> DataFrame:
    """Per client, keep rows whose running sales stay within ``share`` of the
    client's total, plus every own item.

    Order: total_sales descending (NULL as 0), then asin, then track_item.
    threshold = round(total * share, 2), half-up, in decimal arithmetic.
    The running total is a ROWS frame, so tied rows do not share a total.
    """
    share_lit = F.lit(Decimal(str(share)))
    sales = F.coalesce(F.col("total_sales"), F.lit(Decimal("0.00")).cast(MONEY))
    rows = flagged.withColumn("total_sales", money(sales))
    order = [F.col("total_sales").desc(), F.col("asin").asc(), F.col("track_item").asc()]
    ran = running_sum(rows, ["client_id"], order, F.col("total_sales"),
                      out="_running", total_out="_client_total", num_slices=num_slices)
    threshold = F.round(F.col("_client_total") * share_lit, 2)
    return (ran.where((F.col("_running") <= threshold) | (F.col("vc_status") == OWN_ITEM))
            .select("client_id", "asin", "total_sales", "vc_status"))


def sort_pool(flagged: DataFrame, num_slices: int | None = None) -> DataFrame:
    """The pool with sort_rank 1..n: client ascending, sales descending with
    NULL last, then asin and track_item.  Numbered without a one-task sort."""
    order = [F.col("client_id").asc(), F.col("total_sales").desc_nulls_last(),
             F.col("asin").asc(), F.col("track_item").asc()]
    ranked = row_number(flagged, [], order, out="sort_rank", num_slices=num_slices)
    return ranked.select("sort_rank", "client_id", "track_item", "asin",
                         "total_sales", "vc_status")


def client_batch_summary(batch: DataFrame) -> DataFrame:
    """Per client of a priority batch: potential sales, item count, average."""
    agg = batch.groupBy("client_id").agg(
        money(F.sum("total_sales")).alias("potential_sales"),
        F.count(F.lit(1)).alias("priority_count"))
    return agg.withColumn(
        "avg_sales", (F.col("potential_sales").cast("double")
                      / F.col("priority_count").cast("double")))


def rank_clients(summary: DataFrame, run_date: str,
                 num_slices: int | None = None) -> DataFrame:
    """Clients numbered 1..n by average sales per item (descending), ties by
    client id; dated MM/dd/yyyy for the tracker."""
    order = [F.col("avg_sales").desc_nulls_last(), F.col("client_id").asc()]
    ranked = row_number(summary, [], order, out="priority_rank", num_slices=num_slices)
    return ranked.select(
        F.date_format(F.to_date(F.lit(run_date)), "MM/dd/yyyy").alias("date_assigned"),
        "client_id", "potential_sales", "priority_rank", "priority_count")


def share_label(share: float | Decimal) -> str:
    """'Top 95%' for 0.95: the share as a rounded whole percentage."""
    pct = (Decimal(str(share)) * 100).quantize(Decimal("1"), rounding="ROUND_HALF_UP")
    return f"Top {int(pct)}%"


def export_rows(batch: DataFrame, run_date: str, share: float | Decimal) -> DataFrame:
    """A priority batch as history rows: no sales, dated and labelled."""
    return batch.select(
        "client_id", "asin", "vc_status",
        F.to_date(F.lit(run_date)).alias("batch_date"),
        F.lit(share_label(share)).alias("sheet_name"))


def needs_review_backlog(accounts: DataFrame, catalog: DataFrame, sales: DataFrame) -> DataFrame:
    """Per client with needs-review listings: their count, distinct products,
    lifetime sales and the number still unsold (no non-zero sale)."""
    per_key = sales.groupBy("catalog_key").agg(
        F.sum(F.coalesce(F.col("sales"), F.lit(0))).alias("listing_sales"),
        F.max(F.when(F.col("sales").isNotNull() & (F.col("sales") != 0), F.lit(1))
              .otherwise(F.lit(0))).alias("sold"))
    listings = needs_review_listings(catalog).join(per_key, "catalog_key", "left")
    per_client = listings.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("asin").alias("products"),
        money(F.sum(F.coalesce(F.col("listing_sales"), F.lit(0)))).alias("total_sales"),
        F.count_if(F.coalesce(F.col("sold"), F.lit(0)) == 0).alias("unsold"))
    tlds = accounts.select(F.col("id").alias("client_id"), "tld")
    return (per_client.join(tlds, "client_id", "left")
            .select("client_id", "tld", "listings", "products", "total_sales", "unsold"))


def history_reassignments(history: DataFrame) -> DataFrame:
    """(client, product) pairs exported on two or more distinct batch dates."""
    return (history.where(F.col("client_id").isNotNull())
            .groupBy("client_id", "asin")
            .agg(F.countDistinct("batch_date").alias("batches"),
                 F.min("batch_date").alias("first_batch"),
                 F.max("batch_date").alias("last_batch"))
            .where(F.col("batches") >= 2))


def review_outcomes(history: DataFrame, catalog: DataFrame, sales: DataFrame) -> DataFrame:
    """Per past batch and client, what became of its items: still open (a listing
    needs review), unlisted, or decided, with the lifetime sales still open.

    Items without a client are left out; an item of two batches counts in both."""
    items = (history.where(F.col("client_id").isNotNull())
             .select("batch_date", *HISTORY_KEYS).distinct())
    waiting = F.coalesce(F.col("status").ilike(NEEDS_REVIEW_PATTERN), F.lit(False))
    listed = (catalog.join(items.select(*HISTORY_KEYS), list(HISTORY_KEYS), "left_semi")
              .select("catalog_key", *HISTORY_KEYS, waiting.alias("waiting"))
              .join(listing_totals(sales), "catalog_key", "left"))
    states = listed.groupBy(*HISTORY_KEYS).agg(
        F.max("waiting").alias("waiting"),
        F.sum(F.when(F.col("waiting"), F.col("listing_sales"))).alias("open_sales"))
    return (items.join(states, list(HISTORY_KEYS), "left").groupBy("batch_date", "client_id")
            .agg(F.count(F.lit(1)).alias("items"), F.count_if("waiting").alias("open"),
                 F.count_if(~F.col("waiting")).alias("decided"),
                 F.count_if(F.col("waiting").isNull()).alias("unlisted"),
                 money(F.coalesce(F.sum("open_sales"), F.lit(0))).alias("open_sales")))


def idle_client_items(catalog: DataFrame, sales: DataFrame, scope: DataFrame) -> DataFrame:
    """All needs-review products of the scoped clients whose review pool is empty
    because nothing sold, so that these clients get work too."""
    products = (needs_review_listings(catalog, scope)
                .join(listing_totals(sales), "catalog_key", "left")
                .groupBy("client_id", "asin", "track_item")
                .agg(F.countDistinct("catalog_key").alias("listings"),
                     money(F.sum(F.coalesce(F.col("listing_sales"), F.lit(0)))).alias("total_sales")))
    busy = products.where(keep_pool_group(F.col("track_item"), F.col("total_sales")))
    return products.join(busy.select("client_id").distinct(), "client_id", "left_anti")


def left_for_next_batch(remaining: DataFrame, batch: DataFrame) -> DataFrame:
    """Pool rows that a later batch can still hold: those of clients that this
    batch gave work to, less the products it gave.  The pool of any other client
    stays as it is, and would again give nothing."""
    planned = batch.select(F.col("client_id").alias("_client"), F.col("asin").alias("_asin"))
    same = (F.col("client_id") == F.col("_client")) & F.col("asin").eqNullSafe(F.col("_asin"))
    return (remaining.join(batch.select("client_id").distinct(), "client_id", "left_semi")
            .join(planned, same, "left_anti"))


def sales_quantiles(catalog: DataFrame, sales: DataFrame,
                    accuracy: int = 10000) -> DataFrame:
    """Per client: listing count and approximate p50 / p95 of listing lifetime
    sales.  percentile_approx merges per-task sketches, so a hot client is
    summarised in parallel; rank error is at most 1/accuracy of the count."""
    lifetimes = (catalog.select("catalog_key", "client_id")
                 .join(listing_totals(sales), "catalog_key", "left")
                 .withColumn("lifetime", money(F.coalesce(F.col("listing_sales"), F.lit(0)))))
    q = F.percentile_approx("lifetime", [0.5, 0.95], accuracy)
    return (lifetimes.groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("listings"), q.alias("_q"))
            .select("client_id", "listings",
                    money(F.col("_q")[0]).alias("p50"),
                    money(F.col("_q")[1]).alias("p95")))
