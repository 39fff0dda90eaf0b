"""Prioritisation jobs over a folder of tables.

Each job takes ``(spark, root)`` plus keyword parameters and returns a lazy
DataFrame (sinks write first and return what they read back).  The ``*_SQL``
constants state the same results in DuckDB SQL over the tables registered as
views under their names; the tests compare the two.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import prioritise as ops
from shelfwise.session import new_run_dir
from shelfwise.sources import exports
from shelfwise.sources.storage import materialize
from shelfwise.sources.tables import read_table

DEFAULT_SHARE = Decimal("0.95")


def _scope(spark: SparkSession, root: str, only=(), exclude=()) -> DataFrame:
    sheet = read_table(spark, root, "client_sheet")
    return ops.scope_clients(ops.active_clients(sheet), only=only, exclude=exclude)


def _flagged(spark: SparkSession, root: str, only=(), exclude=()) -> DataFrame:
    catalog = read_table(spark, root, "catalog_listings")
    sales = read_table(spark, root, "listing_sales")
    pool = ops.review_pool(catalog, sales, _scope(spark, root, only, exclude))
    return ops.flag_own_items(pool)


def _history(spark: SparkSession, root: str, export_root: str | None = None,
             run_date: str | None = None) -> DataFrame:
    batches = [read_table(spark, root, "review_history")]
    if export_root:
        past = exports.read_exports(spark, export_root)
        if run_date:
            past = past.where(F.col("batch_date") != F.to_date(F.lit(run_date)))
        batches.append(past)
    return ops.union_history(batches, spark)


def active_clients(spark: SparkSession, root: str) -> DataFrame:
    """Distinct client ids whose sheet status is exactly an active value."""
    return ops.active_clients(read_table(spark, root, "client_sheet"))


def scope_clients(spark: SparkSession, root: str, only=(), exclude=()) -> DataFrame:
    """The client scope after the only-list and exclude-list."""
    return _scope(spark, root, only, exclude)


def catalog_sales(spark: SparkSession, root: str, only=(), exclude=()) -> DataFrame:
    """Needs-review listings of the scope joined to each of their sales rows."""
    return ops.catalog_sales(read_table(spark, root, "catalog_listings"),
                             read_table(spark, root, "listing_sales"),
                             _scope(spark, root, only, exclude))


def review_pool(spark: SparkSession, root: str, only=(), exclude=()) -> DataFrame:
    """Lifetime sales per scoped client, product and needs-review status."""
    return ops.review_pool(read_table(spark, root, "catalog_listings"),
                           read_table(spark, root, "listing_sales"),
                           _scope(spark, root, only, exclude))


def flag_own_items(spark: SparkSession, root: str, only=(), exclude=()) -> DataFrame:
    """The review pool with the own-item flag."""
    return _flagged(spark, root, only, exclude)


def union_history(spark: SparkSession, root: str) -> DataFrame:
    """Every past batch stacked into one exclusion history."""
    return _history(spark, root)


def exclude_history(spark: SparkSession, root: str) -> DataFrame:
    """The flagged pool less every pair assigned in a past batch."""
    return ops.exclude_history(_flagged(spark, root), _history(spark, root))


def top_share(spark: SparkSession, root: str, share=DEFAULT_SHARE) -> DataFrame:
    """The share cut over the flagged pool (no history exclusion)."""
    return ops.top_share(_flagged(spark, root), share)


def sort_pool(spark: SparkSession, root: str) -> DataFrame:
    """The flagged pool with an explicit global sort rank."""
    return ops.sort_pool(_flagged(spark, root))


def priority_batch(spark: SparkSession, root: str, share=DEFAULT_SHARE, only=(), exclude=(),
                   export_root: str | None = None, run_date: str | None = None) -> DataFrame:
    """Pool of the scope, flagged, less history, cut at the share (lazy)."""
    flagged = _flagged(spark, root, only, exclude)
    remaining = ops.exclude_history(flagged, _history(spark, root, export_root, run_date))
    return ops.top_share(remaining, share)


def priority_items(spark: SparkSession, root: str, run_date: str, share=DEFAULT_SHARE,
                   only=(), exclude=(), export_root: str | None = None,
                   tracker_path: str | None = None) -> DataFrame:
    """End-to-end priority batch.

    Scopes the clients (an empty scope is an error), builds and flags the
    pool, removes every pair of past batches (the history table plus earlier
    exports under ``export_root``), cuts at the share, writes the batch once
    to the run folder, exports it without sales for ``run_date`` (replacing
    an earlier export of that date) and, when ``tracker_path`` is given,
    appends the ranked clients to the tracker.  Returns the batch rows.
    """
    run_dir = new_run_dir(spark, "priority_items")
    export_root = export_root or f"{run_dir}/exports"
    batch = priority_batch(spark, root, share, only, exclude, export_root, run_date)
    batch = materialize(batch, f"{run_dir}/batch")
    exports.write_export(ops.export_rows(batch, run_date, share), export_root, run_date)
    if tracker_path:
        ranked = ops.rank_clients(ops.client_batch_summary(batch), run_date)
        exports.append_tracker(ranked, tracker_path)
    return batch


def client_batch_summary(spark: SparkSession, root: str, share=DEFAULT_SHARE) -> DataFrame:
    """Per client of the priority batch: potential sales, count, average."""
    return ops.client_batch_summary(priority_batch(spark, root, share))


def rank_clients(spark: SparkSession, root: str, run_date: str,
                 share=DEFAULT_SHARE) -> DataFrame:
    """Clients of the priority batch ranked for the review tracker."""
    return ops.rank_clients(ops.client_batch_summary(priority_batch(spark, root, share)),
                            run_date)


def export_priority_items(spark: SparkSession, root: str, run_date: str,
                          share=DEFAULT_SHARE, export_root: str | None = None) -> DataFrame:
    """Write the priority batch as a dated history batch and read it back."""
    export_root = export_root or f"{new_run_dir(spark, 'export')}/exports"
    batch = priority_batch(spark, root, share)
    exports.write_export(ops.export_rows(batch, run_date, share), export_root, run_date)
    return (exports.read_exports(spark, export_root)
            .where(F.col("batch_date") == F.to_date(F.lit(run_date)))
            .select("client_id", "asin", "vc_status", "batch_date", "sheet_name"))


def snapshot_or_compute(spark: SparkSession, root: str, run_date: str,
                        snapshot_root: str | None = None) -> DataFrame:
    """The review pool saved for ``run_date``, computed and saved if absent.

    A saved snapshot is returned unchanged even if the sources changed since.
    """
    snapshot_root = snapshot_root or f"{new_run_dir(spark, 'snapshots')}"
    path = exports.snapshot_path(snapshot_root, run_date)
    if not exports.snapshot_exists(spark, snapshot_root, run_date):
        review_pool(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.schema(exports.POOL_SCHEMA).parquet(path)


def needs_review_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per client, the size and value of the needs-review backlog."""
    return ops.needs_review_backlog(read_table(spark, root, "client_accounts"),
                                    read_table(spark, root, "catalog_listings"),
                                    read_table(spark, root, "listing_sales"))


def history_reassignments(spark: SparkSession, root: str) -> DataFrame:
    """Pairs exported in more than one past batch."""
    return ops.history_reassignments(read_table(spark, root, "review_history"))


def review_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per past batch and client: items decided, still open and no longer listed."""
    return ops.review_outcomes(read_table(spark, root, "review_history"),
                               read_table(spark, root, "catalog_listings"),
                               read_table(spark, root, "listing_sales"))


def idle_client_items(spark: SparkSession, root: str) -> DataFrame:
    """Needs-review products of active clients that have nothing in the review pool."""
    return ops.idle_client_items(read_table(spark, root, "catalog_listings"),
                                 read_table(spark, root, "listing_sales"),
                                 ops.active_clients(read_table(spark, root, "client_sheet")))


def plan_review_batches(spark: SparkSession, root: str, share=DEFAULT_SHARE) -> DataFrame:
    """All coming priority batches, numbered from 1: each is cut from what the ones
    before it left, until one is empty.  Nothing is exported.

    Every batch takes at least the best seller of each client still in the plan, and
    usually all but a twentieth of its sales, so a few rounds suffice."""
    folder = new_run_dir(spark, "batch_plan")
    pool = ops.exclude_history(_flagged(spark, root), _history(spark, root))
    number = 1
    while True:
        pool = materialize(pool, f"{folder}/pools/{number}")
        batch = materialize(ops.top_share(pool, share), f"{folder}/batches/batch_no={number}")
        if batch.isEmpty():
            break
        pool = ops.left_for_next_batch(pool, batch)
        number += 1
    columns = "client_id long, asin string, total_sales decimal(18,2), vc_status string"
    return (spark.read.schema(f"{columns}, batch_no int").parquet(f"{folder}/batches")
            .select("batch_no", "client_id", "asin", "total_sales", "vc_status"))


def approx_sales_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of listing lifetime sales."""
    return ops.sales_quantiles(read_table(spark, root, "catalog_listings"),
                               read_table(spark, root, "listing_sales"))


# --- Expected results as SQL (DuckDB) ---------------------------------------------------

_ACTIVE_CTE = """active AS (
    SELECT DISTINCT client_id FROM client_sheet
    WHERE status IN ('Active', 'Active - OCR to Send to Client First'))"""

_FLAGGED_CTES = _ACTIVE_CTE + """,
listings AS (
    SELECT c.catalog_key, c.client_id, c.asin, c.status AS track_item
    FROM catalog_listings c JOIN active a ON c.client_id = a.client_id
    WHERE c.status ILIKE '%need%review%'),
pool AS (
    SELECT l.client_id, l.track_item, l.asin,
           CAST(SUM(COALESCE(s.sales, 0)) AS DECIMAL(18,2)) AS total_sales
    FROM listings l LEFT JOIN listing_sales s ON l.catalog_key = s.catalog_key
    GROUP BY l.client_id, l.track_item, l.asin
    HAVING SUM(COALESCE(s.sales, 0)) > 0
        OR lower(l.track_item) = lower('Needs Review - Sales Report')
        OR l.track_item ILIKE '%vendor%central%'),
flagged AS (
    SELECT client_id, track_item, asin, total_sales,
           CASE WHEN contains(lower(track_item), 'sales report')
                  OR contains(lower(track_item), 'vendor central')
                THEN 'OWN ITEM' ELSE '' END AS vc_status
    FROM pool)"""

_REMAINING_CTE = """,
remaining AS (
    SELECT f.* FROM flagged f
    WHERE NOT EXISTS (SELECT 1 FROM review_history h
                      WHERE h.client_id = f.client_id AND h.asin = f.asin))"""


def _cut_cte(source: str, share: str = "0.95") -> str:
    return f""",
ran AS (
    SELECT *, SUM(total_sales) OVER (PARTITION BY client_id
                  ORDER BY total_sales DESC, asin, track_item
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           SUM(total_sales) OVER (PARTITION BY client_id) AS client_total
    FROM {source}),
kept AS (
    SELECT client_id, asin, total_sales, vc_status FROM ran
    WHERE running <= ROUND(client_total * {share}, 2) OR vc_status = 'OWN ITEM')"""


_SUMMARY_CTE = """,
summary AS (
    SELECT client_id, CAST(SUM(total_sales) AS DECIMAL(18,2)) AS potential_sales,
           COUNT(*) AS priority_count,
           CAST(SUM(total_sales) AS DOUBLE) / COUNT(*) AS avg_sales
    FROM kept GROUP BY client_id)"""

ACTIVE_CLIENTS_SQL = f"WITH {_ACTIVE_CTE} SELECT client_id FROM active"

SCOPE_CLIENTS_SQL = (f"WITH {_ACTIVE_CTE} SELECT client_id FROM active "
                     "WHERE client_id NOT IN (512, 600)")

CATALOG_SALES_SQL = f"""WITH {_FLAGGED_CTES}
SELECT l.catalog_key, l.client_id, l.asin, l.track_item, s.period_month, s.sales
FROM listings l LEFT JOIN listing_sales s ON l.catalog_key = s.catalog_key"""

REVIEW_POOL_SQL = f"WITH {_FLAGGED_CTES} SELECT client_id, track_item, asin, total_sales FROM pool"

FLAG_OWN_ITEMS_SQL = f"WITH {_FLAGGED_CTES} SELECT * FROM flagged"

UNION_HISTORY_SQL = """SELECT client_id, asin, vc_status, batch_date, sheet_name, reviewer
FROM review_history"""

EXCLUDE_HISTORY_SQL = f"WITH {_FLAGGED_CTES}{_REMAINING_CTE} SELECT * FROM remaining"

TOP_SHARE_SQL = f"WITH {_FLAGGED_CTES}{_cut_cte('flagged')} SELECT * FROM kept"

SORT_POOL_SQL = f"""WITH {_FLAGGED_CTES}
SELECT ROW_NUMBER() OVER (ORDER BY client_id, total_sales DESC NULLS LAST, asin, track_item)
           AS sort_rank,
       client_id, track_item, asin, total_sales, vc_status
FROM flagged"""

PRIORITY_ITEMS_SQL = (f"WITH {_FLAGGED_CTES}{_REMAINING_CTE}{_cut_cte('remaining')} "
                      "SELECT * FROM kept")

CLIENT_BATCH_SUMMARY_SQL = (f"WITH {_FLAGGED_CTES}{_REMAINING_CTE}{_cut_cte('remaining')}"
                            f"{_SUMMARY_CTE} SELECT * FROM summary")

RANK_CLIENTS_SQL = (f"WITH {_FLAGGED_CTES}{_REMAINING_CTE}{_cut_cte('remaining')}{_SUMMARY_CTE}"
                    """
SELECT '01/09/2023' AS date_assigned, client_id, potential_sales,
       ROW_NUMBER() OVER (ORDER BY avg_sales DESC, client_id) AS priority_rank,
       priority_count
FROM summary""")

EXPORT_PRIORITY_ITEMS_SQL = (f"WITH {_FLAGGED_CTES}{_REMAINING_CTE}{_cut_cte('remaining')}"
                             """
SELECT client_id, asin, vc_status, DATE '2023-01-09' AS batch_date, 'Top 95%' AS sheet_name
FROM kept""")

SNAPSHOT_OR_COMPUTE_SQL = REVIEW_POOL_SQL

NEEDS_REVIEW_BACKLOG_SQL = """
WITH per_key AS (
    SELECT catalog_key, SUM(COALESCE(sales, 0)) AS listing_sales,
           MAX(CASE WHEN sales IS NOT NULL AND sales <> 0 THEN 1 ELSE 0 END) AS sold
    FROM listing_sales GROUP BY catalog_key),
nr AS (
    SELECT c.client_id, c.asin, p.listing_sales, p.sold
    FROM catalog_listings c LEFT JOIN per_key p ON c.catalog_key = p.catalog_key
    WHERE c.status ILIKE '%need%review%'),
per_client AS (
    SELECT client_id, COUNT(*) AS listings, COUNT(DISTINCT asin) AS products,
           CAST(SUM(COALESCE(listing_sales, 0)) AS DECIMAL(18,2)) AS total_sales,
           COUNT(*) FILTER (WHERE COALESCE(sold, 0) = 0) AS unsold
    FROM nr GROUP BY client_id)
SELECT p.client_id, a.tld, p.listings, p.products, p.total_sales, p.unsold
FROM per_client p LEFT JOIN client_accounts a ON a.id = p.client_id"""

HISTORY_REASSIGNMENTS_SQL = """
SELECT client_id, asin, COUNT(DISTINCT batch_date) AS batches,
       MIN(batch_date) AS first_batch, MAX(batch_date) AS last_batch
FROM review_history WHERE client_id IS NOT NULL
GROUP BY client_id, asin HAVING COUNT(DISTINCT batch_date) >= 2"""

REVIEW_OUTCOMES_SQL = """
WITH items AS (
    SELECT DISTINCT batch_date, client_id, asin FROM review_history WHERE client_id IS NOT NULL),
totals AS (SELECT catalog_key, SUM(sales) AS sales FROM listing_sales GROUP BY catalog_key),
states AS (
    SELECT c.client_id, c.asin, bool_or(COALESCE(c.status ILIKE '%need%review%', false)) AS waiting,
           SUM(t.sales) FILTER (WHERE c.status ILIKE '%need%review%') AS sales
    FROM catalog_listings c LEFT JOIN totals t ON t.catalog_key = c.catalog_key
    GROUP BY c.client_id, c.asin)
SELECT i.batch_date, i.client_id, COUNT(*) AS items, COUNT(*) FILTER (WHERE s.waiting) AS open,
       COUNT(*) FILTER (WHERE NOT s.waiting) AS decided,
       COUNT(*) FILTER (WHERE s.waiting IS NULL) AS unlisted,
       CAST(COALESCE(SUM(s.sales), 0) AS DECIMAL(18,2)) AS open_sales
FROM items i LEFT JOIN states s ON s.client_id = i.client_id AND s.asin = i.asin
GROUP BY i.batch_date, i.client_id"""

IDLE_CLIENT_ITEMS_SQL = f"""WITH {_FLAGGED_CTES}
SELECT l.client_id, l.asin, l.track_item, COUNT(DISTINCT l.catalog_key) AS listings,
       CAST(SUM(COALESCE(s.sales, 0)) AS DECIMAL(18,2)) AS total_sales
FROM listings l LEFT JOIN listing_sales s ON l.catalog_key = s.catalog_key
WHERE l.client_id NOT IN (SELECT client_id FROM pool)
GROUP BY l.client_id, l.asin, l.track_item"""
