"""Market and tag analytics jobs over a folder of tables.

Each job takes ``(spark, root)`` and the request parameters; the ``*_SQL``
constants state the results for the example requests in DuckDB SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import markets as ops
from shelfwise.operators import competitors, series, tagging
from shelfwise.sources.tables import read_table


def eligible_clients(spark: SparkSession, root: str, tld: str) -> DataFrame:
    """Eligible client ids of one market."""
    return ops.eligible_clients(read_table(spark, root, "client_accounts"), tld)


def market_catalog(spark: SparkSession, root: str, tld: str) -> DataFrame:
    """(asin, client_id) listings of one market's active external clients."""
    return ops.market_catalog(read_table(spark, root, "client_accounts"),
                              read_table(spark, root, "catalog_listings"), tld)


def client_field(spark: SparkSession, root: str, field: str) -> DataFrame:
    """One account attribute for every client id in the catalog."""
    return ops.client_field(read_table(spark, root, "client_accounts"),
                            read_table(spark, root, "catalog_listings"), field)


def weekly_slice(spark: SparkSession, root: str, tld: str, wb: str, wb_end: str) -> DataFrame:
    """Facts of a market for the products its eligible catalog lists, in a
    week range.  The product list stays a DataFrame (semi-join)."""
    products = market_catalog(spark, root, tld).select("asin").distinct()
    return ops.weekly_slice(read_table(spark, root, "weekly_facts"), tld, products, wb, wb_end)


def trailing_weeks(spark: SparkSession, root: str, wb: str, weeks: int) -> DataFrame:
    """Fact rows in the trailing window of ``weeks`` weeks ending at ``wb``."""
    return ops.trailing_weeks(read_table(spark, root, "weekly_facts"), wb, weeks)


def validate_values(spark: SparkSession, root: str, tags: Sequence[str] = (),
                    tlds: Sequence[str] = (), dates: Sequence[str] = ()) -> DataFrame:
    """Violations among requested tags, markets and dates."""
    return ops.validate_values(read_table(spark, root, "product_tags"), tags, tlds, dates)


def any_tag(spark: SparkSession, root: str, tags: Sequence[str], tld: str, wb: str,
            weeks: int = 1) -> DataFrame:
    """Facts of products with at least one requested tag."""
    return ops.any_tag(read_table(spark, root, "weekly_facts"),
                       read_table(spark, root, "product_tags"), tags, tld, wb, weeks)


def all_tags(spark: SparkSession, root: str, tags: Sequence[str], tld: str, wb: str,
             weeks: int = 1) -> DataFrame:
    """Facts of products with every requested tag."""
    return ops.all_tags(read_table(spark, root, "weekly_facts"),
                        read_table(spark, root, "product_tags"), tags, tld, wb, weeks)


def tag_comparison(spark: SparkSession, root: str, tags: Sequence[str], tld: str, wb: str,
                   weeks: int = 1) -> DataFrame:
    """Weekly sales per tag combination."""
    return ops.tag_comparison(read_table(spark, root, "weekly_facts"),
                              read_table(spark, root, "product_tags"), tags, tld, wb, weeks)


def tag_market_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Weekly sales per tag and market, all at once."""
    return ops.tag_market_matrix(read_table(spark, root, "weekly_facts"),
                                 read_table(spark, root, "product_tags"))


def latest_weekly_facts(spark: SparkSession, root: str) -> DataFrame:
    """One current row per product, market and week."""
    return ops.latest_weekly_facts(read_table(spark, root, "weekly_facts"))


def weekly_market_totals(spark: SparkSession, root: str) -> DataFrame:
    """Weekly totals per market over the current facts."""
    return ops.weekly_market_totals(latest_weekly_facts(spark, root))


def facts_as_known(spark: SparkSession, root: str, dates: Sequence[str]) -> DataFrame:
    """Weekly totals per market as they were known on each of ``dates``."""
    return ops.facts_as_known(read_table(spark, root, "weekly_facts"), dates)


def sales_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Weeks in which a product's sales moved to a lasting new level."""
    return series.sales_breaks(latest_weekly_facts(spark, root))


def forecast_weekly_sales(spark: SparkSession, root: str, last_week: str, weeks: int = 8) -> DataFrame:
    """Expected weekly sales per product and market after ``last_week``."""
    return series.forecast_weekly_sales(latest_weekly_facts(spark, root), last_week, weeks)


def tag_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which tags go together in each market."""
    return tagging.tag_rules(read_table(spark, root, "product_tags"))


def client_weekly_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekly sales of each client's catalogue in its market, with its market share."""
    return ops.client_weekly_report(read_table(spark, root, "client_accounts"),
                                    read_table(spark, root, "catalog_listings"),
                                    read_table(spark, root, "weekly_facts"))


def competing_products(spark: SparkSession, root: str, last_week: str) -> DataFrame:
    """For each tagged product of a client, the five most similar products of others in
    its market, with their sales in the year up to ``last_week``."""
    listed = ops.client_products(read_table(spark, root, "client_accounts"),
                                 read_table(spark, root, "catalog_listings"))
    return competitors.competing_products(listed, read_table(spark, root, "product_tags"),
                                          ops.product_sales(read_table(spark, root, "weekly_facts"), last_week))


def approx_tag_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products per tag and market."""
    return ops.approx_tag_reach(read_table(spark, root, "product_tags"))


# --- Expected results as SQL (DuckDB), for the example requests --------------------------

ELIGIBLE_CLIENTS_COM_SQL = """
SELECT id FROM client_accounts
WHERE tld = 'com' AND client_active = 1 AND internal_client <> 1 AND deleted_at IS NULL
  AND id NOT IN (527, 553, 555) AND client_type_id <> 10"""

_MARKET_CATALOG_COM = """
SELECT c.asin, c.client_id FROM catalog_listings c
WHERE c.client_id IN (SELECT id FROM client_accounts
                      WHERE tld = 'com' AND client_active = 1 AND internal_client <> 1
                        AND deleted_at IS NULL)"""

MARKET_CATALOG_COM_SQL = _MARKET_CATALOG_COM

CLIENT_FIELD_TLD_SQL = """
SELECT d.client_id, CAST(a.tld AS VARCHAR) AS value
FROM (SELECT DISTINCT client_id FROM catalog_listings) d
LEFT JOIN client_accounts a ON a.id = d.client_id"""

WEEKLY_SLICE_SQL = f"""
SELECT * FROM weekly_facts
WHERE tld = 'com' AND week_beginning BETWEEN DATE '2021-01-04' AND DATE '2021-06-28'
  AND asin IN (SELECT asin FROM ({_MARKET_CATALOG_COM}))"""

TRAILING_WEEKS_SQL = """
SELECT * FROM weekly_facts
WHERE week_beginning BETWEEN DATE '2022-04-04' AND DATE '2022-06-27'"""

VALIDATE_VALUES_SQL = """
WITH asked(kind, value) AS (VALUES
    ('tag', 'red'), ('tag', 'widget'), ('tag', 'Red'), ('tag', 'nosuchtag'),
    ('tld', 'com'), ('tld', 'uk'), ('tld', 'COM'),
    ('date', '2021-3-1'), ('date', '2021-02-30'), ('date', '2022-06-27'), ('date', 'June 1'))
SELECT DISTINCT kind, value FROM asked
WHERE (kind = 'tag' AND value NOT IN (SELECT tag FROM product_tags WHERE tag IS NOT NULL))
   OR (kind = 'tld' AND value NOT IN ('com', 'couk', 'cojp', 'ca', 'es', 'it', 'fr', 'de', 'mx'))
   OR (kind = 'date' AND (NOT regexp_full_match(value, '\\d{4}-\\d{1,2}-\\d{1,2}')
                          OR try_strptime(value, '%Y-%m-%d') IS NULL))"""

_TAG_WINDOW = """
    tld = 'com' AND week_beginning BETWEEN DATE '2022-06-27' - INTERVAL 175 DAY
                                       AND DATE '2022-06-27'"""

ANY_TAG_SQL = f"""
SELECT * FROM weekly_facts
WHERE {_TAG_WINDOW}
  AND asin IN (SELECT asin FROM product_tags WHERE tld = 'com' AND tag IN ('red', 'widget'))"""

ALL_TAGS_SQL = f"""
SELECT * FROM weekly_facts
WHERE {_TAG_WINDOW}
  AND asin IN (SELECT asin FROM product_tags WHERE tld = 'com' AND tag IN ('red', 'widget')
               GROUP BY asin HAVING COUNT(DISTINCT tag) = 2)"""

TAG_COMPARISON_SQL = f"""
WITH labels AS (
    SELECT asin, string_agg(tag, '|' ORDER BY tag) AS tag_label
    FROM (SELECT DISTINCT asin, tag FROM product_tags
          WHERE tld = 'com' AND tag IN ('red', 'widget'))
    GROUP BY asin)
SELECT l.tag_label, f.week_beginning,
       CAST(SUM(f.sales_1p) AS DECIMAL(18,2)) AS sales_1p,
       CAST(SUM(f.sales_3p) AS DECIMAL(18,2)) AS sales_3p,
       COUNT(*) AS row_count
FROM weekly_facts f JOIN labels l ON f.asin = l.asin
WHERE {_TAG_WINDOW.replace('tld', 'f.tld').replace('week_beginning', 'f.week_beginning')}
GROUP BY l.tag_label, f.week_beginning"""

TAG_MARKET_MATRIX_SQL = """
WITH tags AS (SELECT DISTINCT asin, tld, tag FROM product_tags WHERE tag IS NOT NULL)
SELECT f.tld, t.tag, f.week_beginning, COUNT(DISTINCT f.asin) AS products,
       CAST(SUM(f.sales_1p) AS DECIMAL(18,2)) AS sales_1p,
       CAST(SUM(f.sales_3p) AS DECIMAL(18,2)) AS sales_3p,
       COUNT(*) AS rows
FROM weekly_facts f JOIN tags t ON f.asin = t.asin AND f.tld = t.tld
GROUP BY f.tld, t.tag, f.week_beginning"""

LATEST_WEEKLY_FACTS_SQL = """
SELECT asin, tld, week_beginning, sales_1p, sales_3p, units_1p, units_3p, glance_views,
       loaded_at
FROM (SELECT f.* REPLACE (lower(tld) AS tld),
             ROW_NUMBER() OVER (PARTITION BY asin, lower(tld), week_beginning
                                ORDER BY loaded_at DESC, sales_1p DESC NULLS LAST,
                                         sales_3p DESC NULLS LAST, units_1p DESC NULLS LAST,
                                         units_3p DESC NULLS LAST,
                                         glance_views DESC NULLS LAST) AS rn
      FROM weekly_facts f)
WHERE rn = 1"""

WEEKLY_MARKET_TOTALS_SQL = f"""
SELECT tld, week_beginning, COUNT(DISTINCT asin) AS products,
       CAST(SUM(sales_1p) AS DECIMAL(18,2)) AS sales_1p,
       CAST(SUM(sales_3p) AS DECIMAL(18,2)) AS sales_3p,
       CAST(SUM(units_1p) AS BIGINT) AS units_1p, CAST(SUM(units_3p) AS BIGINT) AS units_3p,
       CAST(SUM(glance_views) AS BIGINT) AS glance_views
FROM ({LATEST_WEEKLY_FACTS_SQL})
GROUP BY tld, week_beginning"""

CLIENT_WEEKLY_REPORT_SQL = f"""
WITH products AS (
    SELECT DISTINCT c.client_id, lower(a.tld) AS tld, c.asin
    FROM catalog_listings c JOIN client_accounts a ON a.id = c.client_id
    WHERE a.client_active = 1 AND a.internal_client <> 1 AND a.deleted_at IS NULL),
sold AS (
    SELECT p.client_id, f.week_beginning, f.tld, COUNT(*) AS products,
           CAST(SUM(f.sales_1p) AS DECIMAL(18,2)) AS sales_1p,
           CAST(SUM(f.sales_3p) AS DECIMAL(18,2)) AS sales_3p,
           CAST(SUM(f.units_1p) AS BIGINT) AS units_1p, CAST(SUM(f.units_3p) AS BIGINT) AS units_3p,
           CAST(SUM(f.glance_views) AS BIGINT) AS glance_views
    FROM products p JOIN ({LATEST_WEEKLY_FACTS_SQL}) f ON f.asin = p.asin AND f.tld = p.tld
    GROUP BY p.client_id, f.week_beginning, f.tld)
SELECT s.*, CAST(COALESCE(s.sales_1p, 0) + COALESCE(s.sales_3p, 0) AS DOUBLE)
            / NULLIF(CAST(COALESCE(m.sales_1p, 0) + COALESCE(m.sales_3p, 0) AS DOUBLE), 0)
FROM sold s JOIN ({WEEKLY_MARKET_TOTALS_SQL}) m
  ON m.tld = s.tld AND m.week_beginning = s.week_beginning"""


FACTS_AS_KNOWN_SQL = """
WITH dates AS (SELECT CAST(unnest(generate_series(DATE '2019-04-01', DATE '2023-07-01', INTERVAL 3 MONTH)) AS DATE)
                      AS as_of),
latest AS (SELECT as_of, f.* REPLACE (lower(tld) AS tld),
                  ROW_NUMBER() OVER (PARTITION BY as_of, asin, lower(tld), week_beginning
                                     ORDER BY loaded_at DESC, sales_1p DESC NULLS LAST, sales_3p DESC NULLS LAST,
                                              units_1p DESC NULLS LAST, units_3p DESC NULLS LAST,
                                              glance_views DESC NULLS LAST) AS rn
           FROM weekly_facts f JOIN dates ON f.loaded_at < as_of)
SELECT as_of, tld, week_beginning, COUNT(*) AS products, CAST(SUM(sales_1p) AS DECIMAL(18,2)) AS sales_1p,
       CAST(SUM(sales_3p) AS DECIMAL(18,2)) AS sales_3p, CAST(SUM(units_1p) AS BIGINT) AS units_1p,
       CAST(SUM(units_3p) AS BIGINT) AS units_3p, CAST(SUM(glance_views) AS BIGINT) AS glance_views
FROM latest WHERE rn = 1 GROUP BY as_of, tld, week_beginning"""

COMPETING_PRODUCTS_SQL = f"""
WITH listed AS (
    SELECT DISTINCT c.client_id, lower(a.tld) AS tld, c.asin
    FROM catalog_listings c JOIN client_accounts a ON a.id = c.client_id
    WHERE a.client_active = 1 AND a.internal_client <> 1 AND a.deleted_at IS NULL),
tags AS (SELECT DISTINCT lower(tld) AS tld, asin, tag FROM product_tags WHERE tag IS NOT NULL),
sizes AS (SELECT tld, asin, COUNT(*) AS n FROM tags GROUP BY tld, asin),
alike AS (
    SELECT tld, asin, competitor, common / (a.n + b.n - common) AS likeness
    FROM (SELECT a.tld, a.asin, b.asin AS competitor, COUNT(*) AS common
          FROM tags a JOIN tags b ON a.tld = b.tld AND a.tag = b.tag GROUP BY ALL)
    JOIN sizes a USING (tld, asin) JOIN sizes b ON b.tld = a.tld AND b.asin = competitor
    WHERE common / (a.n + b.n - common) >= 0.5),
sold AS (
    SELECT tld, asin, SUM(COALESCE(sales_1p, 0) + COALESCE(sales_3p, 0)) AS sales
    FROM ({LATEST_WEEKLY_FACTS_SQL}) WHERE week_beginning BETWEEN DATE '2022-01-03' AND DATE '2022-12-26'
    GROUP BY tld, asin),
placed AS (
    SELECT l.client_id, l.tld, l.asin, competitor, likeness,
           CAST(COALESCE(s.sales, 0) AS DECIMAL(18,2)) AS sales,
           ROW_NUMBER() OVER (PARTITION BY l.client_id, l.tld, l.asin
                              ORDER BY likeness DESC, COALESCE(s.sales, 0) DESC, competitor) AS place
    FROM listed l JOIN alike USING (tld, asin)
    LEFT JOIN sold s ON s.tld = l.tld AND s.asin = competitor
    WHERE NOT EXISTS (FROM listed o WHERE o.client_id = l.client_id AND o.asin = competitor))
SELECT client_id, tld, asin, place, competitor, likeness, sales FROM placed WHERE place <= 5"""
