"""Table query jobs over a folder of tables: the select builder and SQL batches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources import loading
from shelfwise.sources.tables import read_table

TABLES = ("client_accounts", "client_sheet", "catalog_listings", "listing_sales",
          "review_history", "weekly_facts", "product_tags", "crawl_pages", "image_blobs",
          "site_ledger")

# A batch of keyed queries whose results all have (label, n): listings per
# client market, and the number of deleted accounts.
MARKET_COUNT_QUERIES = {
    "Q1": """SELECT a.tld AS label, COUNT(*) AS n
             FROM catalog_listings c LEFT JOIN client_accounts a ON a.id = c.client_id
             GROUP BY a.tld""",
    "Q2": ("""SELECT CAST(NULL AS STRING) AS label, COUNT(*) AS n FROM client_accounts
              WHERE deleted_at IS NOT NULL AND id >= :min_id""", {"min_id": 0}),
}


def register_tables(spark: SparkSession, root: str, names: Sequence[str] = TABLES) -> None:
    """Expose the tables of ``root`` as temporary views under their names."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def select_query(spark: SparkSession, root: str, table: str, columns: Sequence[str] = ("*",),
                 where: Sequence[str] | None = None, group_by: Sequence[str] | None = None,
                 having: Sequence[str] | None = None, limit: int | None = None) -> DataFrame:
    """A single-table select over one table of ``root``."""
    return loading.select_query(read_table(spark, root, table), columns, where, group_by,
                                having, limit)


def read_sql(spark: SparkSession, root: str,
             queries: Mapping[str, str | tuple[str, dict]] = MARKET_COUNT_QUERIES) -> DataFrame:
    """Run a batch of parameterised queries over the tables of ``root`` and
    return every result row keyed by its query name: (query, label, n)."""
    register_tables(spark, root)
    results = loading.run_queries(spark, queries)
    out = None
    for name, df in results.items():
        keyed = df.select(F.lit(name).alias("query"), F.col("label").cast("string"),
                          F.col("n").cast("long"))
        out = keyed if out is None else out.unionByName(keyed)
    return out


SELECT_QUERY_EXAMPLE = {
    "table": "catalog_listings",
    "columns": ["client_id", "count(*) AS listings"],
    "where": ["status = 'Tracked' OR status = 'Not Tracked'", "client_id < 600"],
    "group_by": ["client_id"],
    "having": ["count(*) > 5"],
}

SELECT_QUERY_EXAMPLE_SQL = """
SELECT client_id, COUNT(*) AS listings FROM catalog_listings
WHERE (status = 'Tracked' OR status = 'Not Tracked') AND (client_id < 600)
GROUP BY client_id HAVING COUNT(*) > 5"""

READ_SQL_SQL = """
SELECT 'Q1' AS query, a.tld AS label, COUNT(*) AS n
FROM catalog_listings c LEFT JOIN client_accounts a ON a.id = c.client_id GROUP BY a.tld
UNION ALL
SELECT 'Q2', NULL, COUNT(*) FROM client_accounts WHERE deleted_at IS NOT NULL"""
