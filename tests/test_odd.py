"""The jobs with SQL statements of their results, over the small tables with nulls, repeated
rows and repeated keys."""

from __future__ import annotations

import pytest

from shelfwise.plans import crawl, markets, prioritise, tables
from tests.helpers import assert_same, data_root

ODD = data_root("odd")
TAGS = {"tags": ["red", "widget"], "tld": "com", "wb": "2022-06-27", "weeks": 208}

CASES = [
    (prioritise.active_clients, {}, prioritise.ACTIVE_CLIENTS_SQL),
    (prioritise.catalog_sales, {}, prioritise.CATALOG_SALES_SQL),
    (prioritise.review_pool, {}, prioritise.REVIEW_POOL_SQL),
    (prioritise.exclude_history, {}, prioritise.EXCLUDE_HISTORY_SQL),
    (prioritise.top_share, {}, prioritise.TOP_SHARE_SQL),
    (prioritise.sort_pool, {}, prioritise.SORT_POOL_SQL),
    (prioritise.rank_clients, {"run_date": "2023-01-09"}, prioritise.RANK_CLIENTS_SQL),
    (prioritise.needs_review_backlog, {}, prioritise.NEEDS_REVIEW_BACKLOG_SQL),
    (prioritise.history_reassignments, {}, prioritise.HISTORY_REASSIGNMENTS_SQL),
    (prioritise.review_outcomes, {}, prioritise.REVIEW_OUTCOMES_SQL),
    (prioritise.idle_client_items, {}, prioritise.IDLE_CLIENT_ITEMS_SQL),
    (markets.client_weekly_report, {}, markets.CLIENT_WEEKLY_REPORT_SQL),
    (markets.eligible_clients, {"tld": "com"}, markets.ELIGIBLE_CLIENTS_COM_SQL),
    (markets.client_field, {"field": "tld"}, markets.CLIENT_FIELD_TLD_SQL),
    (markets.tag_market_matrix, {}, markets.TAG_MARKET_MATRIX_SQL),
    (markets.latest_weekly_facts, {}, markets.LATEST_WEEKLY_FACTS_SQL),
    (markets.weekly_market_totals, {}, markets.WEEKLY_MARKET_TOTALS_SQL),
    (markets.any_tag, TAGS, markets.ANY_TAG_SQL.replace("175 DAY", "1449 DAY")),
    (markets.all_tags, TAGS, markets.ALL_TAGS_SQL.replace("175 DAY", "1449 DAY")),
    (markets.tag_comparison, TAGS, markets.TAG_COMPARISON_SQL.replace("175 DAY", "1449 DAY")),
    (crawl.url_ledger, {}, crawl.URL_LEDGER_SQL),
    (crawl.pending_work, {}, crawl.PENDING_WORK_SQL),
    (crawl.latest_pages, {}, crawl.LATEST_PAGES_SQL),
    (crawl.crawl_fetch_summary, {}, crawl.CRAWL_FETCH_SUMMARY_SQL),
    (crawl.site_fetch_timeline, {}, crawl.SITE_FETCH_TIMELINE_SQL),
    (tables.read_sql, {}, tables.READ_SQL_SQL),
]


@pytest.mark.parametrize("job,kwargs,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables_match_sql(spark, job, kwargs, sql):
    assert_same(job(spark, ODD, **kwargs), ODD, sql)
