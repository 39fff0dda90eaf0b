"""Property checks: the running-total cut against a brute-force model, the
share law, and plan shapes (no cartesian products, Python only in HTML jobs)."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from shelfwise.operators import prioritise as ops
from shelfwise.plans import crawl, markets, prioritise
from tests.helpers import data_root

ROOT = data_root("sf0.01")
STATUSES = ["Needs Review", "Needs Review - Vendor Central", "needs review",
            "Needs Review - Sales Report"]


def _model(rows, share):
    """Brute force: per client, order and cut exactly as the rule says."""
    kept = []
    by_client = {}
    for r in rows:
        by_client.setdefault(r[0], []).append(r)
    for client, items in by_client.items():
        items = sorted(items, key=lambda r: (-(r[3] or 0), r[2], r[1]))
        total = sum((r[3] or Decimal(0)) for r in items)
        threshold = (total * share).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        running = Decimal(0)
        for r in items:
            running += r[3] or Decimal(0)
            own = "sales report" in r[1].lower() or "vendor central" in r[1].lower()
            if running <= threshold or own:
                kept.append((client, r[2], r[3] or Decimal("0.00")))
    return sorted(kept)


def _random_pool(seed, hot=True):
    rng = random.Random(seed)
    rows = []
    for client in range(1, 9):
        n = 300 if (hot and client == 1) else rng.randint(1, 12)
        for i in range(n):
            sales = rng.choice([None, Decimal("0.00"), Decimal("-5.25"),
                                Decimal(rng.randint(0, 500)) / 4, Decimal("10.00")])
            rows.append((client, rng.choice(STATUSES), f"B{i % 97:09d}", sales))
    seen, unique = set(), []
    for r in rows:
        if (r[0], r[1], r[2]) not in seen:
            seen.add((r[0], r[1], r[2]))
            unique.append(r)
    return unique


@pytest.mark.parametrize("seed,slices", [(1, 1), (2, 5), (3, 16), (4, 64)])
def test_top_share_matches_brute_force(spark, seed, slices):
    rows = _random_pool(seed)
    df = spark.createDataFrame(rows, "client_id long, track_item string, asin string, "
                                     "total_sales decimal(18,2)")
    share = Decimal("0.8")
    got = sorted((r.client_id, r.asin, r.total_sales) for r in
                 ops.top_share(ops.flag_own_items(df), share, num_slices=slices).collect())
    assert got == _model(rows, share)


def test_raising_share_never_removes_rows(spark):
    rows = [(c, s, a, abs(v) if v is not None else None)
            for c, s, a, v in _random_pool(9)]
    df = ops.flag_own_items(spark.createDataFrame(
        rows, "client_id long, track_item string, asin string, total_sales decimal(18,2)"))
    previous = set()
    for share in ("0.5", "0.8", "0.95", "1.0"):
        kept = {(r.client_id, r.asin, r.vc_status) for r in
                ops.top_share(df, Decimal(share), num_slices=7).collect()}
        assert previous <= kept
        previous = kept


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NATIVE_JOBS = [
    (prioritise.review_pool, {}), (prioritise.exclude_history, {}),
    (prioritise.needs_review_backlog, {}), (markets.tag_market_matrix, {}),
    (markets.weekly_market_totals, {}),
    (markets.weekly_slice, {"tld": "com", "wb": "2021-01-04", "wb_end": "2021-06-28"}),
    (crawl.crawl_fetch_summary, {}), (crawl.latest_pages, {}), (crawl.site_name, {}),
]


@pytest.mark.parametrize("job,kwargs", NATIVE_JOBS, ids=[j[0].__name__ for j in NATIVE_JOBS])
def test_native_jobs_stay_in_the_jvm(spark, job, kwargs):
    plan = _plan(job(spark, ROOT, **kwargs))
    for marker in ("Python", "ArrowEval", "MapInPandas", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert marker not in plan, marker


def test_html_jobs_have_no_cartesian_product(spark):
    for job in (crawl.article_images, crawl.resolve_urls, crawl.listing_links):
        plan = _plan(job(spark, ROOT))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
