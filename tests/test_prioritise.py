"""Prioritisation jobs against their SQL statements of their results, plus worked examples."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import prioritise as ops
from shelfwise.plans import prioritise as jobs
from tests.helpers import assert_same, data_root

ROOT = data_root("sf0.01")

CASES = [
    (jobs.active_clients, {}, jobs.ACTIVE_CLIENTS_SQL),
    (jobs.scope_clients, {"exclude": [512, 600]}, jobs.SCOPE_CLIENTS_SQL),
    (jobs.catalog_sales, {}, jobs.CATALOG_SALES_SQL),
    (jobs.review_pool, {}, jobs.REVIEW_POOL_SQL),
    (jobs.flag_own_items, {}, jobs.FLAG_OWN_ITEMS_SQL),
    (jobs.union_history, {}, jobs.UNION_HISTORY_SQL),
    (jobs.exclude_history, {}, jobs.EXCLUDE_HISTORY_SQL),
    (jobs.top_share, {}, jobs.TOP_SHARE_SQL),
    (jobs.sort_pool, {}, jobs.SORT_POOL_SQL),
    (jobs.client_batch_summary, {}, jobs.CLIENT_BATCH_SUMMARY_SQL),
    (jobs.rank_clients, {"run_date": "2023-01-09"}, jobs.RANK_CLIENTS_SQL),
    (jobs.needs_review_backlog, {}, jobs.NEEDS_REVIEW_BACKLOG_SQL),
    (jobs.history_reassignments, {}, jobs.HISTORY_REASSIGNMENTS_SQL),
]


@pytest.mark.parametrize("job,kwargs,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, kwargs, sql):
    assert assert_same(job(spark, ROOT, **kwargs), ROOT, sql) > 0


def test_priority_items_writes_export(spark):
    out = jobs.priority_items(spark, ROOT, run_date="2023-01-09")
    n = assert_same(out, ROOT, jobs.PRIORITY_ITEMS_SQL)
    assert n > 0


def test_export_priority_items(spark):
    out = jobs.export_priority_items(spark, ROOT, run_date="2023-01-09")
    assert_same(out, ROOT, jobs.EXPORT_PRIORITY_ITEMS_SQL)
    assert {r.sheet_name for r in out.collect()} == {"Top 95%"}


def _pool(spark, rows):
    return spark.createDataFrame(
        [(c, t, a, None if s is None else Decimal(s)) for c, t, a, s in rows],
        "client_id long, track_item string, asin string, total_sales decimal(18,2)")


def test_top_share_worked_examples(spark):
    own = "Needs Review - Vendor Central"
    rows = [
        (1, "Needs Review", "A", "60"), (1, "Needs Review", "B", "30"),
        (1, "Needs Review", "C", "6"), (1, "Needs Review", "D", "4"),
        (2, "Needs Review", "A", "50"), (2, "Needs Review", "B", "45"),
        (2, "Needs Review", "C", "5"),
        (3, "Needs Review", "A", "100"),
        (4, "Needs Review", "A", "90"), (4, "Needs Review", "B", "8"),
        (4, own, "C", "2"), (4, own, "D", None),
        (5, "Needs Review", "A", "50"), (5, "Needs Review", "B", "50"),
        (6, "Needs Review", "A", "0"), (6, "Needs Review", "B", "0"),
    ]
    flagged = ops.flag_own_items(_pool(spark, rows))
    for slices in (1, 3, 16):
        kept = ops.top_share(flagged, Decimal("0.95"), num_slices=slices)
        got = sorted((r.client_id, r.asin, r.total_sales) for r in kept.collect())
        assert got == [
            (1, "A", Decimal("60.00")), (1, "B", Decimal("30.00")),
            (2, "A", Decimal("50.00")), (2, "B", Decimal("45.00")),
            (4, "A", Decimal("90.00")), (4, "C", Decimal("2.00")), (4, "D", Decimal("0.00")),
            (5, "A", Decimal("50.00")),
            (6, "A", Decimal("0.00")), (6, "B", Decimal("0.00")),
        ], slices
        summary = ops.rank_clients(ops.client_batch_summary(kept), "2023-01-09", num_slices=slices)
        ranks = sorted((r.priority_rank, r.client_id, r.potential_sales, r.priority_count)
                       for r in summary.collect())
        assert [(c, int(t), n) for _, c, t, n in ranks] == [
            (5, 50, 1), (2, 95, 2), (1, 90, 2), (4, 92, 3), (6, 0, 2)]
        assert {r.date_assigned for r in summary.collect()} == {"01/09/2023"}


def test_hot_client_is_spread_over_slices(spark):
    # One client holds most rows: the running total must still be exact.
    rows = [(7, "Needs Review", f"B{i:09d}", str(1000 - i)) for i in range(900)]
    rows += [(c, "Needs Review", "B000000001", "5") for c in range(20, 40)]
    flagged = ops.flag_own_items(_pool(spark, rows))
    kept = ops.top_share(flagged, Decimal("0.5"), num_slices=8)
    total = sum(1000 - i for i in range(900))
    threshold = round(total * 0.5, 2)
    running, expect = 0, 0
    for i in range(900):
        running += 1000 - i
        if running <= threshold:
            expect += 1
    assert kept.where(F.col("client_id") == 7).count() == expect


def test_exclude_history_example(spark):
    pool = ops.flag_own_items(_pool(spark, [(1, "x", "A", "1"), (1, "x", "B", "1"),
                                            (2, "x", "A", "1")]))
    hist = spark.createDataFrame([(1, "A"), (1, "A"), (None, "B")], "client_id long, asin string")
    got = sorted((r.client_id, r.asin) for r in ops.exclude_history(pool, hist).collect())
    assert got == [(1, "B"), (2, "A")]


def test_empty_scope_fails(spark):
    active = spark.createDataFrame([(1,)], "client_id long")
    with pytest.raises(ops.EmptyScopeError):
        ops.scope_clients(active, only=[], exclude=[1])
    only = ops.scope_clients(active, only=[5, None, 5], exclude=[])
    assert [r.client_id for r in only.collect()] == [5]
    nulls_only = ops.scope_clients(active, only=[None], exclude=[None])
    assert [r.client_id for r in nulls_only.collect()] == [1]


def test_union_history_rejects_batch_without_keys(spark):
    good = spark.createDataFrame([(1, "A", "")], "client_id long, asin string, vc_status string")
    bad = spark.createDataFrame([("A",)], "asin string")
    with pytest.raises(ValueError):
        ops.union_history([good, bad])
    assert ops.union_history([], spark).count() == 0


def test_share_label():
    assert ops.share_label(Decimal("0.95")) == "Top 95%"
    assert ops.share_label(0.57) == "Top 57%"


def test_export_rerun_replaces_and_later_run_excludes(spark, tmp_path):
    from shelfwise.sources import exports

    root = str(tmp_path / "exports")
    first = jobs.priority_items(spark, ROOT, run_date="2023-01-09", export_root=root)
    n = first.count()
    jobs.priority_items(spark, ROOT, run_date="2023-01-09", export_root=root)
    written = exports.read_exports(spark, root)
    assert written.count() == n
    later = jobs.priority_items(spark, ROOT, run_date="2023-04-10", export_root=root)
    earlier_pairs = {(r.client_id, r.asin) for r in first.collect()}
    assert earlier_pairs.isdisjoint({(r.client_id, r.asin) for r in later.collect()})
    dates = {r.batch_date.isoformat() for r in exports.read_exports(spark, root).collect()}
    assert dates <= {"2023-01-09", "2023-04-10"} and "2023-01-09" in dates


def test_snapshot_is_reused_when_sources_change(spark, tmp_path):
    snaps = str(tmp_path / "snapshots")
    saved = {tuple(r) for r in jobs.snapshot_or_compute(spark, ROOT, "2023-01-09", snaps).collect()}
    other = data_root("sf0.001")
    again = {tuple(r) for r in jobs.snapshot_or_compute(spark, other, "2023-01-09", snaps).collect()}
    assert again == saved
    fresh = {tuple(r) for r in jobs.snapshot_or_compute(spark, other, "2023-02-01", snaps).collect()}
    assert fresh == {tuple(r) for r in jobs.review_pool(spark, other).collect()}


def test_sales_quantiles_within_one_percent_of_rank(spark):
    from tests.helpers import duck_rows

    got = {r.client_id: (r.listings, r.p50, r.p95)
           for r in jobs.approx_sales_quantiles(spark, ROOT).collect()}
    lifetimes = {}
    for client, total in duck_rows(ROOT, """
            SELECT c.client_id, CAST(COALESCE(SUM(COALESCE(s.sales, 0)), 0) AS DECIMAL(18,2))
            FROM catalog_listings c LEFT JOIN listing_sales s ON c.catalog_key = s.catalog_key
            GROUP BY c.catalog_key, c.client_id"""):
        lifetimes.setdefault(client, []).append(total)
    assert set(got) == set(lifetimes)
    for client, values in lifetimes.items():
        values.sort()
        n, (count, p50, p95) = len(values), got[client]
        assert count == n
        for q, v in ((0.5, p50), (0.95, p95)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks, (client, q, v)
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n) + 1
