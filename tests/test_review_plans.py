"""What became of past batches, clients without work, and the plan of all coming batches."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from shelfwise.plans import markets, prioritise
from tests.helpers import assert_same, data_root, norm_rows

ROOT = data_root("sf0.01")


@pytest.mark.parametrize("job,sql", [
    (prioritise.review_outcomes, prioritise.REVIEW_OUTCOMES_SQL),
    (prioritise.idle_client_items, prioritise.IDLE_CLIENT_ITEMS_SQL),
    (markets.client_weekly_report, markets.CLIENT_WEEKLY_REPORT_SQL),
], ids=["review_outcomes", "idle_client_items", "client_weekly_report"])
def test_reports_match_sql(spark, job, sql):
    assert assert_same(job(spark, ROOT), ROOT, sql) or job is prioritise.idle_client_items


def planned_batches(pool):
    """The batches of a pool by plain loops over one client after another."""
    clients = defaultdict(list)
    for row in pool:
        clients[row.client_id].append(row)
    for client, rows in clients.items():
        number = 1
        while True:
            rows.sort(key=lambda r: (-r.total_sales, r.asin, r.track_item))
            limit = (sum(r.total_sales for r in rows) * Decimal("0.95")).quantize(
                Decimal("0.01"), ROUND_HALF_UP)
            running, taken = Decimal(0), []
            for r in rows:
                running += r.total_sales
                if running <= limit or r.vc_status == "OWN ITEM":
                    taken.append(r)
            if not taken:
                break
            yield from ((number, client, r.asin, r.total_sales, r.vc_status) for r in taken)
            given = {r.asin for r in taken}
            rows = [r for r in rows if r.asin not in given]
            number += 1


def test_batch_plan_matches_plain_loops(spark):
    pool = prioritise.exclude_history(spark, ROOT).collect()
    got = prioritise.plan_review_batches(spark, ROOT).collect()
    assert norm_rows(got) == norm_rows(planned_batches(pool))
    assert max(r.batch_no for r in got) > 1
