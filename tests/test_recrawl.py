"""Recrawl times against a plain solution per page."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from shelfwise.operators import recrawl
from shelfwise.plans import crawl
from shelfwise.sources.tables import read_table
from tests.helpers import data_root

NOW = dt.datetime(2023, 1, 9)


def solved_rate(intervals: list[tuple[float, bool]]) -> float:
    mean = sum(d for d, _ in intervals) / len(intervals)
    target = sum(d for d, changed in intervals if not changed) + mean / 2
    shares = [(d, 1.0) for d, changed in intervals if changed] + [(mean, 0.5)]
    low, high = 1e-12, 1e6
    for _ in range(200):
        rate = math.sqrt(low * high)
        if sum(w * d / math.expm1(min(rate * d, 700)) for d, w in shares) > target:
            low = rate
        else:
            high = rate
    return low


def test_schedule_of_stored_pages(spark):
    root = data_root()
    latest = {}
    for r in read_table(spark, root, "crawl_pages").collect():
        if r.http_status == 200 and r.html:
            at = latest.setdefault(r.url, {}).get(r.fetched_at)
            if at is None or at[0] < r.page_id:
                latest[r.url][r.fetched_at] = (r.page_id, r.html)
    own, by_host = {}, defaultdict(list)
    for url, fetches in latest.items():
        times = sorted(fetches)
        own[url] = [((b - a).total_seconds() / 86400, fetches[a][1] != fetches[b][1])
                    for a, b in zip(times, times[1:])]
        by_host[url.split("/")[2].lower()] += own[url]
    every = [i for intervals in own.values() for i in intervals]
    rows = crawl.recrawl_schedule(spark, root, "2023-01-09").collect()
    assert {r.url for r in rows} == set(latest) and len(rows) == len(latest)
    assert sum(r.intervals > 0 for r in rows) > 3
    for r in rows:
        intervals = own[r.url]
        assert (r.intervals, r.changes) == (len(intervals), sum(c for _, c in intervals))
        assert r.last_fetch == max(latest[r.url])
        rate = solved_rate(intervals or by_host[r.url.split("/")[2].lower()] or every)
        assert r.change_rate == pytest.approx(rate, rel=1e-7)
        assert r.wait_days == pytest.approx(math.log(2) / rate, rel=1e-7)
        assert r.due == (r.last_fetch + dt.timedelta(days=math.log(2) / rate) < NOW)


def test_planted_rates_are_recovered(spark):
    """Pages that change every ten days and every hundred, seen every five days."""
    rows = []
    for name, every in (("fast", 10), ("slow", 100)):
        seen = [math.floor((5 * i + 3) / every) for i in range(2001)]
        rows += [(name, 5.0, a != b) for a, b in zip(seen, seen[1:])]
    rows += [("always", 2.0, True)] * 5 + [("never", 2.0, False)] * 5
    rates = {r.grp: r.rate for r in recrawl.change_rates(
        spark.createDataFrame(rows, "grp string, days double, changed boolean")).collect()}
    for name in ("fast", "slow", "always", "never"):
        assert rates[name] == pytest.approx(solved_rate([(d, c) for g, d, c in rows if g == name]), rel=1e-9)
    assert rates["slow"] == pytest.approx(0.01, rel=0.05)
    assert rates["slow"] < rates["fast"] and 0 < rates["never"] < rates["always"] < math.inf


def test_one_fetch_gives_no_rate(spark):
    pages = spark.createDataFrame([("https://a.example/", 1, 200, "x"), ("https://a.example/b", 2, 404, None)],
                                  "url string, page_id long, http_status int, html string").selectExpr(
        "*", "timestamp_ntz'2022-01-01 00:00:00' AS fetched_at")
    rows = recrawl.recrawl_schedule(pages, "2023-01-09").collect()
    assert [(r.url, r.intervals, r.changes, r.change_rate, r.wait_days, r.due) for r in rows] == [
        ("https://a.example/", 0, 0, None, None, None)]
