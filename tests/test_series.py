"""Level changes and forecasts of weekly sales against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations
from statistics import median

import numpy as np
import pytest

from shelfwise.operators import series
from shelfwise.plans import markets
from tests.helpers import data_root


def plain_starts(levels: list[float]) -> list[int]:
    """Every possible cut is tried."""
    n = len(levels)
    noise = [(b - a) ** 2 for a, b in zip(levels, levels[1:])]
    price = 3 * sum(noise) / len(noise) / 2 * math.log(n)
    options = []
    for k in range(n // 4):
        for cuts in combinations(range(4, n - 3), k):
            edges = [0, *cuts, n]
            if all(b - a >= 4 for a, b in zip(edges, edges[1:])):
                cost = k * price
                for a, b in zip(edges, edges[1:]):
                    mean = sum(levels[a:b]) / (b - a)
                    cost += sum((y - mean) ** 2 for y in levels[a:b])
                options.append((cost, k, cuts))
    cheapest = min(options)[0]
    return list(min((k, cuts) for cost, k, cuts in options if cost <= cheapest * (1 + 1e-9) + 1e-12)[1])


@pytest.mark.parametrize("seed", range(30))
def test_level_starts_equal_the_best_of_all_cuts(seed):
    choose = random.Random(seed)
    level, levels = 3.0, []
    for i in range(choose.randint(8, 18)):
        if choose.random() < 0.15:
            level = choose.uniform(0, 8)
        levels.append(level + choose.choice([0, 0.3, 1]) * choose.gauss(0, 1))
    if len(set(levels)) > 1:
        assert series.level_starts(np.array(levels)) == plain_starts(levels)


def test_planted_breaks_are_found_and_flat_series_give_none(spark):
    start = dt.date(2021, 1, 4)
    sales = {"step": [10, 12, 11, 9, 10, 11, 90, 95, 92, 91, 94, 93, 90], "flat": [5] * 20, "short": [1, 9, 1, 9, 9, 9, 9],
             "back": [50, 52, 51, 49, 0, 0, -3, 0, 0, 51, 50, 49, 52, 50]}
    rows = [(a, "com", start + dt.timedelta(7 * i), float(s), None) for a, ss in sales.items() for i, s in enumerate(ss)]
    latest = spark.createDataFrame(rows, "asin string, tld string, week_beginning date, sales_1p double, sales_3p double")
    found = {(r.asin, (r.week_beginning - start).days // 7): (r.mean_before, r.mean_after)
             for r in series.sales_breaks(latest).collect()}
    assert found == {("step", 6): (pytest.approx(10.5), pytest.approx(645 / 7)),
                     ("back", 4): (pytest.approx(50.5), 0), ("back", 9): (0, pytest.approx(50.4))}


def test_forecasts_beat_the_last_known_week(spark):
    root, last = data_root("sf0.1"), dt.date(2022, 10, 31)
    weeks = {}
    for r in markets.latest_weekly_facts(spark, root).collect():
        weeks.setdefault((r.asin, r.tld), {})[r.week_beginning] = float((r.sales_1p or 0) + (r.sales_3p or 0))
    rows = markets.forecast_weekly_sales(spark, root, "2022-10-31").collect()
    found = {(r.asin, r.tld, r.week_beginning): r.sales_forecast for r in rows}
    want, error, naive, compared = {}, 0.0, 0.0, 0
    for key, known in weeks.items():
        past = [known[w] for w in sorted(known) if w <= last]
        if any(last - dt.timedelta(56) < w <= last for w in known):
            for i in range(1, 9):
                week = last + dt.timedelta(7 * i)
                want[*key, week] = median(past[-13:])
                if week in known:
                    compared += 1
                    error += abs(found[*key, week] - known[week])
                    naive += abs(past[-1] - known[week])
    assert found == pytest.approx(want) and len(rows) == len(want)
    assert compared > 100 and error < naive
