"""Weekly sales series: lasting level changes and forecasts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_SEGMENT = 4
#: Costs this close, relative to the larger, count as equal.
SAME_COST = 1e-9
BREAKS_SCHEMA = "asin string, tld string, week_beginning date, mean_before double, mean_after double"


def _sales() -> Column:
    return (F.coalesce("sales_1p", F.lit(0)) + F.coalesce("sales_3p", F.lit(0))).cast("double")


def level_starts(levels: np.ndarray) -> list[int]:
    """Where new levels start in a series, for the cheapest cut into segments.

    A segment costs the squared distances from its mean, a cut three times the series'
    own noise times ln(n).  The best way to cut the rest of the series is found from its
    end backwards, so of equally cheap ways the one with fewer, then earlier cuts wins."""
    n = len(levels)
    steps = np.diff(levels)
    if n < 2 * MIN_SEGMENT or not steps.any():
        return []
    price = 3 * (steps @ steps) / len(steps) / 2 * np.log(n)
    centred = levels - levels.mean()
    sums = np.concatenate([[0], np.cumsum(centred)])
    squares = np.concatenate([[0], np.cumsum(centred ** 2)])
    best, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    best[n] = 0
    for i in range(n - MIN_SEGMENT, -1, -1):
        ends = np.append(np.arange(i + MIN_SEGMENT, n - MIN_SEGMENT + 1), n)
        own = np.maximum(squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i), 0)
        cost = own + best[ends] + np.where(ends < n, price, 0)
        number = cuts[ends] + (ends < n)
        near = np.flatnonzero(cost <= cost.min() * (1 + SAME_COST))
        chosen = near[np.lexsort((ends[near], number[near]))[0]]
        best[i], cuts[i], following[i] = cost[chosen], number[chosen], ends[chosen]
    starts, at = [], following[0]
    while at < n:
        starts.append(int(at))
        at = following[at]
    return starts


def sales_breaks(latest: DataFrame) -> DataFrame:
    """(asin, tld, week_beginning, mean_before, mean_after): the weeks in which a product's
    sales in a market moved to a lasting new level, and the mean weekly sales of the level
    before and of the new one.

    ``latest`` has one row per product, market and week; missing weeks are passed over and
    negative sales count as none.  Levels last four weeks or more and are told apart on a
    logarithmic scale."""
    week = F.struct("week_beginning", F.greatest(_sales(), F.lit(0.0)).alias("sales"))
    series = latest.groupBy("asin", "tld").agg(F.sort_array(F.collect_list(week)).alias("weeks")).where(
        F.size("weeks") >= 2 * MIN_SEGMENT)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for asin, tld, weeks, sales in batch.itertuples(index=False):
                sales = np.asarray(sales)
                starts = level_starts(np.log1p(sales))
                for before, start, end in zip([0, *starts], starts, [*starts[1:], len(sales)]):
                    rows.append((asin, tld, weeks[start], sales[before:start].mean(), sales[start:end].mean()))
            yield pd.DataFrame(rows, columns=["asin", "tld", "week_beginning", "mean_before", "mean_after"])

    return series.select("asin", "tld", "weeks.week_beginning", "weeks.sales").mapInPandas(find, BREAKS_SCHEMA)


def forecast_weekly_sales(latest: DataFrame, last_week: str, weeks: int = 8, history: int = 13) -> DataFrame:
    """(asin, tld, week_beginning, sales_forecast) for the ``weeks`` weeks after ``last_week``.

    The forecast is the median of the product's last ``history`` known weeks in the market:
    weekly sales swing widely around a level, and single high weeks do not move a median.
    Products without a fact in the ``weeks`` weeks up to ``last_week`` are left out, and
    later facts are not used."""
    end = F.to_date(F.lit(last_week))
    newest = Window.partitionBy("asin", "tld").orderBy(F.desc("week_beginning"))
    recent = (latest.where(F.col("week_beginning") <= end).withColumn("n", F.row_number().over(newest))
              .where(F.col("n") <= history))
    levels = recent.groupBy("asin", "tld").agg(F.median(_sales()).alias("sales_forecast"),
                                               F.max("week_beginning").alias("last"))
    ahead = F.explode(F.transform(F.sequence(F.lit(1), F.lit(weeks)), lambda i: F.date_add(end, i * 7)))
    return levels.where(F.col("last") > F.date_sub(end, 7 * weeks)).select(
        "asin", "tld", ahead.alias("week_beginning"), "sales_forecast")
