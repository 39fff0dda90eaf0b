"""When stored pages are worth fetching again.

Repeat fetches show only whether a page changed since the fetch before, not when
or how often.  If changes come at a steady rate, an interval of d days shows a
change with probability 1 - exp(-rate * d), and the rate that makes the observed
intervals most likely solves one equation per page.  Half an unchanged and half a
changed interval of mean length are added, so that pages that always or never
changed get a finite rate above zero.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import url_host
from shelfwise.operators.extract import successful
from shelfwise.operators.ordered import row_number
from shelfwise.sources.storage import checkpoint

DAY_MICROS = 86_400_000_000
#: Newton steps double the exact digits; the rates stop moving long before this many.
MAX_STEPS = 200
CONVERGED = 1e-12


class RateError(RuntimeError):
    """Raised when change rates do not settle."""


def fetch_intervals(pages: DataFrame) -> DataFrame:
    """(url, host, fetched_at, days, changed) of every successful fetch: the days since
    the one before and whether the page differs from it, NULL for the first.  Of fetches
    at one instant the one with the greatest page_id counts."""
    fetch = F.max(F.struct("page_id", F.sha2("html", 256).alias("digest")))
    fetches = successful(pages).groupBy("url", "fetched_at").agg(fetch["digest"].alias("digest"))
    # Numbered and joined rather than windowed, so a page fetched very often is many tasks.
    numbered = checkpoint(row_number(fetches, ["url"], [F.col("fetched_at")], "n"))
    before = numbered.select("url", (F.col("n") + 1).alias("n"), F.col("fetched_at").alias("since"),
                             F.col("digest").alias("was"))
    micros = F.unix_micros(F.col("fetched_at").cast("timestamp")) - F.unix_micros(F.col("since").cast("timestamp"))
    return numbered.join(before, ["url", "n"], "left").select(
        "url", url_host(F.col("url")).alias("host"), "fetched_at", (micros / DAY_MICROS).alias("days"),
        (F.col("digest") != F.col("was")).alias("changed"))


def _terms(rate: Column, days: Column) -> tuple[Column, Column]:
    """``days / (exp(rate * days) - 1)`` and minus its slope."""
    grown = F.expm1(rate * days)
    return days / grown, days * days / (grown * -F.expm1(-rate * days))


def change_rates(intervals: DataFrame) -> DataFrame:
    """(grp, rate): the daily change rate of each group of ``intervals(grp, days, changed)``.

    Newton's method for all groups at once, from a bound below each solution; from there
    every step moves up and stays below it.  A step needs two sums per group, so groups
    may hold any number of intervals."""
    groups = intervals.groupBy("grp").agg(
        F.avg("days").alias("mean"), F.count_if("changed").alias("n"),
        F.coalesce(F.sum(F.when(F.col("changed"), F.col("days"))), F.lit(0.0)).alias("in_changed"),
        F.coalesce(F.sum(F.when(~F.col("changed"), F.col("days"))), F.lit(0.0)).alias("unchanged"))
    target = F.col("unchanged") + F.col("mean") / 2
    lowest = (F.col("n") + 0.5) / (target + (F.col("in_changed") + F.col("mean") / 2) / 2)
    state = checkpoint(groups.select("grp", "mean", target.alias("target"), lowest.alias("rate"),
                                     F.lit(False).alias("done")))
    changed = checkpoint(intervals.where("changed").groupBy("grp", "days").agg(F.count(F.lit(1)).alias("times")))
    for _ in range(MAX_STEPS):
        value, slope = _terms(F.col("rate"), F.col("days"))
        sums = (changed.join(state.where("NOT done").select("grp", "rate"), "grp").groupBy("grp")
                .agg(F.sum(value * F.col("times")).alias("value"), F.sum(slope * F.col("times")).alias("slope")))
        own_value, own_slope = _terms(F.col("rate"), F.col("mean"))
        none = F.lit(0.0)
        step = ((F.coalesce("value", none) + own_value / 2 - F.col("target"))
                / (F.coalesce("slope", none) + own_slope / 2))
        moved = state.join(sums, "grp", "left").withColumn("step", F.when(F.col("done"), none).otherwise(step))
        state = checkpoint(moved.select("grp", "mean", "target", (F.col("rate") + F.col("step")).alias("rate"),
                                        (F.abs("step") <= F.col("rate") * CONVERGED).alias("done")))
        if state.where("NOT done").isEmpty():
            return state.select("grp", "rate")
    raise RateError(f"change rates did not settle in {MAX_STEPS} steps")


def recrawl_schedule(pages: DataFrame, now: str) -> DataFrame:
    """Per URL fetched successfully: its fetch intervals and how many showed a change, its
    last fetch, its daily change rate, after how many days a change is as likely as not,
    and whether that time lies before ``now``.

    A URL without intervals takes the rate of its host's, and where the host has none,
    that of the whole crawl's.  Without any interval in the crawl the rate is NULL."""
    fetches = checkpoint(fetch_intervals(pages))
    urls = checkpoint(fetches.groupBy("url", "host").agg(
        F.count("days").alias("intervals"), F.count_if("changed").alias("changes"),
        F.max("fetched_at").alias("last_fetch")))
    known = fetches.where("days IS NOT NULL")
    name = lambda kind, column: F.concat(F.lit(kind), column).alias("grp")
    lone_hosts = urls.where("intervals = 0 AND host IS NOT NULL").select("host").distinct()
    rates = checkpoint(change_rates(
        known.select(name("url ", F.col("url")), "days", "changed")
        .union(known.join(lone_hosts, "host", "left_semi").select(name("host ", F.col("host")), "days", "changed"))
        .union(known.select(F.lit("all"), "days", "changed"))))
    of_all = rates.where("grp = 'all'").select("rate").first()
    own = F.when(F.col("intervals") > 0, F.concat(F.lit("url "), "url")).otherwise(F.concat(F.lit("host "), "host"))
    rate = F.coalesce("rate", F.lit(of_all.rate if of_all else None).cast("double"))
    wait = math.log(2) / rate
    due = F.unix_micros(F.col("last_fetch").cast("timestamp")) + wait * DAY_MICROS < F.unix_micros(
        F.lit(now).cast("timestamp_ntz").cast("timestamp"))
    return urls.withColumn("grp", own).join(rates, "grp", "left").select(
        "url", "intervals", "changes", "last_fetch", rate.alias("change_rate"), wait.alias("wait_days"),
        due.alias("due"))
