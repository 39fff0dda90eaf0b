"""Graph work over link tables: category closure and depths, pagination chains,
category cycles and page authority.

The first two are breadth-first frontier loops run for all sites (or all chains) at
once.  Each level is one join of the frontier with the edge table and one
anti-join with what was reached before; the new level is checkpointed into
the shared folder, so lineage never grows with depth and a lost executor
recomputes one level at most.  The loop stops when a level adds nothing,
whatever the depth; the category walk raises when it passes its safety cap
instead of returning part of the answer.  The edge table is spread on both its
columns, so a category with very many members does not sit in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.storage import checkpoint

DEFAULT_MAX_LEVELS = 100_000


class TraversalLimitError(RuntimeError):
    """Raised when a traversal would pass its level cap."""


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


COMPACT_EVERY = 8


def category_walk(seeds: DataFrame, edges: DataFrame,
                  max_levels: int = DEFAULT_MAX_LEVELS) -> DataFrame:
    """Everything reachable from the seeds, with its fewest category hops.

    seeds: (site, url) category URLs, depth 0.
    edges: (src, dst, kind) with kind 'category' or 'page'.
    Only categories are expanded; a category without edges yields nothing.
    Returns distinct (site, url, kind, depth).

    Each level is checkpointed once; what was reached is the union of the
    checkpointed levels, folded into one checkpoint every few levels so the
    plan stays small however deep the graph is."""
    n = _partitions(edges)
    # Spread by both ends: the members of one huge category are then in many partitions.
    edge_tab = checkpoint(edges.select("src", "dst", "kind").distinct().repartition(n, "src", "dst"))
    reached = checkpoint(seeds.select("site", "url").distinct()
                         .select("site", "url", F.lit("category").alias("kind"),
                                 F.lit(0).alias("depth")))
    frontier = reached.select("site", "url")
    level = 0
    while True:
        level += 1
        if level > max_levels:
            raise TraversalLimitError(f"category walk passed {max_levels} levels")
        step = (frontier.join(edge_tab, frontier.url == edge_tab.src)
                .select("site", F.col("dst").alias("url"), "kind").distinct())
        new = checkpoint(step.join(reached.select("site", "url"), ["site", "url"], "left_anti")
                         .withColumn("depth", F.lit(level)))
        counts = new.agg(F.count(F.lit(1)).alias("all"),
                         F.count_if(F.col("kind") == "category").alias("categories")).first()
        if counts["all"] == 0:
            break
        reached = reached.unionByName(new)
        if level % COMPACT_EVERY == 0:
            reached = checkpoint(reached)
        if counts["categories"] == 0:
            break
        frontier = new.where(F.col("kind") == "category").select("site", "url")
    return reached


def follow_chains(starts: DataFrame, next_links: DataFrame, fetched_ok: DataFrame) -> DataFrame:
    """Pages on each pagination chain with their 0-based position.

    starts: (start_url); next_links: (url, next_url), one per page;
    fetched_ok: (url) with a successful fetch.  A chain goes on while the
    next URL was fetched successfully and is new to that chain.

    Every page has at most one successor, so the chains are walked by
    pointer doubling: round k knows each chain's first 2^k positions and a
    jump table of 2^k-step successors; joining the two adds the next 2^k
    positions, and squaring the table doubles the step.  A chain of L pages
    takes about log2(L) rounds instead of L.  Positions after a chain's first
    repeated page are all repeats (it is then inside a cycle), so only first
    visits are kept, and the loop ends when a round brings no unseen page."""
    n = _partitions(next_links)
    succ = (next_links.select("url", F.col("next_url").alias("to"))
            .join(fetched_ok.select(F.col("url").alias("to")), "to", "left_semi")
            .distinct())
    jump = checkpoint(succ.repartition(n, "url"))
    reached = checkpoint(starts.select("start_url").distinct()
                         .select("start_url", F.col("start_url").alias("url"),
                                 F.lit(0).alias("depth")))
    step = 1
    while True:
        window = (reached.join(jump, "url")
                  .select("start_url", F.col("to").alias("url"),
                          (F.col("depth") + F.lit(step)).alias("depth")))
        fresh = checkpoint(window.join(reached.select("start_url", "url"),
                                       ["start_url", "url"], "left_anti")
                           .groupBy("start_url", "url").agg(F.min("depth").alias("depth")))
        if fresh.isEmpty():
            break
        reached = checkpoint(reached.unionByName(fresh))
        twice = jump.alias("a").join(jump.alias("b"), F.col("a.to") == F.col("b.url"))
        jump = checkpoint(twice.select(F.col("a.url").alias("url"), F.col("b.to").alias("to")))
        step *= 2
    return reached


def chain_details(chain: DataFrame, detail_links: DataFrame) -> DataFrame:
    """(start_url, detail_url, list_depth): detail links of the pages on each
    chain, at the first position that gives them."""
    return (chain.join(detail_links.select("url", "detail_url"), "url")
            .groupBy("start_url", "detail_url").agg(F.min("depth").alias("list_depth")))


# --- cycles ----------------------------------------------------------------------------

class _Steps:
    """Counts the steps of a search that must not return part of the answer."""

    def __init__(self, most: int):
        self.left = self.most = most

    def take(self) -> None:
        self.left -= 1
        if self.left < 0:
            raise TraversalLimitError(f"cycle search passed {self.most} steps")


def _without_dead_ends(edges: DataFrame, steps: _Steps) -> DataFrame:
    """Drop, again and again, the edges from nodes that nothing leads to and to nodes
    that lead nowhere; cycles and the ways between them are left."""
    count = edges.count()
    while count:
        steps.take()
        into = edges.select("site", F.col("dst").alias("src")).distinct()
        out_of = edges.select("site", F.col("src").alias("dst")).distinct()
        edges = checkpoint(edges.join(into, ["site", "src"], "left_semi").join(out_of, ["site", "dst"], "left_semi"))
        before, count = count, edges.count()
        if count == before:
            break
    return edges.select("site", "src", "dst")


def _lowest_sources(edges: DataFrame, steps: _Steps) -> DataFrame:
    """(site, url, low): per node the lowest node that reaches it, itself included."""
    low = checkpoint(edges.select("site", F.col("src").alias("url")).union(edges.select("site", "dst")).distinct()
                     .withColumn("low", F.col("url")))
    while True:
        steps.take()
        passed = (edges.join(low.withColumnRenamed("url", "src"), ["site", "src"])
                  .groupBy("site", F.col("dst").alias("url")).agg(F.min("low").alias("new")))
        moved = checkpoint(low.join(passed, ["site", "url"], "left")
                           .select("site", "url", F.least("low", "new").alias("low"),
                                   (F.col("new") < F.col("low")).alias("moved")))
        low = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return low


def _walk(start: str, links: dict[str, list[str]], seen: set[str]) -> list[str]:
    """Nodes newly reached from ``start``, each after all nodes first reached through it."""
    done, path = [], [(start, iter(links.get(start, ())))]
    seen.add(start)
    while path:
        node, rest = path[-1]
        step = next((n for n in rest if n not in seen), None)
        if step is None:
            done.append(node)
            path.pop()
        else:
            seen.add(step)
            path.append((step, iter(links.get(step, ()))))
    return done


def _site_cycles(edges: pd.DataFrame) -> pd.DataFrame:
    """The cycle groups of one site: walked against the links, latest finished first, each
    walk stays within one group."""
    forward, backward = {}, {}
    for src, dst in zip(edges["src"], edges["dst"]):
        forward.setdefault(src, []).append(dst)
        backward.setdefault(dst, []).append(src)
    seen: set[str] = set()
    finished = [n for start in forward if start not in seen for n in _walk(start, forward, seen)]
    seen, rows = set(), []
    for start in reversed(finished):
        if start not in seen:
            group = _walk(start, backward, seen)
            if len(group) > 1 or start in forward.get(start, ()):
                rows += [(edges["site"].iloc[0], node, min(group), len(group)) for node in group]
    return pd.DataFrame(rows, columns=["site", "category_url", "cycle", "members"])


CYCLES_SCHEMA = "site string, category_url string, cycle string, members long"


def category_cycles(edges: DataFrame, max_steps: int = DEFAULT_MAX_LEVELS, local_edges: int = 1_000_000) -> DataFrame:
    """(site, category_url, cycle, members) for every category that can be reached from
    itself: the lowest URL and the size of its group, in which each reaches the others.

    edges: (site, src, dst) between categories.  Sites with up to ``local_edges`` links are
    searched in one task each, larger ones in passes over all tasks, with an error after
    ``max_steps`` passes."""
    edges = checkpoint(edges.select("site", "src", "dst").distinct())
    large = checkpoint(edges.groupBy("site").count().where(F.col("count") > local_edges).select("site"))
    small = edges.join(large, "site", "left_anti").groupBy("site").applyInPandas(_site_cycles, CYCLES_SCHEMA)
    if large.isEmpty():
        return small
    return small.union(_spread_cycles(edges.join(large, "site", "left_semi"), max_steps))


def _spread_cycles(edges: DataFrame, max_steps: int) -> DataFrame:
    """Cycle groups by forward and backward reach.

    The lowest node that reaches a node is passed on along the edges.  A node that no lower
    one reaches, together with all nodes that it reaches and that lead back to it, is a
    group.  Its edges are taken out, and the search goes on with what is left, for all
    groups and sites at once."""
    steps = _Steps(max_steps)
    found = edges.sparkSession.createDataFrame([], CYCLES_SCHEMA)
    while True:
        edges = checkpoint(_without_dead_ends(edges, steps))
        if edges.isEmpty():
            return found
        low = _lowest_sources(edges, steps)
        # Only nodes with the same lowest source can be in one group.
        ends = edges.join(low.select("site", F.col("url").alias("src"), F.col("low").alias("src_low")), ["site", "src"])
        ends = ends.join(low.select("site", F.col("url").alias("dst"), "low"), ["site", "dst"])
        edges = checkpoint(ends.where("src_low = low").select("site", "src", "dst", "low"))
        back = checkpoint(edges.where("dst = low").select("site", F.col("low").alias("url"), "low").distinct())
        frontier = back
        while not frontier.isEmpty():
            steps.take()
            step = frontier.withColumnRenamed("url", "dst").join(edges, ["site", "dst", "low"]).select(
                "site", F.col("src").alias("url"), "low").distinct()
            frontier = checkpoint(step.join(back, ["site", "url", "low"], "left_anti"))
            back = back.union(frontier)
        back = checkpoint(back)
        sizes = back.groupBy("site", "low").agg(F.count(F.lit(1)).alias("members"))
        found = checkpoint(found.union(back.join(sizes, ["site", "low"]).select(
            "site", F.col("url").alias("category_url"), F.col("low").alias("cycle"), "members")))
        edges = edges.join(back.select("site", F.col("url").alias("src")), ["site", "src"], "left_anti").select(
            "site", "src", "dst")


# --- authority ------------------------------------------------------------------------------

FOLLOW = 0.85
#: Within a task, rounds end when all shares of a host together move by less.
SETTLED = 1e-12


def _host_authority(rows: pd.DataFrame) -> pd.DataFrame:
    """All pages and links of one host: rows without ``dst`` are its pages."""
    pages = rows.loc[rows["dst"].isna(), "src"].to_numpy()
    links = rows[rows["dst"].notna()]
    place = pd.Series(np.arange(len(pages)), index=pages)
    src, dst = place[links["src"]].to_numpy(), place[links["dst"]].to_numpy()
    n = len(pages)
    links_out = np.bincount(src, minlength=n)
    share = np.full(n, 1 / n)
    moved = 1.0
    while moved > SETTLED:
        followed = np.bincount(dst, (share / np.maximum(links_out, 1))[src], minlength=n) * FOLLOW
        after = followed + (1 - followed.sum()) / n
        moved, share = np.abs(after - share).sum(), after
    return pd.DataFrame({"host": rows["host"].iloc[0], "url": pages,
                         "links_in": np.bincount(dst, minlength=n), "authority": share})


def _spread_authority(pages: DataFrame, links: DataFrame, settled: float) -> DataFrame:
    """The same for hosts too large for one task: each round is a join and a sum."""
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    links_in = links.groupBy("host", F.col("dst").alias("url")).agg(F.count(F.lit(1)).alias("links_in"))
    links_out = links.groupBy("host", F.col("src").alias("url")).agg(F.count(F.lit(1)).alias("links_out"))
    share = checkpoint(pages.join(sizes, "host").join(links_out, ["host", "url"], "left").join(
        links_in, ["host", "url"], "left").withColumn("authority", 1 / F.col("n")))
    while True:
        # What a page passes along each of its links, and what is left for jumps.
        passed = F.when(F.col("links_out").isNotNull(), FOLLOW * F.col("authority"))
        rest = share.groupBy("host").agg((1 - F.coalesce(F.sum(passed), F.lit(0.0))).alias("rest"))
        followed = (links.join(share.select("host", F.col("url").alias("src"), (passed / F.col("links_out")).alias("p")),
                               ["host", "src"])
                    .groupBy("host", F.col("dst").alias("url")).agg(F.sum("p").alias("followed")))
        after = F.coalesce("followed", F.lit(0.0)) + F.col("rest") / F.col("n")
        share = checkpoint(share.join(followed, ["host", "url"], "left").join(rest, "host").select(
            "host", "url", "n", "links_out", "links_in", after.alias("authority"),
            F.abs(after - F.col("authority")).alias("moved")))
        moved = share.groupBy("host").agg(F.sum("moved").alias("moved"))
        if moved.where(F.col("moved") > settled).isEmpty():
            return share.select("host", "url", F.coalesce("links_in", F.lit(0)).cast("long").alias("links_in"), "authority")


def page_authority(pages: DataFrame, links: DataFrame, local_rows: int = 2_000_000,
                   settled: float = 1e-10) -> DataFrame:
    """(host, url, links_in, authority) for every page: how many pages link to it, and the
    share of an endless walk over its host that ends on it.

    pages: distinct (host, url); links: distinct (host, src, dst) between different pages
    of one host.  The walk follows one of a page's links with probability 0.85 and else, or
    where there is none, jumps to any page of the host.  Hosts with up to ``local_rows``
    pages and links are computed in one task each, larger ones in rounds over all tasks
    until all shares of a host together move by ``settled`` or less."""
    rows = checkpoint(pages.select("host", F.col("url").alias("src"), F.lit(None).cast("string").alias("dst"))
                      .union(links.select("host", "src", "dst")))
    large = checkpoint(rows.groupBy("host").count().where(F.col("count") > local_rows).select("host"))
    schema = "host string, url string, links_in long, authority double"
    small = rows.join(large, "host", "left_anti").groupBy("host").applyInPandas(_host_authority, schema)
    if large.isEmpty():
        return small
    rows = checkpoint(rows.join(large, "host", "left_semi"))
    return small.union(_spread_authority(rows.where("dst IS NULL").select("host", F.col("src").alias("url")),
                                         rows.where("dst IS NOT NULL"), settled))
