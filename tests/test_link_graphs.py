"""Category cycles and page authority against plain solutions on small graphs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfwise.operators import graph
from shelfwise.plans import crawl
from tests.helpers import data_root


def plain_cycles(edges: set[tuple[str, str, str]]) -> set[tuple]:
    reach = {}
    for site, src, dst in edges:
        reach.setdefault((site, src), set()).add(dst)
    grown = True
    while grown:
        grown = False
        for (site, _), found in reach.items():
            more = set().union(*(reach.get((site, n), set()) for n in found)) - found
            if more:
                found |= more
                grown = True
    out = set()
    for (site, node), found in reach.items():
        if node in found:
            group = {n for n in found if node in reach.get((site, n), set())}
            out.add((site, node, min(group), len(group)))
    return out


def random_edges(seed: int) -> set[tuple[str, str, str]]:
    choose = random.Random(seed)
    nodes = [f"c{i:02d}" for i in range(14)]
    edges = {(s, choose.choice(nodes), choose.choice(nodes)) for s in "ab" for _ in range(choose.choice((12, 17, 24)))}
    return edges | {("c", f"c{i:02d}", f"c{i + 1:02d}") for i in range(9)}


@pytest.mark.parametrize("seed", range(3))
def test_cycles_of_random_graphs(spark, seed):
    edges = random_edges(seed)
    rows = graph.category_cycles(spark.createDataFrame(sorted(edges) * 2, "site string, src string, dst string")).collect()
    assert sorted(map(tuple, rows)) == sorted(plain_cycles(edges))


def test_cycles_of_stored_categories(spark):
    edges = {(r.site, r.src, r.dst) for r in crawl.classify_links(spark, data_root()).where("kind = 'category'").collect()}
    want = plain_cycles(edges)
    rows = crawl.category_cycles(spark, data_root()).collect()
    assert want and sorted(map(tuple, rows)) == sorted(want)


def test_cycles_of_a_site_too_large_for_one_task(spark):
    """Two cycles, one leading to the other, and a way out of them."""
    edges = {("a", "x", "y"), ("a", "y", "x"), ("a", "y", "b"), ("a", "b", "c"), ("a", "c", "b"), ("a", "c", "end")}
    df = spark.createDataFrame(sorted(edges), "site string, src string, dst string")
    rows = graph.category_cycles(df, local_edges=0).collect()
    assert sorted(map(tuple, rows)) == sorted(plain_cycles(edges))
    with pytest.raises(graph.TraversalLimitError):
        graph.category_cycles(df, max_steps=2, local_edges=0)


def test_links_without_a_cycle(spark):
    edges = spark.createDataFrame([("a", "x", "y"), ("a", "y", "x")], "site string, src string, dst string")
    assert graph.category_cycles(edges.where("src = 'x'")).count() == 0


def exact_authority(pages: list[str], links: set[tuple[str, str]]) -> dict[str, float]:
    n = len(pages)
    move = np.zeros((n, n))
    for i, page in enumerate(pages):
        out = [pages.index(d) for s, d in links if s == page]
        move[i] = 1 / n
        if out:
            move[i] = 0.15 / n
            move[i, out] += 0.85 / len(out)
    share = np.linalg.solve(np.vstack([(move.T - np.eye(n))[:-1], np.ones(n)]), np.append(np.zeros(n - 1), 1))
    return dict(zip(pages, share))


def test_authority_equals_the_exact_solution(spark):
    choose = random.Random(4)
    hosts = {"a": [f"a{i}" for i in range(7)], "b": ["b0"], "c": ["c0", "c1", "c2"]}
    links = {("a", choose.choice(hosts["a"]), choose.choice(hosts["a"][:5])) for _ in range(14)}
    links = {link for link in links if link[1] != link[2]} | {("c", "c0", "c1"), ("c", "c2", "c1")}
    found = graph.page_authority(
        spark.createDataFrame([(h, u) for h, urls in hosts.items() for u in urls], "host string, url string"),
        spark.createDataFrame(sorted(links), "host string, src string, dst string")).collect()
    want = {u: a for h, urls in hosts.items()
            for u, a in exact_authority(urls, {(s, d) for host, s, d in links if host == h}).items()}
    assert {r.url: r.authority for r in found} == pytest.approx(want, abs=1e-10)
    assert {r.url: r.links_in for r in found} == {u: sum(d == u for _, _, d in links) for u in want}


def test_authority_of_a_host_too_large_for_one_task(spark):
    pages, links = ["c0", "c1", "c2", "c3"], {("c0", "c1"), ("c2", "c1"), ("c3", "c1")}
    found = graph.page_authority(
        spark.createDataFrame([("c", u) for u in pages], "host string, url string"),
        spark.createDataFrame([("c", *link) for link in links], "host string, src string, dst string"),
        local_rows=0, settled=1e-4).collect()
    assert {r.url: r.authority for r in found} == pytest.approx(exact_authority(pages, links), abs=1e-4)
    assert {r.url: r.links_in for r in found} == {"c0": 0, "c1": 3, "c2": 0, "c3": 0}


def test_authority_of_stored_pages_adds_up_per_host(spark):
    rows = crawl.page_authority(spark, data_root()).collect()
    pages = {r.url for r in crawl.latest_pages(spark, data_root()).select("url").collect()}
    assert {r.url for r in rows} == pages and len(rows) == len(pages)
    sums = {}
    for r in rows:
        sums[r.host] = sums.get(r.host, 0) + r.authority
    assert sums == pytest.approx(dict.fromkeys(sums, 1.0))
    assert any(r.links_in for r in rows)
