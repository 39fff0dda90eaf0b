"""URL columns against the standard library's parser, and joins on very common images."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import functions as F

from shelfwise.functions import columns
from shelfwise.operators.extract import is_wiki_root

URLS = [
    "https://Wiki.example/a b", "http://a.example/x|y", 'https://a.example/"q"', "https://a_b.example/[1]",
    "https://a.example/100%", "https://user:pw@a.example:8080/p?x=1", "https://a.example?q=/b", "https://a.example#f",
    "HTTP://A.EXAMPLE", "//c.example/d", "https:///nohost", "mailto:x@y.example", "/relative//path", "plain", "",
    "https://a.example/p?u=http://b.example/", "https://bücher.example/ä", "https://a.example:80",
]


def test_hosts_and_paths_of_any_url(spark):
    url = F.col("url")
    rows = spark.createDataFrame([(u,) for u in URLS] + [(None,)], "url string").select(
        "url", columns.url_host(url).alias("host"), columns.url_path(url).alias("path")).collect()
    for r in rows:
        parts = urlsplit(r.url or "")
        assert r.host == (parts.hostname or None), r.url
        if r.host:
            assert r.path == (parts.path or None), r.url


def test_query_parameters_stay_as_written(spark):
    urls = ["h?query=a_b|c&page=2", "h?page=3&query=x%20y#query=z", "h?subquery=1", "h?query=", "h#?query=1"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(
        columns.url_parameter(F.col("url"), "query").alias("q"), columns.url_parameter(F.col("url"), "page").alias("p"))
    assert [tuple(r) for r in rows.collect()] == [("a_b|c", "2"), ("x%20y", "3"), (None, None), ("", None), (None, None)]


def test_a_wiki_root_ends_with_its_slash(spark):
    roots = {"https://a.wikihub.example/": True, "https://a.wikihub.example/\n": False,
             "https://x-www.wikihub.example/": False, "https://a.wikihub.example/wiki": False}
    rows = spark.createDataFrame([(u,) for u in roots], "u string").select("u", is_wiki_root(F.col("u")).alias("r"))
    assert {r.u: r.r for r in rows.collect()} == roots
