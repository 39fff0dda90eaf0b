"""Jobs return every row on odd input: NULL keys, old copies, empty batches,
odd file names and extreme numbers. All inputs here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import extract, graph, ordered, prioritise
from shelfwise.plans import crawl, harvest
from shelfwise.sources import exports, loading
from shelfwise.sources.ledger import SiteLedger
from shelfwise.sources.tables import read_table
from tests.helpers import data_root

ROOT = data_root("sf0.01")


def test_running_sum_keeps_null_groups(spark):
    rows = spark.createDataFrame([("a", 1), (None, 2), (None, 3)], "k string, v long")
    got = ordered.running_sum(rows, ["k"], [F.col("v")], F.col("v"), total_out="total").collect()
    assert {(r.k, r.v, r.running, r.total) for r in got} == {
        ("a", 1, 1, 1), (None, 2, 2, 5), (None, 3, 5, 5)}


def test_harvest_equals_stored_assets_of_the_closure(spark, tmp_path):
    got = harvest.harvest_images(spark, ROOT, str(tmp_path / "ledger"), str(tmp_path / "assets"))
    ledger = SiteLedger(spark, str(tmp_path / "fresh"))
    ledger.initialize(read_table(spark, ROOT, "site_ledger"))
    roots = {r.url for r in ledger.pending().collect()}
    closure = {r.page_url for r in crawl.category_closure(spark, ROOT).collect()}
    columns = ("site", "page_url", "image_url", "format")
    stored = harvest.store_assets(spark, ROOT, str(tmp_path / "all")).select(*columns).collect()
    want = sorted(tuple(r) for r in stored if r.page_url in closure
                  and any(r.page_url.startswith(root) for root in roots))
    assert sorted(tuple(r) for r in got.select(*columns).collect()) == want and want


def test_an_empty_batch_replaces_its_date(spark, tmp_path):
    root, schema = str(tmp_path / "exports"), exports.EXPORT_SCHEMA
    for day in ("2023-01-09", "2023-04-10"):
        rows = [(1, "a", "", "Top 95%", dt.date.fromisoformat(day))]
        exports.write_export(spark.createDataFrame(rows, schema), root, day)
    exports.write_export(spark.createDataFrame([], schema), root, "2023-01-09")
    assert [str(r.batch_date) for r in exports.read_exports(spark, root).collect()] == ["2023-04-10"]


def test_scope_lists(spark):
    active = spark.createDataFrame([(1,), (2,)], "client_id long")
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "id long")
    scoped = lambda **lists: {r.client_id for r in prioritise.scope_clients(active, **lists).collect()}
    assert scoped(only=ids()) == scoped(only=ids(None)) == {1, 2}
    assert scoped(only=(i for i in (5, 6, None))) == {5, 6}
    assert scoped(only=ids(5, 6), exclude=(i for i in (5,))) == {6}


@pytest.mark.parametrize("name", ["my file.csv", "100%.csv", "a[1]+{b}.csv"])
def test_bulk_load_takes_any_file_name(spark, tmp_path, name):
    source = tmp_path / "in"
    source.mkdir()
    (source / name).write_text("id,n\n1,2\n3,x\n4,5\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("n", T.LongType())])

    def load(target, **options):
        return loading.bulk_load_csv(spark, str(source), str(tmp_path / target), schema,
                                     str(tmp_path / f"{target}-history"), **options)

    with pytest.raises(loading.LoadAbortedError):
        load("aborted", on_error="abort")
    assert [(r.file_name, r.rows_loaded, r.rows_rejected) for r in load("t").collect()] == [(name, 2, 1)]
    assert load("t").count() == 0 and spark.read.parquet(str(tmp_path / "t")).count() == 2


def test_whole_numbers_stay_exact_beside_missing_ones(spark):
    numbers = {"a": 9007199254740993, "b": None, "c": 2 ** 63 - 1, "d": 2 ** 70}
    pages = spark.createDataFrame([(i, u, u) for i, u in enumerate(numbers)], "page_id long, url string, html string")
    rows = extract.run_extractor(pages.coalesce(1), lambda url, html: [(numbers[html],)], [("n", T.LongType())])
    got = {r.url: (r.n, r.error) for r in rows.collect()}
    assert got == {"a": (9007199254740993, None), "b": (None, None), "c": (2 ** 63 - 1, None),
                   "d": (None, "a number is out of range")}


def test_walk_through_a_very_large_category(spark):
    members = [("big", f"m{i}", "page") for i in range(3000)] + [("top", "big", "category")]
    walked = graph.category_walk(spark.createDataFrame([("s", "top")], "site string, url string"),
                                 spark.createDataFrame(members, "src string, dst string, kind string"))
    assert {r.depth: r["count"] for r in walked.groupBy("depth").count().collect()} == {0: 1, 1: 1, 2: 3000}


def test_named_element_rules(spark):
    html = ('<h1 class="page-header__title"> A &amp; B </h1><img src="out.png"><div id="WikiaArticle">'
            '<img src="x.PNG"><img src="y.gif"></div><option value="1"><option>no value</option>'
            '<a rel="next" href="/2">n</a>')
    pages = spark.createDataFrame([(1, "u", 200, html), (2, "v", 404, html)],
                                  "page_id long, url string, http_status int, html string")
    got = {tuple(r) for r in extract.extract_elements(pages, crawl.ELEMENT_RULES).collect()}
    assert got == {(1, "heading", 1, "A & B"), (1, "image", 1, "x.PNG"), (1, "entry", 1, "1"), (1, "next", 1, "/2")}


def test_site_search_takes_given_terms(spark, tmp_path):
    found = {}
    for name, terms in {"all": None, "none": []}.items():
        path = str(tmp_path / name)
        SiteLedger(spark, path).initialize(read_table(spark, ROOT, "site_ledger").limit(0))
        found[name] = harvest.discover_wiki_sites(spark, ROOT, path, terms).count()
    assert found["all"] > 0 == found["none"]
