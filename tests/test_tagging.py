"""Tag rules against counts over all tag sets."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shelfwise.operators.tagging import tag_rules
from shelfwise.plans import markets
from shelfwise.sources.tables import read_table
from tests.helpers import data_root


def plain_rules(rows: list[tuple]) -> dict:
    baskets = defaultdict(lambda: defaultdict(set))
    for tld, asin, tag in rows:
        if tag is not None:
            baskets[tld][asin].add(tag)
    out = {}
    for tld, held in baskets.items():
        needed = max(3, math.ceil(round(len(held) * 0.01, 9)))
        counts = Counter(s for tags in held.values() for k in range(1, len(tags) + 1)
                         for s in combinations(sorted(tags), k))
        for both, n in counts.items():
            for then in both if len(both) > 1 and n >= needed else ():
                given = tuple(t for t in both if t != then)
                confidence = n / counts[given]
                if confidence >= 0.5:
                    out[tld, "|".join(given), then] = (n, confidence, confidence * len(held) / counts[then,])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules_of_stored_tags(spark, folder):
    root = data_root(folder)
    want = plain_rules([(r.tld, r.asin, r.tag) for r in read_table(spark, root, "product_tags").collect()])
    rows = markets.tag_rules(spark, root).collect()
    assert len(rows) == len(want) > 20
    for r in rows:
        n, confidence, lift = want[r.tld, r.if_tags, r.then_tag]
        assert (r.products, r.confidence, r.lift) == (n, pytest.approx(confidence), pytest.approx(lift))


def test_no_tags_give_no_rules(spark):
    tags = spark.createDataFrame([("com", "a", None), ("com", "b", "x")], "tld string, asin string, tag string")
    assert tag_rules(tags).count() == 0
    assert tag_rules(tags.where("tag = 'none'")).count() == 0
