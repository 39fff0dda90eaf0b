"""Which tags go together: frequent tag sets and rules per market."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.storage import checkpoint

RULES_SCHEMA = "tld string, if_tags string, then_tag string, products long, confidence double, lift double"


def tag_rules(tags_table: DataFrame, min_share: float = 0.01, min_products: int = 3,
              min_confidence: float = 0.5) -> DataFrame:
    """(tld, if_tags, then_tag, products, confidence, lift): of the products of a market that
    carry all of ``if_tags``, a share of ``confidence`` also carries ``then_tag``.

    Only tag sets count that ``min_share`` of the market's tagged products and at least
    ``min_products`` carry.  Sets are grown market by market with FP-growth, which deals the
    products over tasks by tag and counts no set that is not frequent.  Tags and markets
    are taken as stored; ``if_tags`` are in order, joined by '|'."""
    baskets = checkpoint(tags_table.where("tag IS NOT NULL").groupBy("tld", "asin")
                         .agg(F.collect_set("tag").alias("items")))
    markets = baskets.groupBy("tld").count().collect()
    found = []
    for tld, n in markets:
        needed = max(min_products, math.ceil(n * min_share - 1e-9))
        # Half a product less, so that rounding never asks for one more than needed.
        growth = FPGrowth(minSupport=(needed - 0.5) / n, minConfidence=min_confidence) if needed <= n else None
        if growth is None:
            continue
        rules = growth.fit(baskets.where(F.col("tld").eqNullSafe(tld)).select("items")).associationRules
        found.append(rules.select(
            F.lit(tld).cast("string").alias("tld"), F.array_join(F.array_sort("antecedent"), "|").alias("if_tags"),
            F.get("consequent", F.lit(0)).alias("then_tag"), F.round(F.col("support") * n).cast("long").alias("products"),
            "confidence", "lift"))
    if not found:
        return tags_table.sparkSession.createDataFrame([], RULES_SCHEMA)
    return reduce(DataFrame.union, found)
