"""Connected components of a link table, entirely in Spark.

The links are rewritten by alternating two steps until every component is a
star around its smallest node. The large-star step hangs each node's larger
neighbours on the smallest node it knows; the small-star step does the same for
its smaller neighbours. Both need only a minimum per node, which Spark combines
before the shuffle, and a join. The minimums are stored before the join: adaptive
execution can then split the links of a node that has very many, which it cannot
right after an aggregation on the join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.storage import checkpoint


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    smallest = checkpoint(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))
    return (both.where("b > a").join(smallest, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = checkpoint(links.groupBy("a").agg(F.min("b").alias("m")))
    moved = (links.join(smallest, "a").where("b > m")
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return moved.union(smallest).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """True when every node has one parent and no parent has a parent."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .where("up > 1 OR (up = 1 AND down = 1)").isEmpty())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``, where ``a > b`` and
    ``root`` is the smallest node of its component. Roots have a row too.

    Self links must be left out; repeated links do no harm.
    """
    links = checkpoint(links)
    while not _is_star_forest(links):
        links = checkpoint(_small_star(_large_star(links)))
    children = links.select(F.col("a").alias("node"), F.col("b").alias("root")).distinct()
    return children.union(links.select("b", "b").distinct())
