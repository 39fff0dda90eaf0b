"""Mixing sources to target weights.

The mix is made of blocks of equally many words. They are as large as the
smallest source allows, so that it gets its share too. However many blocks
there are, only a few per source are ranked. Sources get whole blocks by
Sainte-Laguë apportionment: the next block always goes to the highest quotient
of votes and odd divisors 1, 3, 5, ..., which keeps every share as close to its
target as whole blocks allow. Large sources are dealt over shards by a seeded
hash, and quotas are integers per shard. Each shard lays its documents out in
seeded order and takes blocks from the beginning, going round again when its
quota is more than it holds.

A third of all rows in one source is fine: running totals are only ever taken
inside a shard, and the number of shards is bounded, so the tables of sources
and shards stay small at any input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.text import free_name
from shelfwise.sources.storage import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
MAX_SHARDS = 1024
MIN_SHARD_WORDS = 1_000_000
#: A block holds this many words at most, and this part of the smallest source's target.
MAX_BLOCK_WORDS, BLOCK_PART = 1024, 1000
#: Tables of up to this many rows are sent to all tasks; longer ones are joined by shuffle.
MAX_BROADCAST_ROWS = 100_000


def word_count(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """``(source, weight)``: the weights dealt in turn to the distinct sources in
    code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (sources.select("source").distinct().withColumn("place", place % len(weights))
            .select("source", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                           (F.col("place") + 1).cast("int")).alias("weight")))


def source_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size, weight)``.

    ``share`` of all words is split by weight. A target stops at
    ``max_repeats`` times its source's size, and what is over goes to the other
    sources by weight. Sources are taken by how soon they reach that limit;
    the level of the first that does not reach it holds for all after it.
    """
    limit = F.col("source_size") * max_repeats
    order = Window.orderBy(F.expr("limit / nullif(weight, 0)").asc_nulls_last(), F.col("source"))
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = (sources.withColumn("limit", limit.cast("double"))
              .withColumn("level", (F.sum("source_size").over(Window.partitionBy()) * share - before)
                          / F.nullif(weights, F.lit(0.0)))
              .withColumn("open", F.col("level") * F.col("weight") < F.col("limit"))
              .withColumn("level", F.max(F.when(F.col("open"), F.col("level"))).over(Window.partitionBy())))
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return levels.withColumn("target", target).drop("limit", "level", "open")


def block_size(targets: DataFrame) -> int:
    """Words per block, so that rounding to whole blocks hardly changes any ``target`` above 0."""
    smallest = targets.where("target > 0").agg(F.min("target")).first()[0]
    return max(1, min(MAX_BLOCK_WORDS, int((smallest or 0) / BLOCK_PART)))


def apportion_blocks(parts: DataFrame, block_words: int) -> DataFrame:
    """Add ``blocks`` to ``parts(source, shard, votes, ...)`` by highest quotients.

    As many blocks are dealt as all votes hold. How many a part gets can only
    differ from its exact share by rounding and by the common shift that makes
    the total fit, so everything below that range is dealt at once and only the
    quotients inside it are ranked: about four per part.
    """
    exact = F.col("votes") / F.lit(float(block_words))
    total = F.round(F.sum(exact).over(Window.partitionBy())).cast("long")
    slack = F.coalesce(exact * F.count("*").over(Window.partitionBy()) / F.nullif(total * 2, F.lit(0)), F.lit(0.0)) + 0.5
    ranged = (parts.withColumn("total", total)
              .withColumn("low", F.greatest(F.floor(exact - slack), F.lit(0)))
              .withColumn("high", F.ceil(exact + slack))
              .withColumn("open", F.col("total") - F.sum("low").over(Window.partitionBy())))
    seat = F.explode(F.sequence("low", "high")).alias("seat")
    quotients = ranged.select("source", "shard", "open", "votes", seat)
    rank = F.row_number().over(Window.orderBy(
        (F.col("votes") / (2 * F.col("seat") + 1)).desc(), "source", "shard", "seat"))
    won = (quotients.withColumn("rank", rank).where("rank <= open AND votes > 0")
           .groupBy("source", "shard").agg(F.count("*").alias("won")))
    keys = won.select(F.col("source").alias("won_source"), F.col("shard").alias("won_shard"), "won")
    return (ranged.join(keys, F.col("source").eqNullSafe(F.col("won_source"))
                        & (F.col("shard") == F.col("won_shard")), "left")
            .withColumn("blocks", F.col("low") + F.coalesce("won", F.lit(0)))
            .drop("total", "low", "high", "open", "won_source", "won_shard", "won"))


def _plan(docs: DataFrame, weights: DataFrame | list[float], id_column: str, text_column: str,
          source_column: str, share: float, max_repeats: int, block_words: int | None,
          seed: int) -> DataFrame:
    """Per row of ``docs``: id, size, its place ``row_hash``, its source's size and
    target, its shard, and the words taken."""
    sized = checkpoint(docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        word_count(text_column).alias("size"), _row_hash(id_column, text_column, seed).alias("row_hash")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = cyclic_weights(sources, weights) if isinstance(weights, list) else weights
    weighted = (sources.join(given.select(F.col("source").alias("for_source"), "weight"),
                             F.col("source").eqNullSafe(F.col("for_source")), "left")
                .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    by_share = F.ceil(F.col("source_size") * MAX_SHARDS / F.nullif(F.sum("source_size").over(Window.partitionBy()), F.lit(0)))
    shards = F.least(F.ceil(F.col("source_size") / MIN_SHARD_WORDS), F.coalesce(by_share, F.lit(1)))
    targets = checkpoint(source_targets(weighted, share, max_repeats)
                         .withColumn("shards", F.greatest(shards, F.lit(1)))
                         .withColumnRenamed("source", "of_source").drop("weight"))
    block_words = block_words or block_size(targets)
    dealt = (sized.join(_small(targets), F.col("source").eqNullSafe(F.col("of_source")))
             .withColumn("shard", F.pmod("row_hash", "shards")).drop("of_source"))
    parts = dealt.groupBy("source", "shard").agg(
        F.sum("size").alias("part_size"),
        F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    votes = F.coalesce(F.col("target") * F.col("part_size") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    held = F.ceil(F.col("part_size") / block_words)
    quotas = checkpoint(
        apportion_blocks(parts.withColumn("votes", votes), block_words)
        .withColumn("blocks", F.least("blocks", held * max_repeats))
        .select(F.col("source").alias("of_source"), F.col("shard").alias("of_shard"),
                F.expr(f"coalesce(blocks div nullif(ceil(part_size / {block_words}), 0), 0)").alias("rounds"),
                (F.coalesce(F.expr(f"blocks % nullif(ceil(part_size / {block_words}), 0)"), F.lit(0))
                 * block_words).alias("extra")))
    line = Window.partitionBy("source", "shard").orderBy("row_hash", "id")
    before = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return (dealt.withColumn("before", before)
            .join(_small(quotas), F.col("source").eqNullSafe(F.col("of_source"))
                  & (F.col("shard") == F.col("of_shard")))
            .withColumn("taken", F.col("rounds") * F.col("size") + F.greatest(
                F.least(F.col("extra") - F.col("before"), F.col("size")), F.lit(0))))


def _row_hash(id_column: str, text_column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))


def mix_sources(docs: DataFrame, weights: DataFrame | list[float], id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source", share: float = 1.5,
                max_repeats: int = 2, block_words: int | None = None, seed: int = 0) -> DataFrame:
    """How many words of each row the mix takes, repeats counted.

    ``weights`` are ``(source, weight)`` rows, or a list that is dealt in turn
    to the sources in order. The mix holds ``share`` times all words, split as
    ``source_targets`` says. Returns the id, ``source``, ``size``,
    ``source_size``, ``target`` and ``taken``, one row per row of ``docs``. No
    row gives more than ``max_repeats`` times its size. Blocks hold ``block_words``
    words, or as many as ``block_size`` finds. The same rows and seed
    give the same mix. A null source is a source of its own; null and wordless
    texts have size 0 and give nothing; an empty table gives no rows.
    """
    plan = _plan(docs, weights, id_column, text_column, source_column, share, max_repeats,
                 block_words, seed)
    return plan.select(F.col("id").alias(id_column), "source", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, weights: DataFrame | list[float], id_column: str = "doc_id",
                    text_column: str = "text", source_column: str = "source", share: float = 1.5,
                    max_repeats: int = 2, block_words: int | None = None, seed: int = 0) -> DataFrame:
    """The mix itself: whole rows of ``docs``, repeated as often as they are taken.

    A row at the end of its shard's quota is taken when at least half of it is
    inside. Texts are not shuffled: a row finds out from its own hash whether it
    is before the end of the quota.
    """
    plan = _plan(docs, weights, id_column, text_column, source_column, share, max_repeats,
                 block_words, seed)
    inside = (F.col("before") + F.col("size") / 2 <= F.col("extra")) & (F.col("extra") > 0)
    ends = checkpoint(plan.groupBy("source", "shard").agg(
        F.first("rounds").alias("rounds"), F.first("shards").alias("shards"),
        F.max(F.when(inside, F.col("row_hash"))).alias("last")))
    of_source, row_hash = free_name(docs, "of_source"), free_name(docs, "row_hash")
    names = {c: free_name(docs, f"mix_{c}") for c in ("source", "shard", "shards", "rounds", "last")}
    ends = ends.select(*(F.col(c).alias(n) for c, n in names.items()))
    counts = _small(ends.groupBy(names["source"]).agg(F.first(names["shards"]).alias(names["shards"]))
                    .withColumnRenamed(names["source"], of_source))
    hashed = docs.withColumn(row_hash, _row_hash(id_column, text_column, seed))
    placed = (hashed.join(counts, F.col(source_column).eqNullSafe(F.col(of_source)))
              .join(_small(ends.drop(names["shards"])),
                    F.col(source_column).eqNullSafe(F.col(names["source"]))
                    & (F.pmod(row_hash, names["shards"]) == F.col(names["shard"]))))
    copies = F.col(names["rounds"]) + F.coalesce((F.col(row_hash) <= F.col(names["last"])).cast("int"), F.lit(0))
    copy = free_name(docs, "copy")
    return (placed.withColumn(copy, F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
            .select(*(F.col(f"`{c}`") for c in docs.columns)))
