"""Sharding under a byte limit by extendible hashing.

Rows are placed by the leading bits of a hash. A bucket over the limit is split
on its next bit, and only such buckets are, so shards differ in depth and all
fit. The directory maps hash prefixes to shards.

The splits are worked out on a table of byte sums per prefix, not on the rows:
one pass gives the sums at a depth somewhat beyond the expected one, and sums of
shorter prefixes follow from them. Prefixes that are still too large get a
deeper directory of their own in a further round.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.text import free_name
from shelfwise.sources.storage import checkpoint

HASH_BITS = 64
#: Splits stop here; rows that still share all these bits stay together.
MAX_DEPTH = 60
#: Leading bits that depend on a row's content alone; see ``placement_hash``.
CONTENT_BITS = 40
#: Bits that a directory goes beyond the depth at which equal buckets would fit.
EXTRA_BITS = 3
#: Directories of up to this many entries are sent to all tasks; longer ones are joined by shuffle.
MAX_BROADCAST_ENTRIES = 500_000


def placement_hash(id_column: str, text_column: str) -> Column:
    """Hash of a row's id and text. Its last bits hash the row's place in the input
    instead, so that even rows equal in everything can be split."""
    content = F.xxhash64(id_column, text_column)
    low = (1 << (HASH_BITS - CONTENT_BITS)) - 1
    return content.bitwiseAND(F.lit(~low)).bitwiseOR(
        F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit(low)))


def _prefix(value: Column, depth: int) -> Column:
    return F.shiftrightunsigned(value, HASH_BITS - depth) if depth else F.lit(0).cast("long")


def _next_directory(rows: DataFrame, first_depth: int, depth: int, max_bytes: int) -> DataFrame:
    """Entries for every prefix of ``depth`` bits in ``rows(row_hash, n_bytes)``:
    its shard's depth, bytes and rows; null depth where it has to be split further."""
    sums = rows.groupBy(_prefix(F.col("row_hash"), depth).alias("prefix")).agg(
        F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
    level = F.explode(F.sequence(F.lit(first_depth), F.lit(depth))).alias("level")
    buckets = (sums.select("prefix", "bytes", "rows", level)
               .groupBy("level", F.expr(f"shiftrightunsigned(prefix, {depth} - level)").alias("bucket"))
               .agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")))
    # One row cannot be split, nor can a bucket whose hash has no bits left.
    fits = f"(bytes <= {max_bytes} OR rows = 1 OR level = {MAX_DEPTH})"
    pair = Window.partitionBy("level", F.shiftrightunsigned("bucket", 1))
    above = (F.sum("bytes").over(pair) > max_bytes) & (F.sum("rows").over(pair) > 1)
    shards = (buckets.withColumn("split_above", above | (F.col("level") == first_depth))
              .where(f"split_above AND {fits}"))
    spread = F.explode(F.expr(f"""sequence(shiftleft(bucket, {depth} - level),
        shiftleft(bucket + 1, {depth} - level) - 1)""")).alias("prefix")
    return shards.select(spread, F.col("level").alias("depth"), "bytes", "rows").join(
        sums.select("prefix"), "prefix", "right")


def _directories(rows: DataFrame, max_bytes: int) -> list[tuple[int, DataFrame]]:
    """Directories with their depths, until every row's prefix has a shard."""
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(total, 1) / max_bytes))) + EXTRA_BITS)
    found, first = [], 0
    while True:
        entries = checkpoint(_next_directory(rows, first, depth, max_bytes))
        found.append((depth, entries.where("depth IS NOT NULL")))
        rest = entries.where("depth IS NULL").select("prefix")
        if depth == MAX_DEPTH or rest.isEmpty():
            return found
        rows = rows.join(rest, _prefix(F.col("row_hash"), depth) == F.col("prefix"), "left_semi")
        first, depth = depth + 1, min(MAX_DEPTH, depth + 2 * EXTRA_BITS)


def assign_shards(docs: DataFrame, max_bytes: int, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``docs`` with ``shard_id``, ``n_bytes``, ``shard_bytes`` and ``shard_rows``.

    ``shard_id`` is ``s`` and the bits shared by the hashes of the shard's rows.
    ``n_bytes`` is the text's length in UTF-8, 0 for null. No shard is over
    ``max_bytes`` unless one row alone is; such a row has a shard to itself,
    apart from empty texts that share its bits no further than it was split. An
    empty table gives no rows. Columns of ``docs`` with these names are replaced.
    """
    names = ("shard_id", "n_bytes", "shard_bytes", "shard_rows")
    docs = docs.drop(*(c for c in docs.columns if c.lower() in names))
    row_hash = free_name(docs, "row_hash")
    hashed = docs.withColumn(row_hash, placement_hash(id_column, text_column)).withColumn(
        "n_bytes", F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long"))
    rows = checkpoint(hashed.select(F.col(row_hash).alias("row_hash"), "n_bytes"))
    placed, shards = hashed, []
    for i, (depth, entries) in enumerate(_directories(rows, max_bytes)):
        key, shard = free_name(docs, f"prefix_{i}"), free_name(docs, f"shard_{i}")
        directory = entries.select(F.col("prefix").alias(key), F.struct(
            "depth", "bytes", "rows").alias(shard))
        if directory.count() <= MAX_BROADCAST_ENTRIES:
            directory = F.broadcast(directory)
        placed = placed.join(directory, _prefix(F.col(row_hash), depth) == F.col(key), "left").drop(key)
        shards.append(shard)
    shard = F.coalesce(*shards)
    bits = F.substring(F.lpad(F.bin(row_hash), HASH_BITS, "0"), F.lit(1), shard["depth"])
    return placed.select(*(F.col(f"`{c}`") for c in docs.columns), F.concat(F.lit("s"), bits).alias("shard_id"),
                         "n_bytes", shard["bytes"].alias("shard_bytes"), shard["rows"].alias("shard_rows"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard; a shard is small enough for one task and file."""
    sharded.repartition("shard_id").write.partitionBy("shard_id").parquet(path)
