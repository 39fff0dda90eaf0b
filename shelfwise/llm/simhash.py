"""Near-duplicate groups by SimHash fingerprints.

Every text gets a 64-bit fingerprint of its word shingles. Two texts are linked
when their fingerprints differ in at most ``max_distance`` bits, and a group is
everything reachable over links.

Links are found with deletion-variant signatures. A fingerprint is cut into so
few segments that, for any linked pair, at least one segment differs by at most
one bit. Each segment is indexed once per bit position with that bit wiped, so
the pair meets under an equal key, and an equality join followed by a bit count
gives the exact links. Only distinct fingerprints are indexed, so exact copies
cost nothing here.

A key shared by more than ``max_bucket`` fingerprints would make that join
quadratic. The fingerprints under such keys are linked through their one-bit
neighbourhoods instead: two fingerprints at most two bits apart always share a
64-bit value at most one bit from either, all fingerprints around one value are
linked to each other, and there can be only 65 of them. That is exact as well,
so no link is lost and no task holds an unbounded bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.text import free_name, spaced_words, utf8
from shelfwise.sources.storage import checkpoint

HASH_SEED = 42
BITS = 64
#: Shingles whose bits are counted at once, which bounds memory for huge texts.
COUNT_BLOCK = 1 << 16


def _shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    if len(words) <= size:
        shingles: Iterator[bytes] = iter([b" ".join(words)] if words else [])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    return np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Bit i is set when it is set in over half of the shingle hashes; 0 without words."""
    hashes = _shingle_hashes(spaced_words(text), shingle_words)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), COUNT_BLOCK):
        octets = hashes[at:at + COUNT_BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """The signed 64-bit fingerprint of a text column; 0 for null or wordless texts."""

    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return compute(utf8(text))


def _variant_keys(fp: Column, max_distance: int) -> Column:
    """One key per segment and wiped bit: the segment's other bits and that position."""
    segments = max_distance // 2 + 1
    width = BITS // segments
    keys = []
    for bit in range(BITS):
        segment = min(bit // width, segments - 1)
        low, high = segment * width, BITS if segment == segments - 1 else (segment + 1) * width
        mask = ((1 << high) - (1 << low)) & ~(1 << bit)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(bit).alias("bit"), fp.bitwiseAND(F.lit(signed)).alias("rest")))
    return F.array(*keys)


def _neighbourhood(fp: Column) -> Column:
    """The fingerprint itself and the 64 values one bit away."""
    flips = [1 << bit for bit in range(BITS - 1)] + [-(1 << (BITS - 1))]
    return F.array(fp, *(fp.bitwiseXOR(F.lit(flip)) for flip in flips))


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 2,
                      max_bucket: int = 64) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct ``fp`` values exactly as all
    pairs at most ``max_distance`` bits apart do.

    Pairs under keys of up to ``max_bucket`` fingerprints are all returned;
    larger keys give a star per one-bit neighbourhood, with the same components.
    """
    if not 1 <= max_distance <= 2:
        raise ValueError("max_distance must be 1 or 2")
    keyed = fingerprints.select("fp", F.explode(_variant_keys(F.col("fp"), max_distance)).alias("key"))
    shared = checkpoint(keyed.select("fp", "key.bit", "key.rest")
                        .withColumn("members", F.count("*").over(Window.partitionBy("rest", "bit")))
                        .where("members > 1"))
    small = shared.where(F.col("members") <= max_bucket)
    pairs = (small.select("bit", "rest", F.col("fp").alias("a"))
             .join(small.select("bit", "rest", F.col("fp").alias("b")), ["bit", "rest"])
             .where((F.col("a") > F.col("b"))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
             .select("a", "b"))
    crowded = shared.where(F.col("members") > max_bucket).select("fp").distinct()
    if max_distance == 1:
        around = crowded.select("fp", F.explode(_neighbourhood(F.col("fp"))).alias("b"))
        stars = (around.join(crowded.select(F.col("fp").alias("b")), "b", "left_semi")
                 .where("fp > b").select(F.col("fp").alias("a"), "b"))
    else:
        stars = (crowded.select("fp", F.explode(_neighbourhood(F.col("fp"))).alias("centre"))
                 .withColumn("b", F.min("fp").over(Window.partitionBy("centre")))
                 .where("fp > b").select(F.col("fp").alias("a"), "b"))
    return pairs.union(stars).distinct()


def _grouped(docs: DataFrame, id_column: str, text_column: str, shingle_words: int,
             max_distance: int, max_bucket: int) -> DataFrame:
    """Per row of ``docs``: ``id``, ``row_hash``, ``fp`` and ``first``, the row that
    comes first in its group (by id, nulls last, then by content)."""
    prints = checkpoint(docs.select(
        F.col(id_column).alias("id"), F.xxhash64(id_column, text_column).alias("row_hash"),
        fingerprint(text_column, shingle_words).alias("fp")))
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "row_hash")
    distinct = prints.groupBy("fp").agg(F.min(order).alias("first"))
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_distance, max_bucket))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .withColumn("root", F.coalesce("root", "fp")))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    groups = rooted.drop("first").join(firsts, "root").select("fp", "first")
    return prints.join(groups, "fp")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, max_distance: int = 2,
                    max_bucket: int = 64) -> DataFrame:
    """One row per row of ``docs``: its id, ``fp`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. Null, empty and wordless texts all have fingerprint 0 and are
    linked like any others. Repeated rows give repeated results. A null id is
    ignored when choosing the smallest; a group with no other id has a null
    ``component_id``. An empty table gives no rows.
    """
    groups = _grouped(docs, id_column, text_column, shingle_words, max_distance, max_bucket)
    return groups.select(F.col("id").alias(id_column), "fp", F.col("first.id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 3, max_distance: int = 2,
                         max_bucket: int = 64) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns kept.

    The row with the smallest id stays. Rows that share an id are told apart by
    their text, and of rows equal in both one stays. A group with only null ids
    keeps one row too.
    """
    id_key, row_key = free_name(docs, "kept_id"), free_name(docs, "kept_row")
    groups = _grouped(docs, id_column, text_column, shingle_words, max_distance, max_bucket)
    firsts = groups.select(F.coalesce(F.col("first.id").cast("string"), F.lit("")).alias(id_key),
                           F.col("first.row_hash").alias(row_key)).distinct()
    keyed = docs.withColumns({id_key: F.coalesce(F.col(id_column).cast("string"), F.lit("")),
                              row_key: F.xxhash64(id_column, text_column)})
    return (keyed.join(firsts, [id_key, row_key], "left_semi")
            .dropDuplicates([id_key, row_key]).drop(id_key, row_key))
