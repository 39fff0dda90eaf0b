"""Record linkage by vehicle identification number (VIN), typing slips included."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ordered import row_number
from shelfwise.sources.storage import checkpoint


def _without_each_character(text: Column) -> Column:
    """The text itself and every version of it that lacks one character."""
    return F.array_distinct(F.concat(F.array(text), F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.concat(F.left(text, i - 1), F.substring(text, i + F.lit(1), F.length(text))))))


def _one_slip_apart(a: Column, b: Column) -> Column:
    """One character replaced, missing or extra, or two neighbours swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.length(a)), lambda i: F.concat(
        F.left(a, i - 1), F.substring(a, i + F.lit(1), F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + F.lit(2), F.length(a))) == b)
    return (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & swapped)


def match_vins(records: DataFrame, others: DataFrame) -> DataFrame:
    """(page_id, other_page_id, edits): the same vehicle in two lists of (page_id, vin).

    VINs are compared in upper case without white space; null and empty ones match nothing.
    Pairs are taken by edits (0 for equal VINs, 1 for one slip), then by the first list's
    page_id, then by the other's, and each record matches at most once.

    Equal VINs are numbered in both lists and joined by number, so a VIN that many records
    share costs one row per record.  For slips, two VINs one apart always agree once one
    character is taken from each or from the longer, so an equality join on these versions
    finds all of them.  A pair is taken when it comes first for both of its records; then
    the pairs of these records go, until none is left."""
    def cleaned(rows: DataFrame, name: str) -> DataFrame:
        vin = F.upper(F.regexp_replace("vin", r"\s+", ""))
        return rows.select(F.col("page_id").alias(name), vin.alias("vin")).where("vin <> ''")

    a = checkpoint(row_number(cleaned(records, "a"), ["vin"], [F.col("a")], "n"))
    b = checkpoint(row_number(cleaned(others, "b"), ["vin"], [F.col("b")], "n"))
    matched = [checkpoint(a.join(b, ["vin", "n"]).select("a", "b", F.lit(0).alias("edits")))]
    left, right = (rows.join(matched[0], side, "left_anti").select(side, F.col("vin").alias(f"vin_{side}"),
                                                                  F.explode(_without_each_character(F.col("vin"))).alias("key"))
                   for rows, side in ((a, "a"), (b, "b")))
    pairs = checkpoint(left.join(right, "key").drop("key").distinct()
                       .where(_one_slip_apart(F.col("vin_a"), F.col("vin_b"))).select("a", "b"))
    while not pairs.isEmpty():
        first_b = pairs.groupBy("a").agg(F.min("b").alias("b"))
        first_a = pairs.groupBy("b").agg(F.min("a").alias("a"))
        taken = checkpoint(first_b.join(first_a, ["a", "b"]).select("a", "b", F.lit(1).alias("edits")))
        matched.append(taken)
        pairs = checkpoint(pairs.join(taken, "a", "left_anti").join(taken, "b", "left_anti").select("a", "b"))
    return reduce(DataFrame.union, matched).select(F.col("a").alias("page_id"), F.col("b").alias("other_page_id"), "edits")
