"""Running totals and row numbers that stay balanced under skew.

``Window.partitionBy(key).orderBy(...)`` sorts each key in one task, so one
client holding a third of the rows (or a global order with no key at all)
becomes a single straggler.  The operator here spreads every group over many
tasks instead:

1. range-partition the rows on ``(group keys, order keys)``; Spark samples the
   keys, so one hot group is cut into many contiguous slices;
2. tag each row with its slice (the partition it landed in), checkpoint
   the tagged rows so every later branch sees the same slice ids, and run
   the window per ``(group, slice)``, which is bounded by one slice's size;
3. sum each ``(group, slice)`` and turn those few rows into per-slice offsets
   (and the group total) with a window over the small slice table;
4. add the offset back with an equi-join on ``(group, slice)``; the big side
   is already hash-partitioned on those columns by step 2, so only the small
   offset table moves (AQE broadcasts it when its measured size allows).

The order must be total (a unique row order), which callers guarantee with
tie-break columns; the result is then independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.storage import checkpoint

_SLICE = "_slice"
_LOCAL = "_local_running"


def _num_slices(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_sum(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column],
                value: Column, out: str = "running",
                total_out: str | None = None,
                num_slices: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the group up to and
    including this row (a ROWS frame), and optionally ``total_out`` = the
    group's total.  ``group_by`` may be empty for one global order."""
    group_cols = [F.col(c) for c in group_by]
    n = _num_slices(df, num_slices)
    with_value = df.withColumn("_value", value)
    # The slice id depends on sampled range bounds; checkpointing pins it, so
    # the window branch and the offset branch below agree on every row.
    ranged = checkpoint(with_value
                        .repartitionByRange(n, *group_cols, *order_by)
                        .withColumn(_SLICE, F.spark_partition_id()))

    local_window = (Window.partitionBy(*group_cols, F.col(_SLICE))
                    .orderBy(*order_by)
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn(_LOCAL, F.sum("_value").over(local_window))

    slice_totals = local.groupBy(*group_by, _SLICE).agg(F.sum("_value").alias("_slice_total"))
    before = (Window.partitionBy(*group_cols).orderBy(_SLICE)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = slice_totals.withColumn(
        "_offset", F.coalesce(F.sum("_slice_total").over(before),
                              F.lit(0).cast(slice_totals.schema["_slice_total"].dataType)))
    keep = [*group_by, _SLICE, "_offset"]
    if total_out:
        whole = Window.partitionBy(*group_cols)
        offsets = offsets.withColumn(total_out, F.sum("_slice_total").over(whole))
        keep.append(total_out)
    offsets = offsets.select(*keep)

    # A NULL group key is a group like any other, so the join must match NULLs.
    keys = [*group_by, _SLICE]
    offsets = offsets.withColumnsRenamed({c: f"_of_{c}" for c in keys})
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in keys))
    joined = local.join(offsets, same, "inner")
    return (joined.withColumn(out, F.col("_offset") + F.col(_LOCAL))
            .drop(*(f"_of_{c}" for c in keys), _SLICE, _LOCAL, "_offset", "_value"))


def row_number(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column],
               out: str = "row_number", num_slices: int | None = None) -> DataFrame:
    """Gapless 1..n numbering per group (or globally) without a one-task window."""
    numbered = running_sum(df, group_by, order_by, F.lit(1).cast("long"), out=out,
                           num_slices=num_slices)
    return numbered.withColumn(out, F.col(out).cast("long"))
