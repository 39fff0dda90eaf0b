"""Dated batch exports, the review tracker, and pool snapshots.

Exports are Parquet partitioned by ``batch_date``; writing a batch overwrites
that date's partition, so rerunning a run date replaces exactly that date, even
by an empty batch, and leaves other batches alone.  Later runs read the exports back as
history.  The tracker is append-only.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.storage import is_committed, path_exists

EXPORT_SCHEMA = ("client_id long, asin string, vc_status string, "
                 "sheet_name string, batch_date date")
TRACKER_SCHEMA = ("date_assigned string, client_id long, potential_sales decimal(18,2), "
                  "priority_rank long, priority_count long, line_no long")
POOL_SCHEMA = "client_id long, track_item string, asin string, total_sales decimal(18,2)"


def write_export(export: DataFrame, export_root: str, run_date: str) -> None:
    """Write one batch of history rows, replacing what ``run_date`` held before."""
    day = date.fromisoformat(run_date)
    (export.select("client_id", "asin", "vc_status", "sheet_name")
     .write.mode("overwrite").parquet(f"{export_root.rstrip('/')}/batch_date={day}"))


def read_exports(spark: SparkSession, export_root: str) -> DataFrame:
    """All written batches, in the column order of the history table."""
    if not path_exists(spark, export_root):
        return spark.createDataFrame([], EXPORT_SCHEMA).select(
            "client_id", "asin", "vc_status", "batch_date", "sheet_name")
    df = spark.read.schema(EXPORT_SCHEMA).parquet(export_root)
    return df.select("client_id", "asin", "vc_status", "batch_date", "sheet_name")


def read_tracker(spark: SparkSession, tracker_path: str) -> DataFrame:
    if not path_exists(spark, tracker_path):
        return spark.createDataFrame([], TRACKER_SCHEMA)
    return spark.read.schema(TRACKER_SCHEMA).parquet(tracker_path)


def append_tracker(ranked: DataFrame, tracker_path: str) -> DataFrame:
    """Append ranked clients after the tracker's last filled row.

    filled = rows whose date_assigned is non-empty; each new row gets
    line_no = filled + 1 + priority_rank.  Old rows are never rewritten.
    Returns the whole tracker after the append.
    """
    spark = ranked.sparkSession
    current = read_tracker(spark, tracker_path)
    filled = (current.where(F.col("date_assigned").isNotNull()
                            & (F.col("date_assigned") != ""))
              .agg(F.count(F.lit(1))).first()[0])
    new_rows = ranked.select(
        "date_assigned", "client_id", "potential_sales", "priority_rank", "priority_count",
        (F.lit(int(filled)) + 1 + F.col("priority_rank")).cast("long").alias("line_no"))
    new_rows.write.mode("append").parquet(tracker_path)
    return read_tracker(spark, tracker_path)


def write_pool_csv(pool: DataFrame, path: str) -> None:
    """A review pool as comma-separated text with a header line; white space
    inside values is kept (statuses differ by a leading space)."""
    (pool.select("client_id", "track_item", "asin", "total_sales")
     .write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_pool_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved review pool (CSV with header) into typed columns; empty
    sales fields read as NULL."""
    return (spark.read.schema(POOL_SCHEMA).option("header", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST").csv(path))


def snapshot_path(snapshot_root: str, run_date: str) -> str:
    return f"{snapshot_root.rstrip('/')}/run_date={run_date}"


def snapshot_exists(spark: SparkSession, snapshot_root: str, run_date: str) -> bool:
    return is_committed(spark, snapshot_path(snapshot_root, run_date))
