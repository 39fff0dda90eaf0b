"""Reading the input tables.

Every table is one Parquet dataset named ``<root>/<name>.parquet``.  Reads are
lazy; selecting and filtering afterwards lets Catalyst push the projection
and the predicates into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
