"""Small storage helpers shared by the jobs that write.

Existence checks go through the Hadoop FileSystem of the session, so they work
the same on local disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import shared_dir


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one new file; fails when it exists."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def materialize(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` once and continue from the written copy.

    This cuts the lineage: later actions read the files instead of recomputing
    the plan, and a lost executor costs a re-read, not a recomputation.
    """
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (never a local checkpoint)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
