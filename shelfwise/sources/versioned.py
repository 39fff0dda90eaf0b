"""A table stored as numbered versions: write the next version, then switch.

Rewriting a table in place while reading it loses data, so every rewrite
goes to ``<path>/v=<n+1>``; readers take the highest committed version.
A failed write leaves an uncommitted folder that readers ignore and the next
write replaces.  Dropping a table adds a version that only says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.storage import is_committed, path_exists, write_bytes

DROPPED = "_DROPPED"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                found.append(int(name[2:]))
        return sorted(found)

    def version_path(self, n: int) -> str:
        return f"{self.path}/v={n:06d}"

    def current_version(self) -> int | None:
        committed = [v for v in self._versions() if is_committed(self.spark,
                                                                  self.version_path(v))]
        if not committed or path_exists(self.spark, f"{self.version_path(committed[-1])}/{DROPPED}"):
            return None
        return committed[-1]

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame:
        v = self.current_version()
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(self.version_path(v))

    def write_next(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and return its number."""
        existing = self._versions()
        n = (existing[-1] + 1) if existing else 1
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(n))
        return n

    def drop(self) -> None:
        """Readers no longer find the table, and the next write starts it anew.
        Files of old versions stay.  Dropping a missing table does nothing."""
        if self.exists():
            folder = self.version_path(self._versions()[-1] + 1)
            for marker in (DROPPED, "_SUCCESS"):
                write_bytes(self.spark, f"{folder}/{marker}", b"")
