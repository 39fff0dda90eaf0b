"""The site ledger: the 'found' and 'finished' URL lists of the image harvest.

Raw lists are lines ``(list_name, line_no, line)``.  Clean sets trim spaces,
tabs, carriage returns and line feeds and drop empty lines; case is kept.
The found list is only ever rewritten as a whole (a new version); the
finished list is only ever appended to, one line per finished site, after
that site's assets are written, so a stopped run resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.ordered import row_number
from shelfwise.sources.storage import is_committed
from shelfwise.sources.versioned import VersionedTable

FOUND = "found"
FINISHED = "finished"
LINE_SCHEMA = "list_name string, line_no long, line string"
# Characters trimmed from both ends of a ledger line.
TRIM_CHARS = " \t\r\n"


def clean_urls(raw: DataFrame) -> DataFrame:
    """Distinct (list_name, url) from raw ledger lines."""
    url = F.btrim(F.col("line"), F.lit(TRIM_CHARS))
    return (raw.select("list_name", url.alias("url"))
            .where(F.col("url").isNotNull() & (F.col("url") != "")).distinct())


def pending(clean: DataFrame) -> DataFrame:
    """Found URLs that are not finished (exact comparison)."""
    found = clean.where(F.col("list_name") == FOUND).select("url")
    finished = clean.where(F.col("list_name") == FINISHED).select("url")
    return found.join(finished, "url", "left_anti").distinct()


class SiteLedger:
    """A writable ledger kept under ``path``: a versioned found list and an
    append-only finished list."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.found = VersionedTable(spark, f"{self.path}/{FOUND}")
        self.finished_path = f"{self.path}/{FINISHED}"

    def initialize(self, raw: DataFrame) -> None:
        """Seed an empty ledger from raw ledger lines (no-op if it exists)."""
        if self.found.exists():
            return
        lines = raw.select("list_name", "line_no", "line")
        if not is_committed(self.spark, self.finished_path):
            (lines.where(F.col("list_name") == FINISHED)
             .write.mode("overwrite").parquet(self.finished_path))
        self.found.write_next(lines.where(F.col("list_name") == FOUND))

    def raw(self) -> DataFrame:
        finished = self.spark.read.schema(LINE_SCHEMA).parquet(self.finished_path)
        return self.found.read().select("list_name", "line_no", "line").unionByName(finished)

    def clean(self) -> DataFrame:
        return clean_urls(self.raw())

    def pending(self) -> DataFrame:
        return pending(self.clean())

    def rewrite_found(self, urls: DataFrame) -> None:
        """Replace the found list as a whole by ``urls`` (one column ``url``)."""
        numbered = row_number(urls.select("url").distinct(), [], [F.col("url")], "line_no")
        self.found.write_next(numbered.select(F.lit(FOUND).alias("list_name"), "line_no",
                                              F.col("url").alias("line")))

    def append_finished(self, urls: DataFrame) -> None:
        """Append site URLs to the finished list (never rewriting it)."""
        current = self.spark.read.schema(LINE_SCHEMA).parquet(self.finished_path)
        start = current.agg(F.max("line_no")).first()[0] or 0
        numbered = row_number(urls.select("url").distinct(), [], [F.col("url")], "_n")
        (numbered.select(F.lit(FINISHED).alias("list_name"),
                         (F.col("_n") + F.lit(int(start))).alias("line_no"),
                         F.col("url").alias("line"))
         .write.mode("append").parquet(self.finished_path))
