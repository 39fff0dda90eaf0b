"""Writing and loading tables: select builder, SQL batches, schema-checked
insert, upsert, typed writes and bulk CSV loads.

Targets are Parquet folders.  Keyed rewrites (upsert) go to a new version
of a :class:`~shelfwise.sources.versioned.VersionedTable`, never over the
files being read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import snake_case_name
from shelfwise.sources.storage import materialize, path_exists
from shelfwise.sources.versioned import VersionedTable

WRITE_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


class SchemaMismatchError(ValueError):
    """Incoming columns collide after renaming or are absent from the target."""


class LoadAbortedError(RuntimeError):
    """A bulk load with on_error='abort' met a bad line."""


# --- select and SQL -----------------------------------------------------------------

def select_query(df: DataFrame, columns: Sequence[str] = ("*",),
                 where: Sequence[str] | None = None, group_by: Sequence[str] | None = None,
                 having: Sequence[str] | None = None, limit: int | None = None) -> DataFrame:
    """Single-table select.  Every clause is optional; each predicate of the
    where and having lists stands alone (bracketed) and they are ANDed; only
    ``limit=None`` means no limit.  Expressions are Spark SQL fragments."""
    view = f"select_source_{uuid.uuid4().hex[:10]}"
    df.createOrReplaceTempView(view)
    sql = [f"SELECT {', '.join(columns)} FROM {view}"]
    if where:
        sql.append("WHERE " + " AND ".join(f"({w})" for w in where))
    if group_by:
        sql.append("GROUP BY " + ", ".join(group_by))
    if having:
        sql.append("HAVING " + " AND ".join(f"({h})" for h in having))
    if limit is not None:
        sql.append(f"LIMIT {int(limit)}")
    result = df.sparkSession.sql(" ".join(sql))
    # The result holds the analysed plan, so the view name is no longer needed.
    df.sparkSession.catalog.dropTempView(view)
    return result


def run_queries(spark: SparkSession, queries: Mapping[str, str | tuple[str, dict]]
                ) -> dict[str, DataFrame]:
    """Run a batch of (optionally parameterised) SQL queries; results keyed
    by query name.  Parameters are bound, never pasted into the text."""
    out = {}
    for name, q in queries.items():
        text, args = (q, None) if isinstance(q, str) else q
        out[name] = spark.sql(text, args=args) if args else spark.sql(text)
    return out


# --- conform, write, insert, upsert ---------------------------------------------------------

def conform_names(names: Sequence[str]) -> dict[str, str]:
    """Map incoming names to snake case; colliding results are an error."""
    mapped: dict[str, str] = {}
    seen: dict[str, str] = {}
    for name in names:
        new = snake_case_name(name)
        if new in seen:
            raise SchemaMismatchError(
                f"columns {seen[new]!r} and {name!r} both conform to {new!r}")
        seen[new] = name
        mapped[name] = new
    return mapped


def conform_to_table(df: DataFrame, target: T.StructType, fill_missing: bool = False
                     ) -> DataFrame:
    """Rename columns to the target's snake case, reject unknown or colliding
    columns, and cast to the target's types in the target's column order.
    Target columns the frame lacks are an error unless ``fill_missing``, in
    which case they are NULL."""
    mapped = conform_names(df.columns)
    known = {f.name for f in target.fields}
    unknown = [f"{src} -> {dst}" for src, dst in mapped.items() if dst not in known]
    if unknown:
        raise SchemaMismatchError(f"columns absent from the target: {', '.join(unknown)}")
    present = {dst: src for src, dst in mapped.items()}
    missing = [f.name for f in target.fields if f.name not in present]
    if missing and not fill_missing:
        raise SchemaMismatchError(f"missing target columns: {', '.join(missing)}")
    cols: list[Column] = []
    for f in target.fields:
        if f.name in present:
            cols.append(F.col(f"`{present[f.name]}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def apply_types(df: DataFrame, dtypes: Mapping[str, str] | None) -> DataFrame:
    if not dtypes:
        return df
    unknown = [c for c in dtypes if c not in df.columns]
    if unknown:
        raise SchemaMismatchError(f"type overrides for unknown columns: {unknown}")
    return df.select(*[F.col(c).cast(dtypes[c]).alias(c) if c in dtypes else F.col(c)
                       for c in df.columns])


def write_table(df: DataFrame, path: str, mode: str = "append",
                dtypes: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to a Parquet target that appends, replaces, or refuses
    when it already exists ('append', 'replace', 'fail'), with type
    overrides.  Returns the target read back."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {sorted(WRITE_MODES)}")
    typed = apply_types(df, dtypes)
    typed.write.mode(WRITE_MODES[mode]).parquet(path)
    return df.sparkSession.read.parquet(path)


def literal_frame(spark: SparkSession, columns: Sequence[str], rows: Sequence[Sequence]
                  ) -> DataFrame:
    """A frame from literal rows (one row or many) with given column names."""
    if rows and not isinstance(rows[0], (list, tuple)):
        rows = [rows]
    return spark.createDataFrame([tuple(r) for r in rows], list(columns))


def insert_rows(data: DataFrame, target_path: str) -> DataFrame:
    """Conform ``data`` to the existing target and append it; target columns
    the data omits are NULL.  Unknown columns fail before anything is written.
    Returns the target read back."""
    spark = data.sparkSession
    target = spark.read.parquet(target_path)
    conformed = conform_to_table(data, target.schema, fill_missing=True)
    conformed.write.mode("append").parquet(target_path)
    return spark.read.parquet(target_path)


def latest_per_key(batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest ``order`` values win (then the other
    columns, for determinism).  A max over a struct aggregates map-side."""
    rest = [c for c in batch.columns if c not in keys and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_w")
    return (batch.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [*order, *rest]])
            .select(*batch.columns))


def upsert_rows(batch: DataFrame, target: VersionedTable, keys: Sequence[str],
                on_conflict: str = "keep", order: Sequence[str] = ()) -> DataFrame:
    """Insert ``batch`` into a keyed table, writing a new version.

    on_conflict='keep': existing rows win; 'update': batch rows win.  Keys
    repeated within the batch are resolved by the greatest ``order`` columns.
    Running the same upsert twice gives the same table.  Returns the new
    version."""
    if on_conflict not in ("keep", "update"):
        raise ValueError("on_conflict must be 'keep' or 'update'")
    keys = list(keys)
    current = target.read()
    incoming = latest_per_key(batch.select(*current.columns), keys, list(order) or [])
    if on_conflict == "keep":
        merged = current.unionByName(incoming.join(current.select(*keys), keys, "left_anti"))
    else:
        merged = current.join(incoming.select(*keys), keys, "left_anti").select(
            *current.columns).unionByName(incoming)
    target.write_next(merged)
    return target.read()


# --- bulk CSV load ---------------------------------------------------------------------------

LOAD_REPORT_SCHEMA = "file_name string, rows_loaded long, rows_rejected long, status string"
HISTORY_SCHEMA = "file_path string, file_name string, load_id string"


def _list_files(spark: SparkSession, folder: str) -> list[tuple[str, str, str]]:
    """Data files directly under ``folder`` as (path, URL-encoded name, name) (driver-side listing of names
    only, through the session's Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            path = status.getPath()
            encoded = path.toUri().getRawPath().rsplit("/", 1)[-1]
            out.append((path.toString(), encoded, name))
    return sorted(out)


def _literal_path(path: str) -> str:
    """The path with characters that readers take for patterns escaped."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def bulk_load_csv(spark: SparkSession, source_dir: str, target_path: str,
                  schema: T.StructType, history_path: str, delimiter: str = ",",
                  skip: int = 1, column_count_check: bool = True, on_error: str = "continue",
                  force: bool = False) -> DataFrame:
    """Load delimited files into a Parquet target.

    Each file's first ``skip`` lines are headers.  A data line is
    loaded when it has exactly the schema's number of fields (when the check
    is on) and every value casts; other lines are rejected.  With
    on_error='continue' good lines are appended; with 'abort' any bad line
    fails the load and nothing is appended.  Files recorded in the load
    history are skipped unless ``force``.  Returns one report row per file
    loaded in this call.

    A load counts from the moment it is in the history; its finished data files
    then move into the target one by one.  Each call first moves those that an
    earlier one left behind, so a stop at any point neither loses a file nor
    loads it twice."""
    if skip < 0:
        raise ValueError("skip must not be negative")
    if on_error not in ("continue", "abort"):
        raise ValueError("on_error must be 'continue' or 'abort'")
    staging_root = f"{target_path.rstrip('/')}_staging"
    _finish_loads(spark, staging_root, history_path, target_path)
    # Scans give a row's file in URL-encoded form, so counts are joined on that.
    listed = spark.createDataFrame(_list_files(spark, source_dir),
                                   "file_path string, encoded_name string, file_name string")
    if not force and path_exists(spark, history_path):
        done = spark.read.schema(HISTORY_SCHEMA).parquet(history_path)
        listed = listed.join(done, "file_path", "left_anti")
    new = listed.collect()
    if not new:
        return spark.createDataFrame([], LOAD_REPORT_SCHEMA)
    listed = spark.createDataFrame(new, listed.schema)
    files = [_literal_path(row.file_path) for row in new]

    read_schema = T.StructType([*schema.fields, T.StructField("_corrupt", T.StringType())])
    parsed = (spark.read.schema(read_schema)
              .option("header", skip == 1).option("sep", delimiter)
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt")
              .csv(files)
              .withColumn("encoded_name", F.element_at(F.split(F.col("_metadata.file_path"), "/"),
                                                       -1)))
    if skip > 1:
        parsed = _skip_leading_lines(parsed, skip)
    tokens = F.split(F.col("_corrupt"), _regex_literal(delimiter), -1)
    if column_count_check:
        # A malformed line is one with the wrong field count or a bad value.
        good = F.col("_corrupt").isNull()
        values = [F.col(f.name) for f in schema.fields]
    else:
        # Without the count check a short or long line still loads when the
        # fields it has cast; missing fields are NULL, extra ones ignored.
        good = F.col("_corrupt").isNull()
        casts_ok = F.lit(True)
        for i, f in enumerate(schema.fields):
            tok = F.get(tokens, i)
            casts_ok = casts_ok & ~(tok.isNotNull() & (tok != "")
                                    & tok.try_cast(f.dataType).isNull())
        good = good | casts_ok
        values = [F.coalesce(F.col(f.name), F.get(tokens, i).try_cast(f.dataType))
                  for i, f in enumerate(schema.fields)]
    load_id = uuid.uuid4().hex[:12]
    staging = f"{staging_root}/{load_id}"
    staged = materialize(
        parsed.select(*[v.alias(f.name) for v, f in zip(values, schema.fields)],
                      "encoded_name", good.alias("_good")),
        f"{staging}/rows")
    counts = staged.groupBy("encoded_name").agg(
        F.count_if(F.col("_good")).alias("rows_loaded"),
        F.count_if(~F.col("_good")).alias("rows_rejected"))
    report = materialize(
        listed.join(counts, "encoded_name", "left").select(
            "file_path", "file_name",
            F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded"),
            F.coalesce(F.col("rows_rejected"), F.lit(0)).cast("long").alias("rows_rejected"),
            F.lit("LOADED").alias("status")),
        f"{staging}/report")
    if on_error == "abort":
        bad = staged.where(~F.col("_good")).count()
        if bad:
            raise LoadAbortedError(f"{bad} bad line(s); nothing was loaded")
    (staged.where(F.col("_good")).select(*[f.name for f in schema.fields])
     .write.parquet(f"{staging}/{READY}"))
    # One file, so that the load is in the history with all its files or with none.
    (report.select("file_path", "file_name", F.lit(load_id).alias("load_id")).coalesce(1)
     .write.mode("append").parquet(history_path))
    _publish(spark, staging, load_id, target_path)
    return report.drop("file_path")


#: Folder of a load's finished data files until they are in the target.
READY = "ready"


def _publish(spark: SparkSession, staging: str, load_id: str, target_path: str) -> None:
    """Move a load's data files into the target, under names that only this load uses;
    files that are there already stay as they are."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(target_path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(target_path))
    for source, _, name in _list_files(spark, f"{staging}/{READY}"):
        goal = path(f"{target_path.rstrip('/')}/{load_id}-{name}")
        if not fs.exists(goal) and not fs.rename(path(source), goal):
            raise OSError(f"could not move {source} into {target_path}")


def _finish_loads(spark: SparkSession, staging_root: str, history_path: str, target_path: str) -> None:
    """Publish what loads in the history have left in their staging folders."""
    if not path_exists(spark, history_path) or not path_exists(spark, staging_root):
        return
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(staging_root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    left = [folder for status in fs.listStatus(path(staging_root))
            if path_exists(spark, f"{staging_root}/{(folder := status.getPath().getName())}/{READY}")
            and _list_files(spark, f"{staging_root}/{folder}/{READY}")]
    if left:
        history = spark.read.schema(HISTORY_SCHEMA).parquet(history_path)
        for row in history.where(F.col("load_id").isin(left)).select("load_id").distinct().collect():
            _publish(spark, f"{staging_root}/{row.load_id}", row.load_id, target_path)


def _skip_leading_lines(parsed: DataFrame, skip: int) -> DataFrame:
    """Drop the first ``skip`` records of every file.

    Only a file's first split (block start 0) can hold its leading lines, so
    only those rows are numbered, with a window per file ordered by scan
    position; rows of later splits pass through without a shuffle."""
    tagged = (parsed.withColumn("_block", F.col("_metadata.file_block_start"))
              .withColumn("_file", F.col("_metadata.file_path"))
              .withColumn("_scan_pos", F.monotonically_increasing_id()))
    first = tagged.where(F.col("_block") == 0)
    order = Window.partitionBy("_file").orderBy("_scan_pos")
    kept_first = (first.withColumn("_line", F.row_number().over(order))
                  .where(F.col("_line") > skip).drop("_line"))
    rest = tagged.where(F.col("_block") > 0)
    return kept_first.unionByName(rest).drop("_block", "_file", "_scan_pos")


def _regex_literal(text: str) -> str:
    return re.escape(text)


# --- external databases -------------------------------------------------------------------------

def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read an external table over JDBC.  With a numeric ``partition_column``
    and bounds, the read is split into ``num_partitions`` range queries that
    run in parallel instead of one connection pulling the whole table."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs bounds and a partition count")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
               mode: str = "append", dtypes: Mapping[str, str] | None = None,
               batch_size: int = 16384) -> None:
    """Write to an external table over JDBC in batches of ``batch_size`` rows
    per round trip; modes and type overrides as :func:`write_table`."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {sorted(WRITE_MODES)}")
    writer = (apply_types(df, dtypes).write.format("jdbc").mode(WRITE_MODES[mode])
              .option("url", url).option("dbtable", table).option("batchsize", batch_size))
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()
