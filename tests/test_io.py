"""Table I/O: select builder, SQL batches, conform, insert, upsert, typed
writes and bulk CSV loads, on small tables built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import snake_case_name
from shelfwise.plans import tables
from shelfwise.sources import loading
from shelfwise.sources.versioned import VersionedTable
from tests.helpers import assert_same, data_root

ROOT = data_root("sf0.01")


def test_select_query_example_matches_sql(spark):
    df = tables.select_query(spark, ROOT, **tables.SELECT_QUERY_EXAMPLE)
    assert assert_same(df, ROOT, tables.SELECT_QUERY_EXAMPLE_SQL) > 0


def test_select_query_clauses(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "k int, v string")
    assert loading.select_query(df).count() == 3
    assert loading.select_query(df, where=["v = 'a' OR v = 'b'", "k > 1"]).count() == 2
    assert loading.select_query(df, limit=0).count() == 0
    assert loading.select_query(df, ["v", "count(*) AS n"], group_by=["v"],
                                having=["count(*) > 1"]).collect()[0].v == "b"


def test_read_sql_matches_sql(spark):
    assert assert_same(tables.read_sql(spark, ROOT), ROOT, tables.READ_SQL_SQL) > 0


def test_snake_case_rule():
    assert [snake_case_name(n) for n in ("FirstName", "First_Name", "ClientID")] == [
        "first_name", "first_name", "client_i_d"]
    with pytest.raises(loading.SchemaMismatchError):
        loading.conform_names(["FirstName", "First_Name"])


def test_conform_rejects_unknown_and_casts(spark):
    target = T.StructType([T.StructField("client_id", T.LongType()),
                           T.StructField("created_at", T.TimestampNTZType())])
    df = spark.createDataFrame([("7", "2021-01-04 05:53:22")], "ClientId string, CreatedAt string")
    row = loading.conform_to_table(df, target).collect()[0]
    assert row.client_id == 7 and row.created_at == dt.datetime(2021, 1, 4, 5, 53, 22)
    bad = spark.createDataFrame([("7", "x")], "ClientId string, Extra string")
    with pytest.raises(loading.SchemaMismatchError):
        loading.conform_to_table(bad, target)


def test_insert_rows_null_fills_and_rejects(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "a", "x")], "id long, name string, note string").write.parquet(path)
    data = loading.literal_frame(spark, ["Id", "Name"], [(2, "b")])
    out = sorted(tuple(r) for r in loading.insert_rows(data, path).collect())
    assert out == [(1, "a", "x"), (2, "b", None)]
    with pytest.raises(loading.SchemaMismatchError):
        loading.insert_rows(loading.literal_frame(spark, ["Id", "Nope"], [(3, "c")]), path)
    assert spark.read.parquet(path).count() == 2


def test_upsert_keep_update_and_idempotent(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path / "kv"))
    target.write_next(spark.createDataFrame([(1, "a", 0)], "k long, v string, ts int"))
    batch = spark.createDataFrame([(1, "b", 1), (2, "c", 1), (2, "d", 2)],
                                  "k long, v string, ts int")
    keep = sorted((r.k, r.v) for r in loading.upsert_rows(batch, target, ["k"], "keep",
                                                          ["ts"]).collect())
    assert keep == [(1, "a"), (2, "d")]
    again = sorted((r.k, r.v) for r in loading.upsert_rows(batch, target, ["k"], "keep",
                                                           ["ts"]).collect())
    assert again == keep
    update = sorted((r.k, r.v) for r in loading.upsert_rows(batch, target, ["k"], "update",
                                                            ["ts"]).collect())
    assert update == [(1, "b"), (2, "d")]


def test_write_table_modes(spark, tmp_path):
    path = str(tmp_path / "w")
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    loading.write_table(df, path, "append", {"a": "bigint"})
    out = loading.write_table(df, path, "append", {"a": "bigint"})
    assert out.count() == 2 and dict(out.dtypes)["a"] == "bigint"
    with pytest.raises(Exception):
        loading.write_table(df, path, "fail")
    assert spark.read.parquet(path).count() == 2
    assert loading.write_table(df, path, "replace").count() == 1


SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("d", T.DateType()),
                       T.StructField("n", T.IntegerType()),
                       T.StructField("s", T.DecimalType(18, 2))])


def _write_files(folder, files):
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_text("k,d,n,s\n" + "\n".join(lines) + "\n")


def test_bulk_load_counts_skips_and_aborts(spark, tmp_path):
    # Made-up delimited files with a short line, a long line and a bad value.
    src = tmp_path / "in"
    _write_files(src, {"a.csv": ["1,2021-01-01,3,4.50", "2,2021-01-02,,", "3,2021-01-03,5"],
                       "b.csv": ["4,2021-01-04,6,7.00,extra", "5,not-a-date,1,1.00"],
                       "c.csv": []})
    target, history = str(tmp_path / "t"), str(tmp_path / "h")
    report = {r.file_name: (r.rows_loaded, r.rows_rejected, r.status) for r in
              loading.bulk_load_csv(spark, str(src), target, SCHEMA, history).collect()}
    assert report == {"a.csv": (2, 1, "LOADED"), "b.csv": (0, 2, "LOADED"),
                      "c.csv": (0, 0, "LOADED")}
    assert spark.read.parquet(target).count() == 2
    assert loading.bulk_load_csv(spark, str(src), target, SCHEMA, history).count() == 0
    assert spark.read.parquet(target).count() == 2
    assert loading.bulk_load_csv(spark, str(src), target, SCHEMA, history, force=True).count() == 3
    assert spark.read.parquet(target).count() == 4
    with pytest.raises(loading.LoadAbortedError):
        loading.bulk_load_csv(spark, str(src), str(tmp_path / "t2"), SCHEMA,
                              str(tmp_path / "h2"), on_error="abort")
    assert not (tmp_path / "t2").exists()
    loose = loading.bulk_load_csv(spark, str(src), str(tmp_path / "t3"), SCHEMA,
                                  str(tmp_path / "h3"), column_count_check=False)
    assert sum(r.rows_loaded for r in loose.collect()) == 4
    assert spark.read.parquet(str(tmp_path / "t3")).where(F.col("k") == 3).first().s is None


def test_bulk_load_skips_several_header_lines(spark, tmp_path):
    # Made-up files with a three-line preamble before the data lines.
    src = tmp_path / "pre"
    src.mkdir()
    for name, lines in {"x.csv": ["1,2021-01-01,3,4.50", "2,2021-01-02,5,6.00"],
                        "y.csv": ["3,2021-01-03,7,8.00"]}.items():
        (src / name).write_text("exported by hand\nk,d,n,s\n-- -- -- --\n" + "\n".join(lines) + "\n")
    report = {r.file_name: (r.rows_loaded, r.rows_rejected) for r in loading.bulk_load_csv(
        spark, str(src), str(tmp_path / "t"), SCHEMA, str(tmp_path / "h"), skip=3).collect()}
    assert report == {"x.csv": (2, 0), "y.csv": (1, 0)}
    assert sorted(r.k for r in spark.read.parquet(str(tmp_path / "t")).collect()) == [1, 2, 3]


@pytest.mark.parametrize("moved", [None, 0, 1])
def test_a_stopped_bulk_load_loads_each_row_once(spark, tmp_path, monkeypatch, moved):
    """A made-up stop before the load is recorded (None), or after some of its files moved."""
    incoming, target, history = (str(tmp_path / d) for d in ("in", "target", "history"))
    spark.range(0, 100, 1, 4).selectExpr("id", "id * 2 AS twice").write.option("header", True).csv(incoming)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("twice", T.LongType())])

    def load():
        return loading.bulk_load_csv(spark, incoming, target, schema, history)

    publish, listed = loading._publish, loading._list_files

    def stop(*_):
        raise KeyboardInterrupt

    def move_some(session, staging, load_id, path):
        stopped.setattr(loading, "_list_files", lambda s, folder: listed(s, folder)[:moved])
        publish(session, staging, load_id, path)
        stop()

    with monkeypatch.context() as stopped:
        stopped.setattr(loading, *(("materialize", stop) if moved is None else ("_publish", move_some)))
        with pytest.raises(KeyboardInterrupt):
            load()
    load()
    assert load().count() == 0
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == list(range(100))
