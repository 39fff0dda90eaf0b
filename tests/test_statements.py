"""Statements on a stored table. All rows here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from shelfwise.sources.statements import Create, Delete, Drop, Update, run_statements
from shelfwise.sources.versioned import VersionedTable


def held(table):
    return sorted((tuple(r) for r in table.read().collect()), key=str)


def test_statements_change_only_rows_whose_condition_holds(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (None, "c"), (3, "b")], "id long, name string")
    gone = spark.createDataFrame([(3, "x"), (3, "y"), (None, "z")], "id long, why string")
    run_statements(table, [Drop(), Create(rows), Update({"name": "upper(name)", "id": "id + 10"}, "name = 'a'")])
    assert held(table) == sorted([(11, "A"), (2, None), (3, "b"), (None, "c"), (3, "b")], key=str)
    run_statements(table, [Delete("name = 'c'"), Delete("name <> 'q'", matching=gone, on={"id": "id"})])
    assert held(table) == sorted([(11, "A"), (2, None)], key=str)


def test_a_failing_statement_leaves_the_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    with pytest.raises(PySparkException):
        run_statements(table, [Create(rows), Delete("id = 1"), Update({"name": "raise_error('no')"})])
    assert held(table) == [(2, "b")]
    with pytest.raises(FileExistsError):
        run_statements(table, [Create(rows)])
    with pytest.raises(ValueError, match="unknown columns"):
        run_statements(table, [Update({"other": "1"})])
    run_statements(table, [Drop(), Drop()])
    assert not table.exists()
    run_statements(table, [Create(rows)])
    assert held(table) == [(1, "a"), (2, "b")]
