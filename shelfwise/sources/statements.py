"""Statements that change a stored table and return no data.

Each one writes the table's next version, so a statement that fails leaves the
table as it was, and readers see either all of a statement or nothing of it. As
in SQL, a row for which a condition is unknown is not touched.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Create:
    """Create the table with these rows; fails when it exists."""
    rows: DataFrame

    def run(self, table: VersionedTable) -> None:
        if table.exists():
            raise FileExistsError(f"table exists: {table.path}")
        table.write_next(self.rows)


@dataclass(frozen=True)
class Update:
    """Set columns to SQL expressions, in their own types, where a condition holds."""
    values: Mapping[str, str]
    where: str = "true"

    def run(self, table: VersionedTable) -> None:
        rows = table.read()
        unknown = set(self.values) - set(rows.columns)
        if unknown:
            raise ValueError(f"unknown columns: {sorted(unknown)}")
        table.write_next(rows.withColumns({
            name: F.when(F.expr(self.where), F.expr(value).cast(rows.schema[name].dataType)).otherwise(F.col(name))
            for name, value in self.values.items()}))


@dataclass(frozen=True)
class Delete:
    """Delete rows where a condition holds and, if ``matching`` is given, that
    have an equal row there; ``on`` maps the table's columns to its columns."""
    where: str = "true"
    matching: DataFrame | None = None
    on: Mapping[str, str] = field(default_factory=dict)

    def run(self, table: VersionedTable) -> None:
        rows = table.read()
        holds = F.coalesce(F.expr(self.where), F.lit(False))
        if self.matching is None:
            table.write_next(rows.where(~holds))
            return
        if not self.on:
            raise ValueError("matching rows need columns to match on")
        keys = {name: f"matching_{i}" for i, name in enumerate(self.on)}
        others = self.matching.select(*(F.col(self.on[name]).alias(key) for name, key in keys.items()))
        for name, key in keys.items():
            holds = holds & (F.col(name) == F.col(key))
        table.write_next(rows.join(others, holds, "left_anti"))


@dataclass(frozen=True)
class Drop:
    """Drop the table; a missing one is no error."""

    def run(self, table: VersionedTable) -> None:
        table.drop()


def run_statements(table: VersionedTable, statements: Sequence[Create | Update | Delete | Drop]) -> None:
    """Run statements in order, each on what those before it left."""
    for statement in statements:
        statement.run(table)
