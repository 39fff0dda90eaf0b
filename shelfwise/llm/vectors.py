"""Helpers for columns that hold embedding vectors."""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(vector: str | Column) -> Column:
    """True for arrays without a null, NaN or infinite entry; false for null arrays."""
    column = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(column.cast("array<double>"),
                      lambda x: F.coalesce((F.abs(x) < math.inf) & ~F.isnan(x), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def on_grid(vector: str | Column, steps: int = 64, offset: int = 0) -> Column:
    """Every entry as a whole number of ``1 / steps``, rounded down, plus ``offset``."""
    column = F.col(vector) if isinstance(vector, str) else vector
    return F.transform(column, lambda x: F.floor(x.cast("double") * steps) + F.lit(offset).cast("long"))


def as_matrix(vectors: Iterable, dtype=np.int64) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros."""
    rows = [np.asarray(v, dtype) for v in vectors]
    matrix = np.zeros((len(rows), max(map(len, rows), default=0)), dtype)
    for i, row in enumerate(rows):
        matrix[i, :len(row)] = row
    return matrix
