"""Whitening of embeddings: uncorrelated components with variance one.

The eigenvectors of the covariance are found incrementally. Each task starts from an
empty spectrum and adds one vector after the other: the change of the centred scatter
matrix has rank one, so the new eigenvalues are the roots of a secular equation, and
components that the change does not touch are left out (deflation). The tasks' spectra
are then combined, again by rank-one updates: one per eigenvector, and one for the
distance of the means. A last pass over all vectors computes the covariance in the
coordinates found (Rayleigh-Ritz), which removes what rounding has built up.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.vectors import as_matrix, is_finite_vector
from shelfwise.session import new_run_dir
from shelfwise.sources.storage import materialize

EPS = np.finfo(float).eps
#: Halvings of the bracket around each root, which exhaust double precision.
HALVINGS = 52
#: Partial results that one task combines.
FAN_IN = 16


# --- rank-one updates ----------------------------------------------------------------------

def _merge_equal(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, tolerance: float) -> None:
    """Within each run of equal eigenvalues, turn the vectors so that only the last has a
    share in the update. Works in place."""
    equal = np.diff(values) <= tolerance
    starts = np.flatnonzero(equal & ~np.append(False, equal[:-1]))
    ends = np.flatnonzero(equal & ~np.append(equal[1:], False)) + 2
    for a, b in zip(starts, ends, strict=True):
        mirror = z[a:b].copy()
        size = np.linalg.norm(mirror)
        if size == 0:
            continue
        sign = 1.0 if mirror[-1] >= 0 else -1.0
        mirror[-1] += sign * size
        vectors[:, a:b] -= np.outer(vectors[:, a:b] @ mirror, mirror * (2 / (mirror @ mirror)))
        z[a:b] = 0
        z[b - 1] = -sign * size


def _secular_roots(poles: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(shares / (poles - x)) = 0``, one above each pole, and the
    matrix of ``poles - root`` (a row per root), exact also close to a pole."""
    upper = np.append(poles[1:], poles[-1] + shares.sum())
    half = (upper - poles) / 2
    rising = 1 + (shares / (poles - (poles + half)[:, None])).sum(axis=1)
    from_upper = rising < 0
    from_upper[-1] = False
    origin = np.where(from_upper, upper, poles)
    distance = poles - origin[:, None]
    low = np.where(from_upper, -half, 0)
    high = np.where(from_upper, 0, half)
    high[-1] = 2 * half[-1]
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        below = 1 + (shares / (distance - middle[:, None])).sum(axis=1) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    middle = (low + high) / 2
    return origin + middle, distance - middle[:, None]


def add_outer(values: np.ndarray, vectors: np.ndarray, weight: float,
              direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum of ``vectors @ diag(values) @ vectors.T + weight * outer(direction,
    direction)``; ``values`` ascend and ``weight`` is not negative."""
    z = vectors.T @ direction
    size = np.linalg.norm(z)
    strength = weight * size ** 2
    if strength == 0:
        return values, vectors
    tolerance = 8 * EPS * max(values[-1], strength)
    vectors = vectors.copy()
    _merge_equal(values, vectors, z, tolerance)
    touched = np.flatnonzero(strength * np.abs(z) / size > tolerance)
    if not len(touched):
        return values, vectors
    poles, part = values[touched], z[touched]
    roots, distance = _secular_roots(poles, weight * part ** 2)
    # The update for which these roots are exact: its eigenvectors are orthogonal.
    gaps = poles[:, None] - poles
    np.fill_diagonal(gaps, 1)
    exact = np.sqrt(np.prod(-distance / gaps, axis=0)) * np.sign(part)
    turned = exact / distance
    turned /= np.linalg.norm(turned, axis=1)[:, None]
    values = values.copy()
    values[touched] = roots
    vectors[:, touched] = vectors[:, touched] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Spectrum:
    """Count, mean and eigenvectors of the scatter matrix of some vectors."""
    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def empty(width: int) -> Spectrum:
        return Spectrum(0, np.zeros(width), np.zeros(width), np.eye(width))

    def with_mean(self, n: int, mean: np.ndarray) -> Spectrum:
        """Add the scatter between the own mean and that of ``n`` more vectors."""
        apart = mean - self.mean
        total = self.n + n
        values, vectors = add_outer(self.values, self.vectors, self.n * n / total, apart)
        return Spectrum(total, self.mean + apart * (n / total), values, vectors)

    def combined(self, other: Spectrum) -> Spectrum:
        if not other.n:
            return self
        out = self.with_mean(other.n, other.mean)
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            values, vectors = add_outer(out.values, out.vectors, max(value, 0.0), vector)
            out = replace(out, values=values, vectors=vectors)
        return out


# --- passes over all vectors -----------------------------------------------------------------

def _folded(vectors: DataFrame, start: Callable, add: Callable, merge: Callable):
    """Fold all vectors into one small state: ``add(state, matrix)`` within a task, then
    ``merge`` of up to ``FAN_IN`` states per task until one is left. None for no vectors."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, rows = start(), 0
        for batch in batches:
            if batch.num_rows:
                flat = batch.column(0).flatten().to_numpy(zero_copy_only=False)
                state, rows = add(state, flat.reshape(batch.num_rows, -1)), rows + batch.num_rows
        if rows:
            yield pa.RecordBatch.from_pydict({"task": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                              "state": pa.array([pickle.dumps(state)], pa.binary())})

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        states = [pickle.loads(s) for s in rows.sort_values("task")["state"]]
        total = states[0]
        for state in states[1:]:
            total = merge(total, state)
        return pd.DataFrame({"task": [int(rows["task"].min()) // FAN_IN], "state": [pickle.dumps(total)]})

    schema = "task int, state binary"
    folder = new_run_dir(vectors.sparkSession, "vector-sums")
    states = materialize(vectors.mapInArrow(fold, schema), f"{folder}/0")
    step = 0
    while states.count() > 1:
        step += 1
        groups = states.groupBy(F.expr(f"task div {FAN_IN}"))
        states = materialize(groups.applyInPandas(combine, schema), f"{folder}/{step}")
    last = states.first()
    return None if last is None else pickle.loads(bytes(last.state))


def _added(a: tuple, b: tuple) -> tuple:
    return tuple(x + y for x, y in zip(a, b, strict=True))


@dataclass(frozen=True)
class Whitening:
    """``components`` has one column per component, largest variance first. ``sums`` are
    the sums of the ``n`` fitted vectors, exact for whole numbers."""
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """Distance from the mean; the large common part is taken off first, so nothing is lost."""
        near = np.rint(self.sums / self.n).astype(matrix.dtype)
        return (matrix - near) - (self.sums - self.n * near) / self.n

    def whitened(self, matrix: np.ndarray) -> np.ndarray:
        return self.centred(matrix) @ self.components / np.sqrt(self.variances)


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is finite and has the commonest length (the greatest of equally
    common ones). Empty vectors are not usable."""
    finite = vectors.where(is_finite_vector(column) & (F.size(column) > 0))
    widths = finite.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width"))
    common = widths.first()
    return finite.where(F.size(column) == (common.width if common else 0))


def fit_whitening(vectors: DataFrame, column: str = "vector", n_components: int | None = None) -> Whitening | None:
    """Fit on the distinct usable vectors of ``vectors`` (see :func:`usable_vectors`), an
    array of whole numbers or doubles.

    Components along which nothing varies are left out, so there may be fewer than
    ``n_components``. Without any usable vector there is no model. The driver holds one
    matrix of the vectors' width squared.
    """
    folder = new_run_dir(vectors.sparkSession, "whitening")
    fitted = materialize(usable_vectors(vectors, column).select(F.col(column).alias("vector")).distinct(),
                         f"{folder}/distinct")
    totals = _folded(fitted, lambda: (0, 0), lambda s, m: _added(s, (len(m), m.sum(axis=0))), _added)
    if totals is None:
        return None
    n, sums = totals
    width = len(sums)
    model = Whitening(n, sums, np.eye(width), np.ones(width), 0.0)

    def add_each(spectrum: Spectrum, matrix: np.ndarray) -> Spectrum:
        for row in model.centred(matrix):
            spectrum = spectrum.with_mean(1, row)
        return spectrum

    spectrum = _folded(fitted, lambda: Spectrum.empty(width), add_each, Spectrum.combined)
    basis = np.linalg.qr(spectrum.vectors)[0]

    def add_products(state: tuple, matrix: np.ndarray) -> tuple:
        turned = model.centred(matrix) @ basis
        return _added(state, (turned.T @ turned,))

    scatter = _folded(fitted, lambda: (0,), add_products, _added)[0] / n
    variances, turns = np.linalg.eigh((scatter + scatter.T) / 2)
    varied = np.flatnonzero(variances > width * EPS * max(variances[-1], 0))[::-1][:n_components]
    return Whitening(n, sums, basis @ turns[:, varied], variances[varied], float(np.trace(scatter)))


def identity_error(vectors: DataFrame, model: Whitening, column: str = "vector") -> float:
    """How far the covariance of the whitened distinct vectors is from the identity: the
    largest absolute difference of an entry."""
    fitted = usable_vectors(vectors, column).select(F.col(column).alias("vector")).distinct()

    def add_products(state: tuple, matrix: np.ndarray) -> tuple:
        white = model.whitened(matrix)
        return _added(state, (len(white), white.sum(axis=0), white.T @ white))

    n, sums, products = _folded(fitted, lambda: (0, 0, 0), add_products, _added)
    covariance = products / n - np.outer(sums / n, sums / n)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def whiten(model: Whitening, vector: str | Column) -> Column:
    """``array<double>``: a usable vector's whitened components."""

    @F.pandas_udf("array<double>")
    def compute(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(model.whitened(as_matrix(vectors, model.sums.dtype))), index=vectors.index)

    return compute(F.col(vector) if isinstance(vector, str) else vector)
