"""Whitening of embeddings along their leading principal components.

Spark sums up the distinct vectors and their centred products; what reaches the
driver is one number per pair of dimensions. There the covariance is brought to
tridiagonal form, and its spectrum is sliced: the signs of the pivots in an LDL'
factorisation of the shifted matrix count the eigenvalues above the shift.
Bisection isolates each leading eigenvalue by such counts, Rayleigh quotient
iteration then converges to it cubically, and counts on both sides of the result
certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.tables import materialise

COMPONENTS = 4
SCALE = 256


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of symmetric ``a`` (Householder)."""
    a = a.copy()
    for k in range(len(a) - 2):
        x = a[k + 1:, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        if size:
            v = x / size
            a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix's LDL' factorisation."""
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(off).max(initial=0.0)) + np.finfo(float).tiny
    above, pivot = 0, 1.0
    for d, o in zip((diagonal - shift).tolist(), [0.0, *off.tolist()]):
        pivot = d - o * o / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def leading_eigenpairs(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues of symmetric ``a``, falling, and their unit eigenvectors as rows.

    Equal eigenvalues can't be told apart by counts; their vectors are any
    orthogonal ones of the common space.
    """
    size = float(np.abs(a).max())
    if not size:
        return np.zeros(k), np.eye(len(a))[:k]
    a = a / size
    diagonal, off = tridiagonal(a)
    reach = np.abs(diagonal) + np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    bound = float(reach.max()) * 1.001
    slack = 64 * len(a) * np.finfo(float).eps * bound
    rng, values, vectors = np.random.default_rng(0), [], np.empty((0, len(a)))
    outside = lambda x: x - vectors.T @ (vectors @ x)
    for number in range(1, k + 1):
        low, high = -bound, bound  # more than number - 1 eigenvalues lie above low, fewer than number above high
        while True:
            alone = count_above(diagonal, off, low) == number and count_above(diagonal, off, high) == number - 1
            if alone or high - low <= slack:
                value, vector = _rayleigh(a, (low + high) / 2, outside, rng)
                right = low - slack <= value <= high + slack
                if right and count_above(diagonal, off, value - slack) >= number > count_above(diagonal, off, value + slack):
                    break
            if high - low <= slack / 4:
                raise ArithmeticError(f"eigenvalue {number} was not found near {low}")
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(diagonal, off, middle) >= number else (low, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values) * size, vectors


def _rayleigh(a: np.ndarray, shift: float, outside: Callable[[np.ndarray], np.ndarray], rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """Eigenpair near ``shift`` and orthogonal to those found; a first step with the fixed shift picks its direction.

    ``a`` has entries up to 1.
    """
    rounding = np.finfo(float).eps
    x = outside(rng.standard_normal(len(a)))
    x /= np.linalg.norm(x)
    for step in range(30):
        try:
            y = np.linalg.solve(a - shift * np.eye(len(a)), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            y = np.linalg.solve(a - (shift + 16 * rounding) * np.eye(len(a)), x)
        y = outside(outside(y / np.abs(y).max()))
        x = y / np.linalg.norm(y)
        value = float(x @ a @ x)
        if np.linalg.norm(a @ x - value * x) <= 8 * len(a) * rounding:
            break
        shift = value if step else shift
    return value, x


def _summed(vectors: DataFrame, products: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``products(rows)`` over all batches of the column ``x``, added up by Spark cell by cell."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = products(np.stack(batch["x"].to_numpy()))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = vectors.select("x").mapInPandas(add, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    found = sorted(cells.collect())
    return np.array([r.value for r in found], np.int64 if kind == "long" else float)


@dataclass(frozen=True)
class Whitening:
    """Where the vectors lie (``sums`` over ``n`` distinct ones) and how to whiten them."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the rows of ``x``; NaN along a component without variance."""
        flat = self.values <= 1e-12 * max(self.trace, 1e-300)
        return (x - self.sums / self.n) @ self.vectors.T / np.sqrt(np.where(flat, np.nan, self.values))


def integer_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, x): entries times SCALE, rounded down; rows without a vector or with a NULL or infinite entry are left out."""
    good = F.forall(vector_col, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")), F.lit(False)))
    return (rows.where(F.col(vector_col).isNotNull() & good)
            .select(F.col(id_col).alias("vec_id"), F.transform(vector_col, lambda c: F.floor(c.cast("double") * SCALE)).alias("x")))


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on vectors ``x`` of one length, each of which counts once."""
    n = distinct.count()
    sums = _summed(distinct, lambda x: x.sum(axis=0), "long")
    mean = sums / max(n, 1)
    covariance = _summed(distinct, lambda x: (x - mean).T @ (x - mean)).reshape(len(sums), -1) / max(n, 1)
    values, vectors = leading_eigenpairs((covariance + covariance.T) / 2, min(components, len(sums)))
    return Whitening(n, sums, values, vectors, float(np.trace(covariance)))


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, leading ones first.

    Columns: ``vec_id``, ``component`` from 1, ``n`` distinct vectors in the fit,
    ``deviation`` (squared distance from the mean, times n squared, exact; NULL if
    beyond a LONG), ``whitened``, ``explained`` share of the variance, and
    ``identity_error``, by how much the covariance of the whitened fit list misses
    the identity. Repeated rows stay and count once in the fit. A component
    without variance has NULL in ``whitened``. All vectors must have one length,
    else ValueError; without vectors there are no rows.
    """
    vectors = materialise(integer_vectors(rows, id_col, vector_col), "vectors")
    schema = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    lengths = vectors.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if not lengths[1]:
        return rows.sparkSession.createDataFrame([], schema)
    if lengths[0] != lengths[1]:
        raise ValueError(f"vectors have {lengths[0]} to {lengths[1]} entries")
    distinct = materialise(vectors.select("x").distinct(), "distinct-vectors")
    model = fit(distinct, components)
    k = len(model.values)
    moments = _summed(distinct, lambda x: (lambda z: np.vstack([z.sum(axis=0), z.T @ z]))(np.nan_to_num(model.apply(x)))).reshape(k + 1, k) / model.n
    spread = model.values > 1e-12 * max(model.trace, 1e-300)
    misses = np.abs(moments[1:] - np.outer(moments[0], moments[0]) - np.eye(k))[spread][:, spread]
    error = float(misses.max(initial=0.0))
    explained = model.values / model.trace if model.trace else np.zeros(k)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["x"].to_numpy())
            reach = int(np.abs(x).max()) * model.n + int(np.abs(model.sums).max())
            exact = np.int64 if reach ** 2 * x.shape[1] < 1 << 63 else object
            squares = ((x.astype(exact) * model.n - model.sums.astype(exact)) ** 2).sum(axis=1)
            deviation = pd.array([int(d) if d < 1 << 63 else None for d in squares], "Int64")
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].repeat(k), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), "n": model.n,
                "deviation": deviation.repeat(k), "whitened": pd.array(model.apply(x).ravel(), "Float64"),
                "explained": np.tile(explained, len(x)), "identity_error": error})

    return vectors.mapInPandas(project, schema)
