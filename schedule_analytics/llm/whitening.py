"""Whitening of embeddings: rows along their principal directions, each scaled to unit variance.

The centred rows are reduced block by block to one triangular factor R (QR), so the covariance matrix,
which would square the rounding errors, is never formed. On the driver, R, whose size depends only on the
dimensions, becomes bidiagonal by Householder reflections; the dqds algorithm (Fernando and Parlett, 1994)
finds the squared singular values to high relative accuracy, and twisted factorisations (Dhillon and
Parlett, 2004) give the directions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schedule_analytics.session import ship_package

EPS = float(np.finfo(float).eps)
ROWS_AT_ONCE = 4096


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor V of a square matrix = U B V^T."""
    a = np.array(matrix, dtype=float)
    size = len(a)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        """Unit vector w with (I - 2 w w^T) x along the first axis."""
        w = x.copy()
        w[0] += math.copysign(np.linalg.norm(x), x[0])
        norm = np.linalg.norm(w)
        return w / norm if norm > 0 else None

    for k in range(size):
        w = reflector(a[k:, k])
        if w is not None:
            a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k + 2 < size:
            w = reflector(a[k, k + 1 :])
            if w is not None:
                a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
                right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds transform; None if the shift was above the smallest eigenvalue."""
    d = q[0] - shift
    new_q, new_e = [], []
    for k, x in enumerate(e):
        if not d >= 0:
            return None
        new_q.append(d + x)
        t = q[k + 1] / new_q[-1]
        new_e.append(x * t)
        d = d * t - shift
    return (new_q + [d], new_e) if d >= 0 else None


def _bounds(q: list[float], e: list[float]) -> tuple[float, float]:
    """A safe shift and a bold one: a lower bound of the smallest eigenvalue, and an estimate from the last rows."""
    d = q[0]
    inverse = 1 / d if d > 0 else math.inf
    for k, x in enumerate(e):
        d *= q[k + 1] / (d + x)
        inverse += 1 / d if d > 0 else math.inf
    last, above = q[-1] + e[-1], q[-2] + (e[-2] if len(e) > 1 else 0.0)
    half = (above - last) / 2
    root = math.hypot(half, math.sqrt(q[-2] * e[-1]))
    return (1 - 1e-10) / inverse, (above + last) / 2 - root


def dqds(diagonal: np.ndarray, upper: np.ndarray) -> list[float]:
    """Squared singular values of an upper bidiagonal matrix, in falling order."""
    found: list[float] = []
    todo = [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in upper], 0.0)]
    while todo:
        q, e, moved = todo.pop()
        for _ in range(100 * len(q) + 100):
            cut = next((k for k, x in enumerate(e) if x <= EPS**2 * (moved + min(q[k], q[k + 1])) or x < 1e-290), None)
            if cut is not None:
                todo.append((q[cut + 1 :], e[cut + 1 :], moved))
                q, e = q[: cut + 1], e[:cut]
            if not e:
                found += [moved + x for x in q]
                break
            safe, bold = _bounds(q, e)
            for shift in (bold * (1 - 1e-12), safe, 0.0):
                if shift >= safe or shift == 0:
                    swept = _sweep(q, e, shift)
                    if swept:
                        q, e = swept
                        moved += shift
                        break
        else:
            raise ArithmeticError("the singular values did not settle")
    return sorted(found, reverse=True)


def _twisted(a: np.ndarray, b: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """Unit eigenvector of B^T B for one eigenvalue, at right angles to ``others``.

    B^T B - value is factorised from the top and from the bottom; where the two meet with the
    smallest remainder, the vector is largest, and both factors carry it on from there.
    """
    size = len(a)
    pivots, ratio = a * a, np.append(b / a[:-1], 0.0)
    tiny = EPS * EPS * max(value, 1e-290)
    down, up = np.zeros(size), np.zeros(size)
    lower, upper = np.zeros(size), np.zeros(size)
    down[0], up[-1] = -value, pivots[-1] - value
    for k in range(size - 1):
        lower[k] = pivots[k] * ratio[k] / (down[k] + pivots[k] or tiny)
        down[k + 1] = lower[k] * ratio[k] * down[k] - value
    for k in range(size - 2, -1, -1):
        t = pivots[k] / (pivots[k] * ratio[k] ** 2 + up[k + 1] or tiny)
        upper[k] = ratio[k] * t
        up[k] = up[k + 1] * t - value
    best, kept = np.zeros(size), -1.0
    for twist in np.argsort(np.abs(down + up + value), kind="stable")[:8]:
        z = np.zeros(size)
        z[twist] = 1.0
        for k in range(twist - 1, -1, -1):
            z[k] = -lower[k] * z[k + 1]
        for k in range(twist, size - 1):
            z[k + 1] = -upper[k] * z[k]
        z /= np.linalg.norm(z)
        for other in others + others:
            z -= other * (other @ z)
        norm = np.linalg.norm(z)
        if norm > kept:
            best, kept = z / norm if norm > 0 else z, norm
        if kept > 0.5:
            break
    return best


def singular_directions(factor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values, in falling order, and their right directions as columns.

    Values that are 0 to working precision are left out.
    """
    size = factor.shape[1]
    square = np.zeros((size, size))
    square[: len(factor)] = factor
    a, b, right = bidiagonalise(square)
    norm = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    if norm == 0:
        return np.zeros(0), np.zeros((size, 0))
    a = np.where(np.abs(a) < EPS * norm / 8, EPS * norm / 8, a)
    # Where the upper diagonal vanishes, the matrix falls into parts, whose vectors are at right angles.
    cuts = [0, *(np.flatnonzero(np.abs(b) <= EPS * norm / 8) + 1).tolist(), size]
    pairs = [(v, s, e) for s, e in zip(cuts, cuts[1:]) for v in dqds(a[s:e], b[s : e - 1])]
    pairs = [p for p in sorted(pairs, reverse=True)[:count] if p[0] > (size * EPS * norm) ** 2]
    vectors = np.zeros((size, len(pairs)))
    for k, (value, start, end) in enumerate(pairs):
        close = [j for j in range(k) if pairs[j][1] == start and pairs[j][0] - value < 1e-6 * pairs[j][0]]
        others = [vectors[start:end, j].copy() for j in close]
        vectors[start:end, k] = _twisted(a[start:end], b[start : end - 1], value, others)
    return np.array([p[0] for p in pairs]), right @ vectors


@dataclass
class Whitening:
    """What whitening needs to know of the rows that it was fitted to."""

    n: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float


def fixed_point(
    df: DataFrame, scale: int, offset: int = 0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(id, vector) with components floor(scale * x) + offset; integers make sums exact in any order.

    Vectors that are null or hold null, NaN, infinite or (beyond 2 ** 53 / scale) too large components are left out.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float(2**53) / scale))
    fixed = F.transform(vector_col, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")) + F.lit(offset).cast("long"))
    # The condition guards the conversion itself, because filters may run after it.
    vectors = df.select(F.col(id_col).alias("id"), F.when(usable, fixed).alias("vector"))
    return vectors.where(F.col("vector").isNotNull())


def _rows(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of equally long lists as matrices, with the place of their first row."""
    for start in range(0, len(column), ROWS_AT_ONCE):
        part = column.slice(start, ROWS_AT_ONCE)
        yield start, part.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n times the distance from the mean, exact."""
    return rows * n - sums


def _factor(df: DataFrame, size: int, prepare) -> DataFrame:
    """Reduce the rows of each partition to a triangular factor, again as rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, size))
        for batch in batches:
            for _, rows in _rows(batch.column(0), size):
                factor = np.linalg.qr(np.concatenate((factor, prepare(rows))), mode="r")
        if len(factor):
            yield pa.RecordBatch.from_arrays([pa.array(list(factor), pa.list_(pa.float64()))], names=["vector"])

    return df.select("vector").mapInArrow(run, "vector array<double>")


def fit(vectors: DataFrame, components: int = 8, merge_tasks: int = 32) -> Whitening | None:
    """Fit to all rows of (id, vector array<long>); None where there are none.

    Vectors of another length than most (of equally common lengths, the longest) take no part.
    """
    ship_package(vectors.sparkSession)
    lengths = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return None
    size, n = common.size, common.n
    used = vectors.where(F.size("vector") == size)
    sums = used.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()
    sums = [r.s for r in sums]
    exact = np.array(sums)
    factor = _factor(used, size, lambda rows: _centred(rows, n, exact) / n)
    for tasks in (merge_tasks, 1):
        factor = _factor(factor.repartition(tasks), size, lambda rows: rows)
    rows = np.array([r.vector for r in factor.collect()]).reshape(-1, size)
    squares, directions = singular_directions(rows, components)
    return Whitening(n, sums, squares / n, directions, float((rows**2).sum()) / n)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(id, deviation, whitened array<double>) of every vector that has the model's length.

    ``deviation`` is the exact sum of the squares of n * x - S over all dimensions, with S the sums of the
    n fitted rows; NULL if it exceeds a long.
    """
    ship_package(vectors.sparkSession)
    n, sums, size = model.n, np.array(model.sums), len(model.sums)
    scaled = model.directions / np.sqrt(model.variances)

    def squares(apart: np.ndarray) -> list[int | None]:
        if float(np.abs(apart).max(initial=0)) ** 2 * size < 2**62:
            return (apart * apart).sum(axis=1).tolist()
        exact = [sum(x * x for x in row) for row in apart.tolist()]
        return [x if x < 2**63 else None for x in exact]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, rows in _rows(batch.column(1), size):
                apart = _centred(rows, n, sums)
                columns = [
                    batch.column(0).slice(start, len(rows)),
                    pa.array(squares(apart), pa.int64()),
                    pa.array(list(apart / n @ scaled), pa.list_(pa.float64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "deviation", "whitened"])

    used = vectors.where(F.size("vector") == size).select("id", "vector")
    return used.mapInArrow(run, f"id {used.dtypes[0][1]}, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """Largest absolute entry of the whitened rows' covariance minus the identity; 0 without rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                sums = np.concatenate(([len(rows)], rows.sum(axis=0), (rows.T @ rows).ravel()))
                total = sums if total is None else total + sums
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["sums"])

    parts = whitened.select("whitened").mapInArrow(run, "sums array<double>")
    found = parts.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()
    if len(found) < 2:
        return 0.0
    n, *rest = [r.s for r in found]
    size = (math.isqrt(4 * len(rest) + 1) - 1) // 2
    mean = np.array(rest[:size]) / n
    covariance = np.array(rest[size:]).reshape(size, size) / n - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(size)).max())
