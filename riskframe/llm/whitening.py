"""Whitening of embeddings: new axes along which the vectors have unit variance and no correlation."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import materialize

EPS = float(np.finfo(float).eps)
#: Entries of the rows that are reduced at once.
ENTRIES_AT_ONCE = 1 << 20
#: Triangles that one task stacks when the tasks' results are merged.
FAN_IN = 32
#: Variances closer than this, relative to the larger, may share their directions.
CLOSE = 1e-3


@dataclass(frozen=True)
class Whitening:
    """``directions`` are unit vectors by falling variance; ``total_variance`` sums over all dimensions."""

    rows: int
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def explained(self) -> np.ndarray:
        """Share of the total variance along each direction."""
        return self.variances / self.total_variance if self.total_variance else np.zeros(len(self.variances))


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector has entries, all of them finite, and the most frequent length (the larger of equally frequent ones)."""
    entries = F.col(column)
    broken = F.exists(entries, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == math.inf))
    rows = vectors.where(entries.isNotNull() & (F.size(entries) > 0) & ~broken)
    usual = rows.groupBy(F.size(entries).alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    return rows.where(F.size(entries) == usual.length) if usual else rows


def fit(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening | None:
    """The ``components`` directions of largest variance of the vectors, all usable and of one length; None without rows.

    One pass adds up the rows for the mean, a second reduces the centred rows,
    block by block, to the triangle R of a QR factorisation; the triangles of
    the tasks are stacked and reduced in turn, so no task holds more than a
    few.  The singular values of R and its right singular vectors give the
    variances and directions without ever forming the covariance matrix, whose
    small eigenvalues would lose half their digits.  Directions along which
    the vectors do not vary are left out.
    """
    rows = vectors.select(F.col(column).cast("array<double>").alias("v"))
    sums = (
        rows.mapInArrow(_sums, "n long, sums array<double>")
        .select("n", F.posexplode("sums").alias("at", "value"))
        .groupBy("at")
        .agg(F.sum("value").alias("value"), F.sum("n").alias("n"))
        .orderBy("at")
        .collect()
    )
    if not sums:
        return None
    n = sums[0].n
    mean = np.array([s.value for s in sums]) / n

    def triangle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.empty((0, len(mean)))
        for block in _blocks(batches):
            r = np.linalg.qr(np.vstack([r, block - mean]), mode="r")
        yield from _packed(r)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.empty((0, len(mean)))
        for batch in batches:
            for part in batch["r"].to_pylist():
                r = np.linalg.qr(np.vstack([r, np.frombuffer(part).reshape(-1, len(mean))]), mode="r")
        yield from _packed(r)

    parts = materialize(rows.mapInArrow(triangle, "r binary"))
    while (tasks := parts.count()) > 1:
        parts = materialize(parts.repartition(-(-tasks // FAN_IN)).mapInArrow(merged, "r binary"))
    r = np.frombuffer(parts.first().r).reshape(-1, len(mean))
    values, directions = right_singular(r, components)
    return Whitening(n, mean, directions, values**2 / n, float((r * r).sum()) / n)


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """The rows with ``column`` replaced by an array of their whitened coordinates, one per direction of the model."""
    scaled = (model.directions / np.sqrt(model.variances)[:, None]).T
    table = vectors.withColumn(column, F.col(column).cast("array<double>"))
    names, schema = table.columns, table.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch[column], len(model.mean))
            out = ((rows - model.mean) @ scaled).ravel()
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * scaled.shape[1]
            white = pa.ListArray.from_arrays(offsets, out)
            yield pa.RecordBatch.from_arrays([white if c == column else batch[c] for c in names], names)

    return table.mapInArrow(run, schema)


def identity_error(whitened: DataFrame, column: str, components: int) -> float | None:
    """Largest absolute entry of the covariance of whitened vectors minus the identity; None without rows or directions."""
    w = [F.element_at(column, i + 1) for i in range(components)]
    entries = [F.abs(F.covar_pop(w[i], w[j]) - float(i == j)) for i in range(components) for j in range(i + 1)]
    if not entries:
        return None
    found = [e for e in whitened.agg(*entries).first() if e is not None]
    return max(found) if found else None


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The vectors as matrices of a bounded number of entries."""
    for batch in batches:
        if batch.num_rows:
            width = len(batch["v"][0])
            step = max(1, ENTRIES_AT_ONCE // width)
            for start in range(0, batch.num_rows, step):
                yield _matrix(batch["v"].slice(start, step), width)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0, 0.0
    for block in _blocks(batches):
        n, total = n + len(block), total + block.sum(axis=0)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.tolist()])], ["n", "sums"])


def _packed(r: np.ndarray) -> Iterator[pa.RecordBatch]:
    if len(r):
        yield pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(r).tobytes()], pa.binary())], ["r"])


# The solver for one triangle, whose size depends on the length of the vectors alone.


def right_singular(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest singular values of the triangle ``r`` and their right singular vectors, as rows; values of zero are left out."""
    width = r.shape[1]
    square = np.zeros((width, width))
    square[: len(r)] = r
    scale = np.abs(square).max(initial=0.0)
    if not scale:
        return np.zeros(0), np.zeros((0, width))
    a, b, turned = bidiagonal(square / scale)
    squares = np.sort(squared_values(a * a, b * b))[::-1]
    squares = squares[:most][squares[:most] > (EPS * width) ** 2 * squares[0]]
    found: list[np.ndarray] = []
    for i, value in enumerate(squares):
        near = [found[j] for j in range(i) if squares[j] - value <= CLOSE * squares[j]]
        found.append(twisted_vector(a, b, value, near))
    vectors = np.array(found) @ turned.T
    return scale * np.sqrt(squares), vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector v for which x - 2 v (v x) has nothing but its first entry; zero if x is already so."""
    v = x.astype(float).copy()
    if not np.any(v[1:]):
        return np.zeros_like(v)
    v[0] += math.copysign(np.linalg.norm(x), x[0])
    return v / np.linalg.norm(v)


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and V, with r = U B V' for orthogonal U and V, by Householder reflections."""
    m, width = r.copy(), r.shape[1]
    v = np.eye(width)
    for k in range(width):
        left = _reflector(m[k:, k])
        m[k:, k:] -= 2 * np.outer(left, left @ m[k:, k:])
        if k + 2 < width:
            right = _reflector(m[k, k + 1 :])
            m[k:, k + 1 :] -= 2 * np.outer(m[k:, k + 1 :] @ right, right)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ right, right)
    return np.diag(m).copy(), np.diag(m, 1).copy(), v


def squared_values(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix with squared entries ``q`` and ``e``, each to high relative accuracy.

    Differential quotient-difference sweeps with shifts.  A sweep without
    shift also gives a lower bound of the smallest value, by which the next
    sweep shifts; it is never too large, so no sweep has to be taken back.
    Where an entry of ``e`` no longer matters, the matrix falls into two.
    """
    found, open_parts = [], [(q.tolist(), e.tolist(), 0.0)]
    while open_parts:
        q, e, shifted = open_parts.pop()
        if len(q) == 1:
            found.append(q[0] + shifted)
            continue
        q, e, pivots = _sweep(q, e, 0.0)
        least = 1 / sum(1 / p for p in pivots) if min(pivots) > 0 else 0.0
        cut = next((i for i in reversed(range(len(e))) if e[i] <= EPS**2 * (shifted + least)), None)
        if cut is not None:
            open_parts += [(q[: cut + 1], e[:cut], shifted), (q[cut + 1 :], e[cut + 1 :], shifted)]
            continue
        shift = least * (1 - 4 * len(q) * EPS)
        moved = _sweep(q, e, shift) if shift > EPS * shifted else None
        if moved and min(moved[2]) >= 0:
            q, e, shifted = moved[0], moved[1], shifted + shift
        open_parts.append((q, e, shifted))
    return np.array(found)


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    d = q[0] - shift
    new_q, new_e, pivots = [], [], [d]
    for below, right in zip(e, q[1:], strict=True):
        top = d + below
        ratio = right / top if top else 0.0
        new_q.append(top)
        new_e.append(below * ratio)
        d = (d * ratio if top else right) - shift
        pivots.append(d)
    return [*new_q, d], new_e, pivots


def twisted_vector(a: np.ndarray, b: np.ndarray, value: float, near: list[np.ndarray]) -> np.ndarray:
    """Unit eigenvector of B'B to the eigenvalue ``value``, orthogonal to those in ``near``.

    B'B - value is factorised from the top and from the bottom.  Where the two
    meet with the least remainder, the vector follows by products alone.  For
    nearly equal eigenvalues, other meeting points give other directions; the
    best one that is new is taken.
    """
    n, tiny = len(a), EPS * EPS * max(value, EPS)
    down, up = np.zeros(n), np.zeros(n)
    s, p = np.zeros(n), np.zeros(n)
    s[0] = -value
    for i in range(n - 1):
        pivot = s[i] + a[i] ** 2 or tiny
        down[i] = a[i] * b[i] / pivot
        s[i + 1] = b[i] ** 2 * s[i] / pivot - value
    p[-1] = a[-1] ** 2 - value
    for i in reversed(range(n - 1)):
        pivot = b[i] ** 2 + p[i + 1] or tiny
        up[i] = a[i] * b[i] / pivot
        p[i] = a[i] ** 2 * (p[i + 1] / pivot if b[i] else 1.0) - value
    remainder = np.abs(s + p + value)
    remainder[-1] = abs(s[-1] + a[-1] ** 2)
    best, share = np.zeros(n), 0.0
    for k in np.argsort(remainder, kind="stable"):
        z = np.zeros(n)
        z[k] = 1.0
        for i in reversed(range(k)):
            z[i] = -down[i] * z[i + 1]
        for i in range(k, n - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in near:
                z -= (z @ other) * other
        left = float(np.linalg.norm(z))
        if left > share:
            best, share = z / left, left
        if share > 0.5:
            break
    return best
