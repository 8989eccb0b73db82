"""Whitens embeddings: turns them so that their components are uncorrelated and have variance 1.

The directions come from the singular values of the centred vectors, not from
their covariance, which would square the rounding errors. Each task reduces its
rows to a small triangle by QR, and triangles are reduced in groups until one is
left, of which the size depends on the number of dimensions only. Householder
reflections bring that to two diagonals, whose singular values the dqds
iteration finds to full relative accuracy. Each direction then follows from a
twisted factorisation, which starts in the row where it is most pronounced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialstat.llm.shared import written
from dialstat.llm.vectors import array_sums, finite, matrix, whole_numbers

SCALE = 64
LARGEST = 1 << 40
#: So many triangles are reduced to one at a time.
GROUP = 64
EPS = np.finfo(float).eps


def bidiagonal(square: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The diagonal, the one above it, and the turn on the right that lead to them, by Householder reflections."""
    work, turn = square.copy(), np.eye(len(square))

    def mirror(x: np.ndarray) -> np.ndarray:
        out = x.copy()
        out[0] += math.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(out)
        return out / size if size else out

    for k in range(len(square)):
        v = mirror(work[k:, k])
        work[k:, k:] -= 2 * np.outer(v, v @ work[k:, k:])
        if k + 2 < len(square):
            v = mirror(work[k, k + 1 :])
            work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ v, v)
            turn[:, k + 1 :] -= 2 * np.outer(turn[:, k + 1 :] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), turn


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds transform, or None if the shift was above the smallest eigenvalue."""
    new_q, new_e, d = [], [], q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return None
        new_q.append(d + e[k])
        ratio = q[k + 1] / new_q[-1] if new_q[-1] else 1.0
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The singular values of a matrix with these two diagonals, largest first, by dqds."""
    found: list[float] = []
    parts = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        while q:
            cut = next((k for k in reversed(range(len(e))) if e[k] <= EPS**2 * (moved + min(q[k], q[k + 1]))), None)
            if cut is not None and cut + 1 < len(q) - 1:
                parts.append((q[: cut + 1], e[:cut], moved))
                q, e = q[cut + 1 :], e[cut + 1 :]
            elif cut is not None or len(q) == 1:
                found.append(moved + q.pop())
                e = e[: len(q) - 1] if q else []
            else:
                # The smaller eigenvalue of the last two rows is a good guess at the smallest of all.
                a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
                mean, half = (a + b) / 2, (a - b) / 2
                shift = max(0.0, (a * b - c) / (mean + math.hypot(half, math.sqrt(c)))) if mean else 0.0
                while (step := _step(q, e, shift)) is None:
                    shift = shift / 4 if shift > EPS * (moved + q[-1]) else 0.0
                q, e, moved = *step, moved + shift
    return np.sqrt(np.sort(np.array(found))[::-1])


class Twisted:
    """The factorisation of BᵀB minus an eigenvalue that meets in the row where the eigenvector is largest."""

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, eigenvalue: float) -> None:
        n, tiny = len(diagonal), EPS * EPS * float(np.max(diagonal**2))
        size, lower = diagonal**2, above / diagonal[:-1]
        self.down, self.up = np.zeros(n - 1), np.zeros(n - 1)
        self.top, self.bottom = np.zeros(n), np.zeros(n)

        def firm(x: float) -> float:
            return x if abs(x) > tiny else math.copysign(tiny, x)

        s, p = np.zeros(n), np.zeros(n)
        s[0], p[-1] = -eigenvalue, size[-1] - eigenvalue
        for k in range(n - 1):
            self.top[k] = firm(size[k] + s[k])
            self.down[k] = size[k] * lower[k] / self.top[k]
            s[k + 1] = self.down[k] * lower[k] * s[k] - eigenvalue
        for k in reversed(range(n - 1)):
            self.bottom[k + 1] = firm(size[k] * lower[k] ** 2 + p[k + 1])
            ratio = size[k] / self.bottom[k + 1]
            self.up[k] = lower[k] * ratio
            p[k] = p[k + 1] * ratio - eigenvalue
        middle = s + p + eigenvalue
        self.row = int(np.argmin(np.abs(middle)))
        self.middle = firm(float(middle[self.row]))

    def solve(self, right: np.ndarray) -> np.ndarray:
        """What the factorised matrix turns into ``right``."""
        y = right.copy()
        for k in range(self.row):
            y[k + 1] -= self.down[k] * y[k]
        for k in reversed(range(self.row, len(y) - 1)):
            y[k] -= self.up[k] * y[k + 1]
        y[: self.row] /= self.top[: self.row]
        y[self.row + 1 :] /= self.bottom[self.row + 1 :]
        y[self.row] /= self.middle
        for k in reversed(range(self.row)):
            y[k] -= self.down[k] * y[k + 1]
        for k in range(self.row, len(y) - 1):
            y[k + 1] -= self.up[k] * y[k]
        return y


def directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The right singular vectors for ``values``, largest first, as columns.

    Vectors of values that are nearly equal are kept at right angles to each other.
    """
    largest = float(np.max(np.abs(diagonal))) if len(diagonal) else 0.0
    diagonal = np.where(np.abs(diagonal) > EPS * largest, diagonal, EPS * largest)
    found = np.zeros((len(diagonal), len(values)))
    starts = np.random.default_rng(0).standard_normal(found.shape)
    for k, value in enumerate(values):
        close = found[:, [j for j in range(k) if values[j] - value <= 1e-3 * values[j]]]
        # Moved apart a little, or equal values would all lead to the same vector.
        factors = Twisted(diagonal, above, float(value) ** 2 * (1 - 8 * EPS * close.shape[1]))
        # Its row of the identity gives the vector at once, unless a close one may have taken it.
        vector = starts[:, k] if close.size else np.eye(len(diagonal))[factors.row]
        for turn in range(10):
            vector = factors.solve(_apart(vector, close))
            vector /= np.linalg.norm(vector)
            own = np.linalg.norm(vector - close @ (close.T @ vector))
            if turn and own > 0.5:
                break
        found[:, k] = _apart(vector, close)
    return found


def _apart(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The part of a vector at right angles to ``others``, with length 1."""
    for _ in range(3):
        vector = vector - others @ (others.T @ vector)
        vector /= np.linalg.norm(vector)
    return vector


@dataclass(frozen=True)
class Whitening:
    """How to whiten vectors of one table. ``whole`` and ``rest`` make up the mean: whole + rest / n."""

    n: int
    whole: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.whole) - self.rest / self.n

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)


def scaled_vectors(embeddings: DataFrame, offset: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``x``, whole numbers, of the finite vectors that have the commonest length."""
    good = embeddings.where(finite(F.col("embedding"))).select(F.col("vec_id").cast("long"), "embedding")
    common = good.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head()
    kept = good.where(F.size("embedding") == (common["size"] if common else -1))
    return kept.select("vec_id", F.transform(whole_numbers(F.col("embedding"), SCALE, LARGEST), lambda c: c + offset).alias("x"))


def _blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[np.ndarray]:
    return (matrix(batch.column(column), batch.num_rows) for batch in batches if batch.num_rows)


def _arrays(*rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row.ravel() for row in rows])], ["part"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of the components, then the number of vectors."""
    parts = [np.append(block.sum(axis=0), len(block)) for block in _blocks(batches, 1)]
    if parts:
        yield _arrays(np.sum(parts, axis=0))


def _triangles(fit: Whitening):
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, len(fit.whole)))
        for block in _blocks(batches, 1):
            triangle = np.linalg.qr(np.vstack([triangle, fit.centred(block)]), mode="r")
        if len(triangle):
            yield _arrays(triangle)

    return reduce


def _join_triangles(dimensions: int):
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = np.zeros((0, dimensions))
        for batch in batches:
            for part in batch.column(0):
                triangle = np.linalg.qr(np.vstack([triangle, part.values.to_numpy().reshape(-1, dimensions)]), mode="r")
        if len(triangle):
            yield _arrays(triangle)

    return reduce


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Learns to whiten from all ``vectors`` (``vec_id``, ``x``); None if there are none.

    Directions along which the vectors don't differ can't be whitened and are
    left out, so there may be fewer than ``components``.
    """
    sums = array_sums(vectors.mapInArrow(_add_up, "part array<long>"), "part", "decimal(38,0)")
    totals = [int(row.total) for row in sorted(sums.collect(), key=lambda row: row.place)]
    if not totals:
        return None
    *totals, n = totals
    dimensions = len(totals)
    mean = [divmod(total, n) for total in totals]
    fit = Whitening(n, np.array([m[0] for m in mean], np.int64), np.array([m[1] for m in mean], np.int64), np.zeros((dimensions, 0)), np.zeros(0), 0.0)
    triangles = written(vectors.mapInArrow(_triangles(fit), "part array<double>"), "triangles")
    left = triangles.count()
    while left > 1:
        left = -(-left // GROUP)
        triangles = written(triangles.repartition(left).mapInArrow(_join_triangles(dimensions), "part array<double>"), "triangles")
    last = np.array(triangles.head().part).reshape(-1, dimensions)
    square = np.zeros((dimensions, dimensions))
    square[: len(last)] = last
    # From here on everything has the size of the dimensions squared.
    diagonal, above, turn = bidiagonal(square)
    values = singular_values(diagonal, above)
    values = values[: int(np.sum(values > dimensions * EPS * values[0]))][:components]
    found = turn @ directions(diagonal, above, values)
    return Whitening(n, fit.whole, fit.rest, found, values**2 / n, float(np.sum(square**2)) / n)


def whiten(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened``, the components of each vector.

    ``deviation`` is the sum of the squared differences between the vector times
    n and the sums of all vectors; NULL if that doesn't fit into 64 bits.
    """

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(1), batch.num_rows)
                # Sums that pass 64 bits on the way come out right if the result fits.
                apart = (x - fit.whole) * np.int64(fit.n) - fit.rest
                large = fit.n**2 * np.sum(fit.centred(x) ** 2, axis=1) >= 2.0**63
                columns = [pa.array(np.einsum("ij,ij->i", apart, apart), mask=large), pa.array(list(fit.whitened(x)), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["vec_id", "deviation", "whitened"])

    return vectors.mapInArrow(turn, "vec_id long, deviation long, whitened array<double>")


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [w.T @ w for w in (fit.whitened(block) for block in _blocks(batches, 1))]
        if parts:
            yield _arrays(np.sum(parts, axis=0))

    k = len(fit.variances)
    sums = array_sums(vectors.mapInArrow(multiply, "part array<double>"), "part", "double") if k else None
    return max((abs(row.total / fit.n - (row.place % (k + 1) == 0)) for row in sums.collect()), default=0.0) if sums else 0.0


def whiten_embeddings(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """One row for each vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    Reads ``vec_id`` and ``embedding``; other columns are ignored. Entries are
    scaled by 64, rounded down and moved by a million. Components are numbered from 1
    by falling variance, of which ``explained`` is the share in the whole.
    ``n`` is the number of vectors and ``identity_error`` the same everywhere.

    Vectors that are NULL, hold NULL or non-finite entries, or aren't as long as
    most have no row. Repeated rows count and come as often as they are there. Where vectors don't differ, as
    in a table of one or of equal ones, there are no components and so no rows.
    Entries of about 1.7e10 or more stop the job.
    """
    vectors = written(scaled_vectors(embeddings), "scaled-vectors")
    fit = fit_whitening(vectors, components)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None:
        return embeddings.sparkSession.createDataFrame([], columns)
    shares = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances]) if len(fit.variances) else F.array().cast("array<double>")
    each = whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "place").alias("explained"),
        F.lit(float(identity_error(vectors, fit))).alias("identity_error"),
    )
