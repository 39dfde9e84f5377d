"""Whitening of embeddings by a bidiagonal singular value decomposition.

Tasks reduce their centred rows to one triangle each by blockwise QR, and the
triangles are merged in groups until one is left, as wide as a vector is long.
Householder reflections make it bidiagonal; the dqds algorithm finds its
singular values to high relative accuracy and twisted factorisations its
directions.  The covariance matrix, whose small eigenvalues lose digits, is
never formed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.common import stored, table

MERGED_TRIANGLES = 64
_TINY = np.finfo(float).tiny
_EPS = np.finfo(float).eps


def scaled(vector: Column, scale: int = 1024, offset: int = 100_000) -> Column:
    """Each component as a whole number; null if the vector is null or holds a null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long") + offset))


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of U'AV, and V, for a square matrix A."""
    a, size = np.array(matrix, dtype=float), len(matrix)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += math.copysign(np.linalg.norm(x), x[0])
        norm = np.linalg.norm(v)
        return v / norm if norm else v

    for i in range(size):
        v = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i < size - 2:
            w = reflector(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ w, w)
            right[:, i + 1:] -= 2 * np.outer(right[:, i + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _dqds_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential quotient-difference transform, and its differences ``d``; all are 0 or more for a safe shift."""
    d, new_q, new_e, rest = q[0] - shift, [], [], []
    for i, off in enumerate(e):
        rest.append(d)
        total = d + off
        ratio = q[i + 1] / total if total else 1.0
        new_q.append(total)
        new_e.append(off * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, [*rest, d]


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values by dqds, largest first.

    The trace of the inverse bounds the smallest value from below, so a shift
    by that bound keeps every quantity positive, which is what makes even the
    small values accurate.
    """
    found: list[float] = []
    open_blocks = [(np.square(diagonal).tolist(), np.square(upper).tolist(), 0.0)]
    while open_blocks:
        q, e, shifted = open_blocks.pop()
        while len(q) > 1:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= _EPS * _EPS * (q[i] + shifted) or e[i] <= _EPS * _EPS * (q[i + 1] + shifted)), None)
            if cut is not None:  # a coupling this weak parts the matrix in two
                open_blocks.append((q[:cut + 1], e[:cut], shifted))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            plain = _dqds_step(q, e, 0.0)
            smallest = min(plain[2])
            shift = 0.0 if smallest <= _TINY else smallest / sum(smallest / d for d in plain[2])
            step = _dqds_step(q, e, shift) if shift > _EPS * shifted else plain
            if min(step[2]) < 0 or not math.isfinite(sum(step[0])):  # rounding took the bound past the value
                step, shift = plain, 0.0
            elif step is plain:
                shift = 0.0
            q, e, shifted = step[0], step[1], shifted + shift
        found += [x + shifted for x in q]
    return np.sort(np.maximum(found, 0.0))[::-1]


def _twisted(main: np.ndarray, off: np.ndarray, value: float) -> np.ndarray:
    """The eigenvector of a symmetric tridiagonal matrix by a twisted factorisation of it less ``value``.

    Factorising from both ends meets at the row where the remainder is least;
    the vector follows outwards from there without solving a system.
    """
    size = len(main)
    shifted = main - value
    least = max(_EPS * np.abs(main).max(), _TINY)
    down, up = shifted.copy(), shifted.copy()
    for i in range(1, size):
        down[i - 1] = down[i - 1] or least
        down[i] -= off[i - 1] ** 2 / down[i - 1]
    for i in range(size - 2, -1, -1):
        up[i + 1] = up[i + 1] or least
        up[i] -= off[i] ** 2 / up[i + 1]
    twist = int(np.argmin(np.abs(down + up - shifted)))
    vector = np.zeros(size)
    vector[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        vector[i] = -off[i] / down[i] * vector[i + 1]
    for i in range(twist + 1, size):
        vector[i] = -off[i - 1] / up[i] * vector[i - 1]
    return vector / np.linalg.norm(vector)


def principal_directions(triangle: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of a square matrix, and unit right vectors (columns) of the ``count`` largest.

    Values too close to tell their vectors apart get orthogonal ones of their
    common space, by inverse iteration.
    """
    diagonal, upper, right = bidiagonal(triangle)
    values = squared_singular_values(diagonal, upper)
    if not values[0]:
        return values, np.eye(len(values))[:, :count]
    main = np.square(diagonal)
    main[1:] += np.square(upper)
    off = diagonal[:-1] * upper
    dense = np.diag(main) + np.diag(off, 1) + np.diag(off, -1)
    found: list[np.ndarray] = []
    for i, value in enumerate(values[:count]):
        vector = _twisted(main, off, value)
        near = [found[j] for j in range(i) if values[j] - value <= 1e-3 * values[0]]
        if near:
            near = np.stack(near)
            moved = dense - (value + _EPS * values[0] * (2 + i)) * np.eye(len(main))
            if np.linalg.norm(near @ vector) > 0.5:
                vector = np.random.default_rng(i).standard_normal(len(main))
            for _ in range(3):
                vector = vector - near.T @ (near @ vector)
                vector = np.linalg.solve(moved, vector / np.linalg.norm(vector))
                vector /= np.linalg.norm(vector)
            vector = vector - near.T @ (near @ vector)
            vector /= np.linalg.norm(vector)
        found.append(vector)
    return values, right @ np.stack(found, axis=1)


@dataclass(frozen=True)
class Whitening:
    """What ``n`` whole-number vectors with these ``sums`` need to become uncorrelated."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less the mean; their distance from it is exact up to the one division."""
        return (self.n * vectors - self.sums) / self.n

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates along the directions, each with variance one."""
        return self.centred(vectors) @ self.directions / np.sqrt(self.variances)


def _triangle_rows(part: int, triangle: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"part": [part], "triangle": [triangle.ravel()]})


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on every row of ``vector``, an array of whole numbers; None without rows.

    All vectors must be as long as the first column sums say: :func:`whiten`
    sees to that.  Directions in which the vectors don't differ are left out.
    """
    sums = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("total"), F.count("*").alias("n")).orderBy("pos").toPandas()
    if sums.empty:
        return None
    n, totals = int(sums["n"][0]), sums["total"].to_numpy(dtype=np.int64)
    size = len(totals)
    centre = Whitening(n, totals, np.zeros((size, 0)), np.zeros(0), np.zeros(0))

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        triangle = np.zeros((0, size))
        for frame in frames:
            if len(frame):
                triangle = np.linalg.qr(np.vstack([triangle, centre.centred(np.stack(frame["vector"].to_numpy()))]), mode="r")
        if len(triangle):
            yield _triangle_rows(TaskContext.get().partitionId(), triangle)

    def merge(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        stacked = np.vstack([np.reshape(t, (-1, size)) for t in frame.sort_values("part")["triangle"]])
        return _triangle_rows(key[0], np.linalg.qr(stacked, mode="r"))

    schema = "part long, triangle array<double>"
    triangles = stored(vectors.select("vector").mapInPandas(reduce, schema), "triangles")
    while triangles.count() > MERGED_TRIANGLES:
        group = F.floor(F.col("part") / MERGED_TRIANGLES).alias("group")
        triangles = stored(triangles.groupBy(group).applyInPandas(merge, schema), "triangles")
    last = merge((0,), triangles.toPandas())["triangle"][0].reshape(-1, size)
    square = np.vstack([last, np.zeros((size - len(last), size))])
    values, directions = principal_directions(square, min(components, size))
    kept = int(np.count_nonzero(values[:components] > (size * _EPS) ** 2 * max(values[0], n * 1.0)))
    return Whitening(n, totals, directions[:, :kept], values[:kept] / n, values[:kept] / max(values.sum(), _TINY))


def whiten(rows: DataFrame, components: int = 8, id_column: str = "vec_id") -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` for every row's ``vector`` of whole numbers.

    ``deviation`` is the exact sum of squares of n times the vector less the sum
    of all, as a decimal; ``identity_error`` tells how far the covariance of
    all ``whitened`` values is from the identity.  Null vectors take no part, nor do vectors of
    another length than the most frequent one.  Repeated rows count each time.  Directions without
    variance are left out, so equal vectors, like an empty table, give no rows.
    """
    names = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = rows.where("size(vector) > 0").select(F.col(id_column).alias("id"), "vector")
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (size["size"] if size else 0))
    model = fit_whitening(rows, components)
    if model is None or not len(model.variances):
        kind = rows.schema["id"].dataType.simpleString()
        return rows.sparkSession.createDataFrame([], names.replace("id long", f"id {kind}", 1)).withColumnRenamed("id", id_column)

    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(model.apply(np.stack(vectors.to_numpy()))) if len(vectors) else [], dtype=object)

    exact = "decimal(38,0)"
    total = F.array(*[F.lit(int(s)) for s in model.sums])
    difference = F.zip_with("vector", total, lambda x, s: (x * model.n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(difference, F.lit(0).cast(exact), lambda total, x: (total + (x * x).cast(exact)).cast(exact))
    whitened = rows.select("id", deviation.alias("deviation"), project("vector").alias("whitened"))

    places = range(len(model.variances))
    part = [F.col("whitened")[i] for i in places]
    covariances = whitened.agg(*[F.covar_pop(part[i], part[j]).alias(f"c{i}_{j}") for i in places for j in places if i <= j]).first()
    error = max(abs(covariances[f"c{i}_{j}"] - (i == j)) for i in places for j in places if i <= j)
    explained = F.array(*[F.lit(float(x)) for x in model.explained])
    return (whitened.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(F.col("id").alias(id_column), (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("place")].alias("explained"), F.lit(float(error)).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings along their eight strongest directions; a deviation too large for a long is null."""
    vectors = table(spark, folder, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return whiten(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))
