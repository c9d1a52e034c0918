"""Whitening of embeddings along their leading directions of variance.

The directions are eigenvectors of the vectors' covariance, found by a block
Jacobi-Davidson iteration.  The covariance matrix is never formed: Spark
multiplies it by a few columns at a time, centring the vectors before every
product.  The search space on Spark's driver holds a few columns of the
vectors' length.  Each round solves the projected correction equations of all
directions that have not converged with a few steps of MINRES side by side,
widens the space by the solutions and takes the best directions in it.  A
direction is locked once its residual is down to rounding errors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.llm.text_arrays import frugal

INNER_STEPS = 3
"""MINRES steps per correction: each costs one pass over the vectors."""
TOLERANCE = 2e-14
"""Largest residual of a direction, as a share of the largest eigenvalue."""
STALLED = 1e-11
"""Residuals below this share that no longer shrink consist of the rounding errors of very long sums."""
MOST_ROUNDS = 200
SPACE = 10
"""Columns that the search space holds at most, as a multiple of the directions asked for."""


@dataclass(frozen=True)
class Whitening:
    """Fitted directions: unit columns of ``axes`` with their ``variances``, falling."""
    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float
    """Largest entry of the whitened vectors' covariance minus the identity."""


def usable(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite entries; null for a null vector."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of equal length as rows."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _packed(vectors: DataFrame, column: str) -> DataFrame:
    """The vectors as blocks of packed doubles, stored, so that every pass reads them fast."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array([_matrix(batch.column(0)).tobytes()], pa.binary())], names=["block"])

    rows = vectors.select(F.col(column).cast("array<double>"))
    return stored(rows.mapInArrow(frugal(run), "block binary"), "vector-blocks")


def _summed(blocks: DataFrame, size: int, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``compute(rows)`` over all blocks; partial sums are added up by Spark, value by value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch.column(0):
                total = total + compute(np.frombuffer(block.as_buffer()).reshape(-1, size))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["part"])

    parts = blocks.mapInArrow(run, "part array<double>").select(F.posexplode("part"))
    rows = parts.groupBy("pos").agg(F.sum("col").alias("value")).collect()
    return np.array([r.value for r in sorted(rows, key=lambda r: r.pos)])


def _orthonormal(columns: np.ndarray, space: np.ndarray) -> np.ndarray:
    """The part of ``columns`` outside ``space``, as unit columns at right angles."""
    for _ in range(2):
        columns = columns - space @ (space.T @ columns)
        left, sizes, _ = np.linalg.svd(columns / np.maximum(np.linalg.norm(columns, axis=0), 1e-300), full_matrices=False)
        columns = left[:, sizes > 1e-8]
    return columns


def _corrections(multiply: Callable[[np.ndarray], np.ndarray], found: np.ndarray, values: np.ndarray,
                 residuals: np.ndarray, steps: int) -> np.ndarray:
    """Roughly solve (A - value) t = -residual at right angles to ``found``, one column each, by MINRES."""
    outside = lambda x: x - found @ (found.T @ x)
    apply = lambda x: outside(multiply(x) - x * values)
    tiny = np.finfo(float).tiny
    v = outside(-residuals)
    beta = np.linalg.norm(v, axis=0)
    v, before = v / np.maximum(beta, tiny), np.zeros_like(v)
    solution, w, w_before = (np.zeros_like(v) for _ in range(3))
    goal, beta = beta, np.zeros_like(beta)
    cos, cos_before, sin, sin_before = np.ones_like(goal), np.ones_like(goal), np.zeros_like(goal), np.zeros_like(goal)
    for _ in range(steps):
        image = apply(v)
        alpha = (v * image).sum(axis=0)
        image = outside(image - alpha * v - beta * before)
        following = np.linalg.norm(image, axis=0)
        # The new column of the small tridiagonal matrix, after the last two rotations.
        far, near = sin_before * beta, cos_before * beta
        mixed, pivot = cos * near + sin * alpha, cos * alpha - sin * near
        size = np.maximum(np.hypot(pivot, following), tiny)
        cos_before, sin_before, cos, sin = cos, sin, pivot / size, following / size
        w, w_before = (v - mixed * w - far * w_before) / size, w
        solution = solution + cos * goal * w
        goal = -sin * goal
        before, v, beta = v, image / np.maximum(following, tiny), following
    return solution


def leading_directions(multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(unit columns, eigenvalues) of the ``count`` largest eigenvalues of a symmetric operator, by Jacobi-Davidson.

    ``multiply`` applies the operator to some columns.
    """
    most = min(size, SPACE * count)
    space = _orthonormal(np.random.default_rng(1).standard_normal((size, min(size, 2 * count))), np.zeros((size, 0)))
    images = multiply(space)
    worst = []
    for _ in range(MOST_ROUNDS):
        small = space.T @ images
        values, mixes = np.linalg.eigh((small + small.T) / 2)
        values, mixes = values[::-1], mixes[:, ::-1]
        found = space @ mixes[:, :count]
        residuals = images @ mixes[:, :count] - found * values[:count]
        sizes = np.linalg.norm(residuals, axis=0) / max(values[0], np.finfo(float).tiny)
        worst.append(sizes.max())
        stalled = len(worst) > 5 and worst[-6] / 2 < worst[-1] < STALLED
        open_ = sizes > TOLERANCE
        if not open_.any() or stalled or space.shape[1] == size:
            return found, values[:count]
        if space.shape[1] + open_.sum() > most and most < size:  # start again from the best part of the space
            space, images = space @ mixes[:, :2 * count], images @ mixes[:, :2 * count]
        steps = _corrections(multiply, found, values[:count][open_], residuals[:, open_], INNER_STEPS)
        new = _orthonormal(steps, space)
        if not new.shape[1]:  # nothing but rounding errors is left
            return found, values[:count]
        space, images = np.hstack([space, new]), np.hstack([images, multiply(new)])
    raise RuntimeError(f"directions did not converge in {MOST_ROUNDS} rounds")


def fit_whitening(vectors: DataFrame, column: str = "embedding", directions: int = 8) -> Whitening | None:
    """Fit up to ``directions`` on all vectors, which have one length and only finite entries.

    Directions without variance are left out, so equal vectors, a single one,
    or empty ones have none.  Without vectors the result is None.
    """
    blocks = _packed(vectors, column)
    first = vectors.select(F.size(column)).first()
    if first is None:
        return None
    size = first[0]
    if not size:
        return Whitening(vectors.count(), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    sums = _summed(blocks, size, lambda x: np.append(x.sum(axis=0), len(x)))
    count, mean = int(sums[-1]), sums[:-1] / sums[-1]
    spread = _summed(blocks, size, lambda x: ((x - mean) ** 2).sum(axis=0)) / count

    def multiply(columns: np.ndarray) -> np.ndarray:
        product = _summed(blocks, size, lambda x: ((x - mean).T @ ((x - mean) @ columns)).ravel())
        return product.reshape(size, -1) / count

    total = float(spread.sum())
    if not total > (np.finfo(float).eps * np.abs(mean).max()) ** 2 * size:
        return Whitening(count, mean, np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)
    axes, variances = leading_directions(multiply, size, min(directions, size))
    varied = variances > 1e-12 * variances[0]
    axes, variances = axes[:, varied], variances[varied]
    covariance = axes.T @ multiply(axes) / np.sqrt(np.outer(variances, variances))
    return Whitening(count, mean, axes, variances, total, float(np.abs(covariance - np.eye(len(variances))).max()))


def whiten(vectors: DataFrame, fitted: Whitening, column: str = "embedding") -> DataFrame:
    """``vectors`` plus ``whitened array<double>``: for each direction the centred vector's place on it, at unit variance.

    An existing ``whitened`` column is replaced.
    """
    kept = [c for c in vectors.columns if c.lower() != "whitened"]
    source = vectors.select(*kept, F.col(column).cast("array<double>").alias("_vector"))
    schema = source.drop("_vector").withColumn("whitened", F.array().cast("array<double>")).schema
    axes, mean = fitted.axes / np.sqrt(fitted.variances), fitted.mean

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = (_matrix(batch.column(len(kept))) - mean) @ axes if len(batch) else np.zeros((0, 0))
            lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * axes.shape[1], places.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], lists], names=schema.names)

    return source.mapInArrow(frugal(run), schema)
