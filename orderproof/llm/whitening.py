"""Whitening of embeddings by a Cholesky factor and Jacobi rotations."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderproof.llm.common import stored

COMPONENTS = 4
#: Steps of an embedding's entry that are told apart, for each unit.
STEPS = 256
#: Variance of a direction, as a part of the whole, up to which it is rounding error.
NOTHING = 1e-14
SWEEPS = 60


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T = ``scatter``; triangular but for the order of its rows.

    Each column takes the row with most variance left, and none is added once
    that is rounding error.
    """
    rest = scatter.diagonal().astype(float)
    least, columns = NOTHING * rest.sum(), []
    open_rows = np.full(len(scatter), True)
    while open_rows.any():
        pivot = int(np.where(open_rows, rest, -np.inf).argmax())
        if rest[pivot] <= least:
            break
        column = scatter[:, pivot] - sum(c * c[pivot] for c in columns)
        column = np.where(open_rows, column, 0) / np.sqrt(rest[pivot])
        columns.append(column)
        rest = rest - column**2
        open_rows[pivot] = False
    return np.array(columns).reshape(len(columns), len(scatter)).T


def rotated(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated, two by two, until all are orthogonal.

    Each turn rotates disjoint pairs at once; as many turns as columns meet
    every pair.
    """
    out = factor.copy()
    width = out.shape[1]
    seats = np.arange(width + width % 2)  # An odd one out sits beside an empty seat.
    for _ in range(SWEEPS):
        worst = 0.0
        for _ in range(len(seats) - 1):
            a, b = seats[: len(seats) // 2], seats[: len(seats) // 2 - 1 : -1]
            both = (a < width) & (b < width)
            a, b = a[both], b[both]
            one, other = out[:, a], out[:, b]
            alpha, beta, gamma = (one**2).sum(0), (other**2).sum(0), (one * other).sum(0)
            worst = max(worst, float((np.abs(gamma) / np.sqrt(alpha * beta)).max(initial=0)))
            turn = np.where(gamma == 0, 1, gamma)
            zeta = (beta - alpha) / (2 * turn)
            tangent = np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta))
            tangent = np.where(gamma == 0, 0, tangent)
            cosine = 1 / np.hypot(1, tangent)
            sine = cosine * tangent
            out[:, a], out[:, b] = cosine * one - sine * other, sine * one + cosine * other
            seats[1:] = np.roll(seats[1:], 1)
        if worst < 1e-15 * max(4, len(out)):
            break
    return out


def principal_axes(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a scatter matrix, largest first, and unit eigenvectors as columns.

    Directions without variance are left out.
    """
    columns = rotated(pivoted_cholesky(scatter))
    values = (columns**2).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order], columns[:, order] / np.sqrt(values[order])


def _sums(
    rows: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """``of`` each block of vectors, added up: within tasks, then in Spark.

    The result has a number for each place of ``shape``, so it fits the driver.
    """

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + of(matrix(batch["x"], width))
        if np.ndim(total):
            flat = pa.array(np.asarray(total, float).reshape(-1))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(flat))), flat], ["place", "value"])

    found = rows.select("x").mapInArrow(added, "place long, value double")
    out = np.zeros(int(np.prod(shape)))
    for place, value in found.groupBy("place").agg(F.sum("value")).collect():
        out[place] = value
    return out.reshape(shape)


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing entries at the end are 0."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The sum of (n * x - sums)^2 of each row, exactly; None beyond 64 bits."""
    largest = n * float(np.abs(x).max(initial=0)) + float(np.abs(sums).max(initial=0))
    if largest**2 * x.shape[1] < 2**62:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [int(value) if value < 2**63 else None for value in exact]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each embedding along the main axes of all, scaled to unit variance.

    ``vectors`` has vec_id and embedding. Null embeddings, and those with null
    or non-finite entries, are dropped; shorter ones end in zeros. Entries are
    whole steps of 1/256. Axes come from each distinct vector once, so copies
    have no weight; ``n`` counts these. Columns: vec_id, component (from 1, by
    falling variance), n, deviation (squared distance from the mean, times
    n^2; null beyond 64 bits), whitened, explained (the part of all variance),
    identity_error (how far the whitened covariance is from the identity).
    Axes without variance are left out: equal vectors alone give no rows.

    Sums are centred at the mean's whole part first. They are then whole
    numbers, which doubles add exactly in any order up to 2^53.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id",
        F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS)).alias("x"),
    )
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    n, width = fit.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    sums = _sums(fit, width, lambda x: x.sum(axis=0), (width,)).astype(np.int64)
    middle = sums // max(n, 1)
    off = sums / max(n, 1) - middle

    def products(x: np.ndarray) -> np.ndarray:
        own = (x - middle).astype(float)
        return own.T @ own

    covariance = _sums(fit, width, products, (width, width)) / max(n, 1) - np.outer(off, off)
    values, axes = principal_axes(covariance)
    weights = axes[:, :components] / np.sqrt(values[:components])
    kept = weights.shape[1]
    project = lambda x: ((x - middle) - off) @ weights
    spread = _sums(fit, width, lambda x: project(x).T @ project(x), (kept, kept)) / max(n, 1)
    error = float(np.abs(spread - np.eye(kept)).max(initial=0))
    explained = (values[:kept] / covariance.trace()).tolist() if kept else []

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], width)
            row = pa.array(np.repeat(np.arange(len(x)), kept))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(row),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                    pa.array(deviations(x, n, sums), pa.int64()).take(row),
                    pa.array(project(x).reshape(-1)),
                    pa.array(np.tile(explained, len(x))),
                ],
                ["vec_id", "component", "deviation", "whitened", "explained"],
            )

    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, deviation long, whitened double, explained double"
    return rows.mapInArrow(projected, schema).select(
        "vec_id",
        "component",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        "explained",
        F.lit(error).alias("identity_error"),
    )
