"""Whitening embeddings: principal components by spectral divide and conquer, and every vector in their scale.

The covariance is summed up by Spark.  Its eigenvectors come from polar
decompositions: the polar factor of the covariance minus a shift tells the
directions of more variance than the shift from those of less, which splits
the space in two, and each half again, until single directions are left.
Vectors are compared as whole numbers, so copies and sums are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.storage import written

#: Entries are kept in steps of 1/64, from an origin that makes usual ones positive.
STEPS, ORIGIN = 64, 1_000_000
BLOCK_ROWS = 8192


# --- eigenvectors of a symmetric matrix ------------------------------------------

def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps.

    ``low`` is a lower bound of the singular values of ``x``; starting it at the
    rounding unit costs six steps or so, whatever the matrix.
    """
    x, low, unit = a / np.linalg.norm(a), np.finfo(float).eps, np.eye(len(a))
    for _ in range(30):
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        root = np.sqrt(1 + d)
        wa = root + np.sqrt(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * root)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, unit]))
        after = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:len(a)] @ q[len(a):].T
        low = min(1.0, low * (wa + wb * low ** 2) / (1 + wc * low ** 2))
        change, x = np.linalg.norm(after - x), (after + after.T) / 2
        if change < 1e-13 * len(a) and 1 - low < 1e-12:
            break
    return x


def _split(a: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant subspaces of ``a``, that of the greater eigenvalues first."""
    n, spread = len(a), np.linalg.norm(a - np.trace(a) / len(a) * np.eye(len(a)))
    for attempt in range(50):
        shift = np.trace(a) / n + (rng.uniform(-0.1, 0.1) * spread / n if attempt else 0.0)
        above = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        rank = round(float(np.trace(above)))
        if 0 < rank < n and np.linalg.norm(above @ above - above) < 1e-10 * n:  # else the shift is an eigenvalue
            basis = np.linalg.qr(above @ rng.standard_normal((n, rank)))[0]
            basis = np.linalg.qr(above @ basis, mode="complete")[0]
            return basis[:, :rank], basis[:, rank:]
    raise ArithmeticError("no shift divides the spectrum")


def principal_components(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` greatest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    rng, values, vectors = np.random.default_rng(0), [], []
    rounding = np.finfo(float).eps * max(np.linalg.norm(a), np.finfo(float).tiny)
    todo = [np.eye(len(a))]
    while todo and len(values) < most:
        basis = todo.pop()
        part = basis.T @ a @ basis
        part = (part + part.T) / 2
        mean = np.trace(part) / len(part)
        if np.linalg.norm(part - mean * np.eye(len(part))) <= 4 * len(part) * rounding:  # one eigenvalue: any basis will do
            values += [mean] * len(part)
            vectors += list(basis.T)
        else:
            above, below = _split(part, rng)
            todo += [basis @ below, basis @ above]
    found = np.array(vectors[:most]).reshape(-1, len(a)).T
    return np.array(values[:most]), found / np.linalg.norm(found, axis=0)


# --- sums over all vectors ---------------------------------------------------------

@dataclass
class Whitening:
    """What turns a vector into its components: ``n`` different vectors with ``sums``, falling ``variances`` and their ``directions``."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / max(self.n, 1)) @ (self.directions / np.sqrt(self.variances))

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """For each row the exact sum of (n * x - sums)**2; None where a long can't hold it."""
        if int(np.abs(x).max(initial=0)) * self.n + int(np.abs(self.sums).max(initial=0)) < 1 << 62:
            apart = self.n * x - self.sums
            if int(np.abs(apart).max(initial=0)) ** 2 * x.shape[1] < 1 << 63:
                return (apart ** 2).sum(axis=1).tolist()
        exact = [sum((self.n * int(v) - int(s)) ** 2 for v, s in zip(row, self.sums)) for row in x]
        return [d if d < 1 << 63 else None for d in exact]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def whole_numbers(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id``, ``x``: each usable vector in whole steps.  Null and empty vectors and those with null, infinite or NaN entries are left out."""
    values = vectors[embedding].cast("array<double>")
    usable = F.coalesce(F.size(values) > 0, F.lit(False)) & F.forall(values, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    steps = F.transform(values, lambda v: F.floor(v * STEPS).cast("long") + ORIGIN)
    return vectors.where(usable).select(vectors[vec_id].cast("long").alias("vec_id"), steps.alias("x"))


def _sums(fit: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """How many vectors there are and their exact sum; each task sends one row."""
    def run(batches):
        total = np.zeros(width + 1, dtype=np.int64)
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            total += np.concatenate([[len(x)], x.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.int64()))], ["sums"])

    found = fit.mapInArrow(run, "sums array<long>").select(F.posexplode("sums").alias("at", "v")).groupBy("at").agg(F.sum("v").alias("v"))
    values = np.zeros(width + 1, dtype=np.int64)
    for row in found.collect():  # one row per dimension
        values[row["at"]] = row["v"]
    return int(values[0]), values[1:]


def _covariance(fit: DataFrame, width: int, centred, size: int, n: int) -> np.ndarray:
    """The covariance of ``centred(x)``, which has ``size`` columns, over all vectors.

    Every task adds up its own products, then matrix rows are added up by
    their number, so no task receives more than some rows of each.
    """
    def products(batches):
        total = np.zeros((size, size))
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            for at in range(0, len(x), BLOCK_ROWS):
                c = centred(x[at:at + BLOCK_ROWS])
                total += c.T @ c
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(list(total))], ["i", "v"])

    def added(batches):
        total = {}
        for batch in batches:
            for i, row in zip(batch.column("i").to_pylist(), _matrix(batch.column("v"), size)):
                total[i] = total.get(i, 0.0) + row
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.list_(pa.float64()))], ["i", "v"])

    rows = fit.mapInArrow(products, "i int, v array<double>").repartition("i").mapInArrow(added, "i int, v array<double>")
    out = np.zeros((size, size))
    for row in rows.collect():  # one row per dimension
        out[row["i"]] = row["v"]
    return (out + out.T) / (2 * max(n, 1))


def fitted(numbers: DataFrame, most: int = 16) -> tuple[Whitening, float]:
    """Learn a whitening from the different vectors of ``numbers`` (see :func:`whole_numbers`), and measure it.

    Returns it with the greatest distance of any entry of the whitened vectors'
    covariance from the identity matrix.  Directions without variance have no
    scale and are left out, as are vectors that lack the usual length.
    """
    fit = written(numbers.select("x").distinct(), "different-vectors")
    usual = fit.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = usual["width"] if usual else 0
    fit = fit.where(F.size("x") == width)
    n, sums = _sums(fit, width)
    mean = sums / max(n, 1)
    covariance = _covariance(fit, width, lambda x: x - mean, width, n)
    values, directions = principal_components(covariance, min(most, width)) if n else (np.zeros(0), np.zeros((0, 0)))
    kept = values > 1e-12 * max(np.trace(covariance), np.finfo(float).tiny)
    model = Whitening(n, sums, values[kept], directions[:, kept], float(np.trace(covariance)))
    size = int(kept.sum())
    error = np.abs(_covariance(fit, width, model.apply, size, n) - np.eye(size)).max() if size else 0.0
    return model, float(error)


def whitened(numbers: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (one entry per component) of every row of ``numbers`` that has the usual length."""
    shared = numbers.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            x = _matrix(batch.column("x"), len(shared.value.sums))
            for at in range(0, len(x), BLOCK_ROWS):
                part = x[at:at + BLOCK_ROWS]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id").slice(at, len(part)), pa.array(shared.value.deviations(part), pa.int64()),
                                                  pa.array(list(shared.value.apply(part)), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    return numbers.where(F.size("x") == len(model.sums)).mapInArrow(run, "vec_id long, deviation long, whitened array<double>")
