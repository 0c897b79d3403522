"""Whitening of embeddings along the directions of their largest variance.

The leading eigenvalues of the covariance are found by slicing its spectrum. The signs of D in an LDL' factorisation of
the covariance less a shift tell how many eigenvalues lie above the shift; halving an interval by these counts
isolates each eigenvalue in turn. Rayleigh quotient iteration then converges cubically to its vector, and two more
counts, just below and just above the value found, certify which eigenvalue it is.

Components are rounded down to 1/256 first, so sums over any number of rows are exact whatever their order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewatch.llm.staging import map_batches, stage

#: Steps per unit that components are rounded down to.
STEPS = 256
#: An eigenvalue below this share of all variance is rounding noise.
LEAST_SHARE = 1e-12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one (Householder)."""
    a = matrix.astype(np.float64).copy()
    for i in range(len(a) - 2):
        v = a[i + 1:, i].copy()
        v[0] += np.copysign(np.sqrt(v @ v), v[0])
        size = np.sqrt(v @ v)
        if size == 0:
            continue
        v /= size
        below = a[i + 1:, i:] - 2 * np.outer(v, v @ a[i + 1:, i:])
        a[i + 1:, i:] = below
        a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the LDL' factorisation of the shifted matrix.

    The shifted covariance is factorised in its tridiagonal form. That keeps the signs, and factorising needs no pivoting there.
    """
    least = np.finfo(np.float64).tiny ** 0.5
    squares = [0.0, *(beside**2).tolist()]
    pivot, above = 1.0, 0
    for own, square in zip(diagonal.tolist(), squares, strict=True):
        pivot = own - shift - square / pivot
        if abs(pivot) < least:
            pivot = -least
        above += pivot > 0
    return above


def _rayleigh(matrix: np.ndarray, shift: float, found: list[np.ndarray], tries: int) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, orthogonal to those found before."""
    scale = np.abs(matrix).max()
    vector = np.random.default_rng([len(found), tries]).normal(size=len(matrix))
    for step in range(12):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + scale * 1e-15) * np.eye(len(matrix)), vector)
        for _ in range(2):
            for other in found:
                vector -= (vector @ other) * other
            vector /= np.sqrt(vector @ vector)
        value = float(vector @ matrix @ vector)
        if np.abs(matrix @ vector - value * vector).max() <= 1e-14 * scale * len(matrix) ** 0.5:
            break
        if step:  # the first step only turns the random start towards the interval
            shift = value
    return value, vector


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and their unit vectors as rows; only those above rounding noise.

    Of equal eigenvalues, any orthogonal vectors of their space may come. The largest entry of a vector is positive.
    """
    total = float(np.trace(covariance))
    values, vectors = [], []
    if not len(covariance) or not total > 0:
        return np.zeros(0), np.zeros((0, len(covariance)))
    diagonal, beside = tridiagonal(covariance)
    slack = total * 1e-13
    for number in range(1, min(most, len(covariance)) + 1):
        low, high = -slack, total + slack
        tries = 0
        while True:
            middle = (low + high) / 2
            single = count_above(diagonal, beside, low) == number and count_above(diagonal, beside, high) == number - 1
            if single or high - low < slack:
                value, vector = _rayleigh(covariance, middle, vectors, tries)
                if count_above(diagonal, beside, value + slack) < number <= count_above(diagonal, beside, value - slack):
                    break
                tries += 1
                if tries > 200:
                    raise ArithmeticError(f"component {number} was not found")
            if high - low >= slack / 4:
                low, high = (middle, high) if count_above(diagonal, beside, middle) >= number else (low, middle)
        if value <= LEAST_SHARE * total:
            break
        values.append(value)
        vectors.append(vector * np.sign(vector[np.abs(vector).argmax()]))
    return np.array(values), np.array(vectors).reshape(len(values), len(covariance))


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit` learned: number of distinct vectors, their sums, eigenvalues and vectors, all variance.

    ``identity_error`` is the largest entry of the covariance of the whitened vectors, less the identity.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float
    identity_error: float | None = None

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ (self.vectors / np.sqrt(self.values)[:, None]).T

    def deviation(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distance from the mean times ``n`` squared, exactly, and where it fits 64 bits."""
        apart = self.n * x - self.sums
        return (apart * apart).sum(1), (apart.astype(np.float64) ** 2).sum(1) < 2.0**63


def sound(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the rounded components, of the vectors that take part."""
    value = F.col("embedding")
    usable = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float(2**62 // STEPS)))
    steps = F.transform(value, lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    return vectors.where(F.coalesce(usable, F.lit(False)) & (F.size(value) > 0)).select("vec_id", steps.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of the array that ``part`` makes of a block of them: one for each task, then added by entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = None
        for batch in batches:
            if batch.num_rows:
                made = part(_matrix(batch.column(0))).ravel()
                mine = made if mine is None else mine + made
        if mine is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(mine))), pa.array(mine)], ["at", "value"])

    sums = map_batches(rows.select("x"), add, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return sums.orderBy("at").toArrow().column("value").to_numpy()


def fit(rows: DataFrame, components: int = 4) -> Whitening | None:
    """Learn the leading components from ``rows`` of :func:`sound`, each distinct vector once; null without rows."""
    distinct = stage(rows.select("x").distinct(), "vectors")
    sums = _total(distinct, lambda x: np.concatenate([[len(x)], x.sum(0)]), "long")
    if not len(sums):
        return None
    n, sums = int(sums[0]), sums[1:]

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - sums / n
        return centred.T @ centred

    covariance = _total(distinct, products, "double").reshape(len(sums), -1) / n
    covariance = (covariance + covariance.T) / 2
    values, axes = leading_components(covariance, components)
    fitted = Whitening(n, sums, values, axes, float(np.trace(covariance)))
    if not len(values):
        return fitted
    gram = _total(distinct, lambda x: fitted.whiten(x).T @ fitted.whiten(x), "double").reshape(len(values), -1) / n
    return Whitening(n, sums, values, axes, fitted.total, float(np.abs(gram - np.eye(len(values))).max()))


def whiten(vectors: DataFrame, components: int = 4) -> tuple[DataFrame, Whitening | None]:
    """``vec_id``, ``deviation`` and the array ``whitened`` of every sound vector, and what was learned.

    Vectors that are null or empty, or hold a component that is null, not finite or beyond 2**54, take no part, nor do
    those whose length is not the most common one. Repeated rows are all returned but learned from once. Where fewer
    components have any variance, ``whitened`` is shorter; without rows the result is empty. ``deviation`` is null
    where it does not fit 64 bits. Other columns are left out.
    """
    spark = vectors.sparkSession
    rows = sound(vectors)
    size = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "vec_id long, deviation long, whitened array<double>"
    if size is None:
        return spark.createDataFrame([], schema), None
    rows = rows.where(F.size("x") == size["size"])
    fitted = fit(rows, components)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            apart, fits = fitted.deviation(x)
            out = fitted.whiten(x)
            begins = np.arange(len(x) + 1, dtype=np.int32) * out.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").cast(pa.int64()), pa.array(apart, mask=~fits),
                                              pa.ListArray.from_arrays(pa.array(begins), pa.array(out.ravel()))],
                                             ["vec_id", "deviation", "whitened"])

    return map_batches(rows, apply, schema), fitted


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading components of every embedding, whitened, one row each."""
    rows, fitted = whiten(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    shares = (fitted.values / fitted.total).tolist() if fitted and len(fitted.values) else [0.0]
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n if fitted else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(shares), "at").alias("explained"),
        F.lit(fitted.identity_error if fitted else None).cast("double").alias("identity_error"))
