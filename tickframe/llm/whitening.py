"""Whitening of embeddings by shifted Cholesky QR.

The centred rows A are factored as Q R with orthonormal columns in Q: a pass
over the table adds up the rows' products, their Cholesky factor is a part
of R, and the next pass solves the rows by it first. A small shift lets the
first factor exist however unequal the directions are; later passes undo what
it changed. The components are the right singular vectors of the small R,
and the whitened rows are Q turned by its left ones, which stays accurate for
directions that the products alone would lose.

Entries are fixed-point numbers, so sums, means and centred rows are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.llm.vectors import common_width, finite_rows, sum_matrices

LARGEST = 2.0**52
LOW = 26


class _Centred:
    """Rows as exact multiples of 1/n around the mean, then solved by the factors found so far."""

    def __init__(self, width: int, steps: int, offset: int):
        self.width, self.steps, self.offset = width, steps, offset
        self.factors: list[np.ndarray] = []

    def fixed(self, column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        kept, rows = finite_rows(column, self.width)
        rows = np.floor(rows * self.steps)
        fits = (np.abs(rows) < LARGEST).all(axis=1)
        kept[kept] = fits
        return kept, rows[fits].astype(np.int64) + self.offset

    def set_sums(self, n: int, sums: list[int], reach: int) -> None:
        """``reach`` is the greatest absolute entry; beyond 64 bits, Python's integers take over."""
        self.n = n
        self.type = np.int64 if 2 * n * reach < 2**63 else object
        self.sums = np.array(sums, self.type)

    def deviations(self, column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Which rows are kept, and n times their distance from the mean in each dimension."""
        kept, rows = self.fixed(column)
        return kept, rows.astype(self.type) * self.n - self.sums

    def solved(self, deviations: np.ndarray) -> np.ndarray:
        rows = deviations.astype(np.float64) / self.n
        for factor in self.factors:
            # A square factor is one of R's, a narrow one picks the directions in which rows differ.
            square = factor.shape[0] == factor.shape[1]
            rows = np.linalg.solve(factor.T, rows.T).T if square else rows @ factor
        return rows


def _squares(deviations: np.ndarray) -> list[int | None]:
    """Each row's exact sum of squares; null where it exceeds 64 bits."""
    if len(deviations) and (deviations.astype(np.float64) ** 2).sum(axis=1).max() < 2.0**62:
        deviations = deviations.astype(np.int64)
        return np.einsum("ij,ij->i", deviations, deviations).tolist()
    totals = [sum(int(x) ** 2 for x in row) for row in deviations]
    return [total if total < 2**63 else None for total in totals]


def _triangle(products: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper Cholesky factor, after the least of some growing shifts that lets it exist."""
    shift = len(products) * np.finfo(float).eps * np.trace(products) if shifted else 0.0
    while True:
        try:
            return np.linalg.cholesky(products + shift * np.eye(len(products))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(products))


def whiten(vectors: DataFrame, n_components: int = 8, steps: int = 1024, offset: int = 0,
           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector along the components of greatest variance, scaled to variance 1.

    An entry c counts as floor(``steps`` * c) + ``offset``. Returns a row per
    vector and component: id, ``component`` (from 1, by falling variance),
    ``n`` (vectors), ``deviation`` (exact sum of squares of n times the
    distance from the mean; null beyond 64 bits), ``whitened``, ``explained``
    (the component's share of the variance) and ``identity_error`` (how far the
    covariance of ``whitened`` is from the identity, at most).

    Vectors that are null, hold nulls, non-finite numbers or entries of 2**52
    steps or more, or whose length isn't the commonest one, are left out.
    Directions in which all vectors agree (to a 10**-12th of the greatest
    spread) are no components; if all vectors are equal, the result has no
    rows. Repeated rows and ids each count. ``vectors`` is read seven times, so
    write it first if it is costly.
    """
    rows = vectors.select(id_col, vector_col)
    centred = _Centred(common_width(rows, vector_col), steps, offset)
    schema = T.StructType([
        T.StructField(id_col, vectors.schema[id_col].dataType), T.StructField("component", T.IntegerType()),
        T.StructField("n", T.LongType()), T.StructField("deviation", T.LongType()),
        *(T.StructField(name, T.DoubleType()) for name in ("whitened", "explained", "identity_error"))])
    nothing = vectors.sparkSession.createDataFrame([], schema)
    width = centred.width

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, fixed = centred.fixed(batch.column(0))
            # In two parts, as the sum of a batch may not fit.
            high, low = (fixed >> LOW).sum(axis=0), (fixed & (1 << LOW) - 1).sum(axis=0)
            reach = np.abs(fixed).max(axis=0, initial=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(width)), pa.array(np.full(width, len(fixed))), pa.array(high), pa.array(low),
                 pa.array(reach)], ["dimension", "n", "high", "low", "reach"])

    sums = (rows.select(vector_col)
            .mapInArrow(add_up, "dimension bigint, n bigint, high bigint, low bigint, reach bigint")
            .groupBy("dimension")
            .agg(F.sum("n").alias("n"), F.sum("high").alias("high"), F.sum("low").alias("low"), F.max("reach").alias("reach"))
            .orderBy("dimension").collect())
    if not sums or not sums[0]["n"]:
        return nothing
    centred.set_sums(sums[0]["n"], [(row["high"] << LOW) + row["low"] for row in sums], max(row["reach"] for row in sums))

    def products(size: int) -> np.ndarray:
        def of_batch(batch: pa.RecordBatch) -> np.ndarray:
            solved = centred.solved(centred.deviations(batch.column(0))[1])
            return solved.T @ solved

        return sum_matrices(rows.select(vector_col), size, of_batch)

    first = products(width)
    if not np.trace(first):
        return nothing
    centred.factors = [_triangle(first, shifted=True)]
    second = products(width)
    centred.factors.append(_triangle(second, shifted=np.linalg.eigvalsh(second)[0] < 0.5))
    third = products(width)
    whole = centred.factors[1] @ centred.factors[0]
    values, directions = np.linalg.eigh(third)
    if values[0] < 0.5:
        differ = directions[:, values >= 0.5]
        third, whole = differ.T @ third @ differ, differ.T @ whole
        centred.factors.append(differ)
    centred.factors.append(_triangle(third, shifted=False))
    left, spread, right = np.linalg.svd(centred.factors[-1] @ whole, full_matrices=False)
    n_components = min(n_components, len(spread))
    # Either sign would do; the largest entry of a component is positive.
    largest = np.take_along_axis(right, np.abs(right).argmax(axis=1)[:, None], axis=1)[:, 0]
    turn = (left * np.sign(largest))[:, :n_components] * np.sqrt(centred.n)
    explained = (spread**2 / (spread**2).sum())[:n_components]

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        whitened = centred.solved(centred.deviations(batch.column(0))[1]) @ turn
        whitened = np.column_stack([np.ones(len(whitened)), whitened])
        return whitened.T @ whitened

    found = sum_matrices(rows.select(vector_col), n_components + 1, moments) / centred.n
    covariance = found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:])
    error = float(np.abs(covariance - np.eye(n_components)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, deviations = centred.deviations(batch.column(1))
            whitened, size = centred.solved(deviations) @ turn, len(deviations) * n_components
            row = np.repeat(np.flatnonzero(kept), n_components)
            squares = pa.array(_squares(deviations), pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row)),
                pa.array(np.tile(np.arange(1, n_components + 1, dtype=np.int32), len(deviations))),
                pa.array(np.full(size, centred.n, np.int64)),
                squares.take(pa.array(np.repeat(np.arange(len(deviations)), n_components))),
                pa.array(whitened.ravel()), pa.array(np.tile(explained, len(deviations))), pa.array(np.full(size, error)),
            ], schema.names)

    return rows.mapInArrow(project, schema)
