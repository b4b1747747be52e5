"""Whitens vectors: afterwards all directions have the same variance and none depend on one another.

The principal components come from a QR factorisation of the centred vectors by
shifted Cholesky steps. Each step adds up the products of all columns in one
pass over the table, factors that small matrix, and makes the columns more
nearly orthogonal by a triangular solve. The product of the factors has the
singular values and directions of the whole table, without the loss of digits
that its covariance matrix would have.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.staging import stored

#: Columns are orthogonal when their products are this near to those of unit vectors.
ORTHOGONAL = 1e-13
#: A direction whose squared length is less than this after the first step has no variance beyond rounding.
NOTHING = 1e-13
#: Passes over the table at most; three are enough but for rounding.
STEPS = 6

WHITE_SCHEMA = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


@dataclass
class Whitening:
    """Sums of ``n`` integer vectors, and their components, one in each column, by falling variance."""

    n: int
    sums: list[int]
    components: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    variances: np.ndarray = field(default_factory=lambda: np.zeros(0))
    explained: np.ndarray = field(default_factory=lambda: np.zeros(0))
    identity_error: float = 0.0

    def __post_init__(self):
        # Whole numbers near the mean are taken off first, so nothing is lost to large values.
        self.near = np.array([(2 * s + self.n) // (2 * self.n) for s in self.sums], np.int64)
        self.rest = [s - self.n * int(m) for s, m in zip(self.sums, self.near, strict=True)]

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.near).astype(float) - np.array([r / self.n for r in self.rest])

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """The exact square of the distance between ``n`` times each vector and the sums."""
        off = vectors - self.near
        largest = self.n * (int(np.abs(off).max(initial=0)) + 1)
        kind = np.int64 if largest**2 * len(self.near) < 1 << 63 else object
        off = off.astype(kind) * self.n - np.array(self.rest, kind)
        return pa.array([Decimal(int(x)) for x in (off * off).sum(1)], pa.decimal128(38, 0))

    def white(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.components / np.sqrt(self.variances))


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), 4096):
            part = batch.slice(start, 4096)
            yield part.column(0), part.column(1).flatten().to_numpy().reshape(-1, size)


def _products(vectors: DataFrame, size: int, columns: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sums over all vectors of the products of every two of their ``columns``, added up by Spark."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, block in _blocks(batches, size):
            found = columns(block)
            total = found.T @ found if total is None else total + found.T @ found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.tolist())], names=["i", "cells"])

    cells = vectors.mapInArrow(each, "i long, cells array<double>").select("i", F.posexplode("cells").alias("j", "cell"))
    rows = cells.groupBy("i", "j").agg(F.sum("cell").alias("cell")).toPandas()  # the square of the number of columns
    out = np.zeros((int(rows["i"].max()) + 1,) * 2)
    out[rows["i"], rows["j"]] = rows["cell"]
    return (out + out.T) / 2


def _sums(vectors: DataFrame, size: int) -> list[int]:
    """Exact sums by dimension: those of the upper and the lower halves of the numbers can't overflow."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in _blocks(batches, size):
            halves = [(block >> 32).sum(0), (block & 0xFFFFFFFF).sum(0)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), *map(pa.array, halves)], names=["i", "upper", "lower"])

    rows = vectors.mapInArrow(each, "i long, upper long, lower long").groupBy("i").agg(F.sum("upper").alias("upper"), F.sum("lower").alias("lower"))
    return [(r.upper << 32) + r.lower for r in sorted(rows.collect())]


def fit_whitening(vectors: DataFrame, size: int, n: int, most: int = 32) -> Whitening:
    """Fits all ``n`` vectors of ``size`` whole numbers; keeps the ``most`` components of greatest variance."""
    model = Whitening(n, _sums(vectors, size))
    steps: list[tuple[np.ndarray, np.ndarray]] = []

    def orthogonal(block: np.ndarray) -> np.ndarray:
        columns = model.centred(block)
        for basis, triangle in steps:
            columns = np.linalg.solve(triangle.T, (columns @ basis).T).T
        return columns

    whole = np.eye(size)
    for step in range(STEPS):
        products = _products(vectors, size, orthogonal)
        basis = np.eye(len(products))
        if step == 0:
            if not products.any():
                return model  # all vectors are equal
            shift = 11 * size * (n + size + 1) * np.finfo(float).eps / 2 * np.trace(products)
            products = products + min(shift, 1e-3 * np.trace(products)) * basis
        elif np.abs(products - basis).max() < ORTHOGONAL:
            break
        elif step == 1:
            lengths, directions = np.linalg.eigh(products)
            if lengths[0] < NOTHING:
                basis = directions[:, lengths >= NOTHING]
                products = np.diag(lengths[lengths >= NOTHING])
        triangle = np.linalg.cholesky(products).T
        steps.append((basis, triangle))
        whole = triangle @ basis.T @ whole
    _, lengths, directions = np.linalg.svd(whole, full_matrices=False)
    model.components, model.variances = directions[:most].T, lengths[:most] ** 2 / n
    model.explained = lengths[:most] ** 2 / (lengths**2).sum()
    model.identity_error = float(np.abs(_products(vectors, size, model.white) / n - np.eye(len(model.variances))).max())
    return model


def whiten(vectors: DataFrame, most: int = 32) -> DataFrame:
    """Each vector's place on the ``most`` components of greatest variance, in units of their standard deviations.

    ``vectors`` has vec_id and ``vector``, an array of whole numbers, such as
    embeddings in fixed steps; sums of these are exact in any order. The result
    has a row for each vector and component, numbered from 1: ``n`` vectors were
    fitted, ``deviation`` is the exact squared distance between ``n`` times the
    vector and the sum of all, ``explained`` the component's share of the total
    variance, and ``identity_error`` how far the covariance of the results is from
    the identity at most. Directions without variance give no component, so a
    single vector has no rows. Null or empty vectors and those with a null entry
    take no part, nor do those that are not of the commonest length (of equally
    common ones, the greatest). Repeated rows count each time.
    """
    usable = F.col("vector").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    vectors = stored(vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).where(usable), "vectors")
    length = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], WHITE_SCHEMA)
    size = length["size"]
    vectors = vectors.where(F.size("vector") == size)
    model = fit_whitening(vectors, size, length["count"], most)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = len(model.variances)
        if not found:
            return
        for ids, block in _blocks(batches, size):
            rows = np.repeat(np.arange(len(block)), found)
            columns = [ids.take(pa.array(rows)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(block))), pa.array(np.full(len(rows), model.n))]
            columns += [model.deviations(block).take(pa.array(rows)), pa.array(model.white(block).ravel()), pa.array(np.tile(model.explained, len(block)))]
            columns.append(pa.array(np.full(len(rows), model.identity_error)))
            yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in WHITE_SCHEMA.split(", ")])

    return vectors.mapInArrow(each, WHITE_SCHEMA)
