"""Whitening vectors: decorrelated components of unit variance.

Entries become whole numbers, so that all sums are exact in any order. Each task adds up the
cross-products of its rows from bits: an entry less the smallest of its dimension has few bit
planes, each plane is packed over the rows into words, and the ones that two planes share,
counted and weighted by the planes' place values, are their part of the product. Only sums
per pair of dimensions reach the driver, where they are centred before they are divided.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardio.llm.storage import corpus_table, stored

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
LIMIT = 1 << 40  # larger entries count as this, so that sums fit 38 digits
NO_VARIANCE = 1e-12  # of the largest eigenvalue: less is rounding
_ROWS = 8192  # whose planes are held at once


def whole_entries(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the entries of ``embedding`` as whole numbers.

    Rows without a vector, or with an entry that is null or not finite, go. Shorter vectors
    are filled up with zeros to the longest.
    """
    entry = F.transform("embedding", lambda c: c.cast("double"))
    good = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    kept = vectors.where(good)
    length = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    filled = F.concat(entry, F.array_repeat(F.lit(0.0), F.lit(length) - F.size("embedding")))
    return kept.select("vec_id", F.transform(filled, lambda c: SHIFT + F.greatest(
        F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(c * SCALE)))).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _decimals(values) -> pa.Array:
    return pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0))


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the columns of ``x`` and of the products of every two columns, exactly."""
    n, dimensions = x.shape
    low = x.min(axis=0)
    rest = (x - low).astype(np.uint64)
    depth = max(int(rest.max()).bit_length(), 1)
    exact = np.int64 if 2 * depth + n.bit_length() < 63 else object
    filled = np.zeros((dimensions, depth, -(-n // 64) * 8), np.uint8)
    for bit in range(depth):
        plane = np.packbits((rest >> np.uint64(bit) & np.uint64(1)).astype(bool), axis=0)
        filled[:, bit, :len(plane)] = plane.T
    planes = filled.view(np.uint64).reshape(dimensions * depth, -1)
    place = np.array([1 << bit for bit in range(depth)] * dimensions, exact)
    products = np.zeros((dimensions, dimensions), exact)
    for i in range(dimensions):
        later = slice(i * depth, None)
        total = np.zeros(dimensions - i, exact)
        for plane in range(i * depth, (i + 1) * depth):
            shared = np.bitwise_count(planes[later] & planes[plane]).sum(axis=1, dtype=np.int64)
            total += (shared * place[later]).reshape(-1, depth).sum(axis=1) * place[plane]
        products[i, i:] = products[i:, i] = total
    sums, low = rest.sum(axis=0).astype(object), low.astype(object)
    products = products + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)
    return sums + n * low, products


@dataclass
class Whitening:
    """What whitens a vector: all of it is bounded by the number of dimensions."""
    n: int
    sums: list[int]
    variances: np.ndarray  # of the components, from the largest
    axes: np.ndarray  # one column per component
    total_variance: float

    def deviations(self, x: np.ndarray) -> list[int]:
        """Squared distance of every row to the mean, times n squared, exactly."""
        reach = max((max(abs(self.n * int(v) - s) for v in (low, high)) for low, high, s in zip(
            x.min(axis=0), x.max(axis=0), self.sums, strict=True)), default=0)
        small = reach**2 * len(self.sums) < 1 << 63 and self.n * (LIMIT + SHIFT) < 1 << 63
        kind = np.int64 if small else object
        return ((self.n * x.astype(kind) - np.array(self.sums, kind)) ** 2).sum(axis=1).tolist()

    def components(self, x: np.ndarray, count: int) -> np.ndarray:
        """The first components of every row; NaN where a component has no variance."""
        mean = [divmod(s, self.n) for s in self.sums]
        centred = x - np.array([m for m, _ in mean]) - np.array([r / self.n for _, r in mean])
        kept = self.variances[:count]
        varies = kept > NO_VARIANCE * self.total_variance
        size = np.sqrt(np.where(varies, kept, np.nan))
        return centred @ self.axes[:, :count] / size


def fit_whitening(x: DataFrame) -> Whitening:
    """Fit on all rows of ``x`` (an array column of whole numbers, of one length)."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                part = _matrix(batch["x"].slice(start, _ROWS))
                sums, products = cross_products(part)
                i, j = np.triu_indices(len(sums))
                values = [len(part), *sums, *products[i, j]]
                yield pa.RecordBatch.from_pydict({
                    "i": np.concatenate([[-1], np.full(len(sums), -1), i]),
                    "j": np.concatenate([[-1], np.arange(len(sums)), j]),
                    "s": _decimals(values)})

    rows = (x.select("x").mapInArrow(scatter, "i long, j long, s decimal(38,0)")
            .groupBy("i", "j").agg(F.sum("s").alias("s")).collect())
    found = {(r.i, r.j): int(r.s) for r in rows}
    n = found.get((-1, -1), 0)
    dimensions = sum(i == -1 for i, _ in found) - 1
    sums = [found[-1, j] for j in range(max(dimensions, 0))]
    covariance = np.zeros((len(sums), len(sums)))
    for (i, j), s in found.items():
        if i >= 0:
            covariance[i, j] = covariance[j, i] = float(Fraction(n * s - sums[i] * sums[j], n * n))
    variances, axes = np.linalg.eigh(covariance) if sums else (np.zeros(0), np.zeros((0, 0)))
    return Whitening(n, sums, variances[::-1], axes[:, ::-1], float(np.trace(covariance)))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first whitened components of every vector (``vec_id``, ``embedding``).

    Columns: ``vec_id``, ``n`` (vectors), ``deviation`` (n squared times the squared distance
    to the mean, exact), ``whitened`` and ``explained`` (each component's share of all
    variance). Vectors with unusable entries go, see ``whole_entries``. A component without
    variance, as with a single vector or with equal ones, is null. Repeated rows count and
    return as often as they occur; other columns are ignored; no vectors give no rows.
    """
    x = whole_entries(vectors)
    fit = fit_whitening(x)
    shared = vectors.sparkSession.sparkContext.broadcast(fit)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                part = batch.slice(start, _ROWS)
                rows = _matrix(part["x"])
                found = shared.value.components(rows, components)
                values = pa.array(found.ravel(), mask=np.isnan(found).ravel())
                ends = np.arange(len(part) + 1, dtype=np.int32) * found.shape[1]
                yield pa.RecordBatch.from_pydict({
                    "vec_id": part["vec_id"], "deviation": _decimals(shared.value.deviations(rows)),
                    "whitened": pa.ListArray.from_arrays(ends, values)})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    done = x.mapInArrow(project, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")
    shares = [float(v / fit.total_variance) if fit.total_variance else None
              for v in fit.variances[:components]]
    return done.select("vec_id", F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                       F.array(*map(F.lit, shares)).cast("array<double>").alias("explained"))


def identity_error(whitened: DataFrame, components: int = COMPONENTS) -> float | None:
    """Largest difference between the covariances of ``whitened`` and the identity matrix."""
    part = [F.get("whitened", F.lit(i)) for i in range(components)]
    errors = [F.abs(F.covar_pop(part[i], part[j]) - float(i == j))
              for i in range(components) for j in range(i, components)]
    return whitened.agg(F.array_max(F.array(*errors))).first()[0]


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One row per vector and component, with the measured error of the whitening."""
    done = stored(whiten(corpus_table(spark, folder, "embeddings")))
    error = F.lit(identity_error(done)).cast("double")
    return (done.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"),
                        F.posexplode(F.arrays_zip("whitened", "explained")).alias("i", "found"))
            .select("vec_id", (F.col("i") + 1).alias("component"), "n", "deviation",
                    "found.whitened", "found.explained", error.alias("identity_error")))
