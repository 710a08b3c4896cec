"""Whitening of embeddings, with components found by spectral divide and conquer.

The covariance is summed up by Spark and has the size of one embedding
squared, whatever the number of rows. Its eigenvectors come from polar
decompositions: the polar factor of the shifted covariance is +1 on the
subspace of eigenvalues above the shift and -1 below, so it splits the space
in two, and each part is split again until every part is one component
(Nakatsukasa and Higham, "Stable and Efficient Spectral Divide and Conquer
Algorithms", 2013). The components are then broadcast to all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinrate.llm.tables import corpus_table

COMPONENTS = 32
EPS = float(np.finfo(np.float64).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps (QDWH)."""
    x, low = a / np.linalg.norm(a), EPS / len(a)
    while 1 - low > 4 * EPS:
        # The weights that raise the lowest singular value most, known to be ``low`` or more.
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(len(x))]))[0]
        x = q / r * x + (p - q / r) / np.sqrt(r) * both[: len(x)] @ both[len(x) :].T
        x = (x + x.T) / 2
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the subspaces of high and of low eigenvalues; None if all are equal up to rounding."""
    diagonal, start = np.diag(a), np.random.default_rng(7).normal(size=a.shape)
    # Diagonal entries lie between the lowest and the highest eigenvalue. A shift that hits an eigenvalue gives no projector.
    for shift in [*np.quantile(diagonal, [0.5, 0.35, 0.65, 0.2, 0.8]), diagonal.mean()]:
        shifted = a - shift * np.eye(len(a))
        if np.linalg.norm(shifted) <= 4 * EPS * len(a) * np.linalg.norm(a):
            return None
        projector = (polar_factor(shifted) + np.eye(len(a))) / 2
        rank = round(float(np.trace(projector)))
        if 0 < rank < len(a) and np.linalg.norm(projector @ projector - projector) < 1e-10:
            basis = np.linalg.qr(projector @ start[:, :rank])[0]
            basis = np.linalg.qr(projector @ basis, mode="complete")[0]
            return basis[:, :rank], basis[:, rank:]
    return None


def eigenvectors(a: np.ndarray, wanted: int) -> np.ndarray:
    """Unit eigenvectors of a symmetric matrix, as columns: those of the ``wanted`` highest eigenvalues and maybe more."""
    parts = _split(a) if len(a) > 1 else None
    if parts is None:
        return np.eye(len(a))
    high, low = parts
    found = high @ eigenvectors(high.T @ a @ high, wanted)
    if high.shape[1] >= wanted:
        return found
    return np.hstack([found, low @ eigenvectors(low.T @ a @ low, wanted - high.shape[1])])


def finite(vector: str) -> Column:
    """True for vectors without null, NaN or infinite entries."""
    return F.coalesce(F.forall(vector, lambda entry: entry.isNotNull() & (F.abs(entry) < float("inf"))), F.lit(False))


def _matrices(batches: Iterable[pa.RecordBatch], column: str, size: int, entries: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches, with their vectors as the rows of a matrix."""
    rows = max(1, entries // size)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def totals(vectors: DataFrame, column: str, size: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``measure``, which turns some rows into a matrix of a fixed shape.

    Each task sends one such matrix, row by row, however many vectors it reads.
    """

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, matrix in _matrices(batches, column, size):
            total = measure(matrix) if total is None else total + measure(matrix)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["at", "total"])

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, total in zip(batch.column("at").to_pylist(), batch.column("total"), strict=True):
                sums[at] = sums.get(at, 0) + total.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(list(sums.values()), pa.list_(pa.float64()))], names=["at", "total"])

    shape = "at int, total array<double>"
    rows = vectors.select(column).mapInArrow(partial, shape).repartition("at").mapInArrow(added, shape).collect()
    return np.array([row.total for row in sorted(rows)])


@dataclass(frozen=True)
class Moments:
    """Of ``rows`` vectors: their sum, and their covariance with divisor ``rows``."""

    rows: int
    sums: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, column: str, size: int) -> Moments:
        """Vectors are centred before they are multiplied, so a large mean costs no precision."""
        first = totals(vectors, column, size, lambda x: np.stack([x.sum(axis=0), np.full(size, len(x), np.float64)]))
        mean = first[0] / first[1]
        return cls(int(first[1, 0]), first[0], totals(vectors, column, size, lambda x: (x - mean).T @ (x - mean)) / first[1, 0])


@dataclass(frozen=True)
class Whitening:
    """Components as rows, from the highest variance to the lowest, and each one's variance and share of the total."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @classmethod
    def of(cls, moments: Moments, components: int = COMPONENTS) -> Whitening:
        covariance = moments.covariance
        found = eigenvectors(covariance, components) if covariance.any() else np.empty((len(covariance), 0))
        variances = np.einsum("ij,ik,kj->j", found, covariance, found)
        order = np.argsort(-variances, kind="stable")[:components]
        # Directions in which the vectors do not differ can't be scaled to a variance of one.
        order = order[variances[order] > len(covariance) * EPS * variances.max(initial=0)]
        rows, variances = found[:, order].T, variances[order]
        rows = rows * np.sign(rows[np.arange(len(rows)), np.abs(rows).argmax(axis=1)])[:, None]
        return cls(moments, rows, variances, variances / max(np.trace(covariance), EPS))

    def applied(self, vectors: DataFrame, column: str) -> DataFrame:
        """``vectors`` with ``whitened``, an array with one value for each component."""
        size, mean = len(self.moments.sums), self.moments.sums / self.moments.rows
        shared = vectors.sparkSession.sparkContext.broadcast((mean, (self.components / np.sqrt(self.variances)[:, None]).T))

        def whiten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mean, scaled = shared.value
            for batch, matrix in _matrices(batches, column, size):
                values = pa.array(((matrix - mean) @ scaled).ravel())
                ends = pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * scaled.shape[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, values)], names=[*batch.schema.names, "whitened"])

        vectors = vectors.drop("whitened")
        fields = [f"`{name}` {kind}" for name, kind in vectors.dtypes]
        return vectors.mapInArrow(whiten, ", ".join([*fields, "whitened array<double>"]))


def whitened(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """Whitened vectors, and the whitening they went through.

    The result has the columns of ``vectors`` and ``whitened``: up to
    ``components`` uncorrelated values of variance one. There are fewer if the
    vectors vary in fewer directions, and none if all are equal.

    Rows with a null vector, or null or non-finite entries, are left out. So
    are vectors of another length than most have (of equally common lengths,
    the longest counts). Repeated rows count as often as they occur. Without
    any usable vector the result is empty and there is no whitening.
    """
    vectors = vectors.where(finite(column))
    length = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return vectors.limit(0).withColumn("whitened", F.array().cast("array<double>")), None
    vectors = vectors.where(F.size(column) == length["length"])
    whitening = Whitening.of(Moments.of(vectors, column, length["length"]), components)
    return whitening.applied(vectors, column), whitening


def identity_error(vectors: DataFrame, size: int) -> float:
    """The largest entry, without its sign, of the covariance of ``whitened`` minus the identity."""
    return float(np.abs(Moments.of(vectors, "whitened", size).covariance - np.eye(size)).max()) if size else 0.0


def _steps(entry: Column) -> Column:
    """An entry in steps of 1/64, above 0 for all usual ones. What lies beyond 2^52 steps counts as 2^52."""
    return F.floor(F.greatest(F.least(entry.cast("double") * 64, F.lit(2.0**52)), F.lit(-(2.0**52)))) + 1_000_000


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened embeddings, a row for each vector and component.

    Entries are rounded down to multiples of 1/64 and held as integers, so
    ``deviation``, a vector's squared distance from the mean times the squared
    number of vectors, is exact. It is null where it exceeds 64 bits.
    """
    table = corpus_table(spark, tables_dir, "embeddings").where(finite("embedding"))
    vectors, whitening = whitened(table.select("vec_id", F.transform("embedding", _steps).alias("steps")), "steps")
    rows, sums, explained = (whitening.moments.rows, whitening.moments.sums, whitening.explained) if whitening else (0, np.zeros(0), np.zeros(0))
    sums = F.lit([int(x) for x in sums]) if len(sums) else F.array().cast("array<bigint>")
    apart = F.zip_with("steps", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(rows).cast("bigint"), x), s.cast("bigint")))
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    error = identity_error(vectors, len(explained)) if whitening else 0.0
    shares = F.lit([float(x) for x in explained]) if len(explained) else F.array().cast("array<double>")
    # In a step of its own, or each vector's deviation would be worked out again for every component.
    vectors = vectors.withColumn("deviation", deviation)
    long = vectors.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return long.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(rows).cast("bigint").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
