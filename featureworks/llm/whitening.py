"""Whitening of embeddings: their strongest directions, each scaled to variance 1.

The covariance matrix is never built.  Its products with blocks of vectors are
sums over the rows, one job each, and the eigenpairs come from those products
alone (``eigen``), so memory grows with the vectors' width, not its square.

Vectors hold integers (``fixed_point`` makes them from floats).  Their sums are
then exact and the same in any order, and every entry is centred without
rounding before it is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureworks.llm.eigen import largest_eigenpairs
from featureworks.session import materialize

LEAST_SHARE = 1e-10  # variance of the weakest direction kept, as a share of the largest; below it rounding errors show
ROWS = 4096  # vectors centred at a time
REPORT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def fixed_point(vector: str | Column, scale: float) -> Column:
    """floor(scale * entry) for each entry of an array; null if the array is null or holds a null, NaN or infinite entry."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


@dataclass
class Whitening:
    """n vectors with entry sums ``sums``; directions are columns, by falling variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def offsets(self, vectors: np.ndarray) -> np.ndarray:
        """n * x - sum, exactly."""
        return self.n * vectors - self.sums

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.offsets(vectors) / self.n @ (self.directions / np.sqrt(self.variances))


def _blocks(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, integer matrix) of runs of vectors; shorter vectors end in zeros."""
    for row in range(0, len(column), ROWS):
        part = column.slice(row, ROWS)
        lengths, entries = part.value_lengths().to_numpy(), part.flatten().to_numpy()
        block = np.zeros((len(part), width), dtype=np.int64)
        block[np.arange(width) < lengths[:, None]] = entries
        yield row, block


def _sum(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the matrices ``part`` makes from blocks of the column ``vector``; they have one shape for all blocks.

    Each task adds up its own, and the lines of the matrices are summed apart, so no task holds many of them.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, block in _blocks(batch.column(0), width):
                total = part(block) if total is None else total + part(block)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["i", "line"])

    lines = vectors.select("vector").mapInArrow(add, "i int, line array<double>")
    found = lines.groupBy("i").agg(vector_to_array(Summarizer.sum(array_to_vector("line"))).alias("line")).collect()
    return np.array([r["line"] for r in sorted(found, key=lambda r: r["i"])])


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fit on all rows of the column ``vector`` (integers, no nulls); None if there is no row or no variance.

    Directions whose variance is under LEAST_SHARE of the largest are left out,
    so there may be fewer than ``components``.
    """
    vectors = vectors.select("vector").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = vectors.count()
        entries = vectors.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x")).collect()
        sums = np.array([r["x"] for r in sorted(entries, key=lambda r: r["i"])], dtype=np.int64)
        model = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
        if not len(sums):
            return None

        def product(block: np.ndarray) -> np.ndarray:
            def part(x: np.ndarray) -> np.ndarray:
                centred = model.offsets(x) / n
                return centred.T @ (centred @ block)

            return _sum(vectors, len(sums), part) / n

        model.total = float(_sum(vectors, len(sums), lambda x: np.square(model.offsets(x) / n).sum(keepdims=True))[0, 0] / n)
        if not model.total:
            return None
        variances, directions = largest_eigenpairs(product, len(sums), components)
        kept = variances > LEAST_SHARE * variances[0]
        return Whitening(n, sums, directions[:, kept], variances[kept], model.total)
    finally:
        vectors.unpersist()


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""
    width, n = len(model.sums), model.n
    mean = _sum(vectors, width, lambda x: model.apply(x).sum(axis=0, keepdims=True))[0] / n

    def part(x: np.ndarray) -> np.ndarray:
        centred = model.apply(x) - mean
        return centred.T @ centred

    return float(np.abs(_sum(vectors, width, part) / n - np.eye(len(mean))).max())


def whitened_components(vectors: DataFrame, id: str, components: int = 32) -> DataFrame:
    """One row per vector and component, from the columns ``id`` and ``vector`` (an array of integers).

    Returns ``id``; component, from 1 by falling variance; n, the number of
    vectors; deviation, the vector's squared distance from the mean times n
    squared (exact, null beyond 64 bits); whitened, its coordinate there scaled
    to variance 1; explained, the component's share of the total variance; and
    identity_error, one value for all rows.

    Vectors that are null or hold a null take no part; repeated rows each count.
    Shorter vectors count as if they ended in zeros.  An empty table, and vectors
    that are all equal, have no components and give no rows.
    """
    vectors = vectors.select(id, F.col("vector").cast("array<bigint>").alias("vector"))
    vectors = materialize(vectors.where(F.forall("vector", lambda x: x.isNotNull())))  # read by every pass
    model = fit_whitening(vectors, components)
    schema = StructType([vectors.schema[id], *StructType.fromDDL(REPORT).fields])
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error, names, k = identity_error(vectors, model), schema.names, len(model.variances)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in _blocks(batch.column(1), len(model.sums)):
                offsets = model.offsets(block)
                small = np.square(offsets.astype(float)).sum(axis=1) < 2.0**62
                deviation = np.square(np.where(small[:, None], offsets, 0)).sum(axis=1)
                columns = [
                    batch.column(0).take(pa.array(np.repeat(np.arange(row, row + len(block)), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(block))),
                    pa.array(np.full(len(block) * k, model.n)),
                    pa.array(np.repeat(deviation, k), mask=np.repeat(~small, k)),
                    pa.array(model.apply(block).ravel()),
                    pa.array(np.tile(model.variances / model.total, len(block))),
                    pa.array(np.full(len(block) * k, error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return vectors.mapInArrow(report, schema)
