"""Hard negatives for contrastive training: vectors of another label that score just below a true match.

Candidates are written once as Parquet blocks in the order of a Hilbert curve,
which keeps neighbours in space in the same block.  A zone map holds the least
and greatest value of every dimension in every block.  From these intervals
follow bounds on the inner products between an anchor and all vectors of a
block, so blocks that can't hold a result are never read.  What is returned is
exact: a block is left out only if its bounds exclude it.

Vectors hold integers (``whitening.fixed_point`` makes them from floats), so
scores are exact and ties are real ties.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from featureworks.session import materialize, work_dir

BLOCK_ROWS = 16_384
CURVE_BITS = 6  # the curve tells 2**CURVE_BITS steps apart in each dimension
ANCHORS = 2_048  # anchors searched together
LEAST_ANCHORS = 128  # fewer are not worth reading the candidates once more
ZONES = 4_096  # blocks whose bounds are held at a time
SLICE = 4_096  # candidates scored at a time
NONE = np.iinfo(np.int64).min  # score of an empty place
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer matrix of a column of vectors; shorter ones end in zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def hilbert_keys(vectors: np.ndarray, low: int, high: int, bits: int = CURVE_BITS) -> np.ndarray:
    """Place of each row on a Hilbert curve through the cube [low, high] in all dimensions, as bytes that sort in curve order."""
    n, d = vectors.shape
    x = ((vectors - low) * ((1 << bits) - 1) // max(high - low, 1)).astype(np.uint32).T.copy()
    # Undo, from the coarsest step to the finest, the reflections and swaps of axes that the curve makes in each cell.
    for bit in range(bits - 1, 0, -1):
        top, below = np.uint32(1 << bit), np.uint32((1 << bit) - 1)
        for i in range(d):
            turned = (x[i] & top) != 0
            swap = np.where(turned, np.uint32(0), (x[0] ^ x[i]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[i] ^= swap
    for i in range(1, d):
        x[i] ^= x[i - 1]
    flip = np.zeros(n, dtype=np.uint32)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & np.uint32(1 << bit), np.uint32((1 << bit) - 1), np.uint32(0))
    x ^= flip
    planes = np.stack([(x >> np.uint32(bit)) & np.uint32(1) for bit in range(bits - 1, -1, -1)])  # bit, dimension, row
    return np.packbits(planes.reshape(bits * d, n).astype(np.uint8), axis=0).T


@dataclass
class CandidateBlocks:
    """Folders of the candidate blocks and of their zone map, and the cube that holds all vectors."""

    blocks: str
    zones: str
    width: int
    low: int
    high: int


def _ordered(rows: DataFrame, where: CandidateBlocks, parts: int) -> DataFrame:
    """``rows`` in ``parts`` stretches of the Hilbert curve; equal vectors are spread by id."""

    @F.arrow_udf(BinaryType())
    def place(column: pa.Array) -> pa.Array:
        inside = np.clip(_matrix(column, where.width), where.low, where.high)
        return pa.array([k.tobytes() for k in hilbert_keys(inside, where.low, where.high)], pa.binary())

    if not where.width:
        return rows
    rows = rows.withColumn("place", place("vector"))
    return rows.repartitionByRange(parts, "place", "id").sortWithinPartitions("place", "id").drop("place")


def write_blocks(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> CandidateBlocks:
    """Write ``vectors`` (id, label, vector) in Hilbert order to files of at most ``block_rows`` rows, with a zone map.

    They go to the shared checkpoint folder.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "candidate-blocks")
    bounds = vectors.agg(F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    where = CandidateBlocks(f"{folder}/blocks", f"{folder}/zones", *(int(x or 0) for x in bounds))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    _ordered(vectors, where, parts).write.option("maxRecordsPerFile", block_rows).parquet(where.blocks)

    def intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                ends = [(x.min(axis=0), x.max(axis=0)) for _, _, x in _candidates(name, where.width)]
                if ends:
                    least, greatest = np.min([e[0] for e in ends], axis=0), np.max([e[1] for e in ends], axis=0)
                    yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([least]), pa.array([greatest])], names=["block", "least", "greatest"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(where.blocks).select("path").repartition(parts)
    zones = files.mapInArrow(intervals, "block string, least array<long>, greatest array<long>")
    zones.orderBy("block").write.parquet(where.zones)
    return where


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else f"file://{os.path.abspath(path)}")


def _candidates(name: str, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of a block, some rows at a time."""
    system, path = _open(name)
    for batch in ds.dataset(path, filesystem=system, format="parquet").to_batches(columns=["id", "label", "vector"], batch_size=SLICE):
        if len(batch):
            yield batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False), _matrix(batch.column(2), width)


class _Best:
    """The best candidates so far of each row: highest score first, ties by smaller id."""

    def __init__(self, rows: int, size: int):
        self.scores, self.ids = np.full((rows, size), NONE), np.full((rows, size), np.iinfo(np.int64).max)

    def last(self) -> np.ndarray:
        """The score a candidate must reach to count."""
        return self.scores[:, -1]

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer ``scores`` (a column for each of ``ids``; NONE where a candidate is barred)."""
        size = self.scores.shape[1]
        hits = (scores >= self.last()[:, None]) & (scores > NONE)
        if size < scores.shape[1] and np.count_nonzero(hits) > 16 * len(hits):  # sort only what may stay
            hits &= scores >= np.partition(scores, -size, axis=1)[:, -size, None]
        rows, columns = np.nonzero(hits)
        if not len(rows):
            return
        row = np.concatenate([rows, np.repeat(np.arange(len(self.scores)), size)])
        score = np.concatenate([scores[rows, columns], self.scores.ravel()])
        id = np.concatenate([ids[columns], self.ids.ravel()])
        order = np.lexsort([id, ~score, row])  # ~score falls as score rises
        place = np.arange(len(row)) - np.searchsorted(row[order], row[order])
        kept = order[place < size]
        self.scores, self.ids = score[kept].reshape(-1, size), id[kept].reshape(-1, size)


class _Search:
    """Reads, for a group of anchors, the candidate blocks whose bounds admit a result."""

    def __init__(self, where: CandidateBlocks, anchors: np.ndarray):
        self.where, self.anchors = where, anchors.astype(np.float64)
        self.up, self.down = np.maximum(self.anchors, 0), np.minimum(self.anchors, 0)

    def bounds(self, least: np.ndarray, greatest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of each anchor (rows) in each block (columns)."""
        return self.up @ least.T + self.down @ greatest.T, self.up @ greatest.T + self.down @ least.T

    def run(self, reach, offer) -> None:
        """Offer the candidates of every needed block, most promising blocks first.

        ``reach(low, high)`` gives, from the score bounds of each anchor in some
        blocks, how promising a block is for it, -inf where it holds no result.
        """
        system, path = _open(self.where.zones)
        for zones in ds.dataset(path, filesystem=system, format="parquet").to_batches(batch_size=ZONES):
            least, greatest = (_matrix(zones.column(i), self.where.width).astype(np.float64) for i in (1, 2))
            names = zones.column(0)
            hope = np.concatenate(
                [reach(*self.bounds(least[i : i + 64], greatest[i : i + 64])).max(axis=0) for i in range(0, len(names), 64)] or [np.zeros(0)]
            )
            for i in np.argsort(-hope, kind="stable"):
                if reach(*self.bounds(least[i : i + 1], greatest[i : i + 1])).max() > -np.inf:
                    for ids, labels, vectors in _candidates(names[i].as_py(), self.where.width):
                        offer((self.anchors @ vectors.T.astype(np.float64)).astype(np.int64), ids, labels)


def _mine(where: CandidateBlocks, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, positives: int, negatives: int, window: tuple[int, int]):
    """Result columns for a group of anchors."""
    search, n = _Search(where, vectors), len(ids)
    matches = _Best(n, positives)

    def close(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.where(high >= matches.last()[:, None], high, -np.inf)

    def match(scores: np.ndarray, other: np.ndarray, label: np.ndarray) -> None:
        matches.add(np.where((label == labels[:, None]) & (other != ids[:, None]), scores, NONE), other)

    search.run(close, match)
    has = matches.scores > NONE
    # The window of scores for each match; none where it has no whole number or there is no match.
    positive = np.where(has, matches.scores, 0)
    first, last = -(-window[0] * positive // 100), window[1] * positive // 100
    first, last = np.where(has, first, 1), np.where(has, last, 0)
    hard = [_Best(n, negatives) for _ in range(positives)]

    def inside(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        best = np.full(low.shape, -np.inf)
        for i, found in enumerate(hard):
            a, b = np.maximum(first[:, i], found.last())[:, None], last[:, i, None]
            best = np.maximum(best, np.where((first[:, i] <= last[:, i])[:, None] & (high >= a) & (low <= b), np.minimum(high, b), -np.inf))
        return best

    def reject(scores: np.ndarray, other: np.ndarray, label: np.ndarray) -> None:
        differs = label != labels[:, None]
        for i, found in enumerate(hard):
            found.add(np.where(differs & (scores >= first[:, i, None]) & (scores <= last[:, i, None]), scores, NONE), other)

    search.run(inside, reject)
    scores, others = np.stack([h.scores for h in hard], axis=1), np.stack([h.ids for h in hard], axis=1)
    anchor, match_, rank = np.nonzero(scores > NONE)
    return [
        ids[anchor],
        matches.ids[anchor, match_],
        (rank + 1).astype(np.int32),
        others[anchor, match_, rank],
        matches.scores[anchor, match_],
        scores[anchor, match_, rank],
    ]


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Negatives for each anchor and each of its best matches.

    ``vectors`` and ``anchors`` hold id (whole number), label and vector
    (array of integers); scores are inner products.  An anchor's positives are
    its ``positives`` best vectors of the same label and another id.  For each,
    the ``negatives`` best vectors of other labels are returned whose score is
    from window[0] to window[1] percent of the positive's.  Higher scores come
    first, ties by smaller id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Rows with a null in id, label, vector or its entries take no part, and
    copies of a row count once.  Shorter vectors count as if they ended in zeros.  An anchor without
    positives or without fitting negatives gives no row.
    """

    def complete(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("id").cast("long"), "label", F.col("vector").cast("array<long>").alias("vector"))
        return rows.where("id is not null and label is not null").where(F.forall("vector", lambda x: x.isNotNull())).distinct()

    where = write_blocks(complete(vectors), block_rows)
    anchors = materialize(complete(anchors).withColumn("vector", F.slice("vector", 1, where.width)))  # candidates have zeros beyond

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _regrouped(batches, ANCHORS):
            found = _mine(where, batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False), _matrix(batch.column(2), where.width), positives, negatives, window)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=[f.split()[0] for f in FOUND.split(", ")])

    number, parts = anchors.count(), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(-(-number // ANCHORS), min(-(-number // LEAST_ANCHORS), parts), 1)
    return _ordered(anchors, where, tasks).mapInArrow(search, FOUND)


def _regrouped(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``rows``, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        while sum(map(len, held)) >= rows:
            joined = pa.concat_batches(held)
            yield joined.slice(0, rows)
            held = [joined.slice(rows)]
    if sum(map(len, held)):
        yield pa.concat_batches(held)
