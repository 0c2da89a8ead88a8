"""Near-duplicate documents by a chosen-path similarity join on word n-grams.

Each text becomes the set of its five-word runs, and a short signature of 64
sampled tokens (minhashes) on which two sets agree about as often as their
Jaccard similarity.  The join splits the collection recursively: at every node,
a few randomly chosen signature positions send a set to the child named by its
token there, so similar sets keep meeting while others part.  Small buckets are
compared directly.  One run can miss a pair; runs are repeated until the chance
of missing a pair at the threshold is below 1 - ``RECALL``.  Pairs that pass
the signature test are then checked on their whole sets.

Texts with equal words are one class and enter the join once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.llm.components import connected_components
from featureworks.llm.words import mix, text_chunks, windows, words
from featureworks.session import materialize

NGRAM = 5  # words
SIMILARITY = 0.8
RECALL = 0.999
SIGNATURE = 64  # sampled tokens a set
DEPTH = 3  # splits before what is left of a bucket is compared in blocks
BUCKET = 64  # sets compared directly
BLOCK = 2_048  # sets compared in one piece where a bucket can't be split further
SLACK = 0.15  # three standard errors of a signature's similarity at the threshold

_A = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)
_B = mix(np.arange(1001, SIGNATURE + 1001, dtype=np.uint64))
_POSITION = mix(np.arange(2001, SIGNATURE + 2001, dtype=np.uint64))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met in a bucket with chance ``recall``, at the greatest depth."""
    met = 1.0
    for _ in range(depth):
        met = 1 - (1 - met / SIGNATURE) ** SIGNATURE
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's n-gram hashes with their rows, and a hash of its word sequence.  A text of fewer words is one n-gram."""
    hashes, rows, first = words(data, offsets)
    n = len(offsets) - 1
    counts = np.diff(first)
    power = np.cumprod(np.full(counts.max(initial=0) + 1, _FACTOR))
    keys, filled = np.zeros(n, dtype=np.uint64), np.flatnonzero(counts)
    if len(filled):
        keys[filled] = np.add.reduceat(hashes * power[np.arange(len(hashes)) - first[rows]], first[filled])
    keys = mix(keys ^ mix(counts.astype(np.uint64)))
    grams = windows(hashes, NGRAM)
    whole = rows[: len(grams)] == rows[NGRAM - 1 :]
    short = np.flatnonzero((counts > 0) & (counts < NGRAM))
    values = np.concatenate([grams[whole], keys[short]])
    owner = np.concatenate([rows[: len(grams)][whole], short])
    order = np.argsort(owner, kind="stable")
    return values[order], owner[order], keys


def signatures(documents: DataFrame) -> DataFrame:
    """doc_id, a hash of the text's words, and the signature of its n-gram set (null if it has no words)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column(1)):
                values, owner, keys = _ngrams(data, offsets)
                filled, first = np.unique(owner, return_index=True)
                signs = np.zeros((len(filled), SIGNATURE), dtype="<u4")
                if len(filled):
                    for i in range(SIGNATURE):
                        signs[:, i] = np.minimum.reduceat(values * _A[i] + _B[i], first) >> np.uint64(32)
                out = [None] * (end - row)
                for i, sign_row in zip(filled.tolist(), signs):
                    out[i] = sign_row.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(keys.view(np.int64)), pa.array(out, pa.binary())],
                    names=["doc_id", "text_key", "signature"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, text_key long, signature binary")


def _signs(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u4").reshape(len(column), SIGNATURE)


def _children(similarity: float, roots: int):
    """Send each set (bucket, id, signature) to the children of its node; with ``roots``, to those of all run roots."""
    limit = np.uint64(min(1.0, 1 / (similarity * SIGNATURE)) * (2**64 - 1))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs, ids = _signs(batch.column(2)).astype(np.uint64), batch.column(1).to_numpy()
            own = batch.column(0).to_numpy().view(np.uint64)
            for run in range(max(roots, 1)):
                node = mix(np.full(len(ids), run + 1, dtype=np.uint64)) if roots else own
                row, position = np.nonzero(mix(node[:, None] ^ _POSITION) < limit)
                child = mix(mix(node[row] + _POSITION[position]) ^ signs[row, position])
                yield pa.RecordBatch.from_arrays([pa.array(child.view(np.int64)), pa.array(ids[row])], names=["bucket", "id"])

    return split


def _pairs(least: float, similarity: float | None = None):
    """Compare the sets of each bucket (id, signature, buckets, grams), whose rows come sorted by bucket.

    Two sets may share several ``buckets``; they are compared in the smallest
    only, so each pair counts once.  Without ``similarity``, returns the sets that
    have a partner with a signature agreeing on at least ``least`` of its tokens.
    With it, such pairs are checked on their whole n-gram sets: returns how many
    links each set has here, and the few links that hold the bucket's groups
    together.  Either way, the rows grow with the sets, not with the pairs.
    """

    def compared(bucket: int, rows: list[tuple]) -> pa.RecordBatch:
        ids, homes = np.array([r[0] for r in rows]), [set(r[2]) for r in rows]
        signs = np.frombuffer(b"".join(r[1] for r in rows), dtype="<u4").reshape(len(rows), SIGNATURE)
        grams = [np.frombuffer(r[3], dtype="<u4") for r in rows] if similarity else []
        sizes = np.array([len(g) for g in grams])
        counts, groups, edges = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows)), []
        for i in range(1, len(rows)):
            near = np.flatnonzero((signs[:i] == signs[i]).mean(axis=1) >= least)
            near = np.array([j for j in near.tolist() if min(homes[i] & homes[j]) == bucket], dtype=np.int64)
            if similarity and len(near):
                others = np.concatenate([grams[j] for j in near])
                found = grams[i][np.minimum(np.searchsorted(grams[i], others), sizes[i] - 1)] == others
                common = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
                near = near[common >= similarity * (sizes[i] + sizes[near] - common) - 1e-9]
                joined, at = np.unique(groups[near], return_index=True)
                edges += [(ids[i], ids[j]) for j in near[at]]
                groups[np.isin(groups, joined)] = i
            counts[i] += len(near)
            counts[near] += 1
        linked = np.flatnonzero(counts)
        one = np.concatenate([ids[linked], np.array([e[0] for e in edges], dtype=np.int64)])
        other = pa.array([None] * len(linked) + [int(e[1]) for e in edges], pa.int64())
        n = np.concatenate([counts[linked], np.zeros(len(edges), dtype=np.int64)])
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(one), bucket)), pa.array(one), other, pa.array(n)], names=["bucket", "id", "other", "n_links"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, rows = None, []
        for batch in batches:
            for key, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if key != bucket:
                    if len(rows) > 1:
                        yield compared(bucket, rows)
                    bucket, rows = key, []
                rows.append(row)
        if len(rows) > 1:
            yield compared(bucket, rows)

    return compare


def buckets(sets: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Split ``sets`` (id, signature) until buckets are small: bucket, id, signature."""
    parts = None
    nodes = sets.select(F.lit(0).cast("long").alias("bucket"), "id", "signature")
    roots = runs_needed(similarity, recall)
    for depth in range(1, DEPTH + 1):
        rows = materialize(nodes.select("bucket", "id", "signature").mapInArrow(_children(similarity, roots if depth == 1 else 0), "bucket long, id long"))
        sizes = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
        members = materialize(rows.join(sizes, "bucket")).join(sets, "id")
        small = members.where(F.col("n") <= BUCKET)
        small = small.select("bucket", "id", "signature")
        parts = small if parts is None else parts.union(small)
        nodes = members.where(F.col("n") > BUCKET)
        if nodes.isEmpty():
            return materialize(parts)
    # Sets that stay together are alike or share a frequent passage.  Cut such a bucket into blocks and let every two meet.
    dealt = nodes.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))
    return materialize(parts.union(dealt.select(cell, "id", "signature")))


def _gram_sets(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """The whole n-gram set of each document in ``ids`` (id), as sorted 32-bit hashes."""
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column(1)):
                values, owner, keys = _ngrams(data, offsets)
                edges = np.searchsorted(owner, np.arange(end - row + 1))
                sets = [np.unique((values[a:b] >> np.uint64(32)).astype("<u4")).tobytes() for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(sets, pa.binary())], names=["id", "grams"]
                )

    return texts.mapInArrow(grams, "id long, grams binary").where(F.length("grams") > 0).dropDuplicates(["id"])


def similar_sets(members: DataFrame, documents: DataFrame, similarity: float) -> DataFrame:
    """Links found in the buckets of ``members``: id with n_links (to be summed), or id and the other end of a link."""
    schema = "bucket long, id long, other long, n_links long"
    homes = members.groupBy("id").agg(F.collect_set("bucket").alias("buckets"))
    rows = members.join(homes, "id").select("bucket", "id", "signature", "buckets")
    by_bucket = rows.repartition("bucket").sortWithinPartitions("bucket", "id")
    likely = materialize(by_bucket.mapInArrow(_pairs(similarity - SLACK), schema).select("bucket", "id"))
    grams = _gram_sets(likely.select("id").distinct(), documents)
    whole = members.join(likely, ["bucket", "id"]).join(homes, "id").join(grams, "id").select("bucket", "id", "signature", "buckets", "grams")
    by_bucket = whole.repartition("bucket").sortWithinPartitions("bucket", "id")
    return by_bucket.mapInArrow(_pairs(similarity - SLACK, similarity), schema).drop("bucket")


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Group ``documents`` (doc_id, text) whose word n-gram sets have at least the given Jaccard similarity.

    Returns one row per document: doc_id, class_id (the smallest doc_id it is
    linked to, directly or through others) and n_links (how many other texts it
    was found similar to).  Texts with the same words are copies: they share their
    links and class.  Texts without words (also null ones) are copies of
    each other.  Rows with a null doc_id are left out; repeated rows stay.
    """
    signed = materialize(signatures(documents.where(F.col("doc_id").isNotNull())))
    classes = signed.groupBy("text_key").agg(F.min("doc_id").alias("id"))
    classes = materialize(classes)
    sets = signed.where(F.col("signature").isNotNull()).join(classes, (signed["text_key"] == classes["text_key"]) & (F.col("doc_id") == F.col("id")))
    sets = materialize(sets.select("id", "signature").dropDuplicates(["id"]))
    found = materialize(similar_sets(buckets(sets, similarity, recall), documents, similarity))
    degree = found.where("other is null").groupBy("id").agg(F.sum("n_links").alias("n_links"))
    links = found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b"))
    groups = connected_components(links).withColumnRenamed("node", "id")
    labelled = classes.join(groups, "id", "left").join(degree, "id", "left")
    labelled = materialize(
        labelled.select("text_key", F.coalesce("component", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
    return signed.select("doc_id", "text_key").join(labelled, "text_key").select("doc_id", "class_id", "n_links")
