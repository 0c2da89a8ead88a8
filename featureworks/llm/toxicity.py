"""Toxicity scores by multiple-instance learning.

Labels say whether a document is toxic, not where.  Each sentence gets its own
probability from a linear model, and a document is toxic if at least one of its
sentences is (noisy-or), which is what the training compares with the labels.
The fitted sentence model then points out the offending sentences.  Sentences
without suspicious words add nothing, so length alone makes no document toxic.

Inputs of the model are the words of the text and their beginnings, so that
inflected and compound forms of a word count too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from featureworks.llm.words import SPACE, distinct_sorted, mix, span_hashes, spans, text_chunks
from featureworks.session import materialize

BUCKETS = 1 << 20  # hashed features
PREFIX_BYTES = (4, 5, 6)  # lengths of the word beginnings used as features
DOCUMENTS_PER_CLASS = 3_000  # labelled documents used for training, at most
PLAIN_ODDS = -8.0  # log-odds that a sentence without suspicious words is toxic
FAINT = 0.02  # sentences less likely to be toxic count as clean, or such traces would add up over a long text
LEAST_SCORE = 4.0  # standard errors by which a feature must be more frequent in toxic documents than in clean ones

_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[[ord(c) for c in ".!?\n"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class SentenceModel:
    """Weights of hashed features; a sentence's log-odds of being toxic are their sum plus PLAIN_ODDS.

    ``bias`` is the log-odds that a document is toxic without such a sentence; it counts once a document.
    """

    weights: np.ndarray
    bias: float


def _evidence(sums: np.ndarray) -> np.ndarray:
    """What each sentence, by the sum of its weights, takes from the log-probability that its document is clean; traces under FAINT count as none."""
    evidence = np.logaddexp(0, sums + PLAIN_ODDS) - np.logaddexp(0, PLAIN_ODDS)
    return np.where(evidence >= FAINT, evidence, 0.0)


def _chance(odds: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word its hashed features (a column for each kind) and sentence; per sentence its row and start byte."""
    lower = _LOWER[data]
    starts, ends = spans(data, offsets, SPACE)
    # Leading and trailing ASCII punctuation is not part of the word.
    letter = (lower >= 128) | ((lower >= 97) & (lower <= 122)) | ((lower >= 48) & (lower <= 57))
    for _ in range(3):
        starts = starts + ((starts < ends) & ~letter[np.minimum(starts, len(data) - 1)])
        ends = ends - ((starts < ends) & ~letter[ends - 1])
    kept = starts < ends
    starts, ends = starts[kept], ends[kept]
    kinds = [span_hashes(lower, starts, ends)]
    kinds += [span_hashes(lower, starts, np.minimum(ends, starts + n)) ^ mix(np.uint64([n])) for n in PREFIX_BYTES]
    features = np.stack([(mix(k) >> np.uint64(44)).astype(np.int32) for k in kinds], axis=1)
    breaks = np.cumsum(_SENTENCE_END[data])[starts] if len(starts) else np.zeros(0, np.int64)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (breaks[1:] != breaks[:-1]) | (rows[1:] != rows[:-1])
    return features, np.cumsum(new) - 1, rows[new], starts[new]


def _sample(documents: DataFrame, labels: DataFrame, per_class: int) -> tuple[DataFrame, np.ndarray]:
    """Distinct texts (toxic, text) of up to ``per_class`` labelled documents of each class, chosen by a hash of their id; both classes' sizes."""
    labelled = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    chosen = None
    for value in (0, 1):
        some = labelled.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = some if chosen is None else chosen.union(some)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").distinct()
    return materialize(texts), np.array([sizes.get(value, 0) for value in (0, 1)])


def _telling_features(texts: DataFrame, number: np.ndarray) -> np.ndarray:
    """Features clearly more frequent in toxic texts than in clean ones; ``number`` counts the texts of each class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column(1)):
                features, sentences, rows, _ = _features(data, offsets)
                held = distinct_sorted(np.repeat(rows[sentences] if len(rows) else sentences, features.shape[1]) * BUCKETS + features.ravel())
                toxic = batch.column(0).slice(row, end - row).to_numpy()[held // BUCKETS]
                for value in (0, 1):
                    seen[value] += np.bincount(held[toxic == value] % BUCKETS, minlength=BUCKETS)
        found = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[0, found]), pa.array(seen[1, found])], names=["feature", "clean", "toxic"])

    seen = texts.mapInArrow(count, "feature long, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    clean, toxic = (int(n) for n in number)
    overall = (F.col("clean") + F.col("toxic")) / (clean + toxic)
    error = F.sqrt(overall * (1 - overall) * (1 / clean + 1 / toxic)) + 1e-12
    telling = seen.where((F.col("toxic") / toxic - F.col("clean") / clean) / error >= LEAST_SCORE)
    return np.array(sorted(r["feature"] for r in telling.select("feature").collect()), dtype=np.int64)


def _occurrences(texts: DataFrame, names: np.ndarray) -> list:
    """For each text, where the features ``names`` occur: their places in ``names`` and their sentences."""
    place = np.full(BUCKETS, -1, dtype=np.int32)
    place[names] = np.arange(len(names))
    shared = texts.sparkSession.sparkContext.broadcast(place)  # a table of fixed size

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column(1)):
                features, sentences, rows, _ = _features(data, offsets)
                places = shared.value[features]
                word, kind = np.nonzero(places >= 0)
                found, at = places[word, kind], sentences[word].astype(np.int32)
                edges = np.searchsorted(rows[at] if len(at) else at, np.arange(end - row + 1))
                columns = [pa.array([x[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()) for x in (found, at - (at[0] if len(at) else 0))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), *columns], names=["toxic", "features", "sentences"])

    return texts.mapInArrow(extract, "toxic int, features binary, sentences binary").collect()


def fit_sentence_model(
    documents: DataFrame, labels: DataFrame, per_class: int = DOCUMENTS_PER_CLASS, steps: int = 150, penalty: float = 1e-4, pace: float = 0.05
) -> SentenceModel:
    """Learn from the ``toxic`` column of ``labels`` (doc_id, toxic) which sentences make a document toxic.

    Training reads at most ``per_class`` documents of each class and runs
    gradient steps on them; each class weighs as much as it does among all
    labelled documents, so scores mean the same at every size.  Copies of a text count once, and only features that
    are clearly more frequent in toxic documents (LEAST_SCORE) take part, so the
    model does not learn single documents by heart.  Unlabelled documents and null labels are not used; a document
    labelled more than once counts as toxic if any label says so.  Without
    examples of both classes every document scores the share of toxic ones.
    """
    texts, sizes = _sample(documents, labels, per_class)
    counts = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    number = np.array([counts.get(value, 0) for value in (0, 1)])
    if not number.all():
        share = min(max(number[1] / max(number.sum(), 1), 1e-6), 1 - 1e-6)
        return SentenceModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    names = _telling_features(texts, number)
    rows = sorted((r["toxic"], bytes(r["features"]), bytes(r["sentences"])) for r in _occurrences(texts, names))
    toxic = np.array([r[0] for r in rows], dtype=np.float64)
    weight = (sizes / sizes.sum() / (number / number.sum()))[toxic.astype(int)]
    document = np.repeat(np.arange(len(rows)), [len(r[1]) // 4 for r in rows])
    feature, own = (np.frombuffer(b"".join(r[i] for r in rows), np.int32) for i in (1, 2))
    new = np.ones(len(own), dtype=bool)
    new[1:] = (own[1:] != own[:-1]) | (document[1:] != document[:-1])
    at, of = np.cumsum(new) - 1, document[new]

    weights, bias = np.zeros(len(names)), -5.0
    speed, speed_bias, moment = np.full(len(names), 1e-8), 1e-8, np.zeros(len(names))
    for _ in range(steps):
        sums = np.bincount(at, weights[feature], len(of))
        total = np.logaddexp(0, bias) + np.bincount(of, _evidence(sums), len(rows))
        p = np.clip(-np.expm1(-total), 1e-9, 1.0)
        slope = weight * np.where(toxic == 1, -(1 - p) / p, 1.0)
        pull = slope[of] * _chance(sums + PLAIN_ODDS) * (sums >= 0)
        down = np.bincount(feature, pull[at], len(names)) / len(rows) + penalty * weights
        down_bias = slope.sum() * _chance(bias) / len(rows)
        moment = 0.9 * moment + 0.1 * down
        speed, speed_bias = 0.99 * speed + 0.01 * down**2, 0.99 * speed_bias + 0.01 * down_bias**2
        weights -= pace * moment / np.sqrt(speed + 1e-12)
        bias -= pace * down_bias / np.sqrt(speed_bias + 1e-12)
    out = np.zeros(BUCKETS, np.float32)
    out[names] = weights
    return SentenceModel(out, float(bias))


def score_toxicity(documents: DataFrame, model: SentenceModel) -> DataFrame:
    """Add score (0 to 1), predicted (1 if score >= 0.5) and toxic_sentences to ``documents``.

    toxic_sentences lists the sentences that are toxic on their own, in order.
    Null and empty texts score as texts without suspicious words.  Existing columns of these names are replaced.
    """
    added = ("score", "predicted", "toxic_sentences")
    documents = documents.drop(*added)
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a table of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            texts = batch.column(batch.schema.names.index("text"))
            scores, found = np.zeros(len(texts)), [[] for _ in range(len(texts))]
            for row, end, data, offsets in text_chunks(texts):
                features, sentences, rows, starts = _features(data, offsets)
                evidence = _evidence(np.bincount(sentences, fitted.weights[features].sum(axis=1), len(rows)))
                total = np.logaddexp(0, fitted.bias) + np.bincount(rows, evidence, end - row)
                scores[row:end] = np.clip(-np.expm1(-total), 0, 1)
                ends = np.append(starts[1:], len(data))
                for i in np.flatnonzero(evidence >= np.log(2)):
                    text = data[starts[i] : min(ends[i], offsets[rows[i] + 1])].tobytes()
                    found[row + rows[i]].append(text.decode("utf-8", "replace").strip())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(found, pa.list_(pa.string()))],
                names=[*batch.schema.names, *added],
            )

    more = [StructField("score", DoubleType()), StructField("predicted", IntegerType()), StructField("toxic_sentences", ArrayType(StringType()))]
    return documents.mapInArrow(score, StructType([*documents.schema.fields, *more]))
