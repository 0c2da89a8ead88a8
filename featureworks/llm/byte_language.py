"""Language identification by a small convolutional network over bytes.

Texts are read as windows of WINDOW bytes, one after another to the end.  Each
byte becomes a short learned vector; filters of several widths slide over the
window, each keeps its strongest response (max pooling), and a softmax over
those gives the window's languages.  A document's language is that of all its
windows together: their log-probabilities add up.

The network needs no words, so it also works on scripts without spaces.  It is
trained here with NumPy from labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from featureworks.llm.words import text_chunks

WINDOW = 256  # bytes read at a time
WIDTHS = (2, 3, 4, 5)  # filter widths in bytes
FILTERS = 16  # of each width
DEPTH = 8  # numbers that stand for a byte
DOCUMENTS_PER_LANGUAGE = 1_500  # labelled documents used for training, about
WINDOWS_PER_DOCUMENT = 4
STEPS, BATCH, PACE = 1_200, 64, 0.004
UNDETERMINED = "und"
LETTER = r"\p{L}"

_SPAN = max(WIDTHS)
_MASK = np.zeros((_SPAN, 1, len(WIDTHS) * FILTERS), dtype=np.float32)  # narrow filters ignore the bytes beyond their width
for _i, _width in enumerate(WIDTHS):
    _MASK[:_width, :, _i * FILTERS : (_i + 1) * FILTERS] = 1


@dataclass
class ByteNetwork:
    """Weights: bytes (256 x DEPTH, byte 0 is padding), filters, their bias, and the softmax layer."""

    languages: list[str]
    bytes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes under every filter position, and each filter's response there."""
        padded = np.zeros((len(windows), windows.shape[1] + _SPAN - 1), dtype=np.uint8)
        padded[:, : windows.shape[1]] = windows
        vectors = self.bytes[padded]
        places = np.lib.stride_tricks.sliding_window_view(vectors, _SPAN, axis=1).transpose(0, 1, 3, 2)
        under = places.reshape(-1, _SPAN * DEPTH)
        return under, (under @ self.filters).reshape(len(windows), windows.shape[1], -1)

    def log_chances(self, windows: np.ndarray) -> np.ndarray:
        """Log-probability of each language (columns) for each window of bytes (rows)."""
        out = np.zeros((len(windows), len(self.languages)))
        for row in range(0, len(windows), 16):  # few at a time stay in the processor's cache
            strongest = self.responses(windows[row : row + 16])[1].max(axis=1)
            out[row : row + 16] = np.maximum(strongest + self.bias, 0) @ self.output + self.output_bias
        return out - np.logaddexp.reduce(out, axis=1, keepdims=True)


def _windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The WINDOW bytes from each start, with zeros from its end on."""
    at = starts[:, None] + np.arange(WINDOW)
    return np.where(at < ends[:, None], data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8)


def _samples(documents: DataFrame, per_language: int) -> DataFrame:
    """(lang, window): some windows of about ``per_language`` documents of each language, chosen by hash."""
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER)).select("lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    shares = labelled.sparkSession.createDataFrame(
        [(lang, min(1.0, per_language / n)) for lang, n in counts.items()] or [("", 0.0)], "lang string, share double"
    )
    chance = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    chosen = labelled.join(F.broadcast(shares), "lang").where(chance < F.col("share")).select("lang", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column(1)):
                sizes = np.diff(offsets)
                number = np.clip(-(-sizes // WINDOW), 1, WINDOWS_PER_DOCUMENT)
                of = np.repeat(np.arange(end - row), number)
                nth = np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number)
                starts = offsets[of] + np.maximum(sizes[of] - WINDOW, 0) * nth // np.maximum(number[of] - 1, 1)
                cuts = _windows(data, starts, offsets[of + 1])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + of)), pa.array([x.tobytes() for x in cuts], pa.binary())], names=["lang", "window"])

    return chosen.mapInArrow(cut, "lang string, window binary").distinct()


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = STEPS) -> ByteNetwork:
    """Fit the network to windows of bytes and the places of their languages in ``languages``.

    Every language is drawn equally often.  Windows are cut to random lengths, so that short texts are learned too.
    """
    chance = np.random.default_rng(5)
    n, width = len(languages), len(WIDTHS) * FILTERS
    net = ByteNetwork(
        languages,
        chance.normal(0, 0.5, (256, DEPTH)).astype(np.float32),
        (chance.normal(0, 0.3, (_SPAN, DEPTH, width)) * _MASK).reshape(-1, width).astype(np.float32),
        np.zeros(width, np.float32),
        chance.normal(0, 0.1, (width, n)).astype(np.float32),
        np.zeros(n, np.float32),
    )
    net.bytes[0] = 0
    weights = [net.bytes, net.filters, net.bias, net.output, net.output_bias]
    moments, speeds = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    members = [np.flatnonzero(labels == i) for i in range(n)]
    mask = np.broadcast_to(_MASK, (_SPAN, DEPTH, width)).reshape(-1, width)
    for step in range(1, steps + 1):
        truth = chance.integers(0, n, BATCH)
        batch = windows[[chance.choice(members[i]) for i in truth]].copy()
        length = np.where(chance.random(BATCH) < 0.5, WINDOW, np.exp(chance.uniform(np.log(12), np.log(WINDOW), BATCH)))
        batch[np.arange(WINDOW) >= length[:, None]] = 0
        under, responses = net.responses(batch)
        place = responses.argmax(axis=1)
        hidden = np.maximum(np.take_along_axis(responses, place[:, None], axis=1)[:, 0] + net.bias, 0)
        odds = hidden @ net.output + net.output_bias
        slope = np.exp(odds - np.logaddexp.reduce(odds, axis=1, keepdims=True))
        slope[np.arange(BATCH), truth] -= 1
        slope /= BATCH
        # Only the place of each filter's strongest response takes part in its gradient.
        back = (slope @ net.output.T) * (hidden > 0)
        at = (np.arange(BATCH)[:, None] * WINDOW + place).ravel()
        seen = under[at].reshape(BATCH, width, -1)
        pull = (back[:, :, None] * net.filters.T).reshape(-1, _SPAN, DEPTH)
        padded = np.pad(batch, ((0, 0), (0, _SPAN)))
        value = padded[np.arange(BATCH)[:, None, None], place[:, :, None] + np.arange(_SPAN)].ravel()
        to_bytes = np.stack([np.bincount(value, pull[:, :, k].ravel(), 256) for k in range(DEPTH)], axis=1)
        to_bytes[0] = 0
        gradients = [to_bytes, np.einsum("bf,bfk->kf", back, seen) * mask, back.sum(axis=0), hidden.T @ slope, slope.sum(axis=0)]
        pace = PACE * min(1.0, 2 * (1 - step / (steps + 1)))
        for weight, gradient, moment, speed in zip(weights, gradients, moments, speeds):
            moment += 0.1 * (gradient - moment)
            speed += 0.01 * (gradient**2 - speed)
            weight -= pace * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
    return net


def fit_byte_network(documents: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> ByteNetwork:
    """Learn the languages in column ``lang`` from column ``text``.

    Uses up to WINDOWS_PER_DOCUMENT windows of about ``per_language`` documents
    of each language.  Rows without a language and texts without a letter are
    left out.  Without any labelled text the network knows no language.
    """
    rows = sorted((r["lang"], bytes(r["window"])) for r in _samples(documents, per_language).collect())
    languages = sorted({lang for lang, _ in rows})
    windows = np.frombuffer(b"".join(w for _, w in rows), np.uint8).reshape(-1, WINDOW)
    return train(windows, np.array([languages.index(lang) for lang, _ in rows]), languages, STEPS if len(languages) > 1 else 0)


def identify_language(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add lang_pred and score (the probability given to it, 0 to 1) from the whole ``text`` of each row.

    Null texts and texts without a letter, and all texts if the network knows no
    language, get ``und`` with score 0.  Existing columns of these names are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    shared = documents.sparkSession.sparkContext.broadcast(network)  # of fixed size

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        names = np.array([*net.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            texts = batch.column(batch.schema.names.index("text"))
            sums = np.zeros((len(batch), len(net.languages)))
            for row, end, data, offsets in text_chunks(texts):
                if not len(data) or not net.languages:
                    continue
                number = -(-np.diff(offsets) // WINDOW)
                of = np.repeat(np.arange(end - row), number)
                starts = offsets[of] + WINDOW * (np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number))
                for some in np.array_split(np.arange(len(of)), -(-len(of) // 4096)):
                    chances = net.log_chances(_windows(data, starts[some], offsets[of[some] + 1]))
                    np.add.at(sums, row + of[some], chances)
            best, score = np.full(len(batch), len(net.languages)), np.zeros(len(batch))
            if net.languages:
                lettered = pc.match_substring_regex(texts, LETTER).fill_null(False).to_numpy(zero_copy_only=False)
                best = np.where(lettered, sums.argmax(axis=1), best)
                score = np.where(lettered, np.exp(sums.max(axis=1) - np.logaddexp.reduce(sums, axis=1)), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return documents.mapInArrow(read, StructType([*documents.schema.fields, *added]))
