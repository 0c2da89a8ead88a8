"""Order-independent document fingerprints that can be updated paragraph by paragraph.

A fingerprint is a sum of wide vectors, one for each paragraph, modulo powers
of two.  Its first part (eight 64-bit lanes hashed from the whole paragraph)
decides equality: equal multisets of paragraphs have equal sums in any order,
and different ones collide with negligible chance.  Its second part (256 lanes
of 32 bits, where each run of three words in the paragraph adds or takes one)
shows likeness: the cosine of two such parts estimates the share of three-word
runs in common.  Both parts add up, so inserting or deleting a paragraph needs
that paragraph alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from featureworks.llm.words import SPACE, lines, mix, span_hashes, spans, text_chunks, windows

EXACT_LANES, LIKENESS_LANES, RUN = 8, 256, 3
_EXACT = 8 * EXACT_LANES
WIDTH = _EXACT + 4 * LIKENESS_LANES  # bytes of a fingerprint
_SEEDS = mix(np.arange(1, EXACT_LANES + 1, dtype=np.uint64))


def fingerprints(texts: pa.Array) -> np.ndarray:
    """Fingerprints of a text column: WIDTH bytes a row.  Null and blank texts have all zeros."""
    out = np.zeros((len(texts), WIDTH), dtype=np.uint8)
    for row, end, data, offsets in text_chunks(texts):
        starts, ends = lines(data, offsets)
        paragraphs = span_hashes(data, starts, ends)
        edges = np.searchsorted(starts, offsets)
        filled = np.flatnonzero(np.diff(edges))
        if not len(filled):
            continue
        exact = np.zeros((end - row, EXACT_LANES), dtype="<u8")
        for lane, seed in enumerate(_SEEDS):
            exact[filled, lane] = np.add.reduceat(mix(paragraphs ^ seed), edges[filled])
        word_starts, word_ends = spans(data, offsets, SPACE)
        of = np.searchsorted(starts, word_starts, side="right") - 1
        runs = windows(span_hashes(data, word_starts, word_ends), RUN)
        inside = of[: len(runs)] == of[RUN - 1 :]
        short = np.bincount(of, minlength=len(starts)) < RUN  # such a paragraph is one run
        runs = np.concatenate([runs[inside], mix(paragraphs[short])])
        of = np.concatenate([of[: len(inside)][inside], np.flatnonzero(short)])
        at = (np.searchsorted(edges, of, side="right") - 1) * LIKENESS_LANES + (runs >> np.uint64(56)).astype(np.int64)
        sums = np.bincount(at, np.where(runs & np.uint64(1), 1.0, -1.0), (end - row) * LIKENESS_LANES)
        out[row:end, :_EXACT] = exact.view(np.uint8).reshape(end - row, -1)
        out[row:end, _EXACT:] = sums.astype("<i4").view(np.uint8).reshape(end - row, -1)
    return out


def combined(left: np.ndarray, right: np.ndarray, sign: int = 1) -> np.ndarray:
    """Fingerprints after inserting (or, with sign -1, deleting) the paragraphs that ``right`` stands for."""
    parts = []
    for columns, lane in ((slice(0, _EXACT), "<u8"), (slice(_EXACT, WIDTH), "<u4")):
        a, b = (x[:, columns].copy().view(lane) for x in (left, right))
        parts.append((a + b if sign > 0 else a - b).view(np.uint8).reshape(len(left), -1))
    return np.concatenate(parts, axis=1)


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How alike the texts behind two fingerprints are, from 0 to 1; equal fingerprints give 1."""
    a, b = (x[:, _EXACT:].copy().view("<i4").astype(np.float64) for x in (left, right))
    norm = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    cosine = np.divide((a * b).sum(axis=1), norm, out=np.zeros(len(a)), where=norm > 0)
    return np.where((left == right).all(axis=1), 1.0, np.clip(cosine, 0.0, 1.0))


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(WIDTH), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of fingerprints; a null one stands for no text."""
    return np.frombuffer(b"".join(x or bytes(WIDTH) for x in column.to_pylist()), dtype=np.uint8).reshape(len(column), WIDTH)


@F.arrow_udf(BinaryType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Column function: the fingerprint of each text."""
    return _binary(fingerprints(text))


@F.arrow_udf(BinaryType())
def inserted(fingerprint: pa.Array, paragraphs: pa.Array) -> pa.Array:
    """Column function: a fingerprint after inserting the given paragraphs (a text) anywhere."""
    return _binary(combined(_matrix(fingerprint), fingerprints(paragraphs)))


@F.arrow_udf(BinaryType())
def deleted(fingerprint: pa.Array, paragraphs: pa.Array) -> pa.Array:
    """Column function: a fingerprint after deleting the given paragraphs (a text)."""
    return _binary(combined(_matrix(fingerprint), fingerprints(paragraphs), -1))


@F.arrow_udf(DoubleType())
def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Column function: how alike two fingerprints are, from 0 to 1."""
    return pa.array(likeness(_matrix(left), _matrix(right)))
