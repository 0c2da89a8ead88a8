"""Hashes of words, lines and word windows, computed for whole Arrow columns at once.

A text column is one buffer of UTF-8 bytes with row offsets.  Words and lines
are found by their separator bytes (all ASCII, so they never fall inside a
character) and hashed eight bytes at a time with NumPy, with no Python work
per word.  Equal byte sequences always get equal hashes; different ones
collide with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1_000_000  # text hashed at a time; bounds the working memory of a task

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NEWLINE = np.zeros(256, dtype=bool)
NEWLINE[0x0A] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row offsets) of runs of rows of about CHUNK_BYTES; null texts are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of the maximal runs of non-separator bytes, never across two rows."""
    gap = np.ones(len(data) + 1, dtype=bool)
    gap[:-1] = separator[data]
    inside = ~gap[:-1]
    before = np.ones(len(data), dtype=bool)
    before[1:] = gap[:-2] if len(data) > 1 else gap[:0]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    before[edges] = True
    starts = np.flatnonzero(inside & before)
    after = gap[1:].copy()
    after[edges - 1] = True
    return starts, np.flatnonzero(inside & after) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    lengths = ends - starts
    out = mix(lengths.astype(np.uint64) + _GOLDEN)
    live, at, left = slice(None), starts, lengths
    while len(at):
        piece = eight[at] & _LOW_BYTES[np.minimum(left, 8)]
        out[live] = mix((out[live] ^ piece) + _GOLDEN)
        more = np.flatnonzero(left > 8)
        live = more if isinstance(live, slice) else live[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, its row, and each row's first word (with one more entry for the end)."""
    starts, ends = spans(data, offsets, SPACE)
    first = np.searchsorted(starts, offsets)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return span_hashes(data, starts, ends), rows, first


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of non-empty lines (broken at LF)."""
    return spans(data, offsets, NEWLINE)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values; run i starts at value i."""
    n = max(len(hashes) - size + 1, 0)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        out = out * _M1 + hashes[j : j + n]
        out ^= out >> np.uint64(29)
    return mix(out)


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; sorting is many times faster here than the hash table of ``np.unique``."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    return values[new]
