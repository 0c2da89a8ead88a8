"""Removal of passages that an earlier document already holds, by relative Lempel-Ziv parsing.

Every document is factored against an index of the documents before it: a
factor is a longest run of words that the index holds, and factors of at least
``size`` words are duplicate spans.  The index is a distributed table of word
windows; its hash partitions are the reference blocks, and every document is
looked up in all of them.  Testing each window, also those that reach over a
factor's end, finds factors that a greedy parse alone would cut in two.

Most text is unique, so only stretches that may repeat are indexed in full.
Any two equal windows share their smallest five-word hash (their anchor), and a
first pass over anchors alone finds the documents and stretches where one
occurs twice.

Rows of a frequent passage never meet in one task: within each chunk of text
only its first document goes to the shared index, and the others are decided on
the spot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.llm.words import text_chunks, windows, words

ANCHOR_WORDS = 5


def _whole(rows: np.ndarray, size: int) -> np.ndarray:
    """Which runs of ``size`` consecutive words lie in one row."""
    last = max(len(rows) - size + 1, 0)
    return rows[:last] == rows[size - 1 :]


def _anchors(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each run of ``size`` words, the smallest hash of ``ANCHOR_WORDS`` words in it."""
    parts = windows(hashes, ANCHOR_WORDS)
    spread = size - ANCHOR_WORDS + 1
    out = parts[: max(len(parts) - spread + 1, 0)].copy()
    for j in range(1, spread):
        np.minimum(out, parts[j : j + len(out)], out=out)
    return out


def _first_of_each(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (key, document) pairs in order, each key's first document, and whether it has others."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])
    keys, docs = keys[new], docs[new]
    start = np.ones(len(keys), dtype=bool)
    start[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(start)
    sizes = np.diff(np.append(at, len(keys)))
    return keys, docs, np.repeat(docs[at], sizes), np.repeat(sizes > 1, sizes)


_ROW = "key long, doc_id long, known boolean"


def _keyed(keys: np.ndarray, docs: np.ndarray, references: bool) -> pa.RecordBatch:
    """Rows for the shared index from one chunk of text.

    A key's first document is looked up under the key.  Later ones are known to
    repeat an earlier document, and are only passed on.  With ``references``, so
    is a first document that has later ones.
    """
    keys, docs, first, shared = _first_of_each(keys, docs)
    lead = docs == first
    told = shared if references else ~lead
    order = np.argsort(docs[told], kind="stable")
    columns = (
        np.concatenate([keys[lead], keys[told][order]]).view(np.int64),
        np.concatenate([docs[lead], docs[told][order]]),
        np.concatenate([np.zeros(lead.sum(), dtype=bool), np.ones(told.sum(), dtype=bool)]),
    )
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "doc_id", "known"])


def _repeats(references: bool):
    """Over rows sorted by key and document: those whose key an earlier document holds.

    With ``references``, also the first document of each such key.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_before, first_before, last_before = None, None, None
        for batch in batches:
            known = batch.column(2).to_numpy(zero_copy_only=False)
            keys, docs = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            out_keys, out_docs = [keys[known]], [docs[known]]
            keys, docs = keys[~known], docs[~known]
            if len(keys):
                start = np.ones(len(keys), dtype=bool)
                start[1:] = keys[1:] != keys[:-1]
                at = np.flatnonzero(start)
                first = np.repeat(docs[at], np.diff(np.append(at, len(keys))))
                previous = np.concatenate([docs[:1], docs[:-1]])
                if key_before is not None and keys[0] == key_before:
                    first[: at[1] if len(at) > 1 else len(keys)] = first_before
                    previous[0], start[0] = last_before, False
                later = docs != first
                out_keys.append(keys[later])
                out_docs.append(docs[later])
                if references:
                    second = later & ~start & (previous == first)
                    out_keys.append(keys[second])
                    out_docs.append(first[second])
                key_before, first_before, last_before = keys[-1], first[-1], docs[-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(out_docs)), pa.array(np.concatenate(out_keys))], names=["doc_id", "key"]
            )

    return scan


def _looked_up(rows: DataFrame, references: bool) -> DataFrame:
    """doc_id and the keys it shares with an earlier (or, with ``references``, any other) document."""
    by_block = rows.repartition(F.when(F.col("known"), F.col("doc_id")).otherwise(F.col("key"))).sortWithinPartitions("key", "doc_id")
    found = by_block.mapInArrow(_repeats(references), "doc_id long, key long")
    return found.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def _identified(documents: DataFrame) -> DataFrame:
    """Rows that have a doc_id.  Both joins with the texts start from this same plan, so they share one shuffle."""
    rows = documents.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    return rows if dict(rows.dtypes)["doc_id"] == "bigint" else rows.withColumn("doc_id", F.col("doc_id").cast("long"))


def repeated_windows(documents: DataFrame, size: int = 13) -> DataFrame:
    """For documents that repeat a passage of an earlier one: doc_id and the hashes of the repeated windows.

    A window is ``size`` consecutive words of one document; it repeats if it
    also starts in a document with a smaller doc_id.
    """
    source = _identified(documents)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, _, data, offsets in text_chunks(batch.column(1)):
                hashes, rows, _ = words(data, offsets)
                whole, values = _whole(rows, size), _anchors(hashes, size)
                at = np.flatnonzero(whole)
                values, rows = values[at], rows[at]
                new = np.ones(len(at), dtype=bool)
                new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
                yield _keyed(values[new], ids[row + rows[new]], references=True)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, shared = batch.column(0).to_numpy(), batch.column(2)
            for row, end, data, offsets in text_chunks(batch.column(1)):
                hashes, rows, _ = words(data, offsets)
                whole = _whole(rows, size)
                own = shared.slice(row, end - row).flatten().to_numpy().view(np.uint64)
                at = np.flatnonzero(whole & np.isin(_anchors(hashes, size), own))
                yield _keyed(windows(hashes, size)[at], ids[row + rows[at]], references=False)

    likely = _looked_up(source.mapInArrow(anchors, _ROW), references=True)
    indexed = source.join(likely, "doc_id").select("doc_id", "text", "keys")
    return _looked_up(indexed.mapInArrow(candidates, _ROW), references=False)


def remove_repeated_passages(documents: DataFrame, size: int = 13) -> DataFrame:
    """Remove each word that lies in a window of ``size`` words that an earlier document holds too.

    Words are runs of characters other than ASCII white space, compared
    unchanged.  Returns doc_id, text (the kept words, joined by single spaces),
    n_words and n_removed.  Windows are judged on the input, not on what is left
    of it.  Null and empty texts, and texts shorter than a window, keep all
    their words.  Rows with a null doc_id are kept whole and never count as
    earlier; rows that share a doc_id do not count as earlier than each other.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            repeated = batch.column(2)
            for i, text in enumerate(batch.column(1).cast(pa.large_binary())):
                kept = (text.as_py() or b"").split()
                counts.append(len(kept))
                if repeated[i].is_valid and kept:
                    value = pa.array([text.as_py()], pa.large_binary()).cast(pa.large_string())
                    (_, _, data, offsets), = text_chunks(value)
                    own = repeated[i].values.to_numpy().view(np.uint64)
                    at = np.flatnonzero(np.isin(windows(words(data, offsets)[0], size), own))
                    covered = np.zeros(len(kept) + 1, dtype=np.int64)
                    np.add.at(covered, at, 1)
                    np.add.at(covered, at + size, -1)
                    kept = list(compress(kept, np.cumsum(covered[:-1]) == 0))
                removed.append(counts[-1] - len(kept))
                texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"],
            )

    repeated = repeated_windows(documents, size)
    marked = _identified(documents).join(repeated, "doc_id", "left").select("doc_id", "text", "keys")
    others = documents.where(F.col("doc_id").isNull()).select(F.lit(None).cast("long").alias("doc_id"), "text")
    marked = marked.union(others.withColumn("keys", F.lit(None).cast("array<long>")))
    return marked.mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
