"""Token ids of whole text columns, tokenizing each distinct word once.

The tokenizers used here split at white space before anything else, so a
text's ids are the ids of its words in order.  A worker keeps the ids of words
it has seen in sorted arrays; NumPy looks up all words of a chunk at once.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from featureworks.llm.words import SPACE, span_hashes, spans, text_chunks

KEPT_WORDS = 4_000_000  # words a worker remembers before it starts afresh (about 130 MB)


class TokenIds:
    """16-bit ids of texts under a tokenizer whose pre-tokenizer drops white space."""

    def __init__(self, path: str, kept: int = KEPT_WORDS) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the vocabulary does not fit 16-bit ids")
        self.kept = kept
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(1 << 16, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.marks: dict[str, bytes] = {"": b""}
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int32)
        self.pool = np.zeros(0, np.uint16)

    def _has(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), dtype=bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] == hashes

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint16)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word.

        Letters alone are one word to the tokenizer, so many can be encoded as
        one text and cut after each word's last token.  Letters and trailing
        punctuation have the ids of both, one after the other.
        """
        stems = [w.rstrip(string.punctuation) for w in words]
        distinct = list({s for s in stems if s.isalpha()})
        known: dict[str, bytes] = {}
        for i in range(0, len(distinct), 5_000):
            some = distinct[i : i + 5_000]
            ids = self._ids(" ".join(some))
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some):
                data, edges = ids.tobytes(), [0, *(2 * ends).tolist()]
                known.update(zip(some, (data[a:b] for a, b in zip(edges, edges[1:]))))
        out = []
        for word, stem in zip(words, stems):
            ids = known.get(stem)
            if ids is None:
                out.append(self._ids(word).tobytes())
                continue
            mark = word[len(stem) :]
            if mark not in self.marks:
                if len(self.marks) > 100_000:
                    self.marks = {"": b""}
                self.marks[mark] = self._ids(mark).tobytes()
            out.append(ids + self.marks[mark])
        return out

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add words, given in order of their hashes."""
        ids = self._encode_words(words)
        counts = np.fromiter(map(len, ids), np.int32, len(ids)) // 2
        starts = len(self.pool) + np.cumsum(counts, dtype=np.int64) - counts
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.counts = np.insert(self.counts, at, counts)
        self.pool = np.concatenate([self.pool, np.frombuffer(b"".join(ids), dtype="<u2")])

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids, where each row's ids start, with the end added) for runs of rows; null texts have none."""
        for row, _, data, offsets in text_chunks(texts):
            starts, ends = spans(data, offsets, SPACE)
            distinct, first, inverse = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            new = distinct[~self._has(distinct)]
            if len(new) and len(self.hashes) + len(new) > self.kept:
                self._forget()
                new = distinct
            if len(new):
                at = first[np.searchsorted(distinct, new)]
                raw = data.tobytes()
                self._learn(new, [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            found = np.searchsorted(self.hashes, distinct)
            counts = self.counts[found][inverse]
            edges = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
            source = np.repeat(self.starts[found][inverse] - edges[:-1], counts) + np.arange(edges[-1])
            yield row, self.pool[source], edges[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """The tokenizer of this worker process, kept from one task to the next."""
    return TokenIds(path)
