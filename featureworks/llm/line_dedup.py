"""Removal of lines that repeat an earlier line of the corpus, by an exact set-similarity join.

A line's tokens are its runs of five words.  Ordered from rare to frequent, two
lines with Jaccard similarity of at least 0.8 must share one of their first few
tokens, so only those prefixes meet in the join.  Length and position rule out
most of what meets, and the rest is verified on whole token sets.

Rarity comes from a table of hashed token counts of fixed size.  The order it
gives is the same for all lines, which is all the join needs to be exact;
counts only make it fast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.llm.words import NEWLINE, SPACE, distinct_sorted, mix, span_hashes, spans, text_chunks, windows
from featureworks.session import materialize

NGRAM = 5  # words in a token; shorter lines are too short to tell a copy from chance
SIMILARITY = 0.8
COUNTERS = 1 << 16  # hashed token counts
LINES_BROADCAST = 3_000_000  # documents and line numbers that may be broadcast together (about 30 MB); more are joined with a shuffle
BLOCK_TOKENS = 200_000  # tokens of a large corpus for each block of postings; about a quarter of them are in prefixes
LEAST_BLOCKS = 1 << 10  # blocks of a smaller corpus
ROW_POSTINGS = 32  # postings in a shuffled row, on average
HELD_POSTINGS = 1_000_000  # postings that a task holds at most before it sends them (40 MB)
_LINES = 1 << 20
_MET = "doc_id long, line long, of_doc long, of_line long, token long, size long, place long, parity long"

# One prefix token of a line.  Each token of the line's set flips one bit of its parity, so two sets differ in at least
# as many tokens as their parities differ in bits: an exact bound that rules out most lines that only share a phrase.  With the block, 32 bits of a token leave few chance meetings at any corpus size.
POSTING = np.dtype(
    [("token", "<u4"), ("size", "<u4"), ("place", "<u4"), ("line", "<u4"), ("key", "<u8"), ("doc", "<i8"), ("parity", "<u8")]
)


def _line_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct tokens of each line with five words or more, as (token, line) by line; and each line's row and number in it."""
    starts, ends = spans(data, offsets, SPACE)
    breaks = np.concatenate([[0], np.cumsum(NEWLINE[data])])
    line, rows = breaks[starts], np.searchsorted(offsets, starts, side="right") - 1
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (line[1:] != line[:-1]) | (rows[1:] != rows[:-1])
    of = np.cumsum(new) - 1
    grams = windows(span_hashes(data, starts, ends), NGRAM)
    inside = of[: len(grams)] == of[NGRAM - 1 :]
    return grams[inside], of[: len(grams)][inside], rows[new], line[new] - breaks[offsets[rows[new]]]


def _sets(tokens: np.ndarray, lines: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct tokens by line, rare ones first; the lines that have any, where each starts, its size and its set's hash.

    ``rarity`` gives each counter's place from rare to frequent.  It takes the
    counter's bits in the token, so that sorting tokens sorts by rarity, and the
    line is put in front; 44 bits of the token are kept.
    """
    if len(lines) and lines[-1] - lines[0] >= _LINES:  # a very long text: in parts
        cut = int(np.searchsorted(lines, lines[0] + _LINES))
        one, two = _sets(tokens[:cut], lines[:cut], rarity), _sets(tokens[cut:], lines[cut:], rarity)
        return tuple(np.concatenate([x, y + len(one[0]) if i == 2 else y]) for i, (x, y) in enumerate(zip(one, two)))
    base = lines[0] if len(lines) else 0
    placed = (rarity[(tokens >> np.uint64(48)).astype(np.int64)] << np.uint64(28)) | ((tokens >> np.uint64(20)) & np.uint64((1 << 28) - 1))
    both = distinct_sorted(((lines - base).astype(np.uint64) << np.uint64(44)) | placed)
    tokens, lines = both & np.uint64((1 << 44) - 1), (both >> np.uint64(44)).astype(np.int64) + base
    first = np.flatnonzero(np.concatenate([[True], lines[1:] != lines[:-1]])) if len(lines) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(first, len(lines)))
    keys = np.add.reduceat(mix(tokens), first) if len(first) else np.zeros(0, np.uint64)
    return tokens, lines[first], first, sizes, mix(keys)


def token_rarity(documents: DataFrame) -> tuple[np.ndarray, int]:
    """Place of each hashed token counter, from the rarest to the most frequent over the whole corpus; and the number of tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                total += np.bincount((_line_tokens(data, offsets)[0] >> np.uint64(48)).astype(np.int64), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["counter", "n"])

    rows = documents.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    out = np.zeros(COUNTERS, dtype=np.int64)
    for row in rows.collect():  # at most COUNTERS rows
        out[row["counter"]] = row["n"]
    return np.argsort(np.argsort(out, kind="stable"), kind="stable").astype(np.uint64), int(out.sum())


def _packed(postings: np.ndarray) -> bytes:
    """Postings with the first bytes of all in front, then the second bytes, and so on: the many zeros then compress."""
    return postings.view(np.uint8).reshape(len(postings), POSTING.itemsize).T.tobytes()


def _unpacked(value: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(value, np.uint8).reshape(POSTING.itemsize, -1).T).view(POSTING).ravel()


def _edges(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows starts."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def _copies(postings: np.ndarray, new: np.ndarray) -> np.ndarray:
    """In postings sorted by place in the corpus within runs of equal lines, those that are not at the place of their run's first."""
    lead = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return (postings["doc"] != postings["doc"][lead]) | (postings["line"] != postings["line"][lead])


def _postings(rarity: np.ndarray, blocks: int, similarity: float):
    """Prefixes of all lines as postings, packed by the block of their token.

    Of equal lines within a chunk of text only the first sends its prefix, so a
    frequent line does not crowd one task.  The others repeat it for certain; they
    are passed on with size 0, in blocks of their own.

    A task holds its postings until there are enough for all blocks.  A row for
    each chunk and block would make the number of rows grow with the square of
    the corpus, since there are more of both in a larger one.
    """
    enough = min(blocks * ROW_POSTINGS, HELD_POSTINGS)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, _, data, offsets in text_chunks(batch.column(1)):
                tokens, of, rows, numbers = _line_tokens(data, offsets)
                tokens, own, first, sizes, keys = _sets(tokens, of, rarity)
                if not len(own):
                    continue
                lines = np.zeros(len(own), POSTING)
                lines["key"], lines["doc"], lines["line"], lines["size"] = keys, ids[row + rows[own]], numbers[own], sizes
                lines["parity"] = np.bitwise_xor.reduceat(np.uint64(1) << (tokens & np.uint64(63)), first)
                order = np.lexsort((lines["line"], lines["doc"], keys))
                lines, first = lines[order], first[order]
                new = _edges(lines["key"])
                again = lines[_copies(lines, new)]
                again["size"] = 0
                lines, first = lines[new], first[new]
                prefix = lines["size"] - np.ceil(similarity * lines["size"] - 1e-9).astype(np.int64) + 1
                place = np.arange(prefix.sum()) - np.repeat(np.cumsum(prefix) - prefix, prefix)
                spread = mix(tokens[np.repeat(first, prefix) + place])
                sent = np.repeat(lines, prefix)
                sent["place"], sent["token"] = place, spread & np.uint64(0xFFFFFFFF)
                block = ((spread >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)
                if len(again):
                    block, sent = np.append(block, np.full(len(again), -1 - abs(int(again["doc"][0])))), np.append(sent, again)
                yield block, sent

    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        block, sent = (np.concatenate(parts) for parts in zip(*held))
        order = np.argsort(block, kind="stable")
        block, sent = block[order], sent[order]
        at = np.flatnonzero(_edges(block))
        values = [_packed(sent[a:b]) for a, b in zip(at, np.append(at[1:], len(sent)))]
        return pa.RecordBatch.from_arrays([pa.array(block[at]), pa.array(values, pa.binary())], names=["block", "postings"])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for part in prefixes(batches):
            held.append(part)
            n += len(part[0])
            if n >= enough:
                yield packed(held)
                held, n = [], 0
        if held:
            yield packed(held)

    return emit


def _meet(similarity: float):
    """Over rows sorted by block: lines (doc_id, line) that repeat an earlier one, and the lines under each shared token.

    The latter have a token, and name the earliest line under it that they may be
    similar to, if any (of_doc, of_line).  So a large group of similar lines gives
    a row for each line and token, not one for every two lines.
    """

    def rows(postings: np.ndarray, *others: np.ndarray | pa.Array) -> pa.RecordBatch:
        others = others or (pa.nulls(len(postings), pa.int64()),) * 6
        columns = [pa.array(c.astype(np.int64)) for c in (postings["doc"], postings["line"])]
        return pa.RecordBatch.from_arrays([*columns, *(pa.array(c, pa.int64()) for c in others)], names=_MET.replace(" long", "").split(", "))

    def within(block: int, postings: np.ndarray) -> Iterator[pa.RecordBatch]:
        known = postings["size"] == 0
        yield rows(postings[known])
        postings = postings[~known]
        postings = postings[np.lexsort((postings["line"], postings["doc"], postings["key"], postings["token"]))]
        new = _edges(postings["token"], postings["key"])
        yield rows(postings[_copies(postings, new) & (postings["place"] == 0)])  # a line has one posting at place 0
        postings = postings[new]
        postings = postings[np.lexsort((postings["line"], postings["doc"], postings["token"]))]
        token, size, place = (postings[c].astype(np.int64) for c in ("token", "size", "place"))
        parity = postings["parity"]
        start = np.maximum.accumulate(np.where(_edges(token), np.arange(len(token)), 0))
        earliest, step = np.full(len(token), -1), 0
        at = np.flatnonzero(start < np.arange(len(token)))
        while len(at):  # each line with the first one under its token, then with the second one, until one may be similar
            other = start[at] + step
            a, b, i, j = size[at], size[other], place[at], place[other]
            apart = np.bitwise_count(parity[at] ^ parity[other]).astype(np.int64)
            most = np.minimum(np.minimum(a - i, b - j), (a + b - apart) // 2)  # tokens they can share, if this is the first
            near = (np.minimum(a, b) >= similarity * np.maximum(a, b) - 1e-9) & (most >= similarity / (1 + similarity) * (a + b) - 1e-9)
            earliest[at[near]] = other[near]
            at, step = at[~near], step + 1
            at = at[start[at] + step < at]
        shared = np.isin(start, start[earliest >= 0])
        others = postings[earliest[shared]]
        none = earliest[shared] < 0
        of = (pa.array(others[c].astype(np.int64), mask=none) for c in ("doc", "line"))
        yield rows(postings[shared], *of, (block << 32) + token[shared], size[shared], place[shared], parity[shared].view(np.int64))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, []
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key != block and held:
                    yield from within(block, np.concatenate(held))
                    held = []
                block = key
                held.append(_unpacked(value))
        if held:
            yield from within(block, np.concatenate(held))

    return scan


def _other_pairs(open_lines: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """All earlier lines that ``open_lines`` may be similar to, of those under their tokens.

    Two lines need to meet under the first token that they share only: all the
    others follow it in both, so what is left of the shorter rest bounds their number.
    """
    own, other = open_lines.alias("own"), members.alias("other")
    sizes, least = (F.col("own.size"), F.col("other.size")), similarity / (1 + similarity)
    most = F.least(sizes[0] - F.col("own.place"), sizes[1] - F.col("other.place"))
    apart = F.bit_count(F.col("own.parity").bitwiseXOR(F.col("other.parity")))
    most = F.least(most, (sizes[0] + sizes[1] - apart) / 2)
    near = (F.least(*sizes) >= similarity * F.greatest(*sizes) - 1e-9) & (most >= least * (sizes[0] + sizes[1]) - 1e-9)
    earlier = F.struct("other.doc_id", "other.line") < F.struct("own.doc_id", "own.line")
    met = own.join(other, (F.col("own.token") == F.col("other.token")) & earlier & near)
    return met.select("own.doc_id", "own.line", F.col("other.doc_id").alias("of_doc"), F.col("other.line").alias("of_line")).distinct()


def _few(table: DataFrame) -> DataFrame:
    """``table``, with an array ``lines`` in each row, marked for broadcast if it is small."""
    size = table.agg(F.count(F.lit(1)) + F.coalesce(F.sum(F.size("lines")), F.lit(0))).first()[0]
    return F.broadcast(table) if size <= LINES_BROADCAST else table


def _verified(pairs: DataFrame, documents: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """The rows of ``pairs`` (doc_id, line, of_doc, of_line) whose two lines have similar token sets, read from their documents."""
    places = pairs.select("doc_id", "line").union(pairs.select("of_doc", "of_line"))
    asked = materialize(places.groupBy("doc_id").agg(F.collect_set("line").alias("lines")))
    texts = documents.join(_few(asked), "doc_id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, end, data, offsets in text_chunks(batch.column(1)):
                tokens, of, rows, numbers = _line_tokens(data, offsets)
                asked = batch.column(2).slice(row, end - row)
                asked_rows = np.repeat(np.arange(end - row), asked.value_lengths().to_numpy())
                wanted = np.isin((rows << 32) + numbers, (asked_rows << 32) + asked.flatten().to_numpy())[of]
                tokens, own, starts, sizes, _ = _sets(tokens[wanted], of[wanted], rarity)
                tokens = tokens.astype("<u4")
                out = [tokens[a : a + n].tobytes() for a, n in zip(starts.tolist(), sizes.tolist())]
                columns = [pa.array(ids[row + rows[own]]), pa.array(numbers[own]), pa.array(out, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "line", "tokens"])

    found = texts.select("doc_id", "text", "lines").mapInArrow(sets, "doc_id long, line long, tokens binary")
    found = materialize(found.dropDuplicates(["doc_id", "line"]))

    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left.to_pylist(), right.to_pylist()):
            common = len(np.intersect1d(np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4"), assume_unique=True))
            out.append(common >= similarity * ((len(a) + len(b)) // 4 - common) - 1e-9)
        return pa.array(out, pa.bool_())

    both = pairs.join(found.withColumnRenamed("tokens", "own"), ["doc_id", "line"])
    both = both.join(found.toDF("of_doc", "of_line", "other"), ["of_doc", "of_line"])
    return both.where(alike("own", "other")).select("doc_id", "line")


def repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Lines of ``documents`` (doc_id, text) that are similar to an earlier one, in order of doc_id and line.

    Returns doc_id and lines, the numbers (from 0) of its repeated lines.
    """
    documents = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rarity, total = token_rarity(documents)
    rows = documents.mapInArrow(_postings(rarity, max(total // BLOCK_TOKENS, LEAST_BLOCKS), similarity), "block long, postings binary")
    dealt = rows.repartition("block").sortWithinPartitions("block")
    met = materialize(dealt.mapInArrow(_meet(similarity), _MET))
    members, place = met.where("token is not null"), ["doc_id", "line"]
    later = members.where("of_doc is not null")
    pairs = materialize(later.select(*place, "of_doc", "of_line").distinct())
    similar = materialize(_verified(pairs, documents, rarity, similarity).distinct())
    # Lines that are not similar to the earliest candidates are compared with all the others.
    others = _other_pairs(later.join(similar, place, "left_anti"), members, similarity)
    others = materialize(others.join(pairs, [*place, "of_doc", "of_line"], "left_anti"))
    if not others.isEmpty():
        similar = similar.union(_verified(others, documents, rarity, similarity))
    again = met.where("token is null").select(place).union(similar)
    return again.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def remove_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Drop each line that is similar to an earlier line of the corpus; adds n_lines and n_removed.

    Lines are broken at LF.  Earlier means a smaller doc_id, or the same one and
    a smaller line number; all lines of the input count, also removed ones.
    Lines of fewer than five words, null and empty texts, and rows with a null
    doc_id stay as they are.  Rows that share a doc_id should be equal: the
    numbers of repeated lines apply to each of them.  Other columns are kept.
    """
    own = documents.drop("n_lines", "n_removed").alias("own")
    repeated = _few(materialize(repeated_lines(documents, similarity))).alias("repeated")
    joined = own.join(repeated, F.col("own.doc_id") == F.col("repeated.doc_id"), "left")
    text, numbers = F.col("own.text"), F.col("repeated.lines")
    lines = F.split(text, "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains(numbers, i.cast("long"))), "\n")
    return joined.select(
        *[F.when(numbers.isNull(), text).otherwise(kept).alias("text") if c == "text" else F.col(f"own.`{c}`") for c in own.columns],
        F.when(text.isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.when(numbers.isNull(), 0).otherwise(F.size(numbers)).cast("long").alias("n_removed"),
    )
