"""Packing of tokenized documents into fixed-length training sequences by bin completion.

Only lengths matter for packing, and there are at most as many different
lengths as a sequence has tokens.  So Spark counts pieces by length, the search
runs on those counts (a table of fixed size however large the corpus), and its
answer, a list of fillings and how often each is used, is joined back to the
pieces by their rank within their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import closing
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featureworks.llm.token_ids import token_ids
from featureworks.session import materialize

PIECES_PER_BLOCK = 50_000  # pieces ranked in one window task


def _fillings(counts: list[int], room: int, top: int) -> Iterator[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with available lengths up to ``top``, longest first.

    A single piece that fits exactly dominates all other fillings, and a
    filling to which another piece could be added is dominated by that one.
    """
    top = min(top, room)
    if top == room and room and counts[room]:
        yield (room,)
        return
    fits = False
    for length in range(top, 0, -1):
        if counts[length]:
            fits = True
            counts[length] -= 1
            try:
                for rest in _fillings(counts, room - length, length):
                    yield (length, *rest)
            finally:  # also when the caller has seen enough
                counts[length] += 1
    if not fits and not any(counts[1 : room + 1]):
        yield ()


def lower_bound(counts: list[int], capacity: int) -> int:
    """Fewest sequences any packing needs, from the waste that long pieces force (Martello and Toth's L2)."""
    by_length = np.array(counts)
    number, tokens = np.cumsum(by_length), np.cumsum(by_length * np.arange(capacity + 1))
    half, best = capacity // 2, 0
    for small in range(half + 1):
        alone = number[capacity] - number[capacity - small]
        long = number[capacity - small] - number[half]
        room = long * capacity - (tokens[capacity - small] - tokens[half])
        short = tokens[half] - (tokens[small - 1] if small else 0)
        best = max(best, alone + long + max(0, -(-(short - room) // capacity)))
    return int(best)


def _times(counts: list[int], filling: tuple[int, ...]) -> int:
    return min(counts[length] // filling.count(length) for length in set(filling))


def _best_fit(counts: list[int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """The first incumbent: complete each sequence with the longest piece that still fits."""
    counts, plan, longest = counts.copy(), [], capacity
    while True:
        while longest and not counts[longest]:
            longest -= 1
        if not longest:
            return plan
        filling, room = [longest], capacity - longest
        counts[longest] -= 1
        length = min(room, longest)
        while length:
            if counts[length]:
                filling.append(length)
                counts[length] -= 1
                room -= length
                length = min(room, length)
            else:
                length -= 1
        for length in filling:
            counts[length] += 1
        times = _times(counts, tuple(filling))
        for length in filling:
            counts[length] -= times
        plan.append((times, tuple(filling)))


def _complete(counts: list[int], capacity: int, waste: int, nodes: int, tries: int) -> list | None:
    """A packing that wastes at most ``waste`` tokens, or None if none was found within ``nodes`` steps."""
    counts, plan, stack, longest = counts.copy(), [], [], capacity
    while True:
        while longest and not counts[longest]:
            longest -= 1
        if not longest:
            return plan
        counts[longest] -= 1
        options = []
        with closing(_fillings(counts, capacity - longest, longest)) as fillings:
            for filling in islice(fillings, tries):
                options.append((capacity - longest - sum(filling), filling))
                if not options[-1][0]:
                    break
        counts[longest] += 1
        options = sorted((o for o in options if o[0] <= waste), key=lambda o: o[0], reverse=True)
        stack.append((longest, options))
        while stack and not stack[-1][1]:  # every completion here wastes too much: take back the last one
            stack.pop()
            if plan:
                times, filling = plan.pop()
                waste += times * (capacity - sum(filling))
                for length in filling:
                    counts[length] += times
        nodes -= 1
        if not stack or not nodes:
            return None
        longest, options = stack[-1]
        left, rest = options.pop()
        filling = (longest, *rest)
        times = min(_times(counts, filling), waste // left if left else 1 << 62)
        for length in filling:
            counts[length] -= times
        waste -= times * left
        plan.append((times, filling))


def fill_sequences(pieces: dict[int, int], capacity: int, nodes: int = 3_000, tries: int = 30) -> list[tuple[int, tuple[int, ...]]]:
    """How to pack ``pieces`` (count by length) into few sequences: (times used, lengths in order).

    Branch and bound over bin completions: take the longest piece left, branch
    on the undominated fillings of the room beside it (up to ``tries`` a step,
    least waste first), and give up a branch once its waste exceeds what the
    aimed-at number of sequences allows.  Starting from the lower bound, the aim
    is relaxed until a packing is found within ``nodes`` steps or the best-fit
    incumbent is reached.
    """
    counts = [0] * (capacity + 1)
    for length, number in pieces.items():
        counts[length] = number
    total = sum(length * number for length, number in pieces.items())
    incumbent = _best_fit(counts, capacity)
    most, aim, step = sum(times for times, _ in incumbent), lower_bound(counts, capacity), 1
    while aim < most:
        found = _complete(counts, capacity, aim * capacity - total, nodes, tries)
        if found is not None:
            return found
        aim, step = aim + step, 2 * step
    return incumbent


def tokenized_pieces(documents: DataFrame, tokenizer: str, length: int = 2048, separator: int = 0) -> DataFrame:
    """Cut each document's token ids, followed by ``separator``, into pieces of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    Returns doc_id, piece (from 0), start, length and ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers).  Null and empty texts are the
    separator alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer)
        for batch in batches:
            for row, ids, edges in encoder.encode(batch.column(1)):
                docs, out = [], []
                for i, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
                    own = np.append(ids[a:b], separator).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), length)):
                        part = own[start : start + length]
                        docs.append(row + i)
                        out.append((piece, start, len(part), zlib.crc32(part.tobytes())))
                piece, start, size, crc = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(docs)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, size, crc))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    )


def pack_pieces(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Place every piece (a row with ``length`` tokens) in a sequence of at most ``length`` tokens.

    Adds sequence_id and offset; sequences are gapless from 0.  Which of several
    pieces of equal length goes where follows their doc_id, piece and contents.
    An empty table gives an empty result.
    """
    pieces = materialize(pieces)
    by_length = pieces.groupBy("length").count().collect()  # at most ``length`` rows
    plan = fill_sequences({r["length"]: r["count"] for r in by_length}, length)
    spark, slots, first, taken = pieces.sparkSession, [], 0, {}
    for times, filling in plan:
        offset = 0
        for size in filling:
            rank = taken.get(size, 0)
            slots.append((size, rank, rank + times, first - rank, offset))
            taken[size] = rank + times
            offset += size
        first += times
    places = spark.createDataFrame(slots, "length long, low long, high long, shift long, offset long")

    # Rank within a length without gathering a frequent length in one task: number inside blocks, then add the blocks before.
    blocks = 1 + sum(r["count"] for r in by_length) // PIECES_PER_BLOCK
    keyed = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)))
    sizes = keyed.groupBy("length", "block").agg(F.count("*").alias("n"))
    before = sizes.select(
        "length",
        "block",
        (F.sum("n").over(Window.partitionBy("length").orderBy("block")) - F.col("n")).alias("before"),
    )
    inside = F.row_number().over(Window.partitionBy("length", "block").orderBy("doc_id", "piece", "start", "ids_crc32"))
    ranked = keyed.withColumn("inside", inside).join(before, ["length", "block"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("inside") - 1)
    # The fillings number a few for each length, so this side is small whatever the corpus.
    placed = ranked.join(F.broadcast(places), "length").where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    return placed.select(*pieces.columns, (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset")


def pack_documents(documents: DataFrame, tokenizer: str, length: int = 2048, separator: int = 0) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) and pack them into sequences of ``length`` tokens.

    Only documents longer than a sequence are cut.  Repeated rows are packed as
    often as they occur; other columns are ignored.
    """
    return pack_pieces(tokenized_pieces(documents, tokenizer, length, separator), length)
