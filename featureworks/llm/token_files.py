"""Token counts of the documents in flat token files.

Such a file is one long run of token ids, each document followed by an
end-of-document id, with no index.  Blocks of the files are searched for that id
in parallel; a prefix scan over the blocks then tells each block where the
document began that its first separator ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from featureworks.operators.joins import broadcast_if_small
from featureworks.session import materialize

BLOCK_TOKENS = 4_000_000
ROWS = 100_000  # documents reported at a time


def count_document_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2", block: int = BLOCK_TOKENS) -> DataFrame:
    """Count the tokens of each document in the files of ``folder``.

    ``dtype`` is the NumPy type of an id.  The folder must be readable by Spark
    and by Arrow's file systems on every executor.  Returns path, document
    (from 0 in each file), start (its first token's place) and n_tokens, the
    separator not counted.  Tokens after a file's last separator are one more
    document.  Empty documents have 0 tokens, and empty files have no documents.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length")
    tokens = F.floor(F.col("length") / width)
    blocks = files.where(tokens > 0).select(
        "path", tokens.alias("tokens"), F.explode(F.sequence(F.lit(0).cast("long"), F.floor((tokens - 1) / block))).alias("block")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, total, number in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = fs.FileSystem.from_uri(path)
                first = number * block
                with system.open_input_file(name) as file:
                    file.seek(first * width)
                    ids = np.frombuffer(file.read(min(block, total - first) * width), dtype=dtype)
                ends = first + np.flatnonzero(ids == separator)
                if first + len(ids) == total and (not len(ends) or ends[-1] != total - 1):
                    ends = np.append(ends, total)  # the file ends inside a document
                starts = np.concatenate([[-1], ends[:-1] + 1]) if len(ends) else ends  # the first document may have begun in an earlier block
                for row in range(0, len(ends), ROWS):
                    some = slice(row, row + ROWS)
                    n = len(ends[some])
                    places = [np.full(n, number), np.arange(row, row + n), starts[some], ends[some]]
                    yield pa.RecordBatch.from_arrays([pa.array([path] * n), *map(pa.array, places)], names=["path", "block", "i", "start", "end"])

    dealt = blocks.repartition("path", "block")
    found = materialize(dealt.mapInArrow(search, "path string, block long, i long, start long, end long"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.max("end").alias("last")).select(
        "path",
        "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("begun"),
    )
    start = F.when(F.col("start") < 0, F.col("begun")).otherwise(F.col("start"))
    placed = found.join(broadcast_if_small(carried), ["path", "block"])
    return placed.select("path", (F.col("documents") + F.col("i")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))
