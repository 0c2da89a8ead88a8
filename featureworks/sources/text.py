"""Text sources: plain text files and the delivered corpus-line table.

Delivered corpus lines may arrive more than once under the same ``line_id``
(identical copies).  Every corpus job first reduces them to one row per
``line_id``; jobs that only need small per-row results compute those first
and de-duplicate the small rows, so the shuffle never carries the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.operators.joins import broadcast_if_small
from featureworks.session import materialize
from featureworks.sources.tables import Location, read_table

IDS_PER_TASK = 500_000  # line_ids that one task holds to find repeated ones
REPEATED_IDS_BROADCAST = 3_000_000  # most line_ids delivered more than once that are sent to every task
CORPUS_COLUMNS = ["line_id", "file_path", "line_no", "text", "file_modified_at", "ingested_at"]


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``text``); blank lines kept.

    Lines break at LF, CR and CRLF, as Hadoop's line reader does.
    """
    return spark.read.text(path).withColumnRenamed("value", "text")


def read_numbered_lines(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """(file_path, line_no, text): every line of the text files at ``path`` with its 1-based number in its file.

    Lines break at LF, CR and CRLF; a break at the end of a file starts no
    further line, and a byte order mark at its start is not text.  ``name`` is a partition column of the folder
    (``name=value/``) that holds the path to report; by default that is the file's own location.

    Large files are read in several splits at once.  Each split counts its own
    lines, and a running sum over a file's splits tells each one how many lines
    come before it.  The lines are written to the shared checkpoint folder in
    between, since a second read could split the files elsewhere.
    """
    reader = spark.read.schema(f"value string, `{name}` string") if name else spark.read
    where = F.col("_metadata")
    rows = reader.text(path).select(
        where["file_path"].alias("_file"),
        where["file_block_start"].alias("_split"),
        (F.col(name) if name else where["file_path"]).alias("file_path"),
        F.monotonically_increasing_id().alias("_place"),
        F.col("value").alias("text"),
    )
    lines = materialize(rows)
    splits = lines.groupBy("_file", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("_file", "_split", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    numbered = lines.join(broadcast_if_small(starts), ["_file", "_split"])
    return numbered.select("file_path", (F.col("_place") + F.col("_shift")).alias("line_no"), "text")


def corpus_table(spark: SparkSession, location: Location) -> DataFrame:
    """The raw ``corpus_lines`` table, repeated deliveries included."""
    return read_table(spark, location, "corpus_lines")


def dealt_by_id(rows: DataFrame, n_rows: int) -> DataFrame:
    """``rows`` of the corpus dealt out by ``line_id``, so that grouping them by it takes little memory of a task.

    ``n_rows`` is the most rows there can be.  The number of tasks follows from it, since
    ids are so short that tasks sized by bytes would each hold many millions.  For ids
    and small numbers, not for texts: all deliveries of a line meet in one task.
    """
    return rows.repartition(n_rows // IDS_PER_TASK + 1, "line_id")


def distinct_lines(corpus: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``line_id`` (rows with the same id are identical copies).

    Only rows whose ``line_id`` occurs more than once go through a hash
    ``distinct``, so tasks don't hold the texts of all others in memory.  It drops
    copies inside each map partition before the shuffle: a line delivered very
    many times (even a large share of all rows) reaches its reducer as at most
    one row per map partition.  What is left is dealt out by ``line_id``.
    """
    cols = columns or CORPUS_COLUMNS
    if "line_id" not in cols:
        cols = ["line_id", *cols]
    rows = corpus.select(*cols)
    ids = dealt_by_id(corpus.select("line_id"), corpus.count()).groupBy(F.col("line_id").alias("_repeated")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = materialize(ids.where("_n > 1").select("_repeated"))
    if repeated.count() > REPEATED_IDS_BROADCAST:
        return rows.distinct()
    marked = rows.join(F.broadcast(repeated), F.col("line_id") == F.col("_repeated"), "left")
    again = F.col("_repeated").isNotNull() | F.col("line_id").isNull()
    once, several = (marked.where(c).select(*cols) for c in (~again, again))
    return once.unionByName(several.distinct()).repartition("line_id")


def corpus_documents(spark: SparkSession, location: Location, columns: list[str] | None = None) -> DataFrame:
    """One row per line_id with non-null text: the documents of the text-feature jobs."""
    cols = columns or ["line_id", "text"]
    return distinct_lines(corpus_table(spark, location), cols).filter(F.col("text").isNotNull())
