"""Jobs over the corpus-line table: line counts, lines, tokens, term statistics and TF-IDF.

Each function takes the caller's session and the location of the input
tables, and returns a DataFrame.  Shared conventions:

* A corpus *row* is one ``line_id``; repeated deliveries are copies and count once.
* A *document* is one row with non-null text, its line breaks replaced by spaces.
* A *line* is one piece of a row's text split at CRLF, LF or CR, blank lines kept.
* Tokens split at single spaces exactly as Java's ``String.split(" ")``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.functions.text import DEFAULT_NUM_FEATURES, as_document, hash_bucket, non_empty, split_lines, tokenize, utf16_sort_key
from featureworks.operators.joins import evaluate_once, join_spread
from featureworks.operators.text import (
    explode_elements,
    explode_lines,
    explode_tokens,
    filter_contains,
    fit_idf,
    hashing_tf,
    line_match_columns,
    tfidf,
    token_counts,
    unpivot_counts,
)
from featureworks.session import complete_versions, materialize, work_dir
from featureworks.sources.tables import Location, read_table
from featureworks.sources.text import CORPUS_COLUMNS, corpus_documents, corpus_table, dealt_by_id, distinct_lines

BROADCAST_TOKENS = 1_000_000  # largest vocabulary that is sent to every task
RANKED_ENTRIES = 500_000  # distinct tokens of documents that one task ranks


def line_match_counts(spark: SparkSession, location: Location, needles: Sequence[str] = ("a", "b")) -> DataFrame:
    """How many corpus lines contain each needle, and how many lines there are.

    One scan computes, per row, its line count and matching-line counts; only
    those small numbers are shuffled to drop repeated deliveries of a line_id,
    then summed.
    """
    corpus = corpus_table(spark, location)
    per_row = corpus.filter(F.col("text").isNotNull()).select("line_id", *line_match_columns(F.col("text"), needles))
    per_id = dealt_by_id(per_row, corpus.count()).dropDuplicates(["line_id"])
    sums = [F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows")]
    sums += [F.coalesce(F.sum(f"m{i}"), F.lit(0)).alias(f"m{i}") for i in range(len(needles))]
    return unpivot_counts(per_id.agg(*sums), needles)


def corpus_lines(spark: SparkSession, location: Location) -> DataFrame:
    """(line_id, line_index, line): every line of every distinct row, blank lines kept."""
    docs = corpus_documents(spark, location)
    return explode_lines(docs, ["line_id"]).select("line_id", F.col("line_index").cast("int"), "line")


def split_text_lines(spark: SparkSession, location: Location) -> DataFrame:
    """Corpus text read as lines, split at LF, CR and CRLF with blank lines kept."""
    return corpus_lines(spark, location)


def filter_lines_containing(spark: SparkSession, location: Location, needle: str = "a") -> DataFrame:
    """Corpus lines that contain ``needle`` as a literal, case-sensitive substring.

    Texts without it are left out first, so they are not shuffled to drop repeated deliveries.
    """
    texts = filter_contains(corpus_documents(spark, location), needle)
    lines = explode_lines(texts, ["line_id"]).select("line_id", F.col("line_index").cast("int"), "line")
    return filter_contains(lines, needle, col="line")


def tokenize_lines(spark: SparkSession, location: Location) -> DataFrame:
    """(line_id, line_index, pos, token): every token of every corpus line."""
    tokens = explode_tokens(corpus_lines(spark, location), ["line_id", "line_index"], text="line")
    return tokens.select("line_id", "line_index", F.col("pos").cast("int"), "token")


def ingest_corpus_lines(spark: SparkSession, location: Location, output: str | None = None) -> DataFrame:
    """Write the clean line table (one row per line_id, values unchanged) and return it."""
    clean = distinct_lines(corpus_table(spark, location), CORPUS_COLUMNS)
    path = output or f"{work_dir(spark, 'corpus_lines')}/lines"
    clean.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def document_tokens(spark: SparkSession, location: Location, columns: Sequence[str] = ("line_id",)) -> DataFrame:
    """Distinct documents with their ``tokens`` (line breaks read as spaces)."""
    docs = corpus_documents(spark, location, [*columns, "text"])
    return docs.select(*columns, tokenize(as_document(F.col("text"))).alias("tokens"))


def _document_count(spark: SparkSession, location: Location) -> int:
    """Number of documents: distinct line_ids with non-null text (a shuffle of ids only)."""
    corpus = corpus_table(spark, location)
    ids = corpus.filter(F.col("text").isNotNull()).select("line_id")
    return dealt_by_id(ids, corpus.count()).distinct().count()


def hashing_term_frequency(spark: SparkSession, location: Location, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """(line_id, bucket, tf): each document's token counts over hash buckets."""
    return hashing_tf(document_tokens(spark, location), ["line_id"], num_features=num_features)


def idf_weights(spark: SparkSession, location: Location, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """(bucket, df, idf) fitted over all corpus documents."""
    tf = hashing_term_frequency(spark, location, num_features)
    return fit_idf(tf, _document_count(spark, location), ["line_id"])


def tfidf_documents(spark: SparkSession, location: Location, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """(line_id, bucket, tf, tfidf): hashed term counts weighted by corpus IDF, no length normalization."""
    tf = hashing_term_frequency(spark, location, num_features)
    idf = fit_idf(tf, _document_count(spark, location), ["line_id"])
    return tfidf(tf, idf, num_features).select("line_id", "bucket", "tf", "tfidf")


def tfidf_lines(spark: SparkSession, location: Location, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """(line_id, line_index, bucket, tf, tfidf): every line is a document, IDF fitted over all lines."""
    lines = corpus_lines(spark, location).select("line_id", "line_index", tokenize(F.col("line")).alias("tokens"))
    tf = hashing_tf(lines, ["line_id", "line_index"], num_features=num_features)
    corpus = corpus_table(spark, location)
    sizes = corpus.filter(F.col("text").isNotNull()).select("line_id", F.size(split_lines(F.col("text"))).alias("n"))
    per_id = dealt_by_id(sizes, corpus.count()).dropDuplicates(["line_id"])
    n_lines = per_id.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    idf = fit_idf(tf, int(n_lines), ["line_id", "line_index"])
    return tfidf(tf, idf, num_features).select("line_id", "line_index", "bucket", "tf", "tfidf")


def token_document_frequency(spark: SparkSession, location: Location) -> DataFrame:
    """(token, n_docs, n_occurrences) for every distinct non-empty token."""
    counts = token_counts(document_tokens(spark, location), ["line_id"])
    return counts.groupBy("token").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("n").alias("n_occurrences"))


def _token_totals(spark: SparkSession, location: Location) -> DataFrame:
    """(token, n): total count of every non-empty token over all lines."""
    docs = document_tokens(spark, location)
    return explode_elements(docs, [], non_empty(F.col("tokens")), "token").groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def word_vocabulary(spark: SparkSession, location: Location, min_count: int = 5) -> DataFrame:
    """(word, n): the tokens seen at least ``min_count`` times, the word-vector vocabulary."""
    totals = _token_totals(spark, location)
    return totals.filter(F.col("n") >= min_count).select(F.col("token").alias("word"), "n")


def top_tokens(spark: SparkSession, location: Location, k: int = 100) -> DataFrame:
    """(rank, token, n): the ``k`` most frequent tokens, ties by token."""
    top = _token_totals(spark, location).orderBy(F.desc("n"), F.asc("token")).limit(k)
    order = Window.orderBy(F.desc("n"), F.asc("token"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "token", "n")


def phrase_candidates(spark: SparkSession, location: Location, min_count: int = 5) -> DataFrame:
    """(first, second, n, lift): neighbouring words of a line that occur together more often than chance.

    lift is n times the number of all words, by the product of both words' own counts.
    """
    lines = explode_lines(corpus_documents(spark, location), ["line_id"]).select(non_empty(tokenize("line")).alias("words"))
    lines = evaluate_once(lines)
    counts = materialize(explode_elements(lines, [], F.col("words"), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    neighbours = F.arrays_zip(
        F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))).alias("first"), F.slice("words", 2, F.size("words")).alias("second")
    )
    pairs = lines.select(F.inline(neighbours)).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    total = counts.agg(F.sum("n")).first()[0] or 0
    for place in ("first", "second"):
        pairs = pairs.join(counts.select(F.col("word").alias(place), F.col("n").alias(f"n_{place}")), place)
    lift = F.col("n") * F.lit(float(total)) / (F.col("n_first").cast("double") * F.col("n_second"))
    return pairs.select("first", "second", "n", lift.alias("lift")).where("lift > 1")


def top_tfidf_terms(spark: SparkSession, location: Location, k: int = 5) -> DataFrame:
    """(line_id, rank, token, score): each document's ``k`` tokens with the highest token-level TF-IDF.

    Documents are dealt out by the number of their distinct tokens, since those are
    sorted in the task that holds the document.  A vocabulary of moderate size is
    sent to every task, so the tokens themselves are not shuffled.
    """
    documents = document_tokens(spark, location)
    distinct_tokens = explode_elements(documents, [], F.array_distinct(non_empty(F.col("tokens"))), "token")
    frequency = materialize(distinct_tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n_docs")))
    m = float(_document_count(spark, location))
    size = frequency.agg(F.count(F.lit(1)).alias("tokens"), F.coalesce(F.sum("n_docs"), F.lit(0)).alias("entries")).first()
    counts = token_counts(documents.repartition(size["entries"] // RANKED_ENTRIES + 1, "line_id"), ["line_id"])
    if size["tokens"] <= BROADCAST_TOKENS:
        joined = counts.join(F.broadcast(frequency), "token")
    else:
        joined = join_spread(counts, frequency.withColumn("_rows", F.col("n_docs")), "token", "_rows")
    scored = joined.select("line_id", "token", (F.col("n") * F.log((F.lit(m) + 1.0) / (F.col("n_docs") + 1.0))).alias("score"))
    order = Window.partitionBy("line_id").orderBy(F.desc("score"), F.asc("token"))
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("line_id", F.col("rank").cast("int"), "token", "score")


def hash_bucket_collisions(spark: SparkSession, location: Location, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """(bucket, n_tokens, tokens): buckets shared by two or more distinct tokens (empty token included)."""
    distinct_tokens = explode_elements(document_tokens(spark, location), [], F.col("tokens"), "token").distinct()
    bucketed = distinct_tokens.select(hash_bucket("token", num_features).alias("bucket"), "token")
    grouped = bucketed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(utf16_sort_key("token").alias("k"), F.col("token").alias("t")))).alias("_sorted"),
    )
    return grouped.filter(F.col("n_tokens") >= 2).select("bucket", "n_tokens", F.col("_sorted.t").alias("tokens"))


def duplicate_texts(spark: SparkSession, location: Location) -> DataFrame:
    """(text, n_line_ids, n_files, min_line_id): texts carried by two or more line_ids, compared exactly."""
    rows = corpus_documents(spark, location, ["line_id", "file_path", "text"])
    grouped = rows.groupBy("text").agg(
        F.count(F.lit(1)).alias("n_line_ids"),
        F.count_distinct("file_path").alias("n_files"),
        F.min("line_id").alias("min_line_id"),
    )
    return grouped.filter(F.col("n_line_ids") >= 2)


def approx_distinct_tokens(spark: SparkSession, location: Location, rsd: float = 0.02) -> DataFrame:
    """(file_path, n_distinct): HyperLogLog estimate of distinct non-empty tokens per file."""
    docs = document_tokens(spark, location, ["line_id", "file_path"])
    tokens = docs.select("file_path", F.explode_outer(non_empty(F.col("tokens"))).alias("token"))
    return tokens.groupBy("file_path").agg(F.approx_count_distinct("token", rsd).cast("double").alias("n_distinct"))


def merge_current_lines(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new line versions into a current-lines table keyed by (file_path, line_no).

    The winner of a key is the latest ``file_modified_at``, then the latest
    ``ingested_at``, then the larger ``line_id``.  The merge is a max over a
    total order, so applying batches in any order gives the same table and a
    late row never replaces a newer version.
    """
    cols = ["file_path", "line_no", "line_id", "text", "file_modified_at", "ingested_at"]
    both = current.select(*cols).unionByName(incoming.select(*cols))
    latest = both.groupBy("file_path", "line_no").agg(
        F.max(F.struct("file_modified_at", "ingested_at", "line_id", "text")).alias("v")
    )
    return latest.select("file_path", "line_no", "v.line_id", "v.text", "v.file_modified_at", "v.ingested_at")


def upsert_current_lines(spark: SparkSession, location: Location, output: str | None = None) -> DataFrame:
    """The current version of every (file_path, line_no), merged into the current-lines table in ``output``.

    Each run writes a new version of the table, a numbered folder in ``output``,
    from the last complete one and the corpus lines; older versions stay for
    readers that still use them.  One run at a time may write to a table.
    """
    incoming = distinct_lines(corpus_table(spark, location), CORPUS_COLUMNS)
    path = output or work_dir(spark, "current_lines")
    versions = complete_versions(spark, path)
    current = spark.read.parquet(f"{path}/{versions[-1]}") if versions else incoming.limit(0)
    written = f"{path}/{versions[-1] + 1 if versions else 0}"
    merge_current_lines(current, incoming).write.mode("overwrite").parquet(written)
    return spark.read.parquet(written).select("file_path", "line_no", "line_id", "text", "file_modified_at")


def consolidate_line_labels(spark: SparkSession, location: Location) -> DataFrame:
    """(line_id, label, n_votes, n_agree): one topic label per corpus line by majority vote, ties to the smaller."""
    labels = read_table(spark, location, "line_labels").filter(F.col("label").isNotNull()).distinct()
    known = corpus_table(spark, location).select("line_id").distinct()
    votes = labels.join(known.hint("shuffle_hash"), "line_id", "left_semi").groupBy("line_id", "label").agg(F.count(F.lit(1)).alias("votes"))
    return majority_label(votes)


def majority_label(votes: DataFrame) -> DataFrame:
    """From (line_id, label, votes), the label with most votes per line_id, ties to the smaller label."""
    best = votes.groupBy("line_id").agg(
        F.sum("votes").alias("n_votes"),
        F.max(F.struct(F.col("votes"), (-F.col("label")).alias("neg"))).alias("best"),
    )
    return best.select(
        "line_id",
        (F.col("best.neg") * -1.0 + 0.0).alias("label"),
        F.col("n_votes").cast("bigint"),
        F.col("best.votes").cast("bigint").alias("n_agree"),
    )


JOBS = [
    "line_match_counts",
    "split_text_lines",
    "filter_lines_containing",
    "tokenize_lines",
    "ingest_corpus_lines",
    "hashing_term_frequency",
    "idf_weights",
    "tfidf_documents",
    "tfidf_lines",
    "token_document_frequency",
    "word_vocabulary",
    "top_tokens",
    "top_tfidf_terms",
    "phrase_candidates",
    "hash_bucket_collisions",
    "duplicate_texts",
    "approx_distinct_tokens",
    "upsert_current_lines",
    "consolidate_line_labels",
]
