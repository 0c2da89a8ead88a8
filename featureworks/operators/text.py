"""Text operators: line filters and counts, tokens, hashed term frequencies, IDF and TF-IDF.

Term features are kept in long form -- one row per (document, bucket) --
which is the sparse vector written out.  Long form lets every step be a
plain aggregate or join: document frequencies are a map-side-combined
``groupBy(bucket)``, and the IDF table has at most ``num_features`` rows, a
bound that does not grow with the corpus, so it may be broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.text import DEFAULT_NUM_FEATURES, element_counts, hash_bucket, non_empty, split_lines, tokenize

# Largest IDF table (in buckets) that is broadcast to every task; beyond it
# the join shuffles on the bucket instead.
BROADCAST_BUCKET_LIMIT = 1 << 22


def filter_contains(df: DataFrame, needle: str, col: str = "text") -> DataFrame:
    """Rows whose ``col`` holds ``needle`` as a literal, case-sensitive substring (null never matches)."""
    if not needle:
        raise ValueError("needle must be a non-empty string")
    return df.filter(F.col(col).contains(F.lit(needle)))


def count_matching(df: DataFrame, needles: Sequence[str], col: str = "text") -> DataFrame:
    """(needle, n_matching, n_rows): rows containing each needle, and all rows, in one scan."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(F.coalesce(F.col(col).contains(F.lit(n)), F.lit(False))).alias(f"m{i}") for i, n in enumerate(needles)]
    wide = df.agg(*aggs)
    return unpivot_counts(wide, needles)


def unpivot_counts(wide: DataFrame, needles: Sequence[str]) -> DataFrame:
    """Turn one row of ``n_rows, m0, m1 ...`` into one row per needle."""
    rows = F.array(
        *[F.struct(F.lit(n).alias("needle"), F.col(f"m{i}").cast("bigint").alias("n_matching")) for i, n in enumerate(needles)]
    )
    return wide.select(F.inline(rows), F.col("n_rows").cast("bigint").alias("n_rows"))


def line_match_columns(text: Column, needles: Sequence[str]) -> list[Column]:
    """Per-text line count and, per needle, the number of its lines containing that needle."""
    lines = split_lines(text)
    cols = [F.size(lines).cast("bigint").alias("n_rows")]
    cols += [F.size(F.filter(lines, _contains(n))).cast("bigint").alias(f"m{i}") for i, n in enumerate(needles)]
    return cols


def _contains(needle: str):
    # A one-argument lambda: Spark reads a second parameter as the element index.
    return lambda line: line.contains(F.lit(needle))


def explode_elements(df: DataFrame, keys: Sequence[str], array: Column, name: str, pos: str | None = None) -> DataFrame:
    """One row per element of ``array`` (keys, optional 0-based ``pos``, ``name``); empty or null arrays give nothing.

    A plain ``explode`` makes Catalyst add a ``size(array) > 0`` filter below
    the generator, which evaluates the array expression (a split or a
    tokenization) a second time.  The outer form has no such filter; its
    placeholder rows for empty arrays are dropped above the generator.
    """
    if pos is None:
        out = df.select(*keys, F.explode_outer(array).alias(name))
    else:
        out = df.select(*keys, F.posexplode_outer(array).alias(pos, name))
    return out.filter(F.col(name).isNotNull())


def explode_lines(df: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """One row per line of ``text``: keys, ``line_index`` (0-based) and ``line``; null text gives nothing."""
    return explode_elements(df, keys, split_lines(F.col(text)), "line", pos="line_index")


def explode_tokens(df: DataFrame, keys: Sequence[str], text: str = "line") -> DataFrame:
    """One row per token: keys, ``pos`` (0-based) and ``token``."""
    return explode_elements(df, keys, tokenize(F.col(text)), "token", pos="pos")


def hashing_tf(
    docs: DataFrame, keys: Sequence[str], tokens: str = "tokens", num_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """Term counts per hash bucket: (keys..., bucket, tf) with tf > 0; colliding tokens add up.

    ``docs`` has one row per document.  Its tokens are counted inside that row,
    so they are neither shuffled nor held in a task for more than one document.
    """
    buckets = F.transform(F.col(tokens), lambda t: hash_bucket(t, num_features))
    counted = explode_elements(docs, keys, element_counts(buckets), "_count")
    return counted.select(*keys, F.col("_count.element").alias("bucket"), F.col("_count.n").cast("double").alias("tf"))


def fit_idf(tf: DataFrame, n_docs: int, keys: Sequence[str]) -> DataFrame:
    """(bucket, df, idf) with idf = ln((m + 1) / (df + 1)) over ``n_docs`` = m documents."""
    df = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    return df.select("bucket", "df", F.log((F.lit(float(n_docs)) + 1.0) / (F.col("df") + 1.0)).alias("idf"))


def broadcast_buckets(table: DataFrame, num_features: int) -> DataFrame:
    """Broadcast a per-bucket table when its row bound (``num_features``) is small enough."""
    return F.broadcast(table) if num_features <= BROADCAST_BUCKET_LIMIT else table


def tfidf(tf: DataFrame, idf: DataFrame, num_features: int = DEFAULT_NUM_FEATURES, unseen_idf: float | None = None) -> DataFrame:
    """Add ``tfidf = tf * idf`` (no length normalization).

    Buckets absent from ``idf`` get ``unseen_idf`` (the idf of df = 0) when it
    is given and are dropped otherwise.
    """
    weights = broadcast_buckets(idf.select("bucket", "idf"), num_features)
    if unseen_idf is None:
        joined = tf.join(weights, "bucket", "inner")
        return joined.withColumn("tfidf", F.col("tf") * F.col("idf")).drop("idf")
    joined = tf.join(weights, "bucket", "left")
    return joined.withColumn("tfidf", F.col("tf") * F.coalesce(F.col("idf"), F.lit(unseen_idf))).drop("idf")


def idf_of_unseen(n_docs: int) -> float:
    """The idf of a bucket no training document contains: ln(m + 1)."""
    return math.log(n_docs + 1.0)


def token_counts(docs: DataFrame, keys: Sequence[str], tokens: str = "tokens") -> DataFrame:
    """(keys..., token, n): how often each non-empty token occurs in each document; ``docs`` has one row per document."""
    counted = explode_elements(docs, keys, element_counts(non_empty(F.col(tokens))), "_count")
    return counted.select(*keys, F.col("_count.element").alias("token"), F.col("_count.n").cast("bigint").alias("n"))
