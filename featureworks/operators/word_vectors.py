"""Word vectors (skip-gram Word2Vec) and nearest neighbours by cosine similarity.

Training uses Spark ML's ``Word2Vec``: the vocabulary count is a
distributed word count, and each of ``num_partitions`` tasks trains on its
share of the sentences, after which the partial vectors are combined.  Every
task returns a copy of the vectors that it changed, so what is shuffled is the
number of tasks times the vocabulary; ``training_partitions`` keeps that in
proportion to the corpus.

Neighbour search is a scan: the query vector (one row) becomes a literal,
every candidate's cosine is a built-in array expression, and the top k is a
``TakeOrderedAndProject`` (a per-task top-k merged on the driver; k rows per
task at most).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureworks.operators.text import explode_elements

# Fewest tokens of a training partition when the partition count is derived from the corpus.
TOKENS_PER_PARTITION = 250_000
TOKENS_PER_WORD = 200  # and fewest per vocabulary word, beyond SPARE_PARTITIONS: 800 bytes of vectors a word are then less than its text
SPARE_PARTITIONS = 16
MOST_PARTITIONS = 1_000


def training_partitions(n_tokens: int, n_words: int) -> int:
    """Partitions to train ``n_words`` word vectors in, on ``n_tokens`` tokens; the number of cores plays no part."""
    by_tokens = -(-n_tokens // TOKENS_PER_PARTITION)
    by_words = n_tokens // (TOKENS_PER_WORD * max(1, n_words))
    return max(1, min(by_tokens, max(SPARE_PARTITIONS, by_words), MOST_PARTITIONS))


def fit_word2vec(
    sentences: DataFrame,
    tokens: str = "tokens",
    vector_size: int = 100,
    window: int = 5,
    min_count: int = 5,
    step: float = 0.025,
    iterations: int = 1,
    seed: int = 11,
    num_partitions: int | None = None,
) -> DataFrame:
    """(word, vector): skip-gram vectors of every word seen at least ``min_count`` times.

    ``sentences`` holds one token array per sentence.  Without
    ``num_partitions``, the size of the corpus and of its vocabulary sets it.
    """
    if num_partitions is None:
        words = explode_elements(sentences, [], F.col(tokens), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        size = words.agg(F.sum("n").alias("tokens"), F.count_if(F.col("n") >= min_count).alias("words")).first()
        num_partitions = training_partitions(size["tokens"] or 0, size["words"])
    model = Word2Vec(
        vectorSize=vector_size,
        windowSize=window,
        minCount=min_count,
        stepSize=step,
        maxIter=iterations,
        seed=seed,
        numPartitions=num_partitions,
        inputCol=tokens,
        outputCol="_unused",
    ).fit(sentences)
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def cosine_to(vector: Column, query: Sequence[float]) -> Column:
    """Cosine similarity between an ``array<double>`` column and a constant vector, in double precision."""
    q = [float(x) for x in query]
    q_norm = sum(x * x for x in q) ** 0.5
    lit = F.array(*[F.lit(x) for x in q])
    dot = F.aggregate(F.zip_with(vector, lit, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
    return dot / (norm * F.lit(q_norm))


def nearest(
    candidates: DataFrame, key: str, vector: str, query_key, k: int, rank_col: str | None = None
) -> DataFrame:
    """The ``k`` rows other than ``query_key`` with the highest cosine to its vector, ties by key.

    Raises ``KeyError`` naming the query when it has no row in ``candidates``.
    """
    found = candidates.filter(F.col(key) == F.lit(query_key)).select(vector).limit(1).collect()
    if not found:
        raise KeyError(f"query {query_key!r} not found")
    q = found[0][0]
    scored = candidates.filter(F.col(key) != F.lit(query_key)).select(key, cosine_to(F.col(vector), q).alias("similarity"))
    top = scored.orderBy(F.desc("similarity"), F.asc(key)).limit(k)
    if rank_col is None:
        return top
    order = Window.orderBy(F.desc("similarity"), F.asc(key))
    return top.select(F.row_number().over(order).cast("int").alias(rank_col), key, "similarity")
