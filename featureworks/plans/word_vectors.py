"""Word-vector jobs: vectors trained on corpus lines, nearest words, and nearest stored embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.text import non_empty, tokenize
from featureworks.operators.word_vectors import fit_word2vec, nearest
from featureworks.plans.corpus import corpus_lines
from featureworks.sources.tables import Location, read_table


def corpus_sentences(spark: SparkSession, location: Location) -> DataFrame:
    """One non-empty-token array per corpus line: the word-vector training sentences."""
    lines = corpus_lines(spark, location)
    return lines.select(non_empty(tokenize(F.col("line"))).alias("tokens"))


def word2vec_vectors(spark: SparkSession, location: Location, seed: int = 11, num_partitions: int | None = None) -> DataFrame:
    """(word, vector): 100-dimensional skip-gram vectors (window 5, rate 0.025, one pass) of words seen 5+ times."""
    return fit_word2vec(corpus_sentences(spark, location), seed=seed, num_partitions=num_partitions)


def word2vec_synonyms(
    spark: SparkSession, location: Location, word: str | None = None, k: int = 40, seed: int = 11, num_partitions: int | None = None
) -> DataFrame:
    """(word, similarity): the ``k`` vocabulary words nearest ``word`` by cosine; an unknown word is an error.

    Without ``word`` the corpus's most frequent word is the query.
    """
    if word is None:
        from featureworks.plans.corpus import top_tokens

        word = top_tokens(spark, location, 1).first()["token"]
    vectors = word2vec_vectors(spark, location, seed, num_partitions).persist()
    try:
        try:
            top = nearest(vectors, "word", "vector", word, k)
        except KeyError:
            raise ValueError(f"word {word!r} is not in the vocabulary (seen fewer than 5 times)") from None
        return spark.createDataFrame(top.collect(), "word string, similarity double")
    finally:
        vectors.unpersist()


def nearest_words(spark: SparkSession, location: Location, vec_id: int | None = None, k: int = 40) -> DataFrame:
    """(rank, vec_id, similarity): the ``k`` embeddings nearest a query embedding by cosine.

    Rows with a null embedding, a null element or zero norm are skipped.
    Without ``vec_id`` the smallest usable id is the query; an id that is
    missing or skipped is an error.
    """
    emb = read_table(spark, location, "embeddings")
    vec = F.transform("embedding", lambda x: x.cast("double"))
    usable = emb.filter(F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull())).select("vec_id", vec.alias("v"))
    usable = usable.filter(F.exists("v", lambda x: x != 0))
    if vec_id is None:
        vec_id = usable.agg(F.min("vec_id")).first()[0]
    try:
        return nearest(usable, "vec_id", "v", vec_id, k, rank_col="rank")
    except KeyError:
        raise ValueError(f"vec_id {vec_id!r} has no usable embedding") from None


JOBS = ["word2vec_vectors", "word2vec_synonyms", "nearest_words"]
