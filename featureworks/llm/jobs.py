"""Jobs over whole tables of training data: each is a function of (spark, tables) returning a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm import byte_language, decontamination, jaccard_join, line_dedup, packing, secrets, substring_dedup, toxicity
from featureworks.sources.tables import Location, read_table

TOKENIZER = "word_bpe_49k.json"  # in the folder named by TOKENIZER_DIR
SEQUENCE_TOKENS = 2048


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_documents(spark: SparkSession, tables: Location) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables, "documents"), tokenizer_path(), SEQUENCE_TOKENS)


def near_duplicate_documents(spark: SparkSession, tables: Location) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return jaccard_join.near_duplicates(read_table(spark, tables, "documents"))


def held_out() -> Column:
    """A fifth of all documents, chosen by a checksum of doc_id, is kept from training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0


def toxicity_scores(spark: SparkSession, tables: Location) -> DataFrame:
    """Toxicity score of every document, from a model fitted outside the held-out fifth."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").where(~held_out())
    scored = toxicity.score_toxicity(documents, toxicity.fit_sentence_model(documents, labels))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted", "toxic_sentences")


def document_secrets(spark: SparkSession, tables: Location) -> DataFrame:
    """Secrets in every document, with a random-string model fitted to the corpus."""
    documents = read_table(spark, tables, "documents")
    ratios = secrets.fit_ratios(secrets.labelled_samples(documents))
    return secrets.secret_report(secrets.find_secrets(documents, ratios))


def deduplicated_lines(spark: SparkSession, tables: Location) -> DataFrame:
    """Every document without the lines that an earlier line resembles."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(documents)


def benchmark_leaks(spark: SparkSession, tables: Location) -> DataFrame:
    """Documents that hold benchmark passages, and which."""
    return decontamination.contaminated_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def deduplicated_passages(spark: SparkSession, tables: Location) -> DataFrame:
    """Word counts and a digest of every document after removing passages that an earlier one holds."""
    cleaned = substring_dedup.remove_repeated_passages(read_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables: Location) -> DataFrame:
    """Language of every document, from a byte network fitted outside the held-out fifth."""
    documents = read_table(spark, tables, "documents")
    network = byte_language.fit_byte_network(documents.where(~held_out()))
    identified = byte_language.identify_language(documents.select("doc_id", "text"), network)
    return identified.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
