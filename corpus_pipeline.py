"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables), works on everything the stage before it
kept, and returns the documents it keeps (the last one: their places in training
sequences).  ``run`` writes each stage's result to the shared checkpoint folder
and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.llm import decontamination, jaccard_join, jobs, line_dedup, packing, toxicity
from featureworks.session import materialize, work_dir
from featureworks.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents with a toxic sentence, by a model fitted to the labelled documents."""
    model = toxicity.fit_sentence_model(docs, read_table(spark, tables, "labels"))
    return toxicity.score_toxicity(docs, model).where("predicted = 0").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut lines that resemble an earlier line; documents of which nothing is left go."""
    cut = line_dedup.remove_repeated_lines(docs)
    kept = cut.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    classes = materialize(jaccard_join.near_duplicates(docs))
    later = classes.where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    leaks = decontamination.contaminated_documents(docs, read_table(spark, tables, "benchmark"))
    return docs.join(materialize(leaks.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_path(), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs, folder = read_table(spark, tables, "documents"), work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
