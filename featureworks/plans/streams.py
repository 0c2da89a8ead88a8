"""Streaming jobs over the stored tables: each consumes its table as a file stream to the end
and returns the table the stream maintains.  Checkpoints and output tables live
in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureworks.operators.linear import fit_svm
from featureworks.plans.svm import _num_features, example_split
from featureworks.session import work_dir
from featureworks.sources.tables import Location
from featureworks.streaming.jobs import (
    current_lines_stream,
    document_frequency_stream,
    ingest_libsvm_stream,
    line_match_counts_stream,
    model_metrics_stream,
    svm_scoring_stream,
)


def stream_line_match_counts(spark: SparkSession, location: Location) -> DataFrame:
    """(needle, n_matching, n_rows): running line counts for 'a' and 'b' as corpus lines stream in."""
    return line_match_counts_stream(spark, location, work_dir(spark, "stream_line_match_counts"))


def stream_document_frequency(spark: SparkSession, location: Location) -> DataFrame:
    """(bucket, df, idf): hashed-term document frequencies maintained as corpus lines stream in."""
    return document_frequency_stream(spark, location, work_dir(spark, "stream_document_frequency"))


def stream_model_metrics(spark: SparkSession, location: Location) -> DataFrame:
    """(model_name, n, accuracy, mse): per-model metrics kept current as scores stream in."""
    return model_metrics_stream(spark, location, work_dir(spark, "stream_model_metrics"))


def stream_ingest_libsvm_restart(spark: SparkSession, location: Location, output: str | None = None) -> DataFrame:
    """(record_id, dataset, label, size, indices, feature_values): LIBSVM lines ingested as a restartable stream.

    Running it again with the same ``output`` resumes from the checkpoint:
    consumed input is not re-read and replayed batches overwrite their own output.
    """
    return ingest_libsvm_stream(spark, location, output or work_dir(spark, "stream_ingest_libsvm"))


def stream_upsert_current_lines(spark: SparkSession, location: Location) -> DataFrame:
    """(file_path, line_no, line_id, text, file_modified_at): the current-lines merge kept as corpus lines stream in."""
    return current_lines_stream(spark, location, work_dir(spark, "stream_upsert_current_lines"))


def stream_svm_scoring(spark: SparkSession, location: Location, dataset: str = "spam_terms") -> DataFrame:
    """(example_id, label, score, prediction): examples scored by fixed SVM weights as they stream in.

    The weights are fitted once, before the stream starts, on the dataset's
    training split (100 steps, L2 penalty 1.0).
    """
    train, _ = example_split(spark, location, dataset)
    weights = fit_svm(train, _num_features(spark, location, dataset), 100, 1.0, 1.0, "l2")
    return svm_scoring_stream(spark, location, work_dir(spark, "stream_svm_scoring"), weights, dataset)


JOBS = [
    "stream_upsert_current_lines",
    "stream_line_match_counts",
    "stream_document_frequency",
    "stream_model_metrics",
    "stream_ingest_libsvm_restart",
    "stream_svm_scoring",
]
