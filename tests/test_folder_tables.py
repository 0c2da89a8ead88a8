"""Streams over tables kept as folders, and stored values that equality treats alike."""

from __future__ import annotations

import math

from featureworks.plans import examples, streams
from featureworks.plans.corpus import line_match_counts


def test_stream_reads_a_folder_given_by_uri(spark, sf001, tmp_path):
    path = f"file://{tmp_path}/corpus_lines.parquet"
    spark.read.parquet(f"{sf001}/corpus_lines.parquet").repartition(3).write.parquet(path)
    tables = {"corpus_lines": path}
    streamed = sorted(map(tuple, streams.stream_line_match_counts(spark, tables).collect()))
    assert streamed == sorted(map(tuple, line_match_counts(spark, tables).collect()))


def test_dense_examples_keep_negative_zero(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/examples.parquet").dropDuplicates(["example_id"]).collect()
    want = {(r["example_id"], i) for r in stored for i, v in zip(r["indices"], r["feature_values"]) if v == 0 and math.copysign(1, v) < 0}
    dense = examples.densify_examples(spark, sf001).collect()
    found = {(r["example_id"], i) for r in dense for i, v in enumerate(r["dense"]) if v == 0 and math.copysign(1, v) < 0}
    assert want and found == want
