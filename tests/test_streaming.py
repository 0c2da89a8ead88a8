"""Streaming jobs over tables split into several files: results equal the batch jobs, restarts lose and duplicate nothing."""

from __future__ import annotations

import os
import tempfile

import pytest

from featureworks.plans import corpus, scores
from featureworks.streaming.jobs import (
    current_lines_stream,
    document_frequency_stream,
    line_match_counts_stream,
    model_metrics_stream,
)


def _split_table(spark, src_folder, name, parts, dest, redeliver=True):
    """Write table ``name`` as ``parts`` files in stored order, optionally re-delivering some rows later."""
    df = spark.read.parquet(f"{src_folder}/{name}.parquet")
    rows = df.collect()
    step = -(-len(rows) // parts)
    folder = f"{dest}/{name}"
    for i in range(parts):
        chunk = rows[i * step : (i + 1) * step]
        if redeliver and i == parts - 1:
            chunk = chunk + rows[:5]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
    return folder


@pytest.fixture(scope="module")
def split_tables(spark, sf001):
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {name: f"{sf001}/{name}.parquet" for name in ("datasets",)}
    for name in ("corpus_lines", "scores", "examples"):
        tables[name] = _split_table(spark, sf001, name, 3, dest)
    # LIBSVM record ids are unique in the source, so no row is delivered twice.
    tables["libsvm_lines"] = _split_table(spark, sf001, "libsvm_lines", 3, dest, redeliver=False)
    return tables


def _flat(spark, tables, name, dest):
    """Copy the part files into one folder so the file stream sees them as separate arrivals."""
    out = f"{dest}/{name}_flat"
    os.makedirs(out, exist_ok=True)
    i = 0
    for part in sorted(os.listdir(tables[name])):
        for f in sorted(os.listdir(f"{tables[name]}/{part}")):
            if f.endswith(".parquet"):
                os.link(f"{tables[name]}/{part}/{f}", f"{out}/{i:03d}.parquet")
                i += 1
    return out


def test_stream_line_counts_equal_batch(spark, sf001, split_tables):
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loc = dict(split_tables, corpus_lines=_flat(spark, split_tables, "corpus_lines", dest))
    got = {r["needle"]: (r["n_matching"], r["n_rows"]) for r in line_match_counts_stream(spark, loc, f"{dest}/out", max_files_per_trigger=1).collect()}
    want = {r["needle"]: (r["n_matching"], r["n_rows"]) for r in corpus.line_match_counts(spark, sf001).collect()}
    assert got == want


def test_stream_document_frequency_equal_batch(spark, sf001, split_tables):
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loc = dict(split_tables, corpus_lines=_flat(spark, split_tables, "corpus_lines", dest))
    got = document_frequency_stream(spark, loc, f"{dest}/out", max_files_per_trigger=1)
    want = corpus.idf_weights(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_stream_model_metrics_equal_batch(spark, sf001, split_tables):
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loc = dict(split_tables, scores=_flat(spark, split_tables, "scores", dest))
    got = {r["model_name"]: (r["n"], r["accuracy"], r["mse"]) for r in model_metrics_stream(spark, loc, f"{dest}/out", max_files_per_trigger=1).collect()}
    batch = scores.model_metrics(spark, sf001).collect()
    want = {r["model_name"]: (r["n"], r["accuracy"], r["mse"]) for r in batch}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        for a, b in zip(got[k][1:], want[k][1:]):
            assert (a is None and b is None) or abs(a - b) < 1e-12


def test_stream_current_lines_equal_batch_in_any_order(spark, sf001, split_tables):
    want = corpus.upsert_current_lines(spark, sf001)
    dest = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    flat = _flat(spark, split_tables, "corpus_lines", dest)
    got = current_lines_stream(spark, dict(split_tables, corpus_lines=flat), f"{dest}/out", max_files_per_trigger=1)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    # The same files arriving newest-part first give the same table.
    backwards = f"{dest}/backwards"
    os.makedirs(backwards)
    names = sorted(f for f in os.listdir(flat) if f.endswith(".parquet"))
    for i, f in enumerate(reversed(names)):
        os.link(f"{flat}/{f}", f"{backwards}/{i:03d}.parquet")
    again = current_lines_stream(spark, dict(split_tables, corpus_lines=backwards), f"{dest}/out2", max_files_per_trigger=1)
    assert again.count() == want.count()
    assert again.exceptAll(want).count() == 0
