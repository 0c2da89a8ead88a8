"""Every job runs on the odd table set (nulls, repeated rows and keys), and job-level properties hold."""

from __future__ import annotations

import bisect
import math

import pytest
from pyspark.sql import functions as F

from featureworks.plans import catalog, corpus, examples, scores, trees

# Jobs that fit models many times over; they run in their own tests at sf0.01.
SLOW = {"svm_regularization_sweep", "document_quality_svm"}


# Text files that the table set has no table for: blank, repeated and invalid lines made up for the test.
ODD_FILES = {
    "load_text_files": ("text_files", "file_path=a.txt", "one\n\none\r\n \t\rno break at the end"),
    "load_libsvm_files": ("libsvm_files", "dataset=odd", "1 1:2\n1 1:2\n\nx 1:2\n0 3:nan\n# note\n2"),
}


@pytest.mark.parametrize("name", sorted(set(catalog()) - SLOW))
def test_job_runs_on_odd_tables(spark, odd, tmp_path, name):
    location = odd
    if name in ODD_FILES:
        table, folder, body = ODD_FILES[name]
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "part.txt").write_bytes(body.encode())
        location = {table: str(tmp_path)}
    df = catalog()[name](spark, location)
    assert df.count() >= 0
    assert len(df.columns) > 0


def test_accuracy_and_error_sum_to_one(spark, sf001):
    for r in scores.model_metrics(spark, sf001).collect():
        if r["n"]:
            assert math.isclose(r["accuracy"] + r["error_rate"], 1.0)


def test_standardized_features_have_zero_mean_unit_variance(spark, sf001):
    out = examples.standardize_features(spark, sf001, dataset="house_value")
    stats = out.groupBy("feature").agg(F.avg("value").alias("m"), F.var_samp("value").alias("v")).collect()
    for r in stats:
        assert abs(r["m"]) < 1e-9
        assert r["v"] == 0.0 or math.isclose(r["v"], 1.0, rel_tol=1e-9)


def test_quantile_bins_within_rank_tolerance(spark, sf001):
    bins = examples.feature_quantile_bins(spark, sf001).filter(F.col("dataset") == "house_value").collect()
    dense = examples.densify_examples(spark, sf001).filter(F.col("dataset") == "house_value").collect()
    cols = list(zip(*[r["dense"] for r in dense]))
    n = len(dense)
    for r in bins:
        values = sorted(v for v in cols[r["feature"]] if not math.isnan(v))
        lo = sum(1 for v in values if v < r["value"])
        hi = sum(1 for v in values if v <= r["value"])
        target = r["q"] * len(values) / 100
        assert lo - 0.01 * n <= target <= hi + 0.01 * n + 1


def test_tree_predictions_follow_node_table(spark, sf001):
    rows, model = trees.fit_example_tree(spark, sf001, "sensor_faults", "classification")
    nodes = {r["node_id"]: r for r in trees.node_table(spark, model).collect()}
    scored = trees.predict_tree(rows.select("example_id", "label", "features"), model).collect()
    leaf_rows = {}
    for r in scored:
        x = r["features"].toArray()
        k = 0
        while nodes[k]["left"] is not None:
            k = nodes[k]["left"] if x[nodes[k]["feature"]] <= nodes[k]["threshold"] else nodes[k]["right"]
        assert nodes[k]["prediction"] == r["prediction"]
        leaf_rows.setdefault(k, []).append(r["label"])
    for k, labels in leaf_rows.items():
        counts = {c: labels.count(c) for c in set(labels)}
        best = max(counts.values())
        assert nodes[k]["prediction"] == min(c for c, v in counts.items() if v == best)


def test_regression_leaves_hold_mean_labels(spark, sf001):
    rows, model = trees.fit_example_tree(spark, sf001, "house_value", "regression")
    nodes = {r["node_id"]: r for r in trees.tree_regressor_node_table(spark, sf001).collect()}
    assert {r["node_id"] for r in trees.node_table(spark, model).collect()} == set(nodes)
    leaf_rows = {}
    for r in rows.select("label", "features").collect():
        x = r["features"].toArray()
        k = 0
        while nodes[k]["left"] is not None:
            k = nodes[k]["left"] if x[nodes[k]["feature"]] <= nodes[k]["threshold"] else nodes[k]["right"]
        leaf_rows.setdefault(k, []).append(r["label"])
    for k, labels in leaf_rows.items():
        assert math.isclose(nodes[k]["prediction"], sum(labels) / len(labels), rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("job", [trees.tree_classifier_predictions, trees.tree_regressor_predictions])
def test_predictions_follow_their_saved_node_table(spark, sf001, job):
    scored = job(spark, sf001)
    nodes = {r["node_id"]: r for r in spark.read.parquet(scored.schema["prediction"].metadata["node_table"]).collect()}
    dense = {r["example_id"]: r["dense"] for r in examples.densify_examples(spark, sf001).join(scored.select("example_id"), "example_id").collect()}
    rows = scored.collect()
    assert rows
    for r in rows:
        k = 0
        while nodes[k]["left"] is not None:
            k = nodes[k]["left"] if dense[r["example_id"]][nodes[k]["feature"]] <= nodes[k]["threshold"] else nodes[k]["right"]
        assert nodes[k]["prediction"] == r["prediction"]


def test_quantile_bins_beside_a_long_run_of_zeros(spark, tmp_path):
    stored = [-float(i) for i in range(1, 208)] + [float(i) for i in range(1, 9794)]
    rows = [(i, "d", 1.0, 1, [0], [v]) for i, v in enumerate(stored)] + [(len(stored) + i, "d", 1.0, 1, [], []) for i in range(10600)]
    schema = "example_id long, dataset string, label double, size int, indices array<int>, feature_values array<double>"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/examples.parquet")
    got = [r["value"] for r in examples.feature_quantile_bins(spark, str(tmp_path)).orderBy("q").collect()]
    values = sorted(stored + [0.0] * 10600)
    assert len(got) == 99 and got == sorted(got)
    for q, v in enumerate(got, 1):
        low, high = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
        assert low < high and low - 0.01 * len(values) <= q * len(values) / 100 <= high + 0.01 * len(values)


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_current_lines_merge_into_the_table_in_any_order(spark, sf001, tmp_path, order):
    lines = spark.read.parquet(f"{sf001}/corpus_lines.parquet")
    for part in (0, 1):
        lines.where(F.abs(F.hash("line_id")) % 2 == part).write.parquet(f"{tmp_path}/{part}/corpus_lines.parquet")
    for part in order:
        got = corpus.upsert_current_lines(spark, f"{tmp_path}/{part}", f"{tmp_path}/current")
    want = corpus.upsert_current_lines(spark, sf001)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
