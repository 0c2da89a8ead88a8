"""Metrics, running totals, linear models, Naive Bayes, trees and nearest neighbours on small rows."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureworks.operators.bayes import fit_multinomial_nb, model_table, predict_multinomial_nb
from featureworks.operators.metrics import area_under_roc, evaluate, roc_curve
from featureworks.operators.ordered import running_totals, with_block
from featureworks.operators.trees import fit_tree, node_table, predict_tree, with_feature_vector
from featureworks.operators.word_vectors import nearest, training_partitions
from featureworks.plans import bayes


def test_accuracy_error_mse(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0), (0.0, 0.0), (3.0, 1.0), (None, 1.0)], "prediction double, label double")
    r = evaluate(df).first()
    assert (r["n"], r["accuracy"], r["error_rate"], r["mse"]) == (4, 0.5, 0.5, 1.25)


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(1, 0.9, 1.0), (1, 0.5, 1.0), (1, 0.5, 0.0), (1, 0.1, 0.0)], "g int, score double, label double")
    assert area_under_roc(df, "g").first()["auc"] == 0.875


def test_auc_null_for_one_class_or_other_labels(spark):
    df = spark.createDataFrame([(1, 0.2, 1.0), (1, 0.4, 1.0), (2, 0.1, 0.0), (2, 0.3, 2.0)], "g int, score double, label double")
    got = {r["g"]: r["auc"] for r in area_under_roc(df, "g").collect()}
    assert got == {1: None, 2: None}


def test_auc_unchanged_by_increasing_map(spark):
    rows = [(1, float((i * 37) % 11), float(i % 3 == 0)) for i in range(60)]
    df = spark.createDataFrame(rows, "g int, score double, label double")
    a = area_under_roc(df, "g").first()["auc"]
    b = area_under_roc(df.withColumn("score", F.exp("score") * 3 + 1), "g").first()["auc"]
    assert math.isclose(a, b, rel_tol=1e-12)


def test_running_totals_exact_with_few_blocks(spark):
    rows = [(g, float(k), k % 5 + g) for g in (1, 2) for k in range(97)]
    df = spark.createDataFrame(rows, "g int, s double, v int")
    got = {(r["g"], r["s"]): r["v_below"] for r in running_totals(df, "g", "s", ["v"], blocks=4).collect()}
    for g in (1, 2):
        acc = 0
        for k in range(97):
            assert got[(g, float(k))] == acc
            acc += k % 5 + g


def test_block_search_matches_counting(spark):
    import bisect
    import random

    rnd = random.Random(5)
    rows = []
    for n_edges in (0, 1, 2, 3, 7, 8, 9, 500, 999):
        edges = sorted(rnd.sample(range(-2000, 2000), n_edges))
        keys = [None, -5000.0, 5000.0] + [float(e) for e in edges[:5]] + [rnd.uniform(-2100, 2100) for _ in range(20)]
        rows += [(n_edges, [float(e) for e in edges], k) for k in keys]
    df = spark.createDataFrame(rows, "n int, edges array<double>, k double")
    for r in with_block(df, "edges", "k", "b", blocks=1000).collect():
        want = 0 if r["k"] is None else bisect.bisect_left(r["edges"], r["k"])
        assert r["b"] == want, (r["n"], r["k"])


def test_roc_curve_endpoints(spark):
    df = spark.createDataFrame([(1, 0.9, 1.0), (1, 0.5, 1.0), (1, 0.5, 0.0), (1, 0.1, 0.0)], "g int, score double, label double")
    pts = {r["threshold"]: (r["fpr"], r["tpr"]) for r in roc_curve(df, "g").collect()}
    assert pts[None] == (0.0, 0.0) and pts[0.1] == (1.0, 1.0) and pts[0.5] == (0.5, 1.0) and pts[0.9] == (0.0, 0.5)


def _svm_rows(spark):
    return spark.createDataFrame([(1.0, 2, [0], [2.0]), (0.0, 2, [1], [1.0])], "label double, size int, indices array<int>, feature_values array<double>")


@pytest.mark.parametrize("labels", [(0.0, 0.0, 1.0), (3.0, 3.0, 7.0)])
def test_naive_bayes_priors_thetas_and_labels(spark, labels):
    ids = spark.createDataFrame([(1, labels[0]), (2, labels[1]), (3, labels[2])], "id int, label double")
    entries = spark.createDataFrame([(1, 0, 2.0), (2, 0, 1.0), (2, 1, 1.0), (3, 1, 3.0)], "id int, feature int, value double")
    model = fit_multinomial_nb(entries, ids, num_features=2)
    assert np.allclose(np.exp(model.log_prior), [0.6, 0.4])
    theta = {(r["label"], r["feature"]): math.exp(r["log_theta"]) for r in model_table(model).collect()}
    assert math.isclose(theta[(labels[0], 0)], 2 / 3) and math.isclose(theta[(labels[2], 1)], 0.8)
    pred = {r["id"]: r["prediction"] for r in predict_multinomial_nb(entries, ids, model).collect()}
    assert pred == {1: labels[0], 2: labels[1], 3: labels[2]}


def _tree_rows(spark, labels):
    rows = [(i, float(y), 1, [0], [float(x)]) for i, (x, y) in enumerate(zip([1, 2, 3, 4], labels))]
    df = spark.createDataFrame(rows, "id int, label double, size int, indices array<int>, feature_values array<double>")
    return with_feature_vector(df, 1)


def test_tree_classifier_splits_midway(spark):
    df = _tree_rows(spark, [0, 0, 1, 1])
    model = fit_tree(df, "classification")
    nodes = node_table(spark, model).orderBy("node_id").collect()
    assert len(nodes) == 3 and nodes[0]["threshold"] == 2.5
    assert [r["prediction"] for r in predict_tree(df, model).orderBy("id").collect()] == [0.0, 0.0, 1.0, 1.0]


def test_tree_regressor_leaf_means(spark):
    df = _tree_rows(spark, [1, 3, 10, 12])
    model = fit_tree(df, "regression", max_depth=1)
    nodes = node_table(spark, model).orderBy("node_id").collect()
    assert nodes[0]["threshold"] == 2.5
    assert sorted(r["prediction"] for r in nodes if r["left"] is None) == [2.0, 11.0]


def test_tree_categorical_split(spark):
    rows = [(i, float(y), 1, [0], [float(x)]) for i, (x, y) in enumerate([(0, 0), (1, 1), (2, 0)])]
    df = spark.createDataFrame(rows, "id int, label double, size int, indices array<int>, feature_values array<double>")
    df = with_feature_vector(df, 1, {0: 3})
    model = fit_tree(df, "classification")
    root = node_table(spark, model).orderBy("node_id").first()
    assert root["categories"] is not None and sorted(root["categories"]) in ([0.0, 2.0], [1.0])


def test_nearest_excludes_query_and_breaks_ties(spark):
    df = spark.createDataFrame([("q", [1.0, 0.0]), ("a", [2.0, 0.0]), ("b", [1.0, 1.0]), ("c", [0.0, 1.0])], "word string, v array<double>")
    got = [(r["word"], round(r["similarity"], 6)) for r in nearest(df, "word", "v", "q", 2).collect()]
    assert got == [("a", 1.0), ("b", 0.707107)]
    with pytest.raises(KeyError):
        nearest(df, "word", "v", "zzz", 2)


def test_word_vector_copies_stay_in_proportion_to_the_corpus():
    assert training_partitions(0, 0) == 1
    assert training_partitions(1_250_000, 25_000) == 5
    for n_tokens in (10**7, 10**8, 10**9):
        copied = training_partitions(n_tokens, 60_000) * 60_000
        assert copied <= max(n_tokens / 50, 16 * 60_000)
        copied_bytes, text_bytes = copied * 2 * 100 * 4, n_tokens * 6  # two vectors of 100 floats a word
        assert copied_bytes <= max(text_bytes, 16 * 60_000 * 800)


@pytest.fixture
def topic_lines(spark, tmp_path):
    """Location of 40 lines made up for the test, every other one about topic 1, all labeled."""
    lines = spark.range(40).selectExpr("id AS line_id", "concat(if(id % 2 = 1, 'one one ', 'two '), id) AS text")
    labels = spark.range(40).selectExpr("id AS line_id", "'x' AS annotator", "CAST(id % 2 AS DOUBLE) AS label", "timestamp'2024-01-01' AS labeled_at")
    location = {"corpus_lines": str(tmp_path / "lines"), "line_labels": str(tmp_path / "labels")}
    lines.write.parquet(location["corpus_lines"])
    labels.write.parquet(location["line_labels"])
    return location


def test_topic_model_sums_terms_without_joins(spark, topic_lines):
    model = bayes.naive_bayes_model(spark, topic_lines)
    assert "Join" not in model._jdf.queryExecution().executedPlan().toString()
    sums = {(r["label"], r["count_sum"]) for r in model.collect() if r["count_sum"] > 1}
    assert {label for label, _ in sums} == {0.0, 1.0}


def test_topic_predictions_join_no_terms_by_line(spark, topic_lines):
    found = bayes.naive_bayes_predictions(spark, topic_lines)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\w+Join ", plan)) <= 2  # terms with the model, and lines with their scores
    rows = found.collect()
    assert rows and all(r["prediction"] == r["label"] == r["line_id"] % 2 for r in rows)
