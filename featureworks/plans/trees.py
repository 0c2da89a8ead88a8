"""Decision-tree jobs on stored examples and on parsed LIBSVM lines.

Every job fits on one dataset's rows with a label and no NaN value (absent
entries read as 0), depth at most 5 and at most 100 candidate thresholds per
feature, and returns predictions, a node table or a one-row training report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.vectors import has_nan
from featureworks.operators.metrics import evaluate
from featureworks.operators.trees import fit_tree, node_table, predict_tree, with_feature_vector
from featureworks.plans.examples import distinct_examples
from featureworks.plans.ingest import libsvm_examples
from featureworks.session import work_dir
from featureworks.sources.tables import Location, read_table


def _width(spark: SparkSession, location: Location, dataset: str) -> int:
    row = read_table(spark, location, "datasets").filter(F.col("dataset") == dataset).first()
    if row is None:
        raise ValueError(f"unknown dataset {dataset!r}")
    return int(row["num_features"])


def _categorical(spark: SparkSession, location: Location, dataset: str) -> dict[int, int]:
    cat = read_table(spark, location, "feature_catalog").filter(
        (F.col("dataset") == dataset) & (F.col("kind") == "categorical") & F.col("arity").isNotNull()
    )
    return {int(r["feature_index"]): int(r["arity"]) for r in cat.select("feature_index", "arity").distinct().collect()}


def _training_rows(rows: DataFrame, dataset: str, key: str) -> DataFrame:
    picked = rows.filter(F.col("dataset") == dataset).dropDuplicates([key])
    return picked.filter(F.col("label").isNotNull() & ~has_nan("feature_values"))


def fit_example_tree(
    spark: SparkSession, location: Location, dataset: str, task: str, categorical: dict[int, int] | None = None, max_depth: int = 5, max_bins: int = 100
):
    """(rows with features, fitted model) for one dataset of stored examples."""
    rows = _training_rows(distinct_examples(spark, location), dataset, "example_id")
    rows = with_feature_vector(rows, _width(spark, location, dataset), categorical)
    return rows, fit_tree(rows, task, max_depth, max_bins)


def _predictions(spark: SparkSession, location: Location, dataset: str, task: str) -> DataFrame:
    """Predictions for the dataset's rows; the model's node table is saved, and named in the prediction column's metadata."""
    rows, model = fit_example_tree(spark, location, dataset, task)
    nodes = f"{work_dir(spark, 'tree')}/nodes"
    node_table(spark, model).write.parquet(nodes)
    scored = predict_tree(rows.select("example_id", "label", "features"), model)
    return scored.select("example_id", "label", F.col("prediction").alias("prediction", metadata={"node_table": nodes}))


def tree_classifier_predictions(spark: SparkSession, location: Location, dataset: str = "sensor_faults") -> DataFrame:
    """(example_id, label, prediction) of a Gini tree (depth 5, 100 bins) fitted on the dataset's examples.

    ``schema["prediction"].metadata["node_table"]`` is the path of the tree's node table.
    """
    return _predictions(spark, location, dataset, "classification")


def tree_regressor_predictions(spark: SparkSession, location: Location, dataset: str = "house_value") -> DataFrame:
    """(example_id, label, prediction) of a variance tree (depth 5, 100 bins) fitted on the dataset's examples.

    ``schema["prediction"].metadata["node_table"]`` is the path of the tree's node table.
    """
    return _predictions(spark, location, dataset, "regression")


def tree_node_table(spark: SparkSession, location: Location, dataset: str = "sensor_faults", task: str = "classification") -> DataFrame:
    """(node_id, feature, threshold, categories, left, right, prediction) of the fitted tree."""
    _, model = fit_example_tree(spark, location, dataset, task)
    return node_table(spark, model)


def tree_regressor_node_table(spark: SparkSession, location: Location, dataset: str = "house_value") -> DataFrame:
    """(node_id, feature, threshold, categories, left, right, prediction) of the variance tree on a regression dataset.

    Leaves predict the mean label of their training rows, so the splits of a
    regression tree can be checked the same way as a classifier's.
    """
    return tree_node_table(spark, location, dataset, "regression")


def _report(spark: SparkSession, rows: DataFrame, model, task: str, dataset: str) -> DataFrame:
    scored = predict_tree(rows.select("label", "features"), model)
    m = evaluate(scored).first()
    metric = m["error_rate"] if task == "classification" else m["mse"]
    name = "error_rate" if task == "classification" else "mse"
    return spark.createDataFrame(
        [(dataset, int(m["n"]), metric, int(model.numNodes), int(model.depth), model.toDebugString)],
        f"dataset string, n bigint, {name} double, num_nodes int, depth int, tree string",
    )


def _libsvm_tree(spark: SparkSession, location: Location, dataset: str, task: str):
    rows = _training_rows(libsvm_examples(spark, location), dataset, "record_id")
    rows = with_feature_vector(rows, _width(spark, location, dataset))
    return rows, fit_tree(rows, task)


def tree_classifier_training_error(spark: SparkSession, location: Location, dataset: str = "sensor_faults") -> DataFrame:
    """(dataset, n, error_rate, num_nodes, depth, tree): Gini tree on parsed LIBSVM lines, scored on its training lines."""
    rows, model = _libsvm_tree(spark, location, dataset, "classification")
    return _report(spark, rows, model, "classification", dataset)


def tree_regressor_training_mse(spark: SparkSession, location: Location, dataset: str = "house_value") -> DataFrame:
    """(dataset, n, mse, num_nodes, depth, tree): variance tree on parsed LIBSVM lines, scored on its training lines."""
    rows, model = _libsvm_tree(spark, location, dataset, "regression")
    return _report(spark, rows, model, "regression", dataset)


def tree_categorical_classifier(spark: SparkSession, location: Location, dataset: str = "sensor_faults") -> DataFrame:
    """(dataset, n, error_rate, num_nodes, depth, tree): Gini tree with catalog-declared categorical features."""
    cats = _categorical(spark, location, dataset)
    rows, model = fit_example_tree(spark, location, dataset, "classification", cats)
    return _report(spark, rows, model, "classification", dataset)


JOBS = [
    "tree_classifier_predictions",
    "tree_regressor_predictions",
    "tree_node_table",
    "tree_regressor_node_table",
    "tree_classifier_training_error",
    "tree_regressor_training_mse",
    "tree_categorical_classifier",
]
