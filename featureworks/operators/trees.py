"""Decision trees: Spark ML's distributed tree learner, and the fitted tree as a node table.

Spark grows the tree level by level: executors build per-node, per-bin label
histograms of their rows and the driver picks each split from those (small)
histograms, so the training rows never leave the executors.  Rows go left
when ``x[feature] <= threshold`` (continuous) or when the category is in the
left set (categorical).  A split is only made when both children keep rows.

The node table is read back from the saved model: the model is written under
the session's shared checkpoint folder and its ``data`` Parquet files hold
one row per node.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.vectors import dense_when_sized
from featureworks.session import work_dir


def with_feature_vector(
    df: DataFrame,
    num_features: int,
    categorical: dict[int, int] | None = None,
    size: str = "size",
    indices: str = "indices",
    values: str = "feature_values",
    out: str = "features",
) -> DataFrame:
    """Add an ML ``features`` vector (implicit zeros written out), tagging categorical features.

    ``categorical`` maps feature index to its number of categories; those
    features must hold codes 0 .. arity-1.
    """
    vec = array_to_vector(dense_when_sized(size, indices, values))
    if not categorical:
        return df.withColumn(out, vec)
    attrs = []
    for j in range(num_features):
        if j in categorical:
            attrs.append({"type": "nominal", "idx": j, "name": f"f{j}", "vals": [str(float(v)) for v in range(int(categorical[j]))]})
        else:
            attrs.append({"type": "numeric", "idx": j, "name": f"f{j}"})
    groups = {
        "nominal": [{"idx": a["idx"], "name": a["name"], "vals": a["vals"]} for a in attrs if a["type"] == "nominal"],
        "numeric": [{"idx": a["idx"], "name": a["name"]} for a in attrs if a["type"] == "numeric"],
    }
    # An empty JSON array reads back as a number array, not a list of
    # attributes, so empty groups are left out.
    meta = {"ml_attr": {"attrs": {k: v for k, v in groups.items() if v}, "num_attrs": num_features}}
    return df.withColumn(out, vec.alias(out, metadata=meta))


def fit_tree(
    df: DataFrame,
    task: str,
    max_depth: int = 5,
    max_bins: int = 100,
    seed: int = 11,
    features: str = "features",
    label: str = "label",
):
    """Fit a Gini classification tree (``task="classification"``) or a variance regression tree."""
    if task == "classification":
        est = DecisionTreeClassifier(impurity="gini", maxDepth=max_depth, maxBins=max_bins, seed=seed, featuresCol=features, labelCol=label)
    elif task == "regression":
        est = DecisionTreeRegressor(impurity="variance", maxDepth=max_depth, maxBins=max_bins, seed=seed, featuresCol=features, labelCol=label)
    else:
        raise ValueError("task must be 'classification' or 'regression'")
    return est.fit(df)


def predict_tree(df: DataFrame, model, features: str = "features") -> DataFrame:
    """Add ``prediction``: the majority class (or mean label) of the leaf each row reaches."""
    keep = [c for c in df.columns]
    out = model.transform(df)
    return out.select(*keep, "prediction")


def node_table(spark: SparkSession, model, path: str | None = None) -> DataFrame:
    """(node_id, feature, threshold, categories, left, right, prediction) of a fitted tree.

    Leaves have null feature, threshold, left and right.  Continuous splits
    send ``x[feature] <= threshold`` left; categorical splits send the listed
    ``categories`` left.
    """
    folder = path or f"{work_dir(spark, 'tree')}/model"
    model.write().overwrite().save(folder)
    nodes = spark.read.parquet(f"{folder}/data")
    leaf = F.col("leftChild") < 0
    categorical = F.col("split.numCategories") >= 0
    return nodes.select(
        F.col("id").cast("int").alias("node_id"),
        F.when(~leaf, F.col("split.featureIndex")).cast("int").alias("feature"),
        F.when(~leaf & ~categorical, F.element_at("split.leftCategoriesOrThreshold", 1)).alias("threshold"),
        F.when(~leaf & categorical, F.col("split.leftCategoriesOrThreshold")).alias("categories"),
        F.when(~leaf, F.col("leftChild")).cast("int").alias("left"),
        F.when(~leaf, F.col("rightChild")).cast("int").alias("right"),
        F.col("prediction"),
    )
