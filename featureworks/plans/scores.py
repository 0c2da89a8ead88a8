"""Jobs over the model-score table: per-model accuracy, error, MSE, confusion counts and ROC.

A model may score the same example more than once.  Every job first keeps,
per (model_name, example_id), the latest score -- ties to the larger score,
nulls last -- so exact repeats and superseded scores count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.time import utc_week
from featureworks.operators.calibration import isotonic_shares
from featureworks.operators.metrics import (
    approx_area_under_roc,
    area_under_roc,
    best_f1_threshold,
    binary_score_counts,
    confusion_counts,
    distribution_distance,
    evaluate,
    paired_outcomes,
    roc_curve,
)
from featureworks.session import materialize
from featureworks.sources.tables import Location, read_table


def latest_scores(scores: DataFrame) -> DataFrame:
    """One row per (model_name, example_id): the latest scored_at, then the larger non-null score."""
    best = scores.groupBy("model_name", "example_id").agg(
        F.max(F.struct("scored_at", "score", "prediction", "label")).alias("s")
    )
    return best.select("model_name", "example_id", "s.score", "s.prediction", "s.label", "s.scored_at")


def _latest(spark: SparkSession, location: Location) -> DataFrame:
    return latest_scores(read_table(spark, location, "scores"))


def model_metrics(spark: SparkSession, location: Location) -> DataFrame:
    """(model_name, n, accuracy, error_rate, mse) over each model's latest scores."""
    return evaluate(_latest(spark, location), ["model_name"])


def accuracy_by_model(spark: SparkSession, location: Location) -> DataFrame:
    """(model_name, n, accuracy): share of correct predictions per model."""
    return model_metrics(spark, location).select("model_name", "n", "accuracy")


def error_rate_by_model(spark: SparkSession, location: Location) -> DataFrame:
    """(model_name, n, error_rate): share of wrong predictions per model."""
    return model_metrics(spark, location).select("model_name", "n", "error_rate")


def mse_by_model(spark: SparkSession, location: Location) -> DataFrame:
    """(model_name, n, mse): mean squared error between prediction and label per model."""
    return model_metrics(spark, location).select("model_name", "n", "mse")


def confusion_counts_by_model(spark: SparkSession, location: Location) -> DataFrame:
    """(model_name, label, prediction, n) per model."""
    return confusion_counts(_latest(spark, location), ["model_name"])


def roc_auc_by_model(spark: SparkSession, location: Location) -> DataFrame:
    """(model_name, n_pos, n_neg, auc): exact ROC AUC of each binary model's raw scores."""
    return area_under_roc(_latest(spark, location), "model_name")


def roc_curve_points(spark: SparkSession, location: Location) -> DataFrame:
    """(model_name, threshold, fpr, tpr): every point of each binary model's ROC curve."""
    return roc_curve(_latest(spark, location), "model_name")


def approx_roc_auc(spark: SparkSession, location: Location, bins: int = 1000) -> DataFrame:
    """(model_name, auc): ROC AUC estimated from at most ``bins`` equal-count score bins."""
    return approx_area_under_roc(_latest(spark, location), "model_name", bins=bins).select("model_name", "auc")


def model_report(spark: SparkSession, location: Location) -> DataFrame:
    """(model_name, n, accuracy, error_rate, mse, auc): one evaluation row per model."""
    latest = _latest(spark, location)
    auc = area_under_roc(latest, "model_name").select("model_name", "auc")
    return evaluate(latest, ["model_name"]).join(auc, "model_name", "left")


def calibrate_model_scores(spark: SparkSession, location: Location) -> DataFrame:
    """(model_name, score, n, probability): each binary model's scores as probabilities that never decrease with the score."""
    counts = binary_score_counts(_latest(spark, location)).withColumn("n", F.col("pos") + F.col("neg"))
    shares = isotonic_shares(counts.select("model_name", "score", "n", "pos"), "model_name", "score")
    return shares.withColumnRenamed("share", "probability")


def choose_threshold_by_model(spark: SparkSession, location: Location) -> DataFrame:
    """(model_name, threshold, precision, recall, f1): the score threshold with the best F1 of each binary model."""
    return best_f1_threshold(binary_score_counts(_latest(spark, location)))


def compare_models(spark: SparkSession, location: Location) -> DataFrame:
    """(model_a, model_b, n, only_a, only_b, statistic): McNemar's test of every two models on the examples both scored."""
    rows = _latest(spark, location).where("prediction is not null and label is not null")
    pairs = paired_outcomes(rows.select("model_name", "example_id", (F.col("prediction") == F.col("label")).alias("right")))
    apart = F.col("only_a") + F.col("only_b")
    statistic = F.when(apart > 0, F.pow((F.col("only_a") - F.col("only_b")).cast("double"), 2.0) / apart)
    return pairs.withColumnsRenamed({"model_name_a": "model_a", "model_name_b": "model_b"}).withColumn("statistic", statistic)


def score_drift_by_week(spark: SparkSession, location: Location) -> DataFrame:
    """(model_name, week, n, distance): how far each week's scores are from those of the model's first week (Kolmogorov-Smirnov)."""
    rows = read_table(spark, location, "scores").distinct().where(F.col("score").isNotNull() & ~F.isnan("score"))
    counts = materialize(rows.groupBy("model_name", utc_week("scored_at").alias("week"), "score").agg(F.count(F.lit(1)).alias("n")))
    weeks = counts.groupBy("model_name", "week").agg(F.sum("n").alias("total"))
    first = weeks.groupBy("model_name").agg(F.min("week").alias("week"))
    base = counts.join(first, ["model_name", "week"]).select("model_name", "score", F.lit(0).cast("long").alias("n"), F.col("n").alias("base"))
    both = counts.withColumn("base", F.lit(0).cast("long")).unionByName(base.join(weeks.select("model_name", "week"), "model_name"))
    both = both.groupBy(F.struct("model_name", "week").alias("g"), "score").agg(F.sum("n").alias("n"), F.sum("base").alias("base"))
    distance = distribution_distance(both, "g", "score", "n", "base").select("g.model_name", "g.week", "distance")
    return weeks.join(distance, ["model_name", "week"]).select("model_name", "week", F.col("total").alias("n"), "distance")


JOBS = [
    "accuracy_by_model",
    "error_rate_by_model",
    "mse_by_model",
    "confusion_counts_by_model",
    "roc_auc_by_model",
    "roc_curve_points",
    "approx_roc_auc",
    "model_report",
    "calibrate_model_scores",
    "choose_threshold_by_model",
    "compare_models",
    "score_drift_by_week",
]
