"""Evaluation metrics: accuracy, error rate, mean squared error, confusion counts and ROC.

All metrics are aggregates over (prediction, label) or (score, label)
columns.  Per-group metrics use map-side-combined ``groupBy`` aggregates, so
a model holding most of the rows is still reduced in parallel.  ROC work
first collapses rows to distinct scores (ties merge for free), then uses
block-wise running totals (``operators.ordered``) instead of one window per
model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureworks.operators.joins import join_null_safe
from featureworks.operators.ordered import quantile_edges, running_totals, with_block
from featureworks.session import materialize


def _valid(prediction: str, label: str) -> Column:
    return F.col(prediction).isNotNull() & F.col(label).isNotNull()


def classification_aggs(prediction: str = "prediction", label: str = "label") -> list[Column]:
    """n, accuracy, error_rate and mse over rows where both columns are set (null metrics when n = 0)."""
    ok = _valid(prediction, label)
    n = F.count_if(ok)
    right = F.count_if(ok & (F.col(prediction) == F.col(label)))
    sq = F.sum(F.when(ok, F.pow(F.col(prediction) - F.col(label), 2.0)))
    return [
        n.cast("bigint").alias("n"),
        F.when(n > 0, right / n).alias("accuracy"),
        F.when(n > 0, (n - right) / n).alias("error_rate"),
        F.when(n > 0, sq / n).alias("mse"),
    ]


def evaluate(df: DataFrame, by: Sequence[str] = (), prediction: str = "prediction", label: str = "label") -> DataFrame:
    """(by..., n, accuracy, error_rate, mse) in one pass."""
    aggs = classification_aggs(prediction, label)
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def accuracy(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """(accuracy, n): share of rows whose prediction equals the label."""
    return evaluate(df, (), prediction, label).select("accuracy", "n")


def error_rate(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """(error_rate, n): share of rows whose prediction differs from the label."""
    return evaluate(df, (), prediction, label).select("error_rate", "n")


def mean_squared_error(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """(mse, n): mean of (prediction - label)^2."""
    return evaluate(df, (), prediction, label).select("mse", "n")


def confusion_counts(df: DataFrame, by: Sequence[str] = (), prediction: str = "prediction", label: str = "label") -> DataFrame:
    """(by..., label, prediction, n) over rows where both are set."""
    valid = df.filter(_valid(prediction, label))
    return valid.groupBy(*by, label, prediction).agg(F.count(F.lit(1)).alias("n")).select(*by, label, prediction, "n")


def _score_counts(df: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """(group, score, pos, neg, n_valid) per distinct (group, score), rows with a null score or label included.

    ``n_valid`` counts rows with both set.  Every other ROC table (class
    totals, the group list, running totals) is derived from this one
    aggregate, which the exact ROC operators materialize once, so the input is
    read and shuffled a single time however many passes the running totals make.
    """
    has = F.col(score).isNotNull() & F.col(label).isNotNull()
    return df.groupBy(group, score).agg(
        F.count_if(has & (F.col(label) == 1.0)).alias("pos"),
        F.count_if(has & (F.col(label) == 0.0)).alias("neg"),
        F.count_if(has).alias("n_valid"),
    )


def _scored(counts: DataFrame, group: str, score: str) -> DataFrame:
    """(group, score, pos, neg) for scores with at least one labelled row."""
    return counts.filter(F.col("n_valid") > 0).select(group, score, "pos", "neg")


def _class_totals(counts: DataFrame, group: str) -> DataFrame:
    """(group, n_pos, n_neg, binary) for every group: class sizes, and whether every label is 0 or 1."""
    return counts.groupBy(group).agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        (F.sum("n_valid") == F.sum("pos") + F.sum("neg")).alias("binary"),
    )


def area_under_roc(df: DataFrame, group: str = "model_name", score: str = "score", label: str = "label") -> DataFrame:
    """(group, n_pos, n_neg, auc): exact ROC AUC per group, ties counting half.

    auc = sum over distinct scores s of pos(s) * (negatives below s + neg(s) / 2) / (n_pos * n_neg);
    null when a class is empty or any label is not 0 or 1.  Every group present
    in ``df`` gets a row.
    """
    counts = materialize(_score_counts(df, group, score, label))
    ranked = running_totals(_scored(counts, group, score), group, score, ["neg"])
    area = ranked.groupBy(group).agg(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_area"))
    return _finish_auc(_class_totals(counts, group), group, area)


def _finish_auc(totals: DataFrame, group: str, area: DataFrame) -> DataFrame:
    out = join_null_safe(totals, area, [group], "left")
    defined = (F.col("n_pos") > 0) & (F.col("n_neg") > 0) & F.col("binary")
    return out.select(
        group,
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.when(defined, F.col("_area") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
    )


def approx_area_under_roc(
    df: DataFrame, group: str = "model_name", score: str = "score", label: str = "label", bins: int = 1000
) -> DataFrame:
    """(group, n_pos, n_neg, auc): ROC AUC from at most ``bins`` equal-count score bins per group.

    Rows sharing a bin count as tied.  Only per-bin counts are shuffled, so the
    cost stays one pass plus a quantile sketch however large the table is.
    """
    valid = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    edges = quantile_edges(valid, group, score, bins)
    binned = with_block(join_null_safe(df, edges, [group], "left"), "_edges", score, "_bin", bins)
    counts = _score_counts(binned.withColumn("_bin", F.when(F.col(score).isNotNull(), F.col("_bin"))), group, "_bin", label)
    below = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    ranked = _scored(counts, group, "_bin").withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    area = ranked.groupBy(group).agg(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_area"))
    return _finish_auc(_class_totals(counts, group), group, area)


def roc_curve(df: DataFrame, group: str = "model_name", score: str = "score", label: str = "label") -> DataFrame:
    """(group, threshold, fpr, tpr): one point per distinct score plus the (null, 0, 0) start.

    fpr and tpr at threshold s count rows scoring at least s.  Only groups
    with a defined AUC get points.
    """
    counts = materialize(_score_counts(df, group, score, label))
    ranked = running_totals(_scored(counts, group, score), group, score, ["pos", "neg"])
    totals = _class_totals(counts, group).filter((F.col("n_pos") > 0) & (F.col("n_neg") > 0) & F.col("binary"))
    pts = join_null_safe(ranked, totals, [group]).select(
        group,
        F.col(score).alias("threshold"),
        ((F.col("n_neg") - F.col("neg_below")) / F.col("n_neg")).alias("fpr"),
        ((F.col("n_pos") - F.col("pos_below")) / F.col("n_pos")).alias("tpr"),
    )
    start = totals.select(group, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return pts.unionByName(start)


def binary_score_counts(df: DataFrame, group: str = "model_name", score: str = "score", label: str = "label") -> DataFrame:
    """(group, score, pos, neg) per distinct score, for groups whose labels are both 0 and 1 and nothing else.

    Rows with a null or NaN score or a null label are left out first.  The counts are materialized.
    """
    scored = df.filter(F.col(score).isNotNull() & ~F.isnan(score) & F.col(label).isNotNull())
    counts = materialize(_score_counts(scored, group, score, label))
    totals = _class_totals(counts, group).filter("n_pos > 0 and n_neg > 0 and binary")
    return counts.join(totals, group, "left_semi").select(group, (F.col(score) + 0.0).alias(score), "pos", "neg")


def best_f1_threshold(counts: DataFrame, group: str = "model_name", score: str = "score") -> DataFrame:
    """(group, threshold, precision, recall, f1): the score from which calling rows positive gives the best F1, ties to the highest.

    ``counts`` is (group, score, pos, neg) with one row per distinct score.
    """
    totals = counts.groupBy(group).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"))
    ranked = join_null_safe(running_totals(counts, group, score, ["pos", "neg"]), totals, [group])
    found, called = F.col("n_pos") - F.col("pos_below"), F.col("n_pos") + F.col("n_neg") - F.col("pos_below") - F.col("neg_below")
    at = F.struct(
        (2 * found / (called + F.col("n_pos"))).alias("f1"),
        F.col(score).alias("threshold"),
        (found / called).alias("precision"),
        (found / F.col("n_pos")).alias("recall"),
    )
    best = ranked.groupBy(group).agg(F.max(at).alias("best"))
    return best.select(group, "best.threshold", "best.precision", "best.recall", "best.f1")


def paired_outcomes(outcomes: DataFrame, group: str = "model_name", item: str = "example_id", right: str = "right") -> DataFrame:
    """(group_a, group_b, n, only_a, only_b) for every two groups that share an item, a being the smaller name.

    ``outcomes`` has one row per group and item, with a boolean ``right``.  The
    rows of an item become one line of a matrix with a column for each group, and
    its products count all pairs at once, so no row per pair of outcomes is made.
    """
    names = sorted(r[0] for r in outcomes.select(group).distinct().collect())  # a catalog of models
    place = F.create_map(*[v for i, name in enumerate(names) for v in (F.lit(name), F.lit(i))]) if names else F.lit(None).cast("map<string,int>")
    signed = F.when(F.col(right), F.element_at(place, F.col(group)) + 1).otherwise(-F.element_at(place, F.col(group)) - 1)
    lines = outcomes.groupBy(item).agg(F.collect_list(signed.cast("int")).alias("line")).select("line")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, len(names), len(names)))
        for batch in batches:
            signs = batch.column(0).flatten().to_numpy()
            row = np.repeat(np.arange(len(batch)), batch.column(0).value_lengths().to_numpy())
            good, bad = np.zeros((2, len(batch), len(names)))
            good[row[signs > 0], signs[signs > 0] - 1] = 1
            bad[row[signs < 0], -signs[signs < 0] - 1] = 1
            total += [(good + bad).T @ (good + bad), good.T @ bad, bad.T @ good]
        a, b = np.nonzero(np.triu(total[0], 1))
        counts = [pa.array(t[a, b].astype(np.int64)) for t in total]
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), *counts], names=["a", "b", "n", "only_a", "only_b"])

    pairs = lines.mapInArrow(count, "a long, b long, n long, only_a long, only_b long").groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("n", "only_a", "only_b")]
    )
    name = F.array(*[F.lit(n) for n in names]).cast("array<string>")
    return pairs.select(
        F.get(name, F.col("a").cast("int")).alias(f"{group}_a"), F.get(name, F.col("b").cast("int")).alias(f"{group}_b"), "n", "only_a", "only_b"
    )


def distribution_distance(counts: DataFrame, group: str, score: str, left: str, right: str) -> DataFrame:
    """(group, distance): the largest difference between two cumulative distributions over the same scores.

    ``counts`` has one row per group and distinct score, with the rows of either distribution there.
    """
    totals = counts.groupBy(group).agg(F.sum(left).alias("_left"), F.sum(right).alias("_right"))
    ranked = join_null_safe(running_totals(counts, group, score, [left, right]), totals, [group])
    a, b = ((F.col(f"{c}_below") + F.col(c)) / F.col(t) for c, t in ((left, "_left"), (right, "_right")))
    return ranked.groupBy(group).agg(F.max(F.abs(a - b)).alias("distance"))
