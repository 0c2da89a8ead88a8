"""Multinomial Naive Bayes on long-form features (one row per example and feature).

Fitting is two grouped sums: class counts n_c, and per (class, feature) sums
S_cj.  With smoothing lambda, C classes and d features:

    log_prior(c)      = ln((n_c + lambda) / (n + C lambda))
    log_theta(c, j)   = ln((S_cj + lambda) / (S_c + d lambda))
    unseen(c)         = ln(lambda / (S_c + d lambda))      (any j with S_cj = 0)

Scoring never expands a row to all d features.  Since most S_cj are zero,

    score(c) = log_prior(c) + unseen(c) * sum_j x_j + sum_{j: S_cj > 0} x_j (log_theta(c, j) - unseen(c))

so only the stored (class, feature) pairs join a row's entries.  That table
has at most C * d rows, a bound set by the model and not by the data; it is
broadcast when that bound is small.  Class-level constants (C values) are
the only model parameters that reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.operators.joins import join_spread
from featureworks.session import materialize

# Most numbers, one per class and feature, of a model broadcast to every task.
BROADCAST_MODEL_LIMIT = 1 << 23


@dataclass
class NaiveBayesModel:
    """A fitted model: per-class constants (sorted by label) and the (label, feature) table."""

    labels: list
    n: list
    count_sums: list
    log_prior: list
    log_unseen: list
    table: DataFrame  # label, feature, count_sum, log_theta
    num_features: int
    label_type: str

    @property
    def bound(self) -> int:
        return len(self.labels) * self.num_features


def fit_multinomial_nb(
    entries: DataFrame, labels: DataFrame, num_features: int, smoothing: float = 1.0, id_col: str = "id"
) -> NaiveBayesModel:
    """Fit on ``entries`` (id, feature, value) of training rows and ``labels`` (id, label), one label per id.

    Feature values must be non-negative.  Classes are the labels present in
    the training rows.  ``entries`` that carry their row's ``label`` themselves
    are summed as they are, without a join.
    """
    lam = float(smoothing)
    class_rows = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_c")).collect()
    label_type = dict(labels.dtypes)["label"]
    labeled = entries if "label" in entries.columns else entries.join(labels.select(id_col, "label"), id_col)
    sums = labeled.groupBy("label", "feature").agg(F.sum("value").alias("count_sum"))
    sums = sums.filter(F.col("count_sum") > 0)
    totals = {r["label"]: r["s"] for r in sums.groupBy("label").agg(F.sum("count_sum").alias("s")).collect()}
    classes = sorted(class_rows, key=lambda r: r["label"])
    n = sum(r["n_c"] for r in classes)
    c = len(classes)
    lbl = [r["label"] for r in classes]
    n_c = [int(r["n_c"]) for r in classes]
    s_c = [float(totals.get(x) or 0.0) for x in lbl]
    log_prior = [math.log((k + lam) / (n + c * lam)) for k in n_c]
    unseen = [math.log(lam / (s + num_features * lam)) for s in s_c]
    denom = F.create_map(*[v for x, s in zip(lbl, s_c) for v in (F.lit(x), F.lit(s + num_features * lam))])
    table = sums.select(
        "label", "feature", "count_sum", F.log((F.col("count_sum") + lam) / F.element_at(denom, F.col("label"))).alias("log_theta")
    )
    return NaiveBayesModel(lbl, n_c, s_c, log_prior, unseen, table, num_features, label_type)


def model_table(model: NaiveBayesModel) -> DataFrame:
    """(label, feature, count_sum, log_theta, log_prior, log_theta_unseen) for every pair with S_cj > 0."""
    prior = F.create_map(*[v for x, p in zip(model.labels, model.log_prior) for v in (F.lit(x), F.lit(p))])
    unseen = F.create_map(*[v for x, u in zip(model.labels, model.log_unseen) for v in (F.lit(x), F.lit(u))])
    return model.table.select(
        "label",
        "feature",
        "count_sum",
        "log_theta",
        F.element_at(prior, F.col("label")).alias("log_prior"),
        F.element_at(unseen, F.col("label")).alias("log_theta_unseen"),
    )


def predict_multinomial_nb(entries: DataFrame, ids: DataFrame, model: NaiveBayesModel, id_col: str = "id") -> DataFrame:
    """Add ``prediction`` to ``ids``: the class with the highest log posterior, ties to the smaller label.

    ``entries`` is (id, feature, value) of the rows to score; ``ids`` lists
    every row to score (rows without entries get the prior-only score).
    """
    if not model.labels:
        return ids.withColumn("prediction", F.lit(None).cast(model.label_type))
    delta = model.table.groupBy("feature").agg(
        *[F.max(F.when(F.col("label") == F.lit(x), F.col("log_theta") - F.lit(u))).alias(f"_d{i}") for i, (x, u) in enumerate(zip(model.labels, model.log_unseen))]
    )
    if model.bound <= BROADCAST_MODEL_LIMIT:
        delta = F.broadcast(delta)
    seen = [F.sum(F.col("value") * F.col(f"_d{i}")).alias(f"_s{i}") for i in range(len(model.labels))]
    per_id = entries.join(delta, "feature", "left").groupBy(id_col).agg(F.sum("value").alias("_total"), *seen)
    j = ids.join(per_id, id_col, "left")
    total = F.coalesce(F.col("_total"), F.lit(0.0))
    scores = [
        F.struct(
            (F.lit(p) + F.lit(u) * total + F.coalesce(F.col(f"_s{i}"), F.lit(0.0))).alias("score"),
            F.lit(-i).alias("neg_k"),
        )
        for i, (p, u) in enumerate(zip(model.log_prior, model.log_unseen))
    ]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    labels = F.array(*[F.lit(x) for x in model.labels])
    return j.withColumn("prediction", F.element_at(labels, (1 - best["neg_k"]).cast("int"))).drop(*[c for c in per_id.columns if c != id_col])


def cross_validated_predictions(entries: DataFrame, rows: DataFrame, num_features: int, smoothings: Sequence[float]) -> DataFrame:
    """Add ``predictions`` to ``rows``: for each smoothing value, the class predicted by the model of all other folds.

    ``rows`` is (id, label, fold) and ``entries`` (id, label, fold, feature, value); both are read several times.
    Every feature's sums are counted once per class and fold.  A fold's model is
    the total less the fold's own part, so no model is fitted twice, and all
    smoothing values are scored in the same pass.  Ties go to the smaller label;
    a row whose other folds are empty gets null.
    """
    sizes = {(r["fold"], r["label"]): r["n"] for r in rows.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    folds, labels = sorted({f for f, _ in sizes}), sorted({label for _, label in sizes})
    if len(folds) < 2:
        return rows.withColumn("predictions", F.array_repeat(F.lit(None).cast(rows.schema["label"].dataType), len(smoothings)))
    sums = {(r["fold"], r["label"]): r["s"] for r in entries.groupBy("fold", "label").agg(F.sum("value").alias("s")).collect()}

    def of(fold, label) -> Column:
        return (F.col("fold") == F.lit(fold)) & (F.col("label") == F.lit(label))

    own = F.array(*[F.array(*[F.coalesce(F.sum(F.when(of(f, c), F.col("value"))), F.lit(0.0)) for c in labels]) for f in folds])
    features = materialize(entries.groupBy("feature").agg(own.alias("own"), F.count(F.lit(1)).alias("n")))
    total = F.array(*[reduce(add, [F.col("own")[f][c] for f in range(len(folds))]) for c in range(len(labels))])
    place = F.create_map(*[v for i, f in enumerate(folds) for v in (F.lit(f), F.lit(i))])
    joined = join_spread(entries.select("id", "feature", "value", place[F.col("fold")].alias("f")), features.withColumn("total", total), "feature", "n")
    joined = joined.select("id", "value", *[(F.col("total")[c] - F.col("own")[F.col("f")][c]).alias(f"c{c}") for c in range(len(labels))])
    pairs = [(s, c) for s in range(len(smoothings)) for c in range(len(labels))]
    scores = [F.sum(F.col("value") * F.log(F.col(f"c{c}") + smoothings[s])).alias(f"s{s}_{c}") for s, c in pairs]
    seen = rows.join(joined.groupBy("id").agg(F.sum("value").alias("_sum"), *scores), "id", "left")

    def best(s: int) -> Column:
        """The best label for smoothing value ``s``, by the row's fold."""
        expression, smooth = F.lit(None), float(smoothings[s])
        for fold in folds:
            others = {c: sum(n for (f, label), n in sizes.items() if f != fold and label == c) for c in labels}
            known = [c for c in labels if others[c]]
            options = []
            for c in known:
                size = sum(v for (f, label), v in sums.items() if f != fold and label == c) + num_features * smooth
                prior = math.log((others[c] + smooth) / (sum(others.values()) + len(known) * smooth))
                evidence = F.coalesce(F.col(f"s{s}_{labels.index(c)}") - F.col("_sum") * math.log(size), F.lit(0.0))
                options.append(F.struct((evidence + prior).alias("score"), F.lit(-labels.index(c)).alias("place")))
            top = F.greatest(*options) if len(options) > 1 else options[0]
            expression = F.when(F.col("fold") == F.lit(fold), top["place"]).otherwise(expression)
        return F.get(F.array(*[F.lit(c) for c in labels]), -expression)

    return seen.select(*rows.columns, F.array(*[best(s) for s in range(len(smoothings))]).alias("predictions"))
