"""Linear SVM jobs: weights, margins and held-out ROC AUC on examples, LIBSVM lines,
embeddings, standardized sensor features and hashed document terms.

Splits are keyed (md5 of seed and key), so they need no shuffle and are
reproducible.  Training rows are cached for the duration of the gradient
loop; scoring uses the fitted weights as plan literals, or a broadcast
weight table for hashed-term models whose width is 2^20.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.keys import in_keyed_sample
from featureworks.functions.text import DEFAULT_NUM_FEATURES, as_document, tokenize
from featureworks.functions.vectors import dense_when_sized, has_nan
from featureworks.operators.linear import dense_as_sparse, fit_svm, fit_svms, sparse_prediction, sparse_score_by_join, weights_frame
from featureworks.operators.metrics import area_under_roc
from featureworks.operators.sampling import subtract_content
from featureworks.operators.text import hashing_tf
from featureworks.operators.vectors import feature_moments
from featureworks.plans.examples import split_examples
from featureworks.plans.ingest import libsvm_examples
from featureworks.sources.tables import Location, read_table


def _num_features(spark: SparkSession, location: Location, dataset: str) -> int:
    row = read_table(spark, location, "datasets").filter(F.col("dataset") == dataset).select("num_features").first()
    if row is None:
        raise ValueError(f"unknown dataset {dataset!r}")
    return int(row[0])


def _usable(rows: DataFrame, dataset: str) -> DataFrame:
    """One row per example of ``dataset`` with a label and no NaN value."""
    picked = rows.filter(F.col("dataset") == dataset).dropDuplicates(["example_id"])
    return picked.filter(F.col("label").isNotNull() & ~has_nan("feature_values"))


def example_split(spark: SparkSession, location: Location, dataset: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) rows of one dataset from the keyed, content-disjoint example split."""
    train, test = split_examples(spark, location)
    return _usable(train, dataset), _usable(test, dataset)


def _auc_row(scored: DataFrame) -> DataFrame:
    """(n_pos, n_neg, auc) of (score, label) rows as a single row."""
    one = scored.withColumn("_g", F.lit(1))
    return area_under_roc(one, "_g").drop("_g")


def _holdout(spark: SparkSession, train: DataFrame, test: DataFrame, w, extra: dict | None = None) -> DataFrame:
    """One row: the optional ``extra`` columns, n_train, n_test and the held-out auc of scores w.x."""
    auc = _auc_row(test.select("label", sparse_prediction(w).alias("score"))).first()["auc"]
    extra = extra or {}
    row = (*extra.values(), train.count(), test.count(), auc)
    schema = "".join(f"{k} string, " for k in extra) + "n_train bigint, n_test bigint, auc double"
    return spark.createDataFrame([row], schema)


def svm_weights(
    spark: SparkSession, location: Location, dataset: str = "spam_terms", iterations: int = 100, step: float = 1.0, reg: float = 1.0
) -> DataFrame:
    """(feature, weight): L2 linear SVM trained on the dataset's training split."""
    train, _ = example_split(spark, location, dataset)
    w = fit_svm(train, _num_features(spark, location, dataset), iterations, step, reg, "l2")
    return weights_frame(spark, w)


def svm_l1_weights(
    spark: SparkSession, location: Location, dataset: str = "spam_terms", iterations: int = 200, step: float = 1.0, reg: float = 0.1
) -> DataFrame:
    """(feature, weight): the same SVM with an L1 penalty (soft-thresholded steps); exact zeros are kept."""
    train, _ = example_split(spark, location, dataset)
    w = fit_svm(train, _num_features(spark, location, dataset), iterations, step, reg, "l1")
    return weights_frame(spark, w)


def svm_margin_scores(
    spark: SparkSession, location: Location, dataset: str = "spam_terms", threshold: float = 0.0, iterations: int = 100
) -> DataFrame:
    """(example_id, label, score, prediction): raw margins of held-out examples, thresholded."""
    train, test = example_split(spark, location, dataset)
    w = fit_svm(train, _num_features(spark, location, dataset), iterations, 1.0, 1.0, "l2")
    scored = test.select("example_id", "label", sparse_prediction(w).alias("score"))
    return scored.withColumn("prediction", F.when(F.col("score") > threshold, 1.0).otherwise(0.0))


def svm_regularization_sweep(
    spark: SparkSession, location: Location, dataset: str = "spam_terms", penalties=(0.001, 0.01, 0.1, 1.0), iterations: int = 100
) -> DataFrame:
    """(reg_param, auc, n_nonzero): held-out AUC of the L2 SVM at several penalties on one split.

    All penalties are trained in the same passes over the training rows, and
    their scores of the test rows are ranked together.
    """
    train, test = example_split(spark, location, dataset)
    weights = fit_svms(train, _num_features(spark, location, dataset), penalties, iterations)
    scores = F.array(*[F.struct(F.lit(i).alias("model"), sparse_prediction(w).alias("score")) for i, w in enumerate(weights)])
    scored = test.select("label", F.inline(scores))
    auc = {r["model"]: r["auc"] for r in area_under_roc(scored, "model").collect()}
    results = [(float(reg), auc.get(i), int((w != 0).sum())) for i, (reg, w) in enumerate(zip(penalties, weights))]
    return spark.createDataFrame(results, "reg_param double, auc double, n_nonzero bigint")


def svm_holdout_auc(
    spark: SparkSession, location: Location, dataset: str = "spam_terms", iterations: int = 100, fraction: float = 0.6, seed: int = 11
) -> DataFrame:
    """(dataset, n_train, n_test, auc): parse LIBSVM lines, keyed 60/40 split, train, score held-out lines.

    The dataset's parsed rows are kept for the job, so the lines are parsed
    once for training, the content subtraction, the counts and the scoring.
    """
    rows = libsvm_examples(spark, location).filter(F.col("dataset") == dataset).persist()
    try:
        in_train = in_keyed_sample(F.col("record_id"), fraction, seed)
        train = rows.filter(in_train)
        test = subtract_content(rows.filter(~in_train), train)
        w = fit_svm(train, _num_features(spark, location, dataset), iterations, 1.0, 1.0, "l2")
        return _holdout(spark, train, test, w, {"dataset": dataset})
    finally:
        rows.unpersist()


def embedding_svm_auc(spark: SparkSession, location: Location, iterations: int = 100, fraction: float = 0.6, seed: int = 11) -> DataFrame:
    """(n_train, n_test, auc): separate embedding labels 5-9 from 0-4 with a linear SVM."""
    emb = read_table(spark, location, "embeddings")
    ok = emb.filter(
        F.col("embedding").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull())
    )
    rows = ok.select(
        "vec_id",
        F.when(F.col("label") >= 5, 1.0).otherwise(0.0).alias("label"),
        F.transform("embedding", lambda x: x.cast("double")).alias("features"),
    ).select("vec_id", "label", *dense_as_sparse())
    width = rows.agg(F.max("size")).first()[0] or 0
    in_train = in_keyed_sample(F.col("vec_id"), fraction, seed)
    train, test = rows.filter(in_train), rows.filter(~in_train)
    w = fit_svm(train, int(width), iterations, 1.0, 1.0, "l2")
    return _holdout(spark, train, test, w)


def standardized_svm_auc(spark: SparkSession, location: Location, dataset: str = "sensor_faults", iterations: int = 100) -> DataFrame:
    """(n_train, n_test, auc): standardize with training-row moments only, then train and evaluate the SVM."""
    train, test = example_split(spark, location, dataset)
    d = _num_features(spark, location, dataset)
    moments = feature_moments(train).select("feature", "mean", "std")
    stats = moments.collect()
    mean = [0.0] * d
    inv = [0.0] * d
    for r in stats:
        mean[r["feature"]] = r["mean"]
        inv[r["feature"]] = 0.0 if (r["std"] is None or r["std"] == 0) else 1.0 / r["std"]
    mean_c = F.array(*[F.lit(float(v)) for v in mean])
    inv_c = F.array(*[F.lit(float(v)) for v in inv])

    def standardized(df: DataFrame) -> DataFrame:
        dense = dense_when_sized("size", "indices", "feature_values")
        z = F.zip_with(F.zip_with(dense, mean_c, lambda x, m: x - m), inv_c, lambda c, s: c * s)
        return df.select("example_id", "label", z.alias("features")).select("example_id", "label", *dense_as_sparse())

    tr, te = standardized(train), standardized(test)
    w = fit_svm(tr, d, iterations, 1.0, 1.0, "l2")
    return _holdout(spark, tr, te, w)


def document_term_vectors(docs: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """(doc_id, label, size, indices, feature_values): hashed term counts of each document as a sparse vector."""
    toks = docs.select("doc_id", tokenize(as_document(F.col("text"))).alias("tokens"))
    tf = hashing_tf(toks, ["doc_id"], num_features=num_features)
    vec = tf.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("bucket", "tf"))).alias("e"))
    vec = vec.select("doc_id", F.lit(num_features).alias("size"), F.col("e.bucket").alias("indices"), F.col("e.tf").alias("feature_values"))
    return docs.select("doc_id", "label").join(vec, "doc_id", "left").select(
        "doc_id",
        "label",
        F.lit(num_features).alias("size"),
        F.coalesce("indices", F.array().cast("array<int>")).alias("indices"),
        F.coalesce("feature_values", F.array().cast("array<double>")).alias("feature_values"),
    )


def document_quality_svm(
    spark: SparkSession, location: Location, num_features: int = DEFAULT_NUM_FEATURES, iterations: int = 100, fraction: float = 0.6, seed: int = 11
) -> DataFrame:
    """(n_train, n_test, auc): predict document quality from hashed term counts with a linear SVM."""
    docs = read_table(spark, location, "documents").filter(F.col("text").isNotNull())
    labels = read_table(spark, location, "labels").filter(F.col("quality").isin(0, 1))
    rows = docs.join(labels.select("doc_id", F.col("quality").cast("double").alias("label")), "doc_id")
    rows = rows.withColumn("_train", in_keyed_sample(F.col("text"), fraction, seed))
    vectors = document_term_vectors(rows.select("doc_id", "label", "text"), num_features)
    vectors = vectors.join(rows.select("doc_id", "_train"), "doc_id").persist()
    try:
        train, test = vectors.filter("_train"), vectors.filter(~F.col("_train"))
        w = fit_svm(train, num_features, iterations, 1.0, 1.0, "l2")
        nonzero = [(int(j), float(w[j])) for j in w.nonzero()[0]]
        weights = spark.createDataFrame(nonzero, "feature int, weight double")
        entries = test.select("doc_id", "label", F.explode(F.arrays_zip(F.col("indices").alias("feature"), F.col("feature_values").alias("value"))).alias("e"))
        entries = entries.select("doc_id", "label", "e.feature", "e.value")
        scores = sparse_score_by_join(entries, weights, ["doc_id", "label"])
        scored = test.select("doc_id", "label").join(scores.drop("label"), "doc_id", "left").select(
            "label", F.coalesce("score", F.lit(0.0)).alias("score")
        )
        auc = _auc_row(scored).select("auc").first()["auc"]
        n_train, n_test = train.count(), test.count()
    finally:
        vectors.unpersist()
    return spark.createDataFrame([(n_train, n_test, auc)], "n_train bigint, n_test bigint, auc double")


JOBS = [
    "svm_weights",
    "svm_l1_weights",
    "svm_margin_scores",
    "svm_regularization_sweep",
    "svm_holdout_auc",
    "embedding_svm_auc",
    "standardized_svm_auc",
    "document_quality_svm",
]
