"""Naive Bayes jobs: topic of labeled corpus lines, glyph classes, and document language.

Features are long-form (id, feature, value) entries: hashed term counts of
corpus lines or documents, TF-IDF weights, or stored example intensities.
Splits are keyed by a hash of the id (or the text, to keep exact copies on
one side), so they need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureworks.functions.keys import in_keyed_sample, keyed_unit_hash
from featureworks.functions.text import DEFAULT_NUM_FEATURES, as_document, tokenize
from featureworks.functions.vectors import has_nan
from featureworks.operators.bayes import cross_validated_predictions, fit_multinomial_nb, model_table, predict_multinomial_nb
from featureworks.operators.text import fit_idf, hashing_tf, idf_of_unseen, tfidf
from featureworks.operators.vectors import vector_entries
from featureworks.plans.corpus import consolidate_line_labels
from featureworks.plans.examples import split_examples
from featureworks.session import materialize
from featureworks.sources.tables import Location, read_table
from featureworks.sources.text import corpus_documents


def _labeled_line_features(spark: SparkSession, location: Location, num_features: int, fraction: float, seed: int):
    """(rows, entries): labeled corpus lines with a train flag, and their hashed term counts, which carry both too.

    The labels and the labeled lines are each computed once: fitting and scoring
    read them several times.
    """
    labels = materialize(consolidate_line_labels(spark, location).select(F.col("line_id").alias("id"), "label"))
    docs = corpus_documents(spark, location).select(F.col("line_id").alias("id"), "text").join(labels.hint("shuffle_hash"), "id")
    docs = materialize(docs.withColumn("train", in_keyed_sample(F.col("id"), fraction, seed)))
    rows = docs.select("id", "label", "train")
    toks = docs.select("id", "label", "train", tokenize(as_document(F.col("text"))).alias("tokens"))
    tf = hashing_tf(toks, ["id", "label", "train"], num_features=num_features)
    entries = tf.withColumnsRenamed({"bucket": "feature", "tf": "value"})
    return rows, entries


def _fit_line_topics(
    spark: SparkSession, location: Location, num_features: int, smoothing: float, fraction: float, seed: int, cache: bool = False
):
    rows, entries = _labeled_line_features(spark, location, num_features, fraction, seed)
    if cache:
        rows, entries = rows.persist(), entries.persist()
    train_ids = rows.filter("train").select("id", "label")
    model = fit_multinomial_nb(entries.filter("train"), train_ids, num_features, smoothing)
    return rows, entries, model


def naive_bayes_model(
    spark: SparkSession, location: Location, num_features: int = DEFAULT_NUM_FEATURES, smoothing: float = 1.0, fraction: float = 0.6, seed: int = 11
) -> DataFrame:
    """(label, bucket, count_sum, log_theta, log_prior, log_theta_unseen): topic model of the training lines."""
    _, _, model = _fit_line_topics(spark, location, num_features, smoothing, fraction, seed)
    return model_table(model).withColumnRenamed("feature", "bucket").select(
        "label", "bucket", "count_sum", "log_theta", "log_prior", "log_theta_unseen"
    )


def naive_bayes_predictions(
    spark: SparkSession, location: Location, num_features: int = DEFAULT_NUM_FEATURES, smoothing: float = 1.0, fraction: float = 0.6, seed: int = 11
) -> DataFrame:
    """(line_id, label, prediction): predicted topic of every held-out labeled line."""
    rows, entries, model = _fit_line_topics(spark, location, num_features, smoothing, fraction, seed)
    test = rows.filter(~F.col("train")).select("id", "label")
    pred = predict_multinomial_nb(entries.filter(~F.col("train")), test, model)
    return pred.select(F.col("id").alias("line_id"), "label", "prediction")


def _accuracy_row(spark: SparkSession, rows: DataFrame, pred: DataFrame) -> DataFrame:
    counts = rows.agg(F.count_if("train").alias("n_train"), F.count_if(~F.col("train")).alias("n_test")).first()
    acc = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return spark.createDataFrame([(counts["n_train"], counts["n_test"], acc)], "n_train bigint, n_test bigint, accuracy double")


def naive_bayes_accuracy(
    spark: SparkSession, location: Location, num_features: int = DEFAULT_NUM_FEATURES, smoothing: float = 1.0, fraction: float = 0.6, seed: int = 11
) -> DataFrame:
    """(n_train, n_test, accuracy): topic classification of labeled corpus lines, keyed split by line id."""
    rows, entries, model = _fit_line_topics(spark, location, num_features, smoothing, fraction, seed, cache=True)
    try:
        test = rows.filter(~F.col("train")).select("id", "label")
        pred = predict_multinomial_nb(entries.filter(~F.col("train")), test, model)
        return _accuracy_row(spark, rows, pred)
    finally:
        rows.unpersist()
        entries.unpersist()


def naive_bayes_cross_validation(
    spark: SparkSession,
    location: Location,
    smoothings: Sequence[float] = (0.01, 0.1, 1.0, 10.0),
    folds: int = 5,
    num_features: int = DEFAULT_NUM_FEATURES,
    seed: int = 11,
) -> DataFrame:
    """(smoothing, n, accuracy, best): the topic classifier's cross-validated accuracy at several smoothing values."""
    labels = consolidate_line_labels(spark, location).select(F.col("line_id").alias("id"), "label")
    docs = corpus_documents(spark, location).select(F.col("line_id").alias("id"), "text").join(labels, "id")
    docs = docs.withColumn("fold", F.pmod(keyed_unit_hash("id", seed), F.lit(folds)).cast("int"))
    rows = materialize(docs.select("id", "label", "fold"))
    tokens = docs.select("id", "label", "fold", tokenize(as_document(F.col("text"))).alias("tokens"))
    tf = hashing_tf(tokens, ["id", "label", "fold"], num_features=num_features)
    entries = materialize(tf.withColumnsRenamed({"bucket": "feature", "tf": "value"}))
    predicted = cross_validated_predictions(entries, rows, num_features, smoothings)
    right = [F.count_if(F.col("predictions")[i] == F.col("label")).alias(str(i)) for i in range(len(smoothings))]
    counts = predicted.agg(F.count(F.lit(1)).alias("n"), *right).first()
    n, found = counts["n"], [(counts[str(i)], s) for i, s in enumerate(smoothings)]
    result = [(float(s), n, hits / n if n else None, bool(n) and (hits, s) == max(found)) for hits, s in found]
    return spark.createDataFrame(result, "smoothing double, n bigint, accuracy double, best boolean")


def glyph_naive_bayes_accuracy(spark: SparkSession, location: Location, dataset: str = "pixel_glyphs", smoothing: float = 1.0) -> DataFrame:
    """(n_train, n_test, accuracy): ten-class glyph recognition from stored pixel intensities."""
    train, test = split_examples(spark, location)

    def usable(df: DataFrame, flag: bool) -> DataFrame:
        one = df.filter(F.col("dataset") == dataset).dropDuplicates(["example_id"]).filter(F.col("label").isNotNull())
        one = one.filter(~has_nan("feature_values") & F.forall("feature_values", lambda v: v >= 0))
        return one.select(F.col("example_id").alias("id"), "label", "indices", "feature_values", F.lit(flag).alias("train"))

    rows = usable(train, True).unionByName(usable(test, False)).persist()
    width = read_table(spark, location, "datasets").filter(F.col("dataset") == dataset).first()["num_features"]
    entries = vector_entries(rows, ["id"]).persist()
    train_ids = rows.filter("train").select("id", "label")
    model = fit_multinomial_nb(entries.join(train_ids.select("id"), "id"), train_ids, int(width), smoothing)
    test_ids = rows.filter(~F.col("train")).select("id", "label")
    pred = predict_multinomial_nb(entries.join(test_ids.select("id"), "id"), test_ids, model)
    try:
        return _accuracy_row(spark, rows, pred)
    finally:
        rows.unpersist()
        entries.unpersist()


def language_id_naive_bayes(
    spark: SparkSession, location: Location, num_features: int = DEFAULT_NUM_FEATURES, smoothing: float = 1.0, fraction: float = 0.6, seed: int = 11
) -> DataFrame:
    """(n_train, n_test, accuracy): document language from hashed TF-IDF (IDF fitted on training documents) and Naive Bayes.

    The split hashes the text, so exact copies of a document land on the same side.
    """
    docs = read_table(spark, location, "documents").filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    rows = docs.select(
        F.col("doc_id").alias("id"), F.col("lang").alias("label"), in_keyed_sample(F.col("text"), fraction, seed).alias("train")
    ).persist()
    toks = docs.select(F.col("doc_id").alias("id"), tokenize(as_document(F.col("text"))).alias("tokens"))
    tf = hashing_tf(toks, ["id"], num_features=num_features).persist()
    # Fill the cache in one job: the fit reads tf from several branches at
    # once, which would otherwise each tokenize the documents.
    tf.count()
    train_ids = rows.filter("train").select("id", "label")
    n_train = train_ids.count()
    idf = fit_idf(tf.join(train_ids.select("id"), "id"), n_train, ["id"])
    weighted = tfidf(tf, idf, num_features, unseen_idf=idf_of_unseen(n_train))
    entries = weighted.select("id", F.col("bucket").alias("feature"), F.col("tfidf").alias("value"))
    model = fit_multinomial_nb(entries.join(train_ids.select("id"), "id"), train_ids, num_features, smoothing)
    test_ids = rows.filter(~F.col("train")).select("id", "label")
    pred = predict_multinomial_nb(entries.join(test_ids.select("id"), "id"), test_ids, model)
    try:
        return _accuracy_row(spark, rows, pred)
    finally:
        rows.unpersist()
        tf.unpersist()


JOBS = [
    "naive_bayes_model",
    "naive_bayes_predictions",
    "naive_bayes_accuracy",
    "naive_bayes_cross_validation",
    "glyph_naive_bayes_accuracy",
    "language_id_naive_bayes",
]
