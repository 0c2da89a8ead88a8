"""Jobs over stored labeled sparse examples: densify, moments, normalization, scaling,
keyed sampling and splits, class balance and quantile cut points.

The ``examples`` table stores each vector as ``size``, ``indices`` and
``feature_values``.  Rows with the same ``example_id`` are identical copies;
jobs defined "per example" first keep one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureworks.functions.vectors import has_nan
from featureworks.operators.joins import broadcast_if_small, evaluate_once
from featureworks.operators.ordered import running_totals
from featureworks.operators.sampling import keyed_sample as _keyed_sample
from featureworks.operators.sampling import subtract_content
from featureworks.operators.vectors import (
    dense_entries,
    densify,
    feature_moments as _moments,
    normalize,
    scale_entries,
    vector_entries,
    width_bound,
)
from featureworks.session import materialize
from featureworks.sources.tables import Location, read_table

EXAMPLE_COLUMNS = ["example_id", "dataset", "label", "size", "indices", "feature_values"]


def examples_table(spark: SparkSession, location: Location) -> DataFrame:
    """All stored example rows, repeated copies included."""
    return read_table(spark, location, "examples")


def distinct_examples(spark: SparkSession, location: Location) -> DataFrame:
    """One row per example_id (rows sharing an id are identical copies), by a hash ``distinct``.

    Copies are dropped inside each map partition before the shuffle, so an
    example repeated very many times reaches its reducer as at most one row
    per map partition.  Jobs read the result from several branches (widths,
    stored entries, absent entries); the barrier keeps their filters above
    the shuffle, so all branches share that one exchange.
    """
    return evaluate_once(examples_table(spark, location).select(*EXAMPLE_COLUMNS).distinct())


def densify_examples(spark: SparkSession, location: Location) -> DataFrame:
    """(example_id, dataset, label, dense): each example with its implicit zeros written out.

    Copies are dropped by example_id: a ``distinct`` on the values would turn -0.0 into 0.0.
    """
    rows = examples_table(spark, location).select(*EXAMPLE_COLUMNS).dropDuplicates(["example_id"])
    return densify(rows).select("example_id", "dataset", "label", "dense")


def feature_moments(spark: SparkSession, location: Location) -> DataFrame:
    """(dataset, feature, n, mean, std) of every feature of every dataset, implicit zeros included."""
    return _moments(distinct_examples(spark, location))


def _normalized_entries(spark: SparkSession, location: Location, p: float) -> DataFrame:
    rows = normalize(distinct_examples(spark, location), p, out="normalized")
    return vector_entries(rows, ["example_id"], values="normalized")


def normalize_l2(spark: SparkSession, location: Location) -> DataFrame:
    """(example_id, feature, value): each example rescaled to unit Euclidean norm."""
    return _normalized_entries(spark, location, 2)


def normalize_linf(spark: SparkSession, location: Location) -> DataFrame:
    """(example_id, feature, value): each example rescaled so its largest absolute value is 1."""
    return _normalized_entries(spark, location, float("inf"))


def scale_unit_variance(spark: SparkSession, location: Location) -> DataFrame:
    """(example_id, feature, value): stored values divided by their feature's standard deviation."""
    ex = distinct_examples(spark, location)
    moments = _moments(ex)
    entries = vector_entries(ex, ["example_id", "dataset"])
    scaled = scale_entries(entries, moments, width_bound(ex))
    return scaled.select("example_id", "feature", F.col("scaled").alias("value"))


def standardize_features(spark: SparkSession, location: Location, dataset: str | None = None) -> DataFrame:
    """(example_id, feature, value): every feature centered and scaled to unit variance, as dense output."""
    ex = distinct_examples(spark, location)
    if dataset is not None:
        ex = ex.filter(F.col("dataset") == dataset)
    moments = _moments(ex)
    dense = dense_entries(ex, ["example_id", "dataset"])
    scaled = scale_entries(dense, moments, width_bound(ex), center=True)
    return scaled.select("example_id", F.col("feature").cast("int"), F.col("scaled").alias("value"))


def keyed_sample(spark: SparkSession, location: Location, fraction: float = 0.6, seed: int = 11) -> DataFrame:
    """About ``fraction`` of examples by a hash of example_id; repeated rows of a kept id are all kept."""
    return _keyed_sample(examples_table(spark, location).select(*EXAMPLE_COLUMNS), "example_id", fraction, seed)


def subtract_examples(spark: SparkSession, location: Location, fraction: float = 0.6, seed: int = 11) -> DataFrame:
    """All example rows minus every row equal in content to a sampled row; survivors keep their copies."""
    everything = examples_table(spark, location).select(*EXAMPLE_COLUMNS)
    sampled = _keyed_sample(everything, "example_id", fraction, seed)
    return subtract_content(everything, sampled)


def split_examples(spark: SparkSession, location: Location, fraction: float = 0.6, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """(train, test) example rows: the keyed sample, and the rest minus content copies of training rows."""
    return keyed_sample(spark, location, fraction, seed), subtract_examples(spark, location, fraction, seed)


def keyed_train_test_split(spark: SparkSession, location: Location, fraction: float = 0.6, seed: int = 11) -> DataFrame:
    """(example_id, split, n_rows): how many rows of each example fall in 'train' and in 'test'."""
    train, test = split_examples(spark, location, fraction, seed)
    both = train.select("example_id", F.lit("train").alias("split")).unionByName(
        test.select("example_id", F.lit("test").alias("split"))
    )
    return both.groupBy("example_id", "split").agg(F.count(F.lit(1)).alias("n_rows"))


def class_balance(spark: SparkSession, location: Location) -> DataFrame:
    """(dataset, label, n, share): examples per dataset and label (null label is its own group)."""
    counts = distinct_examples(spark, location).groupBy("dataset", "label").agg(F.count(F.lit(1)).alias("n"))
    per_dataset = Window.partitionBy("dataset")
    return counts.select("dataset", "label", "n", (F.col("n") / F.sum("n").over(per_dataset)).alias("share"))


def feature_label_association(spark: SparkSession, location: Location) -> DataFrame:
    """(dataset, feature, feature_name, statistic, degrees_of_freedom): chi-square of each discrete feature and the label.

    Only stored non-zero values are counted; a feature's zeros are what is left
    of each label's examples.  The statistic is n (sum O^2 / (R C) - 1) over
    pairs of a value with R examples and a label with C.
    """
    rows = distinct_examples(spark, location).where(F.col("label").isNotNull() & ~F.isnan("label") & ~has_nan("feature_values"))
    rows = materialize(rows.select("dataset", (F.col("label") + 0.0).alias("label"), "indices", "feature_values"))
    labels = materialize(rows.groupBy("dataset", "label").agg(F.count(F.lit(1)).alias("n_label")))
    sizes = labels.groupBy("dataset").agg(F.sum("n_label").alias("n"), F.count(F.lit(1)).alias("n_labels"))
    catalog = read_table(spark, location, "feature_catalog").where("kind <> 'numeric'")
    catalog = catalog.select("dataset", F.col("feature_index").alias("feature"), "feature_name").distinct().join(broadcast_if_small(sizes), "dataset")
    stored = vector_entries(rows, ["dataset", "label"]).where("value <> 0")
    cells = stored.groupBy("dataset", "feature", "value", "label").agg(F.count(F.lit(1)).alias("o"))
    cells = materialize(cells.join(catalog.select("dataset", "feature"), ["dataset", "feature"], "left_semi"))
    held = cells.groupBy("dataset", "feature", "label").agg(F.sum("o").alias("held"))
    zeros = catalog.select("dataset", "feature").join(labels, "dataset").join(held, ["dataset", "feature", "label"], "left")
    zeros = zeros.select("dataset", "feature", F.lit(0.0).alias("value"), "label", (F.col("n_label") - F.coalesce("held", F.lit(0))).alias("o"))
    every = cells.unionByName(zeros.where("o > 0")).join(labels, ["dataset", "label"])
    values = every.groupBy("dataset", "feature", "value").agg(
        (F.sum(F.col("o") * F.col("o") / F.col("n_label")) / F.sum("o")).alias("part")
    )
    features = values.groupBy("dataset", "feature").agg(F.sum("part").alias("parts"), F.count(F.lit(1)).alias("n_values"))
    freedom = (F.col("n_values") - 1) * (F.col("n_labels") - 1)
    statistic = F.when(freedom == 0, F.lit(0.0)).otherwise(F.greatest(F.col("n") * (F.col("parts") - 1), F.lit(0.0)))
    return catalog.join(features, ["dataset", "feature"]).select(
        "dataset", "feature", "feature_name", statistic.alias("statistic"), freedom.cast("bigint").alias("degrees_of_freedom")
    )


def feature_quantile_bins(spark: SparkSession, location: Location, grid: int = 1000) -> DataFrame:
    """(dataset, feature, q, value): approximate percentiles q = 1..99 of every feature, implicit zeros included.

    Only stored entries are sketched.  For each feature the stored values
    below zero, the zeros (stored or implicit) and the stored values above zero
    form three runs of the sorted column; a target rank falls either in the
    zero run, or in one of the other two, whose quantile is read off a fine
    sketch grid of ``grid`` + 1 points of its own.  NaN values are left out.
    """
    ex = distinct_examples(spark, location)
    widths = ex.groupBy("dataset").agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("_width"))
    every = widths.select("dataset", "n", F.explode(F.sequence(F.lit(0), F.col("_width") - 1)).alias("feature")).filter(
        F.col("_width") > 0
    )
    entries = vector_entries(ex, ["dataset"])
    probs = [i / grid for i in range(grid + 1)]
    clean = F.when(~F.isnan("value"), F.col("value"))
    stats = entries.groupBy("dataset", "feature").agg(
        F.count(F.lit(1)).alias("stored"),
        F.count(clean).alias("s"),
        F.count_if(clean < 0).alias("neg"),
        F.count_if(clean == 0).alias("zero"),
        F.percentile_approx(F.when(clean < 0, clean), probs, 10 * grid).alias("_below"),
        F.percentile_approx(F.when(clean > 0, clean), probs, 10 * grid).alias("_above"),
    )
    j = every.join(stats, ["dataset", "feature"], "left")
    stored = F.coalesce(F.col("stored"), F.lit(0))
    s = F.coalesce(F.col("s"), F.lit(0))
    neg = F.coalesce(F.col("neg"), F.lit(0))
    implicit = F.col("n") - stored
    m = implicit + s
    zeros = implicit + F.coalesce(F.col("zero"), F.lit(0))
    every_q = F.explode(F.sequence(F.lit(1), F.lit(99))).alias("q")
    with_q = j.select("dataset", "feature", "_below", "_above", neg.alias("neg"), m.alias("m"), zeros.alias("zeros"), every_q)
    r = F.col("q") * F.col("m") / 100.0

    def from_grid(points, rank, count):
        pos = F.least(F.greatest(F.round(F.lit(float(grid)) * rank / count), F.lit(0.0)), F.lit(float(grid)))
        return F.element_at(points, (pos + 1).cast("int"))

    before = F.col("neg") + F.col("zeros")

    value = (
        F.when(F.col("m") == 0, F.lit(None).cast("double"))
        .when(r <= F.col("neg"), from_grid(F.col("_below"), r, F.col("neg")))
        .when(r <= before, F.lit(0.0))
        .otherwise(from_grid(F.col("_above"), r - before, F.col("m") - before))
    )
    return with_q.select("dataset", F.col("feature").cast("int"), F.col("q").cast("int"), value.alias("value"))


def feature_quantile_bins_exact(spark: SparkSession, location: Location) -> DataFrame:
    """(dataset, feature, q, value): exact percentiles q = 1..99 of every feature, implicit zeros included.

    The q-th value is the smallest v with at least q * m / 100 of the
    feature's m values at or below it (NaN values left out; null when m = 0).
    Values are counted per (dataset, feature, value) -- map-side combined, the
    implicit zeros added as one count per feature -- and running totals in
    value order come from block-wise windows (``operators.ordered``), so no
    feature's values are sorted in one task however many rows it has.  Each
    distinct value then covers the q whose target rank falls inside its run,
    found by integer arithmetic, and emits those q.  This is the exact
    counterpart of ``feature_quantile_bins`` and measures its sketch error.
    """
    ex = distinct_examples(spark, location)
    widths = ex.groupBy("dataset").agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("_width"))
    every = widths.filter(F.col("_width") > 0).select(
        "dataset", "n", F.explode(F.sequence(F.lit(0), F.col("_width") - 1)).alias("feature")
    )
    entries = vector_entries(ex, ["dataset"])
    stored = entries.groupBy("dataset", "feature").agg(F.count(F.lit(1)).alias("stored"))
    zeros = every.join(stored, ["dataset", "feature"], "left").select(
        "dataset", "feature", F.lit(0.0).alias("value"), (F.col("n") - F.coalesce(F.col("stored"), F.lit(0))).alias("c")
    )
    present = entries.filter(~F.isnan("value")).groupBy("dataset", "feature", "value").agg(F.count(F.lit(1)).alias("c"))
    counts = (
        present.unionByName(zeros.filter(F.col("c") > 0))
        .groupBy("dataset", "feature", "value")
        .agg(F.sum("c").alias("c"))
        .select(F.struct("dataset", "feature").alias("_g"), "value", "c")
    )
    ranked = running_totals(counts, "_g", "value", ["c"])
    totals = counts.groupBy("_g").agg(F.sum("c").alias("m"))
    with_m = ranked.join(totals, "_g")
    below, upto, m = F.col("c_below"), F.col("c_below") + F.col("c"), F.col("m")
    q_lo = F.greatest(F.floor(below * 100 / m) + 1, F.lit(1))
    q_hi = F.least(F.floor(upto * 100 / m), F.lit(99))
    hits = with_m.filter(q_lo <= q_hi).select(
        F.col("_g.dataset").alias("dataset"),
        F.col("_g.feature").cast("int").alias("feature"),
        F.explode(F.sequence(q_lo.cast("int"), q_hi.cast("int"))).alias("q"),
        "value",
    )
    empty = every.join(totals.select(F.col("_g.dataset").alias("dataset"), F.col("_g.feature").alias("feature")), ["dataset", "feature"], "left_anti")
    nulls = empty.select(
        "dataset", F.col("feature").cast("int"), F.explode(F.sequence(F.lit(1), F.lit(99))).alias("q"), F.lit(None).cast("double").alias("value")
    )
    return hits.unionByName(nulls)


def lineitem_labeled_points(spark: SparkSession, location: Location) -> DataFrame:
    """(l_orderkey, l_linenumber, label, features): extended price as label; quantity, discount and tax as features."""
    li = read_table(spark, location, "lineitem")
    cols = ["l_extendedprice", "l_quantity", "l_discount", "l_tax"]
    for c in cols:
        li = li.filter(F.col(c).isNotNull())
    return li.select(
        "l_orderkey",
        "l_linenumber",
        F.col("l_extendedprice").cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in cols[1:]]).alias("features"),
    )


JOBS = [
    "densify_examples",
    "feature_moments",
    "normalize_l2",
    "normalize_linf",
    "scale_unit_variance",
    "standardize_features",
    "keyed_sample",
    "subtract_examples",
    "keyed_train_test_split",
    "class_balance",
    "feature_label_association",
    "feature_quantile_bins",
    "feature_quantile_bins_exact",
    "lineitem_labeled_points",
]
