"""Vector operators, keyed sampling and content subtraction on small hand-built rows."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import functions as F

from featureworks.functions.keys import in_keyed_sample, keyed_unit_hash
from featureworks.operators.sampling import subtract_content, subtract_rows, train_test_split
from featureworks.operators.vectors import densify, feature_moments, normalize, vector_entries

SPARSE = "id int, dataset string, label double, size int, indices array<int>, feature_values array<double>"


def sparse_rows(spark, rows):
    return spark.createDataFrame(rows, SPARSE)


def test_normalize_l2_and_linf(spark):
    df = spark.createDataFrame([(1, [3.0, -4.0]), (2, [0.0, 0.0]), (3, [0.3, -0.4]), (4, [1.0, float("nan")])], "id int, feature_values array<double>")
    l2 = {r["id"]: r["normalized"] for r in normalize(df, 2).collect()}
    linf = {r["id"]: r["normalized"] for r in normalize(df, float("inf")).collect()}
    assert [round(x, 12) for x in l2[1]] == [0.6, -0.8]
    assert l2[2] == [0.0, 0.0]
    assert [round(x, 12) for x in linf[1]] == [0.75, -1.0]
    assert [round(x, 12) for x in linf[3]] == [0.75, -1.0]
    assert all(math.isnan(x) for x in l2[4]) and all(math.isnan(x) for x in linf[4])


def test_normalized_rows_have_unit_or_zero_norm(spark):
    rows = [(i, [float((i * 7 + j) % 5 - 2) for j in range(4)]) for i in range(30)]
    df = spark.createDataFrame(rows, "id int, feature_values array<double>")
    for r in normalize(df, 2).collect():
        n = math.sqrt(sum(x * x for x in r["normalized"]))
        assert math.isclose(n, 1.0, rel_tol=1e-12) or n == 0.0


def test_moments_include_implicit_zeros(spark):
    df = sparse_rows(spark, [
        (1, "d", 0.0, 3, [0, 1], [1.0, 5.0]),
        (2, "d", 1.0, 3, [0, 1], [2.0, 5.0]),
        (3, "d", None, 3, [0, 1, 2], [3.0, 5.0, 6.0]),
    ])
    m = {r["feature"]: (r["n"], r["mean"], r["std"]) for r in feature_moments(df).collect()}
    assert m[0] == (3, 2.0, 1.0)
    assert m[1][1] == 5.0 and m[1][2] == 0.0
    assert m[2][1] == 2.0 and math.isclose(m[2][2], math.sqrt(12.0), rel_tol=1e-12)


def test_moments_single_row_and_nan(spark):
    one = feature_moments(sparse_rows(spark, [(1, "d", 1.0, 2, [0], [4.0])])).collect()
    assert all(r["std"] is None for r in one)
    nan = feature_moments(sparse_rows(spark, [(1, "d", 1.0, 1, [0], [float("nan")]), (2, "d", 1.0, 1, [], [])])).first()
    assert math.isnan(nan["mean"]) and math.isnan(nan["std"])


def test_densify_keeps_nan_and_negative_zero(spark):
    df = sparse_rows(spark, [(1, "d", None, 4, [1, 3], [float("nan"), -0.0]), (2, "d", 1.0, 0, [], [])])
    got = {r["id"]: r["dense"] for r in densify(df).collect()}
    assert got[2] == []
    assert got[1][0] == 0.0 and math.isnan(got[1][1]) and got[1][2] == 0.0
    assert math.copysign(1.0, got[1][3]) == -1.0


def test_entries_explode_stored_values(spark):
    df = sparse_rows(spark, [(1, "d", None, 4, [1, 3], [2.0, 0.0]), (2, "d", None, 4, [], [])])
    assert sorted((r["id"], r["feature"], r["value"]) for r in vector_entries(df, ["id"]).collect()) == [(1, 1, 2.0), (1, 3, 0.0)]


def test_keyed_hash_matches_md5(spark):
    ids = [-42, 0, 7, 123456789012345]
    df = spark.createDataFrame([(i,) for i in ids], "k bigint")
    got = {r["k"]: r["h"] for r in df.select("k", keyed_unit_hash("k", 11).alias("h")).collect()}
    for i in ids:
        assert got[i] == int(hashlib.md5(f"11:{i}".encode()).hexdigest()[:8], 16)


def test_keyed_sample_does_not_depend_on_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = {r[0] for r in df.filter(in_keyed_sample("k")).collect()}
    b = {r[0] for r in df.repartition(13).filter(in_keyed_sample("k")).collect()}
    assert a == b and 1000 < len(a) < 1400


def test_subtract_rows_keeps_multiplicity(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (2,), (3,)], "x int")
    right = spark.createDataFrame([(1,)], "x int")
    assert sorted(r[0] for r in subtract_rows(left, right).collect()) == [2, 2, 3]


def test_subtract_content_compares_values_not_storage(spark):
    right = sparse_rows(spark, [(10, "d", 1.0, 3, [0], [1.0]), (11, "d", None, 2, [1], [float("nan")])])
    left = sparse_rows(spark, [
        (1, "d", 1.0, 3, [0, 2], [1.0, 0.0]),       # same values, explicit zero stored
        (2, "d", 1.0, 3, [0, 2], [1.0, -0.0]),      # -0.0 counts as zero
        (3, "d", 0.0, 3, [0], [1.0]),               # different label
        (4, "e", 1.0, 3, [0], [1.0]),               # different dataset
        (5, "d", None, 2, [1], [float("nan")]),     # NaN equals NaN, null labels equal
        (6, "d", 1.0, 4, [0], [1.0]),               # different width
        (7, "d", 1.0, 3, [0], [1.0]),
        (7, "d", 1.0, 3, [0], [1.0]),
    ])
    kept = sorted(r["id"] for r in subtract_content(left, right).collect())
    assert kept == [3, 4, 6]


def test_train_test_split_is_disjoint_in_content(spark):
    rows = [(i, "d", float(i % 2), 3, [i % 3], [float(i % 4)]) for i in range(200)]
    df = spark.createDataFrame(rows, SPARSE).withColumn("example_id", F.col("id").cast("bigint"))
    train, test = train_test_split(df, "example_id")
    tr = {(r["label"], tuple(r["indices"]), tuple(r["feature_values"])) for r in train.collect()}
    te = {(r["label"], tuple(r["indices"]), tuple(r["feature_values"])) for r in test.collect()}
    assert not (tr & te)
