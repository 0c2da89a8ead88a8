"""Sampling and set difference: keyed samples, content subtraction and train/test splits.

Samples are decided per key by a hash (``functions.keys``), so they need no
shuffle and do not change with partitioning or recomputation.  Subtraction
compares vectors by content -- the same values at every position, whatever
zeros are stored -- and keeps the multiplicity of surviving rows, like an
RDD ``subtract`` and unlike SQL ``EXCEPT``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureworks.functions.keys import in_keyed_sample
from featureworks.functions.vectors import nonzero_entries


def keyed_sample(df: DataFrame, key: str, fraction: float = 0.6, seed: int | str = 11) -> DataFrame:
    """Rows whose key hashes below ``fraction``; every copy of a kept key is kept."""
    return df.filter(in_keyed_sample(F.col(key), fraction, seed))


def keyed_remainder(df: DataFrame, key: str, fraction: float = 0.6, seed: int | str = 11) -> DataFrame:
    """The rows ``keyed_sample`` leaves out."""
    return df.filter(~in_keyed_sample(F.col(key), fraction, seed))


def bernoulli_sample(df: DataFrame, fraction: float = 0.6, seed: int = 11, key: str | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With ``key`` the choice is a hash of the key (reproducible under any
    partitioning); without it, Spark's per-partition random sampler is used.
    """
    if key is not None:
        return keyed_sample(df, key, fraction, seed)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def subtract_rows(left: DataFrame, right: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    """Left rows equal to no right row on ``on`` (all columns by default), nulls equal; duplicates stay."""
    cols = list(on) if on else left.columns
    keys = right.select(*cols).distinct()
    cond = [left[c].eqNullSafe(keys[c]) for c in cols]
    return left.join(keys, cond, "left_anti")


def content_key(indices: str = "indices", values: str = "feature_values") -> Column:
    """Comparable content of a sparse vector: its non-zero entries (NaN kept, -0.0 dropped as zero)."""
    return nonzero_entries(indices, values)


def subtract_content(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str] = ("dataset", "size"),
    label: str = "label",
    indices: str = "indices",
    values: str = "feature_values",
) -> DataFrame:
    """Left rows whose (by, label, vector content) equals no right row's; label nulls compare equal.

    The right side is reduced to distinct contents first, so a large group of
    identical copies becomes one row before the anti-join shuffle.
    """
    right_keys = right.select(*by, label, content_key(indices, values).alias("_content")).distinct()
    tagged = left.withColumn("_content", content_key(indices, values))
    cond = [tagged[c] == right_keys[c] for c in by]
    cond += [tagged[label].eqNullSafe(right_keys[label]), tagged["_content"] == right_keys["_content"]]
    return tagged.join(right_keys, cond, "left_anti").drop("_content")


def train_test_split(
    df: DataFrame, key: str, fraction: float = 0.6, seed: int | str = 11, **content
) -> tuple[DataFrame, DataFrame]:
    """(train, test): the keyed sample, and the other rows minus any equal in content to a training row."""
    train = keyed_sample(df, key, fraction, seed)
    test = subtract_content(keyed_remainder(df, key, fraction, seed), train, **content)
    return train, test
