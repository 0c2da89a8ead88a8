"""Vector operators: entries, densify, per-feature moments, normalization and scaling.

Sparse vectors stay sparse: moments are computed from the stored entries
alone and merged with the implicit zeros analytically (Chan's parallel
variance formula), so a 2^20-wide vector costs only its stored entries.
Per-feature tables (one row per dataset and feature) are bounded by the
dataset widths, not by the number of examples, so they may be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureworks.functions.vectors import dense_when_sized, l2_norm, max_abs

# Largest per-feature table (rows) that is broadcast to every task.
BROADCAST_FEATURE_LIMIT = 1 << 22


def vector_entries(df: DataFrame, keys: Sequence[str], indices: str = "indices", values: str = "feature_values") -> DataFrame:
    """One row per stored entry: keys..., ``feature`` (its index) and ``value``."""
    e = df.select(*keys, F.explode(F.arrays_zip(F.col(indices).alias("i"), F.col(values).alias("v"))).alias("_e"))
    return e.select(*keys, F.col("_e.i").cast("int").alias("feature"), F.col("_e.v").alias("value"))


def dense_entries(
    df: DataFrame, keys: Sequence[str], size: str = "size", indices: str = "indices", values: str = "feature_values"
) -> DataFrame:
    """One row per position 0..size-1 of each vector: keys..., ``feature`` and ``value`` (0.0 where nothing is stored).

    Written as the stored entries plus the absent positions
    (``array_except`` of all positions and the stored indices), so each
    generated row carries only the keys, never the vector itself.
    """
    stored = vector_entries(df, keys, indices, values)
    absent = df.filter(F.col(size) > 0).select(
        *keys, F.explode(F.array_except(F.sequence(F.lit(0), F.col(size) - 1), F.col(indices))).alias("feature")
    )
    return stored.unionByName(absent.select(*keys, F.col("feature").cast("int"), F.lit(0.0).alias("value")))


def densify(df: DataFrame, size: str = "size", indices: str = "indices", values: str = "feature_values", out: str = "dense") -> DataFrame:
    """Add ``out``: the dense array of each sparse vector, implicit zeros written out."""
    return df.withColumn(out, dense_when_sized(size, indices, values))


def normalize(df: DataFrame, p: float, values: str = "feature_values", out: str = "normalized") -> DataFrame:
    """Add ``out`` = values / ||values||_p for p = 2 or p = inf; a zero vector is unchanged, NaN spreads."""
    if p == 2:
        norm = l2_norm(values)
    elif p == float("inf"):
        norm = max_abs(values)
    else:
        raise ValueError("p must be 2 or inf")
    # The norm is bound to a lambda variable, so it is computed once a row, not once an entry.
    scaled = F.transform(F.array(norm), lambda n: F.when(n == 0, F.col(values)).otherwise(F.transform(values, lambda x: x / n)))
    return df.withColumn(out, F.element_at(scaled, 1))


def feature_moments(
    df: DataFrame, group: str = "dataset", size: str = "size", indices: str = "indices", values: str = "feature_values"
) -> DataFrame:
    """(group, feature, n, mean, std) for every feature 0..size-1, implicit zeros included.

    ``std`` uses divisor n - 1 (null when n = 1).  A NaN value makes that
    feature's mean and std NaN.  Each group's rows must share one width.
    """
    widths = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.max(size).alias("_width"))
    every = widths.select(group, "n", F.explode(F.sequence(F.lit(0), F.col("_width") - 1)).alias("feature")).filter(
        F.col("_width") > 0
    )
    stored = vector_entries(df, [group], indices, values).groupBy(group, "feature").agg(
        F.count(F.lit(1)).alias("k"), F.avg("value").alias("_mu"), F.var_pop("value").alias("_var")
    )
    j = every.join(stored, [group, "feature"], "left")
    k = F.coalesce(F.col("k"), F.lit(0)).cast("double")
    n = F.col("n").cast("double")
    mu_s = F.coalesce(F.col("_mu"), F.lit(0.0))
    m2 = F.coalesce(F.col("_var"), F.lit(0.0)) * k + k * (n - k) / n * mu_s * mu_s
    return j.select(
        group,
        F.col("feature").cast("int"),
        F.col("n").cast("bigint"),
        (k * mu_s / n).alias("mean"),
        F.when(F.col("n") > 1, F.sqrt(m2 / (n - 1.0))).alias("std"),
    )


def small_table(table: DataFrame, bound: int) -> DataFrame:
    """Broadcast a table whose row count is known to be at most ``bound``, when that bound is small."""
    return F.broadcast(table) if bound <= BROADCAST_FEATURE_LIMIT else table


def scale_entries(entries: DataFrame, moments: DataFrame, bound: int, group: str = "dataset", center: bool = False) -> DataFrame:
    """Add ``scaled``: value / std (or (value - mean) / std when centering); 0 where std is 0 or null."""
    stats = small_table(moments.select(group, "feature", "mean", "std"), bound)
    j = entries.join(stats, [group, "feature"], "left")
    x = F.col("value") - F.col("mean") if center else F.col("value")
    scaled = F.when(F.col("std").isNull() | (F.col("std") == 0), F.lit(0.0)).otherwise(x / F.col("std"))
    return j.withColumn("scaled", scaled).drop("mean", "std")


def width_bound(df: DataFrame, group: str = "dataset", size: str = "size") -> int:
    """Sum over groups of the widest vector: the row count of any per-feature table."""
    row = df.groupBy(group).agg(F.max(size).alias("w")).agg(F.coalesce(F.sum("w"), F.lit(0))).first()
    return int(row[0])
