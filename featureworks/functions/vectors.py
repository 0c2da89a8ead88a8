"""Column expressions over vectors stored as plain arrays.

A sparse vector is three columns: ``size`` (width), ``indices`` (0-based,
ascending) and ``feature_values``.  A dense vector is one ``array<double>``.
Keeping vectors as arrays (rather than ``VectorUDT``) lets Catalyst see every
operation, so it runs as built-in higher-order functions on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def densify(size: Column | str, indices: Column | str, values: Column | str) -> Column:
    """Dense ``array<double>`` of length ``size``: the stored value at each index, 0.0 elsewhere.

    Stored values are copied unchanged (NaN and -0.0 included).  When an index
    is stored twice, its first entry wins.  Each stored value is put behind the
    zeros between it and the one before, so the time grows with ``size`` only.
    """
    idx, zero, none = _col(indices), F.lit(0.0), F.array().cast("array<double>")

    def run(entry: Column, k: Column) -> Column:
        gap = entry["i"] - F.coalesce(F.get(idx, k - 1), F.lit(-1)) - 1
        return F.when(gap >= 0, F.concat(F.array_repeat(zero, gap.cast("int")), F.array(entry["v"]))).otherwise(none)

    stored = F.flatten(F.transform(F.arrays_zip(idx.alias("i"), _col(values).alias("v")), run))
    return F.slice(F.concat(F.coalesce(stored, none), F.array_repeat(zero, _col(size).cast("int"))), F.lit(1), _col(size)).alias("dense")


def dense_when_sized(size: Column | str, indices: Column | str, values: Column | str) -> Column:
    """``densify`` that gives an empty array for width 0."""
    return F.when(_col(size) > 0, densify(size, indices, values)).otherwise(F.array().cast("array<double>"))


def sum_of_squares(values: Column | str) -> Column:
    """Sum of squares of a double array (NaN propagates)."""
    return F.aggregate(_col(values), F.lit(0.0), lambda acc, x: acc + x * x)


def l2_norm(values: Column | str) -> Column:
    """Euclidean norm of a double array."""
    return F.sqrt(sum_of_squares(values))


def max_abs(values: Column | str) -> Column:
    """Largest absolute value of a double array; NaN if any value is NaN."""
    return F.aggregate(
        _col(values),
        F.lit(0.0),
        lambda acc, x: F.when(F.isnan(acc) | F.isnan(x), F.lit(float("nan"))).otherwise(F.greatest(acc, F.abs(x))),
    )


def scale_values(values: Column | str, divisor: Column) -> Column:
    """Divide every value by ``divisor``; a zero divisor leaves the values unchanged."""
    return F.when(divisor == 0, _col(values)).otherwise(F.transform(_col(values), lambda x: x / divisor))


def literal_vector(weights: Sequence[float]) -> Column:
    """A constant ``array<double>`` holding model weights."""
    return F.array(*[F.lit(float(w)) for w in weights]).cast("array<double>")


def sparse_dot(indices: Column | str, values: Column | str, weights: Column) -> Column:
    """w . x for a sparse vector and a dense weight array (0-based indices).

    The lookup never raises: Catalyst may evaluate a pushed-down predicate on
    this value before an upstream validity filter, so an out-of-range index
    must give null rather than fail the job.
    """
    return F.aggregate(
        F.arrays_zip(_col(indices).alias("i"), _col(values).alias("v")),
        F.lit(0.0),
        lambda acc, e: acc + e["v"] * F.get(weights, e["i"]),
    )


def dense_dot(features: Column | str, weights: Column) -> Column:
    """w . x for two dense arrays of the same length."""
    return F.aggregate(F.zip_with(_col(features), weights, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)


def nonzero_entries(indices: Column | str, values: Column | str) -> Column:
    """The (i, v) entries whose value is not zero; -0.0 counts as zero, NaN stays.

    Two sparse vectors of the same width hold equal values at every position
    exactly when these arrays are equal, whatever zeros each stores explicitly.
    """
    zipped = F.arrays_zip(_col(indices).alias("i"), _col(values).alias("v"))
    return F.filter(zipped, lambda e: F.isnan(e["v"]) | (e["v"] != F.lit(0.0)))


def has_nan(values: Column | str) -> Column:
    """True when any value is NaN."""
    return F.exists(_col(values), lambda x: F.isnan(x))
