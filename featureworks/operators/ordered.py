"""Running totals in key order without putting a whole group in one task.

A window ``partitionBy(group).orderBy(key)`` sends every row of a group to
one task, so one large group (a hot model, say) would be a single serial
sort.  ``running_totals`` splits each group into up to ``blocks`` key ranges
cut at approximate quantiles, sums each block, turns the block sums into
offsets (a window over at most ``blocks`` rows per group) and runs the
window only inside each block.  Every step is a built-in aggregate or window;
the result is exact whatever the quantile error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureworks.operators.joins import join_null_safe

DEFAULT_BLOCKS = 1000


def quantile_edges(df: DataFrame, group: str, key: str, blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """(group, _edges): up to ``blocks - 1`` distinct approximate quantiles of ``key`` per group."""
    probs = [i / blocks for i in range(1, blocks)]
    return df.groupBy(group).agg(F.array_distinct(F.percentile_approx(key, probs, 10 * blocks)).alias("_edges"))


def with_block(df: DataFrame, edges: str, key: str, out: str, blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """Add ``out``: the number of entries of the ascending array ``edges`` below ``key`` (0 for a null key).

    A binary search of ``ceil(log2(blocks))`` steps, each a plain comparison
    with one array element, so the work per row stays logarithmic and inside
    generated code instead of a lambda over every edge.
    """
    step = 1 << max(0, (max(blocks - 1, 1)).bit_length() - 1)
    df = df.withColumn(out, F.lit(0))
    while step >= 1:
        probe = F.try_element_at(F.col(edges), F.col(out) + F.lit(step))
        df = df.withColumn(out, F.when(probe < F.col(key), F.col(out) + F.lit(step)).otherwise(F.col(out)))
        step //= 2
    return df


def running_totals(
    df: DataFrame, group: str, key: str, values: Sequence[str], blocks: int = DEFAULT_BLOCKS
) -> DataFrame:
    """Add ``<v>_below``: the sum of ``v`` over rows of the same group with a smaller ``key``.

    ``df`` must hold one row per (group, key), as after a ``groupBy(group, key)``.
    """
    edges = quantile_edges(df, group, key, blocks)
    tagged = with_block(join_null_safe(df, edges, [group]), "_edges", key, "_block", blocks).drop("_edges")

    per_block = tagged.groupBy(group, "_block").agg(*[F.sum(v).alias(f"_bt_{v}") for v in values])
    before_block = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        group, "_block", *[F.coalesce(F.sum(f"_bt_{v}").over(before_block), F.lit(0)).alias(f"_off_{v}") for v in values]
    )

    before_row = Window.partitionBy(group, "_block").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    inside = tagged.select(
        *df.columns, "_block", *[F.coalesce(F.sum(v).over(before_row), F.lit(0)).alias(f"_in_{v}") for v in values]
    )
    joined = join_null_safe(inside, offsets, [group, "_block"])
    return joined.select(*df.columns, *[(F.col(f"_off_{v}") + F.col(f"_in_{v}")).alias(f"{v}_below") for v in values])
