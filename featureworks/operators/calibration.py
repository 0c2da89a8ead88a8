"""Isotonic regression: from scores to probabilities that never decrease with the score.

Pooling neighbours that are out of order until none is left gives the best
non-decreasing fit, and it may start anywhere: scores are first pooled within
ranges, side by side, and the pools that remain are then pooled per group.
Few do remain, since their shares of positives all differ: m rows leave at most
about m^(2/3) pools.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from featureworks.operators.joins import join_null_safe
from featureworks.operators.ordered import DEFAULT_BLOCKS, quantile_edges, with_block
from featureworks.session import materialize


def pools(n: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """For each entry the first entry of its pool; neighbours join until shares of positives strictly rise."""
    firsts, sizes, hits = [], [], []
    for i, (size, hit) in enumerate(zip(n.tolist(), positives.tolist())):
        first = i
        while firsts and hits[-1] * size >= hit * sizes[-1]:
            first, size, hit = firsts.pop(), size + sizes.pop(), hit + hits.pop()
        firsts.append(first)
        sizes.append(size)
        hits.append(hit)
    return np.repeat(firsts, np.diff([*firsts, len(n)])) if firsts else np.zeros(0, dtype=int)


def isotonic_shares(counts: DataFrame, group: str, score: str, blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """(group, score, n, share): the non-decreasing function of ``score`` closest to the shares pos / n by least squares.

    ``counts`` is (group, score, n, pos) with one row per group and distinct score, without nulls.
    """
    edges = quantile_edges(counts, group, score, blocks)
    ranged = with_block(join_null_safe(counts, edges, [group]), "_edges", score, "_block", blocks)
    kinds = {f.name: f for f in counts.schema.fields}

    def within_range(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(score, ignore_index=True)
        return rows.assign(_pool=rows[score].to_numpy()[pools(rows["n"].to_numpy(), rows["pos"].to_numpy())])

    def within_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_pool", ignore_index=True)
        of = pools(rows["n"].to_numpy(), rows["pos"].to_numpy())
        sums = rows[["n", "pos"]].groupby(of).transform("sum")
        return rows[[group, "_pool"]].assign(share=sums["pos"] / sums["n"])

    pool = StructField("_pool", kinds[score].dataType)
    first = ranged.select(group, score, "n", "pos", "_block").groupBy(group, "_block")
    pooled = materialize(
        first.applyInPandas(lambda rows: within_range(rows)[[group, score, "n", "pos", "_pool"]], StructType([kinds[c] for c in (group, score, "n", "pos")] + [pool]))
    )
    left = pooled.groupBy(group, "_pool").agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"))
    shares = left.groupBy(group).applyInPandas(within_group, StructType([kinds[group], pool]).add("share", "double"))
    return pooled.join(shares, [group, "_pool"]).select(group, score, "n", "share")
