"""Plan-shaping helpers: null-safe key joins, broadcasts behind a size check,
and a barrier that stops filters from being pushed below a point."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a small lookup table (a dataset catalog, say) may have to be broadcast.
BROADCAST_LOOKUP_ROWS = 100_000


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` compared with ``<=>``: a null key matches a null key.

    Unlike an equality join, this lets Catalyst infer no ``isnotnull`` filter
    to push into either side, so branches built from one intermediate keep
    the same plan below the join.
    """
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = eq if cond is None else cond & eq
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def broadcast_if_small(table: DataFrame, max_rows: int = BROADCAST_LOOKUP_ROWS) -> DataFrame:
    """``table`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap however
    large the table is; a larger table is joined with a shuffle instead.
    """
    n = table.limit(max_rows + 1).count()
    return F.broadcast(table) if n <= max_rows else table


def evaluate_once(df: DataFrame) -> DataFrame:
    """``df`` unchanged, behind a point that no filter is pushed below.

    Catalyst pushes filters below projections by copying the projected
    expressions into the condition (higher-order functions get no common
    subexpression elimination, so a filter on a parse result re-runs the
    parse), and below aggregates and shuffles when they test a grouping key,
    which makes otherwise equal branches differ so their shuffle is no longer
    shared.  A one-element ``inline`` is a generator, and filters on a
    generator's output stay above it.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def join_spread(left: DataFrame, table: DataFrame, key: str, rows: str, parts: int = 10_000) -> DataFrame:
    """Join ``left`` with ``table`` (one row per ``key``) so that no key's rows meet in one task when they are many.

    ``rows`` is the table's column with the number of ``left`` rows per key.
    Keys with more than a share of 1/parts of all rows, fewer than ``parts`` by
    that definition, are broadcast; all others are shuffled.
    """
    least = F.lit((table.agg(F.sum(rows)).first()[0] or 0) / parts)
    frequent, others = (table.where(c).drop(rows) for c in (F.col(rows) > least, F.col(rows) <= least))
    return left.join(F.broadcast(frequent), key).unionByName(left.join(others, key))
