"""Keyed, partition-independent sampling expressions.

A row is sampled from a hash of its key rather than from a per-partition
random stream, so the same rows are chosen however the data is partitioned,
ordered or recomputed after a lost executor, and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = float(1 << 32)


def keyed_unit_hash(key: Column | str, seed: int | str = 11) -> Column:
    """First 8 hex digits of ``md5(seed + ':' + key)`` read as an unsigned 32-bit integer."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def in_keyed_sample(key: Column | str, fraction: float = 0.6, seed: int | str = 11) -> Column:
    """True when the key's unit hash falls below ``fraction * 2^32``."""
    return keyed_unit_hash(key, seed).cast("double") < F.lit(fraction * _TWO_32)
