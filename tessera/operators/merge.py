"""Merges of a batch of changes into an existing keyed table.

Both are one shuffle join on the key; neither side is broadcast because both grow
with the data.  Adaptive execution splits a skewed key's partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(base: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every key of ``base`` or ``changes``; a key in ``changes`` takes all its columns
    from there (NULLs included), other rows of ``base`` stay unchanged.

    ``changes`` must hold one row per key.  Merging the same changes twice gives the
    same table.
    """
    columns = base.columns
    values = [c for c in columns if c not in keys]
    b = base.select(*keys, *[F.col(v).alias(f"_b_{v}") for v in values])
    c = changes.select(*keys, *[F.col(v).alias(f"_c_{v}") for v in values],
                       F.lit(True).alias("_changed"))
    joined = b.join(c, list(keys), "full_outer")
    picked = [F.when(F.col("_changed"), F.col(f"_c_{v}")).otherwise(F.col(f"_b_{v}")).alias(v)
              for v in values]
    return joined.select(*keys, *picked).select(*columns)


def add_counters(base: DataFrame, increments: DataFrame, keys: Sequence[str],
                 value: str) -> DataFrame:
    """Every key of either side with ``value`` = stored value + increment, a missing
    side counting as 0.  ``increments`` must hold one row per key."""
    b = base.select(*keys, F.col(value).alias("_b"))
    i = increments.select(*keys, F.col(value).alias("_i"))
    total = F.coalesce(F.col("_b"), F.lit(0)) + F.coalesce(F.col("_i"), F.lit(0))
    return b.join(i, list(keys), "full_outer").select(*keys, total.alias(value))
