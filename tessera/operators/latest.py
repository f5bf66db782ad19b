"""Latest row per key: what an upserting table keeps when writes arrive in some order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the greatest ``order``.

    ``order`` is compared field by field (a struct), and must be unique per row so
    the winner does not depend on row order.  ``max_by`` is a regular aggregate: each
    task reduces its rows per key before the shuffle, so a hot key sends one row per
    task, and it also runs as a stateful aggregate on a stream.
    """
    picked = F.max_by(F.struct(*values), F.struct(*order)).alias("_latest")
    return (df.groupBy(*keys).agg(picked)
            .select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values]))
