"""Top-n rankings over grouped counts.

``top_n`` sorts then limits, which Spark plans as ``TakeOrderedAndProject``: every task
keeps only its best ``n`` rows and the final merge sees ``n`` rows per task, so the
cost does not grow with the number of groups.  The rank is then numbered over those
at most ``n`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _orderings(order: list[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def top_n(df: DataFrame, order: list[Column | str], n: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` with a gap-free 1-based rank.

    ``order`` must be total (end with a unique key) so ties are broken the same way
    on every run.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    ordered = _orderings(order)
    best = df.orderBy(*ordered).limit(n)
    # The window runs over at most n rows, the output of the limit.
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*ordered)))
    return ranked.select(rank_col, *[c for c in df.columns])


def limit_then_sort(df: DataFrame, pick_order: list[Column | str],
                    final_order: list[Column | str], n: int,
                    position_col: str = "position") -> DataFrame:
    """Keep the first ``n`` rows in ``pick_order``, then number them in ``final_order``.

    This is not a top-k: the rows kept are chosen by ``pick_order`` before the final
    sort.  ``pick_order`` makes the choice repeatable.
    """
    kept = df.orderBy(*_orderings(pick_order)).limit(n)
    numbered = kept.withColumn(position_col,
                               F.row_number().over(Window.orderBy(*_orderings(final_order))))
    return numbered.select(position_col, *df.columns)
