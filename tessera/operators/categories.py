"""Per-category totals over a fixed list of categories, zeros included.

The totals are one global aggregate (each task folds its rows into one partial row,
so nothing is shuffled but one row per task), then unpivoted into one row per
category.  A category without rows still gets its row, with 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def totals_by_category(df: DataFrame, category: Column | str, categories: Sequence[str],
                       measures: Mapping[str, Column], category_col: str,
                       position_col: str | None = None) -> DataFrame:
    """One row per entry of ``categories`` with each measure summed over its rows.

    ``measures`` maps output names to per-row numeric expressions.  Output columns are
    ``[position_col], category_col, *measures``; sums of an empty category are 0.
    """
    cat = F.col(category) if isinstance(category, str) else category
    sums = []
    for i, c in enumerate(categories):
        for name, expr in measures.items():
            sums.append(F.coalesce(F.sum(F.when(cat == F.lit(c), expr)), F.lit(0))
                        .alias(f"_{name}_{i}"))
    one_row = df.agg(*sums)
    rows = []
    for i, c in enumerate(categories):
        fields = [F.lit(c).alias(category_col)]
        if position_col:
            fields.insert(0, F.lit(i + 1).alias(position_col))
        fields += [F.col(f"_{name}_{i}").alias(name) for name in measures]
        rows.append(F.struct(*fields))
    return one_row.select(F.inline(F.array(*rows)))
