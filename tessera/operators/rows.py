"""Row selection that keeps expensive expressions evaluated once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``df`` where ``condition`` holds.

    A plain ``filter`` on a column computed by an expensive expression (a regex
    extraction, say) is pushed by the optimizer below the projection or aggregate that
    computes it, so the expression runs twice per input row.  Expressed as a generator
    (zero or one output row per input row) the selection stays where it is written.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(condition, F.array(row))))
