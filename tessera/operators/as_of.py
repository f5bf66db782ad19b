"""As-of joins: the greatest value that was known before a moment, for many moments at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def greatest_before(facts: DataFrame, asks: DataFrame, keys: Sequence[str], block: int) -> DataFrame:
    """Each distinct ask (``keys`` and ``at``) with ``value``: the greatest of its key's facts whose ``at``
    is smaller, NULL when there is none.

    ``at`` is a BIGINT and ``value`` anything that can be compared.  Time is cut into blocks of ``block``.
    A running maximum is taken within each block, and that of all blocks before it is added from one row
    for each of them.  So the rows of a busy key are spread over tasks, and no fact meets an ask by itself.
    """
    number = F.floor(F.col("at") / block).alias("block")
    kind = facts.schema["value"].dataType
    events = facts.select(*keys, "at", number, F.lit(True).alias("fact"), "value").unionByName(
        asks.select(*keys, "at").distinct().select("*", number, F.lit(False).alias("fact"),
                                                   F.lit(None).cast(kind).alias("value")))
    # of events at the same moment, the asks come first: a fact is known only after it
    so_far = Window.partitionBy(*keys, "block").orderBy("at", "fact").rowsBetween(Window.unboundedPreceding, 0)
    within = events.withColumn("within", F.max("value").over(so_far)).where(~F.col("fact")).drop("value", "fact")
    earlier = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.groupBy(*keys, "block").agg(F.max("value").alias("value")).select(
        *keys, "block", F.max("value").over(earlier).alias("before"))
    return within.join(blocks, [*keys, "block"]).select(*keys, "at", F.greatest("within", "before").alias("value"))
