"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sinks.tables import write_and_read

#: Parts that the links of one node are spread over.
PARTS = 256


def _hang_on_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of each node on the smallest of them: the larger ones, or the smaller ones and the node.

    ``links`` has ``a > b``.  A node's links are dealt to parts.  Each part finds its smallest neighbour,
    the parts agree on one, and it is joined back by node and part, so no task gets all links of a node.
    Both sides grow with the links, so neither is broadcast.
    """
    around = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    around = around.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    least = around.groupBy("a", "part").agg(F.min("b").alias("least")).withColumn(
        "least", F.least("a", F.min("least").over(Window.partitionBy("a"))))
    joined = around.join(least.hint("merge"), ["a", "part"])
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame, work: str) -> DataFrame:
    """``node`` and ``root``, the smallest node that links reach, of every linked node but the roots.

    ``links`` has ``a`` and ``b`` of one type that can be ordered.  Links with a null end, from a node to
    itself, and repeated ones change nothing.  Each pass hangs nodes on smaller ones, until all hang on
    the smallest of their component; passes grow with the logarithm of the longest chain.  Every pass
    is written to ``work``, a folder that all executors reach, so a lost executor costs one pass.
    """
    spark = links.sparkSession
    current = links.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before, turn = None, 0
    while True:
        current = write_and_read(spark, current, f"{work}/{turn}")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, turn = state, turn + 1
        current = _hang_on_smallest(_hang_on_smallest(current, larger=True), larger=False)
