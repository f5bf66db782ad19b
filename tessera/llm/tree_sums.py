"""Sums over the subtrees of trees, by parallel tree contraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tessera.session import run_dir
from tessera.sinks.tables import write_and_read


def subtree_sums(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """``node`` and, for each of ``values``, the sum over the node and all below it.

    ``nodes`` has one row for each ``node``, its ``parent`` (null for a root) and ``values`` as BIGINT.
    No nodes give no rows.

    Each pass rakes the leaves, whose sums are then complete, into their parents, and compresses chains:
    of the nodes that have a single child left, some that aren't neighbours are taken out, and the child
    hangs on the parent instead, carrying what the node had.  When all nodes are gone, those taken out come
    back in reverse order, each with the sum of its child added.  So the number of passes grows with the
    logarithm of the tree's size, however deep it is.  Every pass is written to the shared folder, so that
    a lost executor costs one pass.
    """
    spark, folder = nodes.sparkSession, run_dir(nodes.sparkSession, "subtrees")
    own = lambda: [F.col(v) for v in values]
    carried = [f"carried_{v}" for v in values]

    def mark(node: str) -> Column:
        return F.xxhash64(node, F.lit(turn))

    left = nodes.select("node", "parent", *own(), *(F.lit(0).cast("long").alias(c) for c in carried))
    done, taken, turn = [], [], 0
    while not left.isEmpty():
        inner = left.where("parent is not null").select(F.col("parent").alias("inner")).distinct()
        marked = write_and_read(spark, left.join(inner, left["node"] == inner["inner"], "left"), f"{folder}/marked-{turn}")
        leaf = F.col("inner").isNull()
        done.append(marked.where(leaf).select("node", *own()))

        gained = marked.where("parent is not null").groupBy(F.col("parent").alias("above")).agg(
            F.count_if(~leaf).alias("children"), F.max(F.when(~leaf, F.col("node"))).alias("child"),
            *(F.coalesce(F.sum(F.when(leaf, F.col(v) + F.col(c))), F.lit(0)).alias(f"gained_{v}")
              for v, c in zip(values, carried)))
        out = (F.col("children") == 1) & F.col("parent").isNotNull() & (mark("node") > F.greatest(mark("parent"), mark("child")))
        raked = marked.where(~leaf).join(gained, F.col("node") == F.col("above")).select(
            "node", "parent", out.alias("out"), *((F.col(v) + F.col(f"gained_{v}")).alias(v) for v in values), *carried)

        chosen = raked.where("out").select(
            F.col("node").alias("between"), F.col("parent").alias("above"), *(F.col(v).alias(f"own_{v}") for v in values),
            *(F.col(c).alias(f"own_{c}") for c in carried))
        hung = write_and_read(spark, raked.where("not out").join(chosen, F.col("parent") == F.col("between"), "left"),
                              f"{folder}/hung-{turn}")
        taken.append(hung.where("between is not null").select(
            F.col("between").alias("back"), F.col("node").alias("child"),
            *((F.col(f"own_{v}") + F.col(c)).alias(f"more_{v}") for v, c in zip(values, carried))))
        more = lambda v, c: F.coalesce(F.col(f"own_{v}") + F.col(f"own_{c}"), F.lit(0))
        left = hung.select("node", F.coalesce("above", "parent").alias("parent"), *own(),
                           *((F.col(c) + more(v, c)).alias(c) for v, c in zip(values, carried)))
        turn += 1

    sums = left.select("node", *own())
    for rows in done:
        sums = sums.unionAll(rows)
    for turn in reversed(range(len(taken))):
        if not taken[turn].isEmpty():
            sums = write_and_read(spark, sums, f"{folder}/sums-{turn}")
            sums = sums.unionAll(taken[turn].join(sums, F.col("child") == F.col("node")).select(
                F.col("back").alias("node"), *((F.col(v) + F.col(f"more_{v}")).alias(v) for v in values)))
    return sums
