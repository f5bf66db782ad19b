"""Reusable operators on small hand-built tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.categories import totals_by_category
from tessera.operators.merge import add_counters, upsert
from tessera.operators.ranking import limit_then_sort
from tessera.operators.rows import keep_rows


def test_upsert_takes_every_column_from_the_change_nulls_included(spark):
    base = spark.createDataFrame([("a", 1, 10.0, "x"), ("b", 1, 20.0, "y")],
                                 "k string, h int, v double, t string")
    changes = spark.createDataFrame([("a", 1, None, None), ("c", 2, 5.0, "z")],
                                    "k string, h int, v double, t string")
    got = sorted(tuple(r) for r in upsert(base, changes, ["k", "h"]).collect())
    assert got == [("a", 1, None, None), ("b", 1, 20.0, "y"), ("c", 2, 5.0, "z")]


def test_add_counters_counts_a_missing_side_as_zero(spark):
    base = spark.createDataFrame([("a", 3), ("b", 4)], "k string, n bigint")
    inc = spark.createDataFrame([("a", 2), ("c", -1)], "k string, n bigint")
    got = sorted(tuple(r) for r in add_counters(base, inc, ["k"], "n").collect())
    assert got == [("a", 5), ("b", 4), ("c", -1)]


def test_totals_by_category_fills_zeros_in_order(spark):
    df = spark.createDataFrame([("x", 2), ("x", 3), ("z", 1), ("other", 9)],
                               "c string, n bigint")
    got = [tuple(r) for r in totals_by_category(df, "c", ["x", "y", "z"],
                                                {"total": F.col("n")}, "c",
                                                position_col="pos").collect()]
    assert got == [(1, "x", 5), (2, "y", 0), (3, "z", 1)]


def test_keep_rows_keeps_rows_and_columns(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "i int, s string")
    got = keep_rows(df, F.col("s").isNotNull())
    assert got.columns == ["i", "s"] and [tuple(r) for r in got.collect()] == [(1, "a"),
                                                                               (3, "c")]


def test_limit_then_sort_is_not_a_top_k(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 9)], "k string, n bigint")
    got = [tuple(r) for r in limit_then_sort(df, [F.asc("k")], [F.desc("n"), F.asc("k")],
                                             2).collect()]
    assert got == [(1, "b", 2), (2, "a", 1)]
