"""The paths that visitors take through a site, and the site's daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.access_logs import access_lines
from tessera.plans.log_archive import (VISIT_FIELDS, VISITOR, count_slots, requests, sum_visits, visit_starts)
from tessera.session import run_dir
from tessera.sinks.tables import write_and_read

VISIT = (*VISITOR, "start")
POSITION = ("request_time", "log_file", "line_no")


def with_previous(steps: DataFrame, column: str, name: str) -> DataFrame:
    """Add, as ``name``, the value of ``column`` in the step before of the same visit; NULL for the first.

    Steps are put in order within slots of time.  The last value of each slot is handed to the next
    one, so a task holds one slot of a visit, however long the visit is.
    """
    order = F.struct(*POSITION)
    last = steps.groupBy(*VISIT, "slot").agg(F.max_by(F.struct(column), order)[column].alias("value"))
    carried = last.select(*VISIT, "slot", F.lag("value").over(Window.partitionBy(*VISIT).orderBy("slot")).alias("carried"))
    within = Window.partitionBy(*VISIT, "slot").orderBy(*POSITION)
    return steps.join(carried, [*VISIT, "slot"]).withColumn(
        name, F.when(F.row_number().over(within) == 1, F.col("carried")).otherwise(F.lag(column).over(within))).drop("carried")


def visit_paths(rows: DataFrame, gap_seconds: int, work: str) -> DataFrame:
    """Each three pages that follow each other in a visit: how many ``times``, and in how many ``visits``.

    ``rows`` are requests with an address and a time.  A page is a target without query or fragment; requests
    without one are no step, and neither is a page that repeats the one before it.
    """
    spark = rows.sparkSession
    rows = write_and_read(spark, rows.withColumn("slot", F.floor(F.unix_seconds("request_time") / (gap_seconds + 1))),
                          f"{work}/requests")
    starts = visit_starts(count_slots(rows, gap_seconds), gap_seconds).drop("last")
    steps = rows.where("target is not null").join(starts, [*VISITOR, "slot"]).select(
        *VISIT, "slot", *POSITION, F.regexp_extract("target", "^[^?#]*", 0).alias("page_3"))
    moves = with_previous(write_and_read(spark, steps, f"{work}/steps"), "page_3", "page_2").where(
        "page_2 is null or page_2 <> page_3")
    paths = with_previous(write_and_read(spark, moves, f"{work}/moves"), "page_2", "page_1").where("page_1 is not null")
    pages = ("page_1", "page_2", "page_3")
    return paths.groupBy(*pages, *VISIT).agg(F.count("*").alias("times")).groupBy(*pages).agg(
        F.sum("times").alias("times"), F.count("*").alias("visits"))


def log_visit_paths(spark: SparkSession, tables: str, gap_seconds: int = 1800) -> DataFrame:
    """How often which three pages follow each other within a visit."""
    rows = requests(access_lines(spark, tables), ("ip", "date_time", "request", "status", "agent"))
    return visit_paths(rows.where("ip is not null and request_time is not null"), gap_seconds,
                       run_dir(spark, "log_visit_paths"))


def daily_report(rows: DataFrame, gap_seconds: int, work: str) -> DataFrame:
    """Per UTC day of ``rows``: requests, visitors, new ones, visits begun, errors, bytes and the top page.

    Each figure is added up by itself and joined by day, so no task gets all requests of a busy day.
    """
    spark = rows.sparkSession
    rows = write_and_read(spark, rows.where("day is not null"), f"{work}/requests")
    totals = rows.groupBy("day").agg(
        F.count("*").alias("requests"), F.count_if(F.substring("status", 1, 1).isin("4", "5")).alias("errors"),
        F.coalesce(F.sum(F.col("bytes").cast("decimal(28,0)")), F.lit(0)).cast("decimal(38,0)").alias("bytes_total"))
    known = rows.where("ip is not null")
    visitors = known.groupBy("day", "ip").agg(F.lit(1)).groupBy("day").agg(F.count("*").alias("visitors"))
    new = known.groupBy("ip").agg(F.min("day").alias("day")).groupBy("day").agg(F.count("*").alias("new_visitors"))
    counted = write_and_read(spark, count_slots(known, gap_seconds), f"{work}/slots")
    visits = sum_visits(counted.join(visit_starts(counted, gap_seconds).drop("last"), [*VISITOR, "slot"])).groupBy(
        F.to_date("visit_start").alias("day")).agg(F.count("*").alias("visits"))
    pages = rows.where("target is not null").groupBy("day", F.regexp_extract("target", "^[^?#]*", 0).alias("page")).agg(
        F.count("*").alias("times"))
    most = pages.groupBy("day").agg(F.min(F.struct((-F.col("times")).alias("rank"), "page"))["page"].alias("top_page"))
    report = totals
    for part in (visitors, new, visits, most):
        report = report.join(part, "day", "left")
    return report.select("day", "requests", *[F.coalesce(c, F.lit(0).cast("long")).alias(c)
                                              for c in ("visitors", "new_visitors", "visits")],
                         "errors", "bytes_total", "top_page")


def access_daily_report(spark: SparkSession, tables: str, out: str | None = None, gap_seconds: int = 1800) -> DataFrame:
    """Write the daily report of a site's raw access logs as a table under ``out``, and return it."""
    rows = requests(access_lines(spark, tables), (*VISIT_FIELDS, "bytes"))
    report = daily_report(rows, gap_seconds, run_dir(spark, "access_daily_report"))
    return write_and_read(spark, report, out or run_dir(spark, "access_daily_report"))
