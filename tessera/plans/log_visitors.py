"""What visitors of a site do: who comes back, which pages their links lead to, and what broken lines look like."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.access_logs import access_lines, rejected_lines
from tessera.plans.log_archive import requests
from tessera.session import run_dir
from tessera.sinks.tables import write_and_read

#: Entries of a client summary, as a power of 2: estimates are off by about 0.8 % of the clients compared.
SUMMARY_BITS = 14
SITE = "https://www.example.com"
#: The share of visitors who follow a link rather than start anew.
FOLLOWING = 0.85
ANY = "<*>"


# ---------------------------------------------------------------- returning clients

def monthly_clients(rows: DataFrame, bits: int = SUMMARY_BITS) -> DataFrame:
    """A sketch of the distinct client addresses of each month (its first day), of bounded size.

    Sketches of the same month from several logs can be merged with ``theta_union_agg``.
    """
    known = rows.where(F.col("ip").isNotNull() & F.col("day").isNotNull())
    return known.groupBy(F.trunc("day", "month").alias("month")).agg(F.theta_sketch_agg("ip", bits).alias("sketch"))


def returning_clients(summaries: DataFrame) -> DataFrame:
    """For each two months of ``summaries``, estimates of the first one's clients, of those that came back
    in the second, and of those that didn't.  Only the summaries are read."""
    months = [row.month for row in summaries.select("month").orderBy("month").collect()]
    if not months:
        return summaries.select("month", F.col("month").alias("later_month"),
                                *(F.lit(0).cast("long").alias(c) for c in ("clients", "returned", "lost")))
    every = F.array(*[F.lit(m) for m in months])
    earlier = summaries.withColumn("later_month", F.explode(F.filter(every, lambda m: m > F.col("month"))))
    later = summaries.select(F.col("month").alias("later_month"), F.col("sketch").alias("later"))
    return earlier.join(later, "later_month").select(
        "month", "later_month", F.theta_sketch_estimate("sketch").alias("clients"),
        F.theta_sketch_estimate(F.theta_intersection("sketch", "later")).alias("returned"),
        F.theta_sketch_estimate(F.theta_difference("sketch", "later")).alias("lost"))


def log_returning_clients(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Store a summary of each month's clients under ``out``, and compare every two months by them."""
    rows = requests(access_lines(spark, tables), ("ip", "date_time"))
    summaries = write_and_read(spark, monthly_clients(rows), out or run_dir(spark, "log_returning_clients"))
    return returning_clients(summaries)


# ---------------------------------------------------------------- page rank

def page_of(target: Column) -> Column:
    """The page of a request or link: what stands before its query or fragment, ``/`` if that is empty."""
    page = F.regexp_extract(target, "^[^?#]*", 0)
    return F.when(page == "", "/").otherwise(page)


def followed_links(rows: DataFrame, site: str = SITE) -> DataFrame:
    """``source``, ``page`` and ``times`` of each link within ``site`` that visitors followed successfully.

    Links from a page to itself are left out.
    """
    rest = F.substr("referer", F.lit(len(site) + 1))
    inside = F.startswith("referer", F.lit(site)) & ((rest == "") | F.substring(rest, 1, 1).isin("/", "?", "#"))
    served = F.substring("status", 1, 1).isin("2", "3") & F.col("target").isNotNull()
    links = rows.where(inside & served).select(page_of(rest).alias("source"), page_of(F.col("target")).alias("page"))
    return links.where(F.col("source") != F.col("page")).groupBy("source", "page").agg(F.count("*").alias("times"))


def page_rank(links: DataFrame, work: str, tolerance: float = 0.001, steps: int = 4) -> DataFrame:
    """``page``, ``followed`` (links followed to it) and ``rank`` of every page at either end of ``links``.

    The rank is the chance to find a visitor there who follows a link with probability 0.85, as often as
    others did, and else, or where no link leads on, starts at any page.  Starting anew adds equally to all
    pages, so the sums run without it, and are scaled to add up to 1 at the end.

    Links are counted per pair of pages first; a page with very many of them is split by the join and
    added up within tasks before the shuffle.  Every ``steps`` steps the ranks are written to ``work``,
    until none grows by more than the share ``tolerance`` in a step.  As each step adds 0.85 times what the
    one before did, or less, what is then missing is about six times that.
    """
    spark = links.sparkSession
    out_of = links.groupBy("source").agg(F.sum("times").alias("all"))
    shares = write_and_read(spark, links.join(out_of, "source").select(
        "source", "page", "times", (FOLLOWING * F.col("times") / F.col("all")).alias("share")), f"{work}/links")
    ends = shares.select("page", "times").unionAll(shares.select("source", F.lit(0).cast("long")))
    pages = write_and_read(spark, ends.groupBy("page").agg(F.sum("times").alias("followed")), f"{work}/pages")
    ranks, turn, growth = pages.withColumn("value", F.lit(1.0)), 0, 1.0
    while growth and growth > tolerance:
        for _ in range(steps):
            sent = shares.join(ranks.select(F.col("page").alias("source"), "value"), "source") \
                .groupBy("page").agg(F.sum(F.col("share") * F.col("value")).alias("gain"))
            before = ranks.select("page", "followed", F.col("value").alias("before"))
            ranks = before.join(sent, "page", "left").withColumn("value", 1 + F.coalesce("gain", F.lit(0.0)))
        ranks = write_and_read(spark, ranks.select("page", "followed", "value", "before"), f"{work}/ranks-{turn}")
        growth = ranks.agg(F.max(F.col("value") / F.col("before") - 1)).first()[0]
        turn += 1
    total = ranks.agg(F.sum("value")).first()[0]
    return ranks.select("page", "followed", (F.col("value") / F.lit(total)).alias("rank"))


def log_page_rank(spark: SparkSession, tables: str, site: str = SITE) -> DataFrame:
    """A site's pages ranked by the links that visitors followed between them."""
    rows = requests(access_lines(spark, tables), ("request", "status", "referer"))
    return page_rank(followed_links(rows, site), run_dir(spark, "log_page_rank"))


# ---------------------------------------------------------------- shapes of broken lines

def line_shapes(lines: DataFrame) -> DataFrame:
    """Lines (``log_file``, ``line``) grouped by what they have in common.

    Lines are cut at single spaces and compared with those of as many pieces.  A piece that more than half
    of them have in the same place stays in the shape; any other becomes ``<*>``.  Returns ``shape``,
    ``lines``, ``log_files`` (different ones) and an ``example``.
    """
    pieces = lines.select("log_file", "line", F.split("line", " ", -1).alias("pieces")).withColumn("size", F.size("pieces"))
    sizes = pieces.groupBy("size").agg(F.count("*").alias("of_size"))
    at = pieces.select("size", F.posexplode("pieces").alias("place", "piece")).groupBy("size", "place", "piece").agg(
        F.count("*").alias("times"))
    common = at.join(sizes, "size").where(2 * F.col("times") > F.col("of_size")).groupBy("size").agg(
        F.map_from_entries(F.collect_list(F.struct("place", "piece"))).alias("common"))
    kept = F.transform("pieces", lambda piece, i: F.when(piece == F.col("common")[i], piece).otherwise(ANY))
    shape = F.when(F.col("common").isNull(), F.array_join(F.transform("pieces", lambda piece: F.lit(ANY)), " ")) \
        .otherwise(F.array_join(kept, " "))
    return pieces.join(common, "size", "left").groupBy(shape.alias("shape")).agg(
        F.count("*").alias("lines"), F.count_distinct("log_file").alias("log_files"), F.min("line").alias("example"))


def log_reject_shapes(spark: SparkSession, tables: str) -> DataFrame:
    """The kinds of lines that don't match the log format, with an example of each."""
    return line_shapes(rejected_lines(access_lines(spark, tables)))
