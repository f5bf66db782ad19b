"""Access-log jobs: parse combined-log-format lines and count requests by HTTP status.

Every job takes the folder holding the ``access_lines`` and ``status_catalog`` tables.
Counting jobs group on the extracted status first: one regex search per line, a
partial aggregate in every task, and at most ~1000 status codes reach the shuffle.
Only then is the tiny catalog joined in.  The catalog is reduced to distinct
three-digit codes, so it holds at most 1000 rows and is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import access_log as al
from tessera.operators.categories import totals_by_category
from tessera.operators.ranking import top_n
from tessera.operators.rows import keep_rows
from tessera.schemas import LOG_FIELDS
from tessera.session import run_dir, work_dir
from tessera.sinks.tables import write_and_read
from tessera.sources.tables import read_table
from tessera.sources.text_logs import read_log_lines


# ---------------------------------------------------------------- building blocks

def access_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The log table."""
    return read_table(spark, tables, "access_lines")


def status_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """The table of known status codes (one ``status`` column, codes may repeat)."""
    return read_table(spark, tables, "status_catalog")


def classify_catalog(catalog: DataFrame) -> DataFrame:
    """One row per distinct catalog value with its status class."""
    return (catalog.select("status").distinct()
            .select("status", al.status_class("status").alias("status_class")))


def known_statuses(catalog: DataFrame) -> DataFrame:
    """Catalog codes a log line can carry: distinct three-digit values, with class.

    Log statuses are always three ASCII digits, so other catalog values can never
    match; dropping them bounds this table at 1000 rows, which makes it safe to
    broadcast however large the catalog table is.
    """
    codes = catalog.select("status").where(F.col("status").rlike(r"^[0-9]{3}$")).distinct()
    return F.broadcast(codes.select("status", al.status_class("status").alias("status_class"),
                                    F.lit(True).alias("listed")))


def status_counts(lines: DataFrame, *keys: str, matched_only: bool = False) -> DataFrame:
    """Rows per (keys, status); status is '' for lines that do not match.

    With ``matched_only`` the '' group is dropped after the aggregate, where it is
    one row per task and key instead of a second regex search per line.
    """
    counts = lines.groupBy(*keys, al.log_status("line").alias("status")).agg(
        F.count(F.lit(1)).alias("n"))
    return keep_rows(counts, F.col("status") != "") if matched_only else counts


def with_outcome(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``outcome``: the class of a catalogued status, 'unlisted', or 'no_match'."""
    joined = counts.join(known_statuses(catalog), "status", "left")
    outcome = (F.when(F.col("status") == "", "no_match")
               .when(F.col("listed").isNull() | F.col("status_class").isNull(), "unlisted")
               .otherwise(F.col("status_class")))
    return joined.withColumn("outcome", outcome)


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ("log_file", "line_no"),
                fields: tuple[str, ...] = LOG_FIELDS) -> DataFrame:
    """One row per matching line with the requested fields; other lines give no row.

    The nine groups come from one regex pass (:func:`log_parts`); the generator keeps
    matching rows without a filter that the optimizer would copy below the projection
    and so run the regex twice.
    """
    with_parts = lines.select(*keep, al.log_parts("line").alias("parts"))
    row = F.struct(*[F.col(k) for k in keep],
                   *[al.parts_field("parts", f).alias(f) for f in fields])
    return with_parts.select(F.inline(F.when(al.parts_match("parts"), F.array(row))))


# ---------------------------------------------------------------- row-level jobs

def log_parse(spark: SparkSession, tables: str) -> DataFrame:
    """The nine combined-log-format fields of every matching access-log row."""
    return parse_lines(access_lines(spark, tables))


def log_valid_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Access-log rows whose line matches the log format, unchanged."""
    return access_lines(spark, tables).where(al.log_status("line") != "")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Rows whose line does not match the log format, with reason 'no_match'."""
    return (lines.where(al.log_status("line") == "")
            .select("log_file", "line_no", "line", F.lit("no_match").alias("reason")))


def log_rejected_lines(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Quarantine rows that do not match the log format, with reason 'no_match'.

    The rows are written as a quarantine table at ``out`` (a new folder under the
    session's checkpoint folder by default), and the written table is returned.
    """
    out = out or run_dir(spark, "log_rejected_lines")
    return write_and_read(spark, rejected_lines(access_lines(spark, tables)), out)


def catalog_join(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matching lines whose status is catalogued, with its class (broadcast join)."""
    statuses = keep_rows(
        lines.select("log_file", "line_no", al.log_status("line").alias("status")),
        F.col("status") != "")
    return (statuses.join(known_statuses(catalog), "status", "inner")
            .select("log_file", "line_no", "status", "status_class"))


def log_catalog_join(spark: SparkSession, tables: str) -> DataFrame:
    """Matching log lines whose status is in the catalog, with the status class."""
    return catalog_join(access_lines(spark, tables), status_catalog(spark, tables))


def unlisted_status(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matching lines whose status the catalog does not list.

    One anti join against the catalog codes plus '' (the status of a line that does
    not match) drops both catalogued and non-matching lines in a single probe.
    """
    excluded = known_statuses(catalog).select("status").unionByName(
        lines.sparkSession.range(1).select(F.lit("").alias("status")))
    statuses = lines.select("log_file", "line_no", al.log_status("line").alias("status"))
    return statuses.join(F.broadcast(excluded), "status", "left_anti") \
        .select("log_file", "line_no", "status")


def log_unlisted_status(spark: SparkSession, tables: str) -> DataFrame:
    """Matching log lines whose status is missing from the catalog."""
    return unlisted_status(access_lines(spark, tables), status_catalog(spark, tables))


def log_dedup_lines(spark: SparkSession, tables: str) -> DataFrame:
    """One row per (log_file, line_no): drops log files that were ingested twice.

    Copies of a file position are equal in every column, so a whole-row distinct is
    exact; it is a hash aggregate that removes copies inside each task first.
    """
    return access_lines(spark, tables).select("log_file", "line_no", "line").distinct()


# ---------------------------------------------------------------- status catalog

def log_status_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """The classified list of distinct status codes in the catalog table."""
    return classify_catalog(status_catalog(spark, tables))


def log_status_classify(spark: SparkSession, tables: str) -> DataFrame:
    """Each status seen in matching lines with its class and whether it is catalogued."""
    return log_status_code_counts(spark, tables).select("status", "status_class", "listed")


def log_status_code_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Matching lines per exact status code, with class and catalog membership."""
    counts = status_counts(access_lines(spark, tables), matched_only=True)
    codes = known_statuses(status_catalog(spark, tables)).select("status", "listed")
    return (counts.join(codes, "status", "left")
            .select("status", al.status_class("status").alias("status_class"),
                    F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
                    F.col("n").alias("requests")))


# ---------------------------------------------------------------- class counts

def class_counts(lines: DataFrame, catalog: DataFrame, position_col: str | None = None,
                 strict: bool = False) -> DataFrame:
    """Catalogued requests per status class: five rows, zeros included.

    A matching line whose status has no class (first digit not 1-5) is not counted;
    with ``strict`` the job fails on it instead.  The check runs on the per-status
    counts, not on every line.
    """
    counts = status_counts(lines, matched_only=True)
    if strict:
        classless = F.raise_error(F.concat(F.lit("status without a class: "),
                                           F.col("status")))
        # Checked inside the join key, which is evaluated for every per-status row.
        counts = counts.withColumn(
            "status", F.when(al.status_class("status").isNull(), classless.cast("string"))
            .otherwise(F.col("status")))
    counted = counts.join(known_statuses(catalog), "status", "inner")
    return totals_by_category(counted, "status_class", al.STATUS_CLASSES,
                              {"requests": F.col("n")}, "status_class",
                              position_col=position_col)


def log_status_class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogued requests per HTTP status class; always five rows."""
    return class_counts(access_lines(spark, tables), status_catalog(spark, tables))


def log_status_report(spark: SparkSession, tables: str, show: bool = True) -> DataFrame:
    """The five labelled report lines over the stored log table, printed in class order."""
    return status_report(access_lines(spark, tables), status_catalog(spark, tables), show=show)


def access_status_report(spark: SparkSession, log_location: str, catalog_tables: str,
                         show: bool = True) -> DataFrame:
    """The whole log job: read the text log files under ``log_location`` (one row per
    line), keep catalogued statuses from ``catalog_tables``' status catalog, and print
    the five report lines in class order."""
    lines = read_log_lines(spark, log_location)
    return status_report(lines, status_catalog(spark, catalog_tables), show=show)


def status_report(lines: DataFrame, catalog: DataFrame, show: bool = True) -> DataFrame:
    """The five labelled report lines, ``HttpStatusInfo : 12`` and so on, in class order.

    With ``show`` the five lines are printed; the returned DataFrame holds them as
    rows (position, status_class, requests, report_line).
    """
    counts = class_counts(lines, catalog, position_col="position")
    label = None
    for cls, text in zip(al.STATUS_CLASSES, al.REPORT_LABELS):
        cond = F.col("status_class") == cls
        label = F.when(cond, text) if label is None else label.when(cond, text)
    report = counts.select(F.col("position").cast("int").alias("position"), "status_class",
                           "requests",
                           F.concat(label, F.lit(" : "), F.col("requests").cast("string"))
                           .alias("report_line"))
    if show:
        # Printed and returned from one computation: the five rows are checkpointed to
        # the session's checkpoint folder, so returning them does not rescan the logs.
        work_dir(lines.sparkSession)
        report = report.checkpoint(eager=True)
        for row in report.orderBy("position").collect():
            print(row["report_line"])
    return report


def log_line_outcome_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Every row counted once: per status class, 'unlisted' or 'no_match' (7 rows)."""
    outcomes = with_outcome(status_counts(access_lines(spark, tables)),
                            status_catalog(spark, tables))
    return totals_by_category(outcomes, "outcome", al.LINE_OUTCOMES, {"lines": F.col("n")},
                              "outcome")


def log_status_class_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Per log file, rows per outcome (five classes, unlisted, no_match)."""
    outcomes = with_outcome(status_counts(access_lines(spark, tables), "log_file"),
                            status_catalog(spark, tables))
    cols = [F.coalesce(F.sum(F.when(F.col("outcome") == o, F.col("n"))), F.lit(0)).alias(o)
            for o in al.LINE_OUTCOMES]
    return outcomes.groupBy("log_file").agg(*cols)


def counts_by_time(spark: SparkSession, tables: str, bucket, name: str) -> DataFrame:
    """Catalogued requests per (time bucket of the request time, status class); the
    bucket is NULL for an unreadable time and forms its own group."""
    parts = access_lines(spark, tables).select(al.log_parts("line").alias("parts"))
    per_bucket = keep_rows(
        parts.groupBy(bucket(al.parts_field("parts", "date_time")).alias(name),
                      al.parts_field("parts", "status").alias("status"))
        .agg(F.count(F.lit(1)).alias("n")), F.col("status").isNotNull())
    joined = per_bucket.join(known_statuses(status_catalog(spark, tables)), "status", "inner")
    return joined.groupBy(name, "status_class").agg(F.sum("n").alias("requests"))


def log_daily_status_class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogued requests per UTC day (NULL for an unreadable time) and status class."""
    return counts_by_time(spark, tables, al.utc_day, "day")


def log_hourly_status_class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogued requests per UTC hour (start of the hour as a timestamp; NULL for an
    unreadable time) and status class: the time series behind the daily counts."""
    return counts_by_time(spark, tables, al.utc_hour, "hour")


def log_bytes_by_status_class(spark: SparkSession, tables: str) -> DataFrame:
    """Per status class, catalogued requests, bytes served, and rows without a size.

    ``bytes_total`` is NULL where the total does not fit a BIGINT.
    """
    parts = access_lines(spark, tables).select(al.log_parts("line").alias("parts"))
    field = al.parts_field("parts", "bytes")
    size, has_size = al.bytes_value(field), al.is_size(field)
    per_status = keep_rows(
        parts.groupBy(al.parts_field("parts", "status").alias("status"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("bytes"),
             F.count_if(~has_size).alias("no_size"),
             F.count_if(has_size & size.isNull()).alias("huge")), F.col("status").isNotNull())
    joined = per_status.join(known_statuses(status_catalog(spark, tables)), "status", "inner")
    totals = totals_by_category(joined, "status_class", al.STATUS_CLASSES,
                                {"requests": F.col("n"), "bytes_total": F.col("bytes"),
                                 "no_size": F.col("no_size"), "huge": F.col("huge")}, "status_class")
    fits = F.when(F.col("huge") == 0, F.col("bytes_total").try_cast("bigint"))
    return totals.select("status_class", F.col("requests").cast("bigint"),
                         fits.alias("bytes_total"), F.col("no_size").cast("bigint"))


def log_distinct_ips_approx(spark: SparkSession, tables: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct IPv4 clients per status class (HyperLogLog sketches).

    Sketches are built per status code inside every task, merged per code, joined to
    the catalog and unioned per class: the shuffle carries sketches, not addresses.
    ``lg_config_k`` = 14 gives a relative standard error of about 0.8%.
    """
    lines = access_lines(spark, tables).select(al.log_parts("line").alias("parts"))
    per_status = keep_rows(
        lines.groupBy(al.parts_field("parts", "status").alias("status"))
        .agg(F.hll_sketch_agg(al.parts_field("parts", "ip"), lg_config_k).alias("sketch")),
        F.col("status").isNotNull())
    joined = per_status.join(known_statuses(status_catalog(spark, tables)), "status", "inner")
    per_class = joined.groupBy("status_class").agg(
        F.hll_union_agg("sketch", True).alias("sketch"))
    estimates = per_class.select("status_class",
                                 F.hll_sketch_estimate("sketch").alias("distinct_ips"))
    return totals_by_category(estimates, "status_class", al.STATUS_CLASSES,
                              {"distinct_ips": F.col("distinct_ips")}, "status_class")


# ---------------------------------------------------------------- per client / request

def log_top_ips(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` IPv4 clients with the most matching lines, ranked.

    A non-empty ip group only exists on a matching line, so one regex search per line
    is enough; the per-address partial aggregate absorbs a very hot client.
    """
    ip = F.nullif(al.log_field("line", "ip"), F.lit(""))
    counts = keep_rows(access_lines(spark, tables).groupBy(ip.alias("ip"))
                       .agg(F.count(F.lit(1)).alias("requests")), F.col("ip").isNotNull())
    return top_n(counts, [F.desc("requests"), F.asc("ip")], n)


def log_top_requests(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent request texts among matching lines, ranked."""
    parts = access_lines(spark, tables).select(al.log_parts("line").alias("parts"))
    counts = keep_rows(parts.groupBy(al.parts_field("parts", "request").alias("request"))
                       .agg(F.count(F.lit(1)).alias("requests")),
                       F.col("request").isNotNull())
    return top_n(counts, [F.desc("requests"), F.asc("request")], n)


def log_error_rate_by_ip(spark: SparkSession, tables: str) -> DataFrame:
    """Per IPv4 client: requests, client and server errors, and the error share."""
    parts = access_lines(spark, tables).select(al.log_parts("line").alias("parts"))
    ip = al.parts_field("parts", "ip")
    status = al.parts_field("parts", "status")
    per_ip = keep_rows(parts.groupBy(ip.alias("ip"))
                       .agg(F.count(F.lit(1)).alias("requests"),
                            F.count_if(status.startswith("4")).alias("client_errors"),
                            F.count_if(status.startswith("5")).alias("server_errors")),
                       F.col("ip").isNotNull())
    share = (F.col("client_errors") + F.col("server_errors")) / F.col("requests")
    return per_ip.withColumn("error_share", share.cast("double"))


# ---------------------------------------------------------------- per-line status

def log_status_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Every access-log row with its status code, NULL when the line does not match."""
    status = F.nullif(al.log_status("line"), F.lit(""))
    return access_lines(spark, tables).select("log_file", "line_no", status.alias("status"))


def log_observed_counters(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the catalogued lines with their class and, in the same pass, count them per
    class as named metrics of the write (a Spark ``Observation``).

    The counters come back with the write itself, so no second scan is needed; they
    are returned as five rows (status_class, requests), zeros included.
    """
    from pyspark.sql import Observation

    observation = Observation("status_class_counters")
    joined = catalog_join(access_lines(spark, tables), status_catalog(spark, tables))
    metrics = [F.count_if(F.col("status_class") == c).alias(c) for c in al.STATUS_CLASSES]
    joined.observe(observation, *metrics).write.parquet(
        out or run_dir(spark, "log_observed_counters"))
    counters = observation.get
    rows = [(c, int(counters.get(c, 0) or 0)) for c in al.STATUS_CLASSES]
    return spark.createDataFrame(rows, "status_class string, requests bigint")
