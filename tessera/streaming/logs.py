"""Running per-class request counts while access-log lines arrive as a stream.

The stream is joined to the (static, at most 1000-row, broadcast) catalog and
counted per status class; the state holds five keys, whatever the traffic.  After
each micro-batch the updated counts are written to that batch's folder, so a batch
that runs again replaces its own output.  The current counts are the newest row per
class, with zeros filled for classes that have not been seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions import access_log as al
from tessera.operators.categories import totals_by_category
from tessera.operators.rows import keep_rows
from tessera.plans.access_logs import known_statuses, status_catalog
from tessera.schemas import ACCESS_LINES
from tessera.session import run_dir
from tessera.sources.tables import stream_path
from tessera.streaming.updates import BATCH_INTERVAL, current_rows, start_updates


def start_class_counts(lines: DataFrame, catalog: DataFrame, out: str, checkpoint: str,
                       available_now: bool = False,
                       interval: str = BATCH_INTERVAL) -> StreamingQuery:
    """Start counting catalogued requests per status class over a stream of lines.

    Each batch's line count is reported as the observed metrics ``log_lines`` of the
    query's progress.
    """
    observed = lines.observe("log_lines", F.count(F.lit(1)).alias("lines"))
    statuses = keep_rows(observed.select(al.log_status("line").alias("status")),
                         F.col("status") != "")
    counts = (statuses.join(known_statuses(catalog), "status", "inner")
              .groupBy("status_class").agg(F.count(F.lit(1)).alias("requests")))
    return start_updates(counts, out, checkpoint, available_now, interval)


def current_class_counts(spark: SparkSession, out: str) -> DataFrame:
    """The five current class counts, zeros included."""
    latest = current_rows(spark, out, ["status_class"], ["requests"])
    return totals_by_category(latest, "status_class", al.STATUS_CLASSES,
                              {"requests": F.col("requests")}, "status_class")


def log_stream_status_class_counts(spark: SparkSession, tables: str, out: str | None = None,
                                   checkpoint: str | None = None) -> DataFrame:
    """Stream the stored ``access_lines`` table through the running counter until it
    has caught up; return the final five counts."""
    out = out or run_dir(spark, "log_stream_status_class_counts")
    lines = spark.readStream.schema(ACCESS_LINES).parquet(stream_path(tables, "access_lines"))
    query = start_class_counts(lines, status_catalog(spark, tables), out,
                               checkpoint or f"{out}/_checkpoint", available_now=True)
    query.awaitTermination()
    return current_class_counts(spark, out)
