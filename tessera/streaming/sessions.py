"""Visits given out while access-log lines arrive.

Each micro-batch adds its requests to the open visits, writes those that have ended to ``visits`` and keeps
the others in ``open``.  Lines may arrive ``max_delay`` late; older ones go to ``late`` instead.  So a visit
ends once no line that is still accepted could belong to it, and is given out once, in its final form.

Open visits are a table of counts per visitor, slot of time and target, not state that Spark keeps per key:
a client whose visit never ends, such as a crawler, is spread over tasks, and distinct targets stay exact.
Every batch writes its own folder of each table from the batch before, so one that runs again after a
failure replaces what it wrote.  As the open visits are written anew each time, batches should be minutes
apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.log_archive import VISIT_FIELDS, VISITOR, count_slots, requests, sum_visits, visit_starts
from tessera.sinks.tables import batch_numbers, for_one_query, remove_folder, write_batch
from tessera.streaming.updates import triggered

SESSION_INTERVAL = "10 minutes"
GAP_SECONDS, MAX_DELAY_SECONDS = 1800, 86_400
SLOT = (*VISITOR, "slot", "target")
COUNTS = "ip string, agent string, slot long, target string, first long, last long, requests long, errors long"


def session_batch(batch: DataFrame, batch_id: int, out: str, gap: int, max_delay: int) -> None:
    """Process one micro-batch of lines (see the module docstring)."""
    spark = batch.sparkSession
    timed = requests(batch, VISIT_FIELDS).where(F.col("request_time").isNotNull()).persist()
    try:
        before = None
        if batch_id:
            before = spark.read.schema("newest long").parquet(f"{out}/clock/batch_id={batch_id - 1}").first().newest
        newest = timed.agg(F.max(F.unix_seconds("request_time"))).first()[0]
        newest = max((t for t in (before, newest) if t is not None), default=None)

        is_late = F.unix_seconds("request_time") < F.lit(before).cast("long") - max_delay
        is_late = F.coalesce(is_late, F.lit(False))
        write_batch(timed.where(is_late), f"{out}/late", batch_id)
        counted = count_slots(timed.where(~is_late & F.col("ip").isNotNull()), gap)
        if batch_id:
            counted = counted.unionByName(spark.read.schema(COUNTS).parquet(f"{out}/open/batch_id={batch_id - 1}"))
        counted = counted.groupBy(*SLOT).agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                             F.sum("requests").alias("requests"), F.sum("errors").alias("errors")).persist()
        try:
            # a visit's slots are together already, so its end needs no further shuffle
            end = F.max("last").over(Window.partitionBy(*VISITOR, "start"))
            over = F.coalesce(end + gap < F.lit(newest).cast("long") - max_delay, F.lit(False))
            slots = visit_starts(counted, gap).select(*VISITOR, "slot", "start", over.alias("over"))
            dated = counted.join(slots, [*VISITOR, "slot"]).persist()
            try:
                write_batch(sum_visits(dated.where("over")), f"{out}/visits", batch_id)
                write_batch(dated.where("not over").select(*SLOT, "first", "last", "requests", "errors"),
                            f"{out}/open", batch_id)
            finally:
                dated.unpersist()
        finally:
            counted.unpersist()
        write_batch(spark.createDataFrame([(newest,)], "newest long").coalesce(1), f"{out}/clock", batch_id)
    finally:
        timed.unpersist()


def start_sessions(lines: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                   interval: str = SESSION_INTERVAL, gap: int = GAP_SECONDS,
                   max_delay: int = MAX_DELAY_SECONDS) -> StreamingQuery:
    """Start giving out visits of a stream of lines (``log_file``, ``line_no``, ``line``) to tables under ``out``.

    Requests of a visitor at most ``gap`` seconds apart share a visit.  Copies of a line count once if they
    come in the same batch.
    """
    written: list[int] = []

    def work(batch: DataFrame, batch_id: int) -> None:
        session_batch(batch, batch_id, out, gap, max_delay)
        # a batch that runs again needs the one before it, so only older open visits can go
        while written and written[0] < batch_id - 1:
            remove_folder(batch.sparkSession, f"{out}/open/batch_id={written.pop(0)}")
        written.append(batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(for_one_query(out, work))
    return triggered(writer, available_now, interval).start()


def ended_visits(spark: SparkSession, out: str) -> DataFrame:
    """The visits given out so far."""
    return spark.read.parquet(f"{out}/visits").drop("batch_id")


def open_visits(spark: SparkSession, out: str, gap: int = GAP_SECONDS) -> DataFrame:
    """The visits that further lines could still change, as they are now."""
    last = max(batch_numbers(spark, f"{out}/clock"))
    counted = spark.read.schema(COUNTS).parquet(f"{out}/open/batch_id={last}")
    return sum_visits(counted.join(visit_starts(counted, gap).drop("last"), [*VISITOR, "slot"]))


def late_requests(spark: SparkSession, out: str) -> DataFrame:
    """Requests that came too late for their visit."""
    return spark.read.parquet(f"{out}/late").drop("batch_id")
