"""The weather feed as Structured Streaming jobs.

``start_ingest`` is the whole job: every micro-batch is parsed once and fanned out to
three tables, and up to 10 parsed rows are printed.  Each table is a change log of
one ``batch_id=N`` folder per micro-batch, written with overwrite, so a batch that
runs again after a failure (same offsets, same rows) replaces its own folder instead
of adding twice.  The tables are resolved on read:

* raw readings: the latest reading per station-hour over all logged readings, the
  upsert of the readings table (:func:`raw_readings`);
* daily precipitation: the sum of per-batch partial sums, the counter increments
  (:func:`daily_totals`);
* rejects: every quarantined message with its reason (:func:`rejects`).

The job folds finished batches together from time to time (:func:`compact`), so that reads do
not slow down as they pile up.

The job keeps no Spark state, so it runs for any length of time; late messages are
always accepted because keys come from the readings' own date fields.

``start_daily_precip`` and ``start_latest_reading`` keep the same results as Spark
state (update mode, no watermark, so the state grows with the number of keys; see
:mod:`tessera.streaming.updates`), and
``start_parse`` appends parsed readings to a Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.latest import latest_per_key
from tessera.plans import weather as wp
from tessera.schemas import (DAILY_PRECIP, DAY_KEY, HOUR_KEY, MESSAGE_ORDER, READING_COLUMNS,
                             READING_VALUES)
from tessera.session import run_dir
from tessera.sinks.tables import fold_batches, for_one_query, read_batches, write_batch, write_table
from tessera.sources.feed import DEFAULT_TOPICS, stream_messages
from tessera.sources.tables import stream_path
from tessera.streaming.updates import BATCH_INTERVAL, current_rows, start_updates, triggered

PREVIEW_ROWS = 10
# Batches between two compactions: half an hour at the usual interval.
COMPACT_EVERY = 900


# ---------------------------------------------------------------- fan-out ingest

def checked_messages(batch: DataFrame) -> DataFrame:
    """The messages of a micro-batch with their parsed fields and ``reason`` (NULL when valid).

    Only rejects keep their ``line``, so the texts of all other messages are not held with them.
    """
    checked = wp.classify(wp.message_values(batch))
    return checked.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def ingest_batch(batch: DataFrame, batch_id: int, out: str,
                 preview_rows: int = PREVIEW_ROWS) -> None:
    """Process one micro-batch: parse once, write readings, daily partial sums and
    rejects to their ``batch_id`` folders, then print up to ``preview_rows`` readings."""
    checked = checked_messages(batch).persist()
    try:
        readings = checked.where(F.col("reason").isNull()).select(
            *MESSAGE_ORDER, *READING_COLUMNS)
        write_batch(readings, f"{out}/readings", batch_id)
        partial = wp.daily_precip_parts(readings)
        write_batch(partial, f"{out}/daily", batch_id)
        rejects = checked.where(F.col("reason").isNotNull()).select(
            *wp.POSITION, "line", "reason")
        write_batch(rejects, f"{out}/rejects", batch_id)
        if preview_rows:
            readings.select(*READING_COLUMNS).show(preview_rows, truncate=False)
    finally:
        checked.unpersist()


def start_ingest(messages: DataFrame, out: str, checkpoint: str,
                 available_now: bool = False, interval: str = BATCH_INTERVAL,
                 preview_rows: int = PREVIEW_ROWS, name: str | None = None,
                 compact_every: int | None = COMPACT_EVERY) -> StreamingQuery:
    """Start the fan-out ingest of a message stream (see the module docstring).

    Runs a micro-batch every ``interval`` until stopped, or, with ``available_now``,
    processes what has arrived and stops.  The checkpoint records the feed position
    of every committed batch; restarting with the same checkpoint resumes there.
    Each batch's message count and count of NULL values (tombstones) are reported as
    the observed metrics ``feed`` of the query's progress.  After every ``compact_every``
    batches the job runs :func:`compact`, so that a read never opens many more folders.
    """
    def work(batch: DataFrame, batch_id: int) -> None:
        # A batch is held for three writes only, so packing it costs more than it saves.  The session is the query's own.
        batch.sparkSession.conf.set("spark.sql.inMemoryColumnarStorage.compressed", "false")
        ingest_batch(batch, batch_id, out, preview_rows)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, out)

    observed = messages.observe(
        "feed", F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("msg_value").isNull()).alias("null_values"))
    writer = (observed.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(for_one_query(out, work)))
    if name:
        writer = writer.queryName(name)
    return triggered(writer, available_now, interval).start()


def raw_readings(spark: SparkSession, out: str) -> DataFrame:
    """The raw readings table of an ingest: latest reading per station-hour."""
    return wp.latest_readings(read_batches(spark, out, "readings"))


def daily_totals(spark: SparkSession, out: str) -> DataFrame:
    """The daily precipitation table of an ingest: partial sums added up, as DOUBLE."""
    return read_batches(spark, out, "daily").groupBy(*DAY_KEY).agg(wp.total_of_parts())


def rejects(spark: SparkSession, out: str) -> DataFrame:
    """The reject table of an ingest."""
    return read_batches(spark, out, "rejects").select(*wp.POSITION, "line", "reason")


def compact(spark: SparkSession, out: str) -> int | None:
    """Fold the finished batches of an ingest into one base that later reads start from.

    The ingest does so itself; it can also be run at any other time: results stay the same, and a read
    costs the size of the tables plus the batches since.  Returns the last folded batch; see
    :func:`tessera.sinks.tables.fold_batches`.
    """
    return fold_batches(spark, out, {
        "readings": lambda rows: latest_per_key(rows, HOUR_KEY, MESSAGE_ORDER, (*MESSAGE_ORDER, *READING_VALUES)),
        "daily": lambda rows: rows.groupBy(*DAY_KEY).agg(F.sum("precipitation").alias("precipitation"),
                                                         F.sum("left_out").alias("left_out")),
        "rejects": lambda rows: rows.select(*wp.POSITION, "line", "reason")})


def snapshot(spark: SparkSession, out: str, target: str, fmt: str = "parquet", options: dict | None = None,
             readings_table: str = "raw_readings", daily_table: str = "daily_precip") -> None:
    """Write the current raw readings and daily totals of an ingest as two plain tables under
    ``target``, so readers need not resolve every batch folder.

    Both keep each station's rows together, newest first.  The tables must not exist yet.
    """
    wp.write_layout(raw_readings(spark, out), f"{target}/{readings_table}", fmt=fmt, options=options)
    newest_first = [F.col("wsid"), F.desc("year"), F.desc("month"), F.desc("day")]
    totals = daily_totals(spark, out).repartitionByRange(*newest_first).sortWithinPartitions(*newest_first)
    write_table(totals, f"{target}/{daily_table}", fmt=fmt, options=options)


# ---------------------------------------------------------------- stateful streams

def start_daily_precip(messages: DataFrame, out: str, checkpoint: str,
                       available_now: bool = False,
                       interval: str = BATCH_INTERVAL) -> StreamingQuery:
    """Running precipitation per station-day, updated rows emitted after each batch.

    The running sums are decimal Spark state, so they do not depend on batch
    boundaries; there is no watermark, so a reading for any past day is added.
    """
    readings = wp.parse_messages(wp.message_values(messages))
    return start_updates(wp.daily_precip_parts(readings), out, checkpoint, available_now, interval)


def daily_precip_state(spark: SparkSession, out: str) -> DataFrame:
    """The current daily totals of a :func:`start_daily_precip` stream."""
    current = current_rows(spark, out, DAY_KEY, ["precipitation", "left_out"])
    return current.select(*DAY_KEY, (F.col("precipitation").cast("double") + F.col("left_out")).alias("precipitation"))


def start_latest_reading(messages: DataFrame, out: str, checkpoint: str,
                         available_now: bool = False,
                         interval: str = BATCH_INTERVAL) -> StreamingQuery:
    """Latest reading per station-hour as Spark state; a later message replaces the
    reading however late it arrives, decided by feed position, not by batch."""
    readings = wp.parse_messages(wp.message_values(messages))
    latest = latest_per_key(readings, HOUR_KEY, MESSAGE_ORDER, READING_VALUES)
    return start_updates(latest, out, checkpoint, available_now, interval)


def latest_reading_state(spark: SparkSession, out: str) -> DataFrame:
    """The current latest readings of a :func:`start_latest_reading` stream."""
    return current_rows(spark, out, HOUR_KEY, READING_VALUES).select(*READING_COLUMNS)


def start_parse(messages: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                interval: str = BATCH_INTERVAL) -> StreamingQuery:
    """Append parsed readings to a Parquet table at ``out`` (exactly once: the file
    sink records committed files next to the data)."""
    readings = wp.parse_messages(wp.message_values(messages))
    writer = (readings.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    return triggered(writer, available_now, interval).start()


def parsed_table(spark: SparkSession, out: str) -> DataFrame:
    """The readings appended by :func:`start_parse` (committed files only)."""
    return spark.read.parquet(out)


# ---------------------------------------------------------------- preview

def preview_batch(batch: DataFrame, batch_id: int, out: str, rows: int = PREVIEW_ROWS) -> None:
    """Print up to ``rows`` parsed readings of a micro-batch and log how many there were."""
    readings = wp.parse_messages(wp.message_values(batch)).select(
        *READING_COLUMNS).persist()
    try:
        shown = readings.limit(rows).collect()
        print(f"-------- batch {batch_id} --------")
        for row in shown:
            print(",".join("null" if v is None else str(v) for v in row))
        stats = readings.agg(F.count(F.lit(1)).alias("readings")).select(
            F.lit(batch_id).cast("long").alias("batch"), "readings",
            F.lit(len(shown)).alias("shown"))
        write_batch(stats, f"{out}/preview", batch_id)
    finally:
        readings.unpersist()


def start_preview(messages: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                  interval: str = BATCH_INTERVAL, rows: int = PREVIEW_ROWS) -> StreamingQuery:
    """Print up to ``rows`` parsed readings per micro-batch and log batch sizes."""
    writer = (messages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(for_one_query(out, lambda df, bid: preview_batch(df, bid, out, rows))))
    return triggered(writer, available_now, interval).start()


def preview_log(spark: SparkSession, out: str) -> DataFrame:
    """Per previewed batch: its number, how many readings it held, how many were shown."""
    return spark.read.parquet(f"{out}/preview").select("batch", "readings", "shown")



# ---------------------------------------------------------------- jobs over a stored feed

def feed_stream(spark: SparkSession, tables: str, topics: str = DEFAULT_TOPICS,
                files_per_batch: int | None = None) -> DataFrame:
    """The stored ``weather_messages`` table of ``tables`` read as a message stream."""
    return stream_messages(spark, stream_path(tables, "weather_messages"), topics, files_per_batch=files_per_batch)


def _folders(spark: SparkSession, name: str, out: str | None, checkpoint: str | None):
    out = out or run_dir(spark, name)
    return out, checkpoint or f"{out}/_checkpoint"


def run_until_caught_up(query: StreamingQuery) -> None:
    """Let a query that runs at intervals process all that has arrived, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def weather_ingest_stream(spark: SparkSession, tables: str, topics: str = DEFAULT_TOPICS,
                          out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run the fan-out ingest over the stored feed, a micro-batch every 2 seconds, until it has
    caught up, and return the raw readings table (latest reading per station-hour).

    The daily table is :func:`daily_totals` of the same ``out``, the reject table
    :func:`rejects`.
    """
    out, checkpoint = _folders(spark, "weather_ingest_stream", out, checkpoint)
    run_until_caught_up(start_ingest(feed_stream(spark, tables, topics), out, checkpoint))
    return raw_readings(spark, out)


def weather_ingest_snapshot(spark: SparkSession, tables: str, out: str | None = None,
                            target: str | None = None, fmt: str = "parquet", options: dict | None = None,
                            readings_table: str = "raw_readings",
                            daily_table: str = "daily_precip") -> DataFrame:
    """Run the ingest as :func:`weather_ingest_stream` does, save its tables with
    :func:`snapshot`, and return the saved readings with their day's saved total."""
    out, checkpoint = _folders(spark, "weather_ingest_snapshot", out, None)
    target = target or run_dir(spark, "weather_snapshot")
    run_until_caught_up(start_ingest(feed_stream(spark, tables), out, checkpoint))
    snapshot(spark, out, target, fmt, options, readings_table, daily_table)
    readings = wp.read_layout(spark, f"{target}/{readings_table}", fmt, options)
    totals = spark.read.schema(DAILY_PRECIP).format(fmt).options(**(options or {})).load(f"{target}/{daily_table}")
    joined = readings.join(totals.withColumnRenamed("precipitation", "day_precipitation"), list(DAY_KEY), "left")
    return joined.select(*READING_COLUMNS, "day_precipitation")


def weather_ingest_daily_precip(spark: SparkSession, tables: str,
                                topics: str = DEFAULT_TOPICS, out: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Run the fan-out ingest over the stored feed and return its daily precipitation
    table: every valid message's increment added to its station-day."""
    out, checkpoint = _folders(spark, "weather_ingest_daily_precip", out, checkpoint)
    start_ingest(feed_stream(spark, tables, topics), out, checkpoint,
                 available_now=True).awaitTermination()
    return daily_totals(spark, out)


def weather_stream_parse(spark: SparkSession, tables: str, out: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Parse the stored feed as a stateless stream into a Parquet table; return it."""
    out, checkpoint = _folders(spark, "weather_stream_parse", out, checkpoint)
    start_parse(feed_stream(spark, tables), f"{out}/readings", checkpoint,
                available_now=True).awaitTermination()
    return parsed_table(spark, f"{out}/readings")


def weather_stream_daily_precip(spark: SparkSession, tables: str, out: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Running daily precipitation over the stored feed streamed in; final totals."""
    out, checkpoint = _folders(spark, "weather_stream_daily_precip", out, checkpoint)
    start_daily_precip(feed_stream(spark, tables), out, checkpoint,
                       available_now=True).awaitTermination()
    return daily_precip_state(spark, out)


def weather_stream_latest_reading(spark: SparkSession, tables: str, out: str | None = None,
                                  checkpoint: str | None = None) -> DataFrame:
    """Latest reading per station-hour kept as stream state; final table."""
    out, checkpoint = _folders(spark, "weather_stream_latest_reading", out, checkpoint)
    start_latest_reading(feed_stream(spark, tables), out, checkpoint,
                         available_now=True).awaitTermination()
    return latest_reading_state(spark, out)


def weather_stream_preview(spark: SparkSession, tables: str, out: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Print up to 10 parsed readings per micro-batch; returns, per batch, how many
    readings it held and how many were shown."""
    out, checkpoint = _folders(spark, "weather_stream_preview", out, checkpoint)
    start_preview(feed_stream(spark, tables), out, checkpoint,
                  available_now=True).awaitTermination()
    return preview_log(spark, out)
