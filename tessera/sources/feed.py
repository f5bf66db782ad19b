"""The weather message feed: a topic subscription over a stored table, a folder of
landed message files, or a Kafka cluster.

All three give the same columns: topic, partition_id, msg_offset, msg_ts, msg_key,
msg_value (the Kafka source's topic/partition/offset/timestamp/key/value renamed).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import MESSAGES
from tessera.sources.tables import table_path

DEFAULT_TOPICS = "wx.isd.hourly,wx.isd.backfill"

# Bounds of one micro-batch, so that a backlog does not arrive as one.
BYTES_PER_BATCH = 16 << 30
MESSAGES_PER_BATCH = 100_000_000


def subscription(topics: str | Iterable[str] = DEFAULT_TOPICS) -> list[str]:
    """Topic names from a comma-separated text (or a list): each trimmed of blanks,
    empty names dropped, repeated names kept once, first-seen order kept."""
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    seen: dict[str, None] = {}
    for name in names:
        name = name.strip()
        if name:
            seen.setdefault(name, None)
    return list(seen)


def subscribe(messages: DataFrame, topics: str | Iterable[str] = DEFAULT_TOPICS) -> DataFrame:
    """Messages whose topic exactly equals a subscribed name (case-sensitive).

    The topic test is a plain ``IN`` filter, which reaches the Parquet scan.
    """
    return messages.where(F.col("topic").isin(subscription(topics)))


def read_messages(spark: SparkSession, tables: str,
                  topics: str | Iterable[str] = DEFAULT_TOPICS) -> DataFrame:
    """The stored ``weather_messages`` table, restricted to the subscribed topics."""
    messages = spark.read.parquet(table_path(tables, "weather_messages"))
    return subscribe(messages.select(*MESSAGES.fieldNames()), topics)


def stream_messages(spark: SparkSession, location: str,
                    topics: str | Iterable[str] = DEFAULT_TOPICS,
                    files_per_batch: int | None = None,
                    name_filter: str | None = None,
                    bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """A stream of message files (Parquet, feed schema) landing under ``location``.

    Each micro-batch picks up new files, at most about ``bytes_per_batch`` of them (but always
    one file), or, when given, ``files_per_batch`` files.  So a backlog is worked off in
    batches of bounded size.  ``name_filter`` (a glob) restricts which file names are read.
    """
    reader = spark.readStream.schema(MESSAGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return subscribe(reader.parquet(location), topics)


def stream_kafka(spark: SparkSession, bootstrap_servers: str,
                 topics: str | Iterable[str] = DEFAULT_TOPICS,
                 options: dict | None = None) -> DataFrame:
    """A stream from Kafka, subscribed to the trimmed, de-duplicated topic list.

    Needs the Kafka connector on the classpath.  Offsets are tracked in the query's
    checkpoint, so a restart resumes where the last committed batch ended.  A micro-batch
    takes at most ``MESSAGES_PER_BATCH`` messages, unless ``options`` sets
    ``maxOffsetsPerTrigger``.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(subscription(topics)))
              .option("startingOffsets", "earliest")
              .option("maxOffsetsPerTrigger", MESSAGES_PER_BATCH))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return from_kafka(reader.load())


def from_kafka(records: DataFrame) -> DataFrame:
    """Rename Kafka source columns to the feed's columns."""
    return records.select(F.col("topic"), F.col("partition").alias("partition_id"),
                          F.col("offset").alias("msg_offset"),
                          F.col("timestamp").alias("msg_ts"), F.col("key").alias("msg_key"),
                          F.col("value").alias("msg_value"))
