"""What was known of the weather when, and which messages of the feed never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.as_of import greatest_before
from tessera.plans.weather import hour_number, parsed_feed
from tessera.schemas import MESSAGE_ORDER, READING_COLUMNS

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def calendar_hour():
    """The number of a reading's hour, as :func:`hour_number` counts, for years 1 to 9999; else NULL."""
    year = F.col("year")
    return F.when(year.between(1, 9999), hour_number(year, F.col("month"), F.col("day"), F.col("hour")))


def day_ends(readings: DataFrame) -> DataFrame:
    """For each station, the midnight (UTC) that ends each day on which a message of it arrived."""
    end = F.timestamp_micros((F.floor(F.unix_micros("msg_ts") / DAY_MICROS) + 1) * DAY_MICROS)
    return readings.select("wsid", end.alias("as_of")).distinct()


def reading_as_of(readings: DataFrame, asks: DataFrame, block_days: int = 7) -> DataFrame:
    """What the raw readings table said about a station at a past time, for each distinct ask (``wsid``, ``as_of``).

    At that time the table held, for each station-hour, the reading that had arrived last.  An answer is
    that of the newest hour that had begun, and ``arrived`` is when its message came; all is NULL when
    there was none.  Corrections show only after their arrival.

    A message counts from the moment when it has arrived and its hour has begun.  Of those that count, the
    greatest by hour and then by arrival is the answer, so no versions of a station-hour are put side by side.
    """
    hour = calendar_hour()
    facts = readings.withColumn("starts", hour).where(F.col("starts").isNotNull()).select(
        "wsid", F.greatest(F.unix_micros("msg_ts"), F.col("starts") * HOUR_MICROS).alias("at"),
        F.struct("starts", *MESSAGE_ORDER, *READING_COLUMNS[1:]).alias("value"))
    moments = asks.select("wsid", F.unix_micros("as_of").alias("at"))
    found = greatest_before(facts, moments, ["wsid"], block_days * DAY_MICROS)
    return found.select("wsid", F.timestamp_micros("at").alias("as_of"),
                        *[F.col(f"value.{c}").alias(c) for c in READING_COLUMNS[1:]],
                        F.col("value.msg_ts").alias("arrived"))


def weather_reading_as_of(spark: SparkSession, tables: str, asks: DataFrame | None = None) -> DataFrame:
    """What the raw readings table said at the times in ``asks``, by default at the end of each day on
    which a station sent something."""
    readings = parsed_feed(spark, tables)
    return reading_as_of(readings, day_ends(readings) if asks is None else asks)


def lost_messages(messages: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Ranges of offsets that are missing between received messages, by ``topic`` and ``partition_id``.

    Offsets are cut into blocks of ``block``.  Gaps within a block are found by looking one message back;
    gaps between blocks follow from the first and last message of each.  So a partition of any length is
    spread over tasks.  What is missing before the first or after the last message can't be known.
    """
    source = ["topic", "partition_id"]
    seen = messages.select(*source, "msg_offset", "msg_ts", F.floor(F.col("msg_offset") / block).alias("block"))
    message = F.struct("msg_offset", "msg_ts")
    in_block = seen.select(*source, message.alias("after"), F.lag(message).over(
        Window.partitionBy(*source, "block").orderBy("msg_offset")).alias("before"))
    ends = seen.groupBy(*source, "block").agg(F.min(message).alias("after"), F.max(message).alias("last"))
    between = ends.select(*source, "after", F.lag("last").over(
        Window.partitionBy(*source).orderBy("block")).alias("before"))
    first, last = F.col("before.msg_offset") + 1, F.col("after.msg_offset") - 1
    return in_block.unionByName(between).where(first <= last).select(
        *source, first.alias("first_offset"), last.alias("last_offset"), (last - first + 1).alias("messages"),
        F.col("before.msg_ts").alias("before_ts"), F.col("after.msg_ts").alias("after_ts"))
