"""Results kept as stream state, written out as the rows that each micro-batch changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.latest import latest_per_key
from tessera.sinks.tables import fold_batches, for_one_query, read_batches, write_batch

BATCH_INTERVAL = "2 seconds"


def triggered(writer, available_now: bool, interval: str):
    """A stream writer that works off what is there and stops, or runs at intervals."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_updates(frame: DataFrame, out: str, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    """Start a stateful query that writes changed rows to one folder per micro-batch."""
    writer = (frame.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(for_one_query(out, lambda df, bid: write_batch(df, f"{out}/updates", bid))))
    return triggered(writer, available_now, interval).start()


def current_rows(spark: SparkSession, out: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest row of every key."""
    return latest_per_key(read_batches(spark, out, "updates"), keys, ["batch_id"], values)


def compact_updates(spark: SparkSession, out: str, keys: Sequence[str]) -> int | None:
    """Fold the finished batches into their newest row per key, so that later reads start from
    those; see :func:`tessera.sinks.tables.fold_batches`.  ``keys`` are those of the result."""
    return fold_batches(spark, out, {"updates": lambda rows: latest_per_key(
        rows, keys, ["batch_id"], [c for c in rows.columns if c not in keys])})
