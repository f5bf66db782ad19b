"""Plain-text log files: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_lines(spark: SparkSession, location: str, with_file: bool = False) -> DataFrame:
    """Read every file under ``location`` as UTF-8 text, one row per line.

    Lines end at a line feed only, so a carriage return inside a line is kept; one
    carriage return directly before the line feed belongs to the line end and is
    dropped.  Empty lines give empty strings.  Files are split across tasks at line
    boundaries, so a large log is read in parallel.
    """
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
           .text(location))
    return _lines(raw, with_file)


def stream_log_lines(spark: SparkSession, location: str, files_per_batch: int | None = None,
                     with_file: bool = False) -> DataFrame:
    """Log files landing under ``location`` as a stream of lines (same line rules as
    :func:`read_log_lines`); ``files_per_batch`` bounds each micro-batch."""
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _lines(reader.text(location), with_file)


def _lines(raw: DataFrame, with_file: bool) -> DataFrame:
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.expr("substring(value, 1, length(value) - 1)")) \
        .otherwise(value)
    cols = [line.alias("line")]
    if with_file:
        cols.insert(0, F.col("_metadata.file_path").alias("log_file"))
    return raw.select(*cols)
