"""Parquet tables by name inside a folder, and schema checks before reading rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """Where a file stream finds table ``name`` of ``folder``, be it one file or a folder of files.

    A stream takes a single file only as the match of a pattern, so this is one that matches the table alone.
    """
    return f"{table_path(folder, name)[:-1]}[t]"


def read_table(spark: SparkSession, folder: str, name: str,
               fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` with the schema stored in the files.

    Parquet carries its schema in the file footers, so nothing is sampled or inferred;
    another format (for example a database connector) can be named with ``fmt`` and
    configured with ``options``.
    """
    if fmt == "parquet":
        return spark.read.options(**(options or {})).parquet(table_path(folder, name))
    return spark.read.format(fmt).options(**(options or {})).load()


def check_columns(df: DataFrame, expected: T.StructType) -> None:
    """Raise when a column of ``expected`` is missing from ``df`` or has another type.

    Only the schema is consulted, so a bad table fails before any row is read.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise ValueError("; ".join(problems))


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Check then select the columns of ``schema`` in its order."""
    check_columns(df, schema)
    return df.select(*[f.name for f in schema.fields])
