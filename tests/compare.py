"""Helpers for comparing a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("access_lines", "status_catalog", "battle_records", "weather_messages",
          "weather_stations", "stored_readings", "stored_daily_precip")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``, ``odd``...) below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, con, sql: str, digits: int = 9, ordered: bool = False) -> None:
    got = spark_rows(df)
    want = con.execute(sql).fetchall()
    assert list(df.columns) == [d[0] for d in con.execute(sql).description], \
        (df.columns, [d[0] for d in con.execute(sql).description])
    if ordered:
        assert [tuple(_norm(v, digits) for v in r) for r in got] == \
               [tuple(_norm(v, digits) for v in r) for r in want]
        return
    g, w = normalise(got, digits), normalise(want, digits)
    if g != w and not _close_multisets(got, want):
        missing = list((w - g).items())[:5]
        extra = list((g - w).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"missing {missing}; unexpected {extra}")


def _close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b))
    return _norm(a, 17) == _norm(b, 17)


def _close_multisets(got, want) -> bool:
    """Rows pair up when their non-float values are equal and floats agree within a
    relative tolerance; used when rounding to a fixed number of digits straddles a
    boundary."""
    if len(got) != len(want):
        return False

    def key(row):
        return repr(tuple(None if isinstance(v, float) else _norm(v, 17) for v in row))

    pool: dict[str, list] = {}
    for row in want:
        pool.setdefault(key(row), []).append(row)
    for row in got:
        candidates = pool.get(key(row), [])
        match = next((i for i, c in enumerate(candidates)
                      if all(_close(a, b) for a, b in zip(row, c))), None)
        if match is None:
            return False
        candidates.pop(match)
    return True


def write_tables(spark, folder, **tables) -> str:
    """Write small hand-built tables as ``<name>.parquet`` folders; returns ``folder``.

    Each value is ``(rows, schema)``.
    """
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            os.path.join(str(folder), f"{name}.parquet"))
    return str(folder)
