"""Arrow batches in slices of bounded text size, so that one task never holds much text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 8 << 20


def bounded(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` holding at most ``limit`` bytes of ``column``, or one row if it is longer."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    start, before = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start, before = stop, int(ends[stop - 1])


def map_slices(frame: DataFrame, column: str, work: Callable[[pa.RecordBatch], list | pa.RecordBatch],
               schema: str) -> DataFrame:
    """Apply ``work`` to bounded slices of ``frame``.

    ``work`` gets a record batch and returns one, or a list of columns in the order of
    ``schema``.
    """
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch, column):
                out = work(part)
                yield out if isinstance(out, pa.RecordBatch) else pa.RecordBatch.from_arrays(out, names)

    return frame.mapInArrow(run, schema)


def filter_slices(frame: DataFrame, column: str, keep: Callable[[pa.Array], list[bool]]) -> DataFrame:
    """The rows of ``frame``, with all their columns, for whose ``column`` values ``keep`` says so."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch, column):
                yield part.filter(pa.array(keep(part[column]), pa.bool_()))

    return frame.mapInArrow(run, frame.schema)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return pc.fill_null(texts, "").cast(pa.binary()).to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Each text as a string; a null text is empty."""
    return pc.fill_null(texts, "").to_pylist()
