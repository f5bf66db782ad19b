"""Binary files that tasks write into the shared folder and read back.

A task writes each file under a name of its own and reports it in a row.  Rows of tasks that
fail or run twice are never kept, so neither are their files' names, and readers open only
files that a kept row names.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame


def open_new(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """The URI of a new file in ``folder`` and a stream to write it."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", store.open_output_stream(f"{path.rstrip('/')}/{name}", compression=None)


def open_old(uri: str) -> pa.NativeFile:
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def read_files(manifest: DataFrame, read: Callable[[dict], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``read`` to each row of ``manifest``, which has one row for each ``file``, a task for each."""
    count = max(1, manifest.count())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from read(row)

    return manifest.repartitionByRange(count, "file").mapInArrow(run, schema)
