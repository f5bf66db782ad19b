"""Token ids in compressed binary files with access to single documents.

A file holds, in this order:

* the eight bytes ``TOKIDS01``,
* the SHA-256 of the dictionary that its documents are compressed with,
* a Zstandard frame for each document: its ids as little-endian unsigned integers of 2 bytes
  if the vocabulary allows it, else 4,
* an Arrow stream, the index: ``doc_id``, ``offset`` and ``size`` of the frame, ``n_tokens``,
* the place of the index and the bytes of an id, as little-endian integers of 8 bytes.

The dictionary is trained on a bounded sample and stored once beside the files, as
``dictionary``.  Documents are in ascending order of ``doc_id`` (null first), those of
equal ids by text, within and across files.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm.encoding import word_encoder
from tessera.llm.files import open_new, open_old, read_files
from tessera.llm.slices import as_bytes, bounded
from tessera.session import run_dir

MAGIC = b"TOKIDS01"
END_ID = 2
#: Documents that the dictionary is trained on, and its size in bytes, at most.
DICTIONARY_ROWS = 1000
DICTIONARY_BYTES = 64 << 10
#: A task begins a new file after so many bytes.
FILE_BYTES = 256 << 20


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary, or nothing if the samples are too few for one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID,
                      file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the ids of every text, each with ``end_id`` after them, into files in ``folder``.

    A null text is empty.  Returns a row for each file: ``file``, its place ``part`` and
    ``number`` in order, ``n_documents`` and ``n_tokens``.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", "text")
    sample = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(DICTIONARY_ROWS)
    encoder = word_encoder(tokenizer)
    width = 2 if max(len(encoder.names), end_id + 1) <= 1 << 16 else 4

    def narrow(text: bytes) -> np.ndarray:
        ids = np.frombuffer(word_encoder(tokenizer).encode(text), "<u4")
        return np.append(ids, np.uint32(end_id)).astype(f"<u{width}")

    trained = train_dictionary([narrow((r.text or "").encode()).tobytes() for r in sample.toLocalIterator()])
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/dictionary") as out:
        out.write(trained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(trained))
        part, number, out = TaskContext.get().partitionId(), 0, None
        index: list[tuple] = []

        def close() -> pa.RecordBatch:
            place = out.tell()
            doc_id, offset, size, n_tokens = map(list, zip(*index))
            table = pa.table({"doc_id": pa.array(doc_id, pa.int64()), "offset": offset, "size": size,
                              "n_tokens": n_tokens})
            with pa.ipc.new_stream(out, table.schema) as stream:
                stream.write_table(table)
            out.write(place.to_bytes(8, "little") + width.to_bytes(8, "little"))
            out.close()
            return pa.RecordBatch.from_pylist([{"file": uri, "part": part, "number": number,
                                                "n_documents": len(index), "n_tokens": sum(n_tokens)}])

        for batch in batches:
            for piece in bounded(batch, "text"):
                for doc_id, text in zip(piece["doc_id"].to_pylist(), as_bytes(piece["text"])):
                    if out is None:
                        uri, out = open_new(folder, ".tokens")
                        out.write(MAGIC + sha256(trained).digest())
                    ids = narrow(text)
                    frame = squeeze.compress(ids.tobytes())
                    index.append((doc_id, out.tell(), len(frame), len(ids)))
                    out.write(frame)
                    if out.tell() > file_bytes:
                        yield close()
                        number, out, index = number + 1, None, []
        if out is not None:
            yield close()

    files = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        run, "file string, part long, number long, n_documents long, n_tokens long")
    files.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


@lru_cache(maxsize=2)
def _stored_dictionary(folder: str) -> bytes:
    with open_old(f"{folder}/dictionary") as file:
        return file.read()


class TokenFile:
    """Reads single documents, or all, of a file written by ``write_token_files``."""

    def __init__(self, uri: str):
        self.file = open_old(uri)
        trained = _stored_dictionary(uri.rsplit("/", 1)[0])
        if self.file.read(8) != MAGIC or self.file.read(32) != sha256(trained).digest():
            raise ValueError(f"{uri} is no token file or was written with another dictionary")
        self.file.seek(self.file.size() - 16)
        place, width = (int.from_bytes(self.file.read(8), "little") for _ in range(2))
        self.dtype = f"<u{width}"
        self.file.seek(place)
        self.index = pa.ipc.open_stream(self.file.read(self.file.size() - 16 - place)).read_all()
        self.expand = zstandard.ZstdDecompressor(dict_data=_dictionary(trained))

    def __len__(self) -> int:
        return len(self.index)

    def __getitem__(self, row: int) -> np.ndarray:
        """The ids of the document in this row of the index, its end id included."""
        self.file.seek(self.index["offset"][row].as_py())
        frame = self.file.read(self.index["size"][row].as_py())
        return np.frombuffer(self.expand.decompress(frame), self.dtype)


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of each document, from its file."""
    return _read(files, lambda ids: pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32())),
                 "ids array<int>")


def _read(files: DataFrame, values, column: str) -> DataFrame:
    # one row for each file, not for each document
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(row: dict) -> Iterator[pa.RecordBatch]:
        file, start = TokenFile(row["file"]), row["start"]
        for low in range(0, len(file), 1000):
            ids = [file[i] for i in range(low, min(low + 1000, len(file)))]
            sizes = np.array([len(i) for i in ids], np.int64)
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [file.index["doc_id"].slice(low, 1000).combine_chunks(), pa.array(starts), pa.array(sizes), values(ids)],
                ["doc_id", "start", "n_tokens", column.split()[0]])

    return read_files(placed, read, f"doc_id long, start long, n_tokens long, {column}")


def token_file_report(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Write the ids of all documents, read them back, and describe each document's ids."""
    files = write_token_files(documents, tokenizer, run_dir(documents.sparkSession, "tokens"))
    return _read(files, lambda ids: pa.array([crc32(i.astype("<u4").tobytes()) for i in ids], pa.int64()),
                 "ids_crc32 long")
