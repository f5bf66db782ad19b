"""Web archives (WARC 1.1) compressed record by record with a Zstandard dictionary.

The dictionary is trained on a bounded sample of the records and stands in a skippable frame
at the start of each archive, so that an archive can be read on its own.  Each record is a
frame of its own and can be read from its offset.

Of records with equal payloads of ``least_bytes`` or more, the one with the largest page id
is a response; the others are revisits that refer to it and don't repeat the payload.  Rows
that share that largest id are all responses.  A null page is an empty payload; a null id
never is the one that is referred to, unless all are null, when all are responses.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.files import open_new, open_old, read_files
from tessera.llm.slices import as_bytes, bounded
from tessera.llm.token_files import train_dictionary
from tessera.session import run_dir

SKIPPABLE = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST_BYTES = 1000
#: Pages that the dictionary is trained on, and its size in bytes, at most.
DICTIONARY_ROWS = 500
DICTIONARY_BYTES = 110 << 10
#: A task begins a new archive after so many bytes.
ARCHIVE_BYTES = 1 << 30
#: Marks the record id of a page without an id.
NO_PAGE = 1 << 64


def record_id(page_id: int | None) -> str:
    return f"<{uuid.UUID(int=NO_PAGE if page_id is None else page_id % (1 << 64)).urn}>"


def page_of(record: str) -> int | None:
    number = uuid.UUID(record.strip("<>")).int
    return None if number == NO_PAGE else number - (1 << 64) * (number >> 63)


def write_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 date: str) -> bytes:
    """A response record, or a revisit of the page ``refers_to`` if it isn't None."""
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            ).encode()
    block = head if refers_to is not None else head + payload
    address = "".join(c if c.isprintable() and c != " " else "%20" for c in url or "about:blank")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(page_id)),
              ("WARC-Date", date), ("WARC-Target-URI", address), ("WARC-Payload-Digest", f"sha1:{digest}"),
              *([] if refers_to is None else [("WARC-Refers-To", record_id(refers_to)), ("WARC-Profile", PROFILE)]),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return b"".join([b"WARC/1.1\r\n", *(f"{k}: {v}\r\n".encode() for k, v in fields), b"\r\n", block, b"\r\n\r\n"])


def read_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC fields, the HTTP fields and the payload of a record."""
    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, rest = record.split(b"\r\n\r\n", 1)
    warc = fields(head)
    http, payload = rest[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    return warc, fields(http), payload


def read_archive(uri: str) -> Iterator[bytes]:
    """The records of an archive, one by one."""
    with open_old(uri) as file:
        start = file.read(8)
        trained = None
        if int.from_bytes(start[:4], "little") == SKIPPABLE:
            trained = zstandard.ZstdCompressionDict(file.read(int.from_bytes(start[4:], "little")))
        else:
            file.seek(0)
        expand, rest = zstandard.ZstdDecompressor(dict_data=trained), b""
        frame, parts = expand.decompressobj(), []
        while rest or (rest := file.read(1 << 20)):
            parts.append(frame.decompress(rest))
            rest = frame.unused_data
            if frame.eof:
                yield b"".join(parts)
                frame, parts = expand.decompressobj(), []


def payload_digest(html: Column) -> Column:
    return F.sha1(F.coalesce(html, F.lit("")).cast("binary"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_BYTES,
                   date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for each row of ``pages`` into archives in ``folder``.

    ``date`` is the capture time that records state.  Returns a row for each archive:
    ``file`` and ``n_records``.
    """
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", "html", payload_digest(F.col("html")).alias("digest"))
    shared = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    sample = pages.select("page_id", "url", "html").orderBy(F.xxhash64("page_id"), "page_id", "url", "html").limit(
        DICTIONARY_ROWS)
    trained = train_dictionary([
        write_record(r.page_id, r.url, html := (r.html or "").encode(), sha1(html).hexdigest(), None, date)
        for r in sample.toLocalIterator()], DICTIONARY_BYTES)

    opening = SKIPPABLE.to_bytes(4, "little") + len(trained).to_bytes(4, "little") + trained if trained else b""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        out, count = None, 0

        def close() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{"file": uri, "n_records": count}])

        for batch in batches:
            for part in bounded(batch, "html"):
                for page_id, url, digest, refers_to, html in zip(
                        *(part[c].to_pylist() for c in ("page_id", "url", "digest", "refers_to")), as_bytes(part["html"])):
                    if out is None:
                        uri, out = open_new(folder, ".warc.zst")
                        out.write(opening)
                    refers_to = None if refers_to == page_id else refers_to
                    out.write(squeeze.compress(write_record(page_id, url, html, digest, refers_to, date)))
                    count += 1
                    if out.tell() > archive_bytes:
                        yield close()
                        out, count = None, 0
        if out is not None:
            yield close()

    rows.join(shared, "digest", "left").mapInArrow(run, "file string, n_records long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_archives(archives: DataFrame) -> DataFrame:
    """What each record of the archives says of its page.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    """
    def read(row: dict) -> Iterator[pa.RecordBatch]:
        out = []
        for record in read_archive(row["file"]):
            warc, http, payload = read_record(record)
            digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
            if warc["WARC-Type"] == "response" and sha1(payload).hexdigest() != digest:
                raise ValueError(f"{row['file']}: the payload of {warc['WARC-Record-ID']} is damaged")
            out.append({"page_id": page_of(warc["WARC-Record-ID"]), "url": warc["WARC-Target-URI"],
                        "payload_bytes": int(http["Content-Length"]), "payload_digest": digest,
                        "record_type": warc["WARC-Type"],
                        "refers_to": page_of(warc["WARC-Refers-To"]) if "WARC-Refers-To" in warc else None})
            if len(out) == 5000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    return read_files(archives, read, "page_id long, url string, payload_bytes long, payload_digest string, "
                                      "record_type string, refers_to long")


def archive_report(pages: DataFrame) -> DataFrame:
    """Archive all pages, read the archives back, and describe each record."""
    archives = write_archives(pages, run_dir(pages.sparkSession, "archives"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
