"""Encode and decode texts with BPE, encoding what documents share once.

Texts are cut where a rolling hash of the last bytes says so: equal passages get equal cuts
wherever they stand.  Documents are brought together by the smallest hash among their
chunks, so that copies and near copies mostly meet in a task, and a task encodes each
distinct chunk once.  Groups too large for a task are split; each part encodes the shared
chunks itself.

A cut may fall inside a word.  A chunk's ids are only kept between its first and last white
space, from where on they agree with those of the whole text; what lies around a join is
put together and encoded anew, across as many chunks as it takes to reach white space.
A null text is empty and has no ids.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_64_intdigest

from tessera.llm.encoding import WordEncoder, word_encoder
from tessera.llm.slices import as_bytes, map_slices

#: Bytes that decide on a cut, a power of two, and the mean length of a chunk, another.
ROLLING = 16
MEAN_CHUNK = 512
#: Chunks that a task remembers.
REMEMBERED = 60_000


def cut_places(texts: list[bytes]) -> list[np.ndarray]:
    """Where chunks of each text begin and end, first and last place included."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts], np.int64)
    ends = np.cumsum(sizes)
    rolling, factor, width = data.astype(np.uint32), 0x9E3779B1, 1
    while width < ROLLING and len(rolling) > width:
        rolling = rolling[:-width] * np.uint32(factor) + rolling[width:]
        factor, width = factor * factor & 0xFFFFFFFF, 2 * width
    # the top bits are the best mixed
    cuts = np.flatnonzero((rolling >> np.uint32(8)) % np.uint32(MEAN_CHUNK) == 0) + ROLLING if width == ROLLING else \
        np.empty(0, np.int64)
    text = np.searchsorted(ends, cuts - 1, side="right")
    begins = ends - sizes
    cuts = cuts[cuts - ROLLING >= begins[text]]
    for _ in range(3):  # to the start of a character
        inside = cuts < len(data)
        inside[inside] = data[cuts[inside]] & 0xC0 == 0x80
        cuts = cuts + inside
    low, high = np.searchsorted(cuts, begins, side="right"), np.searchsorted(cuts, ends, side="left")
    return [np.unique(np.concatenate(([0], cuts[a:b] - begin, [size])))
            for a, b, begin, size in zip(low, high, begins, sizes)]


class ChunkEncoder:
    """Encodes texts chunk by chunk, each distinct chunk once while it is remembered."""

    def __init__(self, encoder: WordEncoder):
        self.encoder = encoder
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}

    def _chunk(self, chunk: bytes) -> tuple[bytes, bytes, bytes] | None:
        """What stands before the first white space, the ids from there to the last, and what follows."""
        words = chunk.split()
        if words == [chunk]:
            return None
        head = words.pop(0) if words and not chunk[:1].isspace() else b""
        tail = words.pop() if words and not chunk[-1:].isspace() else b""
        return head, b"".join(map(self.encoder.__getitem__, words)), tail

    def encode(self, text: bytes, cuts: np.ndarray) -> bytes:
        out, open_word = [], b""
        places = cuts.tolist()
        for start, end in zip(places, places[1:]):
            chunk = text[start:end]
            if chunk in self.chunks:
                parts = self.chunks[chunk]
            else:
                if len(self.chunks) >= REMEMBERED:
                    self.chunks.clear()
                parts = self.chunks[chunk] = self._chunk(chunk)
            if parts is None:
                open_word += chunk
                continue
            join = open_word + parts[0]
            if join:
                out.append(self.encoder[join])
            out.append(parts[1])
            open_word = parts[2]
        if open_word:
            out.append(self.encoder[open_word])
        return b"".join(out)


def gather_copies(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``cuts`` (places of the chunks), documents that share chunks near each other."""

    def work(part: pa.RecordBatch) -> list:
        texts = as_bytes(part["text"])
        cuts = cut_places(texts)
        least = [min((xxh3_64_intdigest(text[a:b]) for a, b in zip(c.tolist(), c[1:].tolist())), default=0) >> 1
                 for text, c in zip(texts, cuts)]
        return [part["doc_id"], part["text"], pa.array(cuts, pa.list_(pa.int32())), pa.array(least, pa.int64())]

    cut = map_slices(documents.select("doc_id", "text"), "text", work,
                     "doc_id long, text string, cuts array<int>, least long")
    return cut.hint("rebalance", F.col("least")).drop("least")


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of INT) of each text, equal to those of the tokenizers library."""

    def work(part: pa.RecordBatch) -> list:
        encoder = _chunk_encoder(tokenizer)
        ids = [np.frombuffer(encoder.encode(text, cuts.values.to_numpy()), "<i4")
               for text, cuts in zip(as_bytes(part["text"]), part["cuts"])]
        return [part["doc_id"], pa.array(ids, pa.list_(pa.int32()))]

    return map_slices(gather_copies(documents), "text", work, "doc_id long, ids array<int>")


def encoding_report(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Number of ids, and digests of the ids and of the text decoded from them, for each document."""

    def work(part: pa.RecordBatch) -> list:
        encoder = _chunk_encoder(tokenizer)
        ids = [encoder.encode(text, cuts.values.to_numpy()) for text, cuts in zip(as_bytes(part["text"]), part["cuts"])]
        return [part["doc_id"], pa.array([len(i) // 4 for i in ids], pa.int64()),
                pa.array([sha256(i).hexdigest() for i in ids]),
                pa.array([sha256(encoder.encoder.decode(i).encode()).hexdigest() for i in ids])]

    return map_slices(gather_copies(documents), "text", work,
                      "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


_ENCODERS: dict[str, ChunkEncoder] = {}


def _chunk_encoder(tokenizer: str) -> ChunkEncoder:
    if tokenizer not in _ENCODERS:
        _ENCODERS[tokenizer] = ChunkEncoder(word_encoder(tokenizer))
    return _ENCODERS[tokenizer]
