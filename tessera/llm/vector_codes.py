"""Vectors as a few bytes each: every part of a vector is replaced by the number of a codebook's nearest entry.

Components are scaled to integers, so that results don't depend on how rows are spread over tasks.
Codebooks are fitted to all vectors, in rounds of assigning parts and averaging them.

The nearest entry is found by Orchard's method.  Each entry has a list of the others by their distance
from it.  A search walks the list of the best entry so far, jumps to the list of any better one that it
meets, passes over entries that it has seen, and stops where the list is more than twice as far away as
the part is: by the triangle inequality, nothing beyond can be nearer.

Vectors that are null or have null or non-finite components are left out.  All others must have the same
length, a multiple of the number of parts, and components between -262144 and 262144.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.vectors import finite, matrix
from tessera.session import run_dir

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
#: Scaled components below this leave room for squared distances in 64 bits.
LARGEST = 1 << 28
#: Entries of a list that are looked at together.
STRIDE = 16


def scaled_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Integer components, by row, part and position within the part."""
    numbers = np.floor(matrix(vectors) * SCALE)
    if numbers.shape[1] % parts:
        raise ValueError(f"{numbers.shape[1]} components can't be cut into {parts} equal parts")
    if numbers.size and np.abs(numbers).max() >= LARGEST:
        raise ValueError(f"a component lies outside {LARGEST // SCALE}")
    return numbers.astype(np.int64).reshape(len(numbers), parts, numbers.shape[1] // parts)


class NearestEntry:
    """Finds the nearest of a codebook's entries, of equally near ones the first."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.lists = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.lists, axis=1)

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the entry nearest to each point."""
        count, size = len(points), len(self.entries)
        best = np.zeros(count, np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(axis=1)
        seen = np.zeros((count, size), bool)
        seen[:, 0] = True
        place = np.zeros(count, np.int64)
        searching = np.arange(count)
        while len(searching):
            at = place[searching, None] + np.arange(STRIDE)
            inside = at < size
            at = np.minimum(at, size - 1)
            own = best[searching, None]
            entry = self.lists[own, at]
            inside &= self.apart[own, at] <= 4 * distance[searching, None]
            row, column = np.nonzero(inside & ~seen[searching[:, None], entry])
            point, other = searching[row], entry[row, column]
            seen[point, other] = True
            step = points[point] - self.entries[other]
            found = np.full(at.shape, np.iinfo(np.int64).max)
            found[row, column] = np.einsum("ij,ij->i", step, step)
            nearest = found.min(axis=1)
            first = np.where(found == nearest[:, None], entry, size).min(axis=1)
            better = (nearest < distance[searching]) | ((nearest == distance[searching]) & (first < own[:, 0]))
            moved = searching[better]
            best[moved], distance[moved] = first[better], nearest[better]
            place[searching] += STRIDE
            place[moved] = 0
            searching = searching[better | inside[:, -1]]
        return best, distance


def _averages(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the mean of its parts, rounded down; unused ones stay.

    Each task adds up its own rows, so that what is shuffled and returned grows with the codebooks, not
    with the rows.
    """
    parts, size, width = codebooks.shape
    names = ["part", "entry", "used", *(f"sum_{i}" for i in range(width))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [NearestEntry(entries) for entries in codebooks]
        sums = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            points = scaled_parts(batch["embedding"], parts)
            for k, search in enumerate(searches):
                best, _ = search.find(points[:, k])
                order = np.argsort(best, kind="stable")
                used, starts = np.unique(best[order], return_index=True)
                sums[k, used, 0] += np.diff([*starts, len(best)])
                sums[k, used, 1:] += np.add.reduceat(points[order, k], starts, axis=0)
        part, entry = np.nonzero(sums[:, :, 0])
        columns = [part, entry, *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c), pa.int64()) for c in columns], names)

    totals = vectors.select("embedding").mapInArrow(run, ", ".join(f"{name} long" for name in names)) \
        .groupBy("part", "entry").agg(*(F.sum(name).alias(name) for name in names[2:]))
    moved = codebooks.copy()
    for part, entry, used, *sums in totals.collect():
        moved[part, entry] = np.array(sums, np.int64) // used
    return moved


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray:
    """Integer entries by part, number and position, fitted to the column ``embedding`` of all rows.

    They start as the parts of the vectors with the smallest ``vec_id``, and are fewer than ``entries``
    if there are fewer vectors.
    """
    usable = vectors.where(finite("embedding"))
    first = usable.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()
    codebooks = scaled_parts(first["embedding"].combine_chunks(), parts).swapaxes(0, 1)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = _averages(usable, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (a byte for each part) and ``error``, the squared distance, scaled,
    between the vector and what its code stands for."""
    frame = vectors.where(finite("embedding")).select("vec_id", "label", "embedding")
    kinds = {f.name: f.dataType.simpleString() for f in frame.schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [NearestEntry(entries) for entries in codebooks]
        for batch in batches:
            points = scaled_parts(batch["embedding"], len(codebooks))
            found = [search.find(points[:, k]) for k, search in enumerate(searches)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(map(bytes, codes), pa.binary()),
                 pa.array(sum(distance for _, distance in found), pa.int64())],
                ["vec_id", "label", "code", "error"])

    return frame.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long")


def decode_vectors(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id`` and ``embedding``, the vector that each ``code`` stands for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = np.array([list(c) for c in batch["code"].to_pylist()], np.int64).reshape(-1, len(codebooks))
            near = np.concatenate([entries[code[:, k]] for k, entries in enumerate(codebooks)], axis=1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(list(near / SCALE), pa.list_(pa.float64()))],
                                             ["vec_id", "embedding"])

    return codes.select("vec_id", "code").mapInArrow(run, "vec_id long, embedding array<double>")


def compression_report(vectors: DataFrame) -> DataFrame:
    """Each vector's code in hexadecimal digits and its error, the error of all vectors with its label,
    and a digest of the codebooks."""
    spark = vectors.sparkSession
    codebooks = train_codebooks(vectors)
    path = run_dir(spark, "vector-codes")
    encode_vectors(vectors, codebooks).write.parquet(path)
    codes = spark.read.parquet(path)
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
