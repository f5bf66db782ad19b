"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

Words are what lies between ASCII white space, with A-Z in lower case.  Each run of
``shingle`` words is hashed to 64 bits, and a fingerprint bit is set where over half of the
hashes have it.  A text of fewer words is one run; a text without words, or a null text,
has fingerprint zero and is linked like any other.

Fingerprints within ``radius`` bits of each other are found by a generalised pigeonhole
principle.  The 64 bits are split into parts, and a part ``i`` may differ in ``t_i`` bits,
with ``sum(t_i + 1) = radius + 1``: two fingerprints within the radius must then agree in
some part up to its ``t_i`` bits.  Bits that go together in the data share a part, and the
``t_i`` are chosen by dynamic programming on the estimated number of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import ceil, comb
from operator import or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tessera.llm.slices import as_bytes, map_slices
from tessera.operators.components import connected_components
from tessera.session import run_dir
from tessera.sinks.tables import write_and_read

SEED = 42
#: Fingerprints that the split into parts is planned on.
PLAN_SAMPLE = 2048
#: Fingerprints that are compared with each other at once; larger buckets are split.
BLOCK = 2048
#: What writing and sorting one bucket row costs, in comparisons of two fingerprints.
ROW_COST = 200.0

LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, shingle: int) -> np.ndarray:
    words = text.lower().split()
    if len(words) <= shingle:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else [], np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[i:j], SEED) for i, j in
                        zip(starts[:len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist())),
                       np.uint64, len(words) - shingle + 1)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits set in over half of ``hashes``, as a signed 64-bit integer; 0 for none."""
    n = len(hashes)
    if not n:
        return 0
    counts = np.zeros((8, 8), np.int64)
    blocks = np.arange(0, n, 255)  # a byte counts to 255
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, blocks)
        counts[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int(np.packbits(2 * counts.ravel() > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: bytes, shingle: int) -> int:
    return majority_bits(shingle_hashes(text, shingle))


def fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    return pa.array([fingerprint(text, shingle) for text in as_bytes(texts)], pa.int64())


def bit_parts(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Split the 64 bits into parts of near equal size, correlated bits together."""
    if not len(sample):
        sample = np.zeros(1, np.uint64)
    bits = ((sample[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(float)
    spread = bits.std(axis=0)
    centred = (bits - bits.mean(axis=0)) / np.where(spread > 0, spread, 1)
    alike = np.abs(centred.T @ centred) / len(sample)
    left, out = list(range(64)), []
    for k in range(parts, 0, -1):
        part = [left.pop(0)]
        while len(part) < ceil((64 - sum(map(len, out))) / k):
            part.append(left.pop(int(np.argmax(alike[np.ix_(left, part)].sum(axis=1)))))
        out.append(part)
    return out


def plan_masks(sample: np.ndarray, total: int, radius: int) -> list[int]:
    """Masks such that fingerprints within ``radius`` bits agree under one of them at least.

    ``total`` is the number of distinct fingerprints.  For two parts and more, as many as
    the radius can use, the cheapest thresholds are found part by part; the cheapest number of parts wins.
    """
    first, second = np.triu_indices(len(sample), 1)
    differ = sample[first] ^ sample[second]
    best = (float("inf"), [])
    for count in range(2, radius + 2):
        parts = bit_parts(sample, count)
        # cheapest (cost, thresholds) by the number of bits that are dealt with so far
        reached: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for part in parts:
            apart = np.bitwise_count(differ & np.uint64(sum(1 << b for b in part)))
            step: dict[int, tuple[float, list[int]]] = {}
            for allowed in range(-1, 3):
                cost = 0.0
                if allowed >= 0:
                    by_chance = sum(comb(len(part), d) for d in range(allowed + 1)) / 2.0 ** len(part)
                    share = max(float((apart <= allowed).mean()) if len(apart) else 0.0, by_chance)
                    cost = total * comb(len(part), allowed) * ROW_COST + total * total / 2 * share
                for used, (so_far, chosen) in reached.items():
                    now = used + allowed + 1
                    if now <= radius + 1 and so_far + cost < step.get(now, (float("inf"),))[0]:
                        step[now] = (so_far + cost, [*chosen, allowed])
            reached = step
        if radius + 1 in reached and reached[radius + 1][0] < best[0]:
            cost, chosen = reached[radius + 1]
            best = (cost, [reduce(or_, (1 << b for b in part if b not in free), 0)
                           for part, allowed in zip(parts, chosen) if allowed >= 0
                           for free in combinations(part, allowed)])
    return best[1]


def spanning_links(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what pairs within ``radius`` bits under an equal key connect.

    ``keys`` is sorted.  All pairs of a key are compared, but a link is kept only where it
    joins two sets that no earlier link joined: fewer links than fingerprints.
    """
    values, index = np.unique(prints, return_inverse=True)
    root = np.arange(len(values))
    out: list[tuple[int, int]] = []
    at, lag = np.arange(max(0, len(keys) - 1)), 1
    at = at[keys[at] == keys[at + 1]]
    while len(at):
        near = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= radius]
        a, b = index[near], index[near + lag]
        apart = root[a] != root[b]
        if apart.any():
            for x, y in zip(a[apart].tolist(), b[apart].tolist()):
                while root[x] != x:
                    x = root[x]
                while root[y] != y:
                    y = root[y]
                if x != y:
                    root[max(x, y)] = min(x, y)
                    out.append((x, y))
            while (up := root[root]).tobytes() != root.tobytes():
                root = up
        lag += 1
        at = at[at + lag < len(keys)]
        at = at[keys[at] == keys[at + lag]]
    ends = np.array(out, np.int64).reshape(-1, 2)
    return values[ends[:, 0]], values[ends[:, 1]]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints ``fp`` within ``radius`` bits.

    They connect exactly what all pairs would connect.  A bucket of more than ``BLOCK``
    fingerprints is split into blocks, and each pair of blocks is a task's work of its own.
    """
    picked = prints.orderBy(F.xxhash64("fp"), "fp").limit(PLAN_SAMPLE).toPandas()["fp"]
    masks = plan_masks(picked.to_numpy(np.int64).view(np.uint64), prints.count(), radius)
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    rows = prints.select("fp", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed)])).alias("bucket"))
    large = rows.groupBy("bucket").count().where(F.col("count") > BLOCK).select(
        "bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fp", "bucket"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)))
    dealt = rows.join(large, "bucket", "left").select("fp", F.explode(
        F.when(F.col("blocks").isNull(), F.array("bucket")).otherwise(pairs)).alias("bucket"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)

        def found(k: np.ndarray, v: np.ndarray) -> pa.RecordBatch:
            a, b = spanning_links(k, v, radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            keys = np.concatenate((keys, batch["bucket"].to_numpy()))
            values = np.concatenate((values, batch["fp"].to_numpy().view(np.uint64)))
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last bucket may go on
            yield found(keys[:whole], values[:whole])
            keys, values = keys[whole:], values[whole:]
        yield found(keys, values)

    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = 4, radius: int = 4,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's fingerprint ``fp`` (BIGINT) and near-duplicate component.

    Returns ``doc_id``, ``text_hash``, ``fp``, ``component_id`` (the smallest id that links of
    at most ``radius`` bits reach) and ``keep_fp``, the smallest fingerprint that the document
    with that id has in the component.  Rows with equal ids are separate documents.  Null ids
    count as no id: a component of such rows only has a null ``component_id``.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "simhash")
    map_slices(
        documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                         F.xxhash64(text_column).alias("text_hash")), "text",
        lambda part: [part["doc_id"], part["text_hash"], fingerprints(part["text"], shingle)],
        "doc_id long, text_hash long, fp long",
    ).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    prints.groupBy("fp").agg(F.min("doc_id").alias("least")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    roots = connected_components(near_links(distinct.select("fp"), radius), f"{folder}/components")
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    first = rooted.groupBy("root").agg(
        F.min(F.struct(F.col("least").isNull(), "least", "fp")).alias("first"))
    classes = rooted.join(first, "root").select(
        "fp", F.col("first.least").alias("component_id"), F.col("first.fp").alias("keep_fp"))
    return prints.join(classes, "fp").select("doc_id", "text_hash", "fp", "component_id", "keep_fp")


def drop_near_duplicates(documents: DataFrame, shingle: int = 4, radius: int = 4,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each near-duplicate component, with all its columns.

    The row with the smallest id stays; of rows that share that id and fingerprint, one stays.  Documents
    are found by id and a hash of their text; only those whose id and text repeat are shuffled to remove copies.
    """
    spark = documents.sparkSession
    mark = "document_key"
    while mark in documents.columns:
        mark += "_"
    firsts = near_duplicates(documents, shingle, radius, id_column, text_column).where(
        F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("fp") == F.col("keep_fp")))
    kept = firsts.groupBy("doc_id", "fp", "text_hash").agg(F.count("*").alias("copies")).groupBy("doc_id", "fp").agg(
        F.min(F.struct("text_hash", "copies")).alias("first"))
    # structs are equal where both hold a null id
    kept = write_and_read(spark, kept.select(F.struct("doc_id", "first.text_hash").alias(mark), "first.copies"),
                          run_dir(spark, "first-documents"))
    keyed = documents.withColumn(mark, F.struct(F.col(id_column).cast("long").alias("doc_id"),
                                                F.xxhash64(text_column).alias("text_hash")))
    left = keyed.join(kept.where("copies = 1").select(mark), mark, "left_semi")
    repeated = kept.where("copies > 1").select(mark)
    if not repeated.isEmpty():
        left = left.unionByName(keyed.join(repeated, mark, "left_semi").dropDuplicates([mark]))
    return left.select(*documents.columns)


def near_duplicate_report(documents: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` in 16 hex digits, and ``component_id`` of each document."""
    return near_duplicates(documents, shingle, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
