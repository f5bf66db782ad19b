"""Toxic documents by a factorization machine over hashed terms.

The terms of a document are its distinct words in lower case and their first 3 to 7
letters, so that inflected forms share what they have in common; each is hashed to 32 bits.
The score is the sigmoid of a bias, a weight for each term and, for each pair of terms, the
product of their factor vectors: a pair such as an insult and a group's name can count for
more than both alone.

A null or empty text has no terms and gets the bias alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.slices import as_strings, filter_slices, map_slices
from tessera.session import run_dir

WORDS = re.compile(r"[^\W\d_]+")
#: Labelled documents that the machine is trained on, at most.
TRAIN_ROWS = 8000
#: A term is kept if its share among toxic and other rows differs by so many standard errors ...
STANDARD_ERRORS = 4.0
#: ... and if it stands in so many training documents.
TERM_ROWS = 3
#: Of the words in at least ``WORD_ROWS`` training documents, so many of the most frequent are tried in pairs.  Both
#: words of a pair are kept if ``TERM_PAIR_ROWS`` documents have it, and if the number of toxic ones among these
#: differs by ``PAIR_ERRORS`` standard errors from what either word alone leads to expect.
WORD_ROWS, PAIR_WORDS, TERM_PAIR_ROWS, PAIR_ERRORS = 20, 4096, 10, 5.0
#: Words whose pairs a task counts.
PAIR_BLOCK = 256
#: Examples whose words a task holds unpacked at once.
EXAMPLE_BLOCK = 500
FACTORS = 4
STEPS = 300
#: Words whose terms a worker remembers.
REMEMBERED = 400_000


def whole(word: str) -> int:
    return crc32(f"{word}$".encode())


def terms_of(word: str) -> list[int]:
    return [whole(word), *(crc32(part.encode()) for part in {*(word[:n] for n in range(3, min(8, len(word) + 1)))})]


class FactorizationMachine:
    """A trained machine: the sorted hashes of its terms, their weights and factors, and the bias."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, factors: np.ndarray, bias: float):
        self.terms, self.weights, self.factors, self.bias = terms, weights, factors, bias
        self._places: dict[str, list[int]] = {}

    @classmethod
    def train(cls, documents: list[np.ndarray], toxic: np.ndarray, terms: np.ndarray,
              seed: int = 1) -> FactorizationMachine:
        """Fit weights for the sorted ``terms`` to each document's terms, all among them, and its label."""
        bad, good = int(toxic.sum()), int((1 - toxic).sum())
        bias = float(np.log((bad + 0.5) / (good + 1)))
        if not len(terms):
            return cls(terms, np.empty(0), np.empty((0, FACTORS)), bias)
        rows = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
        at = np.searchsorted(terms, np.concatenate(documents))
        params = np.concatenate((np.zeros((len(terms), 1)),
                                 np.random.default_rng(seed).normal(0, 0.01, (len(terms), FACTORS))), axis=1)
        mean, square = np.zeros_like(params), np.zeros_like(params)
        for step in range(1, STEPS + 1):
            weights, factors = params[:, 0], params[:, 1:]
            sums = np.stack([np.bincount(rows, factors[at, f], len(documents)) for f in range(FACTORS)], axis=1)
            own = np.bincount(rows, (factors ** 2).sum(axis=1)[at], len(documents))
            raw = bias + np.bincount(rows, weights[at], len(documents)) + ((sums ** 2).sum(axis=1) - own) / 2
            slope = (sigmoid(raw) - toxic) / len(documents)
            by_term = np.bincount(at, slope[rows], len(terms))
            gradient = np.column_stack([by_term, *[
                np.bincount(at, slope[rows] * sums[rows, f], len(terms)) - by_term * factors[:, f]
                for f in range(FACTORS)]]) + 1e-5 * params
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.99 * square + 0.01 * gradient ** 2
            params = params - 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            bias -= 0.05 * float(slope.sum())
        return cls(terms, params[:, 0], params[:, 1:], bias)

    def places(self, word: str) -> list[int]:
        """Where the terms of ``word`` stand in the tables; most words have none."""
        found = self._places.get(word)
        if found is None:
            if len(self._places) >= REMEMBERED:
                self._places.clear()
            hashes = np.array(terms_of(word), np.int64)
            at = np.minimum(np.searchsorted(self.terms, hashes), max(0, len(self.terms) - 1))
            found = at[self.terms[at] == hashes].tolist() if len(self.terms) else []
            self._places[word] = found
        return found

    def score(self, texts: list[str]) -> np.ndarray:
        """A score between 0 and 1 for each text."""
        at = [[p for word in set(WORDS.findall(text.lower())) for p in self.places(word)] for text in texts]
        rows = np.repeat(np.arange(len(texts)), [len(p) for p in at])
        flat = np.array([p for places in at for p in places], np.int64)
        sums = np.stack([np.bincount(rows, self.factors[flat, f], len(texts)) for f in range(FACTORS)], axis=1)
        own = np.bincount(rows, (self.factors ** 2).sum(axis=1)[flat], len(texts))
        linear = np.bincount(rows, self.weights[flat], len(texts))
        return sigmoid(self.bias + linear + ((sums ** 2).sum(axis=1) - own) / 2)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -500, 500)))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids whose labels are never learned from; ids that are null are held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def train_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> FactorizationMachine:
    """Train on ``rows`` labelled documents at most, picked by a hash of their ids.

    Rows of ``held_out`` ids and null labels are left out; of several labels for an id,
    toxic wins.  Of documents that share an id one is an example.
    """
    picked = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def terms(part: pa.RecordBatch) -> list:
        hashed: tuple[list, list] = [], []
        for text in as_strings(part["text"]):
            own = set(WORDS.findall(text.lower()))
            hashed[0].append(np.array([t for word in own for t in terms_of(word)], np.int64))
            hashed[1].append(np.array([whole(word) for word in own], np.int64))
        return [part["doc_id"], part["toxic"], *(pa.array(h, pa.list_(pa.int64())) for h in hashed)]

    # at most ``rows`` short rows are broadcast
    chosen = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select(
        "doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"), "text")
    folder = run_dir(documents.sparkSession, "toxicity")
    map_slices(chosen, "text", terms, "doc_id long, toxic int, terms array<long>, words array<long>").groupBy(
        "doc_id", "toxic").agg(F.min_by(F.struct("terms", "words"), "terms").alias("own")).select(
        "doc_id", "toxic", "own.*").write.parquet(folder)
    examples = documents.sparkSession.read.parquet(folder)
    told = np.union1d(telling_terms(examples), telling_pairs(examples))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.array(t, np.int64) for t in batch["terms"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array([t[np.isin(t, told)] for t in found], pa.list_(pa.int64()))], ["toxic", "terms"])

    found = examples.orderBy("doc_id").mapInArrow(kept, "toxic int, terms array<long>").toPandas()
    return FactorizationMachine.train([np.asarray(t, np.int64) for t in found["terms"]],
                                      found["toxic"].to_numpy(float), told)


def telling_terms(examples: DataFrame) -> np.ndarray:
    """The terms, sorted, whose share differs clearly between toxic and other ``examples``."""
    every, bad = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    good = every - bad
    if not bad or not good:
        return np.empty(0, np.int64)
    count, with_bad = F.col("count"), F.col("bad")
    share = (count + 1) / (every + 2)
    error = F.sqrt(share * (1 - share) * (1 / bad + 1 / good))
    told = examples.select("toxic", F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(
        F.count("*").alias("count"), F.sum("toxic").alias("bad")).where(
        (count >= TERM_ROWS) & (F.abs(with_bad / bad - (count - with_bad) / good) >= STANDARD_ERRORS * error))
    return np.sort(told.select("term").toPandas()["term"].to_numpy(np.int64))


def telling_pairs(examples: DataFrame) -> np.ndarray:
    """The words, sorted, of pairs that say more about ``examples`` than either word alone.

    Such words may be harmless by themselves, so that :func:`telling_terms` passes them over.  The examples
    are few enough for each task to hold which of them has which word, and to count the pairs of some words.
    """
    spark = examples.sparkSession
    frequent = examples.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.count("*").alias("rows")).where(F.col("rows") >= WORD_ROWS).orderBy(F.desc("rows"), "word").limit(PAIR_WORDS)
    words = np.sort(np.array([row.word for row in frequent.collect()], np.int64))
    if len(words) < 2:
        return np.empty(0, np.int64)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.packbits(np.isin(words, own)).tobytes() for own in batch["words"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(rows, pa.binary())], ["toxic", "bits"])

    found = examples.select("toxic", "words").mapInArrow(packed, "toxic int, bits binary").toPandas()
    bits, toxic = b"".join(found["bits"]), found["toxic"].to_numpy(np.float32)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.frombuffer(bits, np.uint8).reshape(len(toxic), -1)

        def unpacked() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for low in range(0, len(toxic), EXAMPLE_BLOCK):
                has = np.unpackbits(rows[low:low + EXAMPLE_BLOCK], axis=1, count=len(words))
                yield toxic[low:low + EXAMPLE_BLOCK], has.astype(np.float32)

        share = sum(bad @ has for bad, has in unpacked()) / sum(has.sum(axis=0) for _, has in unpacked())
        for batch in batches:
            for start in batch["id"].to_pylist():
                both = bad = 0
                for label, has in unpacked():
                    own = has[:, start:start + PAIR_BLOCK]
                    both, bad = both + own.T @ has, bad + (own * label[:, None]).T @ has
                clear = both >= TERM_PAIR_ROWS
                for expected in (share[start:start + PAIR_BLOCK, None], share[None]):
                    error = np.sqrt(both * expected * (1 - expected) + 1)
                    clear &= np.abs(bad - both * expected) >= PAIR_ERRORS * error
                kept = np.union1d(start + np.flatnonzero(clear.any(axis=1)), np.flatnonzero(clear.any(axis=0)))
                yield pa.RecordBatch.from_arrays([pa.array(words[kept.astype(np.int64)], pa.int64())], ["word"])

    blocks = spark.range(0, len(words), PAIR_BLOCK, numPartitions=-(-len(words) // PAIR_BLOCK))
    return np.unique(blocks.mapInArrow(pairs, "word long").distinct().toPandas()["word"].to_numpy(np.int64))


def score_toxicity(documents: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` of each document."""

    def work(part: pa.RecordBatch) -> list:
        score = machine.score(as_strings(part["text"]))
        return [part["doc_id"], pa.array(score), pa.array((score >= 0.5).astype(np.int32))]

    return map_slices(documents.select("doc_id", "text"), "text", work, "doc_id long, score double, predicted int")


def drop_toxic(documents: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """The documents that the machine doesn't hold for toxic, with all their columns."""
    return filter_slices(documents, "text", lambda texts: (machine.score(as_strings(texts)) < 0.5).tolist())
