"""Find and remove documents that quote a benchmark, by suffix arrays of the documents.

Words are runs of ASCII letters (A-Z in lower case), digits and characters outside ASCII.
A benchmark item is looked for by its windows of ``window`` consecutive words; an item of
fewer words, but not none, is one window.  Each slice of documents gets a suffix array of
its words, in which the start of every window is found by binary search.

Null and empty texts have no words: such documents are never hit and such items never
found.  An item without an id is looked for, but can't be listed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.slices import as_bytes, filter_slices, map_slices
from tessera.session import run_dir

WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Benchmark text that the driver and tasks hold at once; a larger benchmark is looked for in several such blocks.
BLOCK_BYTES = 8 << 20
NEVER = np.iinfo(np.int64).max


def words_of(text: bytes) -> list[bytes]:
    return WORDS.findall(text.lower())  # bytes.lower() changes A-Z only


def suffix_order(words: np.ndarray, reach: int) -> np.ndarray:
    """Places of all ``words``, sorted by at least the ``reach`` words that follow: ranks of 1, 2, 4... words."""
    rank, step = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1, 1
    while step < reach:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:]
        rank, step = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1] + 1, 2 * step
    return np.argsort(rank, kind="stable")


class BenchmarkWindows:
    """The windows of some benchmark items, and the search for them in documents."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        texts: dict[tuple[int, ...], list[str]] = {}
        for item_id, text in items:
            ids = tuple(self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
                        for w in words_of((text or "").encode()))
            if ids:
                texts.setdefault(ids, []).extend([] if item_id is None else [item_id])
        self.ids = list(texts.values())
        self.reach = max(map(len, texts), default=0)
        self.words = np.array([w for ids in texts for w in (*ids, 0)], ">u4")
        self.order = suffix_order(self.words, self.reach)
        rows, lengths, owners = [], [], []
        for owner, ids in enumerate(texts):
            for start in range(max(1, len(ids) - window + 1)):
                part = ids[start:start + window]
                rows.append(part + (0,) * (window - len(part)))
                lengths.append(len(part))
                owners.append(owner)
        # a window that many items share is looked for once
        table = np.array(rows, ">u4").reshape(-1, window)
        self.lowest, first, same = np.unique(self._keys(table), return_index=True, return_inverse=True)
        self.owners = np.array(owners, np.int64)[np.argsort(same, kind="stable")]
        self.owner_ends = np.cumsum(np.bincount(same, minlength=len(first)))
        table, self.lengths = table[first], np.array(lengths, np.int64)[first]
        filled = np.arange(window) < self.lengths[:, None]
        self.highest = self._keys(np.where(filled, table, 0xFFFFFFFF).astype(">u4"))
        self.shortest = np.full(len(self.vocabulary) + 1, NEVER)
        if rows:
            np.minimum.at(self.shortest, table[:, 0].astype(np.int64), self.lengths)

    def _keys(self, table: np.ndarray) -> np.ndarray:
        """Rows of word numbers as byte strings that sort alike."""
        return np.ascontiguousarray(table).view(f"S{4 * self.window}").ravel()

    def suffix_array(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted starts at which a window can match, and the words that follow each.

        ``words`` has 0 for a word that no item has, and ends with ``window`` of them.
        Starts whose next such word comes too soon are left out.
        """
        unknown = np.flatnonzero(words == 0)
        starts = np.flatnonzero(self.shortest[words] != NEVER)
        starts = starts[unknown[np.searchsorted(unknown, starts)] - starts >= self.shortest[words[starts]]]
        keys = self._keys(words[starts[:, None] + np.arange(self.window)].astype(">u4"))
        order = np.argsort(keys, kind="stable")
        return starts[order], keys[order]

    def search(self, texts: list[bytes]) -> list[tuple[int, np.ndarray, list[str], int, int]]:
        """For each text: words, places of hit words, items found, longest match and its place."""
        known = self.vocabulary.get
        numbered = [[known(w, 0) for w in words_of(text)] for text in texts]
        sizes = np.array([len(ids) for ids in numbered], np.int64)
        begins = np.cumsum(sizes + 1) - sizes - 1
        words = np.zeros(int(sizes.sum()) + len(texts) + self.window, np.int64)
        for begin, ids in zip(begins, numbered):
            words[begin:begin + len(ids)] = ids
        suffixes, keys = self.suffix_array(words)
        low = np.searchsorted(keys, self.lowest, side="left")
        count = np.searchsorted(keys, self.highest, side="right") - low
        which = np.repeat(np.arange(len(count)), count)
        at = suffixes[np.repeat(low, count) + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)]
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + self.lengths[which], -1)
        covered = np.cumsum(change) > 0
        document = np.searchsorted(begins, at, side="right") - 1
        order = np.lexsort((at, document))
        which, at, ends = which[order], at[order], np.searchsorted(document[order], np.arange(len(texts)), side="right")
        listed: dict[bytes, list[str]] = {b"": []}
        out, start = [], 0
        for begin, size, end in zip(begins.tolist(), sizes.tolist(), ends.tolist()):
            windows = np.unique(which[start:end])
            items = listed.get(windows.tobytes())
            if items is None:
                items = listed[windows.tobytes()] = self.items_with(windows)
            length, place = self.longest_match(words, which[start:end], at[start:end])
            hit = np.flatnonzero(covered[begin:begin + size]) if length else np.empty(0, np.int64)
            out.append((size, hit, items, length, place - begin if length else 0))
            start = end
        return out

    def items_with(self, windows: np.ndarray) -> list[str]:
        """Ids of the items that have any of these windows, sorted."""
        owners = [self.owners[self.owner_ends[w - 1] if w else 0:self.owner_ends[w]] for w in windows.tolist()]
        return sorted({item for owner in np.unique(np.concatenate(owners)).tolist() for item in self.ids[owner]})

    def longest_match(self, words: np.ndarray, which: np.ndarray, at: np.ndarray) -> tuple[int, int]:
        """Words and place of the longest text that a document, with windows ``which`` at ``at``, shares with an item."""
        whole = np.unique(at[self.lengths[which] == self.window])
        if not len(whole):
            lengths = self.lengths[which]
            return (int(lengths.max()), int(at[np.argmax(lengths)])) if len(at) else (0, 0)
        best, place = 0, 0
        for run in np.split(whole, np.flatnonzero(np.diff(whole) != 1) + 1):
            stop = int(run[-1]) + self.window
            for start in run.tolist():
                if min(stop - start, self.reach) <= best:
                    break
                length = self.shared_words(words[start:min(stop, start + self.reach)].astype(">u4"))
                if length > best:
                    best, place = length, start
        return best, place

    def shared_words(self, text: np.ndarray) -> int:
        """How many of the first words of ``text`` stand together in an item: its neighbours among all suffixes tell."""
        near = bisect_left(self.order, text.tobytes(), key=lambda i: self.words[i:i + len(text)].tobytes())
        found = 0
        for i in self.order[max(0, near - 1):near + 1].tolist():
            other = self.words[i:i + len(text)]
            differ = np.flatnonzero(other != text[:len(other)])
            found = max(found, int(differ[0]) if len(differ) else len(other))
        return found


def search_blocks(rows: DataFrame, benchmark: DataFrame, window: int, id_column: str, text_column: str,
                  search: Callable[[DataFrame, BenchmarkWindows], DataFrame]) -> DataFrame:
    """Apply ``search`` to ``rows`` with one block of about ``BLOCK_BYTES`` of items after another, at least one.

    What a block leaves is written before the next is collected, so that only one is held.
    """
    items = benchmark.select(F.col(id_column).cast("string").alias("item"), F.col(text_column).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, ceil(total / BLOCK_BYTES))
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    for k in range(blocks):
        rows = search(rows, BenchmarkWindows(
            [tuple(row) for row in items.where(block == k).distinct().collect()], window))
        if k < blocks - 1:
            folder = run_dir(rows.sparkSession, "benchmark-block")
            rows.write.parquet(folder)
            rows = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return rows


def _merge(index: BenchmarkWindows) -> Callable[[pa.RecordBatch], list]:
    def work(part: pa.RecordBatch) -> list:
        rows = []
        for (size, hit, items, length, place), old_hit, old_items, old_length, old_place in zip(
                index.search(as_bytes(part["text"])), *[part[c].to_pylist() for c in ("hit", "items", "longest", "at")]):
            if old_length:
                hit, items = np.union1d(hit, old_hit), sorted({*items, *old_items})
                length, place = max((length, -place), (old_length, -old_place))
                place = -place
            rows.append((size, hit, items, length, place))
        size, hit, items, length, place = zip(*rows)
        return [part["doc_id"], part["text"], pa.array(size, pa.int64()), pa.array(hit, pa.list_(pa.int64())),
                pa.array(items, pa.list_(pa.string())), pa.array(length, pa.int64()), pa.array(place, pa.int64())]

    return work


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = 10, id_column: str = "doc_id",
                      text_column: str = "text", item_column: str = "item_id",
                      item_text: str = "text") -> DataFrame:
    """What each document shares with the benchmark.

    Returns ``doc_id``, ``n_words``, ``hit`` (places of the words inside any occurrence of
    a window), ``items`` (ids of the items found, as strings), ``longest`` (words of the
    longest verbatim match) and ``at`` (the word where the first of these starts).
    """
    rows = documents.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<long>").alias("hit"), F.array().cast("array<string>").alias("items"),
        F.lit(0).cast("long").alias("longest"), F.lit(0).cast("long").alias("at"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, text string, n_words long, hit array<long>, items array<string>, longest long, "
              "at long")
    return search_blocks(rows, benchmark, window, item_column, item_text,
                         lambda found, index: map_slices(found, "text", _merge(index), schema)).drop("text")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text",
                        item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents in which no window of the benchmark occurs, with all their columns."""

    def clean(index: BenchmarkWindows) -> Callable[[pa.Array], list[bool]]:
        return lambda texts: [not length for _, _, _, length, _ in index.search(as_bytes(texts))]

    return search_blocks(documents, benchmark, window, item_column, item_text,
                         lambda left, index: filter_slices(left, text_column, clean(index)))


def contamination_report(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Counts of words, hit words and items of each document, and a digest of the items."""
    return benchmark_matches(documents, benchmark, window).select(
        "doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"), F.col("longest").alias("longest_match"),
        F.col("at").alias("longest_match_start"))
