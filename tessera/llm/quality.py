"""Quality rules: statistics of each text, hard limits, and an isolation forest for the rest.

Words lie between ASCII white space.  Random splits of the statistics isolate a document
that is unlike good ones after few steps; the average depth over many trees gives a score.  The
threshold comes from labelled documents.  A null or empty text has no words and fails.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.slices import as_bytes, map_slices
from tessera.session import run_dir

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper",
              "n_marks")
SPACES = b" \t\n\r\x0b\x0c"
FOLLOWING = bytes(range(0x80, 0xC0))  # all but the first byte of a character outside ASCII
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
MARKS = b".,;:!?"

TREES = 100
TREE_ROWS = 1024
#: Good labelled documents that the trees are grown on, at most.
SAMPLE_ROWS = 10_000
#: Share of good labelled documents that may be lost.
LOST_SHARE = 0.001
#: The threshold's rank among all scores is off by one part in so many at most.
RANKS = 100_000


def repeated_words(words: list[bytes]) -> int:
    """Words in runs of three that the text has twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    size = len(numbers)
    runs = ids[:-2] * size + ids[1:-1]
    if size >= 1 << 21:  # three numbers no longer fit 64 bits
        runs = np.unique(runs, return_inverse=True)[1]
    _, index, count = np.unique(runs * size + ids[2:], return_inverse=True, return_counts=True)
    again = count[index] > 1
    hit = np.zeros(len(words), bool)
    for shift in range(3):
        hit[shift:len(words) - 2 + shift] |= again
    return int(hit.sum())


def statistics(text: bytes) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for a text in UTF-8."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    count = lambda chars: len(text) - len(text.translate(None, chars))
    return (len(words), len(text.translate(None, SPACES + FOLLOWING)), count(SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), count(UPPER), count(MARKS))


def features(stats: np.ndarray) -> np.ndarray:
    """Values from 0 to 1 that don't grow with the length of a text, from columns as in ``STATISTICS``.

    Square roots of shares, since most are small and a few are large, drawn together so that
    none passes 1 however odd the text.
    """
    words, chars, symbols, dup_lines, repeats, lines, upper, marks = stats.astype(float).T
    per_word, per_char = np.maximum(words, 1), np.maximum(chars, 1)
    roots = np.sqrt(np.column_stack([chars / per_word, symbols / per_word, dup_lines / np.maximum(lines, 1),
                                     repeats / per_word, upper / per_char, marks / per_word]))
    return roots / (1 + roots)


@dataclass
class IsolationForest:
    """Trees as arrays: the column and value of each split, and each leaf's depth (negative inside)."""

    column: np.ndarray
    value: np.ndarray
    depth: np.ndarray
    levels: int
    usual: float

    @staticmethod
    def usual_depth(rows: float) -> float:
        """Average depth of a failed search in a random binary tree of ``rows`` values."""
        return 2 * (np.log(rows - 1) + np.euler_gamma) - 2 * (rows - 1) / rows if rows > 2 else float(rows == 2)

    @classmethod
    def fit(cls, rows: np.ndarray, seed: int = 1) -> IsolationForest:
        """Trees on ``rows``, with splits drawn from all values that ``features`` can have.

        So a value that no row has is split off too, even where all rows agree, and what
        other documents there are makes no difference.
        """
        rng = np.random.default_rng(seed)
        size = min(TREE_ROWS, len(rows))
        levels = max(1, int(np.ceil(np.log2(max(2, size)))))
        nodes = 2 ** (levels + 1)
        forest = cls(np.zeros((TREES, nodes), np.int64), np.zeros((TREES, nodes)), np.full((TREES, nodes), -1.0),
                     levels, max(cls.usual_depth(size), 1e-9))
        for tree in range(TREES):
            todo = [(1, 0, rows[rng.choice(len(rows), size, replace=False)], np.zeros(rows.shape[1]),
                     np.ones(rows.shape[1]))]
            while todo:
                node, level, own, low, high = todo.pop()
                wide = np.flatnonzero(high > low)
                if level == levels or len(own) < 2 or not len(wide):
                    forest.depth[tree, node] = level + cls.usual_depth(len(own))
                    continue
                column = int(rng.choice(wide))
                value = rng.uniform(low[column], high[column])
                forest.column[tree, node], forest.value[tree, node] = column, value
                left = own[:, column] <= value
                cut = np.arange(len(low)) == column
                todo += [(2 * node, level + 1, own[left], low, np.where(cut, value, high)),
                         (2 * node + 1, level + 1, own[~left], np.where(cut, value, low), high)]
        return forest

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1 for each row; higher is more unlike the others."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for column, value, depth in zip(self.column, self.value, self.depth):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.levels):
                below = 2 * node + (rows[every, column[node]] > value[node])
                node = np.where(depth[node] < 0, below, node)
            total += depth[node]
        return 2.0 ** (-total / TREES / self.usual)


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``STATISTICS`` of each whole text."""

    def work(part: pa.RecordBatch) -> list:
        found = np.array([statistics(text) for text in as_bytes(part["text"])], np.int64)
        return [part["doc_id"], *map(pa.array, found.T)]

    return map_slices(documents.select("doc_id", "text"), "text", work,
                      "doc_id long, " + ", ".join(f"{name} long" for name in STATISTICS))


def base_failed(n_words, n_repeat_words):
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def quality_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics, ``base_failed``, anomaly ``score`` and ``kept`` of each document.

    The trees are grown on documents that pass the hard limits and are labelled good, so
    that what is unlike these is isolated early.  The threshold loses ``LOST_SHARE`` of all other
    such documents.  Without good labels the forest rejects nothing.  Of several labels for an
    id the lowest counts; null labels are left out.  Those that the trees see are picked by a hash.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "quality")
    text_statistics(documents).write.parquet(f"{folder}/statistics")
    stats = spark.read.parquet(f"{folder}/statistics")
    passed = stats.where(~base_failed(F.col("n_words"), F.col("n_repeat_words")))
    good = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).where(
        "quality > 0")
    passed.join(good, "doc_id").select(*STATISTICS, "doc_id", F.xxhash64("doc_id", *STATISTICS).alias("draw")).write \
        .parquet(f"{folder}/good")
    known = spark.read.parquet(f"{folder}/good")
    seen = known.orderBy("draw").limit(min(SAMPLE_ROWS, (known.count() + 1) // 2)).toPandas()
    if not len(seen):
        return _judge(stats, None, 1.0)
    forest = IsolationForest.fit(features(seen[list(STATISTICS)].to_numpy(np.int64)))
    unseen = known.where(F.col("draw") > int(seen["draw"].max())).drop("draw")
    threshold = _judge(unseen, forest, 1.0).agg(F.percentile_approx("score", 1 - LOST_SHARE, RANKS)).first()[0]
    return _judge(stats, None if threshold is None else forest, 1.0 if threshold is None else threshold)


def _judge(stats: DataFrame, forest: IsolationForest | None, threshold: float) -> DataFrame:
    names = ["doc_id", *STATISTICS, "base_failed", "score", "kept"]

    def run(batches):
        for batch in batches:
            table = np.column_stack([batch[name].to_numpy() for name in STATISTICS])
            failed = base_failed(table[:, 0], table[:, 4])
            score = forest.score(features(table)) if forest else np.zeros(len(table))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, table.T), pa.array(failed),
                                              pa.array(score), pa.array(~failed & (score <= threshold))], names)

    return stats.mapInArrow(run, "doc_id long, " + ", ".join(f"{name} long" for name in STATISTICS)
                            + ", base_failed boolean, score double, kept boolean")


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts behind the hard limits and the verdict of each document."""
    return quality_verdicts(documents, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "score")
