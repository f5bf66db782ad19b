"""Nearest vectors by inner product, found through a few random projections.

Vectors get one more component, so that all have the same length and the largest inner product is the
smallest distance.  They are then projected to a few dimensions with normally distributed weights.  The
square of a projected distance, divided by that of the true one, follows a chi-square distribution.  So a
search takes rows in order of their projected distance, computes true inner products, and stops once a
nearer row that it hasn't met yet would lie this far away in the projection too rarely.

Rows are indexed by kd-trees over the projections.  One tree, fitted to a bounded sample, deals all rows
into cells; each cell has a tree of its own.  A query first searches its own cell.  How near its
neighbours are there decides which other cells it has to visit.

Equal vectors are searched for once and stand in the index once, with the smallest of their ids: a query
that wants k neighbours can meet no others.  Vectors that are null, zero, or have null or non-finite
components take no part.  All others must have the same length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.llm.vectors import finite, matrix
from tessera.session import run_dir

#: Projected dimensions (an even number), and how surely a neighbour is met before a search stops.
DIMENSIONS, CONFIDENCE = 8, 0.97
#: Rows of a cell and of a leaf in a cell's tree, about; queries that search a cell together, about.
CELL_ROWS, LEAF_ROWS, BLOCK_QUERIES = 8192, 128, 4096
#: Rows that the tree over the cells is fitted to, at most.
SAMPLE_ROWS = 50_000


def chi_square_limit(share: float, dimensions: int) -> float:
    """Where the chi-square distribution of an even number of dimensions reaches ``share``."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))

    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


@dataclass
class Projection:
    """Vectors and queries of equal length in a few dimensions; ``longest`` is the length of the longest vector."""

    weights: np.ndarray
    longest: float

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) @ self.weights

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return self.scaled(vectors) @ self.weights[:-1]

    def scaled(self, vectors: np.ndarray) -> np.ndarray:
        return vectors * (self.longest / np.sqrt((vectors ** 2).sum(axis=1)))[:, None]

    def distances(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Squares of the distances that belong to inner products of each query."""
        return 2 * self.longest ** 2 - 2 * scores * self.longest / np.sqrt((queries ** 2).sum(axis=1))


class KdTree:
    """Halves points at the median of their widest dimension, ``depth`` times."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth, dimensions = depth, points.shape[1]
        self.dimension = np.zeros((1 << depth) - 1, np.int64)
        self.cut = np.full(len(self.dimension), np.inf)
        low, high = np.full((1, dimensions), -np.inf), np.full((1, dimensions), np.inf)
        groups = [points]
        for level in range(depth):
            first, halves = (1 << level) - 1, []
            for i, group in enumerate(groups):
                if len(group):
                    widest = int(np.argmax(np.ptp(group, axis=0)))
                    self.dimension[first + i], self.cut[first + i] = widest, np.median(group[:, widest])
                left = group[:, self.dimension[first + i]] <= self.cut[first + i]
                halves += [group[left], group[~left]]
            own = np.arange(len(groups))
            low, high = np.repeat(low, 2, axis=0), np.repeat(high, 2, axis=0)
            dimension, cut = self.dimension[first:first + len(groups)], self.cut[first:first + len(groups)]
            high[2 * own, dimension] = cut
            low[2 * own + 1, dimension] = cut
            groups = halves
        self.low, self.high = low, high

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The number of the leaf that each point falls into."""
        node, rows = np.zeros(len(points), np.int64), np.arange(len(points))
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[rows, self.dimension[node]] > self.cut[node])
        return node - len(self.dimension)

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Squared distance from each point to each leaf."""
        out = np.zeros((len(points), len(self.low)))
        for k, values in enumerate(points.T):
            values = values[:, None]
            out += np.maximum(np.maximum(self.low[:, k] - values, values - self.high[:, k]), 0) ** 2
        return out


def _search(projection: Projection, rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray,
            count: int, stretch: float) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``count`` best of ``rows`` and their inner products, best first, -1 where there is none.

    ``bounds`` has the squared distance beyond which a query needs nothing.  Of equally near rows, those
    with smaller ``ids`` count as nearer.
    """
    points, targets = projection.rows(rows), projection.queries(queries)
    tree = KdTree(points, max(0, math.ceil(math.log2(len(rows) / LEAF_ROWS))))
    leaf = tree.leaves(points)
    order = np.argsort(leaf, kind="stable")
    starts = np.searchsorted(leaf[order], np.arange(len(tree.low) + 1))
    gaps = tree.gaps(targets)
    ranks = np.argsort(gaps, axis=1)
    best = np.full((len(queries), count), -1)
    scores = np.full((len(queries), count), -np.inf)
    limits, searching = bounds.copy(), np.arange(len(queries))
    for turn in range(len(tree.low)):
        own = ranks[searching, turn]
        within = gaps[searching, own] <= limits[searching] * stretch
        searching, own = searching[within], own[within]
        if not len(searching):
            break
        together = np.argsort(own, kind="stable")
        visited, firsts = np.unique(own[together], return_index=True)
        for place, asking in zip(visited, np.split(searching[together], firsts[1:])):
            members = order[starts[place]:starts[place + 1]]
            if not len(members):
                continue
            found = queries[asking] @ rows[members].T
            better = found.max(axis=1) >= scores[asking, -1]
            asking = asking[better]
            score = np.hstack([scores[asking], found[better]])
            row = np.hstack([best[asking], np.broadcast_to(members, (len(asking), len(members)))])
            nearest = np.lexsort((ids[row], -score), axis=1)[:, :count]
            scores[asking] = np.take_along_axis(score, nearest, axis=1)
            best[asking] = np.take_along_axis(row, nearest, axis=1)
            full = np.where(np.isfinite(scores[asking, -1]), scores[asking, -1], -np.inf)
            limits[asking] = np.minimum(limits[asking], projection.distances(queries[asking], full))
    return best, scores


def _in_cells(rows: DataFrame, visits: DataFrame, projection: Projection, count: int, stretch: float) -> DataFrame:
    """``query``, ``score`` and ``ids`` of the rows found by each of ``visits`` in its cell.

    A cell that very many queries visit is searched by several tasks, each for a block of them.
    """
    blocks = visits.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("blocks"))
    asked = visits.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("query"), "blocks")).drop("blocks")
    dealt = rows.join(blocks, "cell").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))

    def run(own: pa.Table, asking: pa.Table) -> pa.Table:
        best, scores = np.empty((0, count), int), np.empty((0, count))
        if own.num_rows and asking.num_rows:
            own, asking = own.combine_chunks(), asking.combine_chunks()
            ids = own["ids"].combine_chunks()
            best, scores = _search(
                projection, matrix(own["embedding"].combine_chunks()), pa.compute.list_element(ids, 0).to_numpy(),
                matrix(asking["embedding"].combine_chunks()), asking["bound"].to_numpy(), count, stretch)
        query, place = np.nonzero(best >= 0)
        return pa.table({"query": asking["query"].take(pa.array(query)),
                         "score": pa.array(scores[query, place], pa.float64()),
                         "ids": own["ids"].take(pa.array(best[query, place]))})

    return dealt.select("cell", "block", "embedding", "ids").groupBy("cell", "block").cogroup(
        asked.select("cell", "block", "query", "embedding", "bound").groupBy("cell", "block")).applyInArrow(
        run, "query long, score double, ids array<long>")


def nearest_vectors(vectors: DataFrame, is_query: Column | str, count: int = 20, dimensions: int = DIMENSIONS,
                    confidence: float = CONFIDENCE, seed: int = 7) -> DataFrame:
    """The ``count`` nearest other rows of every row for which ``is_query`` holds.

    ``vectors`` has ``vec_id`` (BIGINT) and ``embedding``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the inner product; of equal ones the smaller ``vec_id`` comes first.
    Each true neighbour is found with a probability of about ``confidence`` or more.
    """
    spark = vectors.sparkSession
    folder, stretch = run_dir(spark, "nearest"), chi_square_limit(confidence, dimensions)
    usable = vectors.where(finite("embedding") & F.exists("embedding", lambda x: x != 0))
    own = usable.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding")

    # a query needs one more than count, as it meets itself
    nth = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    usable.select("vec_id", "embedding").withColumn("nth", nth).where(F.col("nth") <= count + 1) \
        .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    total, longest = rows.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    sample = rows.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE_ROWS).toArrow()
    sample = matrix(sample["embedding"].combine_chunks())
    weights = np.random.default_rng(seed).standard_normal((sample.shape[1] + 1, dimensions))
    projection = Projection(weights, longest)
    depth = max(0, min(math.ceil(math.log2(total / CELL_ROWS)), int(math.log2(len(sample)))))
    cells = KdTree(projection.rows(sample), depth)

    def deal(place, frame: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell = cells.leaves(place(matrix(batch["embedding"])))
                yield batch.append_column("cell", pa.array(cell, pa.int64()))

        return frame.mapInArrow(run, f"{', '.join(f'{n} {t}' for n, t in frame.dtypes)}, cell long")

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                gaps = cells.gaps(projection.queries(matrix(part["embedding"])))
                gaps[np.arange(len(gaps)), part["cell"].to_numpy()] = np.inf
                query, cell = np.nonzero(gaps <= part["bound"].to_numpy()[:, None] * stretch)
                visits = part.select(["query", "embedding", "bound"]).take(pa.array(query))
                yield visits.append_column("cell", pa.array(cell, pa.int64()))

    dealt = deal(projection.rows, rows)
    different = own.groupBy("embedding").agg(F.min("query_id").alias("query"))
    deal(projection.queries, different).write.parquet(f"{folder}/queries")
    queries = spark.read.parquet(f"{folder}/queries")
    wanted = count + 1
    first = queries.withColumn("bound", F.lit(float("inf")))
    _in_cells(dealt, first, projection, wanted, stretch).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    if depth:
        # the distance of the last one found at home, if there were enough
        worst = near.groupBy("query").agg(F.when(F.count("*") >= wanted, F.min("score")).alias("worst"))
        length = F.sqrt(squares)
        bound = F.greatest(2 * F.lit(longest ** 2) - 2 * F.col("worst") * longest / length, F.lit(0.0))
        bounded = queries.join(worst, "query", "left").select(
            "query", "embedding", "cell", F.coalesce(bound, F.lit(float("inf"))).alias("bound"))
        bounded.mapInArrow(route, "query long, embedding array<float>, bound double, cell long") \
            .write.parquet(f"{folder}/visits")
        far = _in_cells(dealt, spark.read.parquet(f"{folder}/visits"), projection, wanted, stretch)
        near = near.unionAll(far)

    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0])
    top = near.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= wanted).select(
        "query", F.explode("ids").alias("vec_id"), "score")
    lists = top.groupBy("query").agg(F.sort_array(F.collect_list(F.struct(-F.col("score"), "vec_id"))).alias("found"))
    found = queries.select("query", F.col("embedding").alias("asked")).join(lists, "query")
    answers = own.join(found, own["embedding"] == found["asked"]).select(
        "query_id", F.posexplode(F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, count)))
    return answers.select("query_id", (F.col("pos") + 1).alias("rank"), F.col("col.vec_id").alias("vec_id"),
                          (-F.col("col.col1")).alias("score"))
