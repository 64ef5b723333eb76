"""Exact top-k search by inner product with no-random-access aggregation.

Vectors lie in blocks.  In a block every dimension is a list sorted by value, which a query
reads from the end that scores best for it, all lists in step.  What has been read gives each
vector a lower bound (unread values count as the worst of their list) and an upper bound
(they count as the last value read).  Vectors whose upper bound is below the k-th best lower
bound are out.  Reading goes on until only the k best are left, or to the end of the lists, where
the bounds are the scores.  Only the vectors left then are looked up, for their exact scores.

Queries and vectors meet as blocks of bounded size, each pair of blocks in a task of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.session import table_path

BEST = 5
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 4096
#: Queries that read the lists of a block side by side.
TOGETHER = 256


class SortedLists:
    """The values of a block of vectors by dimension, each list in rising order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, order, axis=0)
        self.place = np.argsort(order, axis=0)

    def bounds(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The vectors as known after ``depth`` entries of each list, unread values at their worst and at their best.

        The left half of the columns is read from the greatest value down, the right half from the least up.
        """
        down, up = self.place >= len(self.ids) - depth, self.place < depth
        worst = np.where(down, self.vectors, self.values[0]), np.where(up, self.vectors, self.values[-1])
        best = np.where(down, self.vectors, self.values[-depth]), np.where(up, self.vectors, self.values[depth - 1])
        return np.hstack(worst), np.hstack(best)

    def search_all(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query ids and scores of the ``k`` best vectors but its own, ties to smaller ids."""
        count, found = len(self.ids), [None] * len(queries)
        sides = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        reading, depth = np.arange(len(queries)), min(4 * k, count)
        while len(reading):
            worst, best = self.bounds(depth)
            still = []
            for part in np.split(reading, range(TOGETHER, len(reading), TOGETHER)):
                lower, upper = sides[part] @ worst.T, sides[part] @ best.T
                own = self.ids == query_ids[part, None]
                lower[own] = -np.inf if lower.dtype.kind == "f" else np.iinfo(lower.dtype).min
                least = np.partition(lower, -min(k, count), axis=1)[:, -min(k, count), None]
                left = (upper >= least) & ~own
                decided = (left.sum(axis=1) <= k) | (depth == count)
                still.append(part[~decided])
                for query, open_ in zip(part[decided], left[decided], strict=True):
                    ids, scores = self.ids[open_], self.vectors[open_] @ queries[query]
                    first = np.lexsort((ids, -scores))[:k]
                    found[query] = ids[first], scores[first].astype(np.int64)
            reading, depth = np.concatenate(still), min(4 * depth, count)
        return found

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """``search_all`` for one query."""
        return self.search_all(np.array([query_id]), query[None], k)[0]


def whole_numbers(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` with each component x as floor(256 x); vectors that are null, or hold
    null or a non-finite number, are left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * 256)).alias("vector"))


def search(queries: DataFrame, vectors: DataFrame, k: int = BEST) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best vectors for every query.

    Both inputs have ``vec_id`` and ``vector`` (whole numbers; missing components count as
    0).  A vector with the query's own id is no candidate.  Equal scores go to the smaller
    id.  Rows repeated in full count once.
    """
    queries, vectors = queries.distinct(), vectors.distinct()
    rows, columns = (max(1, math.ceil(f.count() / size)) for f, size in ((queries, BLOCK_QUERIES), (vectors, BLOCK_VECTORS)))

    def placed(frame: DataFrame, own: int, others: int, asks: bool) -> DataFrame:
        block, other = F.pmod(F.xxhash64("vec_id"), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        frame = frame.select(block.alias("own"), other.alias("other"), F.lit(asks).alias("asks"), "vec_id", "vector")
        row, column = ("own", "other") if asks else ("other", "own")
        return frame.withColumn("cell", F.col(row) * columns + F.col(column)).drop("own", "other")

    def best(cell: pa.Table) -> pa.Table:
        lists = cell.column("vector").combine_chunks()
        size = lists.value_lengths().to_numpy().astype(np.int64)
        vectors = np.zeros((len(size), max(int(size.max()), 1)), np.int64)
        vectors[np.arange(vectors.shape[1]) < size[:, None]] = lists.flatten().to_numpy()
        # Sums of whole numbers below 2^53 are exact in doubles, of which products are much faster.
        if vectors.shape[1] * float(np.abs(vectors).max(initial=0)) ** 2 < 1 << 53:
            vectors = vectors.astype(float)
        ids, asks = cell.column("vec_id").to_numpy(), cell.column("asks").to_numpy()
        found = []
        if not asks.all():
            block = SortedLists(ids[~asks], vectors[~asks])
            found = [(i, *hits) for i, hits in zip(ids[asks], block.search_all(ids[asks], vectors[asks], k), strict=True)]
        joined = [np.concatenate([f[j] for f in found]) if found else np.zeros(0, np.int64) for j in (1, 2)]
        return pa.table({"query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64), "vec_id": joined[0], "score": joined[1]})

    cells = placed(queries, rows, columns, True).union(placed(vectors, columns, rows, False))
    found = cells.groupBy("cell").applyInArrow(best, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = whole_numbers(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return search(vectors.where("vec_id % 50 = 0"), vectors)
