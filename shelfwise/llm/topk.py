"""Exact top-k search by inner product over whole-number vectors.

Vectors are dealt evenly over shards. Every shard keeps an inverted index: per dimension,
the weights of all its vectors and the heaviest of them. Queries are answered by MaxScore,
many at once. The most that a dimension can add to a score splits a query's dimensions in
two. Only the essential ones are scored for all vectors, as one matrix product. The others
are looked up for the vectors that can still be among the k best. The shards' best are
merged in Spark.

Shards are searched in rounds that double in size. Each round starts from the k-th best
scores of the rounds before, so later shards return few rows, and the rows to merge do
not grow with queries times shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.vectors import as_matrix
from shelfwise.session import new_run_dir
from shelfwise.sources.storage import materialize

#: Heaviest vectors of each dimension and sign that are scored first to get a k-th best score.
SEEDS = 8
#: Part of the k-th best score that the dimensions looked up later may add together.
#: The smaller it is, the fewer vectors are looked up.
LATER_SHARE = 0.25
#: Scores held at once.
BATCH_SCORES = 1 << 22


class ShardIndex:
    """The inverted index of one shard."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, self.matrix = ids, matrix
        self.least, self.most = matrix.min(axis=0), matrix.max(axis=0)
        by_weight = np.argsort(matrix, axis=0)
        self.seeds = np.unique(np.concatenate([by_weight[:SEEDS], by_weight[-SEEDS:]]))

    def search(self, own_ids: np.ndarray, queries: np.ndarray, k: int,
               floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(places, ids, scores)``: for the query at each place the k best vectors with a
        score of its floor or more, ties to smaller ids; rows with its own id are passed over."""
        n_dimensions = self.matrix.shape[1]
        queries = np.pad(queries[:, :n_dimensions], ((0, 0), (0, max(0, n_dimensions - queries.shape[1]))))
        # Sums of whole numbers are exact as floats of enough bits, which multiply much faster.
        reach = self._reach(queries, self.matrix)
        exact = np.float32 if reach < 2 ** 23 else np.float64 if reach < 2 ** 52 else np.int64
        matrix = self.matrix.astype(exact)
        size = max(1, BATCH_SCORES // len(self.ids))
        found = []
        for at in range(0, len(queries), size):
            part = slice(at, at + size)
            places, rows, scores = self._search(own_ids[part], queries[part].astype(exact), matrix, k, floors[part])
            found.append((places + at, self.ids[rows], scores.astype(np.int64)))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def _search(self, own_ids, queries, matrix, k, floors):
        seeds = self._scores(own_ids, queries, matrix[self.seeds], self.ids[self.seeds])
        floors = np.maximum(floors, self._kth(seeds, k))
        # What each dimension can add to a score, and what the weakest can add together.
        gains = np.maximum(np.maximum(queries * self.least, queries * self.most), 0).astype(float)
        order = np.argsort(gains, axis=1)
        later = np.zeros(gains.shape, bool)
        sums = np.cumsum(np.take_along_axis(gains, order, axis=1), axis=1)
        np.put_along_axis(later, order, sums <= LATER_SHARE * floors[:, None], axis=1)

        essential = np.flatnonzero((~later & (queries != 0)).any(axis=0))
        # A dimension that some query needs is scored for all.
        later[:, essential] = False
        scores = self._scores(own_ids, queries[:, essential], matrix[:, essential], self.ids)
        rest = np.where(later, gains, 0).sum(axis=1)
        if not rest.any():
            floors = np.maximum(floors, self._kth(scores, k))
        # Limits are floats; larger whole numbers than these can hold get some room.
        room = self._reach(queries, matrix) * 2.0 ** -45 if scores.dtype == np.int64 else 0
        needed = (np.maximum(floors - rest, float(scores.min())) - room).astype(scores.dtype)
        places, rows = np.nonzero(scores >= needed[:, None])
        other = self.ids[rows] != own_ids[places]
        places, rows = places[other], rows[other]
        scores = scores[places, rows]
        for d in np.flatnonzero((later & (queries != 0)).any(axis=0)):
            scores = scores + queries[places, d] * matrix[rows, d]
        high = scores >= floors[places] - room
        places, rows, scores = places[high], rows[high], scores[high]
        best = np.lexsort((self.ids[rows], -scores, places))
        places, rows, scores = places[best], rows[best], scores[best]
        kept = np.arange(len(places)) - np.searchsorted(places, places) < k
        return places[kept], rows[kept], scores[kept]

    @staticmethod
    def _reach(queries: np.ndarray, matrix: np.ndarray) -> float:
        """No score is further from zero than this."""
        return float(np.abs(queries).sum(axis=1, dtype=float).max()) * float(np.abs(matrix).max(initial=0))

    @staticmethod
    def _scores(own_ids, queries, matrix, ids) -> np.ndarray:
        """Inner products; a query's own row gets less than any other."""
        scores = queries @ matrix.T
        scores[own_ids[:, None] == ids] = scores.min() - 1
        return scores

    @staticmethod
    def _kth(scores: np.ndarray, k: int) -> np.ndarray | float:
        """Each query's k-th best score, or no limit where its own row may be among the k."""
        n = scores.shape[1]
        if n <= k:
            return -np.inf
        kth = np.partition(scores, n - k, axis=1)[:, n - k].astype(float)
        return np.where(kth > scores.min(), kth, -np.inf)


def _search_shard(k: int):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(vectors) or not len(queries):
            return pd.DataFrame(columns=["query_id", "id", "score"])
        index = ShardIndex(vectors["id"].to_numpy(), as_matrix(vectors["vector"]))
        query_ids = queries["query_id"].to_numpy()
        places, ids, scores = index.search(query_ids, as_matrix(queries["vector"]), k,
                                           queries["floor"].astype(float).fillna(-np.inf).to_numpy())
        return pd.DataFrame({"query_id": query_ids[places], "id": ids, "score": scores})
    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.select("query_id", "id", "score", F.row_number().over(order).alias("rank")).where(F.col("rank") <= k)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20, id_column: str = "vec_id",
          vector_column: str = "vector", min_shards: int = 16, shard_rows: int = 1 << 16,
          block_rows: int = 1 << 14) -> DataFrame:
    """``(query_id, rank, id, score)``: for each row of ``queries``, the ``k`` rows of
    ``vectors`` with the highest inner product, ties to the smaller id.

    Both tables have a whole-number ``id_column`` and an array of whole numbers; others are
    ignored, and so are rows with a null id or vector, or a null entry. A row is never an
    answer to a query with its own id. Rows repeated exactly count once. Of vectors of
    different lengths the shorter is filled up with zeros. Fewer than ``k`` other rows are
    all returned; an empty table gives no rows.

    A task holds at most about ``shard_rows`` vectors and ``block_rows`` queries.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_column).cast("long").alias("id"),
                           F.col(vector_column).cast("array<long>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & F.coalesce(
            F.forall("vector", lambda x: x.isNotNull()), F.lit(False))).distinct()

    spark = vectors.sparkSession
    folder = new_run_dir(spark, "top-k")
    vectors = materialize(usable(vectors), f"{folder}/vectors")
    queries = materialize(usable(queries), f"{folder}/queries").withColumnRenamed("id", "query_id")
    n_shards = max(min_shards, -(-vectors.count() // shard_rows))
    n_blocks = max(1, -(-queries.count() // block_rows))
    dealt = lambda name, n: F.pmod(F.xxhash64(name, "vector"), F.lit(n)).cast("int")
    vectors = vectors.withColumn("shard", dealt("id", n_shards))
    queries = queries.withColumn("block", dealt("query_id", n_blocks))

    best, low, high = None, 0, min_shards
    while low < n_shards:
        high = min(high, n_shards)
        asked = queries.withColumn("floor", F.lit(None).cast("double"))
        if best is not None:
            kth = best.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("floor"))
            asked = queries.join(kth, "query_id", "left")
        blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
        shards = F.explode(F.sequence(F.lit(low), F.lit(high - 1))).alias("shard")
        searched = vectors.where(F.col("shard").between(low, high - 1)).select("id", "vector", "shard", blocks)
        found = searched.groupBy("shard", "block").cogroup(
            asked.select("query_id", "vector", "floor", "block", shards).groupBy("shard", "block")
        ).applyInPandas(_search_shard(k), "query_id long, id long, score long")
        best = _best(found if best is None else found.unionByName(best.drop("rank")), k)
        low, high = high, 2 * high
        if low < n_shards:
            best = materialize(best, f"{folder}/best-{low}")
    return best.select("query_id", "rank", "id", "score")
