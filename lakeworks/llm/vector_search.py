"""Exact top-k search over integer vectors through vector-approximation files.

Every component of a block's vectors is quantised to one of 256 cells, a byte each. A scan of
the bytes bounds every score from both sides. Exact vectors are then read in the order of their
bounds, best first, until the kth exact score beats every bound that is left. Queries meet all
vectors, but in pairs of blocks, so a task never holds more than one block of each side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.shared import saved
from lakeworks.session import load_table

CELLS = 256
# Vectors and queries of one pair of blocks, and queries whose bounds are held at once.
VECTOR_BLOCK, QUERY_BLOCK, SCAN = 8192, 2048, 128
# Exact vectors read at a time.
READ = 32
LONG = np.iinfo(np.int64)


def is_finite(vector: Column) -> Column:
    """Whether an array is there and all its entries are numbers, neither null nor infinite."""
    number = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return F.coalesce(F.forall(vector, number), F.lit(False))


def scaled(vector: Column, factor: int) -> Column:
    """Each entry times ``factor``, rounded down to a long."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * factor))


class ApproximationFile:
    """The vectors of one block, with a byte per component that tells its cell."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[self.order], vectors[self.order]
        self.low = self.vectors.min(axis=0).astype(float)
        spread = self.vectors.max(axis=0).astype(float) - self.low + 1
        self.width = np.maximum(np.ceil(spread / CELLS), 1.0)
        self.cells = np.clip((self.vectors - self.low) // self.width, 0, CELLS - 1).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per query the scores of all cells' centres, and how far a vector's score can be from its cell's."""
        centres = self.low + self.cells * self.width + (self.width - 1) / 2
        size = np.abs(queries)
        rounding = size @ (np.abs(centres).max(axis=0) + self.width) * 1e-12
        return queries @ centres.T, size @ (self.width / 2) + rounding

    def exact(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Inner products with whole vectors; those beyond 64 bits become the nearest long."""
        found = self.vectors[rows]
        if np.abs(query.astype(float)) @ np.abs(found.astype(float)).max(axis=0, initial=0) < 2.0**62:
            return found @ query
        return np.array([min(max(int(s), LONG.min), LONG.max) for s in found.astype(object) @ query.astype(object)])

    def best(self, query_id: int, query: np.ndarray, centres: np.ndarray, reach: float, k: int) -> list[tuple[int, int]]:
        """The k best (score, id) of one query; it never finds its own id."""
        own = np.searchsorted(self.ids, query_id)
        if own < len(self.ids) and self.ids[own] == query_id:
            centres[own] = -np.inf
        kth = np.partition(centres, -k)[-k] if len(centres) >= k else -np.inf
        left = np.flatnonzero((centres >= kth - 2 * reach) & (centres > -np.inf))
        left = left[np.argsort(-centres[left], kind="stable")]
        best: list[tuple[int, int]] = []
        for start in range(0, len(left), READ):
            if len(best) == k and -best[-1][0] > centres[left[start]] + reach:
                break
            rows = left[start:start + READ]
            best = sorted(best + [(-int(s), int(i)) for s, i in zip(self.exact(query, rows), self.ids[rows])])[:k]
        return [(-score, found) for score, found in best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of lists of one length as the rows of a matrix."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k vectors with the largest inner product for every query, ties to the smaller id.

    Both frames have a long ``id``, never null and never twice, and ``vector``, an array of longs
    without nulls. A query finds every vector of its own length but the one with its own id; with
    fewer than k of them it finds all. Of equal vectors only the k + 1 smallest ids can be among
    the best, so a vector that a third of all rows share costs no more than others. Returns
    query_id, rank from 1, id and score.
    """
    smallest = Window.partitionBy("vector").orderBy("id")
    vectors = saved(vectors.select("id", "vector").withColumn("copy", F.row_number().over(smallest))
                    .where(F.col("copy") <= k + 1).drop("copy"))
    queries = saved(queries.select("id", "vector"))
    blocks, query_blocks = -(-vectors.count() // VECTOR_BLOCK) or 1, -(-queries.count() // QUERY_BLOCK) or 1
    dealt = lambda number: F.pmod(F.xxhash64("id"), F.lit(number))
    every = lambda number: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))
    pair = ["length", "block", "query_block"]
    stored = vectors.select("id", "vector", F.size("vector").alias("length"), dealt(blocks).alias("block"),
                            every(query_blocks).alias("query_block"))
    asked = queries.select("id", "vector", F.size("vector").alias("length"), dealt(query_blocks).alias("query_block"),
                           every(blocks).alias("block"))
    schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows: list[tuple[int, int, int]] = []
        if len(left) and len(right):
            file = ApproximationFile(left["id"].to_numpy(), _matrix(left["vector"]))
            query_ids, wanted = right["id"].to_numpy(), _matrix(right["vector"])
            for start in range(0, len(wanted), SCAN):
                part = wanted[start:start + SCAN]
                for query_id, query, centres, reach in zip(query_ids[start:], part, *file.bounds(part.astype(float))):
                    rows += [(int(query_id), found, score) for score, found in
                             file.best(query_id, query, centres, reach, k)]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*rows)] or [[], [], []], schema=schema)

    found = stored.groupBy(*pair).cogroup(asked.groupBy(*pair)).applyInArrow(
        search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The k best matches of each embedding whose vec_id is divisible by ``every``, among all others.

    Components count as floor(256 * x). Vectors that are null or hold null or non-finite
    components take no part, nor do rows without an id; of rows that share an id the smallest vector
    counts. Returns query_id, rank, vec_id and score.
    """
    vectors = (embeddings.where(is_finite(F.col("embedding")) & F.col("vec_id").isNotNull())
               .select(F.col("vec_id").cast("long").alias("id"), scaled(F.col("embedding"), 256).alias("vector"))
               .groupBy("id").agg(F.min("vector").alias("vector")))
    return top_k(vectors, vectors.where(F.col("id") % every == 0), k).withColumnRenamed("id", "vec_id")


def nearest_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all embeddings."""
    return nearest_vectors(load_table(spark, sf_dir, "embeddings"))
