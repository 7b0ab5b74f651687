"""Nearest neighbours by inner product, with a vantage-point tree per shard of vectors."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F


class VantageTree:
    """Tree over vectors for the largest inner products.

    One more coordinate gives all vectors the length ``longest``.  Distances to
    a query, whose extra coordinate is 0, then fall as inner products rise.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, leaf: int = 256):
        order = np.argsort(ids)
        self.ids, self.vectors, self.longest = ids[order], vectors[order], longest
        self.extra = np.sqrt(np.maximum(longest**2 - (self.vectors**2).sum(1), 0))
        self.root = self._split(np.arange(len(ids)), leaf)

    def _split(self, rows: np.ndarray, leaf: int):
        if len(rows) <= leaf:
            return rows
        point = rows[len(rows) // 2]
        far = np.sqrt(((self.vectors[rows] - self.vectors[point]) ** 2).sum(1) + (self.extra[rows] - self.extra[point]) ** 2)
        order = np.argsort(far, kind="stable")
        rows, far, half = rows[order], far[order], len(rows) // 2
        # Split by rank, so equal vectors in any number can be parted.
        return point, far[half - 1], far[half], self._split(rows[:half], leaf), self._split(rows[half:], leaf)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the best ``k`` for each query but itself, best first, ties by id; missing ones have score -inf."""
        self.best = np.full((len(ids), k), -np.inf), np.full((len(ids), k), np.iinfo(np.int64).max)
        self._visit(self.root, np.arange(len(ids)), ids, queries, (queries**2).sum(1), factor)
        return self.best

    def _reach(self, own: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """Distance within which a vector would still be among the best."""
        return np.sqrt(np.maximum(self.longest**2 + squares[own] - 2 * self.best[0][own, -1], 0))

    def _visit(self, node, own: np.ndarray, ids: np.ndarray, queries: np.ndarray, squares: np.ndarray, factor: float) -> None:
        if not len(own):
            return
        if isinstance(node, np.ndarray):
            new = queries[own] @ self.vectors[node].T
            new[ids[own][:, None] == self.ids[node]] = -np.inf
            scores = np.concatenate([self.best[0][own], new], 1)
            found = np.concatenate([self.best[1][own], np.broadcast_to(self.ids[node], new.shape)], 1)
            order = np.lexsort((found, -scores))[:, :self.best[0].shape[1]]
            self.best[0][own], self.best[1][own] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)
            return
        point, inner, outer, near, far = node
        away = np.sqrt(np.maximum(self.longest**2 + squares[own] - 2 * queries[own] @ self.vectors[point], 0))
        inside = away * 2 < inner + outer
        for first in (True, False):  # each query's own side first, then what its reach still touches of the other
            for child, mine, gap in ((near, inside, away - inner), (far, ~inside, outer - away)):
                chosen = mine if first else ~mine & (gap <= factor * self._reach(own, squares))
                self._visit(child, own[chosen], ids, queries, squares, factor)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 0.5, shard_rows: int = 8192, block_rows: int = 4096) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank (from 1), vec_id, score.

    Both tables need vec_id and embedding; other columns are ignored.  A query
    never finds its own id, ties go to the smaller id, and fewer candidates
    give fewer rows.  Vectors that are null, zero, hold null or non-finite
    components or aren't of the usual length take no part.

    Vectors are dealt into shards by a hash of their id, each with a tree of its
    own, and every block of queries visits every shard.  A tree leaves out a
    side that is further away than ``factor`` times the reach of the best found so
    far; 1 gives exact results, less is faster.
    """
    usable = F.expr("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(embedding, x -> x != 0)")
    clean = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("embedding IS NOT NULL").where(usable)
    about = clean(vectors).agg(F.count("*").alias("n"), F.mode(F.size("embedding")).alias("size"), F.max(F.expr("aggregate(embedding, 0D, (s, x) -> s + x * x)")).alias("longest")).first()
    size, shards = about["size"] or 0, 1 + about.n // shard_rows
    longest = float(np.sqrt(about.longest or 0.0)) * (1 + 1e-12)
    vectors, queries = (clean(x).where(F.size("embedding") == size) for x in (vectors, queries))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        tree = VantageTree(frame.vec_id.to_numpy(), np.stack(frame.embedding), longest)
        return pd.DataFrame({"shard": frame.shard.iloc[:1], "tree": [pickle.dumps(tree)]})

    trees = vectors.withColumn("shard", part(shards)).groupBy("shard").applyInPandas(build, "shard long, tree binary")
    blocks = queries.groupBy(part(1 + queries.count() // block_rows).alias("block")).agg(F.collect_list("vec_id").alias("ids"), F.collect_list("embedding").alias("embeddings"))
    blocks = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for tree, ids, embeddings in zip(frame.tree, frame.ids, frame.embeddings):
                scores, found = pickle.loads(tree).search(np.asarray(ids), np.stack(embeddings), k, factor)
                there = np.isfinite(scores)
                yield pd.DataFrame({"query_id": np.repeat(ids, there.sum(1)), "vec_id": found[there], "score": scores[there]})

    found = blocks.join(trees, "shard").select("tree", "ids", "embeddings").mapInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
