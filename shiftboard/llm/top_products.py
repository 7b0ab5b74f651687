"""Exact search for the largest inner products, by the threshold algorithm over sorted lists."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shiftboard.llm.whole_vectors import whole_vectors


class SortedLists:
    """Vectors of one shard with one list per dimension, sorted by that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order].astype(np.int32)
        self.lists = np.argsort(self.vectors, axis=0, kind="stable").astype(np.int32)

    def search(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` largest products with others than ``own_id``, best first, ties by smaller id.

        All lists are read from their better end, some entries at a time.  A
        vector not met yet has no component better than the last one read of
        each list, which bounds its score.  Reading stops when that bound is
        below the k-th best score; at an equal bound a smaller id could follow.
        """
        n, dims = self.lists.shape
        falling, column = query > 0, np.arange(dims)
        new = self.ids != own_id
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        read, step = 0, 32
        while read < n:
            places = np.arange(read, min(read + step, n))
            here = np.zeros(n, bool)
            here[self.lists[np.where(falling, n - 1 - places[:, None], places[:, None]), column]] = True
            met = np.flatnonzero(here & new)
            read, step = read + len(places), 2 * step
            new[met] = False
            best, scores = np.concatenate([best, met]), np.concatenate([scores, self.vectors[met] @ query])
            top = np.lexsort((best, -scores))[:k]
            best, scores = best[top], scores[top]
            last = self.lists[np.where(falling, n - read, read - 1), column]
            if not new.any() or len(best) == k and self.vectors[last, column] @ query < scores[-1]:
                break
        return self.ids[best], scores


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, shard_rows: int = 8192, block_rows: int = 2048) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank (from 1), vec_id, score.

    Both tables need vec_id and embedding; other columns are ignored.  The
    product is that of components floor(scale * x), so scores are exact.  A
    query never finds its own id, ties go to the smaller id, and fewer
    candidates give fewer rows.  Vectors that are null, empty, hold null or
    non-finite components, aren't of the usual length or have no id take no part.
    Rows with the same id count once, with the smallest of their vectors.

    Vectors are dealt into shards by a hash of their id, and queries visit every
    shard in blocks.
    """
    vectors, size = whole_vectors(vectors, scale)
    queries, other = whole_vectors(queries, scale)
    if size != other:
        queries = queries.limit(0)
    once = lambda df: df.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    shards, blocks = 1 + vectors.count() // shard_rows, 1 + queries.count() // block_rows

    def sort(frame: pd.DataFrame) -> pd.DataFrame:
        lists = SortedLists(frame.vec_id.to_numpy(), np.stack(frame.embedding))
        return pd.DataFrame({"shard": frame.shard.iloc[:1], "lists": [pickle.dumps(lists)]})

    sorted_ = once(vectors).withColumn("shard", part(shards)).groupBy("shard").applyInPandas(sort, "shard long, lists binary")
    asked = once(queries).groupBy(part(blocks).alias("block")).agg(F.collect_list("vec_id").alias("ids"), F.collect_list("embedding").alias("embeddings"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lists, ids, embeddings in zip(frame.lists, frame.ids, frame.embeddings):
                lists = pickle.loads(lists)
                found = [lists.search(own, query, k) for own, query in zip(ids, embeddings)]
                yield pd.DataFrame({"query_id": np.repeat(ids, [len(x) for x, _ in found]), "vec_id": np.concatenate([x for x, _ in found]),
                                    "score": np.concatenate([x for _, x in found])})

    # The search is work for processors, not for the disk, so its tasks are not merged by their bytes.
    both = asked.repartition(2 * shards, "shard").join(sorted_.repartition(2 * shards, "shard"), "shard")
    found = both.select("lists", "ids", "embeddings").mapInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def largest_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth vector with all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"))
