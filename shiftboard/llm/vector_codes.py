"""Short codes for vectors: one codebook entry per part, found in a tree that rules entries out by distance ranges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shiftboard.llm.whole_vectors import as_matrix, whole_vectors
from shiftboard.operators.broadcast import bounded_broadcast
from shiftboard.session import fresh_dir

# Distances are roots of whole numbers; this margin covers their rounding, so that no entry is ruled out by it.
_MARGIN = 1e-12


def _squares(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every one of a few others."""
    return ((points[:, None, :] - to[None, :, :]) ** 2).sum(2)


class EntryTree:
    """Geometric near-neighbour access tree over the entries of one codebook.

    A node has some split points, and every other entry hangs under the nearest
    of them.  For each split point and each such child the node knows the range
    of distances between them.  A child whose range the query's surroundings
    don't touch, seen from any one split point, holds nothing nearer.
    """

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None, degree: int = 6):
        self.numbers = np.arange(len(entries)) if numbers is None else numbers
        self.entries, self.children = entries, []
        if len(entries) <= 2 * degree:
            return
        chosen, away = [0], _squares(entries, entries[:1])[:, 0]
        while len(chosen) < degree:  # each next split point lies furthest from those before
            chosen.append(int(np.argmax(np.where(np.isin(np.arange(len(entries)), chosen), -1, away))))
            away = np.minimum(away, _squares(entries, entries[chosen[-1:]])[:, 0])
        rest = np.setdiff1d(np.arange(len(entries)), chosen)
        distance = np.sqrt(_squares(entries[rest], entries[chosen]))
        owner = distance.argmin(1)
        for k in np.unique(owner):
            own = distance[owner == k]
            child = EntryTree(entries[rest[owner == k]], self.numbers[rest[owner == k]], degree)
            self.children.append((k, own.min(0) * (1 - _MARGIN), own.max(0) * (1 + _MARGIN), child))
        self.entries, self.numbers = entries[chosen], self.numbers[chosen]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest entry, ties to the lower number."""
        best = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), np.iinfo(np.int64).max)
        self._visit(points, np.arange(len(points)), *best)
        return best

    def _visit(self, points: np.ndarray, own: np.ndarray, number: np.ndarray, square: np.ndarray) -> None:
        squares = _squares(points[own], self.entries)
        least = squares.min(1)
        # Whole numbers decide, equal distances included.
        first = np.where(squares == least[:, None], self.numbers, np.iinfo(np.int64).max).min(1)
        better = (least < square[own]) | ((least == square[own]) & (first < number[own]))
        number[own[better]], square[own[better]] = first[better], least[better]
        if not self.children:
            return
        away, home = np.sqrt(squares), squares.argmin(1)
        for at_home in (True, False):  # the nearest split point's child first, as it shortens the reach for the others
            for k, low, high, child in self.children:
                mine = np.flatnonzero((home == k) == at_home)
                reach = np.sqrt(square[own[mine]])[:, None]
                slack = _MARGIN * (away[mine] + reach)
                touched = ((away[mine] + reach + slack >= low) & (away[mine] - reach - slack <= high)).all(1)
                if touched.any():
                    child._visit(points, own[mine[touched]], number, square)


def _assign(vectors: np.ndarray, trees: list[EntryTree]) -> tuple[np.ndarray, np.ndarray]:
    """Entry number and squared distance for every vector (rows) and part (columns)."""
    width = vectors.shape[1] // len(trees)
    found = [tree.nearest(vectors[:, k * width:(k + 1) * width]) for k, tree in enumerate(trees)]
    return np.stack([x for x, _ in found], 1), np.stack([x for _, x in found], 1)


def learn_codebooks(vectors: DataFrame, size: int, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks for vectors of whole numbers, indexed by part, entry and place within the part.

    They start as the parts of the vectors with the smallest ids (of equal ids
    the smaller vector first).  Each round moves every entry to the mean of its
    parts, rounded down; one without parts stays.  Fewer vectors than
    ``entries`` give fewer entries.  All vectors take part in every round; only
    sums per entry leave the tasks.
    """
    if size % parts:
        raise ValueError(f"vectors of length {size} can't be cut into {parts} equal parts")
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    books = np.array([x.embedding for x in first], np.int64).reshape(len(first), parts, size // parts).transpose(1, 0, 2)

    def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
        trees, total, count = [EntryTree(x) for x in books], np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            points = as_matrix(batch.column("embedding"), size)
            chosen, _ = _assign(points, trees)
            place = np.broadcast_to(np.arange(parts), chosen.shape), chosen
            np.add.at(total, place, points.reshape(len(points), parts, -1))
            np.add.at(count, place, 1)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "n": count[part, entry], "total": list(total[part, entry])})

    for _ in range(rounds if len(first) else 0):
        moved = vectors.select("embedding").mapInArrow(lambda x, books=books: sums(x, books), "part long, entry long, n long, total array<long>")
        moved = moved.select("part", "entry", "n", F.posexplode("total").alias("place", "total"))
        books = books.copy()
        for row in moved.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            books[row.part, row.entry, row.place] = row.total // row.n
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, carry: tuple[str, ...] = ()) -> DataFrame:
    """Nearest codebook entry of every part: vec_id, the columns named in ``carry``, entries, error.

    ``entries`` holds one number per part, ``error`` the squared distances
    summed over the parts.  Repeated rows are coded one by one.
    """
    keep = ["vec_id", *carry]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(x) for x in books]
        for batch in batches:
            chosen, square = _assign(as_matrix(batch.column("embedding"), books.shape[0] * books.shape[2]), trees)
            ends = pa.array(np.arange(len(chosen) + 1, dtype=np.int32) * len(trees))
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in keep), pa.ListArray.from_arrays(ends, pa.array(chosen.ravel())), pa.array(square.sum(1))],
                                             [*keep, "entries", "error"])

    kinds = ", ".join(f"`{x}` {vectors.schema[x].dataType.simpleString()}" for x in keep)
    return vectors.select(*keep, "embedding").mapInArrow(encode, f"{kinds}, entries array<long>, error long")


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen-byte code of every vector, its error, and the error of all vectors with its label."""
    vectors, size = whole_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "label", "embedding"))
    books = learn_codebooks(vectors, size)
    folder = fresh_dir(spark, "vector-codes")
    encode_vectors(vectors, books, ("label",)).write.parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    text = ",".join(map(str, books.ravel().tolist()))
    return codes.join(bounded_broadcast(labels), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.expr("array_join(transform(entries, x -> lower(lpad(hex(x), 2, '0'))), '')").alias("code"), "error", "label_error",
        F.sha2(F.lit(text), 256).alias("codebooks_sha256"), "label")
