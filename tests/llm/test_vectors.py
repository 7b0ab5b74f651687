"""Vector codes and the exact product search against plain computations on made-up vectors."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from shiftboard.llm import top_products, vector_codes
from shiftboard.llm.whole_vectors import whole_vectors

ODD = [(9000, None, None), (9001, [float("nan")] * 32, 1), (9002, [None] * 32, 1), (9003, [float("inf")] + [0.0] * 31, None), (9004, [], 2), (9005, [1.0], 2)]


@pytest.fixture(scope="module")
def rows():
    """Groups of close and of equal vectors, so that distances and products tie."""
    rng = np.random.default_rng(7)
    centres = rng.normal(scale=0.3, size=(12, 32)).astype(np.float32)
    near = centres[rng.integers(0, 12, 700)] + rng.normal(scale=0.02, size=(700, 32)).astype(np.float32)
    vectors = np.concatenate([near, np.repeat(centres[:1], 300, 0), np.zeros((5, 32), np.float32)])
    return [(i, x.tolist(), None if i % 5 == 0 else i % 3) for i, x in enumerate(vectors)]


@pytest.fixture(scope="module")
def table(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(rows + ODD, "vec_id long, embedding array<float>, label int").repartition(5).write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_codes_errors_and_codebooks_equal_a_plain_computation(spark, rows, table):
    whole = np.floor(256 * np.array([x for _, x, _ in rows])).astype(np.int64).reshape(len(rows), 16, 2)
    books = whole[:64].transpose(1, 0, 2).copy()
    square = lambda: ((whole[:, :, None, :] - books[None]) ** 2).sum(3)
    for _ in range(2):
        chosen = square().argmin(2)
        for part, entry in np.ndindex(16, 64):
            own = whole[chosen[:, part] == entry, part]
            if len(own):
                books[part, entry] = own.sum(0) // len(own)
    codes, errors, labels = square().argmin(2), square().min(2).sum(1), Counter()
    for (_, _, label), error in zip(rows, errors):
        labels[label] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    expected = {(i, "".join(f"{x:02x}" for x in code), error, labels[label], digest) for (i, _, label), code, error in zip(rows, codes, errors)}
    found = vector_codes.vector_codes_job(spark, table).drop("label").collect()
    assert len(found) == len(rows) and set(map(tuple, found)) == expected


def test_tree_finds_the_lowest_of_the_nearest_entries():
    rng = np.random.default_rng(1)
    for size in (1, 5, 60, 200):
        entries, points = rng.integers(-4, 5, (size, 3)), rng.integers(-6, 7, (500, 3))
        squares = ((points[:, None] - entries) ** 2).sum(2)
        number, square = vector_codes.EntryTree(entries, degree=3).nearest(points)
        assert (number == squares.argmin(1)).all() and (square == squares.min(1)).all()


@pytest.mark.parametrize("shard_rows", [100, 8192])
def test_products_equal_a_sort_of_all(spark, rows, table, shard_rows):
    ids, whole = np.arange(len(rows)), np.floor(256 * np.array([x for _, x, _ in rows])).astype(np.int64)
    vectors = spark.read.parquet(f"{table}/embeddings.parquet")
    again = vectors.union(vectors.where("vec_id IN (50, 900)"))  # repeated rows count once
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_products.largest_products(again, again.where("vec_id % 50 = 0"), shard_rows=shard_rows).collect()}
    expected = {}
    for own in ids[::50]:
        scores = whole @ whole[own]
        best = [i for i in np.lexsort((ids, -scores)) if i != own][:5]
        expected |= {(own, k + 1): (i, scores[i]) for k, i in enumerate(best)}
    assert found == expected


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>, label int"
    few = spark.createDataFrame([(0, [0.5] * 16, 1), (1, [0.25] * 16, 1), (None, [1.0] * 16, None)], schema)
    assert [tuple(r) for r in top_products.largest_products(few, few).orderBy("query_id").collect()] == [(0, 1, 1, 16 * 128 * 64), (1, 1, 0, 16 * 128 * 64)]
    none = few.limit(0)
    assert top_products.largest_products(none, none).count() == 0
    for rows, size in ((few, 3), (none, 0)):
        whole, length = whole_vectors(rows)
        coded = vector_codes.encode_vectors(whole, vector_codes.learn_codebooks(whole, length)).collect()
        assert [r.error for r in coded] == [0] * size
    with pytest.raises(ValueError, match="too large"):
        whole_vectors(spark.createDataFrame([(0, [1e30], 1)], schema))
