"""Vectors of whole numbers, for searches and codes that must be exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

# Squares of components below this, summed over a few hundred of them, still fit 64 bits.
LARGEST = 2**27


def whole_vectors(vectors: DataFrame, scale: int = 256) -> tuple[DataFrame, int]:
    """Replace each component x of ``embedding`` by floor(scale * x); also returns the vectors' length.

    Rows whose vector is null, empty, holds null or non-finite components or
    isn't of the most common length are left out.  Other columns stay.
    Components of ``LARGEST`` or more after scaling raise an error.
    """
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    usable = vectors.where("size(embedding) > 0").where(finite)
    about = usable.agg(F.mode(F.size("embedding"), True).alias("size"), F.max(F.expr("array_max(transform(embedding, x -> abs(x)))")).alias("largest")).first()
    if about["largest"] is not None and about.largest * scale >= LARGEST:
        raise ValueError(f"components up to {about.largest} are too large to be scaled by {scale}")
    size = about["size"] or 0
    whole: Column = F.expr(f"transform(embedding, x -> floor({scale}D * cast(x AS double)))")
    return usable.where(F.size("embedding") == size).withColumn("embedding", whole), size


def as_matrix(column: pa.Array, size: int) -> np.ndarray:
    """One row per vector of an Arrow list column without nulls."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
