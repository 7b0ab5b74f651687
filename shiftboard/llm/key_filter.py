"""Rule out rows before a join, with a filter of fixed size."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def among(rows: DataFrame, keys: DataFrame, name: str, bits: int = 23) -> DataFrame:
    """Add ``maybe``: false for rows whose value surely isn't among the keys.

    The keys are marked in a bitmap of fixed size, which can thus be broadcast
    however many there are; rows it rules out need no shuffle.
    """
    place = F.pmod(F.xxhash64(name), F.lit(1 << bits))
    marks = keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("marks"))
    found = rows.withColumn("place", place).withColumn("word", F.shiftright("place", 6)).join(F.broadcast(marks), "word", "left")
    return found.withColumn("maybe", F.expr("coalesce(getbit(marks, cast(place & 63 as int)) = 1, false)")).drop("word", "place", "marks")
