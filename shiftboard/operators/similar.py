"""Similarity join of short texts by edit distance, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def within_edits(left: DataFrame, right: DataFrame, on: tuple[str, str], most: int = 2) -> DataFrame:
    """Pairs of rows whose texts turn into each other by at most ``most`` single-character edits, with ``distance``.

    ``on`` names the text column of each side; the sides' column names must
    not clash.  Null texts match nothing, repeated rows give repeated pairs.

    Each right text is cut into ``most + 1`` pieces.  That many edits can't touch
    all of them, so one piece is found in the left text unchanged, moved by at
    most ``most`` characters.  Rows are joined on such pieces and the few
    candidates compared.  The number of pieces grows with a text's length, not
    with its square, so long texts are no problem.
    """
    a, b = on
    # Where piece i of a text of length n begins and how long it is.
    begin, size = f"(i * n) div {most + 1}", f"((i + 1) * n) div {most + 1} - (i * n) div {most + 1}"
    pieces = F.expr(f"""
        transform(sequence(0, {most}), i -> transform(array(length({b})), n ->
          struct(n AS whole, i AS piece, substring({b}, cast({begin} + 1 AS int), cast({size} AS int)) AS part))[0])""")
    found = F.expr(f"""
        array_distinct(flatten(flatten(
          transform(sequence(greatest(length({a}) - {most}, 0), length({a}) + {most}), n -> transform(sequence(0, {most}), i ->
            transform(filter(sequence(-{most}, {most}), move -> {begin} + move >= 0 AND {begin} + move + {size} <= length({a})), move ->
              struct(n AS whole, i AS piece, substring({a}, cast({begin} + move + 1 AS int), cast({size} AS int)) AS part)))))))""")
    # Texts are joined once each and their rows attached afterwards.
    lefts = left.where(F.col(a).isNotNull()).select(F.col(a)).distinct().withColumn("_piece", F.explode(found))
    rights = right.where(F.col(b).isNotNull()).select(F.col(b)).distinct().withColumn("_piece", F.explode(pieces))
    pairs = lefts.join(rights, "_piece").select(a, b).distinct()
    pairs = pairs.withColumn("distance", F.levenshtein(a, b, most)).where("distance >= 0")
    return pairs.join(left, a).join(right, b)
