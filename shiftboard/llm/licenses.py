"""Licences of files: notices recognised by TF-IDF cosine, others inherited from the nearest licence file above."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from shiftboard.llm.arrow_text import split_runs, split_words, text_buffer, text_slices
from shiftboard.session import fresh_dir

_GNU_HEADER = ("you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, "
               "either version {} of the License, or (at your option) any later version.")
#: Usual notices of some licences, each with the licence's SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    # Where the second clause is followed by the disclaimer, there is no third one.
    ("BSD-2-Clause", "in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    # Titles of the full texts; before the file headers, which some of these texts quote.
    ("AGPL-3.0-only", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("GPL-2.0-only", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0-only", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0-only", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("AGPL-3.0-or-later", _GNU_HEADER.format("Affero General", 3)),
    ("GPL-2.0-or-later", _GNU_HEADER.format("General", 2)),
    ("GPL-3.0-or-later", _GNU_HEADER.format("General", 3)),
    ("LGPL-2.1-or-later", _GNU_HEADER.format("Lesser General", 2.1)),
    ("LGPL-3.0-or-later", _GNU_HEADER.format("Lesser General", 3)),
)
#: Licences whose notice another one has too: the other is meant if its own notice is also there.
SHARED = {"BSD-3-Clause": "BSD-2-Clause"}
LICENCE_FILES = r"(?i)^(licen[cs]e|copying|notice)(\.(txt|md))?$"


def _lines(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All non-empty lines and the text each is from."""
    data, bounds = text_buffer(column)
    lines, _, _, first = split_runs(data, data != 0x0A, bounds)
    return lines, np.repeat(np.arange(len(column)), np.diff(first))


def _word_lines(lines: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(line, word, times) of the vocabulary's words, and how many other words each line has."""
    words, _, _, first = split_words(lines.cast(pa.large_string()))
    ids = pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    line = np.repeat(np.arange(len(lines)), np.diff(first))
    pairs, times = np.unique((line * len(vocabulary) + ids)[ids >= 0], return_counts=True)
    return *divmod(pairs, len(vocabulary)), times, np.bincount(line[ids < 0], minlength=len(lines))


def recognise_licences(files: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, least: float = 0.8, carry: tuple[str, ...] = ()) -> DataFrame:
    """The licence whose notice a passage of a file resembles most: path, licence, score; null and 0 if none reaches ``least``.

    ``files`` needs path and text; columns named in ``carry`` are kept in front.  Every run of as many words
    as a notice has is compared with it, over the whole text and across lines.
    Word weights come from the number of lines in all files that hold them;
    words that no notice has count as the rarest.  Null and empty texts have no
    licence; ties go to the first notice.  A licence named in ``SHARED`` gives
    way to the other one if that one's notice is in the text too.
    """
    vocabulary = pc.unique(split_words(pa.array([text for _, text in notices]))[0])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            lines, _ = _lines(batch.column("text"))
            total += np.append(np.bincount(_word_lines(lines, vocabulary)[1], minlength=len(vocabulary)), len(lines))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "lines"])

    lines = np.zeros(len(vocabulary) + 1)
    for row in files.select("text").mapInArrow(count, "word long, lines long").groupBy("word").agg(F.sum("lines").alias("lines")).collect():
        lines[row.word] = row.lines
    rarity = np.log((lines[-1] + 1) / (lines[:-1] + 1)) + 1
    rarest = np.log(lines[-1] + 1) + 1
    templates = np.zeros((len(notices), len(vocabulary)))
    line, word, times, _ = _word_lines(pa.array([text.encode() for _, text in notices], pa.large_binary()), vocabulary)
    templates[line, word] = times * rarity[word]
    templates /= np.linalg.norm(templates, axis=1, keepdims=True)

    sizes = np.diff(split_words(pa.array([text for _, text in notices]))[3])
    weights, templates = np.append(rarity, rarest), np.pad(templates, ((0, 0), (0, 1)))

    def cosines(ids: np.ndarray, start: np.ndarray, end: np.ndarray, dot: np.ndarray) -> np.ndarray:
        """Exact cosines of the passages, in which a repeated word counts by its square."""
        row = np.repeat(np.arange(len(start)), end - start)
        at = np.arange(len(row)) - np.repeat(np.cumsum(end - start) - (end - start), end - start) + start[row]
        known = ids[at] >= 0
        pairs, times = np.unique(row[known] * len(vocabulary) + ids[at][known], return_counts=True)
        line, word = divmod(pairs, len(vocabulary))
        return dot / np.sqrt(np.bincount(line, (times * rarity[word]) ** 2, len(start)) + np.bincount(row[~known], minlength=len(start)) * rarest**2)

    def compare(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            parts = [resemble(part) for part in text_slices(column, column, 4 << 20)]
            best, name = (np.concatenate([x[k] for x in parts]) if parts else np.zeros(0) for k in range(2))
            known = best >= least
            yield pa.StructArray.from_arrays([pa.array([notices[int(k)][0] if ok else None for k, ok in zip(name, known)], pa.string()), pa.array(np.where(known, np.minimum(best, 1.0), 0.0))], ["licence", "score"])

    def resemble(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, _, _, first = split_words(column)
        ids = pc.index_in(words.cast(pa.large_binary()), value_set=vocabulary.cast(pa.large_binary())).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        text, start = np.repeat(np.arange(len(column)), np.diff(first)), np.arange(len(ids))
        squares = np.concatenate([[0], np.cumsum(weights[ids] ** 2)])
        best, name = np.zeros(len(column)), np.full(len(column), -1)
        others = {x: (np.zeros(len(column)), np.full(len(column), -1)) for x in SHARED.values()}
        for k, template in enumerate(templates):
            end = np.minimum(start + sizes[k], first[text + 1])
            gains = np.concatenate([[0], np.cumsum(weights[ids] * template[ids])])
            dot = gains[end] - gains[start]
            # No cosine is above this, as if no word were repeated.
            near = np.flatnonzero(dot >= (least - 1e-6) * np.sqrt(squares[end] - squares[start]))
            score = np.zeros(len(column))
            for at in range(0, len(near), 4096):
                some = near[at:at + 4096]
                np.maximum.at(score, text[some], cosines(ids, start[some], end[some], dot[some]))
            for top, number in [(best, name)] + [others[x] for x in others if x == notices[k][0]]:
                better = score > top + 1e-6
                top[better], number[better] = score[better], k
        for licence, other in SHARED.items():
            score, number = others[other]
            decides = np.isin(name, [k for k, (x, _) in enumerate(notices) if x == licence]) & (score >= least)
            best[decides], name[decides] = score[decides], number[decides]
        return best, name

    return files.select(*carry, "path", F.arrow_udf(compare, "licence string, score double")("text").alias("found")).select(*carry, "path", "found.*")


def assign_licences(files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Licence of every file: path, licence, score and source, the path of the file that names it.

    Columns named in ``carry``, such as an id, are kept in front.

    A file without a notice takes the licence of the nearest directory above
    it, or its own, that has a licence file with a known one.  Of several there,
    the first by name counts.  Files without path keep what their text says.
    """
    spark, folder = files.sparkSession, fresh_dir(files.sparkSession, "licences")
    directory = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    recognise_licences(files, carry=carry).withColumn("directory", directory).write.parquet(f"{folder}/own")
    own = spark.read.parquet(f"{folder}/own")
    named = own.where(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENCE_FILES) & F.col("licence").isNotNull())
    named = named.groupBy("directory").agg(F.min(F.struct(F.col("path").alias("source"), "licence", "score")).alias("above")).withColumnRenamed("directory", "ancestor")
    steps = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    # Each directory once, however many files it has.
    nearest = own.select("directory").distinct().select("directory", F.explode(F.array_distinct(ancestors)).alias("ancestor")).join(named, "ancestor")
    nearest.groupBy("directory").agg(F.max_by("above", F.length("ancestor")).alias("above")).write.parquet(f"{folder}/nearest")
    files = own.join(spark.read.parquet(f"{folder}/nearest"), "directory", "left")
    has = F.col("licence").isNotNull()
    return files.select(*carry, "path", F.when(has, F.col("licence")).otherwise(F.col("above.licence")).alias("licence"),
                        F.when(has, F.col("score")).otherwise(F.coalesce("above.score", F.lit(0.0))).alias("score"),
                        F.when(has, F.col("path")).otherwise(F.col("above.source")).alias("source"))
