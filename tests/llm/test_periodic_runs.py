"""Runs of repeated words against a search of all periods, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from shiftboard.llm import periodic_runs


def all_runs(words, least=6, repeats=4):
    """Extend every place where words repeat at every distance, and keep stretches without a smaller period."""
    found = []
    for q in range(1, len(words) // repeats + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, x in enumerate(same):
            if not x:
                own = words[start:i + q]
                if i > start and len(own) >= max(least, repeats * q) and not any(own[p:] == own[:-p] for p in range(1, q)):
                    found.append((start, len(own), q))
                start = i + 1
    return sorted(found, key=lambda x: (x[0], x[2]))


def periodic_words(rng):
    words = []
    for _ in range(rng.randint(0, 12)):
        part = [rng.choice(["a", "b", "é", "ab", " "]) for _ in range(rng.randint(1, 6))]
        words += part * rng.choice([1, 1, 3, 4, 6]) + part[:rng.randint(0, len(part))]
    return words


@pytest.mark.parametrize("least,repeats", [(6, 4), (2, 2), (1, 3)])
def test_runs_of_any_sequence(least, repeats):
    rng = random.Random(least)
    for _ in range(300):
        words = periodic_words(rng)
        codes = np.array([sorted(set(words)).index(x) + 1 for x in words], np.int64)
        assert [tuple(x) for x in periodic_runs.find_runs(codes, least, repeats)] == all_runs(words, least, repeats)


def test_texts_lose_all_but_the_first_period(spark):
    rng = random.Random(2)
    words = [periodic_words(rng) for _ in range(200)] + [[], ["x"] * 50, [str(i % 1500) for i in range(7000)]]
    texts = [rng.choice([" ", "\n", " \t\x0b"]).join(x) for x in words] + [None, " \n"]
    words += [[], []]
    # The last column clashes with a working name.
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)] + [(None, "y", 1)] * 2, "doc_id long, text string, runs int").repartition(3)
    for slice_bytes in (4 << 20, 500):
        collapsed = periodic_runs.collapse_runs(docs, slice_bytes=slice_bytes)
        found = {r.doc_id: r for r in periodic_runs.run_digests(collapsed).collect()}
        assert collapsed.where("doc_id IS NULL AND text = 'y' AND n_words = 1").count() == 2
        for i, own in enumerate(words):
            runs = [(0, 7000, 1500)] if len(own) == 7000 else all_runs(own)
            gone = {k for start, length, q in runs for k in range(start + q, start + length)}
            best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2])) if runs else (None,) * 3
            digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
            assert tuple(found[i]) == (i, len(runs), *best, 1000 * best[1] // best[2] if runs else None, digest("".join(f"{a},{b},{c}\n" for a, b, c in runs)),
                                       digest(" ".join(x for k, x in enumerate(own) if k not in gone)))
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
