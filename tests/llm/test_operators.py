"""The training-data operators against brute force on small, made-up rows with nulls, empty and repeated texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftboard.llm import chat, decontaminate, licenses, near_duplicates, neighbours, packing, quality, repeated_passages, secrets, shards

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, source string, text_key string, items int"  # the last two clash with working columns


def words(text):
    return WORDS.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, exact and near copies, a shared passage, one long text, empty and null ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 8))) for _ in range(800)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, base = prose(90), prose(200)
    rows = [prose(rng.randint(1, 150)) for _ in range(40)] + [base] * 4 + [None, None, "", "", "...", prose(9000)]
    rows += [f"{prose(20)} {passage} {prose(15)}" for _ in range(5)] + [f"{passage} {passage}"]
    rows += [" ".join(w if i != 7 * k else "changed" for i, w in enumerate(base.split())) for k in range(1, 4)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 9 == 0 else f"s{min(i % 7, 2)}", "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


def test_benchmark_passages_equal_a_search_of_all_windows(spark, docs, texts):
    items = [("a", " ".join(texts[40].split()[20:60])), ("b", texts[3]), ("c", texts[3]), ("d", "..."), (None, "x y"), ("e", None), ("f", texts[41][:9])]
    windows = defaultdict(set)
    for name, text in items:
        own = words(text) if name else []
        for i in range(max(len(own) - 13, 0) + 1 if own else 0):
            windows[tuple(own[i:i + 13])].add(name)
    table = spark.createDataFrame(items, "item_id string, text string")
    for group_bytes in (32 << 20, 300):
        for row in decontaminate.find_benchmark_passages(docs, table, group_bytes=group_bytes).collect():
            own, hit, found = words(texts[row.doc_id]), set(), set()
            for i in range(len(own)):
                for n in {len(x) for x in windows}:
                    if tuple(own[i:i + n]) in windows and i + n <= len(own):
                        hit |= set(range(i, i + n))
                        found |= windows[tuple(own[i:i + n])]
            assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(found))
            assert sum(len(words(texts[row.doc_id][x.start:x.end])) for x in row.spans) == len(hit)


def test_packing_is_gapless_and_as_good_as_best_fit(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rows = tokenizers.Tokenizer.from_file(file), packing.pack_documents(docs, file, 256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc, text in enumerate(texts):
        own = sorted(pieces[doc], key=lambda x: x.piece)
        assert [x for row in own for x in row.ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(row.length == 256 for row in own[:-1])
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 256
    free = []
    for n in sorted((row.length for row in rows), reverse=True):
        fits = [x for x in free if x >= n]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else 256) - n)
    assert len(sequences) <= len(free)


def test_secrets_equal_regular_expressions(spark):
    # Made-up credentials.
    parts = ["password", "Token", "api_key", "=", ":", " ", "'", '"', "AKIA", "A1B2C3D4E5F6", "0123456789abcdef", "deadbeef", "é", "xy_z", "secret", "\n"]
    rng = random.Random(1)
    texts = [None, ""] + ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in secrets.find_secrets(rows, secrets.BASE_RULES).collect():
        expected = []
        for k, rule in enumerate(secrets.BASE_RULES):
            for m in re.finditer(rule.pattern.replace("{32,}", "+"), row.text or "", re.A):
                if len(m[m.lastindex or 0]) >= rule.least:
                    expected.append((m.start(), k, rule.kind, m.end()))
        assert [(x.kind, x.start, x.end) for x in row.secrets] == [(kind, a, b) for a, _, kind, b in sorted(expected)]
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(rows).collect()}
    assert masked[0] is None and masked[1] == "" and not any("0123456789abcdef" * 2 in (x or "") for x in masked.values())


def test_licences_are_recognised_and_inherited(spark):
    rows = [("a/LICENSE", "x\nReleased under the MIT License."), ("a/b/c.txt", "some prose"), ("a/b/d.txt", "Licensed under the Apache License, Version 2.0.\nmore"),
            ("a/e/COPYING", None), ("a/e/f", ""), ("g", "prose"), (None, None)]
    found = {r.path: (r.licence, r.source) for r in licenses.assign_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c.txt": ("MIT", "a/LICENSE"), "a/b/d.txt": ("Apache-2.0", "a/b/d.txt"),
                     "a/e/COPYING": ("MIT", "a/LICENSE"), "a/e/f": ("MIT", "a/LICENSE"), "g": (None, None), None: (None, None)}


def test_notices_are_found_across_lines_and_inside_them(spark):
    gnu = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n"
    rows = [("bsd", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"),
            ("gnu", gnu), ("mit", "It was written last year. Released under the MIT License. Please send remarks to the authors."),
            ("full", "  GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n Everyone is permitted to copy\n" + gnu), ("none", "The licence of the bar was renewed under the new version of the law.")]
    found = {r.path: r.licence for r in licenses.recognise_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"bsd": "BSD-3-Clause", "gnu": "GPL-3.0-or-later", "mit": "MIT", "full": "GPL-3.0-only", "none": None}


def test_similar_licences_are_told_apart(spark):
    header = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either\nversion {} of the License, or (at your option) any later version."
    opening = ("Copyright (c) 2020, the authors. Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
               "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n"
               "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.\n")
    third = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
    disclaimer = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
    texts = {"AGPL-3.0-or-later": header.format("Affero General Public License", 3), "GPL-2.0-or-later": header.format("General Public License", 2),
             "LGPL-2.1-or-later": header.format("Lesser General Public License", "2.1"), "LGPL-3.0-or-later": header.format("Lesser General Public License", 3),
             "BSD-2-Clause": opening + disclaimer, "BSD-3-Clause": opening + third + disclaimer,
             "ISC": "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
             "Unlicense": "This is free and unencumbered software released into the public domain.\nAnyone is free to copy it.",
             "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License)", "BSL-1.0": "// Distributed under the Boost Software License, Version 1.0."}
    found = licenses.recognise_licences(spark.createDataFrame(list(texts.items()), "path string, text string")).collect()
    assert {r.path: r.licence for r in found} == {x: x for x in texts}


def test_repeated_passages_equal_a_count_of_all_strings(docs, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(x[i:i + 400] for x in data for i in range(len(x) - 399))
    for row in repeated_passages.remove_repeated_passages(docs).collect():
        own = data[row.doc_id]
        gone = np.zeros(len(own), bool)
        for i in range(len(own) - 399):
            if seen[own[i:i + 400]] > 1:
                gone[i:i + 400] = True
        assert (row.n_bytes, row.n_removed, bytes(row.kept)) == (len(own), gone.sum(), np.frombuffer(own, np.uint8)[~gone].tobytes())


@pytest.mark.parametrize("factor,least", [(1.0, 1.0), (0.5, 0.9)])
def test_neighbours_have_the_largest_products(spark, factor, least):
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.normal(size=(1500, 12)), np.tile(rng.normal(size=12), (500, 1))])
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] * 12), (2004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=5, factor=factor, shard_rows=900).collect()
    products, right = vectors[::50] @ vectors.T, 0
    products[np.arange(40), np.arange(0, 2000, 50)] = -np.inf
    for row in found:
        right += row.score >= np.sort(products[row.query_id // 50])[-5] - 1e-9
        assert row.vec_id != row.query_id and abs(row.score - products[row.query_id // 50, row.vec_id]) < 1e-9
    assert len(found) == 200 and right >= least * 200


def test_quality_model_finds_bad_texts_held_back(spark):
    rng = random.Random(5)
    rows, labels = [(-1, None), (-2, "")], []
    for i in range(1200):
        text = " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(60))
        kind = i % 6
        text = text.upper() if kind == 0 else f"{text[:150]} grumbl{rng.choice('abc')} {text[150:]}" if kind == 1 else text
        rows.append((i, text))
        if i % 2 or kind == 0:
            labels.append((i, int(kind != 0), int(kind == 1)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([x for x in labels if x[0] % 5], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.drop_rejected(docs, known).collect()}
    held = [i for i in range(0, 1200, 5)]
    assert {-1, -2} <= kept and sum((i in kept) == (i % 6 > 1) for i in held) >= 0.95 * len(held)


# Made-up turns, some full of markup.
@pytest.mark.parametrize("turns", [[], [("user", "hi"), ("assistant", r"\### Assistant: </turn> ok")], [("a:\\\n", "</turn>\n"), ("", "\\"), ("user", "### x: y </turn>\n### assistant: z </turn>\n")]])
def test_chats_read_back_as_they_were(turns):
    formatted, spans = chat.format_chat(turns)
    assert chat.parse_chat(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [text for role, text in turns if role == "assistant"]


def test_conversations_keep_their_turns(spark):
    rows = [(1, 1, "assistant", None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, None, "b")]
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert found[1].n_turns == 3 and found[1].turns_sha256 == hashlib.sha256(b"user\na\nuser\na\nassistant\n\n").hexdigest()
    assert found[2].turns_sha256 == hashlib.sha256(b"\nb\n").hexdigest() and found[2].loss_chars == 0


def test_near_duplicates_share_a_class(docs, texts):
    sets = [frozenset(tuple(own[i:i + 5]) for i in range(max(len(own) - 4, 1))) if own else None for own in map(words, texts)]
    classes = {r.doc_id: r.class_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert len(classes) == len(texts)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            alike = texts[i] is not None and texts[i] == texts[j] or bool(a and b) and len(a & b) >= 0.8 * len(a | b)
            assert alike <= (classes[i] == classes[j])
            if not (a and b and a & b) and texts[i] != texts[j]:
                assert classes[i] != classes[j]


def test_bitmaps_rule_out_no_similar_sets():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**48, 600, dtype=np.uint64)
    sets = [pool[rng.integers(0, 40):rng.integers(41, 600)] for _ in range(150)]
    sizes = np.array([*map(len, sets)])
    bits = near_duplicates._element_bits(np.repeat(np.arange(150), sizes), np.concatenate(sets), 150).to_pylist()
    likely = near_duplicates.likely_pairs(bits[:70], sizes[:70], bits[70:], sizes[70:], 0.8)
    both = np.array([[len(np.intersect1d(a, b)) for b in sets[70:]] for a in sets[:70]])
    similar = both >= 0.8 * (sizes[:70, None] + sizes[70:] - both)
    assert likely[similar].all() and similar.any() and (~likely).mean() > 0.5


def test_texts_without_ids_keep_their_rows(spark):
    words = [f"word{i}" for i in range(60)]
    rows = [(None, " ".join(words)), (None, " ".join(words[:-1])), (3, "something else"), (None, "alone")]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id is None, r.class_id, r.n_links) for r in found) == [(False, 3, 0), (True, None, 0), (True, None, 1), (True, None, 1)]


@pytest.mark.parametrize("block_rows", [256, 7])
def test_edited_copies_stay_with_their_original(spark, block_rows):
    """Every copy shares over 0.8 of its shingles with the original, but not with the other copies."""
    rng = random.Random(4)
    original = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(204)]
    edits = [rng.sample(range(4, 200, 5), 4) for _ in range(100)]
    copies = [" ".join(f"edit{k}" if i in own else w for i, w in enumerate(original)) for k, own in enumerate(edits)]
    rows = spark.createDataFrame(list(enumerate([*copies[:60], " ".join(original), *copies[60:]])), "doc_id long, text string")
    assert {r.class_id for r in near_duplicates.group_near_duplicates(rows, block_rows=block_rows).collect()} == {0}


def test_shards_hold_the_mixture(docs, texts):
    rows = shards.interleave_sources(docs, n_shards=7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for source in {r.source for r in rows}:
        counts = Counter(r.shard for r in rows if r.source == source)
        assert max(counts[k] for k in range(7)) - min(counts[k] for k in range(7)) <= 2
    counts = Counter(r.shard for r in rows).values()
    assert len(counts) == 7 and max(counts) - min(counts) <= 1
    for shard in range(7):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for found in (decontaminate.find_benchmark_passages(none, items), packing.pack_documents(none, file), secrets.find_secrets(none), repeated_passages.remove_repeated_passages(none),
                  licenses.assign_licences(none.withColumn("path", F.lit("x"))), neighbours.nearest_neighbours(vectors, vectors), quality.drop_rejected(none, labels), near_duplicates.group_near_duplicates(none), shards.interleave_sources(none)):
        assert found.count() == 0
    assert decontaminate.find_benchmark_passages(docs, items).where("n_hit > 0").count() == 0
