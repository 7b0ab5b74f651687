"""Benchmark decontamination: find passages of benchmark items in training text with an FM-index per shard.

A shard is one Arrow batch of documents.  Its words are numbered by the items'
vocabulary; any other word is a break.  Stretches between breaks that are
shorter than the shortest searched phrase cannot hold one and are not indexed.
All phrases are then searched backwards at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from shiftboard.llm.arrow_text import char_positions, split_words, text_buffer

_FOUND = "n_words long, n_hit long, spans array<struct<start: long, end: long>>, items array<string>"


class FmIndex:
    """Full-text index of a symbol sequence: 0 is a break, phrases are sequences of positive symbols.

    The sequence must end with a break.  Suffix positions are kept for every
    ``step``-th symbol and for symbols after a break; others are reached by
    walking back through the index.
    """

    def __init__(self, symbols: np.ndarray, step: int = 8):
        order = _suffix_order(symbols)
        self.size = len(symbols)
        counts = np.bincount(symbols, minlength=1)
        self.before = np.concatenate([[0], np.cumsum(counts)])
        self.levels = []  # per bit, highest first: number of zeros, and ones before each position
        last = symbols[order - 1]
        for bit in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = (last >> bit) & 1
            self.levels.append((bit, int(len(last) - ones.sum()), np.concatenate([[0], np.cumsum(ones)])))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        kept = (order % step == 0) | (symbols[order - 1] == 0)
        self.known = np.where(kept, order, -1)

    def _rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol precedes the suffixes before its row."""
        low, high = np.zeros_like(row), row
        for bit, zeros, ones in self.levels:
            one = ((symbol >> bit) & 1).astype(bool)
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return high - low

    def _back(self, row: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that are one symbol longer."""
        low, at, symbol = np.zeros_like(row), row, np.zeros_like(row)
        for bit, zeros, ones in self.levels:
            one = ones[at + 1] > ones[at]
            symbol = symbol | (one.astype(row.dtype) << bit)
            low = np.where(one, zeros + ones[low], low - ones[low])
            at = np.where(one, zeros + ones[at], at - ones[at])
        return self.before[symbol] + at - low

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences, as (phrase, position).  Phrases are rows of symbols, padded at the end."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        done = [(which[:0], low[:0], high[:0])]
        for step in range(phrases.shape[1] if len(phrases) else 0):
            over = lengths[which] == step
            done.append((which[over], low[over], high[over]))
            which, low, high = which[~over], low[~over], high[~over]
            symbol = phrases[which, lengths[which] - 1 - step]
            inside = symbol < len(self.before) - 1
            which, low, high, symbol = which[inside], low[inside], high[inside], symbol[inside]
            low, high = (self.before[symbol] + self._rank(symbol, x) for x in (low, high))
            some = high > low
            which, low, high = which[some], low[some], high[some]
        done.append((which, low, high))
        which, low, high = (np.concatenate(x) for x in zip(*done))
        times = high - low
        phrase = np.repeat(which, times)
        row = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        position, walked = np.full(len(row), -1), 0
        open_ = np.arange(len(row))
        while len(open_):
            known = self.known[row]
            position[open_[known >= 0]] = known[known >= 0] + walked
            open_, row = open_[known < 0], self._back(row[known < 0])
            walked += 1
        return phrase, position


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length; each break is a symbol of its own."""
    breaks = symbols == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, symbols + breaks.sum()).astype(np.int64)
    compared = 1
    while True:
        follows = np.zeros_like(rank)
        follows[:-compared or None] = rank[compared:] + 1 if compared < len(rank) else 0
        key = rank * (len(rank) + int(rank.max(initial=0)) + 2) + np.where(breaks, 0, follows)
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = new
        if new[-1] == len(rank) - 1 or compared >= len(rank):
            return order
        compared *= 2


class Phrases:
    """The distinct phrases of some items: every ``window`` words in a row, or the whole of a shorter item."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words, _, _, first = split_words(pa.array([text for _, text in items], pa.string()))
        self.vocabulary = pc.unique(words)
        ids = pc.index_in(words, value_set=self.vocabulary).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        owners = defaultdict(set)
        for (name, _), a, b in zip(items, first[:-1], first[1:]):
            for i in range(a, max(b - window, a) + 1 if b > a else a):
                owners[tuple(ids[i:min(i + window, b)])].add(name)
        self.owners = [sorted(x) for x in owners.values()]
        self.lengths = np.array([len(x) for x in owners], np.int64)
        self.rows = np.zeros((len(owners), window), np.int64)
        for i, phrase in enumerate(owners):
            self.rows[i, :len(phrase)] = phrase

    def find(self, words: pa.Array, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, index of its first word) of all occurrences in texts whose words begin at ``first``."""
        none = np.zeros(0, np.int64)
        if not len(words) or not len(self.rows):
            return none, none
        ids = pc.index_in(words, value_set=self.vocabulary).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        known = np.zeros(len(ids) + 2, bool)
        known[1:-1] = ids > 0
        cut = np.zeros(len(ids) + 1, bool)
        cut[first] = True
        begin = np.flatnonzero(known[1:-1] & (~known[:-2] | cut[:-1]))
        end = np.flatnonzero(known[1:-1] & (~known[2:] | cut[1:])) + 1
        long = end - begin >= self.lengths.min()
        begin, sizes = begin[long], (end - begin)[long] + 1
        if not len(begin):
            return none, none
        # Each stretch with a break behind it.
        origin = np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        symbols = np.append(ids, 0)[origin]
        symbols[np.cumsum(sizes) - 1] = 0
        phrase, position = FmIndex(symbols).search(self.rows, self.lengths)
        return phrase, origin[position]


def _search_batch(batch: pa.RecordBatch, phrases: Phrases, last: bool) -> pa.RecordBatch:
    texts = batch.column("text")
    words, begin, end, first = split_words(texts)
    data, bounds = text_buffer(texts)
    phrase, at = phrases.find(words, first)
    change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + phrases.lengths[phrase], minlength=len(words) + 1) if len(at) else np.zeros(len(words) + 1, np.int64)
    hit = np.cumsum(change)[:-1] > 0
    names = defaultdict(set)
    found = np.unique((np.searchsorted(first, at, "right") - 1) * max(1, len(phrases.owners)) + phrase)
    for doc, which in zip(*divmod(found, max(1, len(phrases.owners)))):
        names[int(doc)].update(phrases.owners[which])
    rows = []
    for i, (old, old_items) in enumerate(zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())):
        a, b = first[i], first[i + 1]
        own = np.flatnonzero(hit[a:b]) + a if names[i] or old else begin[:0]
        if old:  # found by an earlier group of items
            places = char_positions(data, begin[a:b], bounds[i])
            covered = np.zeros(b - a, bool)
            for span in old:
                covered |= (places >= span["start"]) & (places < span["end"])
            own = np.flatnonzero(covered | hit[a:b]) + a
        starts = own[np.diff(own, prepend=-2) > 1]
        ends = own[np.diff(own, append=len(words) + 2) > 1]
        chars = char_positions(data, np.stack([begin[starts], end[ends]], 1).ravel(), bounds[i]).reshape(-1, 2)
        rows.append((int(b - a), len(own), [{"start": int(x), "end": int(y)} for x, y in chars], sorted(names[i].union(old_items or ()))))
    columns = dict(zip(("n_words", "n_hit", "spans", "items"), map(list, zip(*rows)))) if rows else {x: [] for x in ("n_words", "n_hit", "spans", "items")}
    kinds = (pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string()))
    kept = [x for x in batch.schema.names if x not in columns and not (last and x == "text")]
    return pa.RecordBatch.from_arrays([batch.column(x) for x in kept] + [pa.array(v, k) for v, k in zip(columns.values(), kinds)], kept + list(columns))


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 13, group_bytes: int = 32 << 20) -> DataFrame:
    """Where documents repeat passages of benchmark items.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns
    are ignored.  One row per document row: doc_id, n_words, n_hit (words inside
    a passage), spans (merged, in code points, end exclusive) and items (ids as
    sorted text).  Null or empty text has no words.  Items without id or words
    are skipped; repeated ids count once.

    Items go to the tasks in groups of about ``group_bytes``, one search after
    another within the same stage, so any number of them can be searched.
    """
    items = items.select(F.col("item_id").cast("string").alias("name"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    groups = 1 + size // group_bytes
    found = docs.select("doc_id", "text", F.lit(None).cast("array<struct<start: long, end: long>>").alias("spans"), F.lit(None).cast("array<string>").alias("items"))
    for k in range(groups):
        own = [(r.name, r.text) for r in items.where(F.pmod(F.xxhash64("name", "text"), F.lit(groups)) == k).toLocalIterator()]
        shared, last = docs.sparkSession.sparkContext.broadcast(Phrases(own, window)), k == groups - 1

        def search(batches: Iterator[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _search_batch(batch, shared.value, last)

        id_type = docs.schema["doc_id"].dataType.simpleString()
        found = found.mapInArrow(search, f"doc_id {id_type}, " + "text string, " * (not last) + _FOUND)
        if not last:
            found = found.select("doc_id", "text", "spans", "items")
    return found


def is_contaminated() -> F.Column:
    """At least one word in twenty lies inside a benchmark passage."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in each document, and whether they make up enough of it to count as contaminated."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{x}.parquet") for x in ("documents", "benchmark"))
    return find_benchmark_passages(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"), "spans")
