"""Stretches of text that repeat themselves word for word, found by common extensions in suffix trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shiftboard.llm.arrow_text import split_runs, text_buffer, text_slices

RUN = "struct<start: long, length: long, period: long>"
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class SuffixTree:
    """Suffix tree of a sequence of numbers from 1, built from left to right by Ukkonen's algorithm.

    A 0 is put behind the sequence, so every suffix ends in a leaf.
    """

    def __init__(self, symbols: np.ndarray):
        text = [*symbols.tolist(), 0]
        self.size, self.width = len(text), int(symbols.max(initial=0)) + 1
        size, width = self.size, self.width
        edges, begin, stop, link = {}, [0], [0], [0]
        node, first, length, waiting = 0, 0, 0, 0  # where the longest suffix not yet a leaf ends; how many aren't
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    first = i
                key = node * width + text[first]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(begin)
                    begin.append(i), stop.append(size), link.append(0)
                    if unlinked:
                        link[unlinked], unlinked = node, 0
                else:
                    span = stop[child] - begin[child]
                    if length >= span:
                        node, first, length = child, first + span, length - span
                        continue
                    if text[begin[child] + length] == symbol:
                        if unlinked:
                            link[unlinked] = node
                        length += 1
                        break
                    middle = edges[key] = len(begin)
                    begin.append(begin[child]), stop.append(begin[child] + length), link.append(0)
                    edges[middle * width + symbol] = len(begin)
                    begin.append(i), stop.append(size), link.append(0)
                    begin[child] += length
                    edges[middle * width + text[begin[child]]] = child
                    if unlinked:
                        link[unlinked] = middle
                    unlinked = middle
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    first, length = i - waiting + 1, length - 1
        self.begin, self.stop = begin, stop
        keys = np.fromiter(edges, np.int64, len(edges))
        self.parent, self.symbol = np.divmod(keys, width)
        self.child = np.fromiter(edges.values(), np.int64, len(edges))

    def tour(self, falling: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Euler tour, told by its leaves: each suffix's turn, and the depth of the shallowest node since the leaf before.

        Children are visited in the order of their symbols; ``falling`` turns
        that order round, but a suffix that ends still comes first.
        """
        symbol = np.where(self.symbol == 0, 0, self.width - self.symbol) if falling else self.symbol
        order = np.lexsort((-symbol, self.parent))
        ends = np.searchsorted(self.parent[order], np.arange(len(self.begin) + 1)).tolist()
        child, above = self.child[order].tolist(), np.zeros(len(self.begin), np.int64)
        above[self.child] = self.parent
        above, begin, stop, size = above.tolist(), self.begin, self.stop, self.size
        depth, suffixes, shallowest, low = [0] * len(begin), [], [], 0
        stack = child[ends[0]:ends[1]]
        while stack:
            node = stack.pop()
            top = depth[above[node]]
            if top < low:
                low = top
            if stop[node] == size:
                suffixes.append(begin[node] - top)
                shallowest.append(low)
                low = size
            else:
                depth[node] = top + stop[node] - begin[node]
                stack += child[ends[node]:ends[node + 1]]
        turn = np.empty(size, np.int64)
        turn[suffixes] = np.arange(size)
        return turn, np.array(shallowest, np.int32)


class CommonExtension:
    """Length of the longest common prefix of any two suffixes, in constant time.

    It is the depth of their leaves' lowest common ancestor: the shallowest
    node on the tour between them, looked up in minima over powers of two.
    """

    def __init__(self, turn: np.ndarray, shallowest: np.ndarray):
        self.turn, self.minima = turn, [shallowest]
        while 2 ** len(self.minima) <= len(shallowest):
            last, half = self.minima[-1], 2 ** (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For pairs of different suffixes, named by where they begin."""
        a, b = self.turn[a], self.turn[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level, out = np.frexp((high - low).astype(float))[1] - 1, np.zeros(len(a), np.int64)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.minima[k][low[own]], self.minima[k][high[own] - 2**k])
        return out


def _next_smaller(turn: np.ndarray) -> np.ndarray:
    """For every suffix but the last, where the next one begins that sorts before it."""
    turn, found, stack = turn.tolist(), [], []
    for i in range(len(turn) - 1, -1, -1):
        own = turn[i]
        while stack and turn[stack[-1]] > own:
            stack.pop()
        found.append(stack[-1] if stack else i)
        stack.append(i)
    return np.array(found[:0:-1], np.int64)


def find_runs(symbols: np.ndarray, least: int = 6, repeats: int = 4) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and then period.

    A run is a stretch with smallest period q, at least ``least`` long and
    ``repeats`` (2 or more) times q, that can't be extended with that period.
    Every run holds a Lyndon word of length q that is the longest one at its
    place, in the order of the symbols or in the opposite one.  Each place thus
    gives two candidates, which are extended to both sides.
    """
    size = len(symbols)
    if not size:
        return np.zeros((0, 3), np.int64)
    forward, backward = SuffixTree(symbols), SuffixTree(symbols[::-1])
    tours = forward.tour(), forward.tour(falling=True)
    after, before = CommonExtension(*tours[0]), CommonExtension(*backward.tour())
    found, place = [], np.arange(size)
    for turn, _ in tours:
        again = _next_smaller(turn)
        left = np.zeros(size, np.int64)
        left[1:] = before.of(size - place[1:], size - again[1:])
        start, end, period = place - left, again + after.of(place, again), again - place
        found.append(np.stack([start, end - start, period], 1)[end - start >= np.maximum(least, repeats * period)])
    found = np.unique(np.concatenate(found), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _may_repeat(codes: np.ndarray, text: np.ndarray, repeats: int) -> np.ndarray:
    """Marks all words that can belong to a run, and others; words are numbered and sorted by text.

    In a run of period q every word after the first q was there at most q words
    before, and these words are at least ``repeats - 1`` times q in number.
    """
    order = np.lexsort((codes, text))
    same = (codes[order][1:] == codes[order][:-1]) & (text[order][1:] == text[order][:-1])
    back = np.full(len(codes), len(codes) + 1)
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    there = back <= len(codes)
    for _ in range(12):  # each pass may shorten stretches, and so rule out more; fewer passes only leave more words
        edges = np.flatnonzero(np.diff(there, prepend=False, append=False))
        length = np.zeros(len(codes) + 1, np.int64)
        length[edges[::2]], length[edges[1::2]] = np.diff(edges)[::2], -np.diff(edges)[::2]
        now = there & (back * (repeats - 1) <= np.cumsum(length)[:-1])
        if (now == there).all():
            break
        there = now
    edges = np.flatnonzero(np.diff(there, prepend=False, append=False))
    first = np.maximum(edges[::2] - np.diff(edges)[::2] // (repeats - 1), np.searchsorted(text, text[edges[::2]]))
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, first, 1)
    np.subtract.at(change, edges[1::2], 1)
    return np.cumsum(change)[:-1] > 0


def _text_runs(codes: np.ndarray, marked: np.ndarray, least: int, repeats: int) -> np.ndarray:
    """Runs of one text; stretches of marked words are joined by symbols that occur once, so that no run crosses them."""
    place = np.flatnonzero(marked)
    cuts = np.flatnonzero(np.diff(place) > 1) + 1
    _, symbols = np.unique(codes[place], return_inverse=True)
    symbols = np.insert(symbols + 1, cuts, symbols.max(initial=0) + 2 + np.arange(len(cuts)))
    runs = find_runs(symbols, least, repeats)
    runs[:, 0] = np.insert(place, cuts, -1)[runs[:, 0]]
    return runs


def collapse_runs(docs: DataFrame, least: int = 6, repeats: int = 4, slice_bytes: int = 4 << 20) -> DataFrame:
    """Find stretches that repeat themselves, and keep only their first period.

    Words are what white space separates.  Returns doc_id, n_words, runs
    (start, length, period; counted in words, by start and then period) and
    text: the words left, joined by one space.  See :func:`find_runs` for what a
    run is.  Null text has no words; repeated rows are treated one by one.

    Only stretches in which words come back soon enough for a run go into
    suffix trees; all others can't hold one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, whole.column("text"), slice_bytes):
                data, bounds = text_buffer(batch.column("text"))
                words, _, _, first = split_runs(data, ~_SPACES[data], bounds)
                codes, text = words.dictionary_encode().indices.to_numpy(), np.repeat(np.arange(batch.num_rows), np.diff(first))
                marked = _may_repeat(codes, text, repeats)
                some, found, kept = np.bincount(text[marked], minlength=batch.num_rows) >= least, [], []
                for k in range(batch.num_rows):
                    left = data[bounds[k]:bounds[k + 1]].tobytes().split()
                    own = slice(first[k], first[k + 1])
                    runs = _text_runs(codes[own], marked[own], least, repeats) if some[k] else np.zeros((0, 3), np.int64)
                    if len(runs):
                        gone = np.zeros(len(left) + 1, np.int64)
                        np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
                        np.subtract.at(gone, runs[:, 0] + runs[:, 1], 1)
                        left = compress(left, np.cumsum(gone)[:-1] == 0)
                    found.append(runs)
                    kept.append(b" ".join(left))
                ends = pa.array(np.cumsum([0, *map(len, found)], dtype=np.int32))
                start, length, period = np.concatenate(found).T
                runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(ends, runs), pa.array(kept, pa.binary()).cast(pa.string())],
                                                 ["doc_id", "n_words", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {kind}, n_words long, runs array<{RUN}>, text string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Number of runs, the one with most periods (ties: the first, then the shortest period), and digests of runs and text."""
    most = F.expr(f"aggregate(runs, CAST(NULL AS {RUN}), (best, x) -> IF(best IS NULL OR x.length * best.period > best.length * x.period, x, best))")
    lines = F.expr("array_join(transform(runs, x -> concat(x.start, ',', x.length, ',', x.period, '\\n')), '')")
    return collapsed.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("(1000 * most.length) div most.period").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
