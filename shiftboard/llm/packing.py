"""Best-fit packing of tokenized documents into sequences of fixed length.

Only the histogram of piece lengths is needed to decide which lengths share a
sequence.  A linear program over such combinations is solved by multiplicative
weights, each round pricing combinations by a knapsack, and then rounded.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shiftboard.llm.arrow_text import split_runs, text_buffer, text_slices
from shiftboard.session import fresh_dir


class Knapsack:
    """Best value of each total length, by dynamic programming over piece lengths that may repeat."""

    def __init__(self, lengths: np.ndarray, prices: np.ndarray, capacity: int):
        self.value = np.zeros(capacity + 1)
        self.pick = np.zeros(capacity + 1, np.int64)
        self.used = np.zeros(capacity + 1, np.int64)  # how much of the room its best filling takes
        order = np.argsort(lengths)
        lengths, prices = lengths[order], prices[order]
        fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
        for room in range(1, capacity + 1):
            n = fits[room]
            self.value[room], self.pick[room], self.used[room] = self.value[room - 1], self.pick[room - 1], self.used[room - 1]
            if n:
                values = prices[:n] + self.value[room - lengths[:n]]
                best = int(values.argmax())
                if values[best] > self.value[room]:
                    self.value[room], self.pick[room], self.used[room] = values[best], lengths[best], room

    def fill(self, room: int) -> list[int]:
        """Lengths of the most valuable pieces that fit."""
        picked = []
        while pick := int(self.pick[room]):
            picked.append(pick)
            room = int(self.used[room]) - pick
        return picked


def solve_packing(counts: np.ndarray, capacity: int, rounds: int = 40, rate: float = 1.0) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of piece lengths with how often each is used, covering ``counts[length]`` pieces exactly.

    In each round of the linear program every length, longest first, takes the
    most valuable filling of the rest of its sequence, as much as a share of the
    pieces left allows.  Lengths that lag behind the others then gain weight.
    Rounding keeps whole uses of the fuller combinations; what is left is packed
    longest first, each time with the longest piece that still fits.  Of several
    ways to round, the one that needs the fewest sequences is taken.  The
    number of combinations depends on rounds and capacity, not on the number of
    pieces.
    """
    left = counts.astype(float)
    used: Counter = Counter()
    for k in range(rounds):
        lengths = np.flatnonzero(left > 1e-9)
        if not len(lengths):
            break
        lag = left[lengths] / counts[lengths]
        weights = lengths / capacity * np.exp(rate * (lag - lag.mean()))
        knapsack = Knapsack(lengths, weights, capacity)
        share = left / (rounds - k)
        for length in lengths[::-1]:
            if share[length] > 1e-9:
                combination = (int(length), *knapsack.fill(capacity - int(length)))
                parts = Counter(combination)
                times = min(share[x] / n for x, n in parts.items())
                if times > 1e-9:
                    used[tuple(sorted(combination, reverse=True))] += times
                    for x, n in parts.items():
                        share[x] -= times * n
                        left[x] -= times * n
    rounded = (_round(used, counts, capacity, capacity - int(slack * capacity), more) for slack in (0, 0.01, 1) for more in (0, 1))
    return sorted(min(rounded, key=lambda x: sum(x.values())).items(), reverse=True)


def _round(used: Counter, counts: np.ndarray, capacity: int, least: int, more: int) -> Counter:
    """Whole uses of combinations with ``least`` tokens or more, then ``more`` of each whose pieces are there, then the rest."""
    rest, chosen = counts.astype(np.int64), Counter()
    order = sorted((x for x in used if sum(x) >= least), key=lambda x: (-used[x], x))
    for combination, times in [(x, int(used[x])) for x in order] + [(x, more) for x in order]:
        parts = Counter(combination)
        times = min(times, *(int(rest[x]) // n for x, n in parts.items()))
        if times > 0:
            chosen[combination] += times
            for x, n in parts.items():
                rest[x] -= times * n
    while rest.any():
        combination, room, free = [], capacity, rest.copy()
        while len(fits := np.flatnonzero(free[:room + 1])):
            combination.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= int(fits[-1])
        own = Counter(combination)
        times = min(int(rest[x]) // n for x, n in own.items())
        chosen[tuple(combination)] += times
        for x, n in own.items():
            rest[x] -= times * n
    return chosen


@cache
def _tokenizer(file: str):
    """Loaded once for all tasks of a worker process."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(file)


def _encode(tokenizer, strings: pa.Array, block: int = 16_384) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all strings end to end, and how many each has."""
    sizes, known = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for at in range(0, len(strings), block):
        each = [x.ids for x in tokenizer.encode_batch_fast(strings.slice(at, block).to_pylist(), add_special_tokens=False)]
        sizes.append(np.fromiter(map(len, each), np.int64, len(each)))
        known.append(np.fromiter(chain.from_iterable(each), np.uint32, int(sizes[-1].sum())))
    return np.concatenate(known), np.concatenate(sizes)


def _token_ids(tokenizer, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end and where each text's begin, with id 0 after each text.

    No token crosses a space or line break, so each distinct string between
    them is encoded once.
    """
    data, bounds = text_buffer(column)
    runs, _, _, first = split_runs(data, (data != 0x20) & (data != 0x0A), bounds)
    coded = runs.dictionary_encode()
    known, sizes = _encode(tokenizer, coded.dictionary.cast(pa.large_string()))
    # One more string of the single id 0 stands behind each text.
    begins, sizes, known = np.append(np.cumsum(sizes) - sizes, len(known)), np.append(sizes, 1), np.append(known, np.uint32(0))
    order = np.insert(coded.indices.to_numpy().astype(np.int64), first[1:], len(coded.dictionary))
    long = sizes[order]
    ends = np.cumsum(long)
    # 32-bit positions are enough for the ids of one slice of texts, at half the memory.
    at = np.repeat((begins[order] - ends + long).astype(np.int32), long)
    at += np.arange(len(at), dtype=np.int32)
    ids = known[at]
    return ids, np.concatenate([[0], ends[first[1:] + np.arange(len(column))]]).astype(np.int64)


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, with_ids: bool = True) -> DataFrame:
    """Cut each document's ids (and a closing 0) into pieces of at most ``capacity``.

    Returns doc_id, piece, start, length, ids_crc32, the piece's number among
    those of its length in its task (task, nth), and its ids if asked for.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in (part for whole in batches for part in text_slices(whole, whole.column("text"), 32 << 20)):
            ids, bounds = _token_ids(tokenizer, batch.column("text"))
            pieces = -(-np.diff(bounds) // capacity)
            doc = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(np.diff(bounds)[doc] - start, capacity)
            order = np.argsort(length, kind="stable")
            nth = np.empty_like(length)
            ordered = length[order]
            nth[order] = np.arange(len(order)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(length, minlength=capacity + 1)
            offsets = np.append(bounds[doc] + start, bounds[-1])
            view = memoryview(ids.astype("<u4", copy=False))
            crc = np.fromiter((zlib.crc32(view[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())), np.int64, len(doc))
            columns = {"doc_id": batch.column("doc_id").take(pa.array(doc)), "piece": pa.array(piece.astype(np.int32)), "start": pa.array(start),
                       "length": pa.array(length), "ids_crc32": pa.array(crc), "task": pa.array(np.full(len(doc), task, np.int32)), "nth": pa.array(nth)}
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, nth long" + ", ids array<int>" * with_ids)


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a sequence_id and its offset there, gapless from 0.

    ``pieces`` needs length, task and nth as :func:`tokenize_pieces` numbers
    them, and must be a stored table: a recomputed one could number anew.
    """
    spark = pieces.sparkSession
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    # For each length: from which piece on which sequences take how many, and at which offset.
    rows, sequence = [], 0
    for combination, times in solve_packing(counts, capacity):
        at = 0
        for length in sorted(set(combination), reverse=True):
            n = combination.count(length)
            rows.append((length, times * n, sequence, n, at))
            at += n * length
        sequence += times
    plan = np.array(sorted(rows), np.int64).reshape(-1, 5)
    taken = np.cumsum(plan[:, 1]) - plan[:, 1]
    begins = np.searchsorted(plan[:, 0], np.arange(capacity + 2))
    shared = spark.sparkContext.broadcast((plan, taken, begins))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        plan, taken, begins = shared.value
        # Ranks count on over all lengths in the plan's order.
        rank = rank.to_numpy() + np.append(taken, 0)[begins[length]]
        row = plan[np.searchsorted(taken, rank, "right") - 1]
        nth = rank - taken[np.searchsorted(taken, rank, "right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + nth // row[:, 3], "offset": row[:, 4] + nth % row[:, 3] * row[:, 0]})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    placed = pieces.join(before, ["length", "task"]).withColumn("at", place("length", F.col("before") + F.col("nth")))
    return placed.select(*(x for x in pieces.columns if x not in ("task", "nth")), "at.*")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, with_ids: bool = True) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as possible.

    ``docs`` needs doc_id and text; other columns are ignored.  A document's ids
    end with 0, so null and empty texts give one token.  Only longer ones are
    cut.  Returns a row for each piece: doc_id, piece, start, length,
    ids_crc32, sequence_id, offset, and its ids if asked for.
    """
    folder = fresh_dir(docs.sparkSession, "pieces") + "/table"
    tokenize_pieces(docs, tokenizer_file, capacity, with_ids).write.parquet(folder)
    return place_pieces(docs.sparkSession.read.parquet(folder), capacity)


def packed_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=False)
