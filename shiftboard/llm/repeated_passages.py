"""Remove long passages that occur more than once, by a depth-limited radix sort of suffixes.

Only suffixes that agree in their first ``depth`` bytes matter, so sorting stops
there: passes over ever finer digits split the suffixes into groups, groups of
one drop out after each pass, and what is left at full depth is exactly the
repeated passages.  Suffixes in a row that share an anchor, the smallest
128-byte string within their depth, stay together as one run for as long as
they can be told apart only by their surroundings:

* the first digit is the anchor; runs whose anchor occurs once are done;
* the next is all bytes that the run's suffixes read; equal runs are repeated whole;
* runs that only resemble others are cut into shorter runs and then into single
  suffixes, which go through the same two passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from shiftboard.llm.arrow_text import text_buffer
from shiftboard.llm.key_filter import among
from shiftboard.session import fresh_dir

_ANCHOR = 128
_CHUNK = 1 << 20


def _string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position, from the hashes of its halves; the last positions aren't whole."""
    level, done, result = data.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15), 0, None
    width = 1
    while True:
        if size & width:
            part = level[done:]
            result = part if result is None else _join(result[:len(part)], part)
            done += width
        if 2 * width > size:
            return result
        level = _join(level[:-width], level[width:])
        width *= 2


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0xBF58476D1CE4E5B9)
    mixed += right
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed


def _chunks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Whole texts of about a megabyte together: their bytes, where each begins, and the first one's number."""
    data, bounds = text_buffer(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _CHUNK, "right")) - 1)
        yield data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at], at
        at = to


def _runs(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Runs of suffixes with a common anchor."""
    names = ["doc_id", "text_key", "begin", "n", "lead", "anchor", "content"]
    for batch in batches:
        for data, bounds, doc in _chunks(batch.column("text")):
            if len(data) < depth:
                continue
            grams = _string_hashes(data, _ANCHOR)
            # The hash's upper half, then the position: the smallest is the leftmost of the smallest.
            smallest = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
            span, width = depth - _ANCHOR + 1, 1
            while 2 * width <= span:
                smallest = np.minimum(smallest[:-width], smallest[width:])
                width *= 2
            if span > width:
                smallest = np.minimum(smallest[:width - span], smallest[span - width:])
            anchor = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
            lengths = np.diff(bounds)
            text = np.repeat(np.arange(len(lengths)), np.maximum(lengths - depth + 1, 0))
            start = np.arange(len(text)) - np.searchsorted(text, text) + bounds[text]
            if not len(start):
                continue
            cut = np.flatnonzero(np.concatenate([[True], (np.diff(anchor[start]) != 0) | (np.diff(text) != 0)]))
            begin, text = start[cut], text[cut]
            n = np.diff(np.append(cut, len(start)))
            lead = anchor[begin] - begin
            view = memoryview(np.ascontiguousarray(data))
            content = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b], c) for a, b, c in zip(begin.tolist(), (begin + n + depth - 1).tolist(), lead.tolist())), np.uint64, len(begin))
            source = pa.array(text + doc)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(source), batch.column("text_key").take(source), pa.array((begin - bounds[text]).astype(np.int64)),
                 pa.array(n.astype(np.int32)), pa.array(lead.astype(np.int32)), pa.array(grams[anchor[begin]].view(np.int64)), pa.array(content.view(np.int64))], names)


def _shorter(batches: Iterator[pa.RecordBatch], depth: int, width: int) -> Iterator[pa.RecordBatch]:
    """Cut runs into runs of at most ``width`` suffixes, at the same distances from the anchor everywhere.

    A shorter run's own anchor is what its suffixes have in common; of a single suffix that is all of it.
    """
    for batch in batches:
        runs = batch.column("runs")
        for data, bounds, doc in _chunks(batch.column("text")):
            own = runs.slice(doc, len(bounds) - 1)
            values = pc.list_flatten(own)
            text = pc.list_parent_indices(own).to_numpy().astype(np.int64)
            begin, n, lead = (values.field(x).to_numpy().astype(np.int64) for x in ("begin", "n", "lead"))
            if not len(n):
                continue
            last = lead // width  # parts are numbered by their distance before the anchor
            parts = last - (lead - n + 1) // width + 1
            run = np.repeat(np.arange(len(n)), parts)
            part = last[run] - (np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts))
            far = np.minimum(lead[run], part * width + width - 1)
            near = np.maximum((lead - n + 1)[run], part * width)
            first = begin[run] + lead[run] - far
            hashes, start = _string_hashes(data, depth), first + bounds[text[run]]
            core = _string_hashes(data, depth - width + 1)[start + far - part * width]
            content = _join(_join(hashes[start], hashes[start + far - near]), (far * 2048 + near).astype(np.uint64))
            anchor = _join(core, part.astype(np.uint64))
            source = pa.array(text[run] + doc)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(source), batch.column("text_key").take(source), pa.array(first), pa.array((far - near + 1).astype(np.int32)),
                 pa.array(far.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), values.field("open").take(pa.array(run))],
                ["doc_id", "text_key", "begin", "n", "lead", "anchor", "content", "open"])


def find_repeated_passages(docs: DataFrame, depth: int = 400, widths: tuple[int, ...] = (16, 1)) -> DataFrame:
    """Byte spans (doc_id, text_key, begin, end) that together cover every ``depth``-byte string occurring more than once.

    ``docs`` needs doc_id and text; other columns are ignored.  Strings never
    cross documents, and may repeat within one.  ``text_key`` is a hash of the
    text, for ids that occur with several texts.  Repeated rows count as
    repeats of each other.  ``widths`` are the lengths of the runs compared
    after the first passes, down to single suffixes.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "repeated-passages")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, begin long, n int, lead int, anchor long, content long"
    texts = docs.where(F.octet_length("text") >= depth).select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    runs = stored(texts.mapInArrow(lambda x: _runs(x, depth), kind).withColumn("open", F.lit(True)), "runs")
    found = []
    for width in (*widths, 0):
        level = f"to-{width}"
        anchors = stored(runs.groupBy("anchor").agg(F.count("*").alias("times"), (F.min("content") == F.max("content")).alias("equal")).where("times > 1").drop("times"), f"anchors-{level}")
        again = stored(among(runs, anchors, "anchor").where("maybe").drop("maybe").join(anchors, "anchor"), f"again-{level}")
        # One of several equal runs stays to be compared with those that only resemble it.
        rest = F.struct("doc_id", "text_key", "begin", "n", "lead", "open")
        contents = stored(again.where("NOT equal").groupBy("anchor", "content").agg(F.count("*").alias("times"), F.min(rest).alias("one")), f"contents-{level}")
        same = again.where("NOT equal AND open").join(contents.where("times > 1").select("anchor", "content"), ["anchor", "content"])
        found += [x.select("doc_id", "text_key", "begin", (F.col("begin") + F.col("n") - 1 + depth).alias("end")) for x in (again.where("equal AND open"), same)]
        if width:
            left = contents.select("one.*", "times").withColumn("open", F.expr("open AND times = 1")).groupBy("doc_id", "text_key").agg(
                F.collect_list(F.struct("begin", "n", "lead", "open")).alias("runs"))
            left = stored(left, f"left-{level}")
            some = among(texts, left, "doc_id").where("maybe").drop("maybe").join(left, ["doc_id", "text_key"])
            runs = stored(some.select("doc_id", "text_key", "text", "runs").mapInArrow(lambda x, width=width: _shorter(x, depth, width), kind + ", open boolean"), f"runs-{level}")
    return stored(reduce(DataFrame.union, found), "spans")


def remove_repeated_passages(docs: DataFrame, depth: int = 400) -> DataFrame:
    """Cut every byte that a repeated passage covers.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed stretches) and
    kept, the remaining bytes; they may cut through a character.  Null text is
    empty.
    """
    spans = find_repeated_passages(docs, depth).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_buffer()) else np.zeros(0, np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    np.add.at(change, spans.values.field("begin").to_numpy(), 1)
                    np.subtract.at(change, spans.values.field("end").to_numpy(), 1)
                gone = np.cumsum(change)[:-1] > 0
                rows.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()), data[~gone].tobytes()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, k) for x, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = among(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), spans, "doc_id")
    # Only documents that may have spans are shuffled.
    rows = rows.where("maybe").join(spans, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans").union(
        rows.where("NOT maybe").select("doc_id", "text", F.lit(None).cast("array<struct<begin: long, end: long>>")))
    return rows.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def unrepeated_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left without it."""
    return remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
