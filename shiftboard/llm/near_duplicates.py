"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shiftboard.llm.arrow_text import mix, shingle_texts, text_slices
from shiftboard.llm.key_filter import among
from shiftboard.session import fresh_dir


def prob_minhash(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """Signatures whose entries agree with the probability Jaccard similarity of two weighted sets.

    ``text`` (sorted), ``element`` and ``weight`` list the sets' members.  Every
    element arrives again and again as a Poisson process of its weight, each
    time at a random entry; an entry keeps the element that came first.  A text
    is done when its next arrivals are later than all its entries.
    """
    earliest = np.full((n_texts, size), np.inf)
    owner = np.zeros((n_texts, size), np.uint64)
    time, latest, turn = np.zeros(len(text)), np.full(n_texts, np.inf), 0
    while len(text):
        turn += 1
        random = mix(element + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((random >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weight
        entry = (mix(random) % np.uint64(size)).astype(np.int64)
        sooner = np.flatnonzero(time < earliest[text, entry])
        at = text[sooner] * size + entry[sooner]
        np.minimum.at(earliest.reshape(-1), at, time[sooner])
        first = time[sooner] == earliest.reshape(-1)[at]
        owner.reshape(-1)[at[first]] = element[sooner[first]]
        open_ = text[np.flatnonzero(np.diff(text, prepend=-1))]
        latest[open_] = earliest[open_].max(1)
        on = time < latest[text]
        text, element, weight, time = text[on], element[on], weight[on], time[on]
    return owner


def _weighted(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text; one that occurs n times weighs 1 + ln n."""
    text, shingle = shingle_texts(column)
    both, times = np.unique((text.astype(np.uint64) << np.uint64(48)) | shingle, return_counts=True)
    return (both >> np.uint64(48)).astype(np.int64), both & np.uint64(2**48 - 1), 1 + np.log(times)


def _slices(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[pa.RecordBatch]:
    """All rows, in slices that hold at most 4096 rows and about 2 MB of each text column, or one longer text."""
    for whole in batches:
        for at in range(0, whole.num_rows, 4096):
            parts = [whole.slice(at, 4096)]
            for name in columns:
                parts = [part for x in parts for part in text_slices(x, x.column(name), 2 << 20)]
            yield from parts


def _element_bits(text: np.ndarray, element: np.ndarray, n_texts: int) -> pa.Array:
    """One bitmap per set, of four to eight bits for each element, in which every element marks a bit."""
    size = 2 ** np.ceil(np.log2(np.maximum(4 * np.bincount(text, minlength=n_texts), 64))).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(size)])
    marks = np.zeros(ends[-1], bool)
    marks[ends[text] + (element & (size[text] - 1).astype(np.uint64)).astype(np.int64)] = True
    data = np.packbits(marks, bitorder="little")
    return pa.Array.from_buffers(pa.binary(), n_texts, [None, pa.py_buffer((ends // 8).astype(np.int32)), pa.py_buffer(data)])


def likely_pairs(one: list[bytes], n_one: np.ndarray, other: list[bytes], n_other: np.ndarray, threshold: float) -> np.ndarray:
    """Whether each set of one block and each of another can share ``threshold`` of their union, by their bitmaps and sizes.

    A bit that only one bitmap has stands for at least one element that the
    other set lacks, so the bitmaps bound what the sets can have in common.
    """
    likely = np.zeros((len(one), len(other)), bool)
    lengths = np.array([*map(len, one)]), np.array([*map(len, other)])
    for a, b in product(*map(np.unique, lengths)):
        rows, columns = np.flatnonzero(lengths[0] == a), np.flatnonzero(lengths[1] == b)
        # The halves of a longer bitmap are laid over each other until both are as long.
        width = min(a, b)
        bits = [np.bitwise_or.reduce(np.frombuffer(b"".join(sets[k] for k in own), np.uint8).reshape(len(own), -1, width), 1)
                for sets, own in ((one, rows), (other, columns))]
        marked, common = [np.bitwise_count(x).sum(1, dtype=np.int64) for x in bits], np.zeros((len(rows), len(columns)))
        for at in range(0, width, 512):
            left, right = (np.unpackbits(x[:, at:at + 512], axis=1).astype(np.float32) for x in bits)
            common += left @ right.T
        sizes = n_one[rows][:, None], n_other[columns][None, :]
        both = np.minimum(sizes[0] - marked[0][:, None] + common, sizes[1] - marked[1][None, :] + common)
        likely[np.ix_(rows, columns)] = both >= threshold * (sizes[0] + sizes[1] - both)
    return likely


def _sign(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches, "text"):
        text, shingle, weight = _weighted(batch.column("text"))
        count = np.bincount(text, minlength=batch.num_rows)
        bits = _element_bits(text, shingle, batch.num_rows)
        signature = prob_minhash(text, shingle, weight, batch.num_rows, bands * rows).reshape(-1, bands, rows)
        key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), signature.shape[:2])
        for k in range(rows):
            key = mix(key + signature[:, :, k])
        has = count > 0
        offsets = np.concatenate([[0], np.cumsum(has * bands)]).astype(np.int32)
        keys = pa.ListArray.from_arrays(pa.array(offsets), pa.array(key[has].ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), keys, pa.array(count.astype(np.int64)), bits],
                                         ["doc_id", "digest", "bands", "size", "bits"])


def _candidates(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Pairs of a head and a member that are in different classes and may be similar, from pairs of blocks."""
    for batch in batches:
        found = [np.zeros((2, 0), np.int64)]
        for heads, members in zip(batch.column("heads"), batch.column("members")):
            (head, head_root, n_head, head_bits), (node, root, n_node, bits) = (
                (*(x.values.field(k).to_numpy() for k in ("node", "root", "size")), x.values.field("bits").to_pylist()) for x in (heads, members))
            apart = head_root[:, None] != root
            if apart.any():
                a, b = np.nonzero(apart & likely_pairs(head_bits, n_head, bits, n_node, threshold))
                found.append(np.stack([np.minimum(head[a], node[b]), np.maximum(head[a], node[b])]))
        pairs = np.unique(np.concatenate(found, 1), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["head", "node"])


def _similar(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose texts share enough of their distinct shingles."""
    for batch in _slices(batches, "text", "other"):
        sets = []
        for name in ("text", "other"):
            text, shingle = shingle_texts(batch.column(name))
            sets.append(np.unique((text.astype(np.uint64) << np.uint64(48)) | shingle))
        count = lambda x: np.bincount((x >> np.uint64(48)).astype(np.int64), minlength=batch.num_rows)
        both = count(np.intersect1d(*sets, assume_unique=True))
        near = both >= threshold * np.maximum(count(sets[0]) + count(sets[1]) - both, 1)
        yield batch.select(["head", "node"]).filter(pa.array(near))


def connect(links: DataFrame, folder: str) -> DataFrame:
    """Smallest node each linked node is connected to (node, root), from pairs (head, node)."""
    spark = links.sparkSession
    both = links.union(links.select("node", "head")).toDF("node", "to")
    state, turn = both.groupBy("node").agg(F.least("node", F.min("to")).alias("root")), 0
    while True:
        state.write.parquet(f"{folder}/roots-{turn}")
        state = spark.read.parquet(f"{folder}/roots-{turn}")
        turn += 1
        near = both.join(state.withColumnRenamed("node", "to"), "to").groupBy("node").agg(F.min("root").alias("near"))
        nearer = state.join(near, "node").select("node", F.least("root", "near").alias("root"))
        if not nearer.join(state.withColumnRenamed("root", "old"), "node").where("root < old").limit(1).count():
            return state
        # Also take the root that the root itself has reached by now.
        further = state.toDF("root", "jump")
        state = nearer.join(further, "root", "left").select("node", F.least("root", "jump").alias("root"))


def group_near_duplicates(docs: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 5, block_rows: int = 256) -> DataFrame:
    """Class of near-duplicates of every document: doc_id, class_id (smallest doc_id in it) and n_links.

    ``docs`` needs doc_id and text; other columns are ignored.  Texts are near
    duplicates if their sets of five-word shingles have at least ``threshold``
    of their union in common; a class is all texts that such links connect.
    Equal texts count once and share a class.  A text without words has only
    its copies, a null text is a class of its own.

    Candidates are texts that agree in one of ``bands`` parts of the signature.
    In each group of them all are compared with one head, then those left with
    more heads, until all left are of one class.  Only texts that are already
    in the same class aren't compared.  A large class thus isn't expanded into
    all its pairs, no group is cut off, and the choice of heads doesn't change
    the classes.  Bitmaps of the texts' shingles rule out most pairs exactly;
    only the others are compared by their texts.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    signed = stored(docs.where("text IS NOT NULL").withColumn("digest", F.md5("text")).mapInArrow(
        lambda x: _sign(x, bands, rows), f"doc_id {kind}, digest string, bands array<long>, size long, bits binary"), "signatures")
    # Equal texts have equal signatures.
    texts = stored(signed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *[F.first(x).alias(x) for x in ("bands", "size", "bits")])
                   .withColumn("node", F.monotonically_increasing_id()), "texts")

    open_, found, classes, turn = texts.select("node", F.explode("bands").alias("band")), [], None, 0
    while True:
        if classes is None:
            own = open_.withColumn("root", F.col("node")).withColumn("n_links", F.lit(0).cast("long"))
        else:
            own = stored(open_.join(classes, "node", "left").select("node", "band", F.coalesce("root", "node").alias("root"), F.coalesce("n_links", F.lit(0)).alias("n_links")), f"open-{turn}")
        # A group is settled when all that is left of it is one class.
        sizes = stored(own.groupBy("band").agg(F.count("*").alias("n"), F.max_by("node", "n_links").alias("hub"), F.min("root").alias("low"), F.max("root").alias("high"))
                       .where("low < high").select("band", "n", "hub"), f"groups-{turn}")
        if sizes.isEmpty():
            break
        # One head in the first round, then about sixteen times as many each round; the text with most links is always one.
        drawn = F.pmod(F.xxhash64("node", F.lit(turn)), F.col("n")) < (16**turn if turn else 0)
        members = stored(own.join(sizes, "band").select("band", "n", "node", "root", (drawn | (F.col("node") == F.col("hub"))).alias("leads")), f"members-{turn}")
        # Heads and members meet in blocks, so that no pair of them is a row before it is likely.
        placed = members.join(texts.select("node", "size", "bits"), "node")
        in_blocks = lambda rows, of, name: rows.groupBy("band", F.pmod(F.xxhash64("node"), F.ceil(of / block_rows)).alias(name)).agg(
            F.collect_list(F.struct("node", "root", "size", "bits")).alias(name + "s"))
        heads = in_blocks(placed.where("leads"), F.least("n", F.lit(16**turn + 1)), "head")
        blocks = in_blocks(placed, F.col("n"), "member").join(heads, "band").select("heads", "members")
        pairs = blocks.mapInArrow(lambda x: _candidates(x, threshold), "head long, node long").distinct()
        names = texts.select("node", "doc_id", "digest")
        named = stored(pairs.join(names, "node").join(names.toDF("head", "other_id", "other_digest"), "head"), f"named-{turn}")
        # Only texts that are in a pair are shuffled.
        sides = among(docs, named.select("doc_id").union(named.select("other_id")), "doc_id").where("maybe").select("doc_id", F.md5("text").alias("digest"), "text")
        same = lambda i, digest: F.col(i).eqNullSafe(F.col("own_id")) & (F.col(digest) == F.col("own_digest"))
        both = named.join(sides.toDF("own_id", "own_digest", "text"), same("doc_id", "digest")).drop("own_id", "own_digest")
        both = both.join(sides.toDF("own_id", "own_digest", "other"), same("other_id", "other_digest"))
        near = stored(both.select("head", "node", "text", "other").mapInArrow(lambda x: _similar(x, threshold), "head long, node long").distinct(), f"links-{turn}")
        if not near.isEmpty():
            found.append(near)
            count = reduce(DataFrame.union, found).select(F.explode(F.array("head", "node")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
            # Earlier links are known by the classes they made.
            links = near if classes is None else near.union(classes.where("root != node").select("root", "node"))
            classes = stored(connect(links, f"{folder}/classes-{turn}").join(count, "node"), f"linked-{turn}")
        # Heads have now met all others of their group.
        open_ = members.where("NOT leads").select("node", "band")
        turn += 1

    named = texts.select("node", "digest", "doc_id")
    if classes is None:
        classes = named.withColumn("root", F.col("node")).withColumn("n_links", F.lit(0).cast("long"))
    else:
        classes = named.join(classes, "node", "left")
    classes = classes.withColumn("root", F.coalesce("root", "node"))
    names = classes.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    classes = stored(classes.join(names, "root").select("digest", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links")), "classes")
    return signed.select("doc_id", "digest").join(classes, "digest").drop("digest").union(
        docs.where("text IS NULL").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long")))


def near_duplicate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return group_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
