"""Quality classifier trained on weak labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from shiftboard.llm.arrow_text import split_words, text_buffer, text_slices

#: Insults that count as a sign of abusive text.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
LABELLERS = ("repeats", "shouts", "symbols", "insults", "reviewed")
# ASCII marks that ordinary prose rarely has.
_SYMBOLS = np.isin(np.arange(256), list(b"!#$%&*+/<=>@\\^_`{|}~"))
_BITS = 18
_SLICE = 4 << 20  # bytes of text looked at together


def _style(data: np.ndarray, bounds: np.ndarray, words: pa.Array, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per text: words, share of words equal to the one before, share of capitals among A-Z letters, symbols per word, distinct words per word."""
    count = np.diff(first)
    total = lambda marks, at: np.diff(np.concatenate([[0], np.cumsum(marks)])[at])
    ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(count)), count)
    same = np.concatenate([[False], (ids[1:] == ids[:-1]) & (text[1:] == text[:-1])]) if len(ids) else np.zeros(0, bool)
    upper, lower = (data >= 0x41) & (data <= 0x5A), (data >= 0x61) & (data <= 0x7A)
    distinct = np.bincount(np.unique(text * (ids.max(initial=0) + 1) + ids) // (ids.max(initial=0) + 1), minlength=len(count))
    n = np.maximum(count, 1)
    capitals = total(upper, bounds)
    return count, total(same, first) / n, capitals / np.maximum(capitals + total(lower, bounds), 1), total(_SYMBOLS[data], bounds) / n, distinct / n


def _votes(column: pa.Array) -> np.ndarray:
    """What each heuristic labeller says about each text: 1 bad, -1 nothing.  That a sign is missing doesn't make a text good."""
    data, bounds = text_buffer(column)
    words, _, _, first = split_words(column)
    count, same, capitals, marks, _ = _style(data, bounds, words, first)
    text = np.repeat(np.arange(len(count)), count)
    listed = pc.is_in(words, value_set=pa.array([x.encode() for x in INSULTS], words.type)).to_numpy(zero_copy_only=False)
    insults = np.bincount(text[listed], minlength=len(count))
    signs = (same > 0.2, capitals > 0.5, marks > 1.4, insults > 0)
    return np.stack([np.where((count >= 5) & sign, 1, -1) for sign in signs], 1)


def _features(column: pa.Array, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed feature of the distinct words, word beginnings and style levels of each text; only those with a weight, if given."""
    data, bounds = text_buffer(column)
    words, _, _, first = split_words(column)
    count, same, capitals, marks, distinct = _style(data, bounds, words, first)
    shares = (same, capitals, marks / 3, distinct, count / 50)
    coded = words.dictionary_encode()
    known, ids = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    place = lambda x: xxhash.xxh3_64_intdigest(x) >> (64 - _BITS)
    text = np.repeat(np.arange(len(count)), count)
    levels = [np.array([place(f"style {k} {level}".encode()) for level in range(11)]) for k in range(len(shares))]
    found = [(np.flatnonzero(count), table[(np.clip(share, 0, 1) * 10).astype(int)][count > 0]) for table, share in zip(levels, shares)]
    for size in (4, 6, None):
        found.append((text, np.fromiter((place(x[:size]) for x in known), np.int64, len(known))[ids]))
    pairs = np.unique(np.concatenate([((a << _BITS) | b)[slice(None) if weights is None else weights[b] != 0] for a, b in found]))
    return pairs >> _BITS, pairs & ((1 << _BITS) - 1)


def estimate_labels(votes: np.ndarray, times: np.ndarray, turns: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Probability of being bad for each pattern of votes, and how often each labeller calls (good, bad) texts bad.

    Expectation-maximisation over patterns and how often they occur.  Votes are
    independent given the true label, and -1 says nothing.  Heuristic labellers
    are first taken to find one bad text in five and to be wrong on one good
    text in fifty; the last labeller, the reviewers, are right nearly always.
    """
    before = np.tile([[0.02], [0.2]], votes.shape[1])
    before[:, -1] = 0.02, 0.98
    strength = np.full(votes.shape[1], 20.0)
    strength[-1] += times.sum()
    judged = np.ones(votes.shape, bool)
    judged[:, -1] = votes[:, -1] >= 0
    bad = np.where((votes == 1).any(1), 0.9, 0.1)
    for _ in range(turns):
        share = np.clip((bad * times).sum() / max(times.sum(), 1), 1e-3, 1 - 1e-3)
        weights = np.stack([1 - bad, bad]) * times
        rates = np.clip((weights @ (votes == 1) + strength * before) / (weights @ judged + strength), 1e-4, 1 - 1e-4)
        odds = np.log(share / (1 - share)) + (votes == 1) @ np.log(rates[1] / rates[0]) + (votes == 0) @ np.log((1 - rates[1]) / (1 - rates[0]))
        bad = 1 / (1 + np.exp(-odds))
    return bad, rates


def fit_scorer(text: np.ndarray, feature: np.ndarray, bad: np.ndarray, turns: int = 150) -> tuple[np.ndarray, float]:
    """Weights of a logistic scorer for hashed features, and its offset; only features that tell the labels apart get one."""
    seen = np.bincount(feature, minlength=1 << _BITS)
    expected = seen * bad.mean()
    apart = (np.bincount(feature, bad[text], 1 << _BITS) - expected) / np.sqrt(np.maximum(expected * (1 - bad.mean()), 1e-9))
    kept = (np.abs(apart) > 4) & (seen >= 5)
    text, feature = text[kept[feature]], feature[kept[feature]]
    weights, offset = np.zeros(1 << _BITS), float(np.log(bad.mean() / (1 - bad.mean()))) if 0 < bad.mean() < 1 else 0.0
    pace, offset_pace = np.full(1 << _BITS, 1e-6), 1e-6
    for _ in range(turns):
        miss = bad - 1 / (1 + np.exp(-np.clip(offset + np.bincount(text, weights[feature], len(bad)), -30, 30)))
        step = np.bincount(feature, miss[text], 1 << _BITS) - 0.1 * weights
        pace += step**2
        offset_pace += miss.sum() ** 2
        weights += 0.3 * step / np.sqrt(pace)
        offset += 0.3 * miss.sum() / np.sqrt(offset_pace)
    return weights * kept, offset


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> tuple[np.ndarray, float]:
    """Train the scorer on estimated labels.

    All documents are labelled by heuristics and, where ``labels`` (doc_id,
    quality, toxic) has them, by reviewers: bad is low quality or toxic.  The
    votes of all documents give each labeller's accuracy.  The scorer is fitted
    to the resulting labels of about ``sample`` reviewed documents, or of any if
    none are reviewed.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, whole.column("text"), _SLICE)):
            columns = [pa.array(x.astype(np.int32)) for x in _votes(batch.column("text")).T]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *LABELLERS[:-1]])

    votes = docs.select("doc_id", "text").mapInArrow(vote, f"doc_id {kind}, " + ", ".join(f"{x} int" for x in LABELLERS[:-1]))
    reviewed = labels.groupBy("doc_id").agg(F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("reviewed"))
    votes = votes.join(reviewed, "doc_id", "left").na.fill(-1, ["reviewed"])
    patterns = votes.groupBy(*LABELLERS).agg(F.count("*").alias("times")).collect()  # at most 3 to the number of labellers
    seen, times = np.array([x[:-1] for x in patterns]).reshape(-1, len(LABELLERS)), np.array([x.times for x in patterns], float)
    if not len(seen):
        return np.zeros(1 << _BITS), -1.0
    bad, _ = estimate_labels(seen, times)
    table = {tuple(map(int, x)): float(p) for x, p in zip(seen, bad)}
    some = times[seen[:, -1] >= 0].sum()
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(int(some or times.sum()))) < sample
    rows = docs.select("doc_id", "text").where(drawn)
    rows = rows.join(reviewed, "doc_id") if some else rows.withColumn("reviewed", F.lit(-1))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, whole.column("text"), _SLICE)):
            said = np.column_stack([_votes(batch.column("text")), batch.column("reviewed").fill_null(-1).to_numpy()])
            text, feature = _features(batch.column("text"))
            offsets = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array([table.get(tuple(map(int, x)), 0.5) for x in said], pa.float64()),
                                              pa.ListArray.from_arrays(pa.array(offsets), pa.array(feature.astype(np.int32)))], ["bad", "features"])

    found = rows.select("text", "reviewed").mapInArrow(features, "bad double, features array<int>").toArrow()
    lists = found["features"].combine_chunks()
    return fit_scorer(pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy().astype(np.int64), found["bad"].to_numpy()) if len(found) else (np.zeros(1 << _BITS), -1.0)


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Add ``bad``, the probability that a text is of low quality or toxic; it is 0 for texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights, offset = shared.value
        for whole in texts:
            scores = [np.zeros(0)]
            for column in text_slices(whole, whole, _SLICE):
                text, feature = _features(column, weights)
                words = np.diff(split_words(column)[3])
                total = offset + np.bincount(text, weights[feature], len(column))
                scores.append(np.where(words > 0, 1 / (1 + np.exp(-np.clip(total, -30, 30))), 0.0))
            yield pa.array(np.concatenate(scores))

    return docs.withColumn("bad", F.arrow_udf(score, "double")("text"))


def drop_rejected(docs: DataFrame, labels: DataFrame, most: float = 0.5) -> DataFrame:
    """Documents that are more likely good than bad, in their own columns."""
    columns = docs.columns
    texts = docs.select(F.struct(*columns).alias("row"), "text")
    return score_quality(texts, train_quality_model(docs, labels)).where(F.col("bad") <= most).select("row.*")


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each document to be of low quality or toxic, and whether it is rejected."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{x}.parquet") for x in ("documents", "labels"))
    scored = score_quality(docs.select("doc_id", "text"), train_quality_model(docs, labels))
    return scored.select("doc_id", "bad", (F.col("bad") > 0.5).alias("rejected"))
