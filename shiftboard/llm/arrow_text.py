"""Words of Arrow text columns as arrays, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_Rows = TypeVar("_Rows", pa.Array, pa.RecordBatch)
# Lower-cased byte for each byte of a word, 0 for bytes between words: digits, letters and all of non-ASCII.
_WORD_BYTES = np.zeros(256, np.uint8)
for _b in [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]:
    _WORD_BYTES[_b] = _b
_WORD_BYTES[0x41:0x5B] = _WORD_BYTES[0x61:0x7B]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each text begins (one more entry than texts); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_slices(rows: _Rows, column: pa.Array, size: int) -> Iterator[_Rows]:
    """All rows, in slices whose texts hold about ``size`` bytes together; a longer text is a slice of its own."""
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, size + (ends[at - 1] if at else 0), "right")))
        yield rows.slice(at, to - at)
        at = to


def split_runs(data: np.ndarray, inside: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes marked as inside, cut at text boundaries.

    Returns the runs as a binary array, their first and end positions in the
    buffer, and the index of each text's first run (one more entry than texts).
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    first, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    offsets = np.zeros(len(first) + 1, np.int64)
    np.cumsum(end - first, out=offsets[1:])
    runs = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return runs, first, end, np.searchsorted(first, bounds)


def split_words(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs of digits, letters and non-ASCII characters, A-Z lower-cased) in the form of :func:`split_runs`."""
    data, bounds = text_buffer(column)
    lower = _WORD_BYTES[data]
    return split_runs(lower, lower != 0, bounds)


def char_positions(data: np.ndarray, positions: np.ndarray, begin: int) -> np.ndarray:
    """Code points between byte ``begin`` and each of the sorted byte positions."""
    if not len(positions):
        return positions
    heads = np.concatenate([[0], np.cumsum((data[begin:positions[-1]] & 0xC0) != 0x80)])
    return heads[positions - begin]


def shingle_texts(column: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 48-bit hash of every run of ``size`` words, or of all words of a shorter text."""
    words, _, _, first = split_words(column)
    coded = words.dictionary_encode()
    known = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    hashes = np.append(known, np.uint64(0))[coded.indices.to_numpy()]
    count = np.diff(first)
    text = np.repeat(np.arange(len(count)), np.where(count > 0, np.maximum(count - size + 1, 1), 0))
    begin = np.arange(len(text)) - np.searchsorted(text, text) + first[text]
    mixed = np.zeros(len(text), np.uint64)
    for i in range(size):
        there = begin + i < first[text + 1]
        mixed = mix(mixed + np.where(there, np.append(hashes, np.uint64(0))[np.minimum(begin + i, len(hashes))], np.uint64(i + 1)))
    return text, mixed >> np.uint64(16)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that close ones become unrelated."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
