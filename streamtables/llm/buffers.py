"""Whole Arrow text columns as NumPy byte arrays: words, hashes and slices without loops over rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in pieces of about so many bytes, so that memory doesn't follow the size of a batch.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base, and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, 2 * len(_powers))
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _BASE, np.uint64)])
        _inverses = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, pow(_BASE, -1, 1 << 64), np.uint64)])
    return _powers, _inverses


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums of byte times power up to each position; `span_hashes` turns differences into hashes."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data) + 1)[0][: len(data)], out=total[1:])
    return total


def span_hashes(prefix: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hash of the bytes from each begin to its end, whatever their place."""
    return (prefix[end] - prefix[begin]) * powers(len(prefix))[1][begin]


def pieces(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with the bytes of their texts, each followed by a newline, and where each text begins.

    Null counts as empty. A text longer than a piece is a piece of its own.
    """
    text = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
    ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(text):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + PIECE_BYTES, side="right")))
        part = pc.binary_join_element_wise(text.slice(at, to - at), *(pa.scalar(x, pa.large_binary()) for x in (b"", b"\n")))
        yield batch.slice(at, to - at), *flat(part)
        at = to


def flat(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a binary array without nulls, and the bounds of its values."""
    array = array.cast(pa.large_binary())
    bounds = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """begin, begin + 1, ... for each begin, size numbers each, in one array."""
    size = np.asarray(size, np.int64)
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(np.asarray(begin, np.int64) - ends + size, size)


def slices(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """Binary array of the bytes from each begin to its end; they may overlap."""
    size = end - begin
    offsets = np.r_[0, np.cumsum(size)].astype(np.int64)
    body = data[ranges(begin, size)]
    return pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(body)])


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space, each followed by one space.

    Returns the bytes, where each word begins (and the end as last value), its
    hash, and the first word of each text (and the number of words).
    """
    word = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(word.view(np.int8), prepend=0, append=0))
    begin, end = edges[::2], edges[1::2]
    hashes = mix(span_hashes(prefix_hashes(data), begin, end))
    kept = word.copy()
    kept[end] = True  # each text ends with a newline, so a word has a separator after it
    body = np.where(word, data, np.uint8(32))[kept]
    starts = np.r_[0, np.cumsum(end - begin + 1)]
    return body, starts, hashes, np.searchsorted(begin, bounds)
