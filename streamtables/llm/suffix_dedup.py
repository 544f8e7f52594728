"""Remove byte strings that an earlier document, or the same one before, already has, by sorting suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.buffers import flat, mix, pieces, prefix_hashes, ranges, slices, span_hashes
from streamtables.llm.repeats import Segments, Units, covered, repeated_spans

#: Suffixes are sorted together if they agree in so many short samples, spread from their first byte to their last.
SAMPLES = 5

_BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _split(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    return data, np.arange(len(data) + 1), _BYTE_HASHES[data], bounds[:-1], bounds[1:] - 1


def common_extension(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
    """Length, up to width, of what the suffixes at a and b have in common: a binary search over prefix hashes."""
    shared = np.full(len(a), width)
    differ = np.flatnonzero(span_hashes(prefix, a, a + width) != span_hashes(prefix, b, b + width))
    a, b = a[differ], b[differ]
    low, high = np.zeros(len(a), np.int64), np.full(len(a), width - 1)
    for _ in range(int(width).bit_length()):
        middle = (low + high + 1) // 2
        equal = span_hashes(prefix, a, a + middle) == span_hashes(prefix, b, b + middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, np.maximum(low, middle - 1))
    shared[differ] = low
    return shared


def first_equal_suffixes(data: np.ndarray, suffixes: np.ndarray, group: np.ndarray, width: int) -> np.ndarray:
    """For each suffix, the place of the first one in its group that begins with the same width bytes.

    Suffixes of a group must stand together. A merge sort over all groups at once:
    at each level, each suffix finds its place in the neighbouring run by binary
    search, and each comparison is a search for the common extension. A suffix that
    meets its equal in the run before leaves the sort, so that a string with very
    many copies is soon sorted as one.
    """
    prefix = prefix_hashes(data)
    begin = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][: len(group)])
    size = np.diff(np.r_[begin, len(group)])
    place, size = np.arange(len(group)) - np.repeat(begin, size), np.repeat(size, size)
    leader = np.arange(len(group))
    order, run = np.flatnonzero(size > 1), 1
    while len(order):
        right = place[order] & run > 0
        pair = order - (place[order] & (2 * run - 1))  # two runs that merge have this in common
        begin = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
        total = np.diff(np.r_[begin, len(order)])
        middle = np.repeat(begin + np.add.reduceat(~right, begin, dtype=np.int64), total)
        low = np.where(right, np.repeat(begin, total), middle)
        high = np.where(right, middle, np.repeat(begin + total, total))
        kept = np.ones(len(order), bool)
        while len(searching := np.flatnonzero(low < high)):
            probe = (low[searching] + high[searching]) // 2
            a, b = suffixes[order[probe]], suffixes[order[searching]]
            shared = common_extension(prefix, a, b, width)
            last = np.minimum(shared, width - 1)
            before = (shared < width) & (data[a + last] < data[b + last])
            low[searching] = np.where(before, probe + 1, low[searching])
            high[searching] = np.where(before, high[searching], probe)
            found = (shared == width) & right[searching]
            gone = searching[found]
            leader[order[gone]] = order[probe[found]]
            kept[gone], high[gone] = False, low[gone]
        rank = np.r_[0, np.cumsum(kept)]
        target = rank[:-1] + rank[low] - rank[middle]
        merged = np.empty(rank[-1], np.int64)
        merged[target[kept]] = order[kept]
        run *= 2
        order = merged[size[merged] > run]
    while (further := leader[leader]).tobytes() != leader.tobytes():
        leader = further
    return leader


def _sorted_suffixes(width: int):
    """Compare windows as suffixes, by sorting those that agree in bucket and in samples of their bytes."""

    def compare(segments: Segments) -> np.ndarray:
        data, bounds = flat(segments.packed)
        suffixes = ranges(bounds[:-1], segments.count)
        prefix, edge = prefix_hashes(data), min(8, width)
        group = np.repeat(segments.bucket, segments.count).view(np.uint64)
        for place in np.linspace(0, width - edge, SAMPLES).astype(np.int64):
            group = mix(group + span_hashes(prefix, suffixes + place, suffixes + place + edge))
        by_group = np.argsort(group, kind="stable")
        place = first_equal_suffixes(data, suffixes[by_group], group[by_group], width)
        later = np.flatnonzero(place != np.arange(len(place)))
        first = np.arange(len(place))
        step = np.arange(width)
        for at in range(0, len(later), 1 << 14):  # equal hashes are verified byte by byte
            one, other = by_group[later[at : at + (1 << 14)]], by_group[place[later[at : at + (1 << 14)]]]
            same = (data[suffixes[one, None] + step] == data[suffixes[other, None] + step]).all(axis=1)
            first[one[same]] = other[same]
        return first

    return compare


def remove_repeated_strings(documents: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id, the UTF-8 bytes left after removing repeated strings, and the removed spans.

    A byte goes if a string of `length` bytes covers it that also starts earlier:
    in a document with a smaller id, or before in the same one. Strings are judged
    on the input, may overlap and never cross documents. Columns: id, kept (binary),
    n_bytes, n_removed, spans (array of begin and end, in bytes, maximal and in
    order). Null counts as empty; documents without an id come last in order; rows
    that repeat both id and text count as one document.
    """
    units = Units(length, max(1, length // 4), _split, _sorted_suffixes(length))
    docs = documents.select(F.xxhash64(F.col(id_column).cast("string"), text_column).alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in pieces(batch):
                gone = covered(part.column("spans"), bounds[:-1], len(data))
                size = np.diff(bounds) - 1
                kept = ~gone
                kept[bounds[1:] - 1] = False  # the newline after each text
                edges = np.flatnonzero(np.diff(gone.view(np.int8), prepend=0, append=0))
                begin, end = edges[::2], edges[1::2]
                owner = np.searchsorted(bounds, begin, side="right") - 1
                found = pa.StructArray.from_arrays([pa.array(begin - bounds[owner]), pa.array(end - bounds[owner])], fields=list(span))
                spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, bounds).astype(np.int32)), found)
                place = np.r_[0, np.cumsum(kept)][bounds]
                text = slices(data[kept], place[:-1], place[1:]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), text, pa.array(size), pa.array(size - np.diff(place)), spans], ["id", "kept", "n_bytes", "n_removed", "spans"])

    id_type = documents.schema[id_column].dataType.simpleString()
    return repeated_spans(docs, units).select("id", "text", "spans").mapInArrow(strip, f"id {id_type}, kept binary, n_bytes long, n_removed long, spans array<struct<begin: long, end: long>>").withColumnRenamed("id", id_column)


def repeated_string_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without strings of 100 bytes that an earlier place has, as counts and a digest of what stays."""
    found = remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
