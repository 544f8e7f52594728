"""Find every stretch of a text that repeats an earlier one, across a whole corpus.

A window is a fixed number of units (words or bytes) of one text. Consecutive
windows with an equal minimiser, the gram with the lowest hash in the window,
form a super-k-mer. Equal windows have equal minimisers, so:

1. Minimisers, a small share of all grams, are shuffled by hash. Those that
   occur once can't belong to a repeated window and are done with.
2. The super-k-mers of the others travel as packed strings to the bucket of
   their minimiser, where their windows are compared exactly.
3. The repeated spans go back to their texts.

One common passage can't fill one task: equal super-k-mers of a piece of input
travel once, and a minimiser that very many texts share (a common line among
different neighbours) gives way to the hash of the whole window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtables.llm.buffers import mix, pieces, ranges, slices

#: Packed super-k-mers are compared in chunks of whole buckets of about so many bytes.
CHUNK_BYTES = 8 << 20
#: A minimiser found in more than one text in so many, and in COMMON_LEAST texts,
#: counts as very common. Their number is bounded by this times the mean number of
#: minimisers of a text.
COMMON_SHARE = 20_000
COMMON_LEAST = 5_000


@dataclass(frozen=True)
class Units:
    """What windows are made of, and how equal ones are found.

    split: bytes and bounds of texts to bytes, begin of each unit (and the end
        of the last), hash of each unit, first unit and end of each text.
    compare: for each window of a chunk of packed super-k-mers, the first that equals it.
    """

    window: int
    gram: int
    split: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]
    compare: Callable[[Segments], np.ndarray]


@dataclass(frozen=True)
class Segments:
    """Distinct packed super-k-mers of whole buckets, in order of bucket, text and place."""

    bucket: np.ndarray
    count: np.ndarray
    packed: pa.Array


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n units."""
    out, done, width, grams = None, 0, 1, hashes
    while True:
        if n & width:
            out = grams if out is None else out[: len(hashes) - done - width + 1] * np.uint64(0xD6E8FEB86659FD93 + 2 * width) + grams[done:]
            done += width
        if done == n:
            return mix(out)
        grams = grams[:-width] * np.uint64(0xA0761D6478BD642F + 2 * width) + grams[width:]
        width *= 2


def sliding_min(x: np.ndarray, n: int) -> np.ndarray:
    """Least value of each run of n values."""
    width = 1
    while 2 * width <= n:
        x = np.minimum(x[:-width], x[width:])
        width *= 2
    return np.minimum(x[: len(x) - n + width], x[n - width :]) if n > width else x


def super_kmers(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray, units: Units, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Key, text, first window (counted from the text's begin), number of windows, and whether the minimiser comes again inside."""
    if len(hashes) < units.window:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3, np.zeros(0, bool))
    grams = rolling(hashes, units.gram)
    order = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    at = (sliding_min(order, units.window - units.gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.zeros(len(at) + 1, np.int8)
    full = end - begin >= units.window
    whole[begin[full]] = 1
    whole[end[full] - units.window + 1] -= 1
    inside = np.cumsum(whole[:-1], dtype=np.int8) > 0
    first = np.r_[0, np.flatnonzero((at[1:] != at[:-1]) | (inside[1:] != inside[:-1])) + 1]
    key = grams[at[first]]
    new = np.r_[True, (key[1:] != key[:-1]) | (inside[first[1:]] != inside[first[:-1]])]
    again = np.diff(np.r_[np.flatnonzero(new), len(new)]) > 1
    first, key = first[new], key[new]
    count = np.diff(np.r_[first, len(at)])
    key, count, again, first = (x[inside[first]] for x in (key, count, again, first))
    if len(common) and (hot := np.isin(key, common)).any():
        single = ranges(first[hot], count[hot])
        first = np.r_[first[~hot], single]
        key = np.r_[key[~hot], rolling(hashes, units.window)[single]]
        count = np.r_[count[~hot], np.ones(len(single), np.int64)]
        again = np.r_[again[~hot], np.zeros(len(single), bool)]
    text = np.searchsorted(begin, first, side="right") - 1
    return key, text, first - begin[text], count, again


def columns(names: dict[str, pa.Array | np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in names.values()], list(names))


def _common(docs: DataFrame, units: Units) -> np.ndarray:
    """Hashes of the very common minimisers, sorted. Which ones they are changes the work's spread, never the result."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.zeros(0, np.uint64)]
            for _, data, bounds in pieces(batch):
                _, _, hashes, begin, end = units.split(data, bounds)
                key, text, *_ = super_kmers(hashes, begin, end, units, keys[0][:0])
                keys.append(key[np.r_[True, (key[1:] != key[:-1]) | (text[1:] != text[:-1])][: len(key)]])
            key, n = np.unique(np.concatenate(keys), return_counts=True)
            yield columns({"key": key[n > 3].view(np.int64), "n": n[n > 3]})

    limit = max(COMMON_LEAST, docs.count() // COMMON_SHARE)
    found = docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") > limit)
    return np.sort(np.array([r.key for r in found.select("key").collect()], np.int64).view(np.uint64))


def repeated_spans(docs: DataFrame, units: Units) -> DataFrame:
    """For docs (row, id, text): row and spans, an array of (begin, end) in units, of what also starts earlier.

    Earlier means a smaller id, or an earlier begin in the same text. `row` tells
    texts apart; rows that repeat it count as one text. Null ids come last.
    """
    common = _common(docs, units)
    width = units.window
    id_type = docs.schema["id"].dataType.simpleString()

    def minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in pieces(batch):
                _, _, hashes, begin, end = units.split(data, bounds)
                key, text, at, _, again = super_kmers(hashes, begin, end, units, common)
                row = part.column("row").to_numpy(zero_copy_only=False)[text]
                _, first, same, n = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
                # One of those that repeat within this piece stands for all; the others are spread evenly.
                extra = first[same] != np.arange(len(key))
                slot = np.where(extra, mix(row.view(np.uint64) + at.astype(np.uint64)), key)
                yield columns({"slot": slot.view(np.int64), "row": row, "at": at.astype(np.int32), "sure": again | (n[same] > 1)})

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if last is not None:
                batch = pa.concat_batches([last, batch])
            slot = batch.column("slot").to_numpy()
            same = np.r_[False, slot[1:] == slot[:-1], False]
            keep = same[1:] | same[:-1] | batch.column("sure").to_numpy(zero_copy_only=False)
            # The last row waits for its neighbour, and takes along that it already has an equal one.
            last = columns({"slot": slot[-1:], "row": batch.column("row")[-1:], "at": batch.column("at")[-1:], "sure": keep[-1:]})
            yield batch.select(["row", "at"]).slice(0, len(keep) - 1).filter(pa.array(keep[:-1]))
        if last is not None:
            yield last.select(["row", "at"]).filter(last.column("sure"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column("found")))
            for part, data, bounds in pieces(batch):
                body, starts, hashes, begin, end = units.split(data, bounds)
                key, text, at, count, again = super_kmers(hashes, begin, end, units, common)
                wanted = part.column("found")
                owner = np.repeat(np.arange(len(part)), pc.list_value_length(wanted).to_numpy())
                hit = np.isin(text << 32 | at, owner << 32 | pc.list_flatten(wanted).to_numpy().astype(np.int64))
                key, text, at, count, again = (x[hit] for x in (key, text, at, count, again))
                unit = begin[text] + at
                packed = slices(body, starts[unit], starts[unit + count - 1 + width])
                row = part.column("row").take(pa.array(text))
                table = columns({"bucket": key.view(np.int64), "id": part.column("id").take(pa.array(text)), "row": row, "at": at.astype(np.int32), "count": count.astype(np.int32), "again": again, "packed": packed})
                table = table.take(pc.sort_indices(table, sort_keys=[("id", "ascending"), ("row", "ascending"), ("at", "ascending")]))
                later = _later(table)
                spread = np.where(later, mix(table.column("row").to_numpy().view(np.uint64) + table.column("at").to_numpy().astype(np.uint64)).view(np.int64), table.column("bucket").to_numpy())
                table = table.set_column(0, "bucket", pa.array(spread))
                yield table.set_column(6, "packed", pc.if_else(pa.array(later), pa.scalar(None, pa.large_binary()), table.column("packed")).cast(pa.binary()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            known = pc.is_null(table.column("packed"))
            yield _spans(table.filter(known), None, width)
            table = table.filter(pc.invert(known))
            later = _later(table)
            yield _spans(table.filter(pa.array(later)), None, width)
            table = table.filter(pa.array(~later))
            bucket = table.column("bucket").to_numpy()
            same = np.r_[False, bucket[1:] == bucket[:-1], False]
            again = table.column("again").to_numpy(zero_copy_only=False)
            table = table.filter(pa.array(again | (same[1:] | same[:-1])[: len(table)]))
            if len(table):
                segments = Segments(*(table.column(c).to_numpy().astype(np.int64) for c in ("bucket", "count")), table.column("packed"))
                first = units.compare(segments)  # for each window, the first one that equals it
                row, at = table.column("row").to_numpy(), table.column("at").to_numpy().astype(np.int64)
                owner, begin = np.repeat(row, segments.count), ranges(at, segments.count)
                yield _spans(table, (owner[first] != owner) | (begin[first] != begin), width)

    text = docs.select("row", "id", "text").repartition("row")
    found = (docs.select("row", "text").mapInArrow(minimisers, "slot long, row long, at int, sure boolean")
             .repartition("slot").sortWithinPartitions("slot").mapInArrow(repeated, "row long, at int")
             .groupBy("row").agg(F.collect_list("at").alias("found")))
    packed = text.join(found, "row", "left").mapInArrow(pack, f"bucket long, id {id_type}, row long, at int, count int, again boolean, packed binary")
    spans = (packed.repartition("bucket").sortWithinPartitions("bucket", F.col("id").asc_nulls_last(), "row", "at")
             .mapInArrow(compare, "row long, begin int, end int"))
    return text.join(spans.groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("spans")), "row", "left")


def _later(table: pa.RecordBatch) -> np.ndarray:
    """Which rows have the packed string of an earlier row of another place."""
    code = pc.dictionary_encode(table.column("packed")).indices.to_numpy()
    _, first = np.unique(code, return_index=True)
    first = first[code] if len(code) else first
    row, at = table.column("row").to_numpy(), table.column("at").to_numpy()
    return (row[first] != row) | (at[first] != at)


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows in chunks that hold every bucket whole."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size < CHUNK_BYTES:
            continue
        table = pa.concat_batches(waiting)
        bucket = table.column("bucket").to_numpy()
        cut = int(np.searchsorted(bucket, bucket[-1]))
        if cut:
            yield table.slice(0, cut)
        waiting, size = [table.slice(cut)], table.slice(cut).nbytes
    if waiting and len(table := pa.concat_batches(waiting)):
        yield table


def _spans(table: pa.RecordBatch, gone: np.ndarray | None, width: int) -> pa.RecordBatch:
    """Spans of whole super-k-mers, or of the runs of their windows that are gone."""
    row, at, count = table.column("row").to_numpy(), table.column("at").to_numpy(), table.column("count").to_numpy()
    begin, end = at, at + count
    if gone is not None:
        owner = np.repeat(np.arange(len(row)), count)
        place = ranges(at, count)
        new = np.r_[True, owner[1:] != owner[:-1]]
        first = np.flatnonzero(gone & (new | ~np.r_[False, gone[:-1]]))
        last = np.flatnonzero(gone & (np.r_[new[1:], True] | ~np.r_[gone[1:], False]))
        row, begin, end = row[owner[first]], place[first], place[last] + 1
    return columns({"row": row, "begin": begin.astype(np.int32), "end": (end + width - 1).astype(np.int32)})


def covered(spans: pa.Array, begin: np.ndarray, total: int) -> np.ndarray:
    """Which of all units of a piece lie in the spans of their text."""
    flat = pc.list_flatten(spans)
    owner = begin[np.repeat(np.arange(len(spans)), pc.fill_null(pc.list_value_length(spans), 0).to_numpy())]
    step = np.zeros(total + 1, np.int32)
    np.add.at(step, owner + pc.struct_field(flat, 0).to_numpy(), 1)
    np.add.at(step, owner + pc.struct_field(flat, 1).to_numpy(), -1)
    return np.cumsum(step[:-1]) > 0
