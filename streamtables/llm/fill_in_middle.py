"""Rearrange documents for fill-in-the-middle training.

A document is cut into prefix, middle and suffix. It is never put together in
memory again: its pieces are shuffled once, sorted by document and place in the
output, and streamed. Another sort of the same partitions, without a shuffle,
brings them back into the order of the document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.buffers import flat, pieces, ranges, slices
from streamtables.llm.repeats import columns

#: What opens the prefix, the middle and the suffix of a rearranged document, in the document's order.
SENTINELS = (b"<P>", b"<M>", b"<S>")
#: Parts in order of the output: as they are, prefix first, suffix first.
FORMS = {"plain": (), "psm": (0, 2, 1), "spm": (2, 0, 1)}
#: A piece has at most so many units.
PIECE_UNITS = 4096

#: Columns that tell documents apart: rows that repeat within one partition of the input have the same.
_KEY = ["row", "part"]
_ABOUT = "row long, part int, id {}, n long, form string, prefix_chars long, middle_chars long"


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Where each unit begins: a run of A-Z and a-z, or any other character."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    start = (data & 0xC0) != 0x80
    start[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(start)


def _cut(part: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray, piece_units: int) -> pa.RecordBatch:
    """Pieces of some texts, in order of the output."""
    units = unit_starts(data)
    first = np.searchsorted(units, bounds)
    n = np.diff(first) - 1  # the newline after each text is a unit
    cuts = np.sort([part.column(c).to_numpy() % (n + 1) for c in ("cut_a", "cut_b")], axis=0)
    form = part.column("form").to_numpy(zero_copy_only=False)
    bound = np.array([np.zeros_like(n), *cuts, n])
    # One row for each part of each text: its place, text, units and sentinel.
    found = [(np.zeros_like(texts := np.flatnonzero(form == "plain")), texts, bound[0][texts], n[texts], np.full_like(texts, 3))]
    for name, order in FORMS.items():
        texts = np.flatnonzero(form == name)
        found += [(np.full_like(texts, place), texts, bound[which][texts], bound[which + 1][texts], np.full_like(texts, which)) for place, which in enumerate(order)]
    place, text, begin, end, which = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((place, text))
    text, begin, end, which = text[order], begin[order], end[order], which[order]
    many = np.maximum(1, -(-(end - begin) // piece_units))
    of, number = np.repeat(np.arange(len(text)), many), ranges(np.zeros_like(many), many)
    text, begin, end = text[of], begin[of] + number * piece_units, np.minimum(end[of], begin[of] + (number + 1) * piece_units)
    opens = pa.array([*SENTINELS, b""], pa.large_binary()).take(pa.array(np.where(number == 0, which[of], 3)))
    body = pc.binary_join_element_wise(opens, slices(data, units[first[text] + begin], units[first[text] + end]), pa.scalar(b"", pa.large_binary()))
    chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][units]
    plain = pa.array(form == "plain")
    sizes = [pc.if_else(plain, None, pa.array(chars[first[:-1] + bound[k + 1]] - chars[first[:-1] + bound[k]])) for k in (0, 1)]
    place = np.arange(len(text)) - np.searchsorted(text, text)
    about = columns({**{c: part.column(c) for c in (*_KEY, "id")}, "n": n, "form": part.column("form"), "prefix_chars": sizes[0], "middle_chars": sizes[1]}).take(pa.array(text))
    return columns({**{c: about.column(c) for c in about.schema.names}, "place": place.astype(np.int32), "piece": body.cast(pa.binary())})


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, piece_units: int = PIECE_UNITS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents rearranged, as pieces: the columns of a document, then place and piece (UTF-8).

    Each document's pieces lie in one partition, in order. Cuts fall between units
    and, like the form, follow from seed and id alone. Suffix first is chosen for
    `spm_percent` of those not left plain. Texts that are empty, null or already hold
    a sentinel stay plain. Null ids count as empty ones. Rows that repeat are all
    kept: place by place, their pieces stand side by side.

    Cutting takes about 20 bytes of memory for each byte of the longest text;
    everything after it, only as much as a batch of pieces.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    number = lambda k: F.conv(F.substring(draw, 8 * k + 1, 8), 16, 10).cast("long")
    text = F.coalesce(F.col(text_column), F.lit(""))
    holds = F.lit(False)
    for sentinel in SENTINELS:
        holds |= text.contains(sentinel.decode())
    plain = (text == "") | holds | (number(2) % 100 >= 100 - plain_percent)
    id_type = documents.schema[id_column].dataType.simpleString()
    docs = documents.select(
        F.xxhash64(F.col(id_column).cast("string"), text_column).alias("row"), F.spark_partition_id().alias("part"), F.col(id_column).alias("id"),
        number(0).alias("cut_a"), number(1).alias("cut_b"), F.when(plain, "plain").when(number(3) % 100 < spm_percent, "spm").otherwise("psm").alias("form"), text.alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in pieces(batch):
                yield _cut(*some, piece_units)

    return docs.mapInArrow(cut, f"{_ABOUT.format(id_type)}, place int, piece binary").repartition(*_KEY).sortWithinPartitions(*_KEY, "place")


class _Whole(bytearray):
    """Gathers text as a digest does."""

    update = bytearray.extend


def _documents(batches: Iterator[pa.RecordBatch], order: tuple[str, ...], gather: type = hashlib.sha256, result: Callable = lambda digest: digest.hexdigest()) -> Iterator[tuple]:
    """Batches of pieces without repeated ones, their bytes and bounds, and what is known of the documents that ended: the columns of their first row, `whole` (the result over all bytes) and `rows` (how many rows of the input they stand for)."""
    last, about, now, rows = None, None, None, 0
    for batch in batches:
        if not len(batch):
            continue
        keys = np.array([batch.column(c).to_numpy() for c in (*_KEY, *order)])
        changed = keys != np.c_[keys[:, :1] if last is None else last, keys[:, :-1]]
        changed[0, 0] |= last is None
        last = keys[:, -1:]
        first, new = np.flatnonzero(changed[: len(_KEY)].any(axis=0)), changed.any(axis=0)
        opening = np.diff(np.r_[0, np.cumsum((keys[len(_KEY) :] == 0).all(axis=0))][np.r_[0, first, len(batch)]])
        edges = np.r_[0, np.cumsum(new)][np.r_[0, first, len(batch)]]
        kept = batch.filter(pa.array(new))
        data, bounds = flat(kept.column("piece"))
        view, whole, count = memoryview(data), [], []
        heads = [batch.drop_columns(["piece"]).take(pa.array(first))]
        about = pa.Table.from_batches(heads if about is None else [about, *heads]).combine_chunks().to_batches()[0]
        for k in range(len(edges) - 1):
            if k:
                if now is not None:
                    whole.append(result(now))
                    count.append(rows)
                now, rows = gather(), 0
            if now is not None:
                now.update(view[bounds[edges[k]] : bounds[edges[k + 1]]])
                rows += int(opening[k])
        yield kept, data, bounds, _ended(about, whole, count)
        about = about.slice(len(whole))
    if about is not None:
        yield None, None, None, _ended(about, [result(now)], [rows])


def _ended(about: pa.RecordBatch, whole: list[str], rows: list[int]) -> pa.RecordBatch:
    about = about.slice(0, len(whole))
    return columns({**{c: about.column(c) for c in about.schema.names}, "whole": pa.array(whole, pa.string()), "rows": pa.array(rows, pa.int64())})


def whole_texts(rearranged: DataFrame) -> DataFrame:
    """Each rearranged document as one text, with its id and form. Holds one document at a time."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, ended in _documents(batches, ("place",), _Whole, lambda text: text.decode()):
            ended = ended.take(pa.array(np.repeat(np.arange(len(ended)), ended.column("rows"))))
            yield columns({"id": ended.column("id"), "form": ended.column("form"), "text": ended.column("whole")})

    return rearranged.mapInArrow(join, f"id {rearranged.schema['id'].dataType.simpleString()}, form string, text string")


def restored(rearranged: DataFrame) -> DataFrame:
    """Pieces of the documents as they were, read from nothing but rearranged ones and their form.

    Each document begins with an empty piece that has the digest of its rearranged
    text, output_sha256, and the number of equal rows that it stands for, copies.
    """
    def put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        section = 0
        for kept, data, bounds, ended in _documents(batches, ("place",)):
            yield columns({
                **{c: ended.column(c) for c in about}, "section": np.zeros(len(ended), np.int32), "place": np.zeros(len(ended), np.int32),
                "piece": pa.array([b""] * len(ended), pa.binary()), "output_sha256": ended.column("whole"), "copies": ended.column("rows")})
            if kept is None or not len(kept):
                continue
            free = kept.column("form").to_numpy(zero_copy_only=False) != "plain"
            opens = np.zeros(len(kept), np.int64)
            for which, sentinel in enumerate(SENTINELS):
                fits = free & (np.diff(bounds) >= len(sentinel))
                for k, byte in enumerate(sentinel):
                    fits[fits] = data[bounds[:-1][fits] + k] == byte
                opens[fits] = which + 1
            # A piece without a sentinel belongs to the part that the last one opened.
            by = np.maximum.accumulate(np.where(opens > 0, np.arange(len(kept)), -1))
            sections = np.where(by >= 0, opens[by], section)
            section = sections[-1]
            body = slices(data, bounds[:-1] + np.where(opens > 0, len(SENTINELS[0]), 0), bounds[1:]).cast(pa.binary())
            yield columns({
                **{c: kept.column(c) for c in about}, "section": np.where(free, sections, 1).astype(np.int32), "place": kept.column("place"),
                "piece": body, "output_sha256": pa.nulls(len(kept), pa.string()), "copies": pa.nulls(len(kept), pa.int64())})

    about = [c for c in rearranged.columns if c not in ("place", "piece")]
    types = _ABOUT.format(rearranged.schema["id"].dataType.simpleString())
    return rearranged.mapInArrow(put_back, f"{types}, section int, place int, piece binary, output_sha256 string, copies long").sortWithinPartitions(*_KEY, "section", "place")


def round_trips(rearranged: DataFrame) -> DataFrame:
    """One row per document: id, n (units), form, prefix_chars and middle_chars (null if plain), and the digests of the rearranged and of the restored text."""
    names = ["id", "n", "form", "prefix_chars", "middle_chars", "output_sha256"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, ended in _documents(batches, ("section", "place")):
            ended = ended.take(pa.array(np.repeat(np.arange(len(ended)), ended.column("copies"))))
            yield columns({**{c: ended.column(c) for c in names}, "restored_sha256": ended.column("whole")})

    id_type = rearranged.schema["id"].dataType.simpleString()
    return restored(rearranged).mapInArrow(check, f"id {id_type}, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")


def rearranged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document rearranged for fill-in-the-middle training, and of what is restored from that."""
    return round_trips(fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))).withColumnRenamed("id", "doc_id")
