"""Remove passages of words that an earlier document, or the same one before, already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.buffers import flat, pieces, ranges, slices, words
from streamtables.llm.repeats import Segments, Units, covered, repeated_spans


def _split(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    body, starts, hashes, first = words(data, bounds)
    return body, starts, hashes, first[:-1], first[1:]


def _sorted_windows(width: int):
    """Compare windows by sorting them: words become numbers, then pairs of runs become numbers of longer runs."""

    def compare(segments: Segments) -> np.ndarray:
        data, _ = flat(segments.packed)
        starts = np.r_[0, np.flatnonzero(data == 32) + 1]
        tokens = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)])
        run = pc.dictionary_encode(tokens).indices.to_numpy().astype(np.int64)
        size = segments.count + width - 1
        begin = ranges(np.cumsum(size) - size, segments.count)
        number, done, span = None, 0, 1
        while done < width:
            if width & span:
                number = run[begin] if number is None else np.unique(number * (run.max() + 1) + run[begin + done], return_inverse=True)[1]
                done += span
            if done < width:
                run = np.unique(run[:-span] * (run.max() + 1) + run[span:], return_inverse=True)[1]
                span *= 2
        _, first, same = np.unique(number, return_index=True, return_inverse=True)
        return first[same]

    return compare


def remove_repeated_passages(documents: DataFrame, words_in_window: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id, its text without repeated passages, and how many words it had and lost.

    A word goes if a window of `words_in_window` consecutive words covers it whose
    words also start earlier: in a document with a smaller id, or before in the
    same one. Windows are judged on the input. Kept words are joined by one space.
    Null and empty texts give an empty text; documents without an id come last in
    order; rows that repeat both id and text count as one document.
    """
    units = Units(words_in_window, max(1, words_in_window * 3 // 10), _split, _sorted_windows(words_in_window))
    docs = documents.select(F.xxhash64(F.col(id_column).cast("string"), text_column).alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in pieces(batch):
                body, starts, _, first = words(data, bounds)
                gone = covered(part.column("spans"), first[:-1], len(starts) - 1)
                kept = np.r_[0, np.cumsum(~gone)][first]
                begin, end = starts[:-1][~gone], starts[1:][~gone]
                body = body[ranges(begin, end - begin)]
                place = np.r_[0, np.cumsum(end - begin)][kept]
                text = slices(body, place[:-1], np.maximum(place[:-1], place[1:] - 1))
                yield pa.RecordBatch.from_arrays([part.column("id"), text.cast(pa.large_string()).cast(pa.string()), pa.array(np.diff(first)), pa.array(np.diff(first) - np.diff(kept))], ["id", "text", "n_words", "n_removed"])

    id_type = documents.schema[id_column].dataType.simpleString()
    return repeated_spans(docs, units).select("id", "text", "spans").mapInArrow(strip, f"id {id_type}, text string, n_words long, n_removed long").withColumnsRenamed({"id": id_column, "text": text_column})


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without passages of 20 words that an earlier place has, as counts and a digest of what stays."""
    found = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
