"""Score texts with a byte model of the whole corpus (prediction by partial matching) and a word model beside it.

The trie of byte contexts grows with the corpus, so no machine holds it. Texts are
dealt to chunks. A chunk asks for each distinct context and byte it has once: the
questions travel packed to the bucket of the context's ending, where all counts of
such contexts meet, and the answers come back in the order of the questions. Words
are looked up in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.buffers import pieces, words
from streamtables.llm.repeats import columns

#: Bytes of context. Counts after up to SHORT bytes go to every executor; longer contexts meet by their last SHORT + 1 bytes.
ORDER = 5
SHORT = 2
#: Texts of about so many bytes make a chunk.
CHUNK_BYTES = 16 << 20
#: Stand before and after each text; UTF-8 has no such bytes.
BEGIN, END = 0xFE, 0xFF

#: Of the times that a byte follows a context, so many count for bytes not yet seen there.
DISCOUNT = 0.25

_CELLS, _WORDS = 0, 1
_COUNTS, _QUESTIONS = 0, 1


def lowered(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def trie_cells(data: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """For each byte its place in the trie: the bytes of its context, then its own. The byte after each text is END."""
    data = data.copy()
    data[bounds[1:] - 1] = END
    cell, place = data.astype(np.int64), np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    for back in range(1, order + 1):
        before = np.r_[np.zeros(min(back, len(data)), np.uint8), data[:-back]].astype(np.int64)
        before[place < back] = BEGIN
        cell |= before << (8 * back)
    return cell


def summed(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs or the sum of its n."""
    if n is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, n = keys[order], n[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.diff(np.r_[first, len(keys)]) if n is None else np.add.reduceat(n, first) if len(n) else n


def found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass(frozen=True)
class Level:
    """Contexts of one length: how often each byte follows (cell, n), and of each context how
    often it occurs, by how many kinds of bytes it is followed, and how often those follow
    the context one byte shorter (covered)."""

    cell: np.ndarray
    n: np.ndarray
    context: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    covered: np.ndarray


def add_level(levels: list[Level], cell: np.ndarray, n: np.ndarray) -> list[Level]:
    """The levels with one more, from the cells of contexts at least that long."""
    order = len(levels)
    cell, n = summed(cell & ((1 << 8 * (order + 1)) - 1), n)
    context, at = np.unique(cell >> 8, return_inverse=True)
    covered = np.zeros(len(context))
    if order:
        shorter, there = found(levels[-1].cell, cell & ((1 << 8 * order) - 1))
        covered = np.bincount(at, np.where(there, levels[-1].n[shorter], 0), len(context))
    return [*levels, Level(cell, n, context, np.bincount(at, n, len(context)), np.bincount(at, minlength=len(context)), covered)]


def partial_matching(cell: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Log10 chance of each cell's byte after its context.

    The longest known context decides. Of the n times that it was followed by a byte,
    DISCOUNT counts for bytes not yet seen there: the escape to the context one
    byte shorter. That one leaves out all bytes that the longer one knows, as they
    would not have escaped. What no context knows has equal chances.
    """
    log, waits = np.zeros(len(cell)), np.ones(len(cell), bool)
    covered, excluded = np.zeros(len(cell)), np.zeros(len(cell), np.int64)
    for order in reversed(range(len(levels))):
        level = levels[order]
        mine = cell & ((1 << 8 * (order + 1)) - 1)
        context, known = found(level.context, mine >> 8)
        if not known.any():
            continue
        at, here = found(level.cell, mine)
        total = np.where(known, level.total[context] - covered, 0)
        kinds = np.where(known, level.kinds[context] - excluded, 0)
        some = waits & known & (total > 0)
        hit = some & here
        log[hit] += np.log10((level.n[at[hit]] - DISCOUNT) / total[hit])
        escapes = some & ~here
        log[escapes] += np.log10(DISCOUNT * kinds[escapes] / total[escapes])
        waits &= ~hit
        covered, excluded = np.where(known, level.covered[context], covered), np.where(known, level.kinds[context], excluded)
    log[waits] -= np.log10(256 - excluded[waits])
    return log


def pack(values: np.ndarray) -> bytes:
    """Values compressed byte plane by byte plane."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T), "zstd", asbytes=True)


def unpack(data: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, "zstd"), np.uint8).reshape(size, n)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def keys_of(row: dict) -> np.ndarray:
    return np.cumsum(unpack(row["keys"], row["size"], np.int64))


def corpus_counts(texts: DataFrame) -> DataFrame:
    """How often each short context and byte, and each word, occurs: kind, key, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, size = ([], []), 0

        def rows() -> Iterator[pa.RecordBatch]:
            for kind, parts in enumerate(kinds):
                key, n = summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))
                yield columns({"kind": np.full(len(key), kind), "key": key, "n": n})

        for batch in batches:
            for _, data, bounds in pieces(batch):
                data = lowered(data)
                kinds[_CELLS].append(summed(trie_cells(data, bounds, SHORT)))
                kinds[_WORDS].append(summed(words(data, bounds)[2].view(np.int64)))
                size += len(data)
                if size >= 4 * CHUNK_BYTES:
                    yield from rows()
                    kinds, size = ([], []), 0
        if size:
            yield from rows()

    return texts.mapInArrow(count, "kind long, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _questions(buckets: int, texts: pa.Table) -> pa.Table:
    """What a chunk of texts knows and asks: packed counts and questions for each bucket."""
    cells, asked = [], []
    for batch in texts.combine_chunks().to_batches():
        for part, data, bounds in pieces(batch):
            data, size = lowered(data), np.diff(bounds)
            held = part.column("held_out").to_numpy(zero_copy_only=False)
            _, _, word, first = words(data, bounds)
            cells.append(summed(trie_cells(data, bounds, ORDER) << 1 | np.repeat(held, size)))
            # A word's lowest bit gives way to whether the text is held out; the bit joins the count.
            word, at = np.unique(word.view(np.int64), return_inverse=True)
            asked.append((word, np.bincount(at, ~np.repeat(held, np.diff(first)), len(word)).astype(np.int64)))
    key, n = summed(*(np.concatenate(x) for x in zip(*cells, strict=True)))
    cell, n = summed(key >> 1, np.where(key & 1, 0, n))
    ending = (cell >> 8) & ((1 << 8 * (SHORT + 1)) - 1)
    word, count = summed(*(np.concatenate(x) for x in zip(*asked, strict=True)))
    rows = []
    for kind, key, n, bucket in ((_CELLS, cell, n, ending * 0x9E3779B1 % buckets), (_WORDS, word, count, word % buckets)):
        order = np.argsort(bucket, kind="stable")
        key, n, bucket = key[order], n[order], bucket[order]
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        for own, k, m in zip(bucket[np.r_[0, cuts]] if len(bucket) else [], np.split(key, cuts), np.split(n, cuts), strict=False):
            step = np.diff(k, prepend=0)
            rows.append((2 * int(own) + kind, _QUESTIONS, len(k), pack(step), None))
            if (learnt := m > 0).any():
                rows.append((2 * int(own) + kind, _COUNTS, int(learnt.sum()), pack(np.diff(k[learnt], prepend=0)), pack(m[learnt])))
    bucket, phase, size, keys, counts = zip(*rows, strict=True)
    return pa.table({"chunk": pa.array([texts["chunk"][0].as_py()] * len(rows), pa.int64()), "bucket": pa.array(bucket, pa.int64()), "phase": pa.array(phase, pa.int32()),
                     "size": pa.array(size, pa.int64()), "keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary())})


def _answers(short: list[Level], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers to sorted packs: a bucket's counts come first and are added up; then each chunk's questions are answered."""
    bucket, waiting, held, levels, table = None, [], 0, None, None

    def merged() -> tuple[np.ndarray, np.ndarray]:
        return summed(*(np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*waiting, strict=True) if waiting else ((), ()))))

    for batch in batches:
        for row in batch.to_pylist():
            if row["bucket"] != bucket:
                bucket, waiting, held, table = row["bucket"], [], 0, None
            key = keys_of(row)
            if row["phase"] == _COUNTS:
                waiting.append((key, unpack(row["counts"], row["size"], np.int64)))
                held += len(key)
                if held > 4 * len(waiting[0][0]) + CHUNK_BYTES // 8:
                    waiting = [merged()]
                    held = len(waiting[0][0])
                continue
            if table is None:
                table, waiting = merged(), []
                levels = short
                while bucket % 2 == _CELLS and len(levels) <= ORDER:
                    levels = add_level(levels, *table)
            if bucket % 2 == _CELLS:
                answer = partial_matching(key, levels).astype(np.float32)
            else:
                at, known = found(table[0], key)
                answer = np.where(known, table[1][at], 0) if len(table[0]) else np.zeros(len(key), np.int64)
            yield columns({"chunk": np.array([row["chunk"]]), "kind": np.array([bucket % 2]), "size": np.array([len(key)]), "keys": pa.array([row["keys"]], pa.binary()), "answers": pa.array([pack(answer)], pa.binary())})


def _scores(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Sums over a chunk's texts of what was answered about their bytes and words."""
    told = {_CELLS: [(np.zeros(0, np.int64), np.zeros(0, np.float32))], _WORDS: [(np.zeros(0, np.int64), np.zeros(0, np.int64))]}
    for row in answers.to_pylist():
        told[row["kind"]].append((keys_of(row), unpack(row["answers"], row["size"], (np.float32, np.int64)[row["kind"]])))
    sorted_ = []
    for kind in (_CELLS, _WORDS):
        key, value = (np.concatenate(x) for x in zip(*told[kind], strict=True))
        order = np.argsort(key)
        sorted_.append((key[order], value[order]))
    (cells, logs), (known, counts) = sorted_
    out = []
    for batch in texts.combine_chunks().to_batches():
        for part, data, bounds in pieces(batch):
            data = lowered(data)
            cell, text = trie_cells(data, bounds, ORDER), np.repeat(np.arange(len(part)), np.diff(bounds))
            order = np.argsort(cell)
            cell = cell[order]
            new = np.r_[True, cell[1:] != cell[:-1]]
            each = logs[np.searchsorted(cells, cell[new])].astype(np.float64)[np.cumsum(new) - 1]
            _, _, word, first = words(data, bounds)
            n = counts[np.searchsorted(known, word.view(np.int64))]
            owner = np.repeat(np.arange(len(part)), np.diff(first))
            out.append(columns({
                "id": part.column("id"), "held_out": part.column("held_out"), "n_tokens": np.diff(first) + 1, "n_known": np.bincount(owner, n > 0, len(part)).astype(np.int64),
                "logs": np.bincount(owner, np.log10(n + 1.0), len(part)), "score": np.bincount(text[order], each, len(part))}))
    return pa.Table.from_batches(out)


def score_texts(documents: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's log10 probability under two models learnt from all documents that aren't held out.

    Texts are lower-cased (A-Z). `score` is the byte model's, for the text and its
    end; `base_score` adds up the smoothed frequencies of words between ASCII white
    space and of one end token. Also returned: id, held_out, n_tokens, n_known
    (tokens that occur in training) and train_tokens. Null counts as an empty text,
    null held_out as false. Rows that repeat are scored alike and each counted. Words
    are compared by 64-bit hashes. A text of many times CHUNK_BYTES is scored in one
    piece and takes about 60 bytes of memory for each of its own.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    spark = documents.sparkSession
    docs = documents.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.xxhash64(F.col(id_column).cast("string"), text_column).alias("row"), F.col(text_column).alias("text"))
    size, texts = docs.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0)), F.count_if(~F.col("held_out"))).first()
    chunks = max(2 * spark.sparkContext.defaultParallelism, size // CHUNK_BYTES + 1)

    counted = corpus_counts(docs.where(~F.col("held_out")).select("text")).checkpoint()
    tokens, kinds = counted.where(F.col("kind") == _WORDS).agg(F.coalesce(F.sum("n"), F.lit(0)) + texts, F.count("*")).first()
    # Every text ends in a token of its own, so it is one more kind of token where there are texts.
    floor = float(np.log10(tokens + kinds + (texts > 0) + 1))
    cells = counted.where(F.col("kind") == _CELLS).select("key", "n").toArrow()
    short = []
    for _ in range(SHORT + 1):
        short = add_level(short, cells["key"].to_numpy(), cells["n"].to_numpy())

    # The same columns both times, so that texts are shuffled once.
    dealt = docs.withColumn("chunk", F.pmod("row", F.lit(chunks))).select("chunk", "id", "held_out", "text").groupBy("chunk")
    asked = dealt.applyInArrow(lambda table: _questions(chunks, table), "chunk long, bucket long, phase int, size long, keys binary, counts binary")
    answers = (asked.repartition("bucket").sortWithinPartitions("bucket", "phase")
               .mapInArrow(lambda batches: _answers(short, batches), "chunk long, kind long, size long, keys binary, answers binary"))
    scored = dealt.cogroup(answers.groupBy("chunk")).applyInArrow(_scores, f"id {id_type}, held_out boolean, n_tokens long, n_known long, logs double, score double")
    return scored.select(
        F.col("id").alias(id_column), "held_out", "n_tokens", (F.col("n_known") + int(texts > 0)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(texts + 1)) - F.col("n_tokens") * floor).alias("base_score"), "score")


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document, learnt from six sevenths of them."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
