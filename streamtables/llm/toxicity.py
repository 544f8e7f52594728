"""Score documents for toxicity with a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.buffers import mix, pieces, prefix_hashes, span_hashes

#: Terms are hashed to so many buckets, each with so many factors.
BUCKETS = 1 << 18
FACTORS = 8
#: Bytes at a word's start that are a term of their own, so that its other forms count too.
STEM = 5
#: Terms are counted and compared in blocks of so many texts and terms (a multiple of 8), so that memory holds few of them unpacked.
BLOCK = 512
#: The model is fitted on at most so many labelled documents, chosen by hash.
SAMPLE_ROWS = 10_000


def term_pairs(data: np.ndarray, bounds: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct term buckets: text numbers in order, and buckets. Terms are words of letters, lower-cased, and their stems."""
    upper = (data >= 65) & (data <= 90)
    data = np.where(upper, data + np.uint8(32), data)
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    edges = np.flatnonzero(np.diff(letter.view(np.int8), prepend=0, append=0))
    begin, end = edges[::2], edges[1::2]
    prefix = prefix_hashes(data)
    long = end - begin > STEM
    bucket = mix(np.r_[span_hashes(prefix, begin, end), span_hashes(prefix, begin[long], begin[long] + STEM) + np.uint64(1)]) % np.uint64(BUCKETS)
    text = np.searchsorted(bounds, np.r_[begin, begin[long]], side="right") - 1
    bucket = bucket.astype(np.int64)
    if known is not None:
        text, bucket = text[known[bucket]], bucket[known[bucket]]
    pairs = np.unique(text * BUCKETS + bucket)
    return pairs // BUCKETS, pairs % BUCKETS


def _joined(terms: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int32), *terms])


def _texts_with(terms: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many texts, and how many toxic ones, have each bucket's term."""
    seen, toxic = np.zeros((2, BUCKETS), np.int64)
    for at in range(0, len(terms), BLOCK):
        some = terms[at : at + BLOCK]
        seen += np.bincount(_joined(some), minlength=BUCKETS)
        toxic += np.bincount(_joined([t for t, y in zip(some, labels[at : at + BLOCK], strict=True) if y == 1]), minlength=BUCKETS)
    return seen, toxic


def _surprise(n: np.ndarray, bad: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Chernoff's bound on finding bad of n texts toxic where a share of them is expected, as a negative logarithm."""
    part = np.clip(bad / n, 1e-9, 1 - 1e-9)
    return bad * np.log(part / share) + (n - bad) * np.log((1 - part) / (1 - share))


def terms_that_tell_together(terms: list[np.ndarray], labels: np.ndarray, accidents: float = 0.01) -> np.ndarray:
    """Buckets of terms that tell as a pair what neither tells alone, such as two that are only toxic one without the other.

    Of the texts that have both terms, the share of toxic ones must differ from the
    share among all texts with the one, and from that among all with the other, by so
    much that fewer than `accidents` pairs would do so by chance.
    """
    seen, toxic = _texts_with(terms, labels)
    share = np.clip(toxic / np.maximum(1, seen), 1e-9, 1 - 1e-9)
    least = np.log(max(1, (seen > 1).sum()) ** 2 / accidents)
    # A pair has at most as many toxic texts, and clean ones, as each of its terms; the others can't reach the bound.
    term = np.flatnonzero(np.maximum(toxic * -np.log(share), (seen - toxic) * -np.log(1 - share)) >= least)
    place = np.full(BUCKETS, -1)
    place[term] = np.arange(len(term))
    share, bad, tells = share[term], labels == 1, np.zeros(len(term), bool)
    # One bit for each text and term.
    has = np.zeros((len(terms), -(-len(term) // 8)), np.uint8)
    for at in range(0, len(terms), BLOCK):
        some = terms[at : at + BLOCK]
        text, column = np.repeat(np.arange(len(some)), [len(t) for t in some]), place[_joined(some)]
        part = np.zeros((len(some), len(term)), bool)
        part[text[column >= 0], column[column >= 0]] = True
        has[at : at + BLOCK] = np.packbits(part, axis=1)

    def block(at: int, column: int) -> np.ndarray:
        bits = has[at : at + BLOCK, column // 8 : (column + BLOCK) // 8]
        return np.unpackbits(bits, axis=1, count=min(BLOCK, len(term) - column)).astype(np.float32)

    for i in range(0, len(term), BLOCK):
        for j in range(i, len(term), BLOCK):
            n, toxic = np.zeros((2, len(share[i : i + BLOCK]), len(share[j : j + BLOCK])), np.float32)
            for at in range(0, len(terms), BLOCK):
                left, right, some = block(at, i), block(at, j), bad[at : at + BLOCK]
                n += left.T @ right
                toxic += left[some].T @ right[some]
            one, other = share[i : i + BLOCK, None], share[None, j : j + BLOCK]
            # Never below the bound, and quicker to get.
            above = [(toxic - n * own) ** 2 >= least * own * (1 - own) * np.maximum(n, 1) for own in (one, other)]
            a, b = np.nonzero(above[0] & above[1])
            n, toxic = n[a, b].astype(np.float64), toxic[a, b].astype(np.float64)
            both = np.minimum(_surprise(n, toxic, share[i + a]), _surprise(n, toxic, share[j + b])) >= least
            tells[i + a[both]] = tells[j + b[both]] = True
    return term[tells]


@dataclass
class FactorizationMachine:
    """bias + sum of weights + sum of products of factors over all pairs of a text's terms."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    known: np.ndarray

    def logits(self, texts: int, text: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        v = self.factors[bucket]
        new = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])[: len(text)]
        out = np.full(texts, self.bias)
        if len(text):
            total = np.add.reduceat(v, new)
            own = np.add.reduceat(self.weights[bucket] - 0.5 * (v * v).sum(1), new)
            out[text[new]] += own + 0.5 * (total * total).sum(1)
        return out

    @classmethod
    def fit(cls, terms: list[np.ndarray], labels: np.ndarray, steps: int = 1500, rate: float = 0.2, decay: float = 1e-4, evidence: float = 20.0, seed: int = 7) -> FactorizationMachine:
        """Adaptive gradient steps on the log loss, in batches; both labels weigh the same.

        Only terms are learnt whose chi-squared statistic with the label reaches
        `evidence`, and those that tell together with another: rarer or evenly spread
        ones would only fit the sample's noise.
        """
        random = np.random.default_rng(seed)
        positive = labels.mean() if len(labels) else 0.5
        seen, toxic = _texts_with(terms, labels)
        off = np.maximum(0, np.abs(toxic - seen * positive) - 0.5)
        model = cls(0.0, np.zeros(BUCKETS, np.float32), random.normal(0, 0.01, (BUCKETS, FACTORS)).astype(np.float32), off**2 > evidence * positive * (1 - positive) * seen)
        model.known[terms_that_tell_together(terms, labels)] = True
        model.factors[~model.known] = 0
        if positive in (0, 1) or not len(labels):
            model.bias = {0: -3.0, 1: 3.0}.get(positive, 0.0)
            return model
        balance = np.where(labels == 1, 0.5 / positive, 0.5 / (1 - positive))
        terms = [t[model.known[t]] for t in terms]
        past_w, past_v = np.full(BUCKETS, 1e-2, np.float32), np.full((BUCKETS, FACTORS), 1e-2, np.float32)
        for _ in range(1 + steps * 128 // max(1, len(terms))):
            order = random.permutation(len(terms))
            for at in range(0, len(order), 128):
                some = order[at : at + 128]
                bucket = np.concatenate([terms[i] for i in some])
                size = np.array([len(terms[i]) for i in some])
                text = np.repeat(np.arange(len(some)), size)
                if not len(text):
                    continue
                error = (1 / (1 + np.exp(-np.clip(model.logits(len(some), text, bucket), -30, 30))) - labels[some]) * balance[some]
                total = np.zeros((len(some), FACTORS), np.float32)
                new = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
                total[text[new]] = np.add.reduceat(model.factors[bucket], new)
                by = np.argsort(bucket, kind="stable")
                first = np.flatnonzero(np.r_[True, np.diff(bucket[by]) > 0])
                own = bucket[by][first]
                step = error[text].astype(np.float32)[by]
                grad_w = np.add.reduceat(step, first) / len(some) + decay * model.weights[own]
                grad_v = np.add.reduceat(step[:, None] * (total[text][by] - model.factors[bucket][by]), first) / len(some) + decay * model.factors[own]
                past_w[own] += grad_w**2
                past_v[own] += grad_v**2
                model.weights[own] -= rate * grad_w / np.sqrt(past_w[own])
                model.factors[own] -= 0.1 * rate * grad_v / np.sqrt(past_v[own])
                model.bias -= 0.2 * float(error.mean())
        return model


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit on at most sample_rows labelled documents. Labels and texts that are null aren't learnt from."""
    chosen = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64(F.col("id").cast("string")), "label").limit(sample_rows)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in pieces(batch):
                text, bucket = term_pairs(data, bounds)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)), pa.array(bucket.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), lists], ["id", "label", "terms"])

    texts = documents.where(F.col(text_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = texts.join(F.broadcast(chosen), "id").mapInArrow(terms, f"id {texts.schema['id'].dataType.simpleString()}, label int, terms array<int>").toArrow()
    found = found.sort_by([("id", "ascending"), ("label", "ascending")]).combine_chunks()
    return FactorizationMachine.fit([np.asarray(x.values) for x in found["terms"]], found["label"].to_numpy().astype(np.float64))


def score_toxicity(text: Column, model: FactorizationMachine) -> Column:
    """Score of a text, 0 to 1; null and empty texts get the score of a text without known terms."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        logits = [model.logits(len(part), *term_pairs(data, bounds, model.known)) for part, data, bounds in pieces(pa.RecordBatch.from_arrays([texts], ["text"]))]
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *logits]), -30, 30))))

    return score(text)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(documents, labels.where(~held_out))
    scored = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score_toxicity(F.col("text"), model).alias("score"))
    return scored.select("*", (F.col("score") >= 0.7).cast("int").alias("predicted"))
