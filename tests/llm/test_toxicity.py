"""Toxicity where only pairs of terms tell, on made-up words."""

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtables.llm.toxicity import fit_toxicity, score_toxicity, terms_that_tell_together


@pytest.mark.parametrize("toxic", [lambda a, b: a != b, lambda a, b: a == b, lambda a, b: a and b])
def test_pairs_whose_terms_tell_nothing_alone(spark, toxic):
    draw = random.Random(2)
    rows = []
    for i in range(600):
        a, b = draw.random() < 0.5, draw.random() < 0.5
        words = [draw.choice(["sun", "moon", "tree", "sea"]) + draw.choice("abcdef") for _ in range(20)] + ["zorg"] * a + ["blip"] * b
        rows.append((i, " ".join(draw.sample(words, len(words))), int(toxic(a, b))))
    docs = spark.createDataFrame([*rows, (900, "zorg " * 50_000, None)], "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    scored = docs.withColumn("score", score_toxicity(F.col("text"), model)).where("doc_id >= 400").collect()
    assert all((r.score >= 0.7) == (r.toxic == 1) for r in scored if r.doc_id < 900)
    assert (scored[-1].score >= 0.7) == toxic(True, False)


def test_terms_that_tell_alone_or_not_at_all_make_no_pairs():
    draw = np.random.default_rng(3)
    labels = draw.integers(0, 2, 500).astype(float)
    terms = [np.flatnonzero(np.r_[y, draw.random(30) < 0.4]) for y in labels]
    assert len(terms_that_tell_together(terms, labels)) == 0
    assert len(terms_that_tell_together([], np.zeros(0))) == 0


def test_pairs_among_many_texts_and_terms_take_little_memory():
    draw = np.random.default_rng(4)
    has = draw.random((6000, 1500)) < 0.2
    has[:, [3, 1400]] = draw.random((6000, 2)) < 0.5
    terms = [np.flatnonzero(row).astype(np.int32) for row in has]
    tracemalloc.start()
    try:
        found = terms_that_tell_together(terms, (has[:, 3] != has[:, 1400]).astype(float))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.tolist() == [3, 1400]
    assert peak < 40e6
