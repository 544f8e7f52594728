"""Verdicts on addresses against plain Python, on made-up addresses."""

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

from streamtables.llm.url_filter import ORDER, PRIOR, judge_urls, set_apart

RULES = (("allow", "com/"), ("block", "net/"))
SCHEMA = "page_id long, url string, score string, label int, n int, text string"


def addresses(seed: int, many: int) -> list[str]:
    """Addresses that rules allow or block, and open ones that look like either."""
    draw = random.Random(seed)
    path = {"com": ["guide", "essay", "lesson"], "net": ["casino", "bonus", "win"]}
    out = []
    for _ in range(many):
        side = draw.choice(["com", "net"])
        end = draw.choice([side, "org"])
        out.append(f"https://{draw.choice('abc')}.{end}/" + "/".join(draw.choice(path[side]) for _ in range(draw.randint(1, 4))))
    return out


def plain_score(learnt: dict[bool, list[str]], text: str) -> float:
    """Mean log ratio over the bytes of an address and its end, counted one by one."""
    chance = {}
    for side, examples in learnt.items():
        counts = collections.Counter()
        for data in [b"\xfe" * ORDER + t.encode() + b"\xff" for t in examples]:
            for i in range(ORDER, len(data)):
                for k in range(ORDER + 1):
                    counts[data[i - k : i], data[i]] += 1
                    counts[data[i - k : i]] += 1
        data, each = b"\xfe" * ORDER + text.encode() + b"\xff", []
        for i in range(ORDER, len(data)):
            p = 1 / 256
            for k in range(ORDER + 1):
                p = (counts[data[i - k : i], data[i]] + PRIOR * p) / (counts[data[i - k : i]] + PRIOR)
            each.append(math.log(p))
        chance[side] = sum(each) / len(each)
    return chance[True] - chance[False]


def test_scores_equal_those_of_plain_counts(spark):
    urls = [*addresses(1, 200), None, "", "no address", "https://x.org/" + "long/" * 3000]
    rows = [(i, u, "old", 1, 2, "x") for i, u in enumerate(urls)]
    pages = spark.createDataFrame([*rows, rows[0], rows[0]], SCHEMA).repartition(3)
    got = judge_urls(pages, RULES).withColumn("apart", set_apart(F.col("host"), F.col("path"))).collect()
    assert len(got) == len(rows) + 2
    learnt = {side: [r.host + r.path for r in got if r.rule == rule and not r.apart] for side, rule in ((True, "com/"), (False, "net/"))}
    known = {}
    for r in got:
        if r.rule is None:
            text = r.host + r.path
            known[text] = known.get(text) or plain_score(learnt, text)
            assert r.score == pytest.approx(known[text])
        else:
            assert r.score is None and r.verdict == ("allow" if r.rule == "com/" else "block")
    like = {u: any(w in u for w in ("guide", "essay", "lesson")) for u in urls[:200] if ".org/" in u}
    assert all((r.verdict == "allow") == like[r.url] for r in got if r.url in like)


def test_no_examples_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "https://a.org/x", None, None, None, None), (2, None, None, None, None, None)], SCHEMA)
    assert {(r.page_id, r.score, r.verdict) for r in judge_urls(pages, RULES).collect()} == {(1, 0.0, "allow"), (2, 0.0, "allow")}
    assert judge_urls(pages.limit(0), RULES).count() == 0
