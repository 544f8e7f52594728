"""Groups of equal texts against plain Python, ties and large groups included."""

import hashlib
import random

from streamtables.llm.exact_dedup import CHUNK, exact_groups

SPACE = dict.fromkeys(map(ord, " \t\n\x0b\f\r"))


def test_groups_equal_those_of_plain_python(spark):
    draw = random.Random(4)
    base = ["", "ab c", "a b\tc", "ü" * (3 * CHUNK), "the same start " * CHUNK, "the same start " * CHUNK + "x", "水 火"]
    rows = [(i, draw.choice([t, t + " ", t.replace(" ", "\n"), None if not t else t]), "x", 1) for i, t in enumerate(draw.choices(base, k=200))]
    # One text holds most rows, many of the same length: the smallest id stays.
    rows += [(1000 + i, "hot text" if i % 3 else "hot  text", "x", 1) for i in range(600)]
    got = exact_groups(spark.createDataFrame(rows, "doc_id long, text string, parts string, part int").repartition(5)).collect()
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault((text or "").translate(SPACE), []).append((-len(text or ""), i))
    want = {}
    for text, members in groups.items():
        keep = min(members)[1]
        for _, i in members:
            want[i] = (keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest())
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want and len(got) == len(rows)
