"""Fill-in-the-middle pieces against plain Python that cuts whole texts."""

import hashlib
import random
import re

import pytest

from streamtables.llm.fill_in_middle import fill_in_middle, round_trips, whole_texts

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def rearrange(i: int | None, text: str | None) -> tuple:
    """Units, form, sizes and rearranged text of one document."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    draw = hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
    h = [int(draw[k : k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts with several scripts, parts of sentinels, repeated rows, a null id and long runs."""
    draw = random.Random(11)
    words = ["ab", "é", "Zz", "<P", ">", "\n", " ", "水", "𝒳", "7", "<", "M>", "S"]
    rows = [(i, "".join(draw.choice(words) for _ in range(draw.randint(0, 90)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "a <M> b"), (None, "no id é"), (203, "x" * 50_000), (204, "é1" * 30_000), (None, None)]
    return [*rows, rows[3], rows[3], rows[8], (rows[8][0], "another text under this id")]


@pytest.mark.parametrize(("units", "batch"), [(4096, 10_000), (3, 7)])
def test_every_document_is_rearranged_and_restored(spark, rows, units, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, form string, place int").repartition(3)
    if units == 3:
        docs = docs.where("doc_id IS NULL OR doc_id < 203")
        rows = [r for r in rows if r[0] not in (203, 204)]
    pieces = fill_in_middle(docs, piece_units=units)
    key = lambda row: tuple(str(x) for x in row)
    want = [(i, *rearrange(i, text), text or "") for i, text in rows]
    got = [tuple(r) for r in round_trips(pieces).collect()]
    assert sorted(got, key=key) == sorted([(*w[:5], sha(w[5]), sha(w[6])) for w in want], key=key)
    assert sorted(map(tuple, whole_texts(pieces).collect()), key=key) == sorted([(w[0], w[2], w[5]) for w in want], key=key)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table(spark):
    assert round_trips(fill_in_middle(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
