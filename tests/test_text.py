"""Text expressions: JVM-style splitting, delimited fields, message rendering, UTF-8 repair."""

import datetime

import pytest
from pyspark.sql import functions as F

from streamtables.functions.text import bracketed_row, delimited_fields, pair_text, split_tokens

SPLITS = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    (" ", []),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("a \n", ["a", "\n"]),
    ("a b\r", ["a", "b\r"]),
    (None, None),
]


def java_split(text, sep):
    """String.split of the JVM with a one-character pattern, written out plainly."""
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return [""] if text == "" else parts


@pytest.mark.parametrize("line,tokens", SPLITS)
def test_split_on_space(spark, line, tokens):
    df = spark.createDataFrame([(line,)], "v string")
    assert df.select(split_tokens("v", " ")).first()[0] == tokens


def test_split_matches_jvm_rule_on_odd_lines(spark):
    lines = ["a,b", ",a", "a,,", ",", ",,", "", "a,b,c,", " , ", "é,ö,", "x"]
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    got = [r[0] for r in df.select(split_tokens("v", ",")).collect()]
    assert got == [java_split(x, ",") for x in lines]


def test_delimited_fields_short_and_extra(spark):
    rows = [("q,u,1,extra",), (",u,1",), ("q,u",), ("q,u,",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    fields, complete = delimited_fields(F.col("v"), ",", ["a", "b", "c"])
    got = [tuple(r) for r in df.select(*fields, complete.alias("ok")).collect()]
    assert got == [("q", "u", "1", True), ("", "u", "1", True), ("q", "u", None, False),
                   ("q", "u", None, False), (None, None, None, False)]


def test_rendered_rows(spark):
    ts = datetime.datetime(2026, 3, 2, 0, 0, 1, 250000)
    df = spark.createDataFrame([(bytearray(b"\x00\xab"), None, "t", 3, 7, ts),
                                (None, bytearray(b"A"), "t", 0, 1, datetime.datetime(2026, 3, 2))],
                               "key binary, value binary, topic string, partition int, "
                               "offset long, timestamp timestamp")
    got = [r[0] for r in df.select(bracketed_row(df)).collect()]
    assert got == ["[00ab,null,t,3,7,2026-03-02 00:00:01.25]",
                   "[null,41,t,0,1,2026-03-02 00:00:00]"]
    pairs = spark.createDataFrame([("w", 2), (None, 1)], "a string, n long")
    assert [r[0] for r in pairs.select(pair_text(pairs, "a", "n")).collect()] == ["w:2", "null:1"]


def test_timestamps_print_in_utc_whatever_the_session_zone(spark):
    ts = datetime.datetime(2026, 3, 2, 23, 30, 0, 120000, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,)], "timestamp timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(bracketed_row(df)).first()[0] == "[2026-03-02 23:30:00.12]"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_invalid_utf8_is_replaced_like_the_standard_decoder(spark):
    import random

    from streamtables.functions.text import as_text
    rng = random.Random(3)
    # Made-up byte strings: cut, overlong, surrogate and out-of-range sequences.
    cases = [b"\xc3", b"\xe2\x82", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"\xc0\xaf",
             b"\xf0\x9f\x98", b"a\xffb", b"\xe0\x80\x80", b"\xf8\x88\x80\x80\x80"]
    pieces = [0x61, 0xC3, 0xA9, 0xE2, 0x82, 0xAC, 0xF0, 0x9F, 0x98, 0x80, 0xFF]
    cases += [bytes(rng.choice(pieces) for _ in range(rng.randrange(1, 10))) for _ in range(500)]
    df = spark.createDataFrame([(c,) for c in cases], "v binary")
    got = [r[0] for r in df.select(as_text(F.col("v"))).collect()]
    assert got == [c.decode("utf-8", "replace") for c in cases]


def test_folder_names_carry_a_rounded_second():
    from streamtables.sources.avro_files import timed_folder
    assert timed_folder("run-", 99.9996) == timed_folder("run-", 100.0)
