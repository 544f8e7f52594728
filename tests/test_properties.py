"""Properties of the running aggregates and upserts, on generated input."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plain_python import count, jvm_split
from streamtables.operators.counts import token_counts
from streamtables.sinks.keyed_table import BatchLogTable
from streamtables.sources.lines import LINE_SCHEMA, stored_lines
from streamtables.streaming.runner import run_available

# Pieces of lines: case, tabs, commas, and both composed and decomposed accents.
LINE = st.lists(st.sampled_from(["a", "b", "A", " ", "\t", "\u00e9", "e\u0301", ","]),
                max_size=8).map("".join)
SLOW = settings(max_examples=4, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def _stream_counts(spark, folder, batches, mode):
    for i, lines in enumerate(batches):
        rows = [(x, datetime.datetime(2026, 3, 2, 0, 0, i)) for x in lines]
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/in/b{i}")
    seen = []

    def handle(batch, batch_id):
        seen.append({r.value: r["count"] for r in batch.collect()})

    lines = stored_lines(spark, f"{folder}/in", max_files_per_trigger=1)
    run_available(token_counts(lines), f"{folder}/ck", handle, mode)
    return seen


@SLOW
@given(batches=st.lists(st.lists(LINE, min_size=1, max_size=4), min_size=1, max_size=3))
def test_last_update_equals_complete_and_plain_count(spark, tmp_path_factory, batches):
    folder = str(tmp_path_factory.mktemp("prop"))
    updates = _stream_counts(spark, f"{folder}/u", batches, "update")
    complete = _stream_counts(spark, f"{folder}/c", batches, "complete")
    last = {}
    for changed in updates:
        last.update(changed)
    expected = count(t for lines in batches for x in lines for t in jvm_split(x, " "))
    assert last == complete[-1] == expected


@SLOW
@given(base=st.dictionaries(LINE, st.integers(0, 5), max_size=4),
       batch=st.dictionaries(LINE, st.integers(0, 5), max_size=4))
def test_replaying_an_upsert_changes_nothing(spark, tmp_path_factory, base, batch):
    schema = spark.createDataFrame([], "value string, count long").schema
    target = BatchLogTable(str(tmp_path_factory.mktemp("up")), schema, ["value"]).create(
        spark, spark.createDataFrame(list(base.items()), schema))
    rows = spark.createDataFrame(list(batch.items()), schema)
    target.write_batch(rows, 0)
    once = {r.value: r["count"] for r in target.read(spark).collect()}
    target.write_batch(rows, 0)
    twice = {r.value: r["count"] for r in target.read(spark).collect()}
    assert once == twice == {**base, **batch}


@settings(max_examples=25, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(LINE, min_size=1, max_size=20), sep=st.sampled_from([" ", ","]))
def test_split_matches_the_jvm_rule(spark, lines, sep):
    from streamtables.functions.text import split_tokens
    df = spark.createDataFrame([(x,) for x in lines], "v string")
    got = [r[0] for r in df.select(split_tokens("v", sep)).collect()]
    assert got == [jvm_split(x, sep) for x in lines]


RECORD_SCHEMA = {"type": "record", "name": "r", "fields": [
    {"name": "s", "type": ["null", "string"]}, {"name": "i", "type": "int"},
    {"name": "l", "type": ["long", "null"]}, {"name": "b", "type": "boolean"},
    {"name": "a", "type": {"type": "array", "items": ["null", "string"]}}]}


@settings(max_examples=20, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(
    st.one_of(st.none(), st.text(max_size=12)),
    st.integers(-2**31, 2**31 - 1),
    st.one_of(st.none(), st.integers(-2**63, 2**63 - 1)),
    st.booleans(),
    st.lists(st.one_of(st.none(), st.text(max_size=5)), max_size=4)), min_size=1, max_size=8))
def test_avro_round_trip_of_generated_records(spark, rows):
    from pyspark.sql import functions as F

    from streamtables.functions import avro
    df = spark.createDataFrame(rows, "s string, i int, l long, b boolean, a array<string>")
    encoded = avro.encode(F.struct(*df.columns), RECORD_SCHEMA)
    back = df.select(avro.decode(encoded, RECORD_SCHEMA).alias("r")).collect()
    assert [tuple(r.r) for r in back] == [tuple(r) for r in df.collect()]


OPS = st.sampled_from(["put", "put", "put", "delete_cell", "delete_row", "drop_family"])
ROWS_ = st.sampled_from(["1", "10", "2", "1 "])
FAMILIES = st.sampled_from(["basic", "extend", "Basic"])
QUALIFIERS = st.sampled_from(["name", "age"])


@settings(max_examples=6, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(changes=st.lists(st.tuples(OPS, ROWS_, FAMILIES, QUALIFIERS,
                                  st.one_of(st.none(), st.sampled_from(["v", "", "w"]))),
                        min_size=1, max_size=25))
def test_bulk_replay_equals_a_sequential_replay(spark, changes):
    from plain_python import replay
    from streamtables.operators import cells as C
    snapshot = [("1", "basic", "name", "a", 1), ("2", "extend", "age", "b", 2)]
    log = []
    for i, (op, row, family, qualifier, value) in enumerate(changes):
        seq = 100 + i
        if op == "put":
            log.append((seq, op, row, family, qualifier, value))
        elif op == "delete_cell":
            log.append((seq, op, row, family, qualifier, None))
        elif op == "delete_row":
            log.append((seq, op, row, None, None, None))
        else:
            log.append((seq, op, None, family, None, None))
    cells = spark.createDataFrame(snapshot, C.CELL_SCHEMA)
    mutations = spark.createDataFrame(
        log, "seq long, op string, row_key string, family string, qualifier string, value string")
    got, _ = C.apply_mutations(cells, mutations)
    expected, _ = replay(snapshot, log, {"basic", "extend"})
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(st.tuples(st.integers(-10**7, 10**7), st.sampled_from(["a,b", "b", ","])),
                       min_size=1, max_size=15))
def test_ten_second_slices_match_plain_python(spark, events):
    from streamtables.operators.counts import batch_window_token_counts
    rows = [(datetime.datetime(2026, 3, 2) + datetime.timedelta(milliseconds=ms), text)
            for ms, text in events]
    df = spark.createDataFrame(rows, "timestamp timestamp, value string")
    got = {(r.batch_start, r.word): r["count"]
           for r in batch_window_token_counts(df, "value", "timestamp", "10 seconds", ",")
           .collect()}
    epoch = datetime.datetime(1970, 1, 1)
    expected = count(
        (epoch + datetime.timedelta(seconds=int((ts - epoch).total_seconds() // 10 * 10)), t)
        for ts, text in rows for t in jvm_split(text, ","))
    assert got == expected


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(numbers=st.lists(st.integers(-2**63, 2**63 - 1), min_size=1, max_size=30))
def test_varints_match_the_zigzag_rule(spark, numbers):
    from pyspark.sql import functions as F

    from streamtables.functions import avro

    def zigzag_varint(n):
        z = ((n << 1) ^ (n >> 63)) & ((1 << 64) - 1)
        out = bytearray()
        while True:
            low, z = z & 0x7F, z >> 7
            out.append(low | (0x80 if z else 0))
            if not z:
                return bytes(out)

    df = spark.createDataFrame([(n,) for n in numbers], "n long")
    got = [bytes(r[0]) for r in df.select(avro.varint(F.col("n"))).collect()]
    assert got == [zigzag_varint(n) for n in numbers]
