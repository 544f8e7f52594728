"""Framed messages: every decode outcome, SQL deserialize, registry handling."""

import json

import pytest
from pyspark.sql import functions as F

from streamtables.functions import avro
from streamtables.operators.framed import (BARE, MALFORMED, NOT_FRAMED, NULL, RECORD, UNKNOWN_ID,
                                           decode_framed, deserializer, register_deserialize)
from streamtables.sources.registry import Registry

V1 = {"type": "record", "name": "c", "fields": [
    {"name": "id", "type": "int"}, {"name": "name", "type": "string"},
    {"name": "count", "type": "int"}, {"name": "modified", "type": "long"}]}
V2 = {"type": "record", "name": "c", "fields": [
    {"name": "id", "type": ["null", "string"]}, {"name": "name", "type": ["null", "string"]},
    {"name": "count", "type": ["int", "null"]}, {"name": "modified", "type": "long"},
    {"name": "zone", "type": ["null", "string"]}]}
OTHER = {"type": "record", "name": "a", "fields": [{"name": "actor", "type": "string"}]}


@pytest.fixture(scope="module")
def registry():
    return Registry({21: json.dumps(V1), 24: json.dumps(V2), 11: '"string"',
                     31: json.dumps(OTHER)},
                    {21: ("c-value", 1), 24: ("c-value", 2), 11: ("c-key", 1),
                     31: ("a-value", 1)})


def framed(sid, body_hex):
    return bytes([0]) + sid.to_bytes(4, "big") + bytes.fromhex(body_hex)


# Made-up messages covering every outcome of decoding.
MESSAGES = [
    framed(21, "0e0c6e616d6573315080a0abfef962"),        # v1: id 7
    framed(24, "020630303702026100060200"),              # v2: id "007", count 3, zone null
    None,                                                 # tombstone
    bytes.fromhex("0100000015") + b"x",                  # wrong first byte
    b'{"id": 1}',                                         # plain JSON text
    framed(99, "00"),                                     # unknown schema id
    framed(21, "0e0c6e616d6573"),                         # cut off
    framed(11, "0e6865617274"),                           # bare string "heart" (7 bytes claimed)
    framed(11, "0a6865617274"),                           # bare string "heart"
    framed(31, "0261"),                                   # record of another subject
    b"\x00\x00",                                          # shorter than five bytes
]


def test_decode_outcomes(spark, registry):
    df = spark.createDataFrame([(m,) for m in MESSAGES], "v binary")
    shape = registry.latest_shape("c-value")
    rows = df.select(decode_framed(F.col("v"), registry, shape, with_json=True).alias("d")) \
        .select("d.*").collect()
    assert [r.status for r in rows] == [RECORD, RECORD, NULL, NOT_FRAMED, NOT_FRAMED, UNKNOWN_ID,
                                        MALFORMED, MALFORMED, BARE, RECORD, NOT_FRAMED]
    assert rows[0].value.asDict() == {"id": "7", "name": "names1", "count": 40,
                                      "modified": 1700000000000, "zone": None}
    assert rows[1].value.asDict() == {"id": "007", "name": "a", "count": 3, "modified": 1,
                                      "zone": None}
    assert json.loads(rows[0].json) == {"id": 7, "name": "names1", "count": 40,
                                        "modified": 1700000000000}
    assert list(json.loads(rows[1].json)) == ["id", "name", "count", "modified", "zone"]
    assert rows[8].json == "heart"
    assert rows[9].value.asDict() == {k: None for k in shape.names}
    assert [r.schema_id for r in rows][:3] == [21, 24, None]


def test_deserialize_in_sql_null_and_fail_modes(spark, registry):
    df = spark.createDataFrame([(m,) for m in MESSAGES], "v binary")
    df.createOrReplaceTempView("framed_messages")
    register_deserialize(spark, registry, "deserialize_test", mode="null")
    got = [r[0] for r in spark.sql("SELECT deserialize_test(v) FROM framed_messages").collect()]
    assert got[2] is None and got[3] is None and got[8] == "heart"
    assert json.loads(got[1])["id"] == "007"
    failing = deserializer(registry, mode="fail")
    with pytest.raises(Exception):
        df.select(failing(F.col("v"))).collect()


def test_registry_latest_and_int_writers(registry):
    assert registry.latest("c-value")[0] == 24
    assert registry.ids_where_field_is("id", "int") == [21]
    with pytest.raises(KeyError):
        registry.latest("missing")


def test_frame_then_decode(spark, registry):
    df = spark.createDataFrame([(5, "n", 1, 2)], "id int, name string, count int, modified long")
    value = avro.frame(21, avro.encode(F.struct(*df.columns), V1))
    out = df.select(decode_framed(value, registry, registry.latest_shape("c-value"))
                    .alias("d")).first().d
    assert out.schema_id == 21 and out.value.id == "5"


def test_unsupported_writer_schema_is_an_outcome(spark):
    broken = json.dumps({"type": "array", "items": "never.defined"})
    reg = Registry({21: json.dumps(V1), 50: broken}, {21: ("c-value", 1), 50: ("e", 1)})
    messages = [(framed(50, "00"),), (framed(21, "020c6e616d6573315080a0abfef962"),)]
    df = spark.createDataFrame(messages, "v binary")
    rows = df.select(decode_framed(F.col("v"), reg, reg.latest_shape("c-value")).alias("d")) \
        .select("d.*").collect()
    assert [r.status for r in rows] == ["unsupported schema", RECORD]


def test_schemas_registered_mid_stream_decode_from_the_next_batch(spark, tmp_path):
    import datetime
    from streamtables.plans.counters import handle_and_commit
    from streamtables.sources.topic import ENVELOPE_SCHEMA, TopicSource
    registry_path = str(tmp_path / "registry")
    schema_rows = [(11, "c-key", 1, '"string"'), (21, "c-value", 1, json.dumps(V1))]
    registry_schema = "schema_id int, subject string, version int, schema string"
    spark.createDataFrame(schema_rows, registry_schema).write.parquet(f"{registry_path}/a")

    def message(offset, sid):
        return (None, framed(sid, "020c6e616d6573315080a0abfef962"), "c", 0, offset,
                datetime.datetime(2026, 3, 2), 0)

    topic = tmp_path / "topic"
    spark.createDataFrame([message(0, 21), message(1, 77)], ENVELOPE_SCHEMA) \
        .write.parquet(str(topic / "first"))
    source = TopicSource("c", path=str(topic))

    def current():
        return Registry.from_table(spark.read.option("recursiveFileLookup", "true")
                                   .parquet(registry_path))

    work = str(tmp_path / "work")
    subjects = {"value_subject": "c-value", "key_subject": "c-key"}
    handle_and_commit(spark, source, current(), work, registry_each_batch=current, **subjects)
    spark.createDataFrame([(77, "c-value", 2, json.dumps(V1))], registry_schema) \
        .write.parquet(f"{registry_path}/b")
    spark.createDataFrame([message(2, 77)], ENVELOPE_SCHEMA).write.parquet(str(topic / "second"))
    handle_and_commit(spark, source, current(), work, registry_each_batch=current, **subjects)
    handled = {r.offset: r.value for r in spark.read.parquet(f"{work}/handled").collect()}
    assert handled[0] is not None and handled[1] is None and handled[2] is not None
