"""Avro bytes: golden vectors, the Java writer, round trips and damaged input."""

import json

import pytest
from pyspark.sql import functions as F

from streamtables.functions import avro

# Counter record, all fields required.
F6 = {"type": "record", "name": "r", "fields": [
    {"name": "id", "type": "int"}, {"name": "name", "type": "string"},
    {"name": "count", "type": "int"}, {"name": "modified", "type": "long"}]}
# Counter record with null-first unions.
F7 = {"type": "record", "name": "r", "fields": [
    {"name": "id", "type": ["null", "string"]}, {"name": "name", "type": ["null", "string"]},
    {"name": "count", "type": ["null", "int"]}, {"name": "modified", "type": "long"}]}
# Short counter record with a null-last union.
F8 = {"type": "record", "name": "r", "fields": [
    {"name": "id", "type": "string"}, {"name": "name", "type": "string"},
    {"name": "count", "type": ["int", "null"]}]}

GOLDEN = [
    (F6, (1, "names1", 40, 1700000000000), "id int, name string, count int, modified long",
     "020c6e616d6573315080a0abfef962"),
    (F6, (-1, "é", 64, 0), "id int, name string, count int, modified long", "0104c3a9800100"),
    (F7, (None, "a", 3, 0), "id string, name string, count int, modified long", "00020261020600"),
    (F8, ("1", "a", 3), "id string, name string, count int", "023102610006"),
    (F8, ("1", "a", None), "id string, name string, count int", "0231026102"),
]


@pytest.mark.parametrize("schema,row,ddl,hexed", GOLDEN)
def test_golden_bytes_and_back(spark, schema, row, ddl, hexed):
    df = spark.createDataFrame([row], ddl)
    enc = avro.encode(F.struct(*df.columns), schema)
    out = df.select(F.lower(F.hex(enc)).alias("h"), avro.decode(enc, schema).alias("back")).first()
    assert out.h == hexed
    assert tuple(out.back) == row


def test_varint_extremes(spark):
    values = [0, -1, 1, 63, -64, 64, 2**31 - 1, -2**31, 2**63 - 1, -2**63]
    df = spark.createDataFrame([(v,) for v in values], "n long")
    got = [r[0] for r in df.select(F.lower(F.hex(avro.varint(F.col("n"))))).collect()]

    def zigzag_varint(n):
        z = (n << 1) ^ (n >> 63)
        z &= (1 << 64) - 1
        out = bytearray()
        while True:
            b = z & 0x7F
            z >>= 7
            out.append(b | (0x80 if z else 0))
            if not z:
                return out.hex()
    assert got == [zigzag_varint(v) for v in values]


def test_cut_off_and_bad_bytes_decode_to_null(spark):
    body = bytes.fromhex("020c6e616d6573315080a0abfef962")
    # Made-up damage: cut-off copies of a valid body, empty bytes and a bad string length.
    rows = [(body,), (body[:-1],), (body[:3],), (b"",), (None,), (bytes.fromhex("02ff"),)]
    df = spark.createDataFrame(rows, "b binary")
    got = [r[0] for r in df.select(avro.decode(F.col("b"), F6)).collect()]
    assert got[0] is not None and all(g is None for g in got[1:])


def test_array_of_records_keeps_duplicates_and_nulls(spark):
    dtype = "array<struct<id:string,name:string>>"
    rows = [([("1", "a"), ("1", "a"), None, (None, None)],), ([],), (None,)]
    df = spark.createDataFrame(rows, f"m {dtype}")
    schema = avro.avro_schema(df.schema["m"].dataType, True, "m")
    back = df.select(avro.decode(avro.encode(F.col("m"), schema), schema).alias("m")).collect()
    assert [r.m for r in back] == [r[0] for r in df.collect()]


def test_derived_schema_puts_null_second():
    from pyspark.sql.types import StringType, StructField, StructType
    schema = avro.avro_schema(StructType([StructField("a", StringType(), True)]))
    assert schema["fields"][0]["type"] == ["string", "null"]


def test_frame_schema_id(spark):
    rows = [(bytes.fromhex("0000000102") + b"x",), (bytes.fromhex("0100000102") + b"x",),
            (bytes.fromhex("00000001"),), (None,), (bytes.fromhex("00ffffffff"),),
            (bytes.fromhex("0080000000"),)]
    df = spark.createDataFrame(rows, "v binary")
    assert [r[0] for r in df.select(avro.frame_schema_id(F.col("v"))).collect()] == \
        [258, None, None, None, -1, -2**31]


def _container_blocks(data: bytes) -> bytes:
    """The record bytes of an uncompressed Avro container file (all blocks joined)."""
    assert data[:4] == b"Obj\x01"
    pos = 4
    while True:  # file metadata: a map of string to bytes
        count, pos = avro._read_long(data, pos)
        if count == 0:
            break
        if count < 0:
            count = -count
            _, pos = avro._read_long(data, pos)
        for _ in range(count):
            _, pos = avro._read_bytes(data, pos)
            _, pos = avro._read_bytes(data, pos)
    pos += 16
    out = b""
    while pos < len(data):
        _, pos = avro._read_long(data, pos)
        size, pos = avro._read_long(data, pos)
        out += data[pos:pos + size]
        pos += size + 16
    return out


def test_encoder_matches_java_avro_writer(spark, tmp_path):
    """Our bytes equal those of the Apache Avro library Spark writes container files with."""
    rows = [(1, "names1", 40, 1700000000000), (-7, "ünï", -3, -1), (2**31 - 1, "", 0, 2**62)]
    df = spark.createDataFrame(rows, "id int, name string, count int, modified long").coalesce(1)
    path = str(tmp_path / "java")
    (df.write.format("org.apache.spark.sql.avro.AvroFileFormat")
     .option("avroSchema", json.dumps(F6)).option("compression", "uncompressed").save(path))
    files = sorted(p for p in (tmp_path / "java").iterdir() if p.suffix == ".avro")
    java_bytes = b"".join(_container_blocks(p.read_bytes()) for p in files)
    ours = df.select(avro.encode(F.struct(*df.columns), F6).alias("b")).collect()
    assert b"".join(bytes(r.b) for r in ours) == java_bytes


def test_decoder_reads_java_written_records(spark, tmp_path):
    """Records written by the Apache Avro library decode to the rows that were written."""
    rows = [(3, "x", None, 5), (-9, "ÿ", 12, -5)]
    df = spark.createDataFrame(rows, "id int, name string, count int, modified long").coalesce(1)
    schema = {"type": "record", "name": "r", "fields": [
        {"name": "id", "type": "int"}, {"name": "name", "type": "string"},
        {"name": "count", "type": ["null", "int"]}, {"name": "modified", "type": "long"}]}
    path = tmp_path / "java"
    (df.write.format("org.apache.spark.sql.avro.AvroFileFormat")
     .option("avroSchema", json.dumps(schema)).option("compression", "uncompressed")
     .save(str(path)))
    data = b"".join(_container_blocks(p.read_bytes())
                    for p in sorted(path.iterdir()) if p.suffix == ".avro")
    read = avro.reader(schema)
    pos, got = 0, []
    while pos < len(data):
        value, pos = read(data, pos)
        got.append(tuple(value.values()))
    assert got == rows


def test_flat_fast_path_equals_general_reader():
    import random
    schema = {"type": "record", "name": "r", "fields": [
        {"name": "a", "type": ["null", "string"]}, {"name": "b", "type": ["int", "null"]},
        {"name": "c", "type": "long"}, {"name": "d", "type": "boolean"},
        {"name": "e", "type": "double"}, {"name": "f", "type": "bytes"}]}
    fast, general = avro.reader(schema), avro.reader(schema, fast=False)
    assert fast is not general
    rng = random.Random(5)
    valid = bytes.fromhex("0206616263" "00" "06" "01" "00" "000000000000f03f" "0401ff")
    # Made-up inputs: the valid record, cut-off copies and random bytes.
    cases = [valid, valid[:-1], valid[:3], b"", bytes.fromhex("04"), bytes.fromhex("0102")]
    cases += [bytes(rng.randrange(256) for _ in range(rng.randrange(20))) for _ in range(500)]

    def outcome(read, buf):
        try:
            return avro.read_value(read, buf)
        except avro.AvroError:
            return "error"

    for buf in cases:
        assert outcome(fast, buf) == outcome(general, buf), buf.hex()
    assert outcome(fast, valid) == {"a": "abc", "b": 3, "c": -1, "d": False, "e": 1.0,
                                    "f": b"\x01\xff"}


def test_floats_and_doubles_match_the_java_writer(spark, tmp_path):
    rows = [(1.5, 0.1, -2.25), (float("inf"), -0.0, 3.4e38), (1e-300, 123456.789, None)]
    df = spark.createDataFrame(rows, "d double, e double, f float").coalesce(1)
    schema = {"type": "record", "name": "r", "fields": [
        {"name": "d", "type": "double"}, {"name": "e", "type": "double"},
        {"name": "f", "type": ["null", "float"]}]}
    path = tmp_path / "java"
    (df.write.format("org.apache.spark.sql.avro.AvroFileFormat")
     .option("avroSchema", json.dumps(schema)).option("compression", "uncompressed")
     .save(str(path)))
    java_bytes = b"".join(_container_blocks(p.read_bytes())
                          for p in sorted(path.iterdir()) if p.suffix == ".avro")
    ours = df.select(avro.encode(F.struct(*df.columns), schema).alias("b")).collect()
    assert b"".join(bytes(r.b) for r in ours) == java_bytes
    back = df.select(avro.decode(avro.encode(F.struct(*df.columns), schema), schema).alias("r"))
    assert [tuple(r.r) for r in back.collect()] == [tuple(r) for r in df.collect()]
