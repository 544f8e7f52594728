"""Avro binary encoding and decoding of columns.

Encoding is generated from the Avro schema as ordinary Spark expressions:
numbers become zigzag varints through bit operations, strings their UTF-8 byte
length followed by the bytes, records the concatenation of their fields, and
arrays one block of items followed by a zero count. It runs inside whole-stage
code generation like any other projection.

Decoding walks variable-length data, which built-in expressions cannot do, so a
small reader compiled from the schema runs in an Arrow-batched UDF: values move
between the JVM and Python in columnar batches, never one row at a time.

The decoder reads every Avro type. The encoder writes null, boolean, int, long,
float, double, string, bytes, records, arrays and unions, and rejects others when
it is built. Unions that it writes must hold null and at most one other type, so
the branch follows from nullness.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DataType, DoubleType,
                               FloatType, IntegerType, LongType, MapType, StringType,
                               StructField, StructType)

INT_MIN, INT_MAX = -(1 << 31), (1 << 31) - 1


def parse(schema: str | dict | list) -> Any:
    """An Avro schema as parsed JSON; a bare type name such as ``int`` stays a name."""
    if isinstance(schema, str):
        text = schema.strip()
        return json.loads(text) if text[:1] in '{["' else text
    return schema


def _unwrap(schema: Any) -> Any:
    """``{"type": "string"}`` and similar wrappers of a primitive, as the bare name."""
    if isinstance(schema, dict) and not isinstance(schema["type"], str):
        return schema["type"]
    if isinstance(schema, dict) and schema["type"] in (
            "null", "boolean", "int", "long", "float", "double", "string", "bytes"):
        return schema["type"]
    return schema


_PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "string", "bytes")


def full_names(schema: Any, space: str = "", known: set[str] | None = None) -> Any:
    """The schema with each record, enum and fixed type named in full, also where it is referred to.

    A name without dots lies in its own ``namespace`` or, failing that, in the
    one of the type around it.
    """
    known = set() if known is None else known
    schema = _unwrap(schema)
    if isinstance(schema, list):
        return [full_names(branch, space, known) for branch in schema]
    if isinstance(schema, str):
        inside = f"{space}.{schema}"
        return inside if inside in known and schema not in _PRIMITIVES else schema
    kind, out = schema["type"], dict(schema)
    if kind in ("record", "enum", "fixed"):
        name, outer = schema["name"], schema.get("namespace", space)
        if "." not in name and outer:
            name = f"{outer}.{name}"
        known.add(name)
        out["name"], space = name, name.rpartition(".")[0]
    if kind == "record":
        out["fields"] = [{**f, "type": full_names(f["type"], space, known)} for f in schema["fields"]]
    for part in ("items", "values"):
        if part in schema:
            out[part] = full_names(schema[part], space, known)
    return out if kind in ("record", "enum", "fixed", "array", "map") else full_names(kind, space, known)


# --------------------------------------------------------------------------
# Avro schema <-> Spark type
# --------------------------------------------------------------------------

def spark_type(schema: Any, named: dict[str, Any] | None = None) -> DataType:
    """The Spark type that holds values of an Avro schema (every field nullable)."""
    if named is None:
        named, schema = {}, full_names(parse(schema))
    schema = _unwrap(schema)
    if isinstance(schema, str):
        simple = {"null": StringType(), "boolean": BooleanType(), "int": IntegerType(),
                  "long": LongType(), "float": FloatType(), "double": DoubleType(),
                  "string": StringType(), "bytes": BinaryType()}
        if schema in simple:
            return simple[schema]
        return spark_type(named[schema], named)
    if isinstance(schema, list):
        branches = [b for b in schema if _unwrap(b) != "null"]
        if len(branches) != 1:
            raise ValueError(f"unions of several non-null types are not supported: {schema}")
        return spark_type(branches[0], named)
    kind = schema["type"]
    if kind == "record":
        named[schema["name"]] = schema
        return StructType([StructField(f["name"], spark_type(f["type"], named), True)
                           for f in schema["fields"]])
    if kind == "array":
        return ArrayType(spark_type(schema["items"], named), True)
    if kind == "map":
        return MapType(StringType(), spark_type(schema["values"], named), True)
    if kind in ("enum", "fixed"):
        named[schema["name"]] = schema
        return StringType() if kind == "enum" else BinaryType()
    raise ValueError(f"unsupported Avro type {kind!r}")


def avro_schema(dtype: DataType, nullable: bool = False, name: str = "topLevelRecord",
                namespace: str = "") -> Any:
    """The Avro schema Spark derives for a column type.

    A nullable type becomes the union ``[type, "null"]``; a struct becomes a
    record whose nested records are named after their field path.
    """
    if isinstance(dtype, StructType):
        fields = []
        for f in dtype.fields:
            nested_ns = f"{namespace}.{name}" if namespace else name
            fields.append({"name": f.name,
                           "type": avro_schema(f.dataType, f.nullable, f.name, nested_ns)})
        out: Any = {"type": "record", "name": name, "fields": fields}
        if namespace:
            out["namespace"] = namespace
    elif isinstance(dtype, ArrayType):
        out = {"type": "array", "items": avro_schema(dtype.elementType, dtype.containsNull,
                                                     name, namespace)}
    else:
        simple = {StringType: "string", IntegerType: "int", LongType: "long",
                  BooleanType: "boolean", DoubleType: "double", FloatType: "float",
                  BinaryType: "bytes"}
        if type(dtype) not in simple:
            raise ValueError(f"no Avro type for {dtype.simpleString()}")
        out = simple[type(dtype)]
    return [out, "null"] if nullable else out


# --------------------------------------------------------------------------
# Encoding: Spark expressions
# --------------------------------------------------------------------------

def _empty() -> Column:
    return F.lit(bytearray())


def _byte(value: Column) -> Column:
    """One byte holding ``value`` (0-255), cut from a constant run of all 256 bytes."""
    return F.lit(bytearray(range(256))).substr(value.cast("int") + F.lit(1), F.lit(1))


def varint(number: Column, max_bytes: int = 10) -> Column:
    """The zigzag varint of a number: Avro's encoding of int and long.

    ``max_bytes`` is 10 for longs and 5 for ints and lengths, whose zigzag form
    fits in 32 bits; the smaller bound keeps the generated code small.
    """
    n = number.cast("long")
    z = F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))
    pieces = []
    for k in range(max_bytes):
        rest = F.shiftrightunsigned(z, 7 * k)
        low = rest.bitwiseAND(F.lit(0x7F))
        if k < 9:
            more = F.shiftrightunsigned(z, 7 * (k + 1)) != F.lit(0)
            low = low.bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        byte = _byte(low)
        pieces.append(byte if k == 0 else F.when(rest != F.lit(0), byte).otherwise(_empty()))
    return F.concat(*pieces)


def _little_endian(bits: Column, size: int) -> Column:
    """The ``size`` low bytes of an integer column, least significant first."""
    return F.concat(*[_byte(F.shiftrightunsigned(bits, 8 * k).bitwiseAND(F.lit(0xFF)))
                      for k in range(size)])


def _ieee754(column: Column, kind: str) -> Column:
    """A float or double as Avro writes it: its IEEE 754 bits, little-endian.

    Spark SQL has no bit-level view of a floating-point value, so the JVM's own
    ``Float.floatToRawIntBits`` / ``Double.doubleToRawLongBits`` is called
    through ``reflect``.
    """
    if kind == "float":
        bits = F.reflect(F.lit("java.lang.Float"), F.lit("floatToRawIntBits"),
                         column.cast("float")).cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
        return F.when(column.isNotNull(), _little_endian(bits, 4))
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"),
                     column.cast("double")).cast("long")
    return F.when(column.isNotNull(), _little_endian(bits, 8))


def _length_prefixed(data: Column) -> Column:
    return F.concat(varint(F.octet_length(data), 5), data)


def encoder(schema: Any) -> Callable[[Column], Column]:
    """A function from a column (of the matching Spark type) to its Avro binary."""
    named: dict[str, Any] = {}

    def build(s: Any) -> Callable[[Column], Column]:
        s = _unwrap(s)
        if isinstance(s, str):
            if s == "null":
                return lambda c: _empty()
            if s == "boolean":
                return lambda c: F.when(c, F.lit(bytearray(b"\x01"))).when(
                    ~c, F.lit(bytearray(b"\x00")))
            if s == "int":
                return lambda c: varint(c, 5)
            if s == "long":
                return lambda c: varint(c)
            if s in ("float", "double"):
                return lambda c, kind=s: _ieee754(c, kind)
            if s == "string":
                return lambda c: _length_prefixed(F.encode(c, "UTF-8"))
            if s == "bytes":
                return lambda c: _length_prefixed(c)
            if s in named:
                return build(named[s])
            raise ValueError(f"the encoder does not support Avro type {s!r}")
        if isinstance(s, list):
            nulls = [i for i, b in enumerate(s) if _unwrap(b) == "null"]
            others = [i for i, b in enumerate(s) if _unwrap(b) != "null"]
            if len(others) > 1:
                raise ValueError(f"cannot choose a branch of union {s}")
            if not others:
                return lambda c: varint(F.lit(nulls[0]), 5)
            inner = build(s[others[0]])
            index = others[0]
            if not nulls:
                return lambda c: F.concat(varint(F.lit(index), 5), inner(c))
            return lambda c: F.when(c.isNull(), varint(F.lit(nulls[0]), 5)).otherwise(
                F.concat(varint(F.lit(index), 5), inner(c)))
        kind = s["type"]
        if kind == "record":
            named[s["name"]] = s
            fields = [(f["name"], build(f["type"])) for f in s["fields"]]
            if len({n.lower() for n, _ in fields}) < len(fields):
                # Spark finds fields whatever their case, so names that differ in
                # nothing else are reached by position, through a cast.
                types = spark_type(s, dict(named)).fields
                apart = StructType([StructField(f"f{i}", t.dataType) for i, t in enumerate(types)])
                return lambda c: F.concat(*[enc(c.cast(apart).getField(f"f{i}")) for i, (_, enc) in enumerate(fields)])
            return lambda c: F.concat(*[enc(c.getField(n)) for n, enc in fields]) \
                if fields else _empty()
        if kind == "array":
            item = build(s["items"])
            return lambda c: F.when(F.size(c) == F.lit(0), F.lit(bytearray(b"\x00"))).otherwise(
                F.concat(varint(F.size(c), 5),
                         F.aggregate(F.transform(c, item), _empty(),
                                     lambda acc, x: F.concat(acc, x)),
                         F.lit(bytearray(b"\x00"))))
        raise ValueError(f"the encoder does not support Avro type {kind!r}")

    return build(parse(schema))


def encode(column: Column, schema: Any) -> Column:
    """Avro binary of ``column`` under ``schema`` (null when a required value is null)."""
    return encoder(schema)(column)


# --------------------------------------------------------------------------
# Framing: a zero byte, the 4-byte big-endian schema id, then the Avro body
# --------------------------------------------------------------------------

def frame(schema_id: int, body: Column) -> Column:
    """Prefix an Avro body with the magic byte and a schema id."""
    prefix = bytearray(b"\x00") + schema_id.to_bytes(4, "big", signed=True)
    return F.concat(F.lit(prefix), body)


def frame_schema_id(value: Column) -> Column:
    """The schema id of a framed message; null when unframed or shorter than five bytes."""
    framed = (F.octet_length(value) >= F.lit(5)) & \
        (F.substring(value, 1, 1) == F.lit(bytearray(b"\x00")))
    unsigned = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    signed = F.when(unsigned >= F.lit(1 << 31), unsigned - F.lit(1 << 32)).otherwise(unsigned)
    return F.when(framed, signed.cast("int"))


# --------------------------------------------------------------------------
# Decoding: a reader compiled from the schema, run on Arrow batches
# --------------------------------------------------------------------------

class AvroError(ValueError):
    """Bytes that do not hold a value of the expected schema."""


Reader = Callable[[bytes, int], tuple[Any, int]]


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    if pos >= len(buf):
        raise AvroError("cut off inside a number")
    byte = buf[pos]
    if byte < 0x80:
        return (byte >> 1) ^ -(byte & 1), pos + 1
    acc = byte & 0x7F
    shift = 7
    pos += 1
    while True:
        if pos >= len(buf):
            raise AvroError("cut off inside a number")
        byte = buf[pos]
        pos += 1
        acc |= (byte & 0x7F) << shift
        if byte < 0x80:
            return (acc >> 1) ^ -(acc & 1), pos
        shift += 7
        if shift > 63:
            raise AvroError("number longer than ten bytes")


def _read_int(buf: bytes, pos: int) -> tuple[int, int]:
    value, pos = _read_long(buf, pos)
    if not INT_MIN <= value <= INT_MAX:
        raise AvroError("int out of range")
    return value, pos


def _read_bytes(buf: bytes, pos: int) -> tuple[bytes, int]:
    size, pos = _read_long(buf, pos)
    if size < 0 or pos + size > len(buf):
        raise AvroError("cut off inside a string or bytes")
    return buf[pos:pos + size], pos + size


def _read_string(buf: bytes, pos: int) -> tuple[str, int]:
    data, pos = _read_bytes(buf, pos)
    return data.decode("utf-8", "replace"), pos


class AvroMap(dict):
    """A decoded map, told apart from a record."""


def _fixed_reader(size: int) -> Reader:
    def read(buf: bytes, pos: int) -> tuple[bytes, int]:
        if pos + size > len(buf):
            raise AvroError("cut off inside a fixed value")
        return buf[pos:pos + size], pos + size
    return read


def _enum_reader(symbols: list[str]) -> Reader:
    def read(buf: bytes, pos: int) -> tuple[str, int]:
        index, pos = _read_long(buf, pos)
        if not 0 <= index < len(symbols):
            raise AvroError("enum symbol out of range")
        return symbols[index], pos
    return read


def _map_reader(value: Reader) -> Reader:
    def entry(buf: bytes, pos: int) -> tuple[tuple[str, Any], int]:
        key, pos = _read_string(buf, pos)
        held, pos = value(buf, pos)
        return (key, held), pos

    def read(buf: bytes, pos: int) -> tuple[AvroMap, int]:
        entries, pos = _blocks(buf, pos, entry)
        return AvroMap(entries), pos
    return read


def _float_reader(fmt: str, size: int) -> Reader:
    def read(buf: bytes, pos: int) -> tuple[float, int]:
        if pos + size > len(buf):
            raise AvroError("cut off inside a float")
        return struct.unpack_from(fmt, buf, pos)[0], pos + size
    return read


def _read_boolean(buf: bytes, pos: int) -> tuple[bool, int]:
    if pos >= len(buf):
        raise AvroError("cut off inside a boolean")
    return buf[pos] != 0, pos + 1


def _blocks(buf: bytes, pos: int, item: Callable[[bytes, int], tuple[Any, int]],
            ) -> tuple[list, int]:
    out = []
    while True:
        count, pos = _read_long(buf, pos)
        if count == 0:
            return out, pos
        if count < 0:
            count = -count
            _, pos = _read_long(buf, pos)
        for _ in range(count):
            value, pos = item(buf, pos)
            out.append(value)


_FLAT_KINDS = ("null", "boolean", "int", "long", "float", "double", "string", "bytes")


def _flat_record_reader(schema: Any) -> Reader | None:
    """A single-loop reader for records of primitives and nullable primitives, or None.

    Such records are by far the most common message values; reading them with
    one precomputed plan avoids a function call per field and per union.
    """
    if not (isinstance(schema, dict) and schema.get("type") == "record"):
        return None
    plan = []
    for f in schema["fields"]:
        t = _unwrap(f["type"])
        null_byte = value_byte = None
        if isinstance(t, list):
            kinds = [_unwrap(b) for b in t]
            if len(kinds) != 2 or kinds.count("null") != 1:
                return None
            null_byte = 2 * kinds.index("null")
            value_byte = 2 * (1 - kinds.index("null"))
            t = kinds[1 - kinds.index("null")]
        if not isinstance(t, str) or t not in _FLAT_KINDS:
            return None
        plan.append((f["name"], t, null_byte, value_byte))
    floats = {"float": ("<f", 4), "double": ("<d", 8)}

    def read_flat(buf: bytes, pos: int) -> tuple[dict, int]:
        out = {}
        n = len(buf)
        for name, kind, null_byte, value_byte in plan:
            if null_byte is not None:
                if pos >= n:
                    raise AvroError("cut off inside a union")
                branch = buf[pos]
                pos += 1
                if branch == null_byte:
                    out[name] = None
                    continue
                if branch != value_byte:
                    raise AvroError("union branch out of range")
            if kind == "string" or kind == "bytes":
                size, pos = _read_long(buf, pos)
                end = pos + size
                if size < 0 or end > n:
                    raise AvroError("cut off inside a string or bytes")
                out[name] = buf[pos:end].decode("utf-8", "replace") if kind == "string" \
                    else buf[pos:end]
                pos = end
            elif kind == "long":
                out[name], pos = _read_long(buf, pos)
            elif kind == "int":
                out[name], pos = _read_int(buf, pos)
            elif kind == "boolean":
                out[name], pos = _read_boolean(buf, pos)
            elif kind == "null":
                out[name] = None
            else:
                fmt, size = floats[kind]
                if pos + size > n:
                    raise AvroError("cut off inside a float")
                out[name] = struct.unpack_from(fmt, buf, pos)[0]
                pos += size
        return out, pos

    return read_flat


def reader(schema: Any, fast: bool = True) -> Reader:
    """Compile an Avro schema into ``read(buffer, position) -> (value, next position)``.

    Records become dicts in field order, enums their symbol, fixed types bytes,
    maps dicts (a repeated key keeps its last value) and unions the plain value of
    their branch. Flat records use a single-loop
    reader unless ``fast`` is false.
    """
    flat = _flat_record_reader(_unwrap(parse(schema))) if fast else None
    if flat is not None:
        return flat
    named: dict[str, Reader] = {}

    def build(s: Any) -> Reader:
        s = _unwrap(s)
        if isinstance(s, str):
            simple: dict[str, Reader] = {
                "null": lambda b, p: (None, p), "boolean": _read_boolean,
                "int": _read_int, "long": _read_long, "string": _read_string,
                "bytes": _read_bytes, "float": _float_reader("<f", 4),
                "double": _float_reader("<d", 8)}
            if s in simple:
                return simple[s]
            if s in named:
                return lambda b, p: named[s](b, p)
            raise AvroError(f"unknown Avro type {s!r}")
        if isinstance(s, list):
            branches = [build(b) for b in s]

            def read_union(buf: bytes, pos: int) -> tuple[Any, int]:
                index, pos = _read_long(buf, pos)
                if not 0 <= index < len(branches):
                    raise AvroError("union branch out of range")
                return branches[index](buf, pos)
            return read_union
        kind = s["type"]
        if kind in ("enum", "fixed"):
            read = _enum_reader(s["symbols"]) if kind == "enum" else _fixed_reader(s["size"])
            named[s["name"]] = read
            return read
        if kind == "map":
            return _map_reader(build(s["values"]))
        if kind == "record":
            fields: list[tuple[str, Reader]] = []
            named[s["name"]] = lambda b, p: read_record(b, p)

            def read_record(buf: bytes, pos: int) -> tuple[dict, int]:
                out = {}
                for name, read in fields:
                    out[name], pos = read(buf, pos)
                return out, pos
            fields.extend((f["name"], build(f["type"])) for f in s["fields"])
            return read_record
        if kind == "array":
            item = build(s["items"])
            return lambda b, p: _blocks(b, p, item)
        raise AvroError(f"unsupported Avro type {kind!r}")

    return build(full_names(parse(schema)))


def read_value(read: Reader, buf: bytes, start: int = 0) -> Any:
    """Decode one whole value; raises :class:`AvroError` on malformed or cut-off bytes."""
    try:
        value, _ = read(buf, start)
    except AvroError:
        raise
    except (IndexError, struct.error) as exc:
        raise AvroError(str(exc)) from exc
    return value


def arrow_type(dtype: DataType) -> pa.DataType:
    """The Arrow type Spark exchanges for a Spark type."""
    if isinstance(dtype, StructType):
        return pa.struct([pa.field(f.name, arrow_type(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return pa.list_(arrow_type(dtype.elementType))
    if isinstance(dtype, MapType):
        return pa.map_(arrow_type(dtype.keyType), arrow_type(dtype.valueType))
    simple = {StringType: pa.string(), IntegerType: pa.int32(), LongType: pa.int64(),
              BooleanType: pa.bool_(), DoubleType: pa.float64(), FloatType: pa.float32(),
              BinaryType: pa.binary()}
    return simple[type(dtype)]


def to_spark_value(value: Any, dtype: DataType) -> Any:
    """Fit a decoded value to a Spark type, matching record fields by exact name.

    Missing fields are null; an int or long read into a text field becomes its
    decimal text, and digit-only text read into a number field its value; values
    that do not fit are null.
    """
    if value is None:
        return None
    if isinstance(dtype, StructType):
        if not isinstance(value, dict) or isinstance(value, AvroMap):
            return None
        return {f.name: to_spark_value(value.get(f.name), f.dataType) for f in dtype.fields}
    if isinstance(dtype, ArrayType):
        if not isinstance(value, list):
            return None
        return [to_spark_value(v, dtype.elementType) for v in value]
    if isinstance(dtype, MapType):
        if not isinstance(value, AvroMap):
            return None
        return [(k, to_spark_value(v, dtype.valueType)) for k, v in value.items()]
    if isinstance(dtype, StringType):
        if isinstance(value, bool):
            return "true" if value else "false"
        if isinstance(value, (int, float, str)):
            return str(value)
        return None
    if isinstance(dtype, (IntegerType, LongType)):
        if isinstance(value, bool):
            return None
        if isinstance(value, str):
            text = value.strip()
            if not text.lstrip("-").isdigit() or not text.isascii():
                return None
            value = int(text)
        if not isinstance(value, int):
            return None
        if isinstance(dtype, IntegerType) and not INT_MIN <= value <= INT_MAX:
            return None
        return value
    if isinstance(dtype, (DoubleType, FloatType)):
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) \
            else None
    if isinstance(dtype, BooleanType):
        return value if isinstance(value, bool) else None
    if isinstance(dtype, BinaryType):
        return value if isinstance(value, (bytes, bytearray)) else None
    return None


_SAME = {"string": (StringType,), "int": (IntegerType, LongType), "long": (LongType,),
         "boolean": (BooleanType,), "float": (FloatType, DoubleType), "double": (DoubleType,),
         "bytes": (BinaryType,)}


def _identity(value: Any) -> Any:
    return value


def _int_text(value: Any) -> Any:
    return None if value is None else str(value)


def _converter(writer: Any, target: DataType) -> Callable[[Any], Any]:
    """How to turn values written with ``writer`` into values of ``target``."""
    w = _unwrap(writer)
    if isinstance(w, list):
        branches = [b for b in w if _unwrap(b) != "null"]
        if len(branches) == 1:
            return _converter(branches[0], target)
    if isinstance(w, str) and w in _SAME:
        if isinstance(target, _SAME[w]):
            return _identity
        if w in ("int", "long") and isinstance(target, StringType):
            return _int_text
    return lambda value: to_spark_value(value, target)


def shaper(writer: Any, target: DataType) -> Callable[[Any], Any]:
    """A function fitting values written with ``writer`` to ``target``, planned once.

    Does what :func:`to_spark_value` does, but decides per field up front how
    to convert it, so each value costs a dictionary lookup and at most one call.
    """
    w = _unwrap(parse(writer))
    if not isinstance(target, StructType):
        if isinstance(w, dict) and w.get("type") == "record":
            return lambda value: None
        return _converter(w, target)
    if not (isinstance(w, dict) and w.get("type") == "record"):
        return lambda value: None
    written = {f["name"]: f["type"] for f in w["fields"]}
    plan = [(f.name, _converter(written[f.name], f.dataType) if f.name in written else None)
            for f in target.fields]

    def shape_record(value: Any) -> Any:
        if not isinstance(value, dict):
            return None
        return {name: (conv(value[name]) if conv is not None else None) for name, conv in plan}

    return shape_record


def decode(column: Column, schema: Any, shape: DataType | None = None) -> Column:
    """Decode Avro binary with the writer's ``schema``; null when the bytes do not fit.

    ``shape`` (default: the schema's own Spark type) is the result type; record
    fields are matched to it by exact name.
    """
    read = reader(schema)
    out_type = shape if shape is not None else spark_type(schema)
    pa_type = arrow_type(out_type)

    def run(values: pa.Array) -> pa.Array:
        out = []
        for buf in values.to_pylist():
            if buf is None:
                out.append(None)
                continue
            try:
                out.append(to_spark_value(read_value(read, buf), out_type))
            except AvroError:
                out.append(None)
        return pa.array(out, type=pa_type)

    return F.arrow_udf(run, out_type)(column)
