"""Messages framed with a schema id: a zero byte, a 4-byte big-endian id, an Avro body.

Each message is decoded with its own writer schema, looked up by id in the
registry, and then shaped to the reader's type (usually the latest schema of
the topic's subject): fields are matched by exact name, missing ones are null
and an int read into a text field becomes its decimal text. Messages that
cannot be decoded are marked with a status instead of stopping the job, so
callers can route them to a quarantine output or fail, as they choose.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType, StructField, StructType

from streamtables.functions.avro import AvroError, AvroMap, arrow_type, read_value, reader, shaper
from streamtables.sources.registry import Registry

# Outcome of decoding one message.
NULL, RECORD, BARE = "null message", "record", "bare value"
NOT_FRAMED, UNKNOWN_ID, MALFORMED = "not framed", "unknown schema id", "malformed body"
UNSUPPORTED = "unsupported schema"
DECODED = (NULL, RECORD, BARE)


def _as_json(value) -> str:
    if isinstance(value, (bytes, bytearray)):
        return json.dumps(bytes(value).decode("latin-1"), ensure_ascii=False)
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"), default=str)


class _Compiled:
    """Readers (and shapers) per schema id, compiled the first time an id is seen.

    Only schema texts travel with the task; a large registry then costs nothing
    for ids that never occur in the data.
    """

    def __init__(self, schemas: dict[int, str], shape: DataType | None = None):
        self.schemas, self.unsupported = {}, set()
        for sid, text in schemas.items():
            try:
                reader(text)
                self.schemas[sid] = text
            except (AvroError, ValueError, KeyError):
                self.unsupported.add(sid)
        self.shape = shape
        self.readers: dict = {}
        self.shapers: dict = {}

    def reader(self, sid: int):
        read = self.readers.get(sid)
        if read is None and sid in self.schemas:
            read = self.readers[sid] = reader(self.schemas[sid])
        return read

    def shaper(self, sid: int):
        shape_one = self.shapers.get(sid)
        if shape_one is None:
            shape_one = self.shapers[sid] = shaper(self.schemas[sid], self.shape)
        return shape_one


def decoded_type(shape: DataType) -> StructType:
    """The struct :func:`decode_framed` returns for values shaped to ``shape``."""
    return StructType([StructField("schema_id", IntegerType()),
                       StructField("status", StringType()),
                       StructField("json", StringType()),
                       StructField("value", shape)])


def decode_framed(value: Column, registry: Registry, shape: DataType,
                  with_json: bool = False) -> Column:
    """Decode framed messages: struct<schema_id, status, json, value>.

    ``status`` is one of ``record``, ``bare value`` (e.g. a plain Avro string),
    ``null message``, ``not framed``, ``unknown schema id``, ``unsupported
    schema`` (a registered type this decoder does not read, found when the job
    is planned) or ``malformed body`` (cut off or otherwise not fitting its
    schema). ``value`` is the message shaped to ``shape`` (null unless it
    fits). With ``with_json``, ``json`` is a record as a JSON object in the
    writer's field order, or a bare string as is.
    """
    compiled = _Compiled(registry.schemas, shape)
    out_type = decoded_type(shape)
    value_type = arrow_type(shape)
    outer = [pa.field("schema_id", pa.int32()), pa.field("status", pa.string()),
             pa.field("json", pa.string()), pa.field("value", value_type)]

    def run(values: pa.Array) -> pa.Array:
        # Built column by column: one list per field, assembled by Arrow at the end.
        sids, statuses, texts, shaped = [], [], [], []
        for buf in values.to_pylist():
            sid = status = text = out = None
            if buf is None:
                status = NULL
            elif len(buf) < 5 or buf[0] != 0:
                status = NOT_FRAMED
            else:
                sid = int.from_bytes(buf[1:5], "big", signed=True)
                read = compiled.reader(sid)
                if read is None:
                    status = UNSUPPORTED if sid in compiled.unsupported else UNKNOWN_ID
                else:
                    try:
                        decoded = read_value(read, buf, 5)
                    except AvroError:
                        status = MALFORMED
                    else:
                        record = isinstance(decoded, dict) and not isinstance(decoded, AvroMap)
                        status = RECORD if record else BARE
                        if with_json:
                            text = decoded if isinstance(decoded, str) else _as_json(decoded)
                        out = compiled.shaper(sid)(decoded)
            sids.append(sid)
            statuses.append(status)
            texts.append(text)
            shaped.append(out)
        return pa.StructArray.from_arrays(
            [pa.array(sids, pa.int32()), pa.array(statuses, pa.string()),
             pa.array(texts, pa.string()), pa.array(shaped, type=value_type)], fields=outer)

    return F.arrow_udf(run, out_type)(value)


def deserializer(registry: Registry, mode: str = "null") -> Callable[[Column], Column]:
    """A ``deserialize(binary) -> string`` function for SQL and DataFrames.

    A record becomes JSON text, a bare string passes through and a null message
    stays null. Undecodable messages fail the query in ``fail`` mode and give
    null in ``null`` mode.
    """
    if mode not in ("null", "fail"):
        raise ValueError("mode is 'null' or 'fail'")
    compiled = _Compiled(registry.schemas)

    def run(values: pa.Array) -> pa.Array:
        out = []
        for buf in values.to_pylist():
            if buf is None:
                out.append(None)
                continue
            try:
                if len(buf) < 5 or buf[0] != 0:
                    raise AvroError("message is not framed")
                sid = int.from_bytes(buf[1:5], "big", signed=True)
                read = compiled.reader(sid)
                if read is None:
                    raise AvroError(f"unknown schema id {sid}")
                decoded = read_value(read, buf, 5)
            except AvroError:
                if mode == "fail":
                    raise
                out.append(None)
                continue
            out.append(decoded if isinstance(decoded, str) else _as_json(decoded))
        return pa.array(out, type=pa.string())

    return F.arrow_udf(run, StringType())


def register_deserialize(spark: SparkSession, registry: Registry, name: str = "deserialize",
                         mode: str = "null") -> None:
    """Make the decoder callable from SQL as ``name(binary)``."""
    spark.udf.register(name, deserializer(registry, mode))
