"""Straightforward single-process versions of the jobs, for comparing results."""

from __future__ import annotations

import collections
import struct

import pyarrow.parquet as pq


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def jvm_split(text: str, sep: str) -> list[str]:
    """The JVM's String.split with a one-character pattern."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def topic_texts(root: str, topic: str):
    for r in rows(root, "envelopes"):
        if r["topic"] == topic and r["value"] is not None:
            yield r, r["value"].decode("utf-8", "replace")


def replay(snapshot, log, families):
    """Apply a change log one change at a time, in seq order: (cells, rejected seqs).

    Keys compare as text, so a delete naming a null row, family or qualifier
    matches nothing.
    """
    table = {(r, f, q): (v, s) for r, f, q, v, s in snapshot}
    fams = set(families)
    rejected = []
    for seq, op, row, fam, qual, value in sorted(log, key=lambda x: x[0]):
        if op == "put":
            if value is None or fam not in fams:
                rejected.append(seq)
                continue
            cur = table.get((row, fam, qual))
            if cur is None or cur[1] < seq:
                table[(row, fam, qual)] = (value, seq)
        elif None in ((row, fam, qual) if op == "delete_cell" else
                      (row,) if op == "delete_row" else (fam,)):
            continue
        elif op == "delete_cell":
            cur = table.get((row, fam, qual))
            if cur is not None and cur[1] < seq:
                del table[(row, fam, qual)]
        elif op == "delete_row":
            for k in [k for k, v in table.items() if k[0] == row and v[1] < seq]:
                del table[k]
        elif op == "drop_family":
            for k in [k for k, v in table.items() if k[1] == fam and v[1] < seq]:
                del table[k]
            fams.discard(fam)
    cells = sorted(((r, f, q, v, s) for (r, f, q), (v, s) in table.items()), key=repr)
    return cells, sorted(rejected)


def count(items) -> dict:
    return dict(collections.Counter(items))


def _long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = value = 0
    while True:
        byte = buf[pos]
        pos += 1
        value |= (byte & 0x7F) << shift
        shift += 7
        if not byte & 0x80:
            return (value >> 1) ^ -(value & 1), pos
        if shift >= 70:
            raise ValueError("varint too long")


def _value(buf: bytes, pos: int, schema):
    if isinstance(schema, list):
        branch, pos = _long(buf, pos)
        if not 0 <= branch < len(schema):
            raise ValueError("bad branch")
        return _value(buf, pos, schema[branch])
    if isinstance(schema, dict):
        if schema["type"] == "record":
            out = {}
            for field in schema["fields"]:
                out[field["name"]], pos = _value(buf, pos, field["type"])
            return out, pos
        if schema["type"] == "enum":
            index, pos = _long(buf, pos)
            if not 0 <= index < len(schema["symbols"]):
                raise ValueError("bad symbol")
            return schema["symbols"][index], pos
        if schema["type"] == "fixed":
            if pos + schema["size"] > len(buf):
                raise ValueError("cut off")
            return buf[pos:pos + schema["size"]], pos + schema["size"]
        if schema["type"] == "map":
            out = []
            while True:
                size, pos = _long(buf, pos)
                if size == 0:
                    return dict(out), pos
                if size < 0:
                    _, pos = _long(buf, pos)
                for _ in range(abs(size)):
                    key, pos = _value(buf, pos, "string")
                    value, pos = _value(buf, pos, schema["values"])
                    out.append((key, value))
        return _value(buf, pos, schema["type"])
    if schema == "double":
        return struct.unpack_from("<d", buf, pos)[0], pos + 8
    if schema == "null":
        return None, pos
    if schema in ("int", "long"):
        number, pos = _long(buf, pos)
        if schema == "int" and not -2**31 <= number < 2**31:
            raise ValueError("int out of range")
        return number, pos
    if schema == "string":
        size, pos = _long(buf, pos)
        if size < 0 or pos + size > len(buf):
            raise ValueError("cut off")
        return buf[pos:pos + size].decode("utf-8", "replace"), pos + size
    raise ValueError(f"type {schema} not needed here")


def spelled_out(schema, types=None):
    """A schema with each named type written out where it is referred to, for names that are unique without namespace."""
    types = {} if types is None else types
    if isinstance(schema, str):
        return types.get(schema.split(".")[-1], schema)
    if isinstance(schema, list):
        return [spelled_out(s, types) for s in schema]
    out = dict(schema)
    if "fields" in schema:
        out["fields"] = [{**f, "type": spelled_out(f["type"], types)} for f in schema["fields"]]
    elif not isinstance(schema["type"], str):
        return spelled_out(schema["type"], types)
    if "name" in schema:
        types[schema["name"].split(".")[-1]] = out
    return out


def decode_framed(value, schemas: dict):
    """(schema id, outcome, decoded value) of one framed message."""
    if value is None:
        return None, "null message", None
    if len(value) < 5 or value[0] != 0:
        return None, "not framed", None
    sid = int.from_bytes(value[1:5], "big", signed=True)
    if sid not in schemas:
        return sid, "unknown schema id", None
    try:
        decoded, _ = _value(value, 5, schemas[sid])
    except (ValueError, IndexError, struct.error):
        return sid, "malformed body", None
    return sid, "record" if isinstance(decoded, dict) else "bare value", decoded


def json_text_field(value):
    """A JSON value as it lands in a text field: strings as is, anything else as compact JSON."""
    import json
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_object(body):
    """The JSON object in ``body``, or None when it is not valid JSON or not an object."""
    import json
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None
