"""JSON documents held in a text column: validity and schema inference."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from streamtables.operators.nested import parse_json

# How the type names of a merged VARIANT schema map onto the types Spark's JSON
# reader infers: objects are structs, values seen with several types or only as
# null are text, and non-integral numbers are doubles. A type name is never
# followed by ':', which keeps field names that happen to match out of reach.
_TYPE_NAMES = [
    (re.compile(r"\bOBJECT<"), "STRUCT<"),
    (re.compile(r"\bVARIANT\b(?!`?:)"), "STRING"),
    (re.compile(r"\bVOID\b(?!`?:)"), "STRING"),
    (re.compile(r"\bDECIMAL\(\d+,\s*\d+\)"), "DOUBLE"),
    (re.compile(r"\bFLOAT\b(?!`?:)"), "DOUBLE"),
]

# An object may repeat a key; the last value counts.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def is_json_object(body: Column) -> Column:
    """True when the text is one valid JSON object (strict JSON, not just any value)."""
    return F.coalesce(parse_json(body, "map<string, string>").isNotNull(), F.lit(False))


def spark_json_type(variant_schema: str) -> DataType:
    """The Spark type for a merged VARIANT schema, following JSON inference rules."""
    # Field names in backticks stay as they are.
    parts = re.split(r"(`(?:[^`]|``)*`)", variant_schema)
    for pattern, replacement in _TYPE_NAMES:
        parts[::2] = [pattern.sub(replacement, part) for part in parts[::2]]
    return DataType.fromDDL("".join(parts))


def infer_schema(bodies: DataFrame, column: str) -> StructType:
    """The schema of every JSON object in ``column``, as one distributed aggregate.

    Each document is parsed once; the per-document schemas merge partially on
    every partition and then once more, so only a schema per partition crosses
    the shuffle. Field names are case-sensitive (``firstName`` and
    ``FirstName`` are two fields) and sorted; a field seen as both text and a
    number is text, objects merge their fields and an array's element type is
    the union over all its elements. Documents that are not JSON objects are
    ignored.
    """
    return infer_schema_counting_invalid(bodies, column)[0]


def infer_schema_counting_invalid(bodies: DataFrame, column: str) -> tuple[StructType, int]:
    """:func:`infer_schema` plus the number of bodies that are not JSON objects, in one pass."""
    parsed = F.try_parse_json(F.col(column))
    valid = is_json_object(F.col(column))
    spark = bodies.sparkSession
    before = spark.conf.get(REPEATED_KEYS)
    spark.conf.set(REPEATED_KEYS, "true")
    try:
        merged = bodies.agg(F.schema_of_variant_agg(F.when(valid, parsed)).alias("schema"),
                            F.count_if(~valid).alias("invalid")).first()
    finally:
        spark.conf.set(REPEATED_KEYS, before)
    if merged is None or merged.schema is None:
        return StructType(), int(merged.invalid if merged is not None else 0)
    schema = spark_json_type(merged.schema)
    return (schema if isinstance(schema, StructType) else StructType()), int(merged.invalid)
