"""Text column expressions for line- and field-oriented messages.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, TimestampType


def as_text(col: Column | str) -> Column:
    """Payload bytes (or any value) as text; invalid UTF-8 bytes become U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def split_tokens(col: Column | str, sep: str = " ") -> Column:
    """Split on every occurrence of a one-character separator, as the JVM's ``String.split``.

    Leading and inner empty tokens stay, trailing empty tokens are dropped, a
    line made only of separators gives no token, and an empty line gives one
    empty token. A null line gives null (no tokens once exploded).
    """
    if len(sep) != 1:
        raise ValueError("split_tokens takes a one-character separator")
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.rtrim(c, F.lit(sep))
    return (F.when(c.isNull(), F.lit(None).cast("array<string>"))
            .when((c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, re.escape(sep), -1)))


def explode_tokens(col: Column | str, sep: str = " ") -> Column:
    """One row per token of :func:`split_tokens`; null lines give no rows."""
    return F.explode(split_tokens(col, sep))


def delimited_fields(col: Column | str, sep: str,
                     names: Sequence[str]) -> tuple[list[Column], Column]:
    """Name the first ``len(names)`` fields of a delimited line by position.

    Returns the field columns and a boolean column that is true when the line
    has at least as many fields as names (extra fields are ignored). Fields of a
    short or null line are null; callers decide whether to fail, drop or keep.
    """
    parts = split_tokens(col, sep)
    fields = [F.get(parts, i).alias(name) for i, name in enumerate(names)]
    complete = F.coalesce(F.size(parts) >= F.lit(len(names)), F.lit(False))
    return fields, complete


def field_text(df: DataFrame, name: str) -> Column:
    """A column of ``df`` as it prints inside a text message.

    Binary prints as lower-case hex with no prefix, null prints as ``null``,
    numbers in decimal and timestamps in UTC as ``yyyy-MM-dd HH:mm:ss[.fraction]``
    with trailing zeros of the fraction removed.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, BinaryType):
        text = F.lower(F.hex(c))
    elif isinstance(dtype, TimestampType):
        wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))
        text = wall.cast("string")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("null"))


def bracketed_row(df: DataFrame, names: Sequence[str] | None = None) -> Column:
    """The whole row as one text line ``[a,b,...]``, fields rendered by :func:`field_text`."""
    names = list(names or df.columns)
    return F.concat(F.lit("["), F.concat_ws(",", *[field_text(df, n) for n in names]), F.lit("]"))


def pair_text(df: DataFrame, first: str, second: str) -> Column:
    """Two columns as one ``a:b`` text message, nulls printed as ``null``."""
    return F.concat_ws(":", field_text(df, first), field_text(df, second))
