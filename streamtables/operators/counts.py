"""Counting tokens and fields of text messages.

Each operator takes batch or streaming input and returns a grouped count; Spark
aggregates partially on each partition before the shuffle, so a hot token costs
one partial row per partition, not one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtables.functions.text import delimited_fields, explode_tokens

SEARCH_FIELDS = ("searchname", "userid", "retorder")


def token_counts(lines: DataFrame, column: str = "value", sep: str = " ",
                 token_name: str = "value") -> DataFrame:
    """Count every token of every line: (token, count)."""
    return (lines.select(explode_tokens(column, sep).alias(token_name))
            .groupBy(token_name).count())


def batch_window_token_counts(lines: DataFrame, column: str, time_column: str,
                              every: str = "10 seconds", sep: str = ",") -> DataFrame:
    """Count tokens within fixed time slices: (batch_start, word, count).

    Slices start at whole multiples of ``every`` since the epoch; nothing is
    carried from one slice to the next, and empty slices give no rows.
    """
    return (lines.select(F.window(time_column, every).start.alias("batch_start"),
                         explode_tokens(column, sep).alias("word"))
            .groupBy("batch_start", "word").count())


def parse_delimited(lines: DataFrame, column: str, sep: str, names: Sequence[str],
                    keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Name the fields of delimited lines; returns (parsed, rejected).

    Parsed rows carry the named text fields plus the ``keep`` columns. Null
    lines and lines with too few fields go to ``rejected`` with a reason,
    instead of stopping the job.
    """
    fields, complete = delimited_fields(F.col(column), sep, names)
    tagged = lines.select(*fields, *[F.col(k) for k in keep],
                          F.col(column).isNull().alias("_null"), complete.alias("_complete"))
    parsed = tagged.where(F.col("_complete")).select(*names, *keep)
    rejected = (tagged.where(~F.col("_complete"))
                .select(*keep, F.when(F.col("_null"), F.lit("null message"))
                        .otherwise(F.lit("too few fields")).alias("reason")))
    return parsed, rejected


def field_counts(parsed: DataFrame, field: str, out_name: str) -> DataFrame:
    """Running count of parsed rows per value of one field: (out_name, count)."""
    return parsed.groupBy(F.col(field).alias(out_name)).count()
