"""How far a topic's messages can be trusted to be there once each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.sources.tables import read_table


def message_content() -> Column:
    """SHA-256 of a message's key, value and time, by which one that was sent again is known."""
    lengths = F.concat_ws(",", *[F.coalesce(F.octet_length(c), F.lit(-1)) for c in ("key", "value")], F.unix_micros("timestamp"), F.lit(""))
    return F.unhex(F.sha2(F.concat(lengths.cast("binary"), *[F.coalesce(c, F.lit(b"")) for c in ("key", "value")]), 256))


def topic_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition, how many messages were read again, sent again or are missing.

    A message sent again has the key, value and time of an earlier one at an offset of
    its own, so messages beyond the different contents are such. Contents are compared
    by their SHA-256, so no payload is shuffled.
    """
    place = ["topic", "partition"]
    envelopes = read_table(spark, root, "envelopes")
    # Offsets and contents are counted apart, so that each is shuffled once.
    offsets = (envelopes.groupBy(*place, "offset").agg(F.count("*").alias("rows"))
               .groupBy(*place).agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                                    F.count("*").alias("messages"), F.sum("rows").alias("rows")))
    contents = envelopes.select(*place, message_content().alias("content")).distinct().groupBy(*place).agg(F.count("*").alias("contents"))
    counts = offsets.unionByName(contents, allowMissingColumns=True)
    return (counts.groupBy(*place).agg(*[F.max(c).alias(c) for c in counts.columns if c not in place])
            .select(*place, "first_offset", "last_offset", "messages", (F.col("rows") - F.col("messages")).alias("reread"),
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
                    (F.col("messages") - F.col("contents")).alias("resent")))


# The same report for DuckDB, by looking for an earlier message of the same content.
TOPIC_DELIVERY_AUDIT_SQL = """
WITH messages AS (
  SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
         any_value(timestamp) AS timestamp, count(*) AS copies
  FROM envelopes GROUP BY topic, "partition", "offset"),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key, value, timestamp ORDER BY "offset") > 1 AS again
  FROM messages)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       sum(copies)::BIGINT - count(*) AS reread, max("offset") - min("offset") + 1 - count(*) AS missing,
       count(*) FILTER (WHERE again) AS resent
FROM marked GROUP BY topic, "partition"
"""
