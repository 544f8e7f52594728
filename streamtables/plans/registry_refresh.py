"""Decoding a topic while schemas are still being registered."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtables.operators.framed import RECORD, UNKNOWN_ID, decode_framed
from streamtables.plans.changes import COUNTER
from streamtables.sources.registry import Registry
from streamtables.sources.topic import TopicSource
from streamtables.streaming.runner import start

#: Decoded messages as they are stored.
DECODED = ("partition int, offset long, timestamp timestamp, schema_id int, known boolean, "
           "id string, name string, count int, modified long, zone string")


def start_decoding(spark: SparkSession, source: TopicSource, schemas: Callable[[], DataFrame], work: str, trigger: dict | None = None) -> StreamingQuery:
    """Start decoding counter messages, each batch with the schemas registered by the start of its day.

    ``schemas`` gives the registry as it stands: schema_id, subject, version, schema
    and registered_at, null for those that were always there. It is called for every
    batch, so a new schema counts from the next day's batch on, without a restart.
    Messages that can't be decoded are stored with null fields, and go to
    ``work``/quarantine with a reason; a schema that comes later doesn't bring them back.
    """
    spark.createDataFrame([], DECODED).write.mode("ignore").parquet(f"{work}/decoded/_batch=-1")

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = batch.agg(F.unix_seconds(F.min("timestamp"))).first()[0]
        if first is None:
            return
        midnight = F.timestamp_seconds(F.lit(first - first % 86400))
        known = Registry.from_table(schemas().where(F.col("registered_at").isNull() | (F.col("registered_at") <= midnight)))
        decoded = batch.select("partition", "offset", "timestamp", decode_framed(F.col("value"), known, COUNTER).alias("v"))
        rows = decoded.select("partition", "offset", "timestamp", "v.schema_id", (F.col("v.schema_id").isNotNull() & (F.col("v.status") != UNKNOWN_ID)).alias("known"),
                              "v.value.*", F.col("v.status").alias("reason")).persist()
        try:
            rows.drop("reason").write.mode("overwrite").parquet(f"{work}/decoded/_batch={batch_id}")
            rows.where(F.col("reason") != RECORD).select("partition", "offset", "timestamp", "schema_id", "reason") \
                .write.mode("overwrite").parquet(f"{work}/quarantine/_batch={batch_id}")
        finally:
            rows.unpersist()

    return start(source.stream(spark), f"{work}/checkpoint", handle, "append", trigger)


def decoded_messages(spark: SparkSession, work: str) -> DataFrame:
    """All messages stored so far."""
    return spark.read.parquet(f"{work}/decoded").drop("_batch")
