"""Publishing messages to a topic: Kafka, or a folder of Parquet batches.

Messages have a ``value`` and an optional ``key`` (null when absent). In a
folder-backed topic each micro-batch lands in its own sub-folder, so a replayed
batch replaces what it wrote before instead of publishing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "_batch"


@dataclass(frozen=True)
class TopicSink:
    """A topic to publish to: Kafka when ``servers`` is set, else a folder of batches."""

    topic: str
    path: str | None = None
    servers: str | None = None

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish one batch of (key, value) messages; a missing key column means no key."""
        if "key" not in messages.columns:
            messages = messages.withColumn("key", F.lit(None).cast("string"))
        messages = messages.select("key", "value")
        if self.servers is not None:
            (messages.write.format("kafka")
             .option("kafka.bootstrap.servers", self.servers)
             .option("topic", self.topic).save())
            return
        messages.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Everything published to a folder-backed topic, with the batch it came in."""
        return spark.read.parquet(self.path)

    def last_batch(self, spark: SparkSession) -> DataFrame:
        """The messages of the latest batch published to a folder-backed topic."""
        # Listing the files tells the last batch; no file is opened for it, and only its own are read.
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(self.path)
        last = files.agg(F.max(BATCH_COLUMN)).first()[0]
        return self.read(spark).where(F.col(BATCH_COLUMN) == last)

    def last_per_value(self, spark: SparkSession) -> DataFrame:
        """For each distinct value, the key of the last message that carried it."""
        return (self.read(spark).groupBy("value")
                .agg(F.max_by("key", BATCH_COLUMN).alias("key")))
