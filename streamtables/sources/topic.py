"""Message topics: the broker's envelope rows, read in batch or as a stream.

A topic is read either from Kafka (``format="kafka"``) or from a folder of
Parquet files holding envelope rows, one folder per broker dump. Both give the
same columns, so every operator downstream works on either.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from streamtables.sources.avro_files import AVRO_FORMAT_CLASS
from streamtables.sources.tables import ANY_AGE, stream_path, table_path

ENVELOPE_SCHEMA = StructType([
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True),
])

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


@dataclass(frozen=True)
class TopicSource:
    """Where a topic's messages come from.

    ``path`` names a folder of envelope files (Parquet by default, or ORC, JSON
    or Avro through ``file_format``; optionally narrowed by ``file_glob``);
    ``servers`` names Kafka brokers instead. ``options`` pass
    straight to the reader, e.g. ``kafka.group.id`` or ``maxOffsetsPerTrigger``.
    """

    topic: str
    path: str | None = None
    file_glob: str | None = None
    servers: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    # Largest number of dump files, or Kafka offsets, one micro-batch takes, so
    # a large backlog is worked off in bounded batches; ``options`` may override.
    files_per_batch: int = 1000
    offsets_per_batch: int = 10_000_000
    # File format of a dump: parquet, orc, json or avro.
    file_format: str = "parquet"
    # Whether files in subfolders count. Off for a dump partitioned by columns,
    # whose subfolders hold those columns' values.
    nested: bool = True

    @classmethod
    def stored(cls, topic: str, root: str, table: str = "envelopes") -> TopicSource:
        """A topic of a stored envelope table: one file, part files or a partitioned folder."""
        return cls(topic, path=table_path(root, table), nested=False)

    @property
    def is_kafka(self) -> bool:
        """Whether the topic is read from Kafka brokers rather than from files."""
        return self.servers is not None

    def _format(self) -> str:
        """The data source name for the dump's files."""
        if self.file_format == "avro":
            return AVRO_FORMAT_CLASS
        if self.file_format not in ("parquet", "orc", "json"):
            raise ValueError(f"unsupported dump format {self.file_format!r}")
        return self.file_format

    def read(self, spark: SparkSession) -> DataFrame:
        """All messages currently in the topic, as a batch DataFrame."""
        if self.is_kafka:
            reader = (spark.read.format("kafka")
                      .option("kafka.bootstrap.servers", self.servers)
                      .option("subscribe", self.topic)
                      .option("startingOffsets", "earliest"))
            for k, v in self.options.items():
                reader = reader.option(k, v)
            return reader.load().select(*ENVELOPE_COLUMNS)
        reader = (spark.read.schema(ENVELOPE_SCHEMA)
                  .option("recursiveFileLookup", str(self.nested).lower()))
        if self.file_glob:
            reader = reader.option("pathGlobFilter", self.file_glob)
        return (reader.format(self._format()).load(self.path)
                .where(F.col("topic") == self.topic))

    def stream(self, spark: SparkSession, starting: str = "earliest",
               present: DataFrame | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
        """The topic as a streaming DataFrame of envelope rows.

        ``starting`` is ``earliest`` or ``latest`` and, as with Kafka, only
        matters for a query without a checkpoint. For a file-backed topic,
        ``latest`` needs ``present`` (file_path), the files that the topic held at
        the start: their messages are skipped, and all that arrive later count,
        whatever their offsets. :func:`present_files` lists them, and the caller
        keeps the list beside the checkpoint so a restart resumes from the same
        position.
        """
        if self.is_kafka:
            reader = (spark.readStream.format("kafka")
                      .option("kafka.bootstrap.servers", self.servers)
                      .option("subscribe", self.topic)
                      .option("startingOffsets", starting)
                      .option("maxOffsetsPerTrigger", str(self.offsets_per_batch)))
            for k, v in self.options.items():
                reader = reader.option(k, v)
            return reader.load().select(*ENVELOPE_COLUMNS)
        reader = (spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFileAge", ANY_AGE)
                  .option("recursiveFileLookup", str(self.nested).lower()))
        if self.file_glob:
            reader = reader.option("pathGlobFilter", self.file_glob)
        reader = reader.option("maxFilesPerTrigger",
                               str(max_files_per_trigger or self.files_per_batch))
        for k, v in self.options.items():
            reader = reader.option(k, v)
        messages = (reader.format(self._format()).load(stream_path(spark, self.path))
                    .where(F.col("topic") == self.topic))
        if starting == "latest":
            if present is None:
                raise ValueError("a file-backed topic needs its present files to start at latest")
            messages = (messages.select(*ENVELOPE_COLUMNS, "_metadata.file_path")
                        .join(present, "file_path", "left_anti").select(*ENVELOPE_COLUMNS))
        elif starting != "earliest":
            raise ValueError(f"unknown starting position {starting!r}")
        return messages


def present_files(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The files that now hold messages of a file-backed topic: (file_path)."""
    return source.read(spark).select("_metadata.file_path").distinct()


def offsets_in_batch(batch: DataFrame) -> DataFrame:
    """Per topic and partition of a batch: first offset, last offset plus one, row count."""
    return (batch.groupBy("topic", "partition")
            .agg(F.min("offset").alias("from_offset"),
                 (F.max("offset") + 1).alias("until_offset"),
                 F.count(F.lit(1)).alias("messages")))
