"""Line streams: text typed into a socket, or the same lines stored as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from streamtables.sources.tables import ANY_AGE

LINE_SCHEMA = StructType([
    StructField("value", StringType(), True),
    StructField("timestamp", TimestampType(), True),
])


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket with their arrival time. Such a source cannot be replayed."""
    return (spark.readStream.format("socket").option("host", host).option("port", str(port))
            .option("includeTimestamp", "true").load())


def stored_lines(spark: SparkSession, path: str, file_glob: str | None = None,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """Lines kept as Parquet files (value, timestamp) under ``path``, read as a stream.

    Files are taken oldest first; each new file becomes part of a later batch,
    so the stream can be stopped and resumed from its checkpoint.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true")
    reader = reader.option("maxFileAge", ANY_AGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def text_lines(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Lines of plain text files under ``path`` as a stream of (value, timestamp).

    Each file line is one line of input, as if typed into a socket; the
    timestamp is when the batch that read it ran.
    """
    lines = (spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger))
             .text(path))
    return lines.select("value", F.current_timestamp().alias("timestamp"))
