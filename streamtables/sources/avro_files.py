"""Avro container files: read by their embedded schema, written to fresh folders."""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Spark's built-in Avro file format, for installs where the short name "avro"
# is not registered.
AVRO_FORMAT_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"


def _is_missing_format(exc: Exception) -> bool:
    return "Failed to find data source" in str(exc) or "DATA_SOURCE_NOT_FOUND" in str(exc)


def read_avro(spark: SparkSession, path: str, avro_schema: str | None = None) -> DataFrame:
    """Read Avro container files; the embedded writer schema gives the columns."""
    for fmt in ("avro", AVRO_FORMAT_CLASS):
        reader = spark.read.format(fmt)
        if avro_schema:
            reader = reader.option("avroSchema", avro_schema)
        try:
            return reader.load(path)
        except AnalysisException as exc:
            if fmt == AVRO_FORMAT_CLASS or not _is_missing_format(exc):
                raise
    raise AssertionError("unreachable")


def write_avro(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Write ``df`` as Avro container files into ``path``, which must not exist yet."""
    for fmt in ("avro", AVRO_FORMAT_CLASS):
        try:
            df.write.format(fmt).mode("errorifexists").option("compression", compression).save(path)
            return
        except AnalysisException as exc:
            if fmt == AVRO_FORMAT_CLASS or not _is_missing_format(exc):
                raise


def timed_folder(prefix: str, now: float | None = None) -> str:
    """``prefix`` followed by the local time as ``yyyyMMddHHmmssSSS``."""
    now = time.time() if now is None else now
    seconds, millis = divmod(int(round(now * 1000)), 1000)
    return prefix + time.strftime("%Y%m%d%H%M%S", time.localtime(seconds)) + f"{millis:03d}"
