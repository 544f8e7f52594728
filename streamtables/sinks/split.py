"""Writing accepted rows and their quarantine in one pass over the input.

Jobs that route bad input to a quarantine would otherwise compute their input
twice (once per output). Instead every row is written once, to a table
partitioned by its outcome; each output is then read back from its own
partition, which Spark prunes to without touching the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OUTCOME = "_outcome"
ACCEPTED, QUARANTINED = "accepted", "quarantined"


def write_split(rows: DataFrame, accepted: Column, path: str) -> None:
    """Write ``rows`` once under ``path``, partitioned by whether ``accepted`` holds."""
    (rows.withColumn(OUTCOME, F.when(F.coalesce(accepted, F.lit(False)), F.lit(ACCEPTED))
                     .otherwise(F.lit(QUARANTINED)))
     .write.mode("overwrite").partitionBy(OUTCOME).parquet(path))


def read_outcome(spark: SparkSession, path: str, outcome: str,
                 columns: Sequence[str | Column]) -> DataFrame:
    """The rows of one outcome, with the given columns."""
    return spark.read.parquet(path).where(F.col(OUTCOME) == outcome).select(*columns)
