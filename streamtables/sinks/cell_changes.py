"""A wide-column table fed by a stream: each batch's changes as plain Parquet, batch by batch.

A batch leaves one row per cell it wrote, with its newest value, and one per target
it deleted, each with its seq. Reading picks each cell's newest write and drops what
a later delete names, so batches may come in any order, and writing one again
replaces it. The cost of a batch is its own size, not the table's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.operators.cells import CELL, CELL_COLUMNS, PUT, latest_writes, reduce_changes, remove_deleted, without_dropped

_SCHEMA = "row_key STRING, family STRING, qualifier STRING, value STRING, first_seq BIGINT, seq BIGINT, batch BIGINT, op STRING"
#: The number under which cells are stored that a table starts with.
START = -1


def write_changes(changes: DataFrame, folder: str, batch: int) -> None:
    """Store a batch of changes (op, row_key, family, qualifier, value, seq) in the table in ``folder``."""
    (reduce_changes(changes).sortWithinPartitions("op", "row_key")
     .write.mode("overwrite").partitionBy("op").parquet(f"{folder}/batch={batch}"))


def write_cells(cells: DataFrame, folder: str) -> None:
    """Store the cells that a table starts with."""
    write_changes(cells.withColumn("op", F.lit(PUT)), folder, START)


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """All stored changes with the batch that they came in; filters on op and batch choose folders."""
    return spark.read.schema(_SCHEMA).option("basePath", folder).parquet(folder)


def read_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The cells as all changes together leave them."""
    changes = read_changes(spark, folder)
    deletes = changes.where(F.col("op") != PUT).withColumnRenamed("seq", "last_seq")
    puts = without_dropped(changes.where(F.col("op") == PUT), deletes).where("_first_drop IS NULL OR seq < _first_drop")
    return remove_deleted(latest_writes(puts), deletes).select(*CELL_COLUMNS)


def merge_batches(spark: SparkSession, folder: str, target: str) -> None:
    """Store the table in a new folder with all batches as one, for faster reading.

    Deletes are kept, so changes that arrive late are still judged rightly.
    """
    write_changes(read_changes(spark, folder), target, START)
