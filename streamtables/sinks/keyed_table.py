"""Keyed tables that streaming queries upsert into, batch by batch.

A :class:`BatchLogTable` stores its starting rows and then one folder per
micro-batch. A replayed batch overwrites its own folder, so replays and restarts
never double-apply. Reading takes, per key, the row of the latest batch that
touched it (replace on match, never delete); with ``snapshots=True`` each batch
holds the whole table and reading returns the latest batch. With
``cumulative=True`` each batch holds every key seen so far (a complete-mode
aggregate): reading takes the latest batch plus the starting rows it does not
replace, so the cost does not grow with the number of batches. For the
per-key reading, :meth:`BatchLogTable.compact` stores the table as of a batch
and later reads start from that copy, so their cost stays bounded too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COLUMN = "_batch"
BASE_BATCH = -1
# Compacted copies and their markers sit in folders whose names start with an
# underscore, which Spark's file listing skips when the batch log is read.
COMPACTED = "_compacted"
COMPACTIONS = "_compactions"


class BatchLogTable:
    """A keyed table written as a log of micro-batches under ``path``."""

    def __init__(self, path: str, schema: StructType, key: Sequence[str],
                 snapshots: bool = False, cumulative: bool = False):
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.snapshots = snapshots
        self.cumulative = cumulative

    def create(self, spark: SparkSession, initial: DataFrame | None = None) -> BatchLogTable:
        """Write the starting rows (possibly none). Call once, before the stream starts."""
        rows = initial.select(*self.schema.fieldNames()) if initial is not None \
            else spark.createDataFrame([], self.schema)
        rows.write.mode("overwrite").parquet(self._batch_path(BASE_BATCH))
        return self

    def open(self, spark: SparkSession) -> BatchLogTable:
        """Create the table without rows unless an earlier run has left it here."""
        spark.createDataFrame([], self.schema).write.mode("ignore").parquet(self._batch_path(BASE_BATCH))
        return self

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Store one batch of changed rows (or, for snapshots, the whole table)."""
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            self._batch_path(batch_id))

    def writer(self, spark: SparkSession, compact_every: int = 50,
               ) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` writer: store each batch, and compact every ``compact_every``."""
        def write(rows: DataFrame, batch_id: int) -> None:
            self.write_batch(rows, batch_id)
            if compact_every and batch_id > 0 and batch_id % compact_every == 0:
                self.compact(spark, batch_id)
        return write

    def last_compaction(self, spark: SparkSession) -> int | None:
        """The batch id the latest compacted copy covers, if any."""
        try:
            marks = spark.read.parquet(f"{self.path}/{COMPACTIONS}")
        except AnalysisException:
            return None
        return marks.agg(F.max("through")).first()[0]

    def compact(self, spark: SparkSession, through: int) -> None:
        """Store the table as of batch ``through`` so later reads start from it.

        Only for per-key tables; snapshot and cumulative reads are already
        bounded. A compaction at or before the latest one is skipped, so a
        replayed batch never overwrites the copy it would read.
        """
        if self.snapshots or self.cumulative:
            return
        last = self.last_compaction(spark)
        if last is not None and last >= through:
            return
        self._read(spark, upto=through).write.mode("overwrite").parquet(
            f"{self.path}/{COMPACTED}/through={through}")
        spark.createDataFrame([(through,)], "through long").write.mode("append").parquet(
            f"{self.path}/{COMPACTIONS}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The table now: per key the latest write, or the latest snapshot."""
        return self._read(spark)

    def _read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        log = spark.read.parquet(self.path)
        if upto is not None:
            log = log.where(F.col(BATCH_COLUMN) <= F.lit(upto))
        values = [c for c in self.schema.fieldNames() if c not in self.key]
        if self.snapshots or self.cumulative:
            last = log.where(F.col(BATCH_COLUMN) > F.lit(BASE_BATCH)) \
                .agg(F.max(BATCH_COLUMN).alias("_last"))
            # One-row aggregate: broadcasting it is always safe.
            latest = (log.join(F.broadcast(last), F.col(BATCH_COLUMN) == F.col("_last"))
                      .select(*self.schema.fieldNames()))
            if self.snapshots:
                return latest
            base = log.where(F.col(BATCH_COLUMN) == F.lit(BASE_BATCH)) \
                .select(*self.schema.fieldNames())
            return base.join(latest.select(*self.key), self.key, "left_anti") \
                .select(*self.schema.fieldNames()).unionByName(latest)
        through = self.last_compaction(spark)
        if through is not None and (upto is None or through <= upto):
            copy = spark.read.parquet(f"{self.path}/{COMPACTED}/through={through}")
            log = (log.where(F.col(BATCH_COLUMN) > F.lit(through)).select(*log.columns)
                   .unionByName(copy.withColumn(BATCH_COLUMN, F.lit(through))))
        latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH_COLUMN))
        return (log.groupBy(*self.key).agg(latest.alias("_row"))
                .select(*self.key, *[F.col(f"_row.{v}").alias(v) for v in values])
                .select(*self.schema.fieldNames()))
