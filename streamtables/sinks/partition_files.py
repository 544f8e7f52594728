"""Partition writers that keep rows: as Parquet files, or in a SQL database."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, Row, SparkSession

#: Rows held in memory before they are written.
ROWS_AT_ONCE = 10_000


class PartitionFiles:
    """One Parquet file per partition and epoch in a folder that all executors share.

    A file appears when its partition is done. A partition handled again replaces
    its file; if the epoch is then dealt differently, rows can stand in two files.
    """

    def __init__(self, folder: str, schema: pa.Schema):
        self.folder, self.schema = folder.rstrip("/"), schema

    def open(self, partition: int, epoch: int) -> bool:
        self.name, self.waiting, self.file = f"epoch-{epoch}-{partition}.parquet", [], None
        return True

    def process(self, row: Row) -> None:
        self.waiting.append(row.asDict())
        if len(self.waiting) >= ROWS_AT_ONCE:
            self._write()

    def _write(self) -> None:
        if self.file is None:
            # Spark's own paths may have one slash after the scheme.
            plain = self.folder.removeprefix("file:") if not self.folder.startswith("file://") else self.folder
            self.system, self.path = pyarrow.fs.FileSystem.from_uri(plain)
            self.system.create_dir(self.path)
            # Spark's readers pass over names that begin with an underscore.
            self.file = pyarrow.parquet.ParquetWriter(f"{self.path}/_{self.name}", self.schema, filesystem=self.system)
        self.file.write_table(pa.Table.from_pylist(self.waiting, self.schema))
        self.waiting = []

    def close(self, error: Exception | None) -> None:
        if error is None and self.waiting:
            self._write()
        if self.file is not None:
            self.file.close()
            if error is None:
                self.system.move(f"{self.path}/_{self.name}", f"{self.path}/{self.name}")

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows written so far."""
        empty = spark.createDataFrame(self.schema.empty_table())
        empty.write.mode("append").parquet(self.folder)
        return spark.read.schema(empty.schema).parquet(self.folder)


class SqlRows:
    """Runs a statement for each row over a connection that the partition opens for itself.

    connect returns a DB-API connection and runs on the executors; the statement takes
    the columns' values in order. A partition's rows are committed together, or not at
    all if it fails. As it is then handled again, the statement should be an upsert.
    """

    def __init__(self, connect: Callable[[], object], statement: str, columns: Sequence[str]):
        self.connect, self.statement, self.columns = connect, statement, list(columns)

    def open(self, partition: int, epoch: int) -> bool:
        self.waiting, self.connection = [], self.connect()
        return True

    def process(self, row: Row) -> None:
        self.waiting.append(tuple(row[c] for c in self.columns))
        if len(self.waiting) >= ROWS_AT_ONCE:
            self._send()

    def _send(self) -> None:
        self.connection.cursor().executemany(self.statement, self.waiting)
        self.waiting = []

    def close(self, error: Exception | None) -> None:
        try:
            if error is not None:
                self.connection.rollback()
                return
            if self.waiting:
                self._send()
            self.connection.commit()
        finally:
            self.connection.close()
