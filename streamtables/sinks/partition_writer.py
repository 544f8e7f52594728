"""Hand the rows of a stream to a writer of one's own, partition by partition.

A writer has the three methods that ``DataStreamWriter.foreach`` takes, so it serves
there as well: ``open(partition, epoch)`` (false skips the partition),
``process(row)`` and ``close(error)``. It is copied to the executors, opens what it
needs there, and is closed whether or not its rows went well. A partition that fails
is handled again under the same epoch: by Spark's retry of its task, or, if the batch
fails, after a restart. So a writer that keeps (partition, epoch) with its output can
tell a repetition.
"""

from __future__ import annotations

from typing import Protocol

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row


class PartitionWriter(Protocol):
    """What handles the rows of one partition of one epoch."""

    def open(self, partition: int, epoch: int) -> bool: ...

    def process(self, row: Row) -> None: ...

    def close(self, error: Exception | None) -> None: ...


def write_partitions(rows: DataFrame, epoch: int, writer: PartitionWriter) -> None:
    """Pass all partitions of a batch through the writer; returns when each is closed without an error."""
    def work(partition) -> None:
        error = None
        wanted = writer.open(TaskContext.get().partitionId(), epoch)
        try:
            if wanted:
                for row in partition:
                    writer.process(row)
        except Exception as e:
            error = e
            raise
        finally:
            writer.close(error)

    rows.foreachPartition(work)


class PartitionReport:
    """Prints, on the executor, how many rows of a topic each partition of an epoch had and up to which offset."""

    def open(self, partition: int, epoch: int) -> bool:
        self.name, self.rows, self.last = f"epoch {epoch}, partition {partition}", 0, {}
        return True

    def process(self, row: Row) -> None:
        self.rows += 1
        self.last[row.partition] = max(row.offset, self.last.get(row.partition, row.offset))

    def close(self, error: Exception | None) -> None:
        if self.rows or error:
            print(f"{self.name}: {self.rows} rows, last offsets {self.last}{f', failed: {error}' if error else ''}")
