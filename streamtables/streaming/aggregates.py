"""Running aggregates delivered to a keyed table, one micro-batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.sinks.keyed_table import BatchLogTable
from streamtables.streaming.runner import in_turn, printer, run_available


def aggregate_to_table(spark: SparkSession, aggregate: DataFrame, work: str,
                       key: Sequence[str], output_mode: str = "update",
                       initial: DataFrame | None = None, echo_rows: int = 0,
                       also: Callable[[DataFrame, int], None] | None = None,
                       resume: bool = False, compact_every: int = 50) -> BatchLogTable:
    """Run a streaming aggregate to the end of its input and keep the totals.

    In ``update`` mode each batch carries the new totals of the keys it touched
    and they replace the stored ones (keys only in ``initial`` keep theirs). In
    ``complete`` mode each batch carries the whole table. With ``echo_rows``
    each batch's first rows are printed; ``also`` receives every batch too,
    e.g. to publish it. Every ``compact_every`` batches the stored totals are
    compacted so reads stay bounded. The checkpoint sits in ``work``: calling
    again with the same ``work`` and ``resume=True`` continues where the last
    run stopped.
    """
    table = BatchLogTable(f"{work}/table", aggregate.schema, key,
                          snapshots=(output_mode == "complete"))
    if not resume:
        table.create(spark, initial)
    handlers = [*([printer(echo_rows)] if echo_rows else []), table.writer(spark, compact_every), *([also] if also else [])]
    run_available(aggregate, f"{work}/checkpoint", in_turn(*handlers), output_mode)
    return table


def per_batch(aggregate: Callable[[DataFrame], DataFrame], sink: BatchLogTable | None = None,
              batch_column: str = "batch_id") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that aggregates each micro-batch on its own.

    ``aggregate`` runs on the rows of one batch only, so nothing carries over
    from one batch to the next; its result is tagged with the batch id and
    written as that batch's part of ``sink``. Empty batches write nothing.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        result = aggregate(batch).withColumn(batch_column, F.lit(batch_id).cast("long"))
        if sink is not None:
            sink.write_batch(result, batch_id)

    return handle
