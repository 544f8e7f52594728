"""Starting streaming queries with their own checkpoint and waiting for them.

Every query gets its own checkpoint folder: it holds the source offsets and the
aggregate state, so a stopped query resumes where it left off and no two
queries ever share progress.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]

BOUNDED = {"availableNow": True}


def start(stream: DataFrame, checkpoint: str, handler: BatchHandler,
          output_mode: str = "update", trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``foreachBatch(handler)``.

    ``trigger`` takes the keyword of ``DataStreamWriter.trigger``: the default
    processes what is available now and stops; ``{"processingTime": "1 second"}``
    runs a batch every second until stopped.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or BOUNDED)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_available(stream: DataFrame, checkpoint: str, handler: BatchHandler,
                  output_mode: str = "update", name: str | None = None) -> StreamingQuery:
    """Process everything the source holds now, then stop; raises if a batch failed."""
    query = start(stream, checkpoint, handler, output_mode, BOUNDED, name)
    query.awaitTermination()
    return query


def run_all(queries: list[StreamingQuery]) -> None:
    """Wait until every query has stopped; the first failure is raised.

    This is the wait for bounded (``availableNow``) runs, where each query stops
    by itself once its input is consumed. When one fails, the others are
    stopped before the failure is raised, so nothing keeps running unobserved.
    """
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def run_until_any_stops(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """For queries on continuous triggers: wait until one stops, then stop the others.

    Queries that feed outputs of one aggregate live and die together; a failure
    of any of them is raised after the rest are stopped.
    """
    if not queries:
        return
    streams = spark.streams
    finished: list[StreamingQuery] = []
    try:
        if all(q.isActive for q in queries):
            # Forget queries that ended earlier in this session, then wait.
            streams.resetTerminated()
            streams.awaitAnyTermination()
    finally:
        finished = [q for q in queries if not q.isActive]
        for query in queries:
            if query.isActive:
                query.stop()
        streams.resetTerminated()
    for query in finished:
        if query.exception() is not None:
            raise query.exception()


def start_console(stream: DataFrame, checkpoint: str, output_mode: str = "update",
                  rows: int = 20, trigger: dict | None = None) -> StreamingQuery:
    """Print a stream with Spark's console sink: the first ``rows`` rows of each batch.

    The checkpoint is named explicitly so no temporary folder is created on the
    machine that runs the query.
    """
    return (stream.writeStream.format("console").outputMode(output_mode)
            .option("numRows", str(rows)).option("truncate", "false")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or BOUNDED)).start())


def printer(rows: int) -> BatchHandler:
    """A handler that prints each batch: how many rows it has, and the first of them."""
    def echo(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}: {batch.count()} rows")
        batch.show(rows, truncate=False)

    return echo


def in_turn(*handlers: BatchHandler) -> BatchHandler:
    """A handler that gives each batch, computed once, to all the given ones."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for handler in handlers:
                handler(batch, batch_id)
        finally:
            batch.unpersist()

    return handle
