"""Word counts over socket lines and text topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from streamtables.functions.text import as_text, split_tokens
from streamtables.operators.counts import batch_window_token_counts, token_counts
from streamtables.session import run_folder
from streamtables.sinks.keyed_table import BatchLogTable
from streamtables.sinks.quarantine import quarantine_writer
from streamtables.sinks.topic import TopicSink
from streamtables.sources.tables import read_table, stream_table
from streamtables.sources.topic import TopicSource
from streamtables.streaming.aggregates import aggregate_to_table, per_batch
from streamtables.streaming.runner import BatchHandler, in_turn, printer, run_all, run_available, run_until_any_stops, start


def count_tokens_into(lines: DataFrame, target: BatchHandler, work: str, trigger: dict | None = None,
                      output_mode: str = "update", echo_rows: int = 0) -> StreamingQuery:
    """Start a running count of the space-separated tokens of any line stream.

    ``lines`` come from a socket, a topic or files (``sources``). Every batch of
    changed totals (value, count) goes to ``target``, for example a
    :class:`~streamtables.sinks.jdbc.JdbcUpsert` keyed on value; with ``echo_rows``
    it is printed, too. ``trigger`` says when batches run, as in
    :func:`~streamtables.streaming.runner.start`. The checkpoint lies in ``work``.
    """
    handler = in_turn(printer(echo_rows), target) if echo_rows else target
    return start(token_counts(lines), f"{work}/checkpoint", handler, output_mode, trigger)


def count_line_tokens(spark: SparkSession, lines: DataFrame, work: str,
                      echo_rows: int = 0, resume: bool = False) -> DataFrame:
    """Running count of space-separated tokens of a line stream; returns the totals so far.

    Each batch emits (and, with ``echo_rows``, prints) only the changed totals.
    The checkpoint under ``work`` holds offsets and aggregate state: calling
    again with the same ``work`` and ``resume=True`` continues where the last
    run stopped, without losing or re-counting lines.
    """
    table = aggregate_to_table(spark, token_counts(lines), work, ["value"], "update",
                               echo_rows=echo_rows, resume=resume)
    return table.read(spark)


def running_word_count(spark: SparkSession, root: str, echo_rows: int = 20) -> DataFrame:
    """Token totals over all socket lines, printing the changed totals of each batch."""
    lines = stream_table(spark, root, "socket_lines")
    return count_line_tokens(spark, lines, run_folder(spark, "running_word_count"), echo_rows)


def topic_lines(source: TopicSource, spark: SparkSession, stream: bool = True) -> DataFrame:
    """Non-null message values of a text topic, decoded as UTF-8, as ``value``."""
    messages = source.stream(spark) if stream else source.read(spark)
    return (messages.where(F.col("value").isNotNull())
            .select(as_text(F.col("value")).alias("value"), "timestamp"))


def fan_out_word_counts(spark: SparkSession, source: TopicSource, work: str,
                        trigger: dict | None = None) -> tuple[TopicSink, TopicSink]:
    """One running word count of a text topic sent to two topics; returns (snapshot, changes).

    The snapshot topic receives the whole table every batch and the changes
    topic only the changed totals; messages carry the word as value and its
    count as decimal text in the key. Each output has its own query and
    checkpoint. Without ``trigger`` both drain what the topic holds; with a
    continuous trigger (e.g. ``{"processingTime": "1 second"}``) both run until
    one of them stops, and then the other is stopped too.
    """
    counts = token_counts(topic_lines(source, spark))
    messages = counts.select(F.col("value"), F.col("count").cast("string").alias("key"))
    snapshots = TopicSink("word-counts-snapshot", path=f"{work}/snapshot_topic")
    changes = TopicSink("word-counts-changes", path=f"{work}/changes_topic")
    queries = [start(messages, f"{work}/snapshot_checkpoint", snapshots.publish, "complete",
                     trigger),
               start(messages, f"{work}/changes_checkpoint", changes.publish, "update", trigger)]
    if trigger is None:
        run_all(queries)
    else:
        run_until_any_stops(spark, queries)
    return snapshots, changes


def topic_word_count_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Running word count of the ``word-lines`` topic fanned out to two topics.

    Returns the last snapshot published: value (the word) and key (its count).
    """
    source = TopicSource.stored("word-lines", root)
    snapshots, _ = fan_out_word_counts(spark, source,
                                       run_folder(spark, "topic_word_count_fan_out"))
    return snapshots.last_batch(spark).select("value", "key")


def direct_batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Comma-separated token counts of a text topic within each 10-second slice.

    A slice stands for one arrival batch: it starts at a whole multiple of 10
    seconds since the epoch, counts only its own messages and carries nothing
    over; slices without messages give no rows.
    """
    source = TopicSource.stored("csv-words", root)
    return batch_window_token_counts(topic_lines(source, spark, stream=False), "value",
                                     "timestamp", "10 seconds", ",")


def per_batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Comma-separated token counts of the ``csv-words`` topic within each micro-batch.

    The count runs inside ``foreachBatch`` on the rows of one batch only, so no
    state carries over; each result row is tagged with its batch id. Returns
    (batch_id, word, count) for every batch.
    """
    work = run_folder(spark, "per_batch_word_count")
    source = TopicSource.stored("csv-words", root)
    schema = StructType([StructField("word", StringType()), StructField("count", LongType()),
                         StructField("batch_id", LongType())])
    sink = BatchLogTable(f"{work}/counts", schema, ["batch_id", "word"]).create(spark)

    def count_batch(batch: DataFrame) -> DataFrame:
        return token_counts(batch, "value", ",", "word")

    run_available(topic_lines(source, spark), f"{work}/checkpoint",
                  per_batch(count_batch, sink), "append")
    return sink.read(spark).select("batch_id", "word", "count")


def socket_word_count_to_jdbc(spark: SparkSession, root: str) -> DataFrame:
    """Running token totals of socket lines upserted into the SQL target, replacing on match.

    The whole running count is emitted every batch and upserted: tokens seen
    get their total, values only in the target keep theirs, nothing is deleted.
    """
    work = run_folder(spark, "socket_word_count_to_jdbc")
    target = _word_totals(spark, root, work)
    count_tokens_into(stream_table(spark, root, "socket_lines"), target.write_batch, work, output_mode="complete").awaitTermination()
    return target.read(spark)


def _word_totals(spark: SparkSession, root: str, work: str) -> BatchLogTable:
    """The stored totals as a table that running totals replace key by key."""
    totals = read_table(spark, root, "word_totals").select("value", F.col("count").cast("long").alias("count"))
    return BatchLogTable(f"{work}/target", totals.schema, ["value"], cumulative=True).create(spark, totals)


def second_token_counts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count lines by their second space-separated token: (counts, short lines).

    Lines with fewer than two tokens are not counted; they are returned apart.
    """
    tokens = lines.select("value", split_tokens("value", " ").alias("t"))
    ok = F.coalesce(F.size("t") >= 2, F.lit(False))
    counts = tokens.where(ok).groupBy(F.get("t", 1).alias("value")).count()
    short = tokens.where(~ok).select("value", F.lit("fewer than two tokens").alias("reason"))
    return counts, short


def count_second_tokens_into(lines: DataFrame, target: BatchHandler, work: str, trigger: dict | None = None,
                             output_mode: str = "update", on_short: str = "quarantine") -> list[StreamingQuery]:
    """Start a running count of any line stream by second token, given batch by batch to ``target``.

    A second query takes lines with fewer than two tokens to ``work``/quarantine
    (``on_short="fail"`` stops instead). Wait for both with the functions of
    :mod:`streamtables.streaming.runner`.
    """
    counts, short = second_token_counts(lines)
    return [start(counts, f"{work}/checkpoint", target, output_mode, trigger),
            start(short, f"{work}/quarantine_checkpoint", quarantine_writer(work, on_short), "append", trigger)]


def socket_pair_histogram_to_jdbc(spark: SparkSession, root: str,
                                  on_short: str = "quarantine") -> DataFrame:
    """Socket lines counted by their second token and upserted into the SQL target.

    The whole running count is emitted every batch; lines with fewer than two
    tokens go to quarantine (``on_short="fail"`` stops the job instead).
    """
    work = run_folder(spark, "socket_pair_histogram_to_jdbc")
    target = _word_totals(spark, root, work)
    run_all(count_second_tokens_into(stream_table(spark, root, "socket_lines"), target.write_batch, work, None, "complete", on_short))
    return target.read(spark)


def second_field_histogram(spark: SparkSession, root: str, echo_rows: int = 20,
                           on_short: str = "quarantine") -> DataFrame:
    """Running count of socket lines by their second space-separated token.

    The second token is text, not a number to add up: lines are grouped by it.
    Each batch prints the changed totals; lines with fewer than two tokens go to
    quarantine (``on_short="fail"`` stops the job instead). Returns the totals.
    """
    work = run_folder(spark, "second_field_histogram")
    schema = StructType([StructField("value", StringType()), StructField("count", LongType())])
    table = BatchLogTable(f"{work}/table", schema, ["value"]).create(spark)
    target = in_turn(*([printer(echo_rows)] if echo_rows else []), table.writer(spark))
    run_all(count_second_tokens_into(stream_table(spark, root, "socket_lines"), target, work, on_short=on_short))
    return table.read(spark)


# Token totals over all socket lines, for DuckDB over the same tables: split on
# every space, trailing empty tokens dropped, a space-only line gives no token.
_SOCKET_TOKENS = """
WITH tokens AS (
  SELECT unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS value
  FROM socket_lines)
"""
RUNNING_WORD_COUNT_SQL = (_SOCKET_TOKENS
                          + 'SELECT value, count(*) AS "count" FROM tokens GROUP BY value')

# The SQL target after upserting the socket token totals into word_totals.
SOCKET_WORD_COUNT_TO_JDBC_SQL = _SOCKET_TOKENS + """,
totals AS (SELECT value, count(*) AS "count" FROM tokens GROUP BY value)
SELECT value, "count" FROM totals
UNION ALL
SELECT value, "count" FROM word_totals WHERE value NOT IN (SELECT value FROM totals)
"""

# The SQL target after upserting counts by second token into word_totals.
SOCKET_PAIR_HISTOGRAM_TO_JDBC_SQL = """
WITH parts AS (
  SELECT CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM socket_lines),
totals AS (SELECT t[2] AS value, count(*) AS "count" FROM parts WHERE len(t) >= 2 GROUP BY 1)
SELECT value, "count" FROM totals
UNION ALL
SELECT value, "count" FROM word_totals WHERE value NOT IN (SELECT value FROM totals)
"""

# Socket lines per second token (lines with fewer than two tokens left out).
SECOND_FIELD_HISTOGRAM_SQL = """
WITH parts AS (
  SELECT CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM socket_lines)
SELECT t[2] AS value, count(*) AS "count" FROM parts WHERE len(t) >= 2 GROUP BY 1
"""

# Token totals of the restart run equal those of an uninterrupted run.
WORD_COUNT_RESTART_RESUME_SQL = RUNNING_WORD_COUNT_SQL
