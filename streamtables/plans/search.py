"""Jobs over the ``search-events`` topic: comma-separated ``searchname,userid,retorder`` lines.

Values are decoded as UTF-8 (invalid bytes become U+FFFD) and split on every
comma with trailing empty fields dropped; extra fields are ignored. Messages
that are null or have fewer than three fields go to a quarantine output with
their partition, offset and a reason; the running counts can instead stop on
the first such message (``on_short="fail"``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from streamtables.functions import avro
from streamtables.functions.text import as_text, delimited_fields, pair_text
from streamtables.operators.counts import SEARCH_FIELDS, field_counts, parse_delimited
from streamtables.session import run_folder
from streamtables.sinks.keyed_table import BatchLogTable
from streamtables.sinks.quarantine import quarantine_writer
from streamtables.sinks.split import ACCEPTED, read_outcome, write_split
from streamtables.sinks.topic import TopicSink
from streamtables.sources.topic import TopicSource, present_files
from streamtables.streaming.runner import BatchHandler, in_turn, run_all, start

TOPIC = "search-events"

# The Avro record a parsed search-log line is published as.
SEARCH_RECORD = {"type": "record", "name": "search_event", "fields": [
    {"name": "searchname", "type": "string"},
    {"name": "userid", "type": "string"},
    {"name": "retorder", "type": "string"}]}


def search_topic(root: str) -> TopicSource:
    """The search topic as stored in the broker dump ``envelopes`` under ``root``."""
    return TopicSource.stored(TOPIC, root)


def parse_search_log(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Named fields of each message: (parsed, quarantined).

    Parsed rows hold searchname, userid, retorder, partition, offset and
    timestamp; quarantined rows hold partition, offset, timestamp and reason.
    """
    text = messages.select(as_text(F.col("value")).alias("line"), "partition", "offset",
                           "timestamp")
    return parse_delimited(text, "line", ",", SEARCH_FIELDS,
                           keep=("partition", "offset", "timestamp"))


def _split_search_log(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Parse every message once and store it split by outcome; returns the parsed rows.

    Quarantined messages stay in the same table, ``work``/parsed, with a reason.
    """
    text = search_topic(root).read(spark).select(
        as_text(F.col("value")).alias("line"), "partition", "offset", "timestamp")
    fields, complete = delimited_fields(F.col("line"), ",", SEARCH_FIELDS)
    rows = text.select(*fields, "partition", "offset", "timestamp",
                       F.when(F.col("line").isNull(), F.lit("null message"))
                       .otherwise(F.lit("too few fields")).alias("reason"),
                       complete.alias("_complete"))
    write_split(rows, F.col("_complete"), f"{work}/parsed")
    return read_outcome(spark, f"{work}/parsed", ACCEPTED,
                        [*SEARCH_FIELDS, "partition", "offset", "timestamp"])


def search_log_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Every search-log message as named text fields with its position, written as a table."""
    return _split_search_log(spark, root, run_folder(spark, "search_log_to_table"))


def search_log_to_avro(spark: SparkSession, root: str) -> DataFrame:
    """Each parsed message as the unframed Avro body of a three-string record."""
    parsed = _split_search_log(spark, root, run_folder(spark, "search_log_to_avro"))
    record = F.struct(*SEARCH_FIELDS)
    return parsed.select("partition", "offset", avro.encode(record, SEARCH_RECORD).alias("avro"))


def count_terms_into(messages: DataFrame, target: BatchHandler, work: str, key: str = "value",
                     trigger: dict | None = None, on_short: str = "quarantine") -> list[StreamingQuery]:
    """Start a running count of the terms in a stream of search messages.

    Every batch of changed totals (``key``, count) goes to ``target``, for example a
    :class:`~streamtables.sinks.jdbc.JdbcUpsert`. A second query takes short and null
    messages to ``work``/quarantine (``on_short="fail"`` stops on the first one
    instead). Each has its own checkpoint in ``work``; ``trigger`` says when their
    batches run.
    """
    parsed, rejected = parse_search_log(messages)
    return [start(field_counts(parsed, "searchname", key), f"{work}/checkpoint", target, "update", trigger),
            start(rejected, f"{work}/quarantine_checkpoint", quarantine_writer(work, on_short), "append", trigger)]


def _totals(work: str, key: str) -> BatchLogTable:
    """Where a job keeps the totals of terms."""
    return BatchLogTable(f"{work}/table", StructType().add(key, "string").add("count", "long"), [key])


def search_log_counts_to_topic(spark: SparkSession, root: str,
                               on_short: str = "quarantine") -> DataFrame:
    """Running count per search term, publishing changed totals as ``term:count`` messages.

    Short or null messages are quarantined (``on_short="fail"`` stops instead).
    Returns the final totals with the message last published for each term.
    """
    work = run_folder(spark, "search_log_counts_to_topic")
    sink = TopicSink(f"{TOPIC}-counts", path=f"{work}/topic")
    table = _totals(work, "titleName").create(spark)

    def publish(batch: DataFrame, batch_id: int) -> None:
        sink.publish(batch.select(pair_text(batch, "titleName", "count").alias("value")), batch_id)

    target = in_turn(table.writer(spark), publish)
    run_all(count_terms_into(search_topic(root).stream(spark), target, work, "titleName", on_short=on_short))
    totals = table.read(spark)
    return totals.select("titleName", "count", pair_text(totals, "titleName", "count").alias("msg"))


def search_counts_to_jdbc(spark: SparkSession, root: str) -> DataFrame:
    """Running counts per search term, upserted into an initially empty table keyed on the term."""
    work = run_folder(spark, "search_counts_to_jdbc")
    table = _totals(work, "value").create(spark)
    run_all(count_terms_into(search_topic(root).stream(spark), table.writer(spark), work))
    return table.read(spark)


def count_terms_from_latest(spark: SparkSession, source: TopicSource, work: str) -> DataFrame:
    """Running search-term counts of a query that starts at the topic's latest offsets.

    For a file-backed topic the files present are recorded beside the checkpoint
    on first start, and their messages are not counted; Kafka keeps such a
    position itself. A restart with the same ``work`` folder reuses the recorded
    position instead of jumping to latest.
    """
    if source.is_kafka:
        # The broker resolves "latest" for a new checkpoint and the checkpoint
        # keeps the position afterwards.
        messages = source.stream(spark, "latest")
    else:
        present_path = f"{work}/present_files"
        try:
            present = spark.read.parquet(present_path)
        except AnalysisException:
            present_files(spark, source).write.mode("errorifexists").parquet(present_path)
            present = spark.read.parquet(present_path)
        messages = source.stream(spark, "latest", present=present)
    table = _totals(work, "titleName").open(spark)
    run_all(count_terms_into(messages, table.writer(spark), work, "titleName"))
    return table.read(spark)


def search_top_terms_daily(spark: SparkSession, root: str, places: int = 10) -> DataFrame:
    """The most searched terms of each UTC day, with their users and the searches of the day before.

    A message that was read again counts once. Of terms with equally many
    searches, the one lower in byte order comes first.
    """
    fields, complete = delimited_fields(as_text(F.col("value")), ",", SEARCH_FIELDS)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    searches = (search_topic(root).read(spark).where(complete)
                .select("partition", "offset", day.alias("day"), fields[0].alias("term"), fields[1].alias("user")).distinct())
    # Counting by user first keeps a hot term to one row per user and counts its users without a distinct.
    daily = (searches.groupBy("day", "term", "user").agg(F.count("*").alias("searches"))
             .groupBy("day", "term").agg(F.sum("searches").alias("searches"), F.count("*").alias("users")))
    earlier = Window.partitionBy("term").orderBy("day")
    follows = F.lag("day").over(earlier) == F.date_sub("day", 1)
    before = F.coalesce(F.when(follows, F.lag("searches").over(earlier)), F.lit(0).cast("long"))
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("searches"), "term"))
    return (daily.withColumn("searches_before", before).withColumn("place", place).where(F.col("place") <= places)
            .select("day", "place", "term", "searches", "users", "searches_before"))


def search_next_terms(spark: SparkSession, root: str, places: int = 5, minutes: int = 30) -> DataFrame:
    """For each term, the terms that users most often search next, within so many minutes.

    Searches are put in order within slices of time, each with the start of the next
    slice, so that a very active user doesn't fill one task. Of next terms with
    equally many steps, the one of more users comes first, then the one lower in byte order.
    """
    fields, complete = delimited_fields(as_text(F.col("value")), ",", SEARCH_FIELDS)
    wait, slice_ = minutes * 60_000_000, 4 * minutes * 60_000_000
    at = F.unix_micros("timestamp")
    own = F.floor(at / slice_)
    searches = (search_topic(root).read(spark).where(complete)
                .select(fields[0].alias("term"), fields[1].alias("user"), F.struct(at.alias("at"), "offset", "partition").alias("place"), own.alias("own")).distinct()
                .withColumn("slice", F.explode(F.when(F.pmod("place.at", F.lit(slice_)) <= wait, F.array("own", F.col("own") - 1)).otherwise(F.array("own")))))
    following = F.lead(F.struct("term", "place.at")).over(Window.partitionBy("user", "slice").orderBy("place"))
    steps = (searches.withColumn("next", following)
             .where((F.col("slice") == F.col("own")) & (F.col("next.at") - F.col("place.at") <= wait) & (F.col("next.term") != F.col("term")))
             .groupBy("term", F.col("next.term").alias("next_term"), "user").agg(F.count("*").alias("steps"))
             .groupBy("term", "next_term").agg(F.sum("steps").alias("steps"), F.count("*").alias("users")))
    place = F.row_number().over(Window.partitionBy("term").orderBy(F.desc("steps"), F.desc("users"), "next_term"))
    return steps.withColumn("place", place).where(F.col("place") <= places).select("term", "place", "next_term", "steps", "users")
