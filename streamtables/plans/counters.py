"""Jobs over the ``counter-updates`` topic: framed Avro counter records.

Keys are counter ids framed as Avro strings; values are counter records written
with any registered version of subject ``counter-updates-value``. Every job
reads the envelope rows of the topic and the registry table; the latest schema
is fixed when the job starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtables.functions import avro
from streamtables.functions.text import bracketed_row
from streamtables.operators.framed import RECORD, decode_framed, register_deserialize
from streamtables.session import run_folder, unique_name
from streamtables.sinks.keyed_table import BatchLogTable
from streamtables.sinks.partition_writer import PartitionReport, PartitionWriter, write_partitions
from streamtables.sinks.quarantine import quarantine_writer
from streamtables.sinks.split import ACCEPTED, read_outcome, write_split
from streamtables.sinks.topic import TopicSink
from streamtables.sources.registry import Registry
from streamtables.sources.tables import read_table
from streamtables.sources.topic import ENVELOPE_COLUMNS, TopicSource, offsets_in_batch
from streamtables.streaming.aggregates import aggregate_to_table
from streamtables.streaming.runner import BatchHandler, in_turn, run_available, start

TOPIC = "counter-updates"
VALUE_SUBJECT = f"{TOPIC}-value"
KEY_SUBJECT = f"{TOPIC}-key"
#: Offset ranges as they are committed.
LEDGER = "topic string, partition int, from_offset long, until_offset long, messages long, batch_id int"


def counter_topic(root: str) -> TopicSource:
    """The counter topic as stored in the broker dump ``envelopes`` under ``root``."""
    return TopicSource.stored(TOPIC, root)


def registry(spark: SparkSession, root: str) -> Registry:
    """The schema registry stored as ``registry_schemas`` under ``root``."""
    return Registry.from_table(read_table(spark, root, "registry_schemas"))


def decode_messages(messages: DataFrame, reg: Registry, with_json: bool = False,
                    value_subject: str = VALUE_SUBJECT,
                    key_subject: str = KEY_SUBJECT) -> DataFrame:
    """Envelope rows plus ``v`` (the decoded value) and ``k`` (the decoded key).

    Value and key are shaped to the latest schemas of their subjects.
    """
    value_shape = reg.latest_shape(value_subject)
    key_shape = reg.latest_shape(key_subject)
    return messages.select(
        *ENVELOPE_COLUMNS,
        decode_framed(F.col("value"), reg, value_shape, with_json).alias("v"),
        decode_framed(F.col("key"), reg, key_shape).alias("k"))


def framed_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Each value decoded by its own schema id into JSON text, through SQL's ``deserialize``.

    A bare Avro string passes through and a null value stays null. Values that
    cannot be decoded give null ``json`` and ``ok`` false (the decoder's null
    mode); ``schema_id`` is the frame's id, null when the value is not framed.
    """
    register_deserialize(spark, registry(spark, root), "deserialize", mode="null")
    messages = counter_topic(root).read(spark)
    out = messages.select("partition", "offset",
                          avro.frame_schema_id(F.col("value")).alias("schema_id"),
                          F.col("value").isNull().alias("_null"),
                          F.call_function("deserialize", F.col("value")).alias("json"))
    return out.select("partition", "offset", "schema_id", "json",
                      (F.col("_null") | F.col("json").isNotNull()).alias("ok"))


def framed_consumer_listing(spark: SparkSession, root: str) -> DataFrame:
    """id, name and count of every message, with the partition and offset it came from."""
    reg = registry(spark, root)
    decoded = counter_topic(root).read(spark).select(
        "partition", "offset",
        decode_framed(F.col("value"), reg, reg.latest_shape(VALUE_SUBJECT)).alias("v"))
    return decoded.select(F.col("v.value.id").alias("id"), F.col("v.value.name").alias("name"),
                          F.col("v.value.count").alias("count"), "partition", "offset")


def framed_key_value(spark: SparkSession, root: str) -> DataFrame:
    """Key and value both decoded, each shaped to its own subject's latest schema."""
    decoded = decode_messages(counter_topic(root).read(spark), registry(spark, root))
    return decoded.select("partition", "offset", F.col("k.value").alias("key"),
                          F.col("v.value").alias("value"))


def counter_updates_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Land each message whose value is a record as one typed row; quarantine the rest.

    One pass decodes every message and writes it once, split by outcome: the
    landed rows form the table, and the quarantine keeps partition, offset and
    the reason. The stored rows are returned.
    """
    work = run_folder(spark, "counter_updates_to_table")
    decoded = decode_messages(counter_topic(root).read(spark), registry(spark, root))
    rows = decoded.select(
        "partition", "offset", "timestamp", F.col("k.value").alias("key_id"),
        F.col("v.schema_id").alias("schema_id"), "v.value.id", "v.value.name",
        "v.value.count", "v.value.modified", "v.value.zone", F.col("v.status").alias("reason"))
    write_split(rows, F.col("reason") == RECORD, f"{work}/decoded")
    return read_outcome(spark, f"{work}/decoded", ACCEPTED,
                        ["partition", "offset", "timestamp", "key_id", "schema_id", "id", "name",
                         "count", "modified", "zone"])


def counter_stream_sql_sum(spark: SparkSession, root: str) -> DataFrame:
    """Running SQL sum of count per (id, name) over the topic read as a stream.

    The decoder is registered as ``deserialize(binary)``; the stream is a named
    view and the sum is plain SQL over it. The latest value schema is read from
    the registry once, at start. Each batch emits the whole result (complete
    mode); the final result is returned.
    """
    work = run_folder(spark, "counter_stream_sql_sum")
    reg = registry(spark, root)
    register_deserialize(spark, reg, "deserialize", mode="null")
    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                      for f in reg.latest_shape(VALUE_SUBJECT).fields)
    view = unique_name("counter_updates")
    counter_topic(root).stream(spark, "earliest").createOrReplaceTempView(view)
    sums = spark.sql(f"""
        SELECT r.id AS id, r.name AS name, sum(r.count) AS sum_count
        FROM (SELECT from_json(deserialize(value), '{shape}') AS r FROM {view})
        GROUP BY r.id, r.name""")
    table = aggregate_to_table(spark, sums, work, ["id", "name"], "complete")
    return table.read(spark)


def counter_sums(messages: DataFrame, reg: Registry) -> DataFrame:
    """Sum of count per (id, name) of decoded counter messages (batch or stream)."""
    decoded = messages.select(
        decode_framed(F.col("value"), reg, reg.latest_shape(VALUE_SUBJECT)).alias("v"))
    return (decoded.groupBy(F.col("v.value.id").alias("id"), F.col("v.value.name").alias("name"))
            .agg(F.sum("v.value.count").alias("sum_count")))


def sum_counters_into(messages: DataFrame, reg: Registry, target: BatchHandler, work: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start running sums per (id, name) over a stream of counter messages.

    Every batch of changed sums goes to ``target``, for example a
    :class:`~streamtables.sinks.jdbc.JdbcUpsert` keyed on id and name; groups that
    lack either go to ``work``/quarantine. ``trigger`` says when batches run.
    """
    keyed = F.col("id").isNotNull() & F.col("name").isNotNull()
    reject = quarantine_writer(work)
    handler = in_turn(lambda batch, batch_id: reject(batch.where(~keyed), batch_id), lambda batch, batch_id: target(batch.where(keyed), batch_id))
    return start(counter_sums(messages, reg), f"{work}/checkpoint", handler, "update", trigger)


def counter_sums_to_jdbc(spark: SparkSession, root: str) -> DataFrame:
    """Running sums per (id, name) upserted, batch by batch, into a keyed SQL table.

    Each batch replaces the sums of the keys it touched; groups with a null id
    or name are not written but go to a quarantine table. The target starts
    empty; the same batch writer works against a database through
    :class:`streamtables.sinks.jdbc.JdbcUpsert`.
    """
    work = run_folder(spark, "counter_sums_to_jdbc")
    source, reg = counter_topic(root), registry(spark, root)
    target = BatchLogTable(f"{work}/target", counter_sums(source.read(spark), reg).schema, ["id", "name"]).create(spark)
    sum_counters_into(source.stream(spark), reg, target.writer(spark), work).awaitTermination()
    return target.read(spark)


def running_keyed_sum(spark: SparkSession, root: str) -> DataFrame:
    """Running sum of count per (id, name) over the topic as a stream, decoded straight to columns.

    Every message adds, replays included; messages that are not counter
    records form the (null, null) group. Each batch emits the changed sums
    (update mode); the final sums are returned.
    """
    work = run_folder(spark, "running_keyed_sum")
    sums = counter_sums(counter_topic(root).stream(spark, "earliest"), registry(spark, root))
    return aggregate_to_table(spark, sums, work, ["id", "name"], "update").read(spark)


def handle_and_commit(spark: SparkSession, source: TopicSource, reg: Registry, work: str,
                      writer: PartitionWriter | None = None,
                      trigger: dict | None = None,
                      registry_each_batch: Callable[[], Registry] | None = None,
                      value_subject: str = VALUE_SUBJECT,
                      key_subject: str = KEY_SUBJECT) -> DataFrame:
    """Handle a topic batch by batch, committing offset ranges only after handling.

    Keys and values are decoded (undecodable ones as null). By default each
    batch's decoded records are written to a table, one folder per batch; a
    ``writer`` instead takes the rows of each partition (see
    :mod:`streamtables.sinks.partition_writer`). Empty batches are skipped. After
    a batch is handled its per-partition ranges are written to the offset ledger;
    a batch that fails commits nothing and is read again after a restart (at least
    once). By default a live broker is read every 10 seconds, and a stored dump,
    which has no arrival pace, as fast as it can be. With ``registry_each_batch`` the schemas are
    read again for every batch, so ids registered while the stream runs are
    decoded from the next batch on. Returns the committed position per (topic,
    partition).
    """
    stream = source.stream(spark, "earliest")
    # A topic without messages has a ledger without rows.
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(f"{work}/ledger/_batch=-1")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch.persist()
        try:
            current = registry_each_batch() if registry_each_batch is not None else reg
            decoded = decode_messages(batch, current, value_subject=value_subject,
                                      key_subject=key_subject)
            records = decoded.select("topic", "partition", "offset",
                                     F.col("k.value").alias("key"),
                                     F.when(F.col("v.status") == RECORD, F.col("v.value"))
                                     .alias("value"))
            if writer is None:
                records.write.mode("overwrite").parquet(f"{work}/handled/_batch={batch_id}")
            else:
                write_partitions(records, batch_id, writer)
            offsets_in_batch(batch).withColumn("batch_id", F.lit(batch_id)).write.mode(
                "overwrite").parquet(f"{work}/ledger/_batch={batch_id}")
        finally:
            batch.unpersist()

    if trigger is None and source.is_kafka:
        trigger = {"processingTime": "10 seconds"}
    start(stream, f"{work}/checkpoint", handle, "append", trigger).awaitTermination()
    ledger = spark.read.parquet(f"{work}/ledger")
    return (ledger.groupBy("topic", "partition")
            .agg(F.min("from_offset").alias("from_offset"),
                 F.max("until_offset").alias("until_offset"),
                 F.sum("messages").alias("messages")))


def direct_avro_offset_commit(spark: SparkSession, root: str) -> DataFrame:
    """The counter topic handled partition by partition, with offsets committed after each batch.

    The executors report what each partition held.
    """
    return handle_and_commit(spark, counter_topic(root), registry(spark, root),
                             run_folder(spark, "direct_avro_offset_commit"), PartitionReport())


def envelope_relay_as_text(spark: SparkSession, root: str) -> DataFrame:
    """Relay every message to another topic as one ``[key,value,topic,...]`` text line.

    Nothing is decoded: binary prints as lower-case hex, null as ``null``,
    numbers in decimal and the timestamp in UTC.
    Messages are published with no key as they arrive; the published values
    are returned.
    """
    work = run_folder(spark, "envelope_relay_as_text")
    stream = counter_topic(root).stream(spark, "earliest")
    relay = stream.select(bracketed_row(stream, ENVELOPE_COLUMNS).alias("value"))
    sink = TopicSink(f"{TOPIC}-relay", path=f"{work}/topic")
    run_available(relay, f"{work}/checkpoint", sink.publish, "append")
    return sink.read(spark).select("value")


def framed_publish(spark: SparkSession, root: str, version: int = 1) -> DataFrame:
    """Re-encode counter records to one schema version, frame them and publish with no key.

    A message qualifies when it decodes to a record whose id, name, count and
    modified are all present, with id an int or ASCII-digit text that fits a
    32-bit int. Others go to quarantine. Returns the published rows with the
    partition and offset of their source message.
    """
    work = run_folder(spark, "framed_publish")
    reg = registry(spark, root)
    target_id, target_schema = reg.version(VALUE_SUBJECT, version)
    int_id_writers = reg.ids_where_field_is("id", "int")
    decoded = counter_topic(root).read(spark).select(
        "partition", "offset",
        decode_framed(F.col("value"), reg, reg.latest_shape(VALUE_SUBJECT)).alias("v"))
    v = F.col("v.value")
    digits = v["id"].rlike(r"\A[0-9]+\z")
    id_int = F.when(F.col("v.schema_id").isin(*int_id_writers) | digits, v["id"].try_cast("int"))
    shaped = decoded.select("partition", "offset", F.col("v.status").alias("status"),
                            F.struct(id_int.alias("id"), v["name"].alias("name"),
                                     v["count"].alias("count"),
                                     v["modified"].alias("modified")).alias("r"))
    fits = ((F.col("status") == RECORD) & F.col("r.id").isNotNull()
            & F.col("r.name").isNotNull() & F.col("r.count").isNotNull()
            & F.col("r.modified").isNotNull())
    write_split(shaped, fits, f"{work}/decoded")
    accepted = read_outcome(spark, f"{work}/decoded", ACCEPTED, ["partition", "offset", "r"])
    published = accepted.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.lit(None).cast("binary").alias("key"),
        avro.frame(target_id, avro.encode(F.col("r"), target_schema)).alias("value"))
    published.write.mode("overwrite").parquet(f"{work}/published")
    out = spark.read.parquet(f"{work}/published")
    TopicSink(f"{TOPIC}-v{version}", path=f"{work}/topic").publish(out, 0)
    return out


def framed_decode_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How every counter-topic message decodes: message count per schema id and outcome.

    Outcomes are ``record``, ``bare value``, ``null message``, ``not framed``,
    ``unknown schema id`` and ``malformed body``; the subject and version of
    known ids come from the registry. This is the report to watch when
    messages start landing in quarantine.
    """
    reg = registry(spark, root)
    decoded = counter_topic(root).read(spark).select(
        decode_framed(F.col("value"), reg, reg.latest_shape(VALUE_SUBJECT)).alias("v"))
    outcomes = (decoded.groupBy(F.col("v.schema_id").alias("schema_id"),
                                F.col("v.status").alias("status"))
                .agg(F.count(F.lit(1)).alias("messages")))
    subjects = read_table(spark, root, "registry_schemas").select("schema_id", "subject",
                                                                  "version")
    return outcomes.join(subjects, "schema_id", "left").select(
        "schema_id", "subject", "version", "status", "messages")


# Per-partition committed range of the counter topic, for DuckDB.
DIRECT_AVRO_OFFSET_COMMIT_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(*) AS messages
FROM envelopes WHERE topic = 'counter-updates' GROUP BY topic, "partition"
"""
