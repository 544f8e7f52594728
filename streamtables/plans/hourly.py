"""Totals by the hour in which something happened, however late its message came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamtables.operators.framed import RECORD, decode_framed
from streamtables.plans.counters import TOPIC, VALUE_SUBJECT
from streamtables.plans.delivery import message_content
from streamtables.session import run_folder
from streamtables.sinks.split import ACCEPTED, read_outcome, write_split
from streamtables.sources.registry import Registry
from streamtables.sources.tables import read_table
from streamtables.sources.topic import TopicSource
from streamtables.streaming.runner import run_available

HOUR_MS = 3_600_000
#: What the totals need of a counter record, whatever version of the schema it has.
UPDATE = StructType().add("id", "string").add("count", "long").add("modified", "long")


def land_updates(messages: DataFrame, registry: Registry, work: str) -> None:
    """Store a stream of counter messages as typed updates, a folder for each batch, split from those that are no update.

    A batch that is handled again replaces its own folder, and the checkpoint sits in
    `work` too, so a later call takes up where the last one stopped.
    """
    decoded = messages.select("partition", message_content().alias("content"), decode_framed(F.col("value"), registry, UPDATE).alias("v"))
    typed = decoded.select("partition", "content", "v.schema_id", F.col("v.status").alias("reason"), "v.value.*")
    update = (F.col("reason") == RECORD) & F.col("schema_id").isin(registry.ids(VALUE_SUBJECT))
    run_available(typed, f"{work}/checkpoint", lambda batch, number: write_split(batch, update, f"{work}/updates/_batch={number}"), "append")


def hourly_totals(updates: DataFrame) -> DataFrame:
    """Updates and sum of counts per id and hour; an update that was sent or read again counts once."""
    once = updates.select("partition", "content", "id", "count", (F.col("modified") - F.pmod("modified", F.lit(HOUR_MS))).alias("hour_start")).distinct()
    return once.groupBy("id", "hour_start").agg(F.count("*").alias("updates"), F.sum("count").alias("total"))


def counter_hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each counter's updates and their sum by the hour in which they happened, over both dumps of the topic."""
    work = run_folder(spark, "counter_hourly_totals")
    columns = ["schema_id", "subject", "version", "schema"]
    schemas = read_table(spark, root, "registry_schemas").select(columns).union(read_table(spark, root, "registry_updates").select(columns))
    first, later = (TopicSource.stored(TOPIC, root, table).stream(spark) for table in ("envelopes", "envelopes_later"))
    land_updates(first.union(later), Registry.from_table(schemas), work)
    return hourly_totals(read_outcome(spark, f"{work}/updates", ACCEPTED, ["partition", "content", *UPDATE.names]))
