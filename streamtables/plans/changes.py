"""Current state kept from topics of changes: each key's newest message decides.

Newest means the highest timestamp, then the highest offset, then the highest
partition. Spark's streaming state holds the newest change of every key, so
arrival order, replays and repeated messages make no difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from streamtables.functions.text import as_text, delimited_fields
from streamtables.operators.cells import PUT
from streamtables.operators.counts import SEARCH_FIELDS
from streamtables.operators.framed import NULL, RECORD, decode_framed
from streamtables.plans.counters import VALUE_SUBJECT, counter_topic, registry
from streamtables.plans.search import search_topic
from streamtables.session import run_folder
from streamtables.sinks.cell_changes import read_cells, write_changes
from streamtables.sinks.keyed_table import BatchLogTable
from streamtables.sinks.quarantine import quarantine_writer
from streamtables.sources.registry import Registry
from streamtables.sources.topic import TopicSource
from streamtables.streaming.runner import run_all, start

#: A counter as its table holds it, whatever version of the schema a message has.
COUNTER = (StructType().add("id", "string").add("name", "string").add("count", "integer")
           .add("modified", "long").add("zone", "string"))
#: The family of the searches in a user's row.
SEARCHES = "searches"


def _newest(value: Column) -> Column:
    """``value`` of the newest message of a group."""
    return F.max_by(value, F.struct("timestamp", "offset", "partition"))


def current_counters(spark: SparkSession, source: TopicSource, reg: Registry, work: str) -> DataFrame:
    """Counters as their newest changes leave them, deleted ones gone.

    A record of the counter schema updates a counter and a null value deletes it.
    The key names the counter; where it can't be read, the record's id does. All
    else goes to ``work``/quarantine. A restart with the same ``work`` goes on
    where the last run stopped.
    """
    decoded = source.stream(spark).select(
        "partition", "offset", "timestamp", decode_framed(F.col("value"), reg, COUNTER).alias("v"),
        decode_framed(F.col("key"), reg, StringType()).alias("k"))
    update = (F.col("v.status") == RECORD) & F.col("v.schema_id").isin(reg.ids(VALUE_SUBJECT))
    deletion = F.col("v.status") == NULL
    changes = decoded.select("partition", "offset", "timestamp", F.coalesce("k.value", F.when(update, F.col("v.value.id"))).alias("id"),
                             deletion.alias("deleted"), F.col("v.value").alias("row"), "v.status", (F.coalesce(update, F.lit(False)) | deletion).alias("change"))
    valid = F.col("change") & F.col("id").isNotNull()
    newest = changes.where(valid).groupBy("id").agg(_newest(F.struct("deleted", "row")).alias("last"))
    table = BatchLogTable(f"{work}/table", newest.schema, ["id"]).open(spark)
    reason = F.when(F.col("change"), F.lit("no id")).otherwise(F.concat(F.lit("no counter change: "), "status"))
    rejected = changes.where(~valid).select("partition", "offset", "timestamp", reason.alias("reason"))
    run_all([start(newest, f"{work}/checkpoint", table.writer(spark), "update"),
             start(rejected, f"{work}/quarantine_checkpoint", quarantine_writer(work), "append")])
    return table.read(spark).where("NOT last.deleted").select("id", *[f"last.row.{f}" for f in COUNTER.names if f != "id"])


def counter_current_state(spark: SparkSession, root: str) -> DataFrame:
    """The counter table rebuilt from its change topic."""
    return current_counters(spark, counter_topic(root), registry(spark, root), run_folder(spark, "counter_current_state"))


def store_search_history(spark: SparkSession, source: TopicSource, folder: str, work: str, trigger: dict | None = None) -> None:
    """Put each search into the row of its user: one cell per term, holding the order of its newest search.

    The cell table lies in ``folder`` (see ``sinks.cell_changes``). Messages that are
    null, too short or without a user go to ``work``/quarantine. Each batch carries
    the newest value of the cells it touched, so its number serves as their seq, and
    a batch that is applied again changes nothing.
    """
    fields, complete = delimited_fields(F.col("line"), ",", SEARCH_FIELDS)
    lines = source.stream(spark).select(as_text(F.col("value")).alias("line"), "partition", "offset", "timestamp")
    parsed = lines.select(*fields, "line", "partition", "offset", "timestamp", complete.alias("complete"))
    valid = F.col("complete") & (F.col("userid") != "")
    newest = parsed.where(valid).groupBy("userid", "searchname").agg(_newest(F.col("retorder")).alias("value"))
    reason = F.when(F.col("line").isNull(), "null message").when(F.col("complete"), "no user").otherwise("too few fields")
    rejected = parsed.where(~F.coalesce(valid, F.lit(False))).select("partition", "offset", "timestamp", reason.alias("reason"))

    def store(batch: DataFrame, batch_id: int) -> None:
        puts = batch.select(F.lit(batch_id).cast("long").alias("seq"), F.lit(PUT).alias("op"), F.col("userid").alias("row_key"),
                            F.lit(SEARCHES).alias("family"), F.col("searchname").alias("qualifier"), "value")
        write_changes(puts, folder, batch_id)

    run_all([start(newest, f"{work}/checkpoint", store, "update", trigger),
             start(rejected, f"{work}/quarantine_checkpoint", quarantine_writer(work), "append", trigger)])


def search_history_to_cells(spark: SparkSession, root: str) -> DataFrame:
    """The search log as a wide-column table with a row per user and a cell per term."""
    work = run_folder(spark, "search_history_to_cells")
    store_search_history(spark, search_topic(root), f"{work}/cells", work)
    return read_cells(spark, f"{work}/cells").select("row_key", "family", "qualifier", "value")
