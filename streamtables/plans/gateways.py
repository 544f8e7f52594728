"""Status messages of network gateways, whose Avro schemas are nested and named."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import MapType, StringType, StructType

from streamtables.operators.framed import RECORD, decode_framed
from streamtables.session import run_folder
from streamtables.sinks.partition_files import PartitionFiles
from streamtables.sinks.partition_writer import PartitionWriter, write_partitions
from streamtables.sinks.split import ACCEPTED, read_outcome, write_split
from streamtables.sources.registry import Registry
from streamtables.sources.tables import read_table
from streamtables.sources.topic import TopicSource
from streamtables.streaming.runner import start

TOPIC = "gateway-status"
SUBJECT = f"{TOPIC}-value"
#: A status as its table holds it, whatever version of the schema a message has.
STATUS = (StructType().add("site", "string").add("state", "string").add("prior_state", "string").add("serial", "binary")
          .add("labels", MapType(StringType(), StringType())).add("load", "double")
          .add("uplink", StructType().add("host", "string").add("port", "integer").add("state", "string")).add("at", "long"))


def _registry(spark: SparkSession, root: str) -> Registry:
    """All schemas, whenever registered."""
    columns = ["schema_id", "subject", "version", "schema"]
    return Registry.from_table(read_table(spark, root, "registry_schemas").select(columns).union(read_table(spark, root, "registry_updates").select(columns)))


def gateway_status_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Every status message that decodes as a typed row, with its position.

    All are written once, split by outcome; those that can't be decoded stay in the
    quarantined part with a reason.
    """
    work = run_folder(spark, "gateway_status_to_table")
    messages = TopicSource.stored(TOPIC, root, "envelopes_later").read(spark)
    decoded = messages.select("partition", "offset", decode_framed(F.col("value"), _registry(spark, root), STATUS).alias("v"))
    rows = decoded.select("partition", "offset", "v.schema_id", "v.value.*", F.col("v.status").alias("reason"))
    write_split(rows, F.col("reason") == RECORD, f"{work}/decoded")
    return read_outcome(spark, f"{work}/decoded", ACCEPTED, ["partition", "offset", "schema_id", *STATUS.names])


def _runs(rows: DataFrame, within: list[str], order: Column) -> DataFrame:
    """rows with `run`, which rises in each group whenever `down` changes."""
    by = Window.partitionBy(*within).orderBy(order)
    return rows.withColumn("_turn", (F.lag("down").over(by) != F.col("down")).cast("int")).withColumn("run", F.coalesce(F.sum("_turn").over(by), F.lit(0))).drop("_turn")


def gateway_outages(spark: SparkSession, root: str) -> DataFrame:
    """Every outage of every site: from its first report that says DOWN to the next that doesn't, and how many reports show it.

    Runs of equal reports are first found within each day, so a site that reports all
    the time is spread over many tasks, and only its runs are put together.
    """
    registry = _registry(spark, root)
    messages = TopicSource.stored(TOPIC, root, "envelopes_later").read(spark)
    shape = StructType([f for f in STATUS if f.name in ("site", "state", "at")])
    decoded = messages.select("partition", "offset", "timestamp", decode_framed(F.col("value"), registry, shape).alias("v"))
    reports = (decoded.where((F.col("v.status") == RECORD) & F.col("v.schema_id").isin(registry.ids(SUBJECT)))
               .select("v.value.site", F.coalesce(F.col("v.value.state") == "DOWN", F.lit(False)).alias("down"), F.struct("v.value.at", "timestamp", "offset", "partition").alias("place")).distinct())
    daily = (_runs(reports.withColumn("day", F.floor(F.col("place.at") / 86_400_000)), ["site", "day"], F.col("place"))
             .groupBy("site", "day", "run", "down").agg(F.min("place").alias("place"), F.count("*").alias("reports")))
    whole = _runs(daily.drop("run"), ["site"], F.col("place")).groupBy("site", "run", "down").agg(F.min("place").alias("place"), F.sum("reports").alias("reports"))
    following = F.lead("place.at").over(Window.partitionBy("site").orderBy("run"))
    return whole.withColumn("down_until", following).where("down").select("site", F.col("place.at").alias("down_from"), "down_until", "reports")


#: What orders a site's reports, and a row of the status board: a report's site, status and place in that order.
PLACE = ["at", "time", "offset", "partition"]
BOARD = pa.schema([("site", pa.string()), ("state", pa.string()), ("host", pa.string()), ("port", pa.int32()),
                   ("at", pa.int64()), ("time", pa.int64()), ("offset", pa.int64()), ("partition", pa.int32())])


def newest_reports(reports: DataFrame) -> DataFrame:
    """The newest row of each site."""
    newest = F.max(F.struct(*PLACE, "state", "host", "port")).alias("r")
    return reports.groupBy("site").agg(newest).select("site", *(f"r.{name}" for name in BOARD.names[1:]))


def keep_status_board(stream: DataFrame, registry: Registry, writer: PartitionWriter, work: str, trigger: dict | None = None) -> StreamingQuery:
    """Give each batch's newest report of every site to a writer, partition by partition.

    Rows have the columns of BOARD. A later batch can bring an older report, so the
    target keeps a row unless the new one is higher in the order of PLACE. Messages
    that are no report go to the quarantine in work, by batch; started again with the
    same work folder, the query resumes. Without a trigger it stops after what is there.
    """
    shape = StructType([f for f in STATUS if f.name in ("site", "state", "uplink", "at")])
    decoded = stream.select("partition", "offset", F.unix_micros("timestamp").alias("time"), decode_framed(F.col("value"), registry, shape).alias("v"))
    is_report = F.coalesce((F.col("v.status") == RECORD) & F.col("v.schema_id").isin(registry.ids(SUBJECT)), F.lit(False))

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            batch.where(~is_report).select("partition", "offset", "v.schema_id", F.col("v.status").alias("reason")).write.mode("overwrite").parquet(f"{work}/quarantine/_batch={epoch}")
            reports = batch.where(is_report).select("v.value.site", "v.value.state", "v.value.uplink.host", "v.value.uplink.port", "v.value.at", "time", "offset", "partition")
            write_partitions(newest_reports(reports), epoch, writer)
        finally:
            batch.unpersist()

    return start(decoded, f"{work}/checkpoint", handle, "append", trigger)


def gateway_status_board(spark: SparkSession, root: str) -> DataFrame:
    """The newest status of every gateway site, kept up to date by a writer on the executors."""
    work = run_folder(spark, "gateway_status_board")
    board = PartitionFiles(f"{work}/board", BOARD)
    stream = TopicSource.stored(TOPIC, root, "envelopes_later").stream(spark, "earliest")
    keep_status_board(stream, _registry(spark, root), board, work).awaitTermination()
    return newest_reports(board.read(spark)).select("site", "state", "host", "port", "at")
