"""Jobs given their source, trigger, target and partition writer, on file streams and stand-ins."""

import collections
import datetime
import json
import pathlib
import time

import pytest
from pyspark.sql import functions as F

from streamtables.functions import avro
from streamtables.plans import counters, search, words
from streamtables.sinks.partition_writer import PartitionReport, write_partitions
from streamtables.sinks.topic import TopicSink
from streamtables.sources.lines import stored_lines
from streamtables.sources.registry import Registry
from streamtables.sources.topic import ENVELOPE_SCHEMA, TopicSource

NOW = datetime.datetime(2026, 3, 2)
COUNTER = {"type": "record", "name": "counter", "fields": [
    {"name": "id", "type": "int"}, {"name": "name", "type": "string"}, {"name": "count", "type": "int"}, {"name": "modified", "type": "long"}]}
EVERY = {"processingTime": "300 milliseconds"}


class Upserts:
    """Stands in for a SQL table: keeps the newest row of each key, and which batches came."""

    def __init__(self, *key):
        self.key, self.rows, self.batches = key, {}, []

    def __call__(self, batch, batch_id):
        rows = [r.asDict() for r in batch.collect()]
        if rows:
            self.batches.append(batch_id)
            self.rows |= {tuple(r[k] for k in self.key): r for r in rows}


def wait_for(condition):
    until = time.time() + 60
    while not condition() and time.time() < until:
        time.sleep(0.1)
    assert condition()


def lines(spark, folder, *texts):
    spark.createDataFrame([(t, NOW) for t in texts], "value string, timestamp timestamp").coalesce(1).write.mode("append").parquet(str(folder))


def envelopes(spark, folder, topic, values):
    """Made-up messages, three to a partition."""
    rows = [(None, v, topic, i // 3, i % 3, NOW, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).repartition(3, "partition").write.mode("append").parquet(str(folder))


def test_timed_batches_of_lines_reach_a_target(spark, tmp_path, capfd):
    target = Upserts("value")
    lines(spark, tmp_path / "in", "red blue", "red")
    query = words.count_tokens_into(stored_lines(spark, str(tmp_path / "in")), target, str(tmp_path / "work"), EVERY, echo_rows=1)
    try:
        for more in range(2):
            wait_for(lambda more=more: len(target.batches) == more + 1)
            assert query.isActive
            lines(spark, tmp_path / "in", "red green")
        wait_for(lambda: len(target.batches) == 3)
    finally:
        query.stop()
    assert {k: r["count"] for (k,), r in target.rows.items()} == {"red": 4, "blue": 1, "green": 2}
    assert "Batch 0: 2 rows" in capfd.readouterr().out


def test_second_tokens_and_search_terms_reach_a_target(spark, tmp_path):
    target = Upserts("value")
    lines(spark, tmp_path / "in", "a 1", "b 1", "short", "c 2")
    for query in words.count_second_tokens_into(stored_lines(spark, str(tmp_path / "in")), target, str(tmp_path / "w1")):
        query.awaitTermination()
    assert {k: r["count"] for (k,), r in target.rows.items()} == {"1": 2, "2": 1}
    assert [r.value for r in spark.read.parquet(str(tmp_path / "w1/quarantine")).collect()] == ["short"]

    target = Upserts("value")
    envelopes(spark, tmp_path / "topic", "s", [b"tea,u1,1", b"tea,u2,1", b"tea", b"ink,u1,2", None])
    for query in search.count_terms_into(TopicSource("s", path=str(tmp_path / "topic")).stream(spark), target, str(tmp_path / "w2")):
        query.awaitTermination()
    assert {k: r["count"] for (k,), r in target.rows.items()} == {"tea": 2, "ink": 1}
    assert spark.read.parquet(str(tmp_path / "w2/quarantine")).count() == 2


@pytest.fixture
def counter_messages(spark, tmp_path):
    """Nine made-up counter records on three partitions, and their registry."""
    values = spark.range(9).select(avro.frame(21, avro.encode(F.struct((F.col("id") % 2).cast("int").alias("id"), F.lit("n").alias("name"), F.col("id").cast("int").alias("count"), F.col("id").alias("modified")), COUNTER)).alias("v"))
    envelopes(spark, tmp_path / "topic", "c", [bytes(r.v) for r in values.collect()])
    reg = Registry({21: json.dumps(COUNTER), 11: '"string"'}, {21: ("counter-updates-value", 1), 11: ("counter-updates-key", 1)})
    return TopicSource("c", path=str(tmp_path / "topic")), reg


def test_counter_sums_reach_a_target(spark, tmp_path, counter_messages):
    source, reg = counter_messages
    target = Upserts("id", "name")
    counters.sum_counters_into(source.stream(spark), reg, target, str(tmp_path / "work")).awaitTermination()
    assert {int(k[0]): r["sum_count"] for k, r in target.rows.items()} == {0: 20, 1: 16}


def diary_keeper(folder):
    """A writer that is sent to the executors by value, as one defined in a notebook would be."""
    class Diary:
        """Writes down, in a folder that all can reach, what it is asked to do; fails once in the partition that holds record (1, 1)."""

        def __init__(self, folder):
            self.folder = folder

        def open(self, partition, epoch):
            self.name, self.seen = f"{epoch}-{partition}", []
            return True

        def process(self, row):
            failed = pathlib.Path(self.folder, "failed")
            if (row.partition, row.offset) == (1, 1) and not failed.exists():
                failed.touch()
                raise ValueError("made-up failure of one partition")
            self.seen.append((row.partition, row.offset))

        def close(self, error):
            with open(f"{self.folder}/{self.name}", "a") as page:
                page.write(json.dumps({"rows": self.seen, "error": str(error) if error else None}) + "\n")

    return Diary(str(folder))


def diary(folder):
    return {p.name: [json.loads(x) for x in p.read_text().splitlines()] for p in pathlib.Path(folder).iterdir() if p.name != "failed"}


def test_a_partition_that_fails_is_handled_again_before_offsets_are_committed(spark, tmp_path, counter_messages):
    source, reg = counter_messages
    (tmp_path / "diary").mkdir()
    run = lambda: counters.handle_and_commit(spark, source, reg, str(tmp_path / "work"), diary_keeper(tmp_path / "diary"))
    with pytest.raises(Exception, match="made-up failure"):
        run()
    assert spark.read.parquet(str(tmp_path / "work/ledger")).count() == 0
    ledger = run()
    assert sorted(tuple(r) for r in ledger.collect()) == [("c", p, 0, 3, 3) for p in range(3)]
    pages = diary(tmp_path / "diary")
    again = [entries for entries in pages.values() if entries[0]["error"]]
    assert len(again) == 1 and "made-up" in again[0][0]["error"] and again[0][-1]["error"] is None
    assert {name.split("-")[0] for name in pages} == {"0"}
    done = collections.Counter(tuple(r) for entries in pages.values() for r in entries[-1]["rows"])
    assert done == {(p, o): 1 for p in range(3) for o in range(3)}


def test_the_same_writer_serves_sparks_foreach(spark, tmp_path, counter_messages):
    source, _ = counter_messages
    (tmp_path / "diary").mkdir()
    (tmp_path / "diary/failed").touch()
    query = source.stream(spark).writeStream.foreach(diary_keeper(tmp_path / "diary")).option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert sum(len(e["rows"]) for entries in diary(tmp_path / "diary").values() for e in entries) == 9


def test_a_writer_may_skip_a_partition_and_reports_are_short(spark):
    class Never(PartitionReport):
        def open(self, partition, epoch):
            super().open(partition, epoch)
            return False

        def process(self, row):
            raise AssertionError("the partition was to be skipped")

    rows = spark.createDataFrame([(0, 5), (0, 6)], "partition int, offset long")
    write_partitions(rows, 1, Never())
    write_partitions(rows, 1, PartitionReport())


def test_the_last_published_batch_is_read_from_its_own_folder(spark, tmp_path):
    sink = TopicSink("t", path=str(tmp_path / "topic"))
    for batch in (2, 10, 9):
        sink.publish(spark.createDataFrame([(f"w{batch}",)], "value string"), batch)
    last = sink.last_batch(spark)
    assert [r.value for r in last.collect()] == ["w10"]
    assert "PartitionFilters: [isnotnull(_batch" in last._jdf.queryExecution().executedPlan().toString()
