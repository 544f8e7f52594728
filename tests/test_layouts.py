"""Stored tables read the same from one file, a folder of part files, or a partitioned folder."""

import os
import time

import pytest
from streamtables.plans import counters, search, words
from streamtables.sources.json_docs import infer_schema
from streamtables.sources.tables import stream_table
from streamtables.sources.topic import TopicSource

TABLES = ("envelopes", "socket_lines", "registry_schemas", "word_totals")


@pytest.fixture(scope="module")
def layouts(spark, data_dir, tmp_path_factory):
    """The small tables again, as part files and with messages partitioned by topic."""
    small = f"{data_dir}/sf0.001"
    parts, split = (str(tmp_path_factory.mktemp(n)) for n in ("parts", "split"))
    for name in TABLES:
        table = spark.read.parquet(f"{small}/{name}.parquet")
        table.repartition(3).write.parquet(f"{parts}/{name}.parquet")
        by = ["topic"] if name == "envelopes" else []
        table.write.partitionBy(*by).parquet(f"{split}/{name}.parquet")
    return small, parts, split


@pytest.mark.parametrize("query", [
    words.running_word_count, words.direct_batch_word_count, words.socket_word_count_to_jdbc,
    search.search_log_to_table, search.search_counts_to_jdbc, counters.framed_consumer_listing,
    counters.counter_sums_to_jdbc, counters.direct_avro_offset_commit])
def test_every_layout_gives_the_same_rows(spark, layouts, query):
    one, *others = (sorted(map(str, query(spark, root).collect())) for root in layouts)
    assert one
    for rows in others:
        assert rows == one


def test_late_files_with_old_dates_are_read(spark, tmp_path):
    folder = str(tmp_path / "t.parquet")
    for number, age in ((1, 0), (2, 30)):
        spark.range(number).coalesce(1).write.mode("append").parquet(folder)
        for name in os.listdir(folder):
            if name.startswith("part") and os.stat(f"{folder}/{name}").st_mtime > time.time() - 3600 * (age > 0):
                os.utime(f"{folder}/{name}", (time.time() - 86400 * age,) * 2)
    query = (stream_table(spark, str(tmp_path), "t", 1).writeStream.format("memory").queryName("late")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("late").count() == 3


def test_empty_topic_has_no_rows(spark, layouts):
    assert TopicSource.stored("no such topic", layouts[0]).read(spark).count() == 0


def test_inference_keeps_names_and_documents_with_repeated_keys(spark):
    rows = spark.createDataFrame([('{"FLOAT rate": 1.5, "a": 1, "a": 2}',), ('{"b": "x"} y',)], "body string")
    assert infer_schema(rows, "body").simpleString() == "struct<FLOAT rate:double,a:bigint>"
