"""Streaming: output modes, restarts, keyed targets, topics, sinks and failure recovery."""

import datetime

import pytest

from streamtables.operators.counts import token_counts
from streamtables.sinks.jdbc import check_batch_keys, merge_statement
from streamtables.sinks.keyed_table import BatchLogTable
from streamtables.sources.lines import LINE_SCHEMA, stored_lines
from streamtables.streaming.runner import run_available

BATCHES = ["red blue red", "blue green", "red"]


def _write_batches(spark, folder, lines, first=0):
    """One file per batch, written in order so they arrive in order."""
    for i, line in enumerate(lines, start=first):
        spark.createDataFrame([(line, datetime.datetime(2026, 3, 2, 0, 0, i))], LINE_SCHEMA) \
            .coalesce(1).write.parquet(f"{folder}/batch{i}")


def _run(spark, folder, work, mode):
    seen = []

    def handle(batch, batch_id):
        seen.append(sorted((r.value, r["count"]) for r in batch.collect()))

    lines = stored_lines(spark, folder, max_files_per_trigger=1)
    run_available(token_counts(lines), f"{work}/checkpoint", handle, mode)
    return seen


def test_complete_and_update_batches(spark, tmp_path):
    _write_batches(spark, tmp_path / "in", BATCHES)
    complete = _run(spark, str(tmp_path / "in"), str(tmp_path / "c"), "complete")
    update = _run(spark, str(tmp_path / "in"), str(tmp_path / "u"), "update")
    assert complete == [[("blue", 1), ("red", 2)], [("blue", 2), ("green", 1), ("red", 2)],
                        [("blue", 2), ("green", 1), ("red", 3)]]
    assert update == [[("blue", 1), ("red", 2)], [("blue", 2), ("green", 1)], [("red", 3)]]


def test_restart_resumes_from_checkpoint(spark, tmp_path):
    _write_batches(spark, tmp_path / "in", BATCHES[:2])
    first = _run(spark, str(tmp_path / "in"), str(tmp_path / "w"), "update")
    _write_batches(spark, tmp_path / "in", BATCHES[2:], first=2)
    second = _run(spark, str(tmp_path / "in"), str(tmp_path / "w"), "update")
    assert first == [[("blue", 1), ("red", 2)], [("blue", 2), ("green", 1)]]
    assert second == [[("red", 3)]]


def test_keyed_table_replace_on_match_and_replay(spark, tmp_path):
    schema = "value string, count long"
    target = BatchLogTable(str(tmp_path / "t"), spark.createDataFrame([], schema).schema,
                           ["value"]).create(spark, spark.createDataFrame([("a", 1), ("b", 2)],
                                                                          schema))
    batch = spark.createDataFrame([("a", 5), ("o'k", 3)], schema)
    target.write_batch(batch, 0)
    expected = [("a", 5), ("b", 2), ("o'k", 3)]
    assert sorted(tuple(r) for r in target.read(spark).collect()) == expected
    target.write_batch(batch, 0)
    assert sorted(tuple(r) for r in target.read(spark).collect()) == expected


def test_merge_statement_and_key_check(spark):
    sql = merge_statement("t", "s", ["value"], ["value", "count"])
    assert sql.startswith('MERGE INTO t t USING s s ON t."value" = s."value"')
    assert 'UPDATE SET "count" = s."count"' in sql
    mysql = merge_statement("t", "s", ["value"], ["value", "count"], dialect="mysql")
    assert "ON DUPLICATE KEY UPDATE `count` = VALUES(`count`)" in mysql
    bad = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "value string, count long")
    assert check_batch_keys(bad, ["value"]).count() == 2


@pytest.mark.parametrize("lines", [["a b", "b"], ["x", " ", "", "x  y "]])
def test_final_counts_do_not_depend_on_batches(spark, tmp_path, lines):
    _write_batches(spark, tmp_path / "one", lines)
    seen = _run(spark, str(tmp_path / "one"), str(tmp_path / "w"), "update")
    final = {}
    for batch in seen:
        final.update(dict(batch))
    together = spark.createDataFrame([(x,) for x in lines], "value string")
    assert final == {r.value: r["count"] for r in token_counts(together).collect()}


def test_per_batch_counts_carry_nothing_over(spark, tmp_path):
    from streamtables.streaming.aggregates import per_batch
    _write_batches(spark, tmp_path / "in", BATCHES)
    schema = "value string, count long, batch_id long"
    sink = BatchLogTable(str(tmp_path / "out"), spark.createDataFrame([], schema).schema,
                         ["value", "batch_id"]).create(spark)
    lines = stored_lines(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    run_available(lines, str(tmp_path / "ck"), per_batch(token_counts, sink), "append")
    got = sorted((r.batch_id, r.value, r["count"]) for r in sink.read(spark).collect())
    assert got == [(0, "blue", 1), (0, "red", 2), (1, "blue", 1), (1, "green", 1), (2, "red", 1)]


def test_compacted_reads_equal_full_reads(spark, tmp_path):
    schema = spark.createDataFrame([], "value string, count long").schema
    table = BatchLogTable(str(tmp_path / "t"), schema, ["value"]).create(
        spark, spark.createDataFrame([("base", 1), ("a", 0)], schema))
    store = table.writer(spark, compact_every=2)
    batches = [[("a", 1)], [("b", 1), ("a", 2)], [("c", 5)], [("a", 3)], [("b", 7)]]
    for i, rows in enumerate(batches):
        store(spark.createDataFrame(rows, schema), i)
    assert table.last_compaction(spark) == 4
    store(spark.createDataFrame(batches[2], schema), 2)
    got = {r.value: r["count"] for r in table.read(spark).collect()}
    assert got == {"base": 1, "a": 3, "b": 7, "c": 5}


def test_run_until_any_stops(spark, tmp_path):
    from streamtables.streaming.runner import run_until_any_stops, start
    _write_batches(spark, tmp_path / "in", BATCHES)
    lines = stored_lines(spark, str(tmp_path / "in"))
    seen = []
    # Handlers must run their batch: stateful queries check that every state store committed.
    bounded = start(token_counts(lines), str(tmp_path / "a"),
                    lambda b, i: seen.append((i, b.count())), "update")
    endless = start(token_counts(lines), str(tmp_path / "b"), lambda b, i: b.count(), "update",
                    {"processingTime": "1 second"})
    run_until_any_stops(spark, [bounded, endless])
    assert not endless.isActive and seen == [(0, 3)]


def test_a_failing_query_stops_its_partner(spark, tmp_path):
    import pytest
    from streamtables.streaming.runner import run_all, start
    _write_batches(spark, tmp_path / "in", BATCHES)
    lines = stored_lines(spark, str(tmp_path / "in"))

    def fail(batch, batch_id):
        raise RuntimeError("made-up failure for the test")

    failing = start(token_counts(lines), str(tmp_path / "a"), fail, "update")
    endless = start(token_counts(lines), str(tmp_path / "b"), lambda b, i: b.count(), "update",
                    {"processingTime": "1 second"})
    with pytest.raises(Exception, match="made-up failure"):
        run_all([failing, endless])
    assert not endless.isActive


def test_a_batch_that_fails_after_writing_is_replayed_once(spark, tmp_path):
    """A batch dies after its output is written; the restart replays it without double counts."""
    import pytest
    from streamtables.streaming.aggregates import aggregate_to_table
    _write_batches(spark, tmp_path / "in", BATCHES)
    lines = stored_lines(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    crashes = []

    def crash_once(batch, batch_id):
        if batch_id == 1 and not crashes:
            crashes.append(batch_id)
            raise RuntimeError("made-up crash after the batch was written")

    work = str(tmp_path / "w")
    with pytest.raises(Exception, match="made-up crash"):
        aggregate_to_table(spark, token_counts(lines), work, ["value"], also=crash_once)
    table = aggregate_to_table(spark, token_counts(lines), work, ["value"], also=crash_once,
                               resume=True)
    got = {r.value: r["count"] for r in table.read(spark).collect()}
    assert crashes == [1] and got == {"red": 3, "blue": 2, "green": 1}


def test_cell_stream_survives_a_crash_after_writing_a_batch(spark, tmp_path, monkeypatch):
    """The batch is written, but the job dies before Spark records it; the replay replaces it."""
    from streamtables.operators import cells as C
    from streamtables.plans import cells as jobs
    from streamtables.sinks.cell_changes import read_cells, write_cells, write_changes
    schema = "seq long, op string, row_key string, family string, qualifier string, value string"
    log = [(10, "put", "1", "basic", "name", "a"), (11, "delete_row", "1", None, None, None), (12, "put", "2", "basic", "age", "9")]
    spark.createDataFrame(log, schema).write.parquet(str(tmp_path / "in"))
    folder = str(tmp_path / "cells")
    write_cells(spark.createDataFrame([("1", "basic", "age", "5", 1)], C.CELL_SCHEMA), folder)

    def run():
        jobs.apply_mutation_stream(spark, folder, ["basic"], spark.readStream.schema(schema).parquet(str(tmp_path / "in")), str(tmp_path / "w"))

    def write_then_crash(*batch):
        write_changes(*batch)
        raise RuntimeError("made-up crash after the batch was written")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "write_changes", write_then_crash)
        with pytest.raises(Exception, match="made-up crash"):
            run()
    run()
    assert [tuple(r) for r in read_cells(spark, folder).collect()] == [("2", "basic", "age", "9", 12)]


def test_console_sink_runs_each_batch(spark, tmp_path):
    from streamtables.streaming.runner import start_console
    _write_batches(spark, tmp_path / "in", BATCHES[:1])
    lines = stored_lines(spark, str(tmp_path / "in"))
    query = start_console(token_counts(lines), str(tmp_path / "ck"), "complete")
    query.awaitTermination()
    progress = [p for p in query.recentProgress if p["numInputRows"]]
    assert "Console" in progress[0]["sink"]["description"]
    assert progress[0]["numInputRows"] == 1


def test_topic_started_at_latest_skips_messages_already_there(spark, tmp_path):
    from streamtables.sources.topic import ENVELOPE_SCHEMA, TopicSource, present_files

    def messages(rows):
        # Made-up envelopes: (partition, offset, text).
        return spark.createDataFrame(
            [(None, t.encode(), "t", p, o, datetime.datetime(2026, 3, 2), 1) for p, o, t in rows],
            ENVELOPE_SCHEMA)

    topic = tmp_path / "topic"
    messages([(0, 0, "old"), (0, 1, "old"), (1, 0, "old")]).write.parquet(str(topic / "a"))
    source = TopicSource("t", path=str(topic))
    present_files(spark, source).write.parquet(str(tmp_path / "present"))
    seen = []

    def handle(batch, batch_id):
        seen.extend((r.partition, r.offset) for r in batch.collect())

    def run():
        stream = source.stream(spark, "latest", spark.read.parquet(str(tmp_path / "present")))
        run_available(stream, str(tmp_path / "ck"), handle, "append")

    run()
    messages([(0, 2, "new"), (1, -1, "new, lower offset"), (2, 0, "new")]).write.parquet(str(topic / "b"))
    run()
    assert sorted(seen) == [(0, 2), (1, -1), (2, 0)]


def test_text_files_stream_as_lines(spark, tmp_path):
    from streamtables.sources.lines import text_lines
    folder = tmp_path / "text"
    folder.mkdir()
    (folder / "part-0.txt").write_text("red blue red\n\n  \nblue\n")
    got = {}

    def handle(batch, batch_id):
        got.update({r.value: r["count"] for r in batch.collect()})

    run_available(token_counts(text_lines(spark, str(folder))), str(tmp_path / "ck"), handle,
                  "update")
    assert got == {"red": 2, "blue": 2, "": 1}


def test_jdbc_upsert_rejects_bad_keys_before_connecting(spark):
    import pytest
    from streamtables.sinks.jdbc import JdbcUpsert
    # A made-up URL: the batch must be refused before any connection is tried.
    sink = JdbcUpsert("jdbc:unused:nowhere", "totals", ["value"], {"user": "nobody"})
    assert sink.staging.startswith("totals_staging_")
    repeated = spark.createDataFrame([("a", 1), ("a", 2)], "value string, count long")
    with pytest.raises(ValueError, match="null or repeated keys"):
        sink(repeated, 0)
    nulls = spark.createDataFrame([(None, 1)], "value string, count long")
    with pytest.raises(ValueError, match="null or repeated keys"):
        sink(nulls, 1)


@pytest.mark.parametrize("file_format", ["avro", "orc", "json"])
def test_topics_dumped_in_other_formats(spark, tmp_path, file_format):
    from streamtables.sources.avro_files import AVRO_FORMAT_CLASS
    from streamtables.sources.topic import ENVELOPE_SCHEMA, TopicSource
    # Made-up envelopes of two topics.
    rows = [(b"k", b"v1", "t", 0, 0, datetime.datetime(2026, 3, 2), 0),
            (None, b"v2", "t", 1, 5, datetime.datetime(2026, 3, 3), 1),
            (None, None, "other", 0, 1, datetime.datetime(2026, 3, 4), 0)]
    writer = spark.createDataFrame(rows, ENVELOPE_SCHEMA).write
    writer.format(AVRO_FORMAT_CLASS if file_format == "avro" else file_format).save(
        str(tmp_path / "dump"))
    source = TopicSource("t", path=str(tmp_path / "dump"), file_format=file_format)
    got = sorted((r.partition, r.offset, r.value) for r in source.read(spark).collect())
    assert got == [(0, 0, b"v1"), (1, 5, b"v2")]
    seen = []
    run_available(source.stream(spark), str(tmp_path / "ck"),
                  lambda batch, _: seen.extend(r.offset for r in batch.collect()), "append")
    assert sorted(seen) == [0, 5]
