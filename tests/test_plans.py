"""Whole jobs on the odd tables (nulls, repeated rows and keys) against plain Python."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from plain_python import count, decode_framed, jvm_split, replay, rows, topic_texts
from streamtables.plans import cells, counters, search, words


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_running_word_count(spark, odd):
    expected = count(t for r in rows(odd, "socket_lines") for t in jvm_split(r["value"], " "))
    got = {r.value: r["count"] for r in words.running_word_count(spark, odd, echo_rows=0).collect()}
    assert got == expected


def test_search_counts(spark, odd):
    expected = count(p[0] for _, text in topic_texts(odd, "search-events")
                     if len(p := jvm_split(text, ",")) >= 3)
    got = {r.value: r["count"] for r in search.search_counts_to_jdbc(spark, odd).collect()}
    assert got == expected


def test_direct_batch_word_count(spark, odd):
    def start(ts):
        return int(ts.timestamp()) // 10 * 10
    expected = count((start(r["timestamp"]), t) for r, text in topic_texts(odd, "csv-words")
                     for t in jvm_split(text, ","))
    got = {(int(r.batch_start.replace(tzinfo=datetime.timezone.utc).timestamp()), r.word):
           r["count"] for r in words.direct_batch_word_count(spark, odd).collect()}
    assert got == expected


def test_cells_replay(spark, odd):
    snapshot = [(r["row_key"], r["family"], r["qualifier"], r["value"], r["seq"])
                for r in rows(odd, "cell_snapshot")]
    log = [(r["seq"], r["op"], r["row_key"], r["family"], r["qualifier"], r["value"])
           for r in rows(odd, "cell_mutations")]
    expected, _ = replay(snapshot, log, {s[1] for s in snapshot})
    got = sorted((tuple(r) for r in cells.cells_apply_mutations(spark, odd).collect()), key=repr)
    assert got == expected
    streamed = sorted((tuple(r) for r in cells.cells_apply_mutations_stream(spark, odd).collect()),
                      key=repr)
    assert streamed == expected


def test_counter_sums_agree_across_paths(spark, odd):
    listing = counters.framed_consumer_listing(spark, odd)
    by_key = {(r.id, r.name): r.s for r in
              listing.groupBy("id", "name").agg(F.sum("count").alias("s")).collect()}
    sql_sums = {(r.id, r.name): r.sum_count
                for r in counters.counter_stream_sql_sum(spark, odd).collect()}
    upserted = {(r.id, r.name): r.sum_count
                for r in counters.counter_sums_to_jdbc(spark, odd).collect()}
    assert sql_sums == by_key
    assert upserted == {k: v for k, v in by_key.items() if None not in k}


def test_offset_ledger(spark, odd):
    expected = {}
    for r in rows(odd, "envelopes"):
        if r["topic"] != "counter-updates":
            continue
        lo, hi, n = expected.get(r["partition"], (r["offset"], r["offset"], 0))
        expected[r["partition"]] = (min(lo, r["offset"]), max(hi, r["offset"]), n + 1)
    got = {r.partition: (r.from_offset, r.until_offset - 1, r.messages)
           for r in counters.direct_avro_offset_commit(spark, odd).collect()}
    assert got == expected


def test_fan_out_changes_end_with_the_snapshot(spark, odd, tmp_path):
    from streamtables.sources.topic import TopicSource
    source = TopicSource("word-lines", path=odd, file_glob="envelopes.parquet")
    snapshots, changes = words.fan_out_word_counts(spark, source, str(tmp_path / "w"))
    expected = {k: str(v) for k, v in count(
        t for _, text in topic_texts(odd, "word-lines") for t in jvm_split(text, " ")).items()}
    last = snapshots.read(spark)
    top = last.agg(F.max("_batch")).first()[0]
    assert {r.value: r.key for r in last.where(F.col("_batch") == top).collect()} == expected
    assert {r.value: r.key for r in changes.last_per_value(spark).collect()} == expected


def _plain_decoded(odd):
    import json
    schemas = {r["schema_id"]: json.loads(r["schema"]) for r in rows(odd, "registry_schemas")}
    out = []
    for r in rows(odd, "envelopes"):
        if r["topic"] == "counter-updates":
            out.append((r, *decode_framed(r["value"], schemas)))
    return out


def test_decode_outcomes_and_listing_match_a_plain_decoder(spark, odd):
    plain = _plain_decoded(odd)
    expected = count((sid, status) for _, sid, status, _ in plain)
    got = {(r.schema_id, r.status): r.messages
           for r in counters.framed_decode_outcomes(spark, odd).collect()}
    assert got == expected

    def text(v):
        return None if v is None else str(v)
    want = count((r["partition"], r["offset"], text(d.get("id")), d.get("name"), d.get("count"))
                 if status == "record" else (r["partition"], r["offset"], None, None, None)
                 for r, _, status, d in plain)
    listing = counters.framed_consumer_listing(spark, odd).collect()
    assert count((x.partition, x.offset, x.id, x.name, x["count"]) for x in listing) == want


def test_short_messages_can_stop_the_job(spark, odd):
    with pytest.raises(Exception, match="too short"):
        search.search_log_counts_to_topic(spark, odd, on_short="fail")


PROFILE_FIELDS = ("id", "name", "count", "addr")


def _schemas(odd):
    import json
    return {r["schema_id"]: json.loads(r["schema"]) for r in rows(odd, "registry_schemas")}


def _latest(schemas_rows, subject):
    import json
    _, sid = max((r["version"], r["schema_id"]) for r in schemas_rows if r["subject"] == subject)
    return json.loads(next(r["schema"] for r in schemas_rows if r["schema_id"] == sid))


def _shape(decoded, latest):
    """A decoded record fitted to the latest counter fields, by exact name."""
    if not isinstance(decoded, dict):
        return None
    out = {}
    for field in latest["fields"]:
        value = decoded.get(field["name"])
        kinds = field["type"] if isinstance(field["type"], list) else [field["type"]]
        if "string" in kinds and isinstance(value, int) and not isinstance(value, bool):
            value = str(value)
        out[field["name"]] = value
    return out


def test_json_keys_and_landing_table_match_a_plain_decoder(spark, odd):
    import json
    schemas = _schemas(odd)
    latest = _latest(rows(odd, "registry_schemas"), "counter-updates-value")
    # Rows at the same position are exact copies, so one decode per position is enough.
    plain, copies = {}, count((r["partition"], r["offset"]) for r in rows(odd, "envelopes")
                              if r["topic"] == "counter-updates")
    for r in rows(odd, "envelopes"):
        if r["topic"] == "counter-updates":
            plain[(r["partition"], r["offset"])] = (
                r, decode_framed(r["value"], schemas), decode_framed(r["key"], schemas))

    for row in counters.framed_to_json(spark, odd).collect():
        _, (sid, status, value), _ = plain[(row.partition, row.offset)]
        ok = status in ("record", "bare value", "null message")
        assert row.ok == ok and row.schema_id == sid
        if isinstance(value, dict) and ok:
            assert json.loads(row.json) == value
        else:
            assert row.json == (value if ok else None)

    want = count((p, o, sid, tuple(_shape(v, latest)[f["name"]] for f in latest["fields"]),
                  kv if isinstance(kv, str) else None)
                 for (p, o), (_, (sid, status, v), (_, _, kv)) in plain.items()
                 for _ in range(copies[(p, o)]) if status == "record")
    got = count((x.partition, x.offset, x.schema_id,
                 (x.id, x.name, x["count"], x.modified, x.zone), x.key_id)
                for x in counters.counter_updates_to_table(spark, odd).collect())
    assert got == want


def test_relay_text_matches_plain_formatting(spark, odd):
    def text(v):
        if v is None:
            return "null"
        if isinstance(v, bytes):
            return v.hex()
        if isinstance(v, datetime.datetime):
            stamp = v.astimezone(datetime.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
            frac = f"{v.microsecond:06d}".rstrip("0")
            return stamp + (f".{frac}" if frac else "")
        return str(v)
    fields = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
    expected = count("[" + ",".join(text(r[f]) for f in fields) + "]"
                     for r in rows(odd, "envelopes") if r["topic"] == "counter-updates")
    got = count(r.value for r in counters.envelope_relay_as_text(spark, odd).collect())
    assert got == expected


def test_search_avro_and_republished_counters_decode_back(spark, odd):
    from plain_python import _value
    search_schema = {"type": "record", "name": "s", "fields": [
        {"name": n, "type": "string"} for n in ("searchname", "userid", "retorder")]}
    expected = count((r["partition"], r["offset"], tuple(p[:3]))
                     for r, t in topic_texts(odd, "search-events")
                     if len(p := jvm_split(t, ",")) >= 3)
    got = count((x.partition, x.offset, tuple(_value(bytes(x.avro), 0, search_schema)[0].values()))
                for x in search.search_log_to_avro(spark, odd).collect())
    assert got == expected

    schemas = _schemas(odd)
    v1 = schemas[21]
    source = {}
    for r in rows(odd, "envelopes"):
        if r["topic"] == "counter-updates":
            sid, status, value = decode_framed(r["value"], schemas)
            source[(r["partition"], r["offset"])] = value
    for x in counters.framed_publish(spark, odd).collect():
        assert bytes(x.value)[:5] == bytes.fromhex("0000000015") and x.key is None
        back, _ = _value(bytes(x.value), 5, v1)
        original = source[(x.source_partition, x.source_offset)]
        assert back["name"] == original["name"] and back["count"] == original["count"]
        assert back["modified"] == original["modified"] and back["id"] == int(original["id"])


def test_key_value_and_search_outputs_match_plain_python(spark, odd):
    schemas = _schemas(odd)
    latest = _latest(rows(odd, "registry_schemas"), "counter-updates-value")
    want = count((r["partition"], r["offset"],
                  k if isinstance(k := decode_framed(r["key"], schemas)[2], str) else None,
                  None if (sv := _shape(decode_framed(r["value"], schemas)[2], latest)) is None
                  else tuple(sv[f["name"]] for f in latest["fields"]))
                 for r in rows(odd, "envelopes") if r["topic"] == "counter-updates")
    got = count((x.partition, x.offset, x.key, None if x.value is None else tuple(x.value))
                for x in counters.framed_key_value(spark, odd).collect())
    assert got == want

    lines = [(r, jvm_split(t, ",")) for r, t in topic_texts(odd, "search-events")]
    terms = count(p[0] for _, p in lines if len(p) >= 3)
    got = {x.titleName: (x["count"], x.msg)
           for x in search.search_log_counts_to_topic(spark, odd).collect()}
    assert got == {t: (n, f"{t}:{n}") for t, n in terms.items()}
    table = count((x.searchname, x.userid, x.retorder, x.partition, x.offset)
                  for x in search.search_log_to_table(spark, odd).collect())
    assert table == count((*p[:3], r["partition"], r["offset"]) for r, p in lines if len(p) >= 3)


def test_keyed_sum_and_per_batch_counts(spark, odd):
    sql_sums = {(r.id, r.name): r.sum_count
                for r in counters.counter_stream_sql_sum(spark, odd).collect()}
    keyed = {(r.id, r.name): r.sum_count for r in counters.running_keyed_sum(spark, odd).collect()}
    assert keyed == sql_sums
    per_batch = words.per_batch_word_count(spark, odd).collect()
    totals = count(t for _, text in topic_texts(odd, "csv-words") for t in jvm_split(text, ","))
    summed = {}
    for r in per_batch:
        summed[r.word] = summed.get(r.word, 0) + r["count"]
    assert summed == totals and {r.batch_id for r in per_batch} == {0}
