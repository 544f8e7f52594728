"""Current state from change topics, top terms and gateway messages against plain Python on the odd tables."""

import collections
import datetime
import json
import os

import pytest

from plain_python import decode_framed, jvm_split, rows, spelled_out
from streamtables.functions import avro
from streamtables.plans import changes, gateways, hourly, search
from streamtables.sinks.cell_changes import read_cells


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def schemas(root, *tables):
    found = [r for t in tables for r in rows(root, t)]
    return {r["schema_id"]: spelled_out(json.loads(r["schema"])) for r in found}, {r["schema_id"]: r["subject"] for r in found}


def messages(root, topic, table="envelopes"):
    return [r for r in rows(root, table) if r["topic"] == topic]


def order(row):
    return row["timestamp"], row["offset"], row["partition"]


def quarantined(spark, folder):
    return sorted((r.partition, r.offset) for r in spark.read.parquet(f"{folder}/quarantine").collect())


def test_counters_as_their_newest_changes_leave_them(spark, odd, tmp_path):
    known, subjects = schemas(odd, "registry_schemas")
    state, rejected = {}, []
    for r in sorted(messages(odd, "counter-updates"), key=order):
        sid, outcome, value = decode_framed(r["value"], known)
        update = outcome == "record" and subjects[sid] == "counter-updates-value"
        key = decode_framed(r["key"], known)[2]
        name = key if isinstance(key, str) else str(value["id"]) if update and value.get("id") is not None else None
        if name is None or not (update or r["value"] is None):
            rejected.append((r["partition"], r["offset"]))
        else:
            state[name] = tuple(value.get(f) for f in ("name", "count", "modified", "zone")) if update else None
    source, reg = changes.counter_topic(odd), changes.registry(spark, odd)
    for _ in range(2):  # the second run finds nothing new
        got = changes.current_counters(spark, source, reg, str(tmp_path)).collect()
        assert {r.id: tuple(r)[1:] for r in got} == {k: v for k, v in state.items() if v is not None}
    assert quarantined(spark, tmp_path) == sorted(rejected)


def test_search_history_keeps_the_newest_search_of_each_term(spark, odd, tmp_path):
    cells, rejected = {}, []
    for r in sorted(messages(odd, "search-events"), key=order):
        parts = jvm_split(r["value"].decode("utf-8", "replace"), ",") if r["value"] is not None else []
        if len(parts) < 3 or not parts[1]:
            rejected.append((r["partition"], r["offset"]))
        else:
            cells[parts[1], "searches", parts[0]] = parts[2]
    folder = str(tmp_path / "cells")
    for _ in range(2):
        changes.store_search_history(spark, search.search_topic(odd), folder, str(tmp_path))
        assert {(r.row_key, r.family, r.qualifier): r.value for r in read_cells(spark, folder).collect()} == cells
    assert quarantined(spark, tmp_path) == sorted(rejected)


def test_top_terms_of_each_day(spark, odd):
    found = {(r["partition"], r["offset"]): r for r in messages(odd, "search-events") if r["value"] is not None}
    users = collections.defaultdict(list)
    for r in found.values():
        parts = jvm_split(r["value"].decode("utf-8", "replace"), ",")
        if len(parts) >= 3:
            users[r["timestamp"].astimezone(datetime.timezone.utc).date(), parts[0]].append(parts[1])
    expected = []
    for day in {d for d, _ in users}:
        terms = sorted((t for d, t in users if d == day), key=lambda t: (-len(users[day, t]), t.encode()))[:10]
        before = day - datetime.timedelta(days=1)
        expected += [(day, i, t, len(users[day, t]), len(set(users[day, t])), len(users.get((before, t), ()))) for i, t in enumerate(terms, 1)]
    assert sorted(tuple(r) for r in search.search_top_terms_daily(spark, odd).collect()) == sorted(expected)


def test_gateway_messages_of_every_schema(spark, odd):
    known, _ = schemas(odd, "registry_schemas", "registry_updates")
    expected = []
    for r in messages(odd, "gateway-status", "envelopes_later"):
        sid, outcome, value = decode_framed(r["value"], known)
        if outcome == "record":
            expected.append((r["partition"], r["offset"], sid, *[value.get(f) for f in gateways.STATUS.names]))
    got = [tuple(v.asDict() if hasattr(v, "asDict") else bytes(v) if isinstance(v, bytearray) else v for v in r) for r in gateways.gateway_status_to_table(spark, odd).collect()]
    assert expected and sorted(got, key=repr) == sorted(expected, key=repr)


def test_outages_of_gateways(spark, odd):
    known, subjects = schemas(odd, "registry_schemas", "registry_updates")
    reports = collections.defaultdict(dict)
    for r in messages(odd, "gateway-status", "envelopes_later"):
        sid, outcome, value = decode_framed(r["value"], known)
        if outcome == "record" and subjects[sid] == "gateway-status-value":
            reports[value["site"]][value["at"], *order(r)] = value["state"]
    expected = []
    for site, said in reports.items():
        before = None
        for place in sorted(said):
            if said[place] == "DOWN":
                if before != "DOWN":
                    expected.append([site, place[0], None, 0])
                expected[-1][3] += 1
            elif before == "DOWN":
                expected[-1][2] = place[0]
            before = said[place]
    got = [list(r) for r in gateways.gateway_outages(spark, odd).collect()]
    assert expected and sorted(got, key=repr) == sorted(expected, key=repr)


def test_terms_searched_next(spark, odd):
    searches = {(r["partition"], r["offset"]): r for r in messages(odd, "search-events") if r["value"] is not None}
    users = collections.defaultdict(list)
    for r in searches.values():
        parts = jvm_split(r["value"].decode("utf-8", "replace"), ",")
        if len(parts) >= 3:
            users[parts[1]].append((*order(r), parts[0]))
    steps = collections.defaultdict(collections.Counter)
    for user, found in users.items():
        found.sort()
        for one, two in zip(found, found[1:]):
            if two[0] - one[0] <= datetime.timedelta(minutes=30) and one[3] != two[3]:
                steps[one[3], two[3]][user] += 1
    expected = []
    for term in {t for t, _ in steps}:
        best = sorted((-sum(n.values()), -len(n), b.encode(), b) for (a, b), n in steps.items() if a == term)[:5]
        expected += [(term, i, b, -n, -u) for i, (n, u, _, b) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in search.search_next_terms(spark, odd).collect()) == sorted(expected)


def test_hourly_totals_of_counters(spark, odd):
    known, subjects = schemas(odd, "registry_schemas", "registry_updates")
    updates = {}
    for r in [*messages(odd, "counter-updates"), *messages(odd, "counter-updates", "envelopes_later")]:
        sid, outcome, value = decode_framed(r["value"], known)
        if outcome == "record" and subjects[sid] == "counter-updates-value":
            updates[r["partition"], r["key"], r["value"], r["timestamp"]] = value
    groups = collections.defaultdict(list)
    for v in updates.values():
        groups[None if v["id"] is None else str(v["id"]), v["modified"] // 3_600_000 * 3_600_000].append(v["count"])
    total = lambda counts: sum(c for c in counts if c is not None) if any(c is not None for c in counts) else None
    expected = [(*key, len(counts), total(counts)) for key, counts in groups.items()]
    assert expected and sorted((tuple(r) for r in hourly.counter_hourly_totals(spark, odd).collect()), key=repr) == sorted(expected, key=repr)


def test_named_types_are_found_through_their_namespaces():
    colour = {"type": "enum", "name": "b.colour", "symbols": ["RED", "BLUE"]}
    inner = {"type": "record", "name": "a.c.inner", "fields": [{"name": "x", "type": {"type": "enum", "name": "a.colour", "symbols": ["UP", "DOWN"]}}]}
    schema = {"type": "record", "name": "outer", "namespace": "a", "fields": [
        {"name": "first", "type": colour}, {"name": "second", "type": inner}, {"name": "third", "type": "colour"}, {"name": "fourth", "type": "b.colour"}]}
    assert avro.read_value(avro.reader(schema), bytes([2, 2, 2, 2])) == {"first": "BLUE", "second": {"x": "DOWN"}, "third": "DOWN", "fourth": "BLUE"}
