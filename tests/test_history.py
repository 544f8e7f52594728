"""The history of cells against a replay of the log, one entry at a time."""

import os
import random

import pytest

from plain_python import rows
from streamtables.plans.history import NEEDED, cell_changes, cells_change_history, judge_entries

CELLS = "row_key string, family string, qualifier string, value string, seq long"
LOG = "seq long, op string, row_key string, family string, qualifier string, value string"


def history(cells, log):
    table = {(c["row_key"], c["family"], c["qualifier"]): c["value"] for c in cells}
    families, out = {c["family"] for c in cells}, []
    for e in sorted(log, key=lambda e: e["seq"]):
        op, key = e["op"], (e["row_key"], e["family"], e["qualifier"])
        if any(e[c] is None for c in NEEDED[op]) or op == "put" and e["family"] not in families:
            continue
        if op == "put":
            out.append((e["seq"], op, *key, table.get(key), e["value"]))
            table[key] = e["value"]
            continue
        hit = {"delete_cell": lambda k: k == key, "delete_row": lambda k: k[0] == key[0], "drop_family": lambda k: k[1] == key[1]}[op]
        out += [(e["seq"], op, *k, table.pop(k), None) for k in [k for k in table if hit(k)]]
        if op == "drop_family":
            families.discard(e["family"])
    return sorted(out, key=repr)


def test_history_of_the_stored_log(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    want = history(rows(root, "cell_snapshot"), rows(root, "cell_mutations"))
    assert want and sorted(map(tuple, cells_change_history(spark, root).collect()), key=repr) == want


@pytest.mark.parametrize("slice_rows", [3, 1000])
def test_history_of_busy_cells_across_slices(spark, slice_rows):
    draw = random.Random(6)
    cells = [{"row_key": r, "family": f, "qualifier": q, "value": "old", "seq": 1} for r in "ab" for f in "xy" for q in "mn"]
    log = []
    for seq in range(10, 210):
        op = draw.choices(["put", "delete_cell", "delete_row", "drop_family"], [12, 4, 2, 0.1])[0]
        log.append({"seq": seq, "op": op, "row_key": draw.choice("aaab"), "family": draw.choice("xxyz"), "qualifier": draw.choice("mn"), "value": str(seq % 3)})
    order = lambda dicts, schema: [tuple(d[c.split()[0]] for c in schema.split(", ")) for d in dicts]
    start, entries = spark.createDataFrame(order(cells, CELLS), CELLS), spark.createDataFrame(order(log, LOG), LOG)
    got = cell_changes(start, judge_entries(start, entries).where("reason is null"), slice_rows).collect()
    assert sorted(map(tuple, got), key=repr) == history(cells, log)
    assert cell_changes(start, judge_entries(start, entries.limit(0)), slice_rows).count() == 0


@pytest.mark.parametrize("slice_rows", [3, 1000])
def test_history_of_repeated_cells_and_nulls(spark, slice_rows):
    # Made up for this test: a table has each cell once and no nulls in keys.
    cells = [("a", "x", "m", "old", 1), ("a", "x", "m", "old", 1), ("a", "x", "n", None, 2), ("a", "x", None, "lost", 3), ("a", None, "m", "lost", 4),
             (None, "x", "m", "lost", 5), ("b", "x", "", "", 6), ("b", "y", "m", "kept", 7)]
    log = [(10, "delete_cell", "a", "x", "n", "odd"), (11, "delete_cell", "a", "x", "n", None), (12, "put", "a", "x", "n", ""), (13, "delete_row", "a", "y", None, None),
           (14, "put", "a", "x", "m", "new"), (15, "put", None, "x", "m", "new"), (16, "delete_row", None, None, None, None), (17, "drop_family", "b", "x", None, None),
           (18, "put", "b", "x", "", "late"), (19, "delete_row", "a", None, None, None), (20, None, "b", "y", "m", "new"), (21, "put", "b", "y", "m", None)]
    start, entries = spark.createDataFrame(cells, CELLS), spark.createDataFrame(log, LOG)
    got = cell_changes(start, judge_entries(start, entries).where("reason is null"), slice_rows).collect()
    assert sorted(map(tuple, got), key=repr) == [
        (10, "delete_cell", "a", "x", "n", None, None), (12, "put", "a", "x", "n", None, ""), (13, "delete_row", "a", "x", "m", "old", None),
        (13, "delete_row", "a", "x", "n", "", None), (14, "put", "a", "x", "m", None, "new"), (17, "drop_family", "a", "x", "m", "new", None),
        (17, "drop_family", "b", "x", "", "", None)]


def test_changes_are_shuffled_once_by_row(spark):
    start, entries = spark.createDataFrame([("a", "x", "m", "old", 1)], CELLS), spark.createDataFrame([(10, "put", "a", "x", "m", "new")], LOG)
    changes = cell_changes(start, judge_entries(start, entries).where("reason is null"))
    assert changes._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(row_key") == 1
