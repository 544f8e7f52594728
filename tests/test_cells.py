"""Wide-column cells: replays against a sequential replay, scans, stored tables, streams."""

import pathlib
import random
import re

import pytest

from streamtables.operators import cells as C
from streamtables.plans.cells import apply_mutation_stream
from streamtables.sinks.cell_changes import merge_batches, read_cells, write_cells, write_changes
from streamtables.sinks.cell_table import CellTable

from plain_python import replay

MUT = "seq long, op string, row_key string, family string, qualifier string, value string"

# The worked change log: three cells remain, all basic:name.
LOG = [
    (1, "put", "1", "basic", "name", "Ana"),
    (2, "put", "1", "basic", "name", "Bo"),
    (3, "put", "10", "basic", "age", "30"),
    (4, "delete_row", "10", None, None, None),
    (5, "put", "10", "basic", "name", "Cy"),
    (6, "put", "2", "extend", "job", "dev"),
    (7, "drop_family", None, "extend", None, None),
    (8, "put", "2", "basic", "age", "41"),
    (9, "delete_cell", "2", "basic", "age", None),
    (10, "put", "2", "basic", "name", "Di"),
]


def _frames(spark, snapshot, log):
    return (spark.createDataFrame(snapshot, C.CELL_SCHEMA), spark.createDataFrame(log, MUT))


def test_worked_change_log(spark):
    cells, log = _frames(spark, [], LOG)
    fams = spark.createDataFrame([("basic",), ("extend",)], "family string")
    out, rejected = C.apply_mutations(cells, log, fams)
    assert sorted((r.row_key, r.value) for r in out.collect()) == \
        [("1", "Bo"), ("10", "Cy"), ("2", "Di")]
    assert rejected.count() == 0
    ranged = C.scan_rows(C.key_range(out, "1", "2")).collect()
    assert [r.row_key for r in ranged] == ["1", "10"]


def random_log(rng, n, start_seq):
    """A made-up change log, with unknown families, null values and repeated targets."""
    rows, fams, quals = ["1", "2", "10", "1 ", "Ünï"], ["basic", "extend", "Basic", "tmp"], \
        ["name", "age", "x"]
    log = []
    for i in range(n):
        seq = start_seq + i
        op = rng.choice(["put"] * 6 + ["delete_cell", "delete_row", "drop_family"])
        row, fam, qual = rng.choice(rows), rng.choice(fams), rng.choice(quals)
        if op == "put":
            log.append((seq, op, row, fam, qual, rng.choice(["v", "", " ", None, f"w{i}"])))
        elif op == "delete_cell":
            log.append((seq, op, row, fam, qual, None))
        elif op == "delete_row":
            log.append((seq, op, row, None, None, None))
        else:
            log.append((seq, op, None, fam, None, None))
    return log


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bulk_replay_equals_replay(spark, seed):
    rng = random.Random(seed)
    snapshot = [("1", "basic", "name", "a", 1), ("2", "basic", "age", "", 2),
                ("10", "extend", "job", "x", 3), ("1", "tmp", "note", "n", 4)]
    log = random_log(rng, 60, 100)
    rng.shuffle(log)
    cells, mutations = _frames(spark, snapshot, log)
    out, rejected = C.apply_mutations(cells, mutations)
    expected, expected_rejected = replay(snapshot, log, {"basic", "extend", "tmp"})
    assert sorted((tuple(r) for r in out.collect()), key=repr) == expected
    assert sorted(r.seq for r in rejected.collect()) == expected_rejected


def test_scan_is_in_byte_order_and_keeps_rows_without_listed_cells(spark):
    snapshot = [("2", "basic", "name", "b", 1), ("10", "grades", "col1", "g", 2),
                ("1", "basic", "Name", "x", 3), ("é", "basic", "name", "", 4)]
    cells = spark.createDataFrame(snapshot, C.CELL_SCHEMA)
    rows = C.scan_rows(cells).collect()
    assert [r.row_key for r in rows] == ["1", "10", "2", "é"]
    assert [r.basic_name for r in rows] == [None, None, "b", ""]


def test_get_rows_semi_join(spark):
    cells = spark.createDataFrame([("1", "basic", "name", "a", 1), ("2", "basic", "name", "b", 2)],
                                  C.CELL_SCHEMA)
    keys = spark.createDataFrame([("1",), ("1",), ("9",), (None,)], "row_key string")
    assert [r.row_key for r in C.get_rows(cells, C.lookup_keys(keys)).collect()] == ["1"]


def test_cell_table_create_drop_and_family(spark):
    table = CellTable(spark, "cells_unit_test", spark.conf.get("spark.checkpoint.dir") + "/ct")
    cells = spark.createDataFrame([("1", "basic", "name", "a", 1), ("1", "tmp", "note", "n", 2)],
                                  C.CELL_SCHEMA)
    assert table.create(["basic", "tmp"], cells)
    assert not table.create(["basic"])
    assert table.families() == ["basic", "tmp"]
    with pytest.raises(ValueError):
        table.drop_family("nope")
    kept = sorted(p for p in pathlib.Path(table.path).rglob("*.parquet") if "basic" in str(p))
    written = [p.stat().st_mtime_ns for p in kept]
    table.drop_family("tmp")
    assert table.families() == ["basic"]
    assert [r.family for r in table.read().collect()] == ["basic"]
    assert kept == sorted(p for p in pathlib.Path(table.path).rglob("*.parquet") if "basic" in str(p))
    assert written == [p.stat().st_mtime_ns for p in kept]
    assert table.drop() and not table.drop()


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1), (2, 1, 0)])
def test_stream_in_any_order_of_batches_equals_single_replay(spark, tmp_path, order):
    rng = random.Random(7)
    snapshot = [("1", "basic", "name", "a", 1), ("10", "extend", "job", "x", 3)]
    log = random_log(rng, 45, 100)
    families, work = ["basic", "extend", "tmp"], str(tmp_path / "work")
    folder = str(tmp_path / "cells")
    write_cells(spark.createDataFrame(snapshot, C.CELL_SCHEMA), folder)

    def run():
        apply_mutation_stream(spark, folder, families, spark.readStream.schema(MUT).option("recursiveFileLookup", "true").parquet(str(tmp_path / "log")), work)

    for i in order:
        part = [r for r in log if 100 + 15 * i <= r[0] < 115 + 15 * i]
        spark.createDataFrame(part, MUT).write.parquet(str(tmp_path / f"log/b{i}"))
        run()
    run()  # a restart finds nothing new
    expected, expected_rejected = replay(snapshot, log, set(families))
    cells = lambda folder: sorted((tuple(r) for r in read_cells(spark, folder).collect()), key=repr)
    assert cells(folder) == expected
    merge_batches(spark, folder, str(tmp_path / "merged"))
    assert cells(str(tmp_path / "merged")) == expected
    rejected = sorted(r.seq for r in spark.read.parquet(f"{work}/quarantine").collect())
    assert set(rejected) <= set(expected_rejected) and len(rejected) == len(set(rejected))
    if order == (0, 1, 2):
        assert rejected == expected_rejected


def test_late_put_stays_deleted_in_merged_batches(spark, tmp_path):
    change = lambda *rows: spark.createDataFrame(list(rows), MUT)
    write_changes(change((20, "delete_row", "1", None, None, None)), str(tmp_path / "a"), 0)
    merge_batches(spark, str(tmp_path / "a"), str(tmp_path / "b"))
    write_changes(change((10, "put", "1", "basic", "name", "old"), (30, "put", "2", "basic", "name", "new")), str(tmp_path / "b"), 1)
    assert [tuple(r) for r in read_cells(spark, str(tmp_path / "b")).collect()] == [("2", "basic", "name", "new", 30)]


@pytest.mark.parametrize("op", [C.DELETE_ROW, C.DELETE_CELL])
def test_deletes_do_not_regroup_the_cells(spark, op):
    cells, log = _frames(spark, [("1", "basic", "name", "a", 1), ("2", "basic", "name", "b", 2)], LOG)
    left = C.remove_deleted(cells, C.reduce_deletes(C.only_ops(log, op)))
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and not re.search(r"Aggregate \[row_key#\d+, family#\d+, qualifier#\d+\], \[.*value", plan)
    assert left.count() == 2


def test_drop_family_leaves_other_families(spark):
    cells = spark.createDataFrame([("1", "tmp", "note", "n", 1), ("1", "basic", "name", "a", 2),
                                   ("2", "tmp", "note", "m", 3)], C.CELL_SCHEMA)
    out = C.drop_family(cells, "tmp").collect()
    assert [(r.row_key, r.family) for r in out] == [("1", "basic")]


def test_filters_joined_by_or(spark):
    from pyspark.sql import functions as F
    cells = spark.createDataFrame([("1", "basic", "name", "", 1), ("1", "extend", "job", "x", 2),
                                   ("2", "grades", "col1", "9", 3)], C.CELL_SCHEMA)
    keys = spark.createDataFrame([("1",), ("2",)], "row_key string")
    either = C.any_of([F.col("family") == "grades", F.col("value") == ""])
    got = sorted((r.row_key, r.qualifier) for r in C.get_rows(cells.where(either), keys).collect())
    assert got == [("1", "name"), ("2", "col1")]


def test_stored_table_prunes_families_and_pushes_key_ranges(spark, tmp_path):
    from pyspark.sql import functions as F
    cells = spark.createDataFrame([("1", "basic", "name", "a", 1), ("10", "extend", "job", "x", 2),
                                   ("2", "basic", "age", "5", 3)], C.CELL_SCHEMA)
    table = CellTable(spark, "cells_pruning_test", str(tmp_path / "t"))
    table.create(["basic", "extend"], cells)
    query = table.read().where((F.col("family") == "basic") & (F.col("row_key") >= "1")
                               & (F.col("row_key") < "2"))
    plan = query._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[isnotnull\(family#\d+\), \(family#\d+ = basic\)\]", plan)
    assert "GreaterThanOrEqual(row_key,1)" in plan and "LessThan(row_key,2)" in plan
    assert [r.row_key for r in query.collect()] == ["1"]


def test_empty_range_bounds_are_open(spark):
    cells = spark.createDataFrame([("0", "basic", "name", "a", 1), ("1", "basic", "name", "b", 2),
                                   ("10", "basic", "name", "c", 3), ("2", "basic", "name", "d", 4)],
                                  C.CELL_SCHEMA)

    def keys(start, stop):
        return [r.row_key for r in C.scan_rows(C.key_range(cells, start, stop)).collect()]
    assert keys("", "1") == ["0"]
    assert keys("10", "") == ["10", "2"]
    assert keys("", "") == ["0", "1", "10", "2"]
