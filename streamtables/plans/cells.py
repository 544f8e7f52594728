"""Jobs over the wide-column cell table and its change log.

Inputs are the current cells (``cell_snapshot``) and the change log
(``cell_mutations``: seq, op, row_key, family, qualifier, value, client_time).
Lookups take their keys from the change log, so every job reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.operators import cells as C
from streamtables.session import run_folder, unique_name
from streamtables.sinks.cell_changes import read_cells, read_changes, write_cells, write_changes
from streamtables.sinks.cell_table import CellTable
from streamtables.sources.tables import read_table, stream_table
from streamtables.streaming.runner import start


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "cell_snapshot"), read_table(spark, root, "cell_mutations")


def _family_list(cells: DataFrame) -> list[str]:
    """The distinct families of a cell table, which are part of its definition."""
    return sorted(r.family for r in cells.select("family").distinct().collect())


def _reduced_deletes(spark: SparkSession, mutations: DataFrame, work: str) -> DataFrame:
    """The log's deletes reduced per target, written once so later uses skip the log."""
    C.reduce_deletes(mutations).write.mode("overwrite").parquet(f"{work}/deletes")
    return spark.read.parquet(f"{work}/deletes")


def stored_cell_table(spark: SparkSession, name: str, cells: DataFrame, families: list[str] | None = None) -> CellTable:
    """A new catalog table in a fresh folder, loaded with ``cells``; its families are theirs if none are given."""
    table = CellTable(spark, unique_name(name), f"{run_folder(spark, name)}/cells")
    table.create(_family_list(cells) if families is None else families, cells)
    return table


def cells_get(spark: SparkSession, root: str) -> DataFrame:
    """All cells of every row the change log names; unknown rows give nothing."""
    snapshot, mutations = _inputs(spark, root)
    return C.get_rows(snapshot, C.lookup_keys(mutations))


def cells_get_filtered(spark: SparkSession, root: str) -> DataFrame:
    """Cells of rows the change log names that are in family ``basic`` and not empty."""
    snapshot, mutations = _inputs(spark, root)
    cell_filters = [F.col("family") == "basic", F.col("value") != ""]
    return C.get_rows(snapshot.where(C.all_of(cell_filters)), C.lookup_keys(mutations))


def cells_get_filtered_any(spark: SparkSession, root: str) -> DataFrame:
    """Cells of rows the change log names that pass any one filter: family ``extend`` or
    qualifier ``name`` (a filter list where one passing filter is enough)."""
    snapshot, mutations = _inputs(spark, root)
    cell_filters = [F.col("family") == "extend", F.col("qualifier") == "name"]
    return C.get_rows(snapshot.where(C.any_of(cell_filters)), C.lookup_keys(mutations))


def cells_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every row in row-key byte order with basic:name/age/sex and extend:salary/job."""
    return C.scan_rows(read_table(spark, root, "cell_snapshot"))


def cells_scan_column(spark: SparkSession, root: str) -> DataFrame:
    """Every row in row-key byte order with the one column grades:col1."""
    return C.scan_rows(read_table(spark, root, "cell_snapshot"), [("grades", "col1")])


def cells_range_scan(spark: SparkSession, root: str, start: str = "1",
                     stop: str = "2") -> DataFrame:
    """Rows with key in [start, stop) in byte order, with the five scan columns."""
    return C.scan_rows(C.key_range(read_table(spark, root, "cell_snapshot"), start, stop))


def cells_range_scan_filtered(spark: SparkSession, root: str, start: str = "1",
                              stop: str = "2") -> DataFrame:
    """Range scan through the cell filter family = 'basic'; rows with no such cell vanish."""
    cells = C.key_range(read_table(spark, root, "cell_snapshot"), start, stop)
    basic = [("basic", "name"), ("basic", "age"), ("basic", "sex")]
    return C.scan_rows(cells.where(F.col("family") == "basic"), basic)


def delete(spark: SparkSession, root: str, name: str, op: str) -> DataFrame:
    """The cells that the change log's deletes of one kind leave, stored as a new table.

    The snapshot has each cell once, so it only passes an anti-join with the
    reduced deletes on its way to the new table.
    """
    snapshot, mutations = _inputs(spark, root)
    left = C.remove_deleted(snapshot, C.reduce_deletes(C.only_ops(mutations, op)))
    return stored_cell_table(spark, name, left, _family_list(snapshot)).read()


def replay(spark: SparkSession, root: str, name: str, *ops: str) -> DataFrame:
    """Apply the change log (or only ``ops`` of it) to the cells and store the result.

    The surviving cells are computed from the snapshot in one pass and written
    once, as a new table location registered in the catalog with the family
    list left after the log; rejected puts are written beside it as a
    quarantine table. Returns the stored cells.
    """
    snapshot, mutations = _inputs(spark, root)
    if ops:
        mutations = C.only_ops(mutations, *ops)
    work = run_folder(spark, name)
    families = snapshot.select("family").distinct()
    survivors, rejected = C.apply_mutations(snapshot, mutations, families,
                                            _reduced_deletes(spark, mutations, work))
    rejected.write.mode("overwrite").parquet(f"{work}/quarantine")
    return stored_cell_table(spark, name, survivors, _family_list(C.remaining_families(families, mutations))).read()


def cells_put(spark: SparkSession, root: str) -> DataFrame:
    """Apply every put; per cell the highest seq wins; bad puts are quarantined."""
    return replay(spark, root, "cells_put", C.PUT)


def cells_apply_mutations(spark: SparkSession, root: str) -> DataFrame:
    """Replay the whole change log and return the surviving cells."""
    return replay(spark, root, "cells_apply_mutations")


def cells_delete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Apply the row deletes of the change log."""
    return delete(spark, root, "cells_delete_rows", C.DELETE_ROW)


def cells_delete_cells(spark: SparkSession, root: str) -> DataFrame:
    """Apply the single-cell deletes of the change log."""
    return delete(spark, root, "cells_delete_cells", C.DELETE_CELL)


def cells_scan_after_mutations(spark: SparkSession, root: str) -> DataFrame:
    """Replay the change log, then list the remaining rows with the five scan columns.

    Rejected puts are written to a quarantine table; the surviving cells are
    pivoted straight from the replay, without storing them first.
    """
    snapshot, mutations = _inputs(spark, root)
    work = run_folder(spark, "cells_scan_after_mutations")
    survivors, rejected = C.apply_mutations(snapshot, mutations,
                                            deletes=_reduced_deletes(spark, mutations, work))
    rejected.write.mode("overwrite").parquet(f"{work}/quarantine")
    return C.scan_rows(survivors)


def cells_drop_family(spark: SparkSession, root: str, family: str = "tmp") -> DataFrame:
    """Remove one family from a stored copy of the cell table, cells and family list alike."""
    table = stored_cell_table(spark, "cells_drop_family", read_table(spark, root, "cell_snapshot"))
    table.drop_family(family)
    return table.read()


def cells_create_drop(spark: SparkSession, root: str) -> DataFrame:
    """Create a cell table with the snapshot's families, create it again, then drop it.

    Returns one row per step: the step, whether it succeeded (a second create
    reports false), the family list and the number of cells then stored.
    """
    snapshot = read_table(spark, root, "cell_snapshot")
    families = _family_list(snapshot)
    name = unique_name("cells")
    table = CellTable(spark, name, f"{run_folder(spark, 'cells_create_drop')}/cells")
    steps = [("create", table.create(families, snapshot), families, table.read().count())]
    steps.append(("create again", table.create(families), table.families(), table.read().count()))
    steps.append(("drop", table.drop(), families, None))
    steps.append(("drop again", table.drop(), families, None))
    return spark.createDataFrame(
        [(step, name, ok, fams, n) for step, ok, fams, n in steps],
        "step STRING, table_name STRING, result BOOLEAN, families ARRAY<STRING>, cells BIGINT")


def apply_mutation_stream(spark: SparkSession, folder: str, families: list[str], mutations: DataFrame,
                          work: str, trigger: dict | None = None) -> None:
    """Apply a change-log stream to the cell table in ``folder`` (see ``sinks.cell_changes``).

    Batches may come in any order: each change counts by its seq. Puts with a null
    value, to a family not in ``families`` or to one that was dropped before them go
    to ``work``/quarantine. If a drop arrives after such puts, they follow then, of
    each cell the newest per batch. A batch that is applied again replaces its
    first try, so a restart never applies a change twice.
    """
    known = spark.createDataFrame([(f,) for f in families], "family STRING")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            stored = read_changes(spark, folder).where((F.col("batch") != batch_id) & F.col("batch").isNotNull())
            deletes = C.reduce_deletes(batch)
            before = stored.where(F.col("op") == C.DROP_FAMILY).select(*deletes.columns[:-1], F.col("seq").alias("last_seq"))
            accepted, rejected = C.split_puts(batch, known, deletes.union(before))
            if not batch.where(F.col("op") == C.DROP_FAMILY).isEmpty():
                puts = C.without_dropped(stored.where(F.col("op") == C.PUT), before).withColumnRenamed("_first_drop", "_before")
                late = C.without_dropped(puts, deletes).where("seq > _first_drop AND (_before IS NULL OR seq < _before)")
                rejected = rejected.unionByName(late.select("op", *C.CELL_COLUMNS, F.lit("family dropped").alias("reason")), allowMissingColumns=True)
            rejected.write.mode("overwrite").parquet(f"{work}/quarantine/_batch={batch_id}")
            changes = accepted.withColumn("op", F.lit(C.PUT)).unionByName(batch.where(F.col("op") != C.PUT), allowMissingColumns=True)
            write_changes(changes, folder, batch_id)
        finally:
            batch.unpersist()

    start(mutations, f"{work}/checkpoint", handle, "append", trigger).awaitTermination()


def cells_apply_mutations_stream(spark: SparkSession, root: str) -> DataFrame:
    """Apply the change log as a stream of batches; ends equal to a single replay."""
    work = run_folder(spark, "cells_apply_mutations_stream")
    snapshot = read_table(spark, root, "cell_snapshot")
    write_cells(snapshot, f"{work}/cells")
    apply_mutation_stream(spark, f"{work}/cells", _family_list(snapshot), stream_table(spark, root, "cell_mutations"), work)
    return read_cells(spark, f"{work}/cells")


_SNAPSHOT_PIVOT = """
SELECT row_key,
       max(CASE WHEN family = 'basic' AND qualifier = 'name' THEN value END) AS basic_name,
       max(CASE WHEN family = 'basic' AND qualifier = 'age' THEN value END) AS basic_age,
       max(CASE WHEN family = 'basic' AND qualifier = 'sex' THEN value END) AS basic_sex,
       max(CASE WHEN family = 'extend' AND qualifier = 'salary' THEN value END) AS extend_salary,
       max(CASE WHEN family = 'extend' AND qualifier = 'job' THEN value END) AS extend_job
FROM {cells} GROUP BY row_key
"""

# Cells surviving a replay of the whole change log ({ops} narrows the log), for DuckDB.
_REPLAY = """
WITH m AS (SELECT * FROM cell_mutations WHERE op IN ({ops})),
fams AS (SELECT DISTINCT family FROM cell_snapshot),
first_drop AS (SELECT family, min(seq) AS s FROM m
               WHERE op = 'drop_family' AND family IS NOT NULL GROUP BY family),
puts AS (SELECT p.row_key, p.family, p.qualifier, p.value, p.seq FROM m p
         JOIN fams f ON p.family = f.family LEFT JOIN first_drop d ON p.family = d.family
         WHERE p.op = 'put' AND p.value IS NOT NULL AND (d.s IS NULL OR d.s > p.seq)),
writes AS (SELECT row_key, family, qualifier, value, seq FROM cell_snapshot
           UNION ALL SELECT * FROM puts),
last AS (SELECT row_key, family, qualifier, arg_max(value, seq) AS value, max(seq) AS seq
         FROM writes GROUP BY row_key, family, qualifier),
dc AS (SELECT row_key, family, qualifier, max(seq) AS s FROM m WHERE op = 'delete_cell'
       GROUP BY row_key, family, qualifier),
dr AS (SELECT row_key, max(seq) AS s FROM m WHERE op = 'delete_row' GROUP BY row_key),
df AS (SELECT family, max(seq) AS s FROM m WHERE op = 'drop_family' GROUP BY family),
survivors AS (
  SELECT l.* FROM last l
  LEFT JOIN dc ON l.row_key = dc.row_key AND l.family = dc.family AND l.qualifier = dc.qualifier
  LEFT JOIN dr ON l.row_key = dr.row_key
  LEFT JOIN df ON l.family = df.family
  WHERE (dc.s IS NULL OR l.seq > dc.s) AND (dr.s IS NULL OR l.seq > dr.s)
    AND (df.s IS NULL OR l.seq > df.s))
"""
_ALL_OPS = "'put', 'delete_cell', 'delete_row', 'drop_family'"

# Cells of rows named in the change log.
CELLS_GET_SQL = """
SELECT row_key, family, qualifier, value, seq FROM cell_snapshot
WHERE row_key IN (SELECT row_key FROM cell_mutations WHERE row_key IS NOT NULL)
"""

# The same, through the filters family = 'basic' and value <> ''.
CELLS_GET_FILTERED_SQL = CELLS_GET_SQL + " AND family = 'basic' AND value <> ''"

# The same, through the filters family = 'extend' or qualifier = 'name'.
CELLS_GET_FILTERED_ANY_SQL = """
SELECT row_key, family, qualifier, value, seq FROM cell_snapshot
WHERE row_key IN (SELECT row_key FROM cell_mutations WHERE row_key IS NOT NULL)
  AND (family = 'extend' OR qualifier = 'name')
"""

# Every row pivoted to the five scan columns.
CELLS_SCAN_SQL = _SNAPSHOT_PIVOT.format(cells="cell_snapshot")

# Every row with grades:col1.
CELLS_SCAN_COLUMN_SQL = """
SELECT row_key, max(CASE WHEN family = 'grades' AND qualifier = 'col1' THEN value END)
       AS grades_col1
FROM cell_snapshot GROUP BY row_key
"""

# Rows with key in ['1', '2').
CELLS_RANGE_SCAN_SQL = _SNAPSHOT_PIVOT.format(
    cells="(SELECT * FROM cell_snapshot WHERE row_key >= '1' AND row_key < '2')")

# Rows with key in ['1', '2') and at least one basic cell.
CELLS_RANGE_SCAN_FILTERED_SQL = """
SELECT row_key,
       max(CASE WHEN qualifier = 'name' THEN value END) AS basic_name,
       max(CASE WHEN qualifier = 'age' THEN value END) AS basic_age,
       max(CASE WHEN qualifier = 'sex' THEN value END) AS basic_sex
FROM cell_snapshot WHERE row_key >= '1' AND row_key < '2' AND family = 'basic'
GROUP BY row_key
"""

# Cells after the whole change log.
CELLS_APPLY_MUTATIONS_SQL = _REPLAY.format(ops=_ALL_OPS) + "SELECT * FROM survivors"
CELLS_APPLY_MUTATIONS_STREAM_SQL = CELLS_APPLY_MUTATIONS_SQL

# Cells after the puts alone.
CELLS_PUT_SQL = _REPLAY.format(ops="'put'") + "SELECT * FROM survivors"

# Cells after the row deletes alone.
CELLS_DELETE_ROWS_SQL = _REPLAY.format(ops="'delete_row'") + "SELECT * FROM survivors"

# Cells after the single-cell deletes alone.
CELLS_DELETE_CELLS_SQL = _REPLAY.format(ops="'delete_cell'") + "SELECT * FROM survivors"

# Rows after the whole change log, pivoted.
CELLS_SCAN_AFTER_MUTATIONS_SQL = (_REPLAY.format(ops=_ALL_OPS)
                                  + _SNAPSHOT_PIVOT.format(cells="survivors"))

# Cells without family 'tmp'.
CELLS_DROP_FAMILY_SQL = """
SELECT row_key, family, qualifier, value, seq FROM cell_snapshot WHERE family <> 'tmp'
"""
