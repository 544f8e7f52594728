"""What each entry of a cell table's change log did, to audit changes and undo them.

All changes of a row are looked at together, so that one shuffle is enough. But a cell can
be written, and a row deleted, any number of times. So the changes of busy rows are looked
at in slices of their seq: what comes next or before is first found within a slice, then
from the edges of the others, and no task gets all changes of a busy row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.operators.cells import CELL, DELETE_CELL, DELETE_ROW, DROP_FAMILY, PUT
from streamtables.session import run_folder
from streamtables.sources.tables import read_table

#: What an entry must say, by its op.
NEEDED = {PUT: [*CELL, "value"], DELETE_CELL: CELL, DELETE_ROW: ["row_key"], DROP_FAMILY: ["family"]}
#: Changes in a slice of the log, and parts of the starting table, whose cells come before all slices.
SLICE_ROWS = 1_000_000
START_PARTS = 256
#: Rows of the table that are looked at in slices, at most: those with the most changes.
BUSY_ROWS = 10_000
START, END = -(1 << 63), (1 << 63) - 1


def nearest(rows: DataFrame, keys: list[str], event: str, later: bool) -> DataFrame:
    """rows with `found`: of the rows with the same keys, the nearest event after (or before) each. Events are seqs, or structs that begin with seq.

    To look for one before, all rows must have an event: then both ways need rows in the same
    order, and they are sorted once. Only rows with a column `slice` are looked at slice by slice.
    """
    before = Window.unboundedPreceding, -1
    near = lambda by: (F.min(event).over(by.rowsBetween(*before)) if later else F.lead(event).over(by))
    if "slice" not in rows.columns:
        return rows.withColumn("found", near(Window.partitionBy(*keys).orderBy(F.desc("seq"))))
    pick, turned = (F.min, F.desc) if later else (F.max, F.asc)
    far = pick("_edge").over(Window.partitionBy(*keys).orderBy(turned("slice")).rowsBetween(*before))
    edges = rows.groupBy(*keys, "slice").agg(pick(event).alias("_edge")).withColumn("_far", far).drop("_edge")
    rows = rows.withColumn("_near", near(Window.partitionBy(*keys, "slice").orderBy(F.desc("seq"))))
    return rows.join(edges, [*keys, "slice"]).withColumn("found", F.coalesce("_near", "_far")).drop("_near", "_far")


def judge_entries(cells: DataFrame, log: DataFrame) -> DataFrame:
    """The log with `reason`, why an entry is rejected (else null), and `dropped`, the seq at which its family was first dropped."""
    drops = log.where((F.col("op") == DROP_FAMILY) & F.col("family").isNotNull()).groupBy("family").agg(F.min("seq").alias("dropped"))
    # Families are part of the table's definition, a handful of rows.
    families = cells.select("family").distinct().join(drops, "family", "left").withColumn("_known", F.lit(True))
    lacks = [(F.col("op") == op) & reduce(Column.__or__, [F.col(c).isNull() for c in needed]) for op, needed in NEEDED.items()]
    reason = (F.when(~F.coalesce(F.col("op").isin(*NEEDED), F.lit(False)), "unknown op").when(reduce(Column.__or__, lacks), "null in a column that the op needs")
              .when((F.col("op") == PUT) & F.col("_known").isNull(), "unknown family").when((F.col("op") == PUT) & (F.col("dropped") < F.col("seq")), "family dropped"))
    return log.join(F.broadcast(families), "family", "left").withColumn("reason", reason).drop("_known")


def follow_rows(changes: DataFrame, drops: DataFrame) -> DataFrame:
    """`cell_changes` from all writes and deletes of some rows of the table, with the cells they start with as writes at START."""
    # One shuffle by row, before any column is added, serves all steps below. Only slices take more.
    changes = changes.repartition(*[c for c in ("row_key", "slice") if c in changes.columns])
    changes = nearest(changes.withColumn("delete", F.when(F.col("op") == DELETE_ROW, F.col("seq"))), ["row_key"], "delete", later=True)
    changes = changes.where(F.col("op") != DELETE_ROW).drop("delete").withColumnRenamed("found", "row_deleted")
    changes = nearest(changes, CELL, "seq", later=True).withColumnRenamed("found", "next").join(F.broadcast(drops), "family", "left")

    put = F.col("op") == PUT
    # A value stands until its row or family goes, unless its cell is changed before; a delete leaves none.
    until = F.when(put, F.coalesce(F.least("row_deleted", "dropped"), F.lit(END)))
    changes = nearest(changes.withColumn("state", F.struct("seq", "value", until.alias("until"))), CELL, "state", later=False)
    there = F.col("found.until") > F.col("seq")
    change = lambda seq, op, old, new: F.struct(seq.alias("seq"), op.alias("op"), old.alias("old_value"), new.alias("new_value"))
    made = F.when(put | there, change(F.col("seq"), F.col("op"), F.when(there, F.col("found.value")), F.when(put, F.col("state.value"))))
    gone = F.col("state.until")
    removed = F.when((gone < END) & (F.col("next").isNull() | (F.col("next") > gone)),
                     change(gone, F.when(gone == F.col("row_deleted"), DELETE_ROW).otherwise(DROP_FAMILY), F.col("state.value"), F.lit(None).cast("string")))
    return changes.select(*CELL, F.inline(F.array(made, removed))).where(F.col("seq") > START).select("seq", "op", *CELL, "old_value", "new_value")


def cell_changes(cells: DataFrame, entries: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """One row per entry and cell that it changes, with the value before and after; null where there is no cell.

    entries: accepted ones of `judge_entries`. A put of the value already there counts;
    a delete that finds no cell gives no row. No entries give no rows. Rows of the table
    with more changes than a tenth of slice_rows are looked at in slices.
    """
    drops = entries.where(F.col("op") == DROP_FAMILY).groupBy("family").agg(F.min("seq").alias("dropped"))
    start = cells.dropna(subset=CELL).select(F.lit(START).alias("seq"), F.lit(PUT).alias("op"), *CELL, "value")
    changes = start.union(entries.where(F.col("op") != DROP_FAMILY).select(start.columns))
    busy = (changes.groupBy("row_key").count().where(F.col("count") > slice_rows // 10)
            .orderBy(F.desc("count"), "row_key").limit(BUSY_ROWS).select("row_key"))
    keys = busy.collect()
    if not keys:
        return follow_rows(changes, drops)
    busy = F.broadcast(cells.sparkSession.createDataFrame(keys, busy.schema))
    low, high, many = entries.agg(F.min("seq"), F.max("seq"), F.count("*")).first()
    width = ((high or 0) - (low or 0)) // (many // slice_rows + 1) + 1
    part = F.when(F.col("seq") == START, -1 - F.pmod(F.xxhash64(*CELL), F.lit(START_PARTS))).otherwise(F.floor((F.col("seq") - F.lit(low or 0)) / width))
    sliced = changes.join(busy, "row_key", "left_semi").withColumn("slice", part)
    return follow_rows(changes.join(busy, "row_key", "left_anti"), drops).union(follow_rows(sliced, drops))


def cells_change_history(spark: SparkSession, root: str) -> DataFrame:
    """What every entry of the change log did to each cell; rejected entries go to the quarantine with a reason."""
    work = run_folder(spark, "cells_change_history")
    cells, log = read_table(spark, root, "cell_snapshot"), read_table(spark, root, "cell_mutations")
    judged = judge_entries(cells, log)
    judged.where("reason is not null").drop("dropped").write.parquet(f"{work}/quarantine")
    return cell_changes(cells, judged.where("reason is null"))
