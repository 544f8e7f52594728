"""Wide-column cell tables as DataFrames.

A cell table holds one row per cell: ``(row_key, family, qualifier, value, seq)``.
``seq`` orders changes; for any cell the write with the highest ``seq`` wins,
and a delete removes only writes with a lower ``seq``. Reads pivot cells into
rows. Every operator here works on whole tables in bulk: lookups are semi
joins, writes and deletes are aggregates plus joins on aggregated keys, so a
hot row costs one partial row per partition rather than a skewed task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "seq"]
CELL_SCHEMA = "row_key STRING, family STRING, qualifier STRING, value STRING, seq BIGINT"

# The five cells a full scan lists, as (family, qualifier).
SCAN_COLUMNS = (("basic", "name"), ("basic", "age"), ("basic", "sex"),
                ("extend", "salary"), ("extend", "job"))

PUT, DELETE_CELL, DELETE_ROW, DROP_FAMILY = "put", "delete_cell", "delete_row", "drop_family"


def lookup_keys(mutations: DataFrame) -> DataFrame:
    """Distinct non-null row keys named by a change log, as lookup keys."""
    return mutations.where(F.col("row_key").isNotNull()).select("row_key").distinct()


def get_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """All cells of the rows whose key is in ``keys``; unknown keys give nothing."""
    return cells.join(keys.select("row_key"), "row_key", "left_semi").select(*CELL_COLUMNS)


def all_of(predicates: Sequence[Column]) -> Column:
    """Join cell predicates with AND (true when there are none)."""
    out = F.lit(True)
    for p in predicates:
        out = out & p
    return out


def any_of(predicates: Sequence[Column]) -> Column:
    """Join cell predicates with OR (false when there are none)."""
    out = F.lit(False)
    for p in predicates:
        out = out | p
    return out


def key_range(cells: DataFrame, start: str = "", stop: str = "") -> DataFrame:
    """Cells whose row key lies in ``[start, stop)`` in byte order; an empty bound is open.

    Spark compares strings by their UTF-8 bytes, so ``"10" < "2"``; the bounds
    reach the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    if start:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if stop:
        cond = cond & (F.col("row_key") < F.lit(stop))
    return cells.where(cond)


def column_name(family: str, qualifier: str) -> str:
    """The output column a (family, qualifier) cell is pivoted into: ``family_qualifier``."""
    return f"{family}_{qualifier}"


def scan_rows(cells: DataFrame, columns: Sequence[tuple[str, str]] = SCAN_COLUMNS,
              ordered: bool = True) -> DataFrame:
    """One row per row key with one column per (family, qualifier), null when absent.

    Cells of other columns do not appear but keep their row in the output. The
    pivot is one aggregation with map-side partial results. With ``ordered``
    rows come back in row-key byte order.
    """
    picks = [F.max(F.when((F.col("family") == f) & (F.col("qualifier") == q), F.col("value")))
             .alias(column_name(f, q)) for f, q in columns]
    rows = cells.groupBy("row_key").agg(*picks)
    return rows.orderBy("row_key") if ordered else rows


def latest_writes(writes: DataFrame) -> DataFrame:
    """Per cell, the value and seq of the write with the highest seq."""
    return (writes.groupBy(*CELL)
            .agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq"))
            .select(*CELL_COLUMNS))


def reduce_deletes(mutations: DataFrame) -> DataFrame:
    """Every delete and drop of a change log, reduced to its first and last seq per target.

    One row per (op, row_key, family, qualifier): the targets of
    ``delete_cell``, ``delete_row`` (family and qualifier null) and
    ``drop_family`` (row key and qualifier null). The aggregate is partial per
    partition, so a target named millions of times costs one row per partition.
    Writing this small table once lets a replay scan the log for deletes once.
    """
    return (mutations.where(F.col("op").isin(DELETE_CELL, DELETE_ROW, DROP_FAMILY))
            .groupBy("op", *CELL)
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")))


def reduce_changes(mutations: DataFrame) -> DataFrame:
    """A change log reduced to one row per op and target: newest value, first and last seq.

    It leaves a table as the whole log does. Reducing what is reduced already, from
    several logs, reduces them all.
    """
    first = F.col("first_seq") if "first_seq" in mutations.columns else F.col("seq")
    return (mutations.groupBy("op", *CELL)
            .agg(F.max_by("value", "seq").alias("value"), F.min(first).alias("first_seq"), F.max("seq").alias("seq")))


def without_dropped(puts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Puts with ``_first_drop``, the seq at which their family was first dropped, or null.

    A dropped family is gone from the table, so later puts to it are void. Families
    are part of the table's definition: a handful of rows, while one family can hold
    most puts, so these must not be shuffled by it.
    """
    drops = (deletes.where((F.col("op") == DROP_FAMILY) & F.col("family").isNotNull())
             .groupBy("family").agg(F.min("first_seq").alias("_first_drop")))
    return puts.join(F.broadcast(drops), "family", "left")


def remove_deleted(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Cells that no later delete names, otherwise unchanged.

    Anti-joins with the reduced deletes: cells are neither grouped nor, as long as
    the deletes are few, shuffled.
    """
    def latest(op: str, keys: list[str]) -> DataFrame:
        found = deletes.where(F.col("op") == op).groupBy(*keys).agg(F.max("last_seq").alias("_deleted"))
        return found.toDF(*(f"_{k}" for k in keys), "_deleted")

    for op, keys in ((DELETE_CELL, CELL), (DELETE_ROW, ["row_key"]), (DROP_FAMILY, ["family"])):
        same = [F.col(k) == F.col(f"_{k}") for k in keys]
        cells = cells.join(latest(op, keys), all_of([*same, F.col("seq") <= F.col("_deleted")]), "left_anti")
    return cells


def split_puts(mutations: DataFrame, families: DataFrame,
               deletes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Accept or reject the puts of a change log: (accepted, rejected).

    A put is rejected when its value is null, its family is not in ``families``
    (the table's family list, one row per family), or a ``drop_family`` with a
    lower seq already removed its family. Rejected puts keep all their columns
    and gain a ``reason``. ``deletes`` is :func:`reduce_deletes` of the same
    log when it has been computed already.
    """
    deletes = reduce_deletes(mutations) if deletes is None else deletes
    known = families.select("family").distinct().withColumn("_known", F.lit(True))
    tagged = without_dropped(mutations.where(F.col("op") == PUT).join(F.broadcast(known), "family", "left"), deletes)
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
              .when(F.col("_known").isNull(), F.lit("unknown family"))
              .when(F.col("_first_drop") < F.col("seq"), F.lit("family dropped")))
    tagged = tagged.withColumn("reason", reason)
    accepted = tagged.where(F.col("reason").isNull()).select(*CELL_COLUMNS)
    rejected = tagged.where(F.col("reason").isNotNull()).select(*mutations.columns, "reason")
    return accepted, rejected


def apply_mutations(cells: DataFrame, mutations: DataFrame,
                    families: DataFrame | None = None,
                    deletes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Replay a change log over a cell table: (surviving cells, rejected puts).

    ``put`` writes a value at its seq; ``delete_cell`` removes one cell,
    ``delete_row`` every cell of a row and ``drop_family`` a family's cells in
    every row, each only where the cell's last write has a lower seq. A later
    put creates a deleted cell again. The result does not depend on the order
    the log is stored in: deletes are reduced to their highest seq per target
    before the joins, so a row named by millions of changes costs no more than
    one named once. Pass ``deletes`` (:func:`reduce_deletes` of the log, for
    example written once) to avoid reducing the log again for each kind.
    """
    if families is None:
        families = cells.select("family").distinct()
    deletes = reduce_deletes(mutations) if deletes is None else deletes
    accepted, rejected = split_puts(mutations, families, deletes)
    last = latest_writes(cells.select(*CELL_COLUMNS).unionByName(accepted))
    return remove_deleted(last, deletes).select(*CELL_COLUMNS), rejected


def remaining_families(families: DataFrame, mutations: DataFrame) -> DataFrame:
    """The family list after a change log: families named by a ``drop_family`` are gone."""
    dropped = mutations.where(F.col("op") == DROP_FAMILY).select("family")
    return families.select("family").distinct().join(dropped, "family", "left_anti")


def only_ops(mutations: DataFrame, *ops: str) -> DataFrame:
    """The rows of a change log with one of the given ops."""
    return mutations.where(F.col("op").isin(*ops))


def drop_family(cells: DataFrame, family: str) -> DataFrame:
    """Remove every cell of ``family`` from every row (rows left empty disappear)."""
    return cells.where(~F.col("family").eqNullSafe(F.lit(family)))
