"""Upserting micro-batches into a SQL database over JDBC.

Each batch is written in parallel to a staging table by the executors, then a
single ``MERGE`` (or MySQL's ``INSERT ... ON DUPLICATE KEY UPDATE``) replaces the
values of matching keys and inserts new keys. Nothing is ever deleted, values
are passed as data (never pasted into SQL text), and re-running a batch leaves
the target unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def merge_statement(target: str, staging: str, key: Sequence[str], columns: Sequence[str],
                    dialect: str = "ansi") -> str:
    """The SQL that folds ``staging`` into ``target``, replacing values on a key match."""
    values = [c for c in columns if c not in key]
    if dialect == "mysql":
        cols = ", ".join(f"`{c}`" for c in columns)
        updates = ", ".join(f"`{c}` = VALUES(`{c}`)" for c in values)
        return (f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
                f"ON DUPLICATE KEY UPDATE {updates}")
    on = " AND ".join(f"t.{_quote(k)} = s.{_quote(k)}" for k in key)
    sets = ", ".join(f"{_quote(v)} = s.{_quote(v)}" for v in values)
    cols = ", ".join(_quote(c) for c in columns)
    vals = ", ".join(f"s.{_quote(c)}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def check_batch_keys(batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of a batch whose key is null or repeated; an upsert must reject such a batch."""
    null_key = F.greatest(*[F.col(k).isNull().cast("int") for k in key]) if len(key) > 1 \
        else F.col(key[0]).isNull().cast("int")
    return (batch.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .where((F.col("rows") > 1) | (null_key == 1)))


class JdbcUpsert:
    """``foreachBatch`` writer that upserts each batch into a JDBC table keyed on ``key``.

    Each writer stages into a table of its own (named after the target plus a
    random suffix unless given), so two queries feeding one target never mix
    their batches. ``column_types`` sets the staging column types, e.g.
    ``"value VARCHAR(1024)"`` so text keys compare as the target's keys do.
    """

    def __init__(self, url: str, table: str, key: Sequence[str], properties: dict[str, str],
                 dialect: str = "ansi", staging: str | None = None, batch_size: int = 10000,
                 column_types: str | None = None):
        self.url = url
        self.table = table
        self.key = list(key)
        self.properties = dict(properties)
        self.dialect = dialect
        self.staging = staging or f"{table}_staging_{uuid.uuid4().hex[:8]}"
        self.batch_size = batch_size
        self.column_types = column_types

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if check_batch_keys(batch, self.key).limit(1).count():
            raise ValueError(f"batch {batch_id} has null or repeated keys {self.key}")
        writer = batch.write.mode("overwrite").option("batchsize", str(self.batch_size))
        if self.column_types:
            writer = writer.option("createTableColumnTypes", self.column_types)
        writer.jdbc(self.url, self.staging, properties=self.properties)
        statement = merge_statement(self.table, self.staging, self.key, batch.columns,
                                    self.dialect)
        jvm = batch.sparkSession.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            stmt.executeUpdate(statement)
            conn.commit()
            stmt.close()
        finally:
            conn.close()
