"""A wide-column table in the Spark catalog: cells in Parquet, one partition per family.

A family filter reads, and a dropped family touches, only that family's partition;
cells lie sorted by row key in each, so a key range skips row groups. The table's
family list is part of its definition and lives in its properties.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from streamtables.operators.cells import CELL_COLUMNS, CELL_SCHEMA


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CellTable:
    """The cell table called ``name`` in the catalog; ``path`` is where creating it puts its files."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.spark = spark
        self.name = name
        self.path = path.rstrip("/")

    @property
    def _ident(self) -> str:
        return "`" + self.name.replace("`", "``") + "`"

    def exists(self) -> bool:
        """Whether the catalog knows the table."""
        return self.spark.catalog.tableExists(self.name)

    def create(self, families: Sequence[str], cells: DataFrame | None = None) -> bool:
        """Create the table with the given families and cells; False (and no change) if it exists."""
        if self.exists():
            return False
        if not all(families):
            raise ValueError("a family needs a name")
        rows = cells if cells is not None else self.spark.createDataFrame([], CELL_SCHEMA)
        (rows.select(*CELL_COLUMNS).sortWithinPartitions("family", "row_key")
         .write.partitionBy("family").parquet(self.path))
        self.spark.sql(
            f"CREATE TABLE {self._ident} (row_key STRING, qualifier STRING, value STRING, "
            f"seq BIGINT, family STRING) USING parquet PARTITIONED BY (family) "
            f"LOCATION {_quoted(self.path)} TBLPROPERTIES ('families' = {_quoted(json.dumps(list(families)))})")
        self.spark.sql(f"ALTER TABLE {self._ident} RECOVER PARTITIONS")
        return True

    def drop(self) -> bool:
        """Drop the table from the catalog (its files stay); False when it does not exist."""
        if not self.exists():
            return False
        self.spark.sql(f"DROP TABLE {self._ident}")
        return True

    def families(self) -> list[str]:
        """The table's family list (a handful of names)."""
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self._ident}").where("key = 'families'").first()
        return json.loads(found.value)

    def read(self) -> DataFrame:
        """The cells."""
        return self.spark.table(self.name).select(*CELL_COLUMNS)

    def drop_family(self, family: str) -> None:
        """Remove a family and all its cells; an unknown family is an error.

        Only the family's partition leaves the table: no other cell is read or
        written. Stopped half-way, it can be called again.
        """
        families = self.families()
        if family not in families:
            raise ValueError(f"table {self.name} has no family {family!r}")
        self.spark.sql(f"ALTER TABLE {self._ident} DROP IF EXISTS PARTITION (family = {_quoted(family)})")
        kept = json.dumps([f for f in families if f != family])
        self.spark.sql(f"ALTER TABLE {self._ident} SET TBLPROPERTIES ('families' = {_quoted(kept)})")
