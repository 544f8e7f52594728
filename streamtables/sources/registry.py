"""The schema registry, kept as a table: (schema_id, subject, version, schema).

Schemas are resolved once, on the driver, when a query is planned; the handful
of schema texts then travel inside the plan. The registry is metadata, so it is
small by nature.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from streamtables.functions import avro


@dataclass(frozen=True)
class Registry:
    """Every schema by id, and the subject and version each id belongs to."""

    schemas: dict[int, str]
    subjects: dict[int, tuple[str, int]]

    @classmethod
    def from_table(cls, table: DataFrame) -> Registry:
        """Read the registry table once."""
        rows = table.select("schema_id", "subject", "version", "schema").collect()
        return cls({r.schema_id: r.schema for r in rows},
                   {r.schema_id: (r.subject, r.version) for r in rows})

    def ids(self, subject: str) -> list[int]:
        """Ids of every version of ``subject``."""
        return sorted(sid for sid, (s, _) in self.subjects.items() if s == subject)

    def latest(self, subject: str) -> tuple[int, str]:
        """The id and text of the highest version of ``subject``."""
        versions = [(v, sid) for sid, (s, v) in self.subjects.items() if s == subject]
        if not versions:
            raise KeyError(f"no schema registered for subject {subject!r}")
        _, sid = max(versions)
        return sid, self.schemas[sid]

    def version(self, subject: str, version: int) -> tuple[int, str]:
        """The id and text of one version of ``subject``."""
        for sid, (s, v) in self.subjects.items():
            if s == subject and v == version:
                return sid, self.schemas[sid]
        raise KeyError(f"subject {subject!r} has no version {version}")

    def latest_shape(self, subject: str):
        """The Spark type of the latest schema of ``subject``, every field nullable."""
        return avro.spark_type(self.latest(subject)[1])

    def ids_where_field_is(self, field: str, avro_type: str) -> list[int]:
        """Ids of record schemas whose ``field`` holds ``avro_type`` (alone or in a union)."""
        out = []
        for sid, text in self.schemas.items():
            parsed = avro.parse(text)
            if not isinstance(parsed, dict) or parsed.get("type") != "record":
                continue
            for f in parsed["fields"]:
                t = f["type"]
                branches = t if isinstance(t, list) else [t]
                if f["name"] == field and any(avro.parse(b) == avro_type for b in branches):
                    out.append(sid)
        return sorted(out)
