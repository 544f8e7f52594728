"""Where rejected input goes: a quarantine table, or a stopped query."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def quarantine_writer(work: str, on_short: str = "quarantine",
                      ) -> Callable[[DataFrame, int], None]:
    """A batch writer for rejected lines: store them, or stop the query on the first one."""
    if on_short not in ("quarantine", "fail"):
        raise ValueError("on_short is 'quarantine' or 'fail'")

    def write(batch: DataFrame, batch_id: int) -> None:
        if on_short == "fail":
            bad = batch.limit(1).collect()
            if bad:
                raise ValueError(f"message too short in batch {batch_id}: {bad[0].asDict()}")
            return
        batch.write.mode("overwrite").parquet(f"{work}/quarantine/_batch={batch_id}")

    return write
