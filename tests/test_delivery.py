"""The delivery audit on messages that are read again, sent again or missing."""

from datetime import datetime

from streamtables.plans.delivery import topic_delivery_audit

MESSAGES = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def audit(spark, folder, rows):
    spark.createDataFrame(rows, MESSAGES).write.parquet(f"{folder}/envelopes.parquet")
    return topic_delivery_audit(spark, str(folder))


def test_audit_of_nulls_repeats_and_gaps(spark, tmp_path):
    # Made up for this test.
    early, late = datetime(2026, 3, 2), datetime(2026, 3, 3)
    first, nothing = (b"k", b"v", "t", 0, 5, early, 0), (None, None, "t", 0, 9, early, 0)
    rows = [first, first, first, (b"k", b"v", "t", 0, 7, early, 1), (b"k", b"v", "t", 0, 8, late, 0), nothing, nothing,
            (None, None, "t", 0, 10, early, 0), (b"", None, "t", 0, 11, early, 0), (None, b"", "t", 0, 12, early, 0), (b"kv", b"", "t", 0, 13, early, 0),
            (b"k", b"v", "t", 1, 3, early, 0), (None, None, "", 0, 0, early, 0)]
    assert sorted(map(tuple, audit(spark, tmp_path, rows).collect())) == [("", 0, 0, 0, 1, 0, 0, 0), ("t", 0, 5, 13, 8, 3, 1, 2), ("t", 1, 3, 3, 1, 0, 0, 0)]
    assert audit(spark, tmp_path / "empty", []).count() == 0


def test_contents_are_shuffled_once(spark, tmp_path):
    plan = audit(spark, tmp_path, [(b"k", b"v", "t", 0, 5, datetime(2026, 3, 2), 0)])._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning" in line and "content#" in line for line in plan.splitlines()) == 1
