"""The gateway status board and the writers that keep its rows."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from plain_python import decode_framed
from streamtables.plans import gateways
from streamtables.sinks.partition_files import PartitionFiles, SqlRows
from streamtables.sources.topic import TopicSource
from test_changes import messages, order, quarantined, schemas


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def expected(odd):
    """Newest status of each site, and the messages that are none."""
    known, subjects = schemas(odd, "registry_schemas", "registry_updates")
    board, rejected = {}, []
    for r in messages(odd, "gateway-status", "envelopes_later"):
        sid, outcome, value = decode_framed(r["value"], known)
        if outcome != "record" or subjects[sid] != "gateway-status-value":
            rejected.append((r["partition"], r["offset"]))
            continue
        uplink = value.get("uplink") or {}
        row = (value["at"], *order(r)), (value["site"], value["state"], uplink.get("host"), uplink.get("port"), value["at"])
        board[value["site"]] = max(board.get(value["site"], row), row, key=lambda x: x[0])
    return sorted(row for _, row in board.values()), sorted(rejected)


def test_newest_status_of_each_site(spark, odd, expected):
    assert expected[0]
    assert sorted(map(tuple, gateways.gateway_status_board(spark, odd).collect())) == expected[0]


def fails_once(folder, mark):
    class FailsOnce(PartitionFiles):
        """Breaks down in the middle of a partition, the first time that it has rows."""

        def process(self, row):
            super().process(row)
            if not os.path.exists(mark):
                open(mark, "w").close()
                raise OSError("made up for the test")

    return FailsOnce(folder, gateways.BOARD)


def test_a_failed_partition_is_handled_again(spark, odd, expected, tmp_path):
    board = fails_once(f"file:{tmp_path}/board", f"{tmp_path}/failed")
    stream = lambda: TopicSource.stored(gateways.TOPIC, odd, "envelopes_later").stream(spark, "earliest")
    registry = gateways._registry(spark, odd)
    with pytest.raises(StreamingQueryException):
        gateways.keep_status_board(stream(), registry, board, str(tmp_path)).awaitTermination()
    for _ in range(2):  # the second run finds nothing new
        gateways.keep_status_board(stream(), registry, board, str(tmp_path)).awaitTermination()
        rows = gateways.newest_reports(board.read(spark)).select("site", "state", "host", "port", "at").collect()
        assert sorted(map(tuple, rows)) == expected[0]
    assert quarantined(spark, tmp_path) == expected[1]


class Connection:
    """Stands in for a database connection and keeps what it is told."""

    def __init__(self):
        self.told = []

    def cursor(self):
        return self

    def executemany(self, statement, rows):
        self.told.append((statement, rows))

    def __getattr__(self, name):
        if name not in ("commit", "rollback", "close"):
            raise AttributeError(name)
        return lambda: self.told.append(name)


@pytest.mark.parametrize("error,end", [(None, [("upsert", [("a", 1), ("b", 2)]), "commit", "close"]), (OSError(), ["rollback", "close"])])
def test_rows_of_a_partition_are_committed_together(error, end):
    database = Connection()
    writer = SqlRows(lambda: database, "upsert", ["site", "at"])
    assert writer.open(0, 0)
    for row in ({"site": "a", "at": 1, "port": 5}, {"site": "b", "at": 2, "port": 5}):
        writer.process(row)
    writer.close(error)
    assert database.told == end
