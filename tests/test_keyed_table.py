"""Upserts by key: replaced rows, stops half-way, repeated batches and old files."""

from __future__ import annotations

import glob

import pytest

from lakeworks.sources.versioned import VersionedTables
from lakeworks.streaming import keyed_table
from lakeworks.streaming.keyed_table import KeyedTable
from row_checks import rows_of

SCHEMA = "key string, day string, n int"


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_a_stopped_upsert_changes_nothing(spark, workdir, monkeypatch, partition_by):
    table = KeyedTable(spark, workdir, ["key", "day"], buckets=2, partition_by=partition_by)
    assert table.read() is None
    table.upsert(spark.createDataFrame([("a", "x", 1), ("b", "x", 1), (None, "x", 1), ("a", "y", 1)], SCHEMA))
    before = rows_of(table.read())
    batch = spark.createDataFrame([("a", "x", 2), (None, "x", 2), ("c", "z", 2)], SCHEMA)

    def stop(*_):
        raise KeyboardInterrupt  # after the new files are written

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTables, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            table.upsert(batch)
    assert rows_of(table.read()) == before
    expected = sorted([("a", "x", 2), ("b", "x", 1), (None, "x", 2), ("a", "y", 1), ("c", "z", 2)], key=repr)
    restarted = KeyedTable(spark, workdir, ["key", "day"], buckets=2, partition_by=partition_by)
    for _ in range(2):  # the batch comes twice
        restarted.upsert(batch)
        assert rows_of(table.read()) == expected
    if partition_by:
        assert rows_of(table.read_partitions(["y", "z"])) == [("a", "y", 1), ("c", "z", 2)]
    restarted.upsert(batch.limit(0))
    assert len(table.tables.versions()) == 3


def test_files_of_old_versions_go(spark, workdir, monkeypatch):
    monkeypatch.setattr(keyed_table, "KEPT_VERSIONS", 2)
    earlier = KeyedTable(spark, workdir, ["key"], partition_by="day")
    earlier.upsert(spark.createDataFrame([("a", "x", 0), ("b", "y", 0)], SCHEMA))
    table = KeyedTable(spark, workdir, ["key"], partition_by="day")
    for n in range(1, 6):
        table.upsert(spark.createDataFrame([("a", "x", n)], SCHEMA))
    assert table.tables.versions() == [1, 5, 6]  # the first was written by another object
    for number, n in ((1, 0), (5, 4), (6, 5)):
        assert rows_of(table.tables.read("rows", table.tables.begin(number))) == [("a", "x", n), ("b", "y", 0)]
    assert len(glob.glob(f"{workdir}/rows/*/bucket=x")) == 3
