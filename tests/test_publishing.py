"""Versions of silver customers and gold per snapshot date, with stops, repeats and a way back."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeworks.plans import publishing, retail
from lakeworks.plans.incremental import CUSTOMERS, GOLD
from lakeworks.sources import files
from lakeworks.sources.versioned import VersionedTables
from row_checks import rows_of

# Made-up dumps: clients change, go and come back; the directory with a one-digit month has no date.
DUMPS = [("2022-08-1", "1", "Ann", "A", "a@x", "2022", "MA"), ("2022-08-1", "2", "", "B", "b@x", "2022", ""),
         ("2022-08-01", "3", "Cy", None, None, None, None), ("2022-8-1", "9", "No", "N", "n@x", "2022", "NO"),
         ("2022-08-8", "1", "Ann", "A", "c@x", "2022", "MA"), ("2022-08-15", "2", "Bo", "B", "b@x", "2022", "TX"),
         ("2022-08-15", "4", "Di", "D", "a@x", "2022", None), ("2022-08-22", "x", "no", "id", None, None, None)]
PROFILES = [("a@x", "Ann A", "NY", "1990-01-01", "1"), ("A@x", "Ann B", "NY", None, "2"), ("b@x", "Bob B", "OH", None, None)]


@pytest.fixture()
def inputs(spark):
    text = lambda names: ", ".join(f"{name} string" for name in names)
    return (spark.createDataFrame(DUMPS, text(["snapshot_dir", *files.RAW_CUSTOMER_COLUMNS])),
            retail.profiles_silver(spark.createDataFrame(PROFILES, text(files.RAW_PROFILE_COLUMNS))))


def test_each_date_is_one_whole_version(spark, workdir, monkeypatch, inputs):
    snapshots, profiles = inputs
    tables = VersionedTables(spark, workdir, buckets=4)
    dates = publishing.snapshot_dates(snapshots)
    assert dates == [dt.date(2022, 8, day) for day in (1, 8, 15)]
    publish, current = VersionedTables.publish, lambda: tables.read(GOLD) and rows_of(tables.read(GOLD))
    expected = {}
    for number, date in enumerate(dates, 1):
        before = current()

        def stop(*_):
            raise KeyboardInterrupt  # the run ends just before its version is published

        monkeypatch.setattr(VersionedTables, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            publishing.publish_snapshot_date(tables, snapshots, profiles, date)
        monkeypatch.setattr(VersionedTables, "publish", publish)
        assert current() == before
        assert [publishing.publish_snapshot_date(tables, snapshots, profiles, date) for _ in range(2)] == [number] * 2
        customers = retail.customers_silver(snapshots.where(retail.C.snapshot_date_from_dir("snapshot_dir") <= date))
        expected[number] = rows_of(customers), rows_of(retail.gold_profiles_enriched(customers, profiles))
    read = lambda number: (rows_of(tables.read(CUSTOMERS, tables.begin(number)).select(*retail.CUSTOMER_COLUMNS)),
                           rows_of(tables.read(GOLD, tables.begin(number))))
    assert {number: read(number) for number in tables.versions()} == expected
    counts = {(r.version, r.state): (r.snapshot_date, r.clients, r.gold_rows) for r in publishing.clients_per_version(tables).collect()}
    assert counts[1, "MA"] == (dates[0], 1, 2) and counts[2, "MA"] == (dates[1], 1, 1) and counts[3, None] == (dates[2], 1, 1)

    assert tables.restore(1) == 4 and read(None) == expected[1]
    assert publishing.publish_snapshot_date(tables, snapshots, profiles, dates[2]) == 3 and tables.versions() == [1, 2, 3, 4]
    with pytest.raises(ValueError):
        publishing.publish_snapshot_date(tables, snapshots, profiles, dt.date(2022, 8, 3))
