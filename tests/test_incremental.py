"""The incremental refresh: any order of files, stops in between, and the rows of a full run."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest

from lakeworks.plans import incremental, retail
from lakeworks.sources import files
from lakeworks.sources.versioned import VersionedTables
from row_checks import rows_of

# Made-up raw rows: a late sale, a repeated one, clients who change between dumps, profiles that share an e-mail.
SALES = {"2022-08-01/a.csv": [("1", "2022-08-01", "tv", "10"), ("1", "2022-08-01", "tv", "10"), ("x", "2022-08-01", "p", "1")],
         "2022-08-09/b [new].csv": [("2", "2022-08-01", "lamp", "$5.50"), ("3", "2022-08-09", "lamp", None)]}
DUMPS = {"2022-08-01": [("1", "Ann", "A", "a@x", "2022", "MA"), ("2", "", "B", "b@x", "2022", "")],
         "2022-08-08": [("1", "Ann", "A", "a@x", "2022", "MA"), ("2", "Bo", "B", "c@x", "2022", None)],
         "2022-08-15": [("4", None, None, None, None, "OH")]}
PROFILES = [("a@x", "Ann A", "NY", "1990-01-01", "1"), ("A@x ", "Ann B", "NY", None, "2"), ("c@x", "Bob B", "TX", None, None)]


def land(spark, raw_root: str, name: str, rows) -> None:
    if name == "profiles":
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in files.RAW_PROFILE_COLUMNS)).coalesce(1).write.json(
            f"{raw_root}/user_profiles/all")
        return
    folder, columns = ("sales", files.RAW_SALES_COLUMNS) if name in SALES else ("customers", files.RAW_CUSTOMER_COLUMNS)
    frame = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).coalesce(1)
    files.write_csv_exact(frame, f"{raw_root}/{folder}/{name}")


def full_result(spark) -> dict[str, list]:
    sales = spark.createDataFrame([r for rows in SALES.values() for r in rows], ", ".join(
        f"{c} string" for c in files.RAW_SALES_COLUMNS))
    dumps = spark.createDataFrame([(d, *r) for d, rows in DUMPS.items() for r in rows], ", ".join(
        f"{c} string" for c in ["snapshot_dir", *files.RAW_CUSTOMER_COLUMNS]))
    profiles = spark.createDataFrame(PROFILES, ", ".join(f"{c} string" for c in files.RAW_PROFILE_COLUMNS))
    customers, silver_profiles = retail.customers_silver(dumps), retail.profiles_silver(profiles)
    return {incremental.BRONZE: rows_of(retail.sales_bronze(sales)), incremental.SALES: rows_of(retail.sales_silver(sales)),
            incremental.PROFILES: rows_of(silver_profiles),
            incremental.GOLD: rows_of(retail.gold_profiles_enriched(customers, silver_profiles))}


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4, 5), (5, 4, 3, 2, 1, 0)])
def test_any_order_with_stops_equals_a_full_run(spark, workdir, monkeypatch, order):
    landed = [*SALES.items(), *DUMPS.items(), ("profiles", PROFILES)]
    raw, lake = f"{workdir}/raw", f"{workdir}/lake"
    for folder in incremental.RAW_FOLDERS:
        os.makedirs(f"{raw}/{folder}")
    publish = VersionedTables.publish
    for step, pair in enumerate(itertools.batched(order, 2)):
        for at in pair:
            land(spark, raw, *landed[at])

        def stop(*_):
            raise KeyboardInterrupt  # the run ends just before its version is published

        monkeypatch.setattr(VersionedTables, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.refresh_from_new_files(spark, raw, lake)
        monkeypatch.setattr(VersionedTables, "publish", publish)
        tables = incremental.refresh_from_new_files(spark, raw, lake)
        assert tables.versions() == list(range(1, step + 2))
    assert incremental.refresh_from_new_files(spark, raw, lake).versions() == tables.versions()
    expected = full_result(spark)
    assert {name: rows_of(tables.read(name)) for name in expected} == expected
    assert rows_of(tables.read(incremental.SALES, buckets=["2022-08-09"])) == [(3, dt.date(2022, 8, 9), "lamp", None)]
    overview = {r.client_id: tuple(r)[1:] for r in incremental.client_overview(
        tables.read(incremental.SALES), tables.read(incremental.GOLD)).collect()}
    assert overview[1][0] == 2 and overview[1][2:] == (2, "MA") and overview[2][2:] == (1, "TX")
    assert overview[3] == (1, None, 0, None) and overview[4] == (0, None, 1, "OH")


def test_only_one_of_two_writers_publishes(spark, workdir):
    tables = VersionedTables(spark, workdir)
    first, second = tables.begin(), tables.begin()
    for number, change in enumerate((first, second)):
        tables.append(change, "t", spark.createDataFrame([(number,)], "n int"))
    tables.publish(first)
    with pytest.raises(RuntimeError):
        tables.publish(second)
    assert [r.n for r in tables.read("t").collect()] == [0]


def test_crowded_buckets_are_rewritten_and_old_versions_stay(spark, workdir, monkeypatch):
    monkeypatch.setattr("lakeworks.sources.versioned.MOST_PARTS", 2)
    tables = VersionedTables(spark, workdir)
    for number in range(4):
        change = tables.begin()
        tables.append(change, "t", spark.createDataFrame([(number, "x")], "n int, day string"), by="day")
        tables.publish(change)
    assert sorted(r.n for r in tables.read("t").collect()) == [0, 1, 2, 3]
    assert len(tables.begin().parts["t"]["x"]) == 2
    assert sorted(r.n for r in tables.read("t", tables.begin(2)).collect()) == [0, 1]


def test_rows_without_buckets_are_appended_where_they_are(spark, workdir):
    tables = VersionedTables(spark, workdir)
    change = tables.begin()
    tables.append(change, "t", spark.range(0, 40, 1, 4).toDF("n"))
    tables.publish(change)
    assert len({r[0] for r in tables.read("t").select("_metadata.file_path").distinct().collect()}) == 4


def test_raw_text_is_landed_compressed_and_unchanged(spark, workdir):
    rows = [("1", " 2022 ", "", None), ("a\nb", '"q"', "\\", ",")]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in files.RAW_SALES_COLUMNS))
    files.write_csv_exact(frame, f"{workdir}/raw")
    assert rows_of(files.read_csv_text(spark, f"{workdir}/raw", files.RAW_SALES_COLUMNS)) == rows_of(frame)
    assert all(name.endswith(".csv.gz") for name in os.listdir(f"{workdir}/raw") if name.startswith("part-"))
