"""Erasing clients: which rows go, what a refresh afterwards gives, and a run that stops half way."""

from __future__ import annotations

import gzip
import os

import pytest

from lakeworks.plans import erasure, lakehouse
from lakeworks.sources import files

# Made-up clients: 1 shares an e-mail with 3; 2 has one of its own; one sales row has no readable id.
SALES = [("d1", "1", "2022-08-01", "tv", "10"), ("d1", " 2.0 ", "2022-08-01", "tv", "10"), ("d2", "n/a", "2022-08-02", "tv", ""),
         ("d2", "3", "2022-08-02", None, None)]
CUSTOMERS = [("2022-08-01", "1", "Ann", "A", "Both@x", "2022", "MA"), ("2022-08-01", "2", "Bo", "B", "own@x ", "2022", "NY"),
             ("2022-08-08", "3", "Cy", "C", "both@x", "2022", ""), ("2022-08-08", None, "No", "Id", None, None, None)]
PROFILES = [("both@x", "Ann A", "MA", None, None), ("OWN@x", "Bo B", "NY", None, None), (None, "No Mail", None, None, None)]


@pytest.fixture()
def landed(spark, workdir) -> tuple[str, str]:
    raw, lake = f"{workdir}/raw", f"{workdir}/lake"
    text = lambda rows, columns: spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    erasure.write_raw({"raw_sales": text(SALES, [erasure.DIRECTORY, *files.RAW_SALES_COLUMNS]),
                       "customer_snapshots": text(CUSTOMERS, [erasure.DIRECTORY, *files.RAW_CUSTOMER_COLUMNS]),
                       "user_profiles": text(PROFILES, files.RAW_PROFILE_COLUMNS)}, raw)
    lakehouse.lakehouse_refresh(spark, raw, lake)
    return raw, lake


def counts(report) -> dict[str, tuple[int, int]]:
    return {r.table_name: (r.rows_before, r.rows_after) for r in report.collect()}


def test_erased_clients_do_not_come_back(spark, landed, monkeypatch):
    raw, lake = landed
    clients = spark.createDataFrame([(1,), (2,), (2,), (None,)], "client_id long")
    finish = erasure.Journal.finish
    monkeypatch.setattr(erasure.Journal, "finish", lambda self, *paths: erasure.write_raw(
        {"raw_sales": spark.createDataFrame([], f"directory string, {', '.join(c + ' string' for c in files.RAW_SALES_COLUMNS)}")},
        raw))  # a run that empties the raw sales and then stops, as the other datasets are missing
    with pytest.raises(KeyError):
        erasure.erase_clients(spark, raw, lake, clients)
    monkeypatch.setattr(erasure.Journal, "finish", finish)
    again = counts(erasure.erase_clients(spark, raw, lake, clients))
    assert again == {name: (n, n) for name, n in {
        "raw_sales": 2, "customer_snapshots": 2, "user_profiles": 2, "bronze_sales": 2, "silver_sales": 1,
        "silver_customers": 1, "silver_user_profiles": 1, "gold_user_profiles_enriched": 1}.items()}
    assert [r.client_id for r in lakehouse.lakehouse_refresh(spark, raw, lake).collect()] == [3]
    left = [os.path.join(folder, name) for root in landed for folder, _, names in os.walk(root) for name in names]
    content = lambda path: (gzip.open if path.endswith(".gz") else open)(path, "rb").read()
    assert not any(b"Bo" in content(path) or b"own@x" in content(path) for path in left)


def test_counts_before_and_after(spark, landed):
    report = counts(erasure.erase_clients(spark, *landed, spark.createDataFrame([(2,)], "client_id long")))
    assert report["raw_sales"] == (4, 3) and report["user_profiles"] == (3, 2) and report["silver_customers"] == (3, 2)


def test_raw_rows_are_rewritten_without_a_shuffle(spark, landed, workdir):
    raw = erasure.read_raw(spark, landed[0])
    twice = raw["raw_sales"].unionByName(raw["raw_sales"])
    erasure.write_raw({**raw, "raw_sales": twice}, f"{workdir}/again")
    for directory in ("d1", "d2"):
        written = os.listdir(f"{workdir}/again/sales/directory={directory}")
        assert len([name for name in written if name.startswith("part-")]) >= 2


def test_one_scan_of_the_snapshots_finds_the_erased_emails(spark, landed):
    marked = erasure.mark_clients(erasure.read_raw(spark, landed[0]), spark.createDataFrame([(1,)], "client_id long"))
    profiles = erasure.without_clients(marked)["user_profiles"]
    assert profiles._jdf.queryExecution().optimizedPlan().toString().count(" csv") == 1


def test_raw_text_is_read_once_to_count_and_once_to_copy(spark, landed, monkeypatch):
    counted = []
    row_counts = erasure._row_counts
    monkeypatch.setattr(erasure, "_row_counts", lambda tables: counted.append(tables) or row_counts(tables))
    erasure.erase_clients(spark, *landed, spark.createDataFrame([(2,)], "client_id long"))
    text = [name for tables in counted for name, rows in tables.items() if rows.inputFiles()[0].endswith((".csv.gz", ".json"))]
    assert sorted(text) == ["customer_snapshots", "raw_sales", "user_profiles"]


def test_missing_and_blank_emails_erase_no_profile(spark):
    # Made-up rows: client 1 has no e-mail, a blank one and, twice, one of its own.
    snapshots = [("d", "1", None), ("d", "1", " "), ("d", "1", "own@x"), ("d", "1", "own@x"), ("d", None, None)]
    raw = {"raw_sales": spark.createDataFrame([("1",), (None,), ("1",), ("2",), ("2",)], "CustomerId string"),
           "customer_snapshots": spark.createDataFrame(snapshots, "directory string, id string, email string"),
           "user_profiles": spark.createDataFrame([(None,), ("",), ("Own@x ",), ("other@x",), ("other@x",)], "email string")}
    clients = spark.createDataFrame([(1,), (None,)], "client_id long")
    left = erasure.without_clients(erasure.mark_clients(raw, clients))
    assert [r[0] for r in left["raw_sales"].collect()] == [None, "2", "2"]
    assert [tuple(r) for r in left["customer_snapshots"].collect()] == [("d", None, None)]
    assert sorted(str(r[0]) for r in left["user_profiles"].collect()) == ["", "None", "other@x", "other@x"]
