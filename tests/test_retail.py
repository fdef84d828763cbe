"""Retail lakehouse jobs against their reference SQL and hand-made edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from row_checks import rows_of
from lakeworks.functions import cleaning as C
from lakeworks.plans import retail
from lakeworks.session import load_table


def test_flagship_has_a_row(spark, sf01):
    rows = retail.top_state_tv_purchases_job(spark, sf01).collect()
    assert len(rows) == 1 and rows[0]["tv_purchases"] > 0


def test_cleaning_edge_cases(spark):
    df = spark.createDataFrame(
        [(" 12 ", "$1,299.50", "2022-9-1", "2022-08-05 junk"),
         ("12.7", "300$", "2022/09/01", "2022"),
         ("-3.9", "-5", "2022-2-30", "2022/09/01"),
         ("1e3", "12,50", " 2022-9-1", "unknown"),
         ("x", "1.005", "2022-09-01 10:00:00", "2022-8"),
         ("99999999999999999999", "123456789", "2022-09-01", "1900-02-30")],
        "i string, p string, d string, r string")
    got = df.select(C.clean_id("i"), C.clean_price("p"), C.clean_purchase_date("d"),
                    C.clean_loose_date("r")).collect()
    assert [tuple(r) for r in got] == [
        (12, Decimal("1299.50"), dt.date(2022, 9, 1), dt.date(2022, 8, 5)),
        (12, Decimal("300.00"), None, dt.date(2022, 1, 1)),
        (-3, Decimal("5.00"), None, None),
        (None, Decimal("1250.00"), None, None),
        (None, Decimal("1.01"), None, dt.date(2022, 8, 1)),
        (None, None, dt.date(2022, 9, 1), None),
    ]


def test_only_a_whole_date_may_have_a_tail(spark):
    texts = ["2022 junk", "2022-8 junk", "2022-8-5Tx", "2022-8-5x", " 2022-08-05 a\nb ", "2022-08-055"]
    got = spark.createDataFrame([(t,) for t in texts], "r string").select(C.clean_loose_date("r")).collect()
    assert [r[0] for r in got] == [None, None, dt.date(2022, 8, 5), None, dt.date(2022, 8, 5), None]


def test_text_with_a_line_break_is_not_an_id_or_date(spark):
    df = spark.createDataFrame([("12\n", "2022\n", "2022-09-01\n")], "i string, r string, d string")
    assert tuple(df.select(C.clean_id("i"), C.clean_loose_date("r"), C.clean_purchase_date("d")).first()) == (None,) * 3


def test_name_rules(spark):
    df = spark.createDataFrame([("Cher",), ("Ann  Lee",), ("Mary Jo Park",), ("\tHana Lee",), (None,)],
                               "n string")
    got = df.select(C.name_token("n", 1), C.name_token("n", 2), C.name_part("n", 1),
                    C.name_part("n", 2)).collect()
    assert [tuple(r) for r in got] == [
        ("Cher", None, "Cher", ""), ("Ann", "Lee", "Ann", ""), ("Mary", "Jo", "Mary", "Jo"),
        ("", "Hana", "\tHana", "Lee"), (None, None, None, None)]


def test_snapshot_tie_and_gaps(spark):
    # Made-up snapshot rows: a newer dump wins, a one-digit-month directory is dropped,
    # and a client only present in an old dump keeps that row.
    snaps = spark.createDataFrame([
        ("2022-08-5", "1", "Old", "A", "a@x", "2022-01-01", "S1"),
        ("2022-08-10", "1", "New", None, "A@X ", "2022-01-01", "S2"),
        ("2022-8-20", "1", "Wrong", "A", "a@x", "2022-01-01", "S3"),
        ("2022-08-5", "2", "Only", "B", "", "2022-02-01", " "),
        ("2022-08-10", "3", "Zed", "C", "c@x", "2022", "S"),
        ("2022-08-10", "3", "Amy", "C", "c@x", "2022", "S"),
    ], "snapshot_dir string, id string, firstname string, lastname string, email string, "
       "registrationdate string, state string")
    got = {r.client_id: r for r in retail.customers_silver(snaps).collect()}
    assert got[1].first_name == "New" and got[1].last_name is None and got[1].email == "a@x"
    assert got[2].first_name == "Only" and got[2].email is None and got[2].state is None
    assert got[3].first_name == "Amy"


def test_gold_multiplies_repeated_profiles(spark):
    cust = spark.createDataFrame(
        [(1, None, None, "a@x", None, None), (2, "Bo", "B", None, None, "S"), (3, "C", "D", "c@x", None, "")],
        "client_id bigint, first_name string, last_name string, email string, registration_date date, state string")
    prof = spark.createDataFrame(
        [("a@x", "Ann  Lee", "Ann", "Lee", "P1", None, None), ("A@X", "Cher", "Cher", None, "P2", None, None)],
        "email string, full_name string, first_name string, last_name string, state string, "
        "birth_date date, phone_number string")
    got = sorted((r.client_id, r.first_name, r.last_name, r.state) for r in
                 retail.gold_profiles_enriched(cust, prof).collect())
    assert got == [(1, "Ann", "", "P1"), (1, "Cher", "", "P2"), (2, "Bo", "B", "S"), (3, "C", "D", None)]


def test_flagship_bounds(spark):
    sales = spark.createDataFrame([
        (1, dt.date(2022, 9, 1), "ATV helmet", None), (1, dt.date(2022, 9, 10), "tv", None),
        (1, dt.date(2022, 9, 11), "tv", None), (2, dt.date(2022, 9, 5), "4K Television", None),
        (3, dt.date(2022, 9, 5), "OLED TV", None), (4, dt.date(2022, 9, 5), "TV", None)],
        "client_id bigint, purchase_date date, product_name string, price decimal(10,2)")
    gold = spark.createDataFrame([
        (1, "S1", dt.date(2002, 12, 31)), (2, "S1", dt.date(2000, 1, 1)),
        (3, "S2", dt.date(1991, 1, 1)), (4, None, dt.date(1992, 6, 1))],
        "client_id bigint, state string, birth_date date")
    got = rows_of(retail.tv_purchases_by_state(sales, gold))
    assert got == sorted([("S1", 2), (None, 1)], key=repr)
    assert [tuple(r) for r in retail.top_state_tv_purchases(sales, gold).collect()] == [("S1", 2)]


def test_missing_column_is_reported(spark, sf001):
    raw = load_table(spark, sf001, "raw_sales").drop("Price")
    with pytest.raises(ValueError, match="available columns"):
        retail.sales_silver(raw)


def test_silver_sales_write_partitions(spark, sf001, workdir):
    out = f"{workdir}/silver"
    got = retail.sales_bronze_to_silver_job(spark, sf001, out=out)
    raw = spark.read.parquet(out)
    assert "purchase_date_value" in raw.columns
    assert raw.where(F.col("purchase_date") != F.col("purchase_date_value")).count() == 0
    first = rows_of(got)
    assert rows_of(retail.sales_bronze_to_silver_job(spark, sf001, out=out)) == first
