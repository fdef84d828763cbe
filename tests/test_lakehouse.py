"""Typed warehouse load, day-partition reruns, raw-zone registration and exact CSV files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from row_checks import rows_of
from lakeworks.functions import cleaning as C
from lakeworks.plans import lakehouse
from lakeworks.session import load_table
from lakeworks.sources import files


def test_too_long_text_fails_the_load(spark, workdir):
    # Made-up silver outputs with one product name longer than its declared 256 characters.
    sales = spark.createDataFrame([(1, dt.date(2022, 9, 1), "x" * 300, None)],
                                  "client_id bigint, purchase_date date, product_name string, price decimal(10,2)")
    cust = spark.createDataFrame([], "client_id bigint, first_name string, last_name string, email string, "
                                     "registration_date date, state string")
    prof = spark.createDataFrame([], "email string, full_name string, first_name string, last_name string, "
                                     "state string, birth_date date, phone_number string")
    paths = {}
    for name, df in [("silver.sales", sales), ("silver.customers", cust), ("silver.user_profiles", prof)]:
        paths[name] = f"{workdir}/{name}"
        df.write.parquet(paths[name])
    with pytest.raises(Exception):
        lakehouse.load_typed_tables(spark, paths, f"{workdir}/lake")


def test_raw_zone_reports_changes_without_applying(spark, workdir):
    raw = f"{workdir}/raw"
    spark.createDataFrame([("1", "a")], "id string, name string").write.option("header", True).csv(f"{raw}/things")
    first = lakehouse.register_raw_zone(spark, raw, {"things": "csv"}, database="default")
    assert [r.status for r in first.collect()] == ["created"]
    spark.createDataFrame([("2", "b", "x")], "id string, name string, extra string").write.mode("append") \
        .option("header", True).csv(f"{raw}/things/later")
    spark.createDataFrame([("3", "c")], "id string, name string").write.option("header", True).csv(f"{raw}/things/newest")
    second = lakehouse.register_raw_zone(spark, raw, {"things": "csv"}, database="default").collect()
    assert second[0].status == "changed" and any("extra" in c for c in second[0].changes)
    assert "extra" not in spark.table("default.raw_things").columns
    spark.sql("DROP TABLE default.raw_things")


def test_raw_zone_reports_types_when_headers_differ(spark, workdir):
    raw = f"{workdir}/raw"
    save = lambda rows, schema, folder: spark.createDataFrame(rows, schema).coalesce(1).write.option(
        "header", True).csv(f"{raw}/parts/{folder}")
    save([("1", "2", "3")], "id string, size string, rank string", "first")
    assert lakehouse.register_raw_zone(spark, raw, {"parts": "csv"}).first().status == "created"
    save([("5", "x2", "4", None)], "extra string, id string, size string, rank string", "new 100% day")
    changes = lakehouse.register_raw_zone(spark, raw, {"parts": "csv"}).first().changes
    spark.sql("DROP TABLE default.raw_parts")
    assert sorted(changes) == ["added extra int", "retyped id int -> string"]


def test_exact_csv_round_trip(spark, sf01, workdir):
    raw = load_table(spark, sf01, "raw_sales").select(*files.RAW_SALES_COLUMNS)
    files.write_csv_exact(raw, f"{workdir}/sales")
    assert rows_of(files.read_raw_sales(spark, workdir)) == rows_of(raw)
