"""Sales reports against reference SQL; approximate reports against exact bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from row_checks import duck_rows, rows_of
from lakeworks.plans import retail
from lakeworks.session import load_table
from lakeworks.plans import sales_reports as SR
from lakeworks.plans import sales_reports_sql as S

CASES = {
    "sales_daily_summary": (SR.sales_daily_summary_job, S.SALES_DAILY_SUMMARY),
    "customer_purchase_summary": (SR.customer_purchase_summary_job, S.CUSTOMER_PURCHASE_SUMMARY),
    "unknown_buyers": (SR.unknown_buyers_job, S.UNKNOWN_BUYERS),
    "top_products_per_state": (SR.top_products_per_state_job, S.TOP_PRODUCTS_PER_STATE),
    "approx_distinct_buyers_per_state": (SR.approx_distinct_buyers_per_state_job,
                                         S.APPROX_DISTINCT_BUYERS_PER_STATE),
    "registration_cohort_purchases": (SR.registration_cohort_purchases_job, S.REGISTRATION_COHORT_PURCHASES),
    "sales_quarantine": (SR.sales_quarantine_job, S.SALES_QUARANTINE),
    "sales_late_arrivals": (SR.sales_late_arrivals_job, S.SALES_LATE_ARRIVALS),
    "raw_sales_repeats": (SR.raw_sales_repeats_job, S.RAW_SALES_REPEATS),
    "price_cleaning_audit": (SR.price_cleaning_audit_job, S.PRICE_CLEANING_AUDIT),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale, name):
    job, sql = CASES[name]
    root = f"{data_root}/{scale}"
    assert rows_of(job(spark, root)) == duck_rows(root, sql)


def _within(values, q, got):
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(p - target) <= tol for p in positions)


def test_sample_keeps_its_share_of_every_day(spark, sf01):
    raw, f = load_table(spark, sf01, "raw_sales"), 0.1
    sample = retail.sales_silver(SR.stratified_sample(raw, fraction=f, seed=7)).collect()
    sales = retail.sales_silver(raw).collect()
    got, per_day = Counter(r["purchase_date"] for r in sample), Counter(r["purchase_date"] for r in sales)
    for day, n in per_day.items():
        assert abs(got.get(day, 0) - f * n) <= 4 * math.sqrt(f * n * (1 - f)) + 1
    assert not Counter(map(tuple, sample)) - Counter(map(tuple, sales))


def test_sample_does_not_depend_on_scan_splits(spark, workdir):
    # Made-up table of one row repeated 20000 times: copies are separate draws.
    path = f"{workdir}/rows"
    rows = spark.range(20000).select(F.lit("tv").alias("product"), "id")
    rows.coalesce(1).write.option("parquet.block.size", 16384).parquet(path)
    found = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(rows_of(SR.stratified_sample(spark.read.parquet(path), fraction=0.1, seed=3)))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and abs(len(found[0]) - 2000) <= 4 * math.sqrt(20000 * 0.1 * 0.9)


def test_segments_cover_every_buyer(spark, sf01):
    seg = SR.customer_segments_job(spark, sf01)
    buyers = SR._sales(spark, sf01).select("client_id").distinct().count()
    assert seg.count() == buyers
    assert seg.where("r_score < 1 OR r_score > 5 OR f_score < 1 OR f_score > 5").count() == 0
