"""Physical plans: pruned scans, partition filters, per-key limits, top-k and no Python UDFs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeworks.plans import rentals, retail, sales_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, sf01):
    plan = _plan(retail.top_state_tv_purchases_job(spark, sf01))
    assert "TakeOrderedAndProject" in plan
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # The sales scan reads only the three columns the report needs.
    assert "ReadSchema: struct<CustomerId:string,PurchaseDate:string,Product:string>" in plan


def test_day_filter_prunes_silver_partitions(spark, sf001, workdir):
    retail.sales_bronze_to_silver_job(spark, sf001, out=f"{workdir}/silver")
    silver = retail.read_silver_sales(spark, f"{workdir}/silver")
    plan = _plan(silver.where(F.col("purchase_date").between(dt.date(2022, 9, 1), dt.date(2022, 9, 10))))
    assert "PartitionFilters: [isnotnull(purchase_date" in plan


def test_reports_stay_in_the_jvm(spark, sf01):
    for df in [sales_reports.sales_daily_summary_job(spark, sf01),
               sales_reports.top_products_per_state_job(spark, sf01),
               rentals.top_revenue_categories_job(spark, sf01),
               rentals.top_films_per_category_job(spark, sf01)]:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_sales_are_reduced_before_joining_customers(spark, sf01):
    plan = _plan(sales_reports.customer_purchase_summary_job(spark, sf01))
    # Sales are counted per client with a map-side partial aggregation before the join.
    assert "partial_count" in plan and "partial_sum" in plan


def test_repeats_are_counted_after_the_shuffle(spark, sf001):
    plan = _plan(sales_reports.raw_sales_repeats_job(spark, sf001))
    # Read from the bottom: no input split is held in memory before its rows are dealt out.
    assert plan.rindex("Aggregate") < plan.rindex("Exchange hashpartitioning")
