"""Streams over many small files: few micro-batches, and totals that late rows bring up to date."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from lakeworks.streaming import pipelines


def _arrive(spark, folder: str, prices: range) -> None:
    """Made-up purchases of three clients on one day, a file for each."""
    rows = [(f"{price % 3}", "2022-09-01", "tv", f"{price}", "raw/sales/2022-09-01/a.csv") for price in prices]
    (spark.createDataFrame(rows, "CustomerId string, PurchaseDate string, Product string, Price string, source_file string")
     .repartition(len(rows)).write.option("maxRecordsPerFile", 1).mode("append").parquet(folder))


def test_daily_totals_take_small_files_together(spark, workdir):
    for prices, buyers in (range(1, 3), 2), (range(3, 9), 3):
        _arrive(spark, f"{workdir}/in", prices)
        totals = pipelines.run_sales_daily_totals(spark, f"{workdir}/in", f"{workdir}/work").collect()
        upto = prices[-1]
        assert [tuple(row) for row in totals] == [(dt.date(2022, 9, 1), upto, buyers, Decimal(upto * (upto + 1) // 2), 0)]
    done = [name for name in os.listdir(f"{workdir}/work/checkpoint/commits") if name.isdigit()]
    assert len(done) == 2


def test_flagship_counts_are_summed_over_micro_batches(spark, workdir):
    """Made-up buyers: a busy one with two gold rows, and one who is too old."""
    gold = spark.createDataFrame([(1, "NY", dt.date(1998, 1, 1)), (1, None, dt.date(1998, 1, 1)), (2, "TX", dt.date(1950, 1, 1))],
                                 "client_id long, state string, birth_date date")
    for prices, expected in (range(0, 5), 2), (range(5, 12), 4):
        _arrive(spark, f"{workdir}/in", prices)
        counts = pipelines.run_tv_purchases(spark, f"{workdir}/in", gold, f"{workdir}/work").collect()
        assert {row["state"]: row["tv_purchases"] for row in counts} == {"NY": expected, None: expected}
    # A micro-batch keeps its own counts, not rows per sale, and a repeated one replaces them.
    kept = spark.read.parquet(f"{workdir}/work/out/batches")
    assert sorted(r["tv_purchases"] for r in kept.collect()) == [2, 2, 2, 2]
