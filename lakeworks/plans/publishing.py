"""Publish silver customers and gold together, one version per customer snapshot date.

Readers of a version see both tables as of that date. Earlier versions stay readable, and
``VersionedTables.restore`` makes one current again without rebuilding it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.plans import retail
from lakeworks.plans.incremental import CUSTOMERS, GOLD, merge_customers
from lakeworks.session import load_table, run_dir
from lakeworks.sources.versioned import VersionedTables


def snapshot_dates(snapshots: DataFrame) -> list[dt.date]:
    """The dates of all customer dumps that hold a usable row, oldest first."""
    dates = retail.customers_cleaned(snapshots).select("snapshot_date").distinct()
    return sorted(row.snapshot_date for row in dates.collect())


def publish_snapshot_date(tables: VersionedTables, snapshots: DataFrame, profiles: DataFrame, date: dt.date) -> int:
    """Publish the tables as of ``date``; returns the number of that date's version.

    Only the dumps since the last published date are merged into its customers, whatever version is
    current; gold is joined anew with all silver ``profiles``. A published date adds no version, and
    a new date before the last one is refused, as later versions would lack its rows.
    """
    published = {label: number for number, label in tables.labels().items()}
    if date.isoformat() in published:
        return published[date.isoformat()]
    last = max(published, default=None)
    if last is not None and date.isoformat() < last:
        raise ValueError(f"{date} lies before the last published snapshot date {last}")
    change = tables.begin(published.get(last))
    taken = retail.C.snapshot_date_from_dir("snapshot_dir")
    fresh = taken <= F.lit(date) if last is None else taken.between(F.date_add(F.lit(last).cast("date"), 1), F.lit(date))
    merge_customers(tables, change, snapshots.where(fresh))
    customers = tables.read(CUSTOMERS, change).select(*retail.CUSTOMER_COLUMNS)
    tables.replace(change, GOLD, retail.gold_profiles_enriched(customers, profiles), ["client_id"], list(range(tables.buckets)))
    change.label = date.isoformat()
    return tables.publish(change)


def clients_per_version(tables: VersionedTables) -> DataFrame:
    """Clients and gold rows per state in every version, read from the versions kept."""
    def counted(number: int, label: str) -> DataFrame:
        return (tables.read(GOLD, tables.begin(number)).groupBy("state")
                .agg(F.countDistinct("client_id").alias("clients"), F.count(F.lit(1)).alias("gold_rows"))
                .select(F.lit(number).alias("version"), F.lit(label).cast("date").alias("snapshot_date"),
                        "state", "clients", "gold_rows"))
    return reduce(DataFrame.unionByName, [counted(*version) for version in tables.labels().items()])


def gold_versioned_publish_job(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Publish every snapshot date in order and count clients per state in each version."""
    tables = VersionedTables(spark, lake_root or run_dir(spark, "gold_versions"))
    snapshots = load_table(spark, root, "customer_snapshots")
    profiles = retail.profiles_raw_to_silver_job(spark, root)
    for date in snapshot_dates(snapshots):
        publish_snapshot_date(tables, snapshots, profiles, date)
    return clients_per_version(tables)
