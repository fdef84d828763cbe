"""Keep the lakehouse up to date from newly landed raw files only.

A run lists the raw files, leaves out those that earlier runs have processed, and brings bronze,
silver and gold to what a full refresh over all files would give. The list of processed files is
a table of the same version as the data: a run that stops has done nothing, one that ends has done all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators.relational import latest_per_key
from lakeworks.plans import retail
from lakeworks.session import shared_dir
from lakeworks.sources import files
from lakeworks.sources.versioned import Change, VersionedTables

RAW_FOLDERS = ["sales", "customers", "user_profiles"]
FILES, BRONZE, SALES, CUSTOMERS, PROFILES, GOLD = (
    "raw_files", "bronze_sales", "silver_sales", "silver_customers", "silver_user_profiles", "gold_user_profiles_enriched")


def new_files(spark: SparkSession, raw_root: str, known: DataFrame | None) -> dict[str, list[str]]:
    """Paths of the raw files that ``known`` lacks, by raw folder. Only the file listing is read."""
    found = {}
    for folder in RAW_FOLDERS:
        listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                  .load(f"{raw_root}/{folder}").select("path"))
        if known is not None:
            listed = listed.join(known, "path", "left_anti")
        found[folder] = sorted(row["path"] for row in listed.collect())
    return found


def _buckets(tables: VersionedTables, rows: DataFrame, key: str) -> list[int]:
    return [row[0] for row in rows.select(tables.bucket(key)).distinct().collect()]


def merge_customers(tables: VersionedTables, change: Change, snapshots: DataFrame) -> DataFrame:
    """Merge snapshot rows into silver customers; returns the ids of clients whose row has changed.

    Clients are kept with the date of their newest snapshot, so dumps may arrive in any order.
    """
    shared_dir(tables.spark)
    newest = retail.customers_latest_dated(snapshots).checkpoint()  # used twice; the dumps are read once
    touched = _buckets(tables, newest, "client_id")
    before = tables.read(CUSTOMERS, change, touched)
    merged = newest if before is None else latest_per_key(
        before.unionByName(newest), ["client_id"], retail.customer_tie_order())
    after = tables.replace(change, CUSTOMERS, merged, ["client_id"], touched)
    if before is None:
        return after.select("client_id")
    attributes = lambda df: df.select("client_id", F.struct(*retail.CUSTOMER_ATTRIBUTES).alias("attributes"))
    old = attributes(before).withColumnRenamed("attributes", "old")
    changed = attributes(after).join(old, "client_id", "left")
    return changed.where(F.col("old").isNull() | ~F.col("attributes").eqNullSafe(F.col("old"))).select("client_id")


def update_gold(tables: VersionedTables, change: Change, changed: DataFrame) -> None:
    """Join the given clients with the profiles anew; gold keeps the rows of all others."""
    touched = _buckets(tables, changed, "client_id")
    if not touched:
        return
    customers = tables.read(CUSTOMERS, change, touched).join(changed, "client_id", "left_semi")
    profiles = tables.read(PROFILES, change)
    if profiles is None:
        profiles = tables.spark.createDataFrame([], ", ".join(f"{c} string" for c in retail.PROFILE_COLUMNS)
                                                .replace("birth_date string", "birth_date date"))
    rows = retail.gold_profiles_enriched(customers.select(*retail.CUSTOMER_COLUMNS), profiles)
    before = tables.read(GOLD, change, touched)
    if before is not None:
        rows = rows.unionByName(before.join(changed, "client_id", "left_anti"))
    tables.replace(change, GOLD, rows, ["client_id"], touched)


def refresh_from_new_files(spark: SparkSession, raw_root: str, lake_root: str) -> VersionedTables:
    """Process the raw files below ``raw_root`` that no earlier run has, and publish the result as one version.

    Sales are appended to bronze and silver; silver sales lie in one bucket per purchase date, which
    late ones join.
    Snapshots are merged into silver customers, and gold is joined anew for clients whose row or
    profiles have changed. A file counts by its path: one that changes later is not read again.
    """
    tables = VersionedTables(spark, lake_root)
    change = tables.begin()
    found = new_files(spark, raw_root, tables.read(FILES, change))
    if not any(found.values()):
        return tables
    changed = []
    if found["sales"]:
        bronze = tables.append(change, BRONZE, retail.sales_bronze(
            files.read_csv_text(spark, files.plain_paths(found["sales"]), files.RAW_SALES_COLUMNS)))
        tables.append(change, SALES, retail.sales_silver(bronze), by="purchase_date")
    if found["customers"]:
        changed.append(merge_customers(tables, change, files.read_raw_customers(spark, paths=files.plain_paths(found["customers"]))))
    if found["user_profiles"]:
        profiles = tables.append(change, PROFILES, retail.profiles_silver(
            files.read_raw_profiles(spark, paths=files.plain_paths(found["user_profiles"]))))
        customers = tables.read(CUSTOMERS, change)
        if customers is not None:
            changed.append(customers.join(profiles.select("email").distinct(), "email", "left_semi").select("client_id"))
    if changed:
        clients = changed[0] if len(changed) == 1 else changed[0].unionByName(changed[1]).distinct()
        update_gold(tables, change, clients)
    tables.append(change, FILES, spark.createDataFrame(
        [(path,) for paths in found.values() for path in paths], "path string").coalesce(1))
    tables.publish(change)
    return tables


def client_overview(sales: DataFrame, gold: DataFrame) -> DataFrame:
    """Per client of silver sales or gold: purchases, money spent, gold rows and smallest state."""
    bought = sales.groupBy("client_id").agg(F.count(F.lit(1)).alias("purchases"),
                                            F.sum("price").cast("decimal(20,2)").alias("spent"))
    known = gold.groupBy("client_id").agg(F.count(F.lit(1)).alias("gold_rows"), F.min("state").alias("state"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return bought.join(known, "client_id", "full").select(
        "client_id", count("purchases"), "spent", count("gold_rows"), "state")
