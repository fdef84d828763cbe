"""Retail lakehouse: raw sales, customer snapshots and profiles to bronze, silver and gold.

Transforms take and return DataFrames and do no I/O. The ``*_job`` functions
read the raw tables from a folder, run the transform, write the table the job is
responsible for below the session's shared folder and return what was written,
read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions import cleaning as C
from lakeworks.operators.relational import latest_per_key, require_columns, spread_null_key
from lakeworks.session import load_table, run_dir
from lakeworks.sources.sinks import rebuild_table, write_day_partitioned, write_parquet

SALES_RAW_COLUMNS = ["CustomerId", "PurchaseDate", "Product", "Price"]
SALES_COLUMNS = ["client_id", "purchase_date", "product_name", "price"]
CUSTOMER_COLUMNS = ["client_id", "first_name", "last_name", "email", "registration_date", "state"]
CUSTOMER_ATTRIBUTES = ["first_name", "last_name", "email", "registration_date", "state"]
PROFILE_COLUMNS = ["email", "full_name", "first_name", "last_name", "state", "birth_date",
                   "phone_number"]
GOLD_COLUMNS = CUSTOMER_COLUMNS + ["full_name", "birth_date", "phone_number"]


# ---------------------------------------------------------------- sales

def sales_bronze(raw_sales: DataFrame) -> DataFrame:
    """Bronze sales: the four raw columns as text under their original names, every row kept."""
    return raw_sales.select(*[F.col(c).cast("string").alias(c) for c in SALES_RAW_COLUMNS])


def sales_typed(bronze: DataFrame) -> DataFrame:
    """Typed sales columns for every bronze row, before any row is dropped."""
    b = require_columns(bronze, SALES_RAW_COLUMNS)
    return b.select(
        C.clean_id("CustomerId").alias("client_id"),
        C.clean_purchase_date("PurchaseDate").alias("purchase_date"),
        F.trim("Product").alias("product_name"),
        C.clean_price("Price").alias("price"),
    )


def sales_silver(bronze: DataFrame) -> DataFrame:
    """Silver sales: typed rows with a readable client and purchase date.

    Duplicates and unreadable prices stay; product names are only trimmed.
    """
    return sales_typed(bronze).where(F.col("client_id").isNotNull()
                                     & F.col("purchase_date").isNotNull())


# ------------------------------------------------------------ customers

def customers_cleaned(snapshots: DataFrame) -> DataFrame:
    """Every snapshot row cleaned, with its snapshot date; rows without id or date dropped."""
    return snapshots.select(
        C.snapshot_date_from_dir("snapshot_dir").alias("snapshot_date"),
        C.clean_id("id").alias("client_id"),
        C.clean_text("firstname").alias("first_name"),
        C.clean_text("lastname").alias("last_name"),
        C.normalize_email("email").alias("email"),
        C.clean_loose_date("registrationdate").alias("registration_date"),
        C.clean_text("state").alias("state"),
    ).where(F.col("client_id").isNotNull() & F.col("snapshot_date").isNotNull())


def customer_tie_order() -> list:
    """Newest snapshot first, then the cleaned attributes ascending with NULLs last."""
    return [F.col("snapshot_date").desc()] + [F.col(c).asc_nulls_last() for c in CUSTOMER_ATTRIBUTES]


def customers_latest_dated(snapshots: DataFrame) -> DataFrame:
    """One cleaned row per client from its newest snapshot, with that ``snapshot_date``."""
    return latest_per_key(customers_cleaned(snapshots), ["client_id"], customer_tie_order())


def customers_silver(snapshots: DataFrame) -> DataFrame:
    """Silver customers: per client, the whole row of its newest snapshot.

    Older snapshots never fill NULLs, and a client missing from the newest
    snapshot keeps the row of the last snapshot that had it.
    """
    return customers_latest_dated(snapshots).select(*CUSTOMER_COLUMNS)


# ------------------------------------------------------------- profiles

def profiles_silver(profiles: DataFrame) -> DataFrame:
    """Silver profiles: cleaned, rows without e-mail dropped, names split, no dedup."""
    cleaned = profiles.select(
        C.normalize_email("email").alias("email"),
        C.clean_text("full_name").alias("full_name"),
        C.clean_text("state").alias("state"),
        C.clean_loose_date("birth_date").alias("birth_date"),
        C.clean_text("phone_number").alias("phone_number"),
    ).where(F.col("email").isNotNull())
    return cleaned.select(
        "email", "full_name",
        C.name_token("full_name", 1).alias("first_name"),
        C.name_token("full_name", 2).alias("last_name"),
        "state", "birth_date", "phone_number",
    )


# ----------------------------------------------------------------- gold

def gold_profiles_enriched(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every customer with each profile sharing its e-mail (ignoring case).

    Customer values win; blank names and state are filled from the profile.
    A customer without a match keeps one row with NULL profile fields, and a
    repeated profile e-mail gives one row per profile. Customers without an
    e-mail get a scattered join key so they do not pile into one task.
    """
    c = customers.alias("c")
    p = profiles.select(F.lower("email").alias("p_email"), "full_name",
                        F.col("state").alias("p_state"), "birth_date", "phone_number")
    c_key = spread_null_key(F.lower(F.col("c.email")), F.col("c.client_id"))
    joined = c.join(p, (c_key == F.col("p_email")) & F.col("c.email").isNotNull(), "left")
    return joined.select(
        F.col("c.client_id").alias("client_id"),
        C.fill_blank("c.first_name", C.name_part("full_name", 1)).alias("first_name"),
        C.fill_blank("c.last_name", C.name_part("full_name", 2)).alias("last_name"),
        F.col("c.email").alias("email"),
        F.col("c.registration_date").alias("registration_date"),
        C.fill_blank("c.state", "p_state").alias("state"),
        "full_name", "birth_date", "phone_number",
    )


# ----------------------------------------------------------- flagship

TV_PATTERN = "tv"
TV_START = dt.date(2022, 9, 1)
TV_END = dt.date(2022, 9, 10)


def tv_purchases_by_state(sales: DataFrame, gold: DataFrame, pattern: str = TV_PATTERN,
                          start: dt.date = TV_START, end: dt.date = TV_END,
                          min_age: int = 20, max_age: int = 30) -> DataFrame:
    """Qualifying purchases per gold state; every (sale, gold row) pair of a client counts.

    Sales are filtered (the date range prunes day partitions of a stored silver
    table) and then reduced to one count per (client, purchase year) before the
    join, so the join shuffles one row per client and year instead of every
    sale, and a very busy client cannot overload one join task.
    """
    per_client = (sales
                  .where(F.col("purchase_date").between(F.lit(start), F.lit(end))
                         & F.lower("product_name").contains(pattern.lower()))
                  .groupBy("client_id", F.year("purchase_date").alias("purchase_year"))
                  .agg(F.count(F.lit(1)).alias("n")))
    buyers = gold.where(F.col("birth_date").isNotNull()).select("client_id", "state", "birth_date")
    age = F.col("purchase_year") - F.year("birth_date")
    return (per_client.join(buyers, "client_id")
            .where(age.between(min_age, max_age))
            .groupBy("state").agg(F.sum("n").cast("bigint").alias("tv_purchases")))


def top_state_tv_purchases(sales: DataFrame, gold: DataFrame, k: int = 1, **params) -> DataFrame:
    """The ``k`` states with most qualifying purchases; ties to the smallest state, NULL last."""
    return (tv_purchases_by_state(sales, gold, **params)
            .orderBy(F.col("tv_purchases").desc(), F.col("state").asc_nulls_last())
            .limit(k))


# ------------------------------------------------------------- readers

def silver_sales_from(spark: SparkSession, root: str) -> DataFrame:
    return sales_silver(sales_bronze(load_table(spark, root, "raw_sales")))


def silver_customers_from(spark: SparkSession, root: str) -> DataFrame:
    return customers_silver(load_table(spark, root, "customer_snapshots"))


def silver_profiles_from(spark: SparkSession, root: str) -> DataFrame:
    return profiles_silver(load_table(spark, root, "user_profiles"))


def gold_from(spark: SparkSession, root: str) -> DataFrame:
    return gold_profiles_enriched(silver_customers_from(spark, root), silver_profiles_from(spark, root))


def read_silver_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned silver sales dataset back in its column order."""
    return spark.read.parquet(path).select(*SALES_COLUMNS)


# ----------------------------------------------------------------- jobs

def sales_raw_to_bronze_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Copy raw sales into a freshly overwritten bronze Parquet dataset and return it."""
    out = out or run_dir(spark, "bronze_sales")
    write_parquet(sales_bronze(load_table(spark, root, "raw_sales")), out)
    return spark.read.parquet(out)


def sales_bronze_to_silver_job(spark: SparkSession, root: str, out: str | None = None,
                               bronze: DataFrame | None = None) -> DataFrame:
    """Write silver sales partitioned by purchase day (with a day copy) and return them."""
    out = out or run_dir(spark, "silver_sales")
    if bronze is None:
        bronze = sales_bronze(load_table(spark, root, "raw_sales"))
    write_day_partitioned(sales_silver(bronze), out, "purchase_date",
                          copy_column="purchase_date_value")
    return read_silver_sales(spark, out)


def customers_raw_to_silver_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Overwrite the silver customers dataset from all snapshots and return it."""
    out = out or run_dir(spark, "silver_customers")
    write_parquet(silver_customers_from(spark, root), out)
    return spark.read.parquet(out)


def profiles_raw_to_silver_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Overwrite the silver user profiles dataset and return it."""
    out = out or run_dir(spark, "silver_user_profiles")
    write_parquet(silver_profiles_from(spark, root), out)
    return spark.read.parquet(out)


def gold_profiles_enriched_job(spark: SparkSession, root: str,
                               table: str = "gold.user_profiles_enriched",
                               location: str | None = None) -> DataFrame:
    """Drop and rebuild the gold table from silver customers and profiles, and return it."""
    rebuild_table(gold_from(spark, root), table, location or run_dir(spark, "gold_profiles_enriched"))
    return spark.table(table)


def top_state_tv_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    return top_state_tv_purchases(silver_sales_from(spark, root), gold_from(spark, root))


def tv_purchases_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return tv_purchases_by_state(silver_sales_from(spark, root), gold_from(spark, root))
