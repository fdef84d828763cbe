"""One silver sales dataset for CSV sales and sales from the API.

It is a versioned table whose folders are purchase dates for CSV sales, and purchase date and a
group of shops for API sales. A shop-day that is loaded again replaces its own rows and keeps those
of its group's other shops. The files of CSV sales stay as they are when API days are loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions import cleaning as C
from lakeworks.plans import api_ingest, retail
from lakeworks.session import load_table, run_dir
from lakeworks.sources import landing
from lakeworks.sources.api_pages import DAY
from lakeworks.sources.versioned import VersionedTables

SALES = "silver_sales"
COLUMNS = ["channel", "shop_id", *retail.SALES_COLUMNS]
# Groups that the shops of one date are dealt into; a folder for each shop would make millions of them.
SHOP_GROUPS = 8


def api_sales_silver(records: DataFrame) -> DataFrame:
    """Landed API records in the form of silver sales; those without a readable client or date are dropped."""
    user = F.regexp_extract("client", r"^user_([0-9]+)\z", 1)
    return records.select(
        F.lit("api").alias("channel"), "shop_id", user.try_cast("bigint").alias("client_id"),
        C.clean_purchase_date("purchase_date").alias("purchase_date"), F.trim("product").alias("product_name"),
        F.col("price").try_cast("decimal(10,2)").alias("price"),
    ).where(F.col("client_id").isNotNull() & F.col("purchase_date").isNotNull())


def _group() -> Column:
    return F.concat_ws(".", "purchase_date", F.pmod("shop_id", F.lit(SHOP_GROUPS)))


def load_csv_sales(tables: VersionedTables, sales: DataFrame) -> None:
    """Replace all CSV sales by these silver sales."""
    change = tables.begin()
    old = [group for group in change.parts.get(SALES, {}) if "." not in group]
    rows = sales.select(F.lit("csv").alias("channel"), F.lit(None).cast("bigint").alias("shop_id"), *retail.SALES_COLUMNS)
    tables.replace_groups(change, SALES, rows, _group(), old)
    tables.publish(change)


def load_api_sales(tables: VersionedTables, pages: DataFrame, landing_root: str, days=None) -> DataFrame:
    """Check and land the given shop-days (default all) and replace their sales; returns the verdicts.

    A day that fails its checks changes nothing: what an earlier load has brought stays.
    """
    verdicts = api_ingest.ingest_sales_api(pages, landing_root, days)
    passed = verdicts.where("passed").select(*DAY)
    rows = api_sales_silver(landing.landed_records(tables.spark, landing_root).join(passed, DAY, "left_semi"))
    loaded = passed.select("shop_id", C.clean_purchase_date("batch_date").alias("purchase_date"))
    groups = [row[0] for row in loaded.select(_group()).distinct().collect()]
    change = tables.begin()
    held = tables.read(SALES, change, groups)
    if held is not None:
        others = held.join(loaded, ["shop_id", "purchase_date"], "left_anti")
        rows = others.select(*COLUMNS).unionByName(rows)
    tables.replace_groups(change, SALES, rows, _group(), groups)
    tables.publish(change)
    return verdicts


def read_sales(tables: VersionedTables, first: dt.date = dt.date.min, last: dt.date = dt.date.max) -> DataFrame:
    """Sales of both channels; only the folders of the given purchase dates are read."""
    change = tables.begin()
    groups = [group for group in change.parts[SALES] if str(first) <= group.split(".")[0] <= str(last)]
    return tables.read(SALES, change, groups)


def api_sales_to_silver_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the CSV sales and all days of the captured API pages into a new dataset."""
    base = run_dir(spark, "sales_channels")
    tables = VersionedTables(spark, f"{base}/silver")
    load_csv_sales(tables, retail.silver_sales_from(spark, root))
    load_api_sales(tables, load_table(spark, root, "api_sale_pages"), f"{base}/landing")
    return read_sales(tables)
