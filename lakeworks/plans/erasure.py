"""Erase clients' personal data from the raw zone and from every table made of it.

The rows that stay are first copied whole into a work folder; only then are the raw datasets
replaced by their copies. A run that stops after that point is finished by the next one, so raw
data is never lost half way. The lake is rebuilt from the remaining raw rows, which overwrites
every older copy of erased ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions import cleaning as C
from lakeworks.plans import lakehouse, retail
from lakeworks.session import shared_dir
from lakeworks.sources import files

DIRECTORY, ERASED = "directory", "erased"
LAKE_TABLES = {"bronze_sales": "bronze/sales", "silver_sales": "silver/sales", "silver_customers": "silver/customers",
               "silver_user_profiles": "silver/user_profiles",
               "gold_user_profiles_enriched": "tables/gold/user_profiles_enriched"}
COPIED, DONE = "copied", "done"
# The longest list of client ids that every task gets whole.
MOST_SENT = 2_000_000


def read_raw(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    """The three raw datasets by table name, rows of dated directories with the name of theirs."""
    directory = F.regexp_extract("_metadata.file_path", r"/(?:[^/=]+=)?([^/]+)/[^/]*$", 1).alias(DIRECTORY)
    dated = lambda name, columns: files.read_csv_text(spark, f"{raw_root}/{name}", columns).select(directory, *columns)
    return {"raw_sales": dated("sales", files.RAW_SALES_COLUMNS),
            "customer_snapshots": dated("customers", files.RAW_CUSTOMER_COLUMNS),
            "user_profiles": files.read_raw_profiles(spark, raw_root)}


def write_raw(datasets: dict[str, DataFrame], raw_root: str) -> None:
    """Replace the raw datasets; each dated directory keeps its name behind ``directory=``.

    Rows read from landed files still lie together by directory, so they are written without a shuffle.
    """
    for name, folder in (("raw_sales", "sales"), ("customer_snapshots", "customers")):
        files.write_csv_exact(datasets[name], f"{raw_root}/{folder}", [DIRECTORY])
    datasets["user_profiles"].write.mode("overwrite").json(f"{raw_root}/user_profiles")


def mark_clients(raw: dict[str, DataFrame], clients: DataFrame) -> dict[str, DataFrame]:
    """The raw datasets, sales and snapshot rows with whether their cleaned client id is one of these."""
    ids = clients.select(F.col("client_id").alias("erased_id")).distinct()
    if ids.count() <= MOST_SENT:
        ids = F.broadcast(ids)  # the raw rows stay where they are, in the order of their files
    marked = lambda name, column: (raw[name].join(ids, C.clean_id(column) == F.col("erased_id"), "left")
                                   .select(*raw[name].columns, F.col("erased_id").isNotNull().alias(ERASED)))
    return raw | {"raw_sales": marked("raw_sales", "CustomerId"), "customer_snapshots": marked("customer_snapshots", "id")}


def without_clients(marked: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The raw rows left when the clients of the marked rows are erased.

    A profile goes when its e-mail occurs in an erased snapshot row and in no remaining one. Rows
    without id or e-mail stay.
    """
    kept = {name: marked[name].where(~F.col(ERASED)).drop(ERASED) for name in ("raw_sales", "customer_snapshots")}
    emails = (marked["customer_snapshots"].select(C.normalize_email("email").alias("erased_email"), ERASED)
              .where(F.col("erased_email").isNotNull())
              .groupBy("erased_email").agg(F.every(ERASED).alias(ERASED)).where(ERASED))
    profiles = marked["user_profiles"].join(emails, C.normalize_email("email") == F.col("erased_email"), "left_anti")
    return kept | {"user_profiles": profiles}


def _row_counts(tables: dict[str, DataFrame]) -> dict[str, tuple[int, int]]:
    """By table, the number of its rows and of those that are marked as erased."""
    erased = lambda df: F.count_if(ERASED) if ERASED in df.columns else F.lit(0).cast("bigint")
    counts = [df.agg(F.count(F.lit(1)).alias("rows"), erased(df).alias(ERASED)).select(F.lit(name).alias("name"), "rows", ERASED)
              for name, df in tables.items()]
    merged = counts[0]
    for count in counts[1:]:
        merged = merged.unionByName(count)
    return {row["name"]: (row["rows"], row[ERASED]) for row in merged.collect()}


class Journal:
    """Copies of the raw rows that stay, and how far the run that wrote them got."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _state(self, state: str) -> None:
        self.spark.createDataFrame([(state,)], "state string").coalesce(1).write.mode("append").json(f"{self.folder}/state")

    def write(self, datasets: dict[str, DataFrame]) -> None:
        for name, rows in datasets.items():
            rows.write.mode("overwrite").parquet(f"{self.folder}/{name}")
        self._state(COPIED)

    def unfinished(self) -> bool:
        """Whether an earlier run had copied the rows that stay, but did not finish."""
        if not lakehouse.path_exists(self.spark, f"{self.folder}/state"):
            return False
        states = self.spark.read.schema("state string").json(f"{self.folder}/state").groupBy("state").count()
        counts = {row["state"]: row["count"] for row in states.collect()}
        return counts.get(COPIED, 0) > counts.get(DONE, 0)

    def copies(self) -> dict[str, DataFrame]:
        return {name: self.spark.read.parquet(f"{self.folder}/{name}") for name in
                ("raw_sales", "customer_snapshots", "user_profiles")}

    def finish(self, raw_root: str, lake_root: str) -> None:
        """Replace the raw datasets by their copies, rebuild the lake and empty the copies."""
        copies = self.copies()
        write_raw(copies, raw_root)
        lakehouse.lakehouse_refresh(self.spark, raw_root, lake_root)
        self._state(DONE)
        for name, rows in copies.items():
            self.spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(f"{self.folder}/{name}")


def erase_clients(spark: SparkSession, raw_root: str, lake_root: str, clients: DataFrame) -> DataFrame:
    """Erase the clients listed in ``client_id`` from the raw zone and the lake that a refresh made of it.

    Returns table_name, rows_before and rows_after for the raw datasets and the lake tables. Where
    nothing is left to erase, nothing is written.
    """
    journal = Journal(spark, f"{lake_root}/_erasure")
    if journal.unfinished():
        journal.finish(raw_root, lake_root)
    shared_dir(spark)
    clients = clients.select(F.col("client_id").cast("bigint")).distinct().checkpoint()
    lake = lambda: {name: spark.read.parquet(f"{lake_root}/{path}") for name, path in LAKE_TABLES.items()}
    marked = mark_clients(read_raw(spark, raw_root), clients)
    before = _row_counts(marked | lake())
    after = before
    if any(erased for _, erased in before.values()):
        journal.write(without_clients(marked))
        # The raw datasets get the rows of their copies, which are quicker to count than text files.
        raw_after = _row_counts(journal.copies())
        journal.finish(raw_root, lake_root)
        after = raw_after | _row_counts(lake())
    return spark.createDataFrame([(name, before[name][0], after[name][0]) for name in before],
                                 "table_name string, rows_before bigint, rows_after bigint")
