"""Customer snapshot history: changes, SCD2 versions, incremental merge and coverage reports.

The snapshot series is a set of full customer dumps. All history is computed per
client with windows partitioned by ``client_id``; a client has at most one row
per dump, so no window partition grows with the data beyond the number of dumps.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.operators.relational import latest_per_key, spread_null_key
from lakeworks.plans import retail
from lakeworks.plans.retail import CUSTOMER_ATTRIBUTES, CUSTOMER_COLUMNS
from lakeworks.session import load_table, run_dir
from lakeworks.sources.sinks import write_parquet


def customer_rows_per_snapshot(snapshots: DataFrame) -> DataFrame:
    """One cleaned row per (client_id, snapshot_date), ties resolved by the silver job's order."""
    order = [F.col(c).asc_nulls_last() for c in CUSTOMER_ATTRIBUTES]
    return latest_per_key(retail.customers_cleaned(snapshots), ["client_id", "snapshot_date"], order)


def _differs(col: str) -> Column:
    return ~F.col(col).eqNullSafe(F.col(f"_prev_{col}"))


def _with_previous(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("client_id").orderBy("snapshot_date")
    cols = [F.lag("snapshot_date").over(w).alias("previous_date")]
    cols += [F.lag(c).over(w).alias(f"_prev_{c}") for c in CUSTOMER_ATTRIBUTES]
    return rows.select("*", *cols)


def customer_snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Every change of a client's cleaned attributes between consecutive snapshots present."""
    prev = _with_previous(customer_rows_per_snapshot(snapshots))
    changed = F.array_compact(F.array(*[F.when(_differs(c), F.lit(c)) for c in CUSTOMER_ATTRIBUTES]))
    return (prev.where(F.col("previous_date").isNotNull())
            .select("client_id", "snapshot_date", "previous_date", changed.alias("changed"))
            .where(F.size("changed") > 0))


def customer_history_scd2(snapshots: DataFrame) -> DataFrame:
    """Versioned history: one row per run of consecutive snapshots with equal attributes.

    A change flag per row, its running sum per client (the version number) and
    one aggregate per version; ``valid_to`` is the next version's start.
    """
    prev = _with_previous(customer_rows_per_snapshot(snapshots))
    starts = F.col("previous_date").isNull()
    for c in CUSTOMER_ATTRIBUTES:
        starts = starts | _differs(c)
    w = Window.partitionBy("client_id").orderBy("snapshot_date")
    flagged = prev.select("client_id", "snapshot_date", *CUSTOMER_ATTRIBUTES,
                          F.sum(starts.cast("int")).over(w).alias("_version"))
    versions = flagged.groupBy("client_id", "_version").agg(
        F.min("snapshot_date").alias("valid_from"),
        *[F.min_by(c, "snapshot_date").alias(c) for c in CUSTOMER_ATTRIBUTES])
    wv = Window.partitionBy("client_id").orderBy("valid_from")
    return versions.select(
        "client_id", *CUSTOMER_ATTRIBUTES, "valid_from",
        F.lead("valid_from").over(wv).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def customers_dropped_from_latest(snapshots: DataFrame) -> DataFrame:
    """Clients without a kept row in the newest snapshot, with the last snapshot that had them."""
    kept = retail.customers_cleaned(snapshots)
    latest = kept.agg(F.max("snapshot_date")).scalar()
    last_seen = kept.groupBy("client_id").agg(F.max("snapshot_date").alias("last_seen"))
    return last_seen.where(F.col("last_seen") < latest)


def new_customers_per_snapshot(snapshots: DataFrame) -> DataFrame:
    """Per snapshot date: clients present and clients seen there for the first time."""
    present = retail.customers_cleaned(snapshots).select("client_id", "snapshot_date").distinct()
    w = Window.partitionBy("client_id")
    flagged = present.withColumn("_new", F.col("snapshot_date") == F.min("snapshot_date").over(w))
    return flagged.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count(F.when(F.col("_new"), 1)).alias("new_clients"))


def customers_without_profile(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Customers no profile matches by e-mail (ignoring case); no e-mail never matches."""
    key = spread_null_key(F.lower("email"), F.col("client_id"))
    c = customers.select("client_id", "email", key.alias("_k"))
    p = profiles.select(F.lower("email").alias("_pk")).where(F.col("_pk").isNotNull())
    return (c.join(p, (F.col("_k") == F.col("_pk")) & F.col("email").isNotNull(), "left_anti")
            .select("client_id", "email"))


def profile_email_conflicts(profiles: DataFrame) -> DataFrame:
    """E-mails with several profiles and how many distinct versions they carry."""
    version = F.struct("full_name", "state", "birth_date", "phone_number")
    per_version = profiles.groupBy("email", version.alias("_v")).agg(F.count(F.lit(1)).alias("n"))
    return (per_version.groupBy("email")
            .agg(F.sum("n").cast("bigint").alias("profiles"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("profiles") >= 2))


def enrichment_coverage(gold: DataFrame) -> DataFrame:
    """Per gold state: customers, rows, and customers with a birth date or phone."""
    per_client = gold.groupBy("state", "client_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.col("birth_date").isNotNull().cast("int")).alias("b"),
        F.max(F.col("phone_number").isNotNull().cast("int")).alias("p"))
    return per_client.groupBy("state").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("rows").cast("bigint").alias("gold_rows"),
        F.sum("b").cast("bigint").alias("with_birth_date"), F.sum("p").cast("bigint").alias("with_phone"))


# ------------------------------------------------------ incremental merge

class CustomerUpsert:
    """Silver customers kept up to date by merging newly landed snapshot directories.

    The table lives in ``root``: versioned Parquet datasets ``v=<n>`` holding
    each client's current row with its ``snapshot_date``, and a log of processed
    directories ``_processed``. A merge reduces the current rows plus the new
    rows to the winning row per client (newest date, then the silver tie order),
    writes the next version and then appends the directories to the log, so a
    stop between the two steps only repeats an idempotent merge.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                    status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def current(self) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.root}/v={versions[-1]}")

    def processed(self) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.root}/_processed")
        except Exception:
            return self.spark.createDataFrame([], "snapshot_dir string")

    def merge(self, snapshots: DataFrame, directories: Iterable[str]) -> DataFrame:
        """Merge the rows of ``directories`` (skipping ones processed before) and return the table."""
        dirs = self.spark.createDataFrame([(d,) for d in directories], "snapshot_dir string")
        fresh_dirs = dirs.join(self.processed(), "snapshot_dir", "left_anti").cache()
        if fresh_dirs.isEmpty():
            fresh_dirs.unpersist()
            return self.table()
        incoming = retail.customers_cleaned(snapshots.join(F.broadcast(fresh_dirs), "snapshot_dir"))
        cur = self.current()
        combined = incoming if cur is None else cur.unionByName(incoming)
        merged = latest_per_key(combined, ["client_id"], retail.customer_tie_order())
        versions = self._versions()
        nxt = (versions[-1] + 1) if versions else 0
        write_parquet(merged.select("snapshot_date", *CUSTOMER_COLUMNS), f"{self.root}/v={nxt}")
        fresh_dirs.write.mode("append").parquet(f"{self.root}/_processed")
        fresh_dirs.unpersist()
        return self.table()

    def table(self) -> DataFrame:
        cur = self.current()
        if cur is None:
            return self.spark.createDataFrame([], retail.customers_silver(
                self.spark.createDataFrame([], "snapshot_dir string, id string, firstname string, "
                                               "lastname string, email string, registrationdate string, "
                                               "state string")).schema)
        return cur.select(*CUSTOMER_COLUMNS)


# ----------------------------------------------------------------- jobs

def _snapshots(spark, root):
    return load_table(spark, root, "customer_snapshots")


def customer_snapshot_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_snapshot_changes(_snapshots(spark, root))


def customer_history_scd2_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the SCD2 history table and return it."""
    out = out or run_dir(spark, "customer_history")
    write_parquet(customer_history_scd2(_snapshots(spark, root)), out)
    return spark.read.parquet(out)


def customers_dropped_from_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return customers_dropped_from_latest(_snapshots(spark, root))


def new_customers_per_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return new_customers_per_snapshot(_snapshots(spark, root))


def customers_without_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return customers_without_profile(retail.silver_customers_from(spark, root),
                                     retail.silver_profiles_from(spark, root))


def profile_email_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_email_conflicts(retail.silver_profiles_from(spark, root))


def enrichment_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return enrichment_coverage(retail.gold_from(spark, root))


def customers_incremental_upsert_job(spark: SparkSession, root: str, out: str | None = None,
                                     batches: int = 3) -> DataFrame:
    """Merge every snapshot directory in a few out-of-order batches, then re-merge one.

    Directory names are a handful of dump dates, so listing them on the driver
    is bounded by the number of dumps, not by the number of rows.
    """
    snapshots = _snapshots(spark, root)
    names = sorted((r[0] for r in snapshots.select("snapshot_dir").distinct().collect()), reverse=True)
    upsert = CustomerUpsert(spark, out or run_dir(spark, "customers_upsert"))
    groups = [names[i::batches] for i in range(batches)]
    for group in groups:
        if group:
            upsert.merge(snapshots, group)
    if names:
        upsert.merge(snapshots, names[:1])
    return upsert.table()
