"""Structured Streaming versions of the daily totals, flagship counts, category revenue,
latest customer rows and API ingestion.

Each pipeline keeps its progress and its aggregation state in a checkpoint
folder, so a stopped query restarts where it left off; results go to keyed
Parquet tables through idempotent upserts (see ``KeyedTable``). Aggregations
run in update mode and have no watermark, because late rows must still count
however late they land: their state grows with the number of keys (days,
states, categories, clients), which a RocksDB state store keeps off the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeworks.plans import retail
from lakeworks.plans import sales_reports
from lakeworks.sources import api_pages, landing, sinks
from lakeworks.sources.api_pages import DAY
from lakeworks.streaming.keyed_table import KeyedTable


def file_stream(spark: SparkSession, path: str, schema: StructType, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Parquet files arriving in ``path`` as a stream, each micro-batch with files of about ``bytes_per_batch``.

    Every micro-batch has a fixed cost, so their number follows the amount of data, not the number of files.
    """
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(path))


def _start(df: DataFrame, batch_fn, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode("update").foreachBatch(batch_fn)
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _persisted(fn):
    def run(df: DataFrame, epoch_id: int) -> None:
        df.persist()
        try:
            fn(df, epoch_id)
        finally:
            df.unpersist()
    return run


# ---------------------------------------------------------- daily totals

def sales_daily_totals_stream(raw_sales: DataFrame, out: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Running per-day totals from streaming raw sales rows; late rows update their day.

    Each micro-batch writes its totals per (purchase_date, client) to a folder of its own
    in ``<out>/day_client``, which a repeated micro-batch replaces. Earlier ones are never
    rewritten. The totals of the days it touched are then summed up from the folders so far,
    reading only those day partitions, into ``<out>/daily`` (distinct buyers stay exact).
    """
    spark = raw_sales.sparkSession
    daily = KeyedTable(spark, f"{out}/daily", ["purchase_date"], buckets=4)
    totals = [F.sum(c).alias(c) for c in ("n", "spent", "unpriced")]

    def batch(df: DataFrame, epoch_id: int) -> None:
        pairs = df.groupBy("purchase_date", "client_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("price").alias("spent"),
            F.count(F.when(F.col("price").isNull(), 1)).alias("unpriced"))
        written = f"{out}/day_client/batch={epoch_id}"
        sinks.write_day_partitioned(pairs, written, "purchase_date")
        fresh = spark.read.schema(pairs.schema).parquet(written)
        days = [r[0] for r in fresh.select("purchase_date").distinct().collect()]
        if days:
            folders = [f"{out}/day_client/batch={number}" for number in range(epoch_id + 1)]
            received = spark.read.schema(pairs.schema).option("basePath", f"{out}/day_client").parquet(*folders)
            merged = received.where(F.col("purchase_date").isin(days)).groupBy("purchase_date", "client_id").agg(*totals)
            daily.upsert(sales_reports.daily_summary_from_pairs(merged))

    return _start(retail.sales_silver(retail.sales_bronze(raw_sales)), batch, checkpoint, "sales_daily_totals", available_now)


def read_daily_totals(spark: SparkSession, out: str) -> DataFrame:
    return KeyedTable(spark, f"{out}/daily", ["purchase_date"]).read().select(
        "purchase_date", "purchases", "buyers", "revenue", "unpriced")


# --------------------------------------------------- flagship by state

def tv_purchases_stream(raw_sales: DataFrame, gold: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Running flagship counts per gold state as raw sales stream in.

    The gold table stays fixed. Each micro-batch counts its own sales as the flagship does: per
    client before they meet the gold rows, so a very busy client is one row there. The counts
    go to a folder of the micro-batch in ``<out>/batches``, which a repeated one replaces, and
    the sums over all folders are the result.
    """
    spark = raw_sales.sparkSession
    table = KeyedTable(spark, out, ["state"], buckets=4)

    def batch(df: DataFrame, epoch_id: int) -> None:
        counts = retail.tv_purchases_by_state(df, gold)
        counts.coalesce(1).write.mode("overwrite").parquet(f"{out}/batches/batch={epoch_id}")
        folders = [f"{out}/batches/batch={number}" for number in range(epoch_id + 1)]
        received = spark.read.schema(counts.schema).parquet(*folders)
        table.upsert(received.groupBy("state").agg(F.sum("tv_purchases").alias("tv_purchases")))

    return _start(retail.sales_silver(retail.sales_bronze(raw_sales)), batch, checkpoint, "tv_purchases", available_now)


def read_keyed(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    return KeyedTable(spark, out, keys).read()


# ------------------------------------------------- revenue by category

def rental_category_links(rental: DataFrame, inventory: DataFrame, film_category: DataFrame,
                          category: DataFrame) -> DataFrame:
    """(rental_id, category name) for each category of the rented copy's film."""
    return (rental.select("rental_id", "inventory_id")
            .join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(film_category.select("film_id", "category_id"), "film_id")
            .join(category.select("category_id", F.col("name").alias("category")), "category_id")
            .select("rental_id", "category"))


def category_revenue_stream(payments: DataFrame, links: DataFrame, out: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Running payment revenue and count per category name as payments stream in."""
    spark = payments.sparkSession
    totals = (payments.where(F.col("rental_id").isNotNull()).join(links, "rental_id")
              .groupBy("category")
              .agg(F.sum("amount").cast("decimal(15,2)").alias("revenue"),
                   F.count(F.lit(1)).alias("payments")))
    table = KeyedTable(spark, out, ["category"], buckets=4)
    return _start(totals, _persisted(lambda df, e: table.upsert(df)), checkpoint, "category_revenue",
                  available_now)


# ------------------------------------------------- latest customer row

def _winner_key() -> F.Column:
    """A struct whose minimum is the winning row: newest snapshot, then attributes ascending, NULLs last."""
    parts = [(-F.datediff(F.col("snapshot_date"), F.lit("1970-01-01"))).alias("neg_day")]
    for c in retail.CUSTOMER_ATTRIBUTES:
        parts += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    return F.struct(*parts)


def customer_latest_stream(snapshots: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep each client's winning cleaned row while snapshot rows stream in, in any order."""
    spark = snapshots.sparkSession
    latest = (retail.customers_cleaned(snapshots).groupBy("client_id")
              .agg(F.min(_winner_key()).alias("w"))
              .select("client_id", *[F.col("w")[c].alias(c) for c in retail.CUSTOMER_ATTRIBUTES]))
    table = KeyedTable(spark, out, ["client_id"])
    return _start(latest, _persisted(lambda df, e: table.upsert(df)), checkpoint, "customer_latest",
                  available_now)


# ----------------------------------------------------------- API pages

def api_ingest_stream(pages: DataFrame, landing_root: str, state_root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Judge and land API days as their pages arrive, in any order and any batches.

    Each micro-batch appends its pages to ``<state_root>/received`` and
    re-judges the still-open days it touched from all their received pages. A
    day is decided once the walk from page 1 reaches its end or its first
    failing page without a gap; undecided days (a page still missing) wait. A
    decided passing day is landed once, and decided days are logged in
    ``<state_root>/decided`` so later pages of theirs are ignored. Replayed
    batches only repeat idempotent steps.
    """
    spark = pages.sparkSession
    received, decided = f"{state_root}/received", f"{state_root}/decided"

    def batch(df: DataFrame, epoch_id: int) -> None:
        df.write.mode("append").parquet(received)
        touched = df.select(*DAY).distinct()
        if landing_exists(spark, decided):
            touched = touched.join(spark.read.parquet(decided).select(*DAY), DAY, "left_anti")
        open_pages = spark.read.parquet(received).join(touched, DAY, "left_semi")
        classified = api_pages.classify_pages(open_pages).persist()  # each body is parsed once
        latest = api_pages.latest_responses(classified)
        final = api_pages.day_verdicts(latest).where(F.col("passed") | (F.col("reason") != "missing_page")).cache()
        records = api_pages.day_records(classified, api_pages.chosen_pages(latest, final))
        landing.land_days(records, final, landing_root)
        final.select(*DAY, "passed", "reason").write.mode("append").parquet(decided)
        final.unpersist()
        classified.unpersist()

    return (pages.writeStream.foreachBatch(_persisted(batch)).option("checkpointLocation", checkpoint)
            .queryName("api_ingest")
            .trigger(**({"availableNow": True} if available_now else {"processingTime": "10 seconds"}))
            .start())


def landing_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


__all__ = ["file_stream", "sales_daily_totals_stream", "tv_purchases_stream", "category_revenue_stream",
           "customer_latest_stream", "api_ingest_stream"]


# ------------------------------------------------------------- runners
# Each runner starts its pipeline over a folder of arriving Parquet files,
# waits until everything available is processed and returns the result table.

def _schema_of(spark: SparkSession, path: str) -> StructType:
    return spark.read.parquet(path).schema


def run_sales_daily_totals(spark: SparkSession, sales_dir: str, work: str) -> DataFrame:
    stream = file_stream(spark, sales_dir, _schema_of(spark, sales_dir))
    sales_daily_totals_stream(stream, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return read_daily_totals(spark, f"{work}/out")


def run_tv_purchases(spark: SparkSession, sales_dir: str, gold: DataFrame, work: str) -> DataFrame:
    """Fix the gold rows in a Parquet table, then stream the sales against it."""
    gold.write.mode("overwrite").parquet(f"{work}/gold")
    stream = file_stream(spark, sales_dir, _schema_of(spark, sales_dir))
    tv_purchases_stream(stream, spark.read.parquet(f"{work}/gold"), f"{work}/out",
                        f"{work}/checkpoint").awaitTermination()
    return read_keyed(spark, f"{work}/out", ["state"]).select("state", "tv_purchases")


def run_category_revenue(spark: SparkSession, payments_dir: str, links: DataFrame, work: str) -> DataFrame:
    """Fix the rental → category links in a Parquet table, then stream the payments against them."""
    links.write.mode("overwrite").parquet(f"{work}/links")
    stream = file_stream(spark, payments_dir, _schema_of(spark, payments_dir))
    category_revenue_stream(stream, spark.read.parquet(f"{work}/links"), f"{work}/out",
                            f"{work}/checkpoint").awaitTermination()
    return read_keyed(spark, f"{work}/out", ["category"]).select("category", "revenue", "payments")


def run_customer_latest(spark: SparkSession, snapshots_dir: str, work: str) -> DataFrame:
    stream = file_stream(spark, snapshots_dir, _schema_of(spark, snapshots_dir))
    customer_latest_stream(stream, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return read_keyed(spark, f"{work}/out", ["client_id"]).select(*retail.CUSTOMER_COLUMNS)


def run_api_ingest(spark: SparkSession, pages_dir: str, work: str) -> DataFrame:
    stream = file_stream(spark, pages_dir, _schema_of(spark, pages_dir))
    api_ingest_stream(stream, f"{work}/landing", f"{work}/state", f"{work}/checkpoint").awaitTermination()
    return landing.landed_records(spark, f"{work}/landing")
