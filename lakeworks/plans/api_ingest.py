"""Sales API ingestion: land checked days as JSON, stage them as Avro, and report on them.

``ingest_sales_api`` walks each captured shop-day, lands the passing days in a
JSON landing area and records them in its day log. ``stage_sales_avro`` reads
the landing area back, re-checks every day and replaces each passing day's
staged Avro output. The reports (failures, daily totals, product revenue) run on
the same verdicts and records without touching the landing area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import load_table, run_dir, shared_dir
from lakeworks.sources import api_pages, landing, sales_api
from lakeworks.sources.api_pages import DAY, RECORD_COLUMNS, RECORD_FIELDS

_SALES_FILE = r"^sales_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$"


def _require(value, what: str):
    if value is None or (isinstance(value, str) and not value.strip()):
        raise ValueError(f"{what} is required")
    return value


def _days_frame(spark: SparkSession, days) -> DataFrame | None:
    """``None`` (all days), a DataFrame of (shop_id, batch_date), or a list of such pairs."""
    if days is None or isinstance(days, DataFrame):
        return days
    days = list(days)
    if not days:
        raise ValueError("at least one day is required")
    return spark.createDataFrame([(int(s), str(d)) for s, d in days], "shop_id bigint, batch_date string")


def _written(rows: DataFrame, label: str) -> DataFrame:
    """The rows, computed once and read from a file of this run in the shared folder."""
    path = f"{run_dir(rows.sparkSession, label)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ingest_sales_api(pages: DataFrame, out: str, days=None) -> DataFrame:
    """Judge the requested days, land the passing ones under ``out`` and return the verdicts.

    Arguments are checked before anything is read. The verdicts are a small
    per-day table; they are written to the shared folder, so the returned frame
    does not depend on the pages any more and joins know how small it is.
    """
    _require(out, "an output path")
    spark = pages.sparkSession
    days_df = _days_frame(spark, days)
    shared_dir(spark)
    if days_df is not None:
        pages = pages.join(days_df.select(*DAY).distinct(), DAY, "left_semi")
    # Parsed pages are kept (memory, spilling to disk) so the verdicts and the
    # landed records come from one parse of each body.
    classified = api_pages.classify_pages(pages).persist()
    latest = api_pages.latest_responses(classified).persist()
    verdicts = _written(api_pages.day_verdicts(latest), "day_verdicts")
    records = api_pages.day_records(classified, api_pages.chosen_pages(latest, verdicts))
    landing.land_days(records, verdicts, out)
    latest.unpersist()
    classified.unpersist()
    return verdicts


def ingest_live_sales(spark: SparkSession, transport, days, out: str, token: str | None = None) -> DataFrame:
    """Fetch the given shop-days from the paged API, land the passing ones under ``out``, return the verdicts.

    Days, output path and token are checked before any request; the token may also come from the
    environment (see ``sales_api.fetch_pages``). The responses are written to the shared
    folder first, so every page is requested once and all rules see the same answers.
    """
    _require(out, "an output path")
    pages = sales_api.fetch_pages(spark, _require(days, "a list of days"), transport, token)
    captured = f"{run_dir(spark, 'api_responses')}/pages"
    pages.write.parquet(captured)
    return ingest_sales_api(spark.read.parquet(captured), out)


def resume_ingest(pages: DataFrame, out: str, days=None) -> DataFrame:
    """Land only the requested days not completely landed under ``out``; return the landing.

    Completely landed days (by the landing's day log) are not read again; every other requested day is judged and landed as in a full
    run, so the landing ends as one uninterrupted run would leave it.
    """
    _require(out, "an output path")
    spark = pages.sparkSession
    requested = _days_frame(spark, days)
    if requested is None:
        requested = _written(pages.select(*DAY).distinct(), "requested_days")
    # Fixed before the landing: Spark drops cached pages that depend on the day log whenever days are logged.
    todo = _written(requested.join(landing.complete_days(spark, out), DAY, "left_anti"), "days_to_land")
    ingest_sales_api(pages, out, todo)
    return landing.landed_records(spark, out).join(requested, DAY, "left_semi")


def stage_days(spark: SparkSession, landing_root: str, days: DataFrame | None = None
               ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Check landed day directories for staging.

    Returns ``(records, verdicts, failures)``: the records of passing days,
    one verdict row per day (``passed``, ``records``) and one row per failing
    day with the reason and the offending file.
    """
    files = landing.read_landing(spark, landing_root)
    if days is not None:
        files = files.join(days, DAY, "left_semi")
    length = F.when(api_pages.is_one_json_value(F.col("text")), F.json_array_length("text"))
    per_file = files.select(*DAY, "file", "file_name", length.isNull().alias("_bad_file"),
                            F.coalesce(length, F.lit(0)).alias("_len"),
                            api_pages.parse_sales(F.col("text")).alias("_recs"))
    empty = landing.empty_files(spark, landing_root)
    if days is not None:
        empty = empty.join(days, DAY, "left_semi")
    per_file = per_file.unionByName(empty.select(*DAY, "file", "file_name", F.lit(True).alias("_bad_file"),
                                                 F.lit(0).alias("_len"),
                                                 F.lit(None).cast(per_file.schema["_recs"].dataType)
                                                 .alias("_recs")))
    # The landing has a small file for every day, so it is read once and the checks below share the result.
    parsed = f"{run_dir(spark, 'staging_checks')}/files"
    per_file.write.parquet(parsed)
    per_file = spark.read.parquet(parsed)
    dir_date = F.regexp_extract(F.col("_first"), _SALES_FILE, 1)
    per_day = per_file.groupBy(*DAY).agg(
        F.min("file_name").alias("_first"),
        F.min(F.when(F.col("_bad_file"), F.col("file"))).alias("bad_file"))
    per_day = per_day.withColumn(
        "stage_date", F.when(dir_date != "", dir_date).otherwise(F.col("batch_date")))
    known = landing.complete_days(spark, landing_root)
    if days is not None:
        known = known.join(days, DAY, "left_semi")
    all_days = known.unionByName(per_day.select(*DAY)).distinct()
    recs = (per_file.where(~F.col("_bad_file"))
            .select(*DAY, F.explode("_recs").alias("r"))
            .join(per_day.select(*DAY, "stage_date"), DAY))
    invalid = (F.col("r").isNull() | F.col("r.client").isNull() | F.col("r.purchase_date").isNull()
               | F.col("r.product").isNull() | F.col("r.price").isNull()
               | (F.col("r.purchase_date") != F.col("stage_date")))
    # A valid array whose elements are not all objects parses to NULL: all its records are bad.
    unreadable = (per_file.where(~F.col("_bad_file") & F.col("_recs").isNull() & (F.col("_len") > 0))
                  .select(*DAY, F.col("_len").cast("bigint").alias("n")))
    bad_recs = (recs.where(invalid).select(*DAY, F.lit(1).cast("bigint").alias("n")).unionByName(unreadable)
                .groupBy(*DAY).agg(F.sum("n").alias("bad_records")))
    counts = recs.groupBy(*DAY).agg(F.count(F.lit(1)).alias("records"))
    verdicts = (all_days.join(per_day.select(*DAY, "bad_file"), DAY, "left")
                .join(bad_recs, DAY, "left").join(counts, DAY, "left")
                .select(*DAY,
                        (F.col("bad_file").isNull() & F.col("bad_records").isNull()).alias("passed"),
                        F.when(F.col("bad_file").isNotNull(), "file")
                        .when(F.col("bad_records").isNotNull(), "record").alias("reason"),
                        "bad_file", "bad_records",
                        F.coalesce("records", F.lit(0)).alias("records")))
    passing = verdicts.where("passed").select(*DAY)
    good = (recs.join(passing, DAY, "left_semi")
            .select(*DAY, *[F.col("r")[f].alias(f) for f in RECORD_FIELDS]))
    failures = verdicts.where(~F.col("passed")).select(*DAY, "reason", "bad_file", "bad_records")
    return good, verdicts, failures


def stage_sales_avro(spark: SparkSession, landing_root: str, stage_root: str, days=None) -> DataFrame:
    """Stage every passing landed day as Avro under ``stage_root``; return the day verdicts.

    Passing days with records replace their staged output in one partitioned
    write; passing days without records get an empty Avro file each in another. Failing days
    are not written, so their earlier staged output stays.
    """
    _require(landing_root, "an input path")
    _require(stage_root, "an output path")
    shared_dir(spark)
    good, verdicts, _ = stage_days(spark, landing_root, _days_frame(spark, days))
    cached = verdicts.persist()
    verdicts = cached.checkpoint(eager=True)
    cached.unpersist()
    landing.write_avro_days(good, stage_root)
    empty = verdicts.where(F.col("passed") & (F.col("records") == 0))
    if not empty.isEmpty():
        landing.write_empty_avro_days(empty, stage_root)
    return verdicts


# ------------------------------------------------------------- reports

def failures_report(verdicts: DataFrame) -> DataFrame:
    """One row per failing day: reason, failing page, and bad record count for date failures."""
    return verdicts.where(~F.col("passed")).select(*DAY, "reason", "page", "bad_records")


def daily_totals(verdicts: DataFrame, records: DataFrame) -> DataFrame:
    """Per landed day: records, distinct clients, revenue and records without a price."""
    per_client = records.groupBy(*DAY, "client").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("spent"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("unpriced"))
    per_day = per_client.groupBy(*DAY).agg(
        F.sum("n").alias("records"), F.count("client").alias("clients"),
        F.sum("spent").cast("bigint").alias("revenue"), F.sum("unpriced").alias("missing_price"))
    return (verdicts.where("passed").select(*DAY).join(per_day, DAY, "left")
            .select(*DAY, F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("clients", F.lit(0)).cast("bigint").alias("clients"), "revenue",
                    F.coalesce("missing_price", F.lit(0)).cast("bigint").alias("missing_price")))


def product_revenue(records: DataFrame) -> DataFrame:
    """Sales count and revenue per exact product value over landed records."""
    return records.groupBy("product").agg(F.count(F.lit(1)).alias("purchases"),
                                           F.sum("price").cast("bigint").alias("revenue"))


# ----------------------------------------------------------------- jobs

def _pages(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "api_sale_pages")


def ingest_sales_api_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land every day of the captured pages and return the landed records."""
    out = out or run_dir(spark, "api_landing")
    ingest_sales_api(_pages(spark, root), out)
    return landing.landed_records(spark, out)


def api_ingest_failures_job(spark: SparkSession, root: str) -> DataFrame:
    verdicts, _ = api_pages.ingest(_pages(spark, root))
    return failures_report(verdicts)


def api_daily_sales_totals_job(spark: SparkSession, root: str) -> DataFrame:
    verdicts, records = api_pages.ingest(_pages(spark, root))
    return daily_totals(verdicts, records)


def api_product_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    _, records = api_pages.ingest(_pages(spark, root))
    return product_revenue(records)


def stage_sales_avro_job(spark: SparkSession, root: str, landing_root: str | None = None,
                         stage_root: str | None = None) -> DataFrame:
    """Land the captured pages, stage the landing as Avro and return the staged records."""
    if landing_root is None:
        landing_root = run_dir(spark, "api_landing")
        ingest_sales_api(_pages(spark, root), landing_root)
    stage_root = stage_root or run_dir(spark, "api_staging")
    stage_sales_avro(spark, landing_root, stage_root)
    return landing.read_avro(spark, stage_root)


def sales_api_to_avro(spark: SparkSession, pages: DataFrame, landing_root: str, stage_root: str,
                      report_root: str, days=None) -> DataFrame:
    """Land, then stage exactly the landed days; write a report of days failing either step."""
    ingest_v = ingest_sales_api(pages, landing_root, days)
    landed = ingest_v.where("passed").select(*DAY)
    stage_v = stage_sales_avro(spark, landing_root, stage_root, landed)
    report = (failures_report(ingest_v).select(*DAY, F.lit("ingest").alias("step"), "reason")
              .unionByName(stage_v.where(~F.col("passed"))
                           .select(*DAY, F.lit("stage").alias("step"), "reason")))
    report.write.mode("overwrite").parquet(report_root)
    staged = stage_v.where("passed").select(*DAY)
    return landing.read_avro(spark, stage_root).join(staged, DAY, "left_semi")


def sales_api_to_avro_job(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "api_to_avro")
    return sales_api_to_avro(spark, _pages(spark, root), f"{base}/landing", f"{base}/staging",
                             f"{base}/failures")


__all__ = ["RECORD_COLUMNS", "ingest_sales_api", "resume_ingest", "stage_sales_avro", "sales_api_to_avro"]

