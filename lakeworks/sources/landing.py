"""JSON landing area for API sale days, and Avro staging.

Layout: ``<root>/shop_id=<id>/batch_date=<yyyy-MM-dd>/<name>.json``; every file
is one JSON array of sale objects. A day is landed as one file per run of
``PAGES_PER_FILE`` consecutive API pages (a page is the API's own bounded
chunk, so a file, and the task building it, never holds more than that many
pages), or as a single ``[]`` file when the day has no records. Days are
written with dynamic partition overwrite: a landed day's directory is replaced
as a whole and days not in the write keep their files. A day is logged as
started before its directory is touched and as landed once its files are in
place. It counts as completely landed only while its newest entry says so, so
a run that stopped at any point is detected and its days are redone.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import run_dir
from lakeworks.sources.api_pages import DAY, RECORD_FIELDS, parse_sales

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
# The staged sale record: namespace sales.etl, record Sale, four non-null fields.
SALE_AVRO_SCHEMA = """{
  "type": "record", "name": "Sale", "namespace": "sales.etl",
  "fields": [
    {"name": "client", "type": "string"},
    {"name": "purchase_date", "type": "string"},
    {"name": "product", "type": "string"},
    {"name": "price", "type": "int"}
  ]
}"""
SALE_COLUMNS = "client string, purchase_date string, product string, price int"
DAY_LOG = "_day_log"
# Writes each JSON text as it is: the text never holds these control characters.
PLAIN_JSON_FILES = {"extension": "json", "sep": "\u0001", "quote": "\u0000", "escapeQuotes": "false",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
PAGES_PER_FILE = 64
# For writes of a small file per day. On local storage, a checksum file beside each would take several times
# as long as the file. Tasks move their finished files into the write's staging folder themselves, instead of
# Spark's driver one by one; days are replaced from there only once all tasks are done.
SMALL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true",
               "mapreduce.fileoutputcommitter.algorithm.version": "2"}
_DAY_PATH = r"shop_id=([^/]+)/batch_date=([^/]+)/[^/]*$"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _glob(spark: SparkSession, pattern: str) -> list:
    jvm, fs = _fs(spark, pattern)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern))
    return list(found) if found is not None else []


def land_days(records: DataFrame, verdicts: DataFrame, root: str) -> DataFrame:
    """Land every passing day of ``verdicts`` under ``root``; return the landed days.

    ``records`` carries ``page`` and ``pos`` so each file's JSON array keeps
    the records in their original page order. Failed days are not written, so their earlier output
    stays intact.
    """
    spark = records.sparkSession
    passing = verdicts.where("passed").select(*DAY, "records")
    rec = F.struct(*[F.col(f) for f in RECORD_FIELDS])
    chunk = F.floor((F.col("page") - 1) / PAGES_PER_FILE)
    arrays = (records.groupBy(*DAY, chunk.alias("_chunk"))
              .agg(F.sort_array(F.collect_list(F.struct("page", "pos", rec.alias("r")))).alias("_rs"))
              .select(*DAY, F.to_json(F.transform("_rs", lambda x: x["r"])).alias("value")))
    empty = passing.where(F.col("records") == 0).select(*DAY, F.lit("[]").alias("value"))
    files = arrays.unionByName(empty)
    _log_days(passing, root, "started")
    # Each (day, chunk) row is one file; rows stay spread by chunk, so a very
    # large day is written by many tasks, not one.
    (files.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", 1)
     .options(**PLAIN_JSON_FILES, **SMALL_FILES).partitionBy(*DAY).csv(root))
    _log_days(passing, root, "landed")
    return passing


def _log_days(days: DataFrame, root: str, state: str) -> None:
    """Append the state that the given days have reached to the day log of ``root``."""
    (days.select(*DAY, F.lit(time.time_ns()).alias("at"), F.lit(state).alias("state"))
     .write.mode("append").parquet(f"{root}/{DAY_LOG}"))


def complete_days(spark: SparkSession, root: str) -> DataFrame:
    """Days completely landed under ``root``: those whose newest log entry is "landed"."""
    if not _glob(spark, f"{root}/{DAY_LOG}/*.parquet"):
        return spark.createDataFrame([], "shop_id bigint, batch_date string")
    return (spark.read.parquet(f"{root}/{DAY_LOG}").groupBy(*DAY)
            .agg(F.max_by("state", "at").alias("state")).where("state = 'landed'").select(*DAY))


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.json`` file directly inside a landed day directory, as raw bytes.

    Columns: ``shop_id``, ``batch_date`` (from the directory names), ``file``
    (full path), ``file_name``, ``length`` and ``text``. Zero-byte files are
    kept (a whole-text scan would silently skip them). No landed day gives no rows.
    """
    if not _glob(spark, f"{root}/shop_id=*"):
        return spark.createDataFrame([], "shop_id bigint, batch_date string, file string, file_name string, "
                                         "length bigint, text string")
    raw = (spark.read.format("binaryFile")
           .option("pathGlobFilter", "*.json")
           .load(f"{root}/shop_id=*/batch_date=*/"))
    return raw.select(
        F.regexp_extract("path", _DAY_PATH, 1).cast("bigint").alias("shop_id"),
        F.regexp_extract("path", _DAY_PATH, 2).alias("batch_date"),
        F.col("path").alias("file"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        "length",
        F.col("content").cast("string").alias("text"))


def empty_files(spark: SparkSession, root: str) -> DataFrame:
    """Zero-byte ``*.json`` files of landed day directories.

    File scans never produce a split for an empty file, so these are found from
    the file listing (metadata only) instead of from a scan.
    """
    rows = []
    for status in _glob(spark, f"{root}/shop_id=*/batch_date=*/*.json"):
        if status.getLen() == 0:
            path = status.getPath()
            rows.append((int(path.getParent().getParent().getName().split("=", 1)[1]),
                         path.getParent().getName().split("=", 1)[1], path.toString(), path.getName()))
    return spark.createDataFrame(rows, "shop_id bigint, batch_date string, file string, file_name string")


def landed_records(spark: SparkSession, root: str) -> DataFrame:
    """All records of the landing area, as (shop_id, batch_date, client, purchase_date, product, price).

    An inner explode would first filter on the parsed records, and so parse every file twice.
    """
    files = read_landing(spark, root).select(*DAY, parse_sales(F.col("text")).alias("_recs"))
    recs = files.select(*DAY, F.posexplode_outer("_recs").alias("pos", "r")).where(F.col("pos").isNotNull())
    return recs.select(*DAY, *[F.col("r")[f].alias(f) for f in RECORD_FIELDS])


def write_avro_days(records: DataFrame, root: str) -> None:
    """Replace the staged Avro output of each day present in ``records``."""
    # Rebalanced on the day: few files per day, and adaptive execution splits a very large day.
    (records.select(*DAY, *RECORD_FIELDS).hint("rebalance", *DAY).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("avroSchema", SALE_AVRO_SCHEMA).options(**SMALL_FILES)
     .partitionBy(*DAY).format(AVRO_FORMAT).save(root))


def write_empty_avro_days(days: DataFrame, root: str) -> None:
    """Replace the staged output of each given day with an empty Avro file under the sale record.

    An Avro write makes no file for a day without rows. So one empty file is made first, and a single
    write of its bytes as text gives every day a copy.
    """
    spark = days.sparkSession
    sample = run_dir(spark, "empty_avro")
    (spark.createDataFrame([], SALE_COLUMNS).coalesce(1).write.option("avroSchema", SALE_AVRO_SCHEMA)
     .format(AVRO_FORMAT).save(sample))
    content = bytes(spark.read.format("binaryFile").load(f"{sample}/part-*").first()["content"])
    # A text line is followed by its separator, for which the file's own last byte is taken.
    (days.select(*DAY, F.lit(content[:-1]).cast("string").alias("value")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", 1)
     .option("encoding", "ISO-8859-1").option("lineSep", content[-1:].decode("ISO-8859-1")).options(**SMALL_FILES)
     .partitionBy(*DAY).text(root))


def read_avro(spark: SparkSession, root: str) -> DataFrame:
    """Staged records with their day taken from the directory names; no rows if no day is staged."""
    if not _glob(spark, f"{root}/shop_id=*"):
        return spark.createDataFrame([], f"shop_id bigint, batch_date string, {SALE_COLUMNS}")
    raw = spark.read.format(AVRO_FORMAT).load(f"{root}/shop_id=*/batch_date=*/")
    path = F.col("_metadata.file_path")
    return raw.select(
        F.regexp_extract(path, r"shop_id=([^/]+)/", 1).cast("bigint").alias("shop_id"),
        F.regexp_extract(path, r"batch_date=([^/]+)/", 1).alias("batch_date"),
        *RECORD_FIELDS)
