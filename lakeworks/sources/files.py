"""Readers for landed raw files: header CSV, JSON lines and dated snapshot directories.

Raw text must reach the cleaning code untouched, so the CSV options keep outer
spaces and keep quoted empty strings as '' (Spark's defaults would trim and
turn them into NULL). Every reader scans recursively, because a schema-given
scan of dated sub-directories without ``recursiveFileLookup`` returns no rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Options that make a CSV write and read give back exactly the text written:
# every field quoted, outer spaces kept, and NULL written as the marker \N so
# that it stays apart from the empty string.
CSV_EXACT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
    "quoteAll": "true",
    "nullValue": "\\N",
}

RAW_SALES_COLUMNS = ["CustomerId", "PurchaseDate", "Product", "Price"]
RAW_CUSTOMER_COLUMNS = ["id", "firstname", "lastname", "email", "registrationdate", "state"]
RAW_PROFILE_COLUMNS = ["email", "full_name", "state", "birth_date", "phone_number"]

# The snapshot directory just above a customer file: '/customers/<dir>/file'
# (a 'name=' prefix, as partitioned writers produce, is dropped).
_SNAPSHOT_DIR = r"/customers/(?:[^/=]+=)?([^/]+)/[^/]*$"


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def plain_paths(paths: list[str]) -> list[str]:
    """Paths for a reader, which would take some of their characters for a pattern."""
    return [re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path in paths]


def _csv_reader(spark: SparkSession):
    reader = spark.read.option("recursiveFileLookup", "true")
    for k, v in CSV_EXACT.items():
        if v is not None and k != "quoteAll":
            reader = reader.option(k, v)
    return reader


def write_csv_exact(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write header CSV that ``read_csv_text`` reads back unchanged (NULL and '' kept apart).

    The files are compressed, as quoted text is several times as large as its tables. They could not be
    split for reading anyway, because values may hold line breaks.
    """
    writer = df.write.mode(mode).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
    for k, v in CSV_EXACT.items():
        if v is not None and k != "multiLine":
            writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv_text(spark: SparkSession, path: str | list[str], columns: list[str]) -> DataFrame:
    """Header CSV files below ``path``, or the listed files, as text columns, without inference."""
    return _csv_reader(spark).schema(text_schema(columns)).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Header CSV with inferred column types, or with an explicit schema (no inference pass)."""
    reader = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_raw_sales(spark: SparkSession, raw_root: str) -> DataFrame:
    """Landed sales CSV files below ``<raw_root>/sales``."""
    return read_csv_text(spark, f"{raw_root}/sales", RAW_SALES_COLUMNS)


def read_raw_customers(spark: SparkSession, raw_root: str = "", paths: list[str] | None = None) -> DataFrame:
    """Landed customer dumps below ``<raw_root>/customers/<snapshot dir>/``, or only the files ``paths``.

    The snapshot directory name is taken from each row's file path, which
    must be read from the scan itself, before any join or aggregation.
    """
    return with_snapshot_dir(read_csv_text(spark, paths or f"{raw_root}/customers", RAW_CUSTOMER_COLUMNS))


def with_snapshot_dir(customers: DataFrame) -> DataFrame:
    """Scanned customer dumps with the name of each row's snapshot directory."""
    return customers.select(F.regexp_extract("_metadata.file_path", _SNAPSHOT_DIR, 1).alias("snapshot_dir"),
                            *RAW_CUSTOMER_COLUMNS)


def read_raw_profiles(spark: SparkSession, raw_root: str = "", paths: list[str] | None = None) -> DataFrame:
    """Landed profile records (one JSON object per line) below ``<raw_root>/user_profiles``, or only ``paths``."""
    return (spark.read.option("recursiveFileLookup", "true")
            .schema(text_schema(RAW_PROFILE_COLUMNS)).json(paths or f"{raw_root}/user_profiles"))
