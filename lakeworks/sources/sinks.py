"""Table writers: whole Parquet datasets, day-partitioned datasets and catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str) -> str:
    """Replace the whole Parquet dataset at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_day_partitioned(df: DataFrame, path: str, key: str, copy_column: str | None = None,
                          only_present: bool = False) -> str:
    """Write ``df`` partitioned by the day column ``key``.

    ``copy_column`` keeps a copy of the day inside the files, because the
    partition value itself only lives in the directory name. Rows are rebalanced
    on the key first so each day is written by few tasks (adaptive execution
    splits a very large day) instead of every task writing a small file per day.
    With ``only_present`` the write replaces just the day partitions that occur
    in ``df`` and leaves every other day's files alone; otherwise the whole
    dataset is replaced.
    """
    if copy_column:
        df = df.withColumn(copy_column, F.col(key))
    writer = df.hint("rebalance", key).write.mode("overwrite").partitionBy(key)
    if only_present:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(path)
    return path


def rebuild_table(df: DataFrame, name: str, location: str | None = None) -> str:
    """Drop and recreate the catalog table ``name`` from ``df`` (a full rebuild).

    With ``location`` the table's files live there (shared storage) and the
    overwrite replaces them; otherwise they go to the catalog's warehouse.
    """
    spark = df.sparkSession
    schema = name.split(".")[0] if "." in name else None
    if schema:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return name


def create_typed_table(spark: SparkSession, name: str, columns: Sequence[tuple[str, str]],
                       location: str | None = None) -> str:
    """Drop and recreate ``name`` as an empty Parquet table with declared column types."""
    cols = ", ".join(f"{c} {t}" for c, t in columns)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{loc}")
    return name
