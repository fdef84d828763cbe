"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc
import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import shared_dir

# White space of the text rules: space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE_RUNS = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def saved(df: DataFrame) -> DataFrame:
    """Write the frame to the cluster's shared checkpoint folder and read on from there.

    Meant for narrow rows (ids, sizes, hashes) that several steps reuse. The copy
    survives lost executors, and Spark removes it once nothing refers to it.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        shared_dir(df.sparkSession)
    return df.checkpoint()


def whole_text(name: str = "text") -> Column:
    """The text column, with null read as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def squeeze_spaces(text: Column) -> Column:
    """Replace every run of white space by one space."""
    return F.regexp_replace(text, SPACE_RUNS, " ")


def bounded_rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A frame of a few driver-made rows (splitters, cells), built inside the JVM."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(parsed))


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of frames that are no longer in use.

    Spark finds out only when its driver's JVM collects garbage. A driver with memory to spare rarely
    does, and the shuffled texts of all earlier steps would stay on the executors' disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def release_memory() -> None:
    """Give a Python worker's free memory back to the machine, as Spark keeps idle workers for later tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
