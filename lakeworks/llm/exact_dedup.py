"""Exact deduplication by sorting content.

Texts are range-partitioned by sampled splitters over their normalised content and
sorted, so equal texts lie next to each other and are compared in full; the smallest
identifier of each run stays. Range keys start with a few characters of the text and
its digest, which keeps the splitter sample small however long the texts are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.shared import squeeze_spaces, whole_text
from lakeworks.session import load_table

# Groups of copies that are spread over tasks before sorting. Any group outside the
# thousand largest holds less than a thousandth of all rows.
SPREAD_GROUPS = 1000
SPREAD_FROM = 100


def _largest_groups(docs: DataFrame) -> DataFrame:
    """The largest groups of copies with their size and smallest id, combined before any shuffle."""
    return (docs.select("doc_id", F.sha2(squeeze_spaces(whole_text()), 256).alias("digest"))
            .groupBy("digest").agg(F.count(F.lit(1)).alias("all_rows"), F.min("doc_id").alias("first_id"))
            .where(F.col("all_rows") >= SPREAD_FROM)
            .orderBy(F.desc("all_rows"), "digest").limit(SPREAD_GROUPS))


def mark_copies(docs: DataFrame) -> DataFrame:
    """Tell for every document which row with the same text stays.

    Texts are equal when they agree after each run of white space became one space; a
    null text counts as empty. Returns ``row`` (the whole input row as a struct, so its
    columns cannot clash), ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Of rows that repeat an id and a text one stays; a null id stays only where a group has no other.
    """
    text = squeeze_spaces(F.coalesce(F.col("row.text").cast("string"), F.lit("")))
    keyed = (docs.select(F.struct("*").alias("row"))
             .select("row", F.sha2(text, 256).alias("digest"), F.substring(text, 1, 8).alias("head"))
             .join(F.broadcast(_largest_groups(docs)), "digest", "left")
             .withColumn("part", F.when(F.col("all_rows").isNotNull(), F.pmod(
                 F.xxhash64("row.doc_id"), F.ceil(F.sqrt("all_rows")))).otherwise(F.lit(0))))
    sorted_rows = (keyed.repartitionByRange("head", "digest", "part")
                   .withColumn("content", text))
    same = Window.partitionBy("head", "digest", "part", "content")
    first = same.orderBy(F.col("row.doc_id").asc_nulls_last())
    run = first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    keep_id = F.coalesce("first_id", F.min("row.doc_id").over(run))
    return (sorted_rows
            .withColumn("place", F.row_number().over(first))
            .withColumn("keep_id", keep_id)
            .withColumn("group_size", F.coalesce("all_rows", F.count(F.lit(1)).over(run)))
            .select("row", "keep_id", "group_size",
                    ((F.col("place") == 1) & F.col("row.doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies; of equal texts the smallest id stays."""
    return mark_copies(docs).where("kept").select("row.*")


def exact_copies_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Membership of every document in its group of equal texts."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    return mark_copies(docs).select(F.col("row.doc_id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
