"""Byte-balanced shards by histogram sort.

Documents are ordered by a key made of the text's hash and the id's hash. Exact byte
counts below candidate keys are refined until shard boundaries meet their targets;
then the rows are exchanged once, by key interval, and numbered within their shard.
Equal texts have neighbouring keys and so share a shard, unless their group is too
large for balanced shards to keep whole.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.cells import Cell, refine_cells
from lakeworks.llm.shared import bounded_rows, saved, whole_text
from lakeworks.session import load_table

# A sort key has 40 bits of the text's hash above 23 bits of the id's hash.
TEXT_BITS, ID_BITS = 40, 23


def _boundaries(cells: list[Cell], shards: int, tolerance: float) -> list[int]:
    """Keys at which shards 1, 2, ... begin: near equal sizes, between groups of copies if possible."""
    total, below, edges = sum(c.size for c in cells), 0, []
    for cell in cells:
        edges.append((below, cell.start))
        below += cell.size
    cuts = []
    for shard in range(1, shards):
        target = total * shard / shards
        near = [e for e in edges if abs(e[0] - target) <= tolerance * total / shards and e[1] % (1 << ID_BITS) == 0]
        cuts.append(min(near or edges, key=lambda e: abs(e[0] - target), default=(0, 0))[1])
    return cuts


def assign_shards(docs: DataFrame, shards: int = 8, tolerance: float = 0.01) -> DataFrame:
    """Give every document a shard and a gapless slot within it.

    A document's size is its UTF-8 bytes plus one, so null and empty texts count one.
    Shard sizes differ from equal shares by about ``tolerance`` at most, or by one
    document where that is larger. Returns doc_id, size, text_crc32, shard and slot.
    """
    text = whole_text()
    rows = saved(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftleft(F.xxhash64(text).bitwiseAND((1 << TEXT_BITS) - 1), ID_BITS)
        .bitwiseOR(F.xxhash64("doc_id").bitwiseAND((1 << ID_BITS) - 1)).alias("key")))
    cell, cells = refine_cells(rows, "key", F.col("size"), TEXT_BITS + ID_BITS)
    cuts = _boundaries(cells, shards, tolerance)
    placed, filled = [], [0] * shards
    for c in cells:
        shard = bisect_right(cuts, c.start)
        placed.append({"cell": c.start, "shard": shard, "first_slot": filled[shard]})
        filled[shard] += c.rows
    table = bounded_rows(docs.sparkSession, placed, "cell: bigint, shard: int, first_slot: bigint")
    within = Window.partitionBy("cell").orderBy("key", "doc_id", "size")
    return (rows.withColumn("cell", cell).join(F.broadcast(table), "cell")
            .withColumn("slot", F.col("first_slot") + F.row_number().over(within) - 1)
            .select("doc_id", "size", "text_crc32", "shard", "slot"))


def document_shards_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    placed = assign_shards(load_table(spark, sf_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
