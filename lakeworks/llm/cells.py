"""Exact histograms over 64-bit keys, refined until every cell is small.

A cell is an interval of keys with a common binary prefix. Counting starts with
coarse cells; only those that hold too much are split and counted again, so a
group of nearly equal keys that holds a third of all rows ends up in many cells
while the number of cells that reach Spark's driver stays bounded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_BITS = 11
# Cells that a pass may add: many crowded ones are split in two, a single one much finer.
NEW_CELLS = 4096


@dataclass(frozen=True)
class Cell:
    """Keys from ``start`` up to the next cell's start: their rows and summed size."""

    start: int
    width_bits: int
    rows: int
    size: int


def refine_cells(df: DataFrame, key: str, size: Column, key_bits: int,
                 share: int = 2048) -> tuple[Column, list[Cell]]:
    """Count ``df`` by key interval until no divisible cell has over 1/``share`` of rows or size.

    ``key`` holds integers of ``key_bits`` bits, never negative. Returns the column
    that gives a row's cell (its start) and the non-empty cells in key order. A pass adds a bounded
    number of cells, so the driver sees a short list at any input size.
    """
    shift = max(0, key_bits - FIRST_BITS)
    cell = F.shiftleft(F.shiftright(F.col(key), shift), shift)
    done: list[Cell] = []
    pending, limit = df, None
    while True:
        counted = [Cell(r["cell"], shift, r["rows"], r["size"]) for r in
                   pending.groupBy(cell.alias("cell"))
                   .agg(F.count(F.lit(1)).alias("rows"), F.sum(size).alias("size")).collect()]
        if limit is None:
            limit = (max(1, sum(c.rows for c in counted) // share), max(1, sum(c.size for c in counted) // share))
        split = {c.start for c in counted if shift and (c.rows > limit[0] or c.size > limit[1]) and c.rows > 1}
        done += [c for c in counted if c.start not in split]
        if not split:
            return cell, sorted(done, key=lambda c: c.start)
        crowded = cell.isin(sorted(split))
        pending = df.where(crowded)
        shift = max(0, shift - min(FIRST_BITS, max(1, (NEW_CELLS // len(split)).bit_length() - 1)))
        finer = F.shiftleft(F.shiftright(F.col(key), shift), shift)
        cell = F.when(crowded, finer).otherwise(cell)
