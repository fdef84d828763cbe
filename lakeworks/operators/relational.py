"""Relational building blocks shared by the jobs.

Where a step is a single DataFrame call (``join``, ``groupBy().agg``,
``orderBy().limit``) the jobs call Spark directly; only steps with a rule of
their own live here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def require_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select ``names`` matching the frame's columns whatever their case.

    A missing column fails with the list of the columns that are available.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [n for n in names if n.lower() not in by_lower]
    if missing:
        raise ValueError(f"missing required column(s) {missing}; available columns: {df.columns}")
    return df.select(*[F.col(f"`{by_lower[n.lower()]}`").alias(n) for n in names])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the single whole row that sorts first under ``order``.

    Spark plans ``row_number() == 1`` as a WindowGroupLimit, which already drops
    losing rows before the shuffle, so only about one row per key and map task
    crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1 in ``rank_col``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rows_at_max(df: DataFrame, measure: str, bounded: bool = False) -> DataFrame:
    """Every row whose ``measure`` equals the column's maximum (all tied rows).

    By default the maximum is an uncorrelated scalar subquery over the same
    frame (a one-row partial aggregate). When ``df`` is known to be small
    (``bounded``: e.g. one row per category of a fixed category table), the
    maximum is a window over the whole frame instead, which computes the
    frame's plan once rather than once more for the subquery.
    """
    if bounded:
        top = F.max(measure).over(Window.partitionBy())
        return df.withColumn("_top", top).where(F.col(measure) == F.col("_top")).drop("_top")
    return df.where(F.col(measure) == df.agg(F.max(measure)).scalar())


def spread_null_key(key: Column, salt: Column) -> Column:
    """A join key that scatters NULL keys instead of sending them all to one task.

    NULL never matches in an equi-join, but a sort-merge or hash shuffle still
    routes every NULL-keyed row to the same partition. Replacing NULL by a
    salted marker spreads those rows; callers add ``key IS NOT NULL`` to the join
    condition so the marker can never match a real value.
    """
    return F.coalesce(key.cast("string"), F.concat(F.lit("\u0000"), salt.cast("string")))
