"""Connected components of large graphs, labelled by their smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.shared import saved


def _towards_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Relink the neighbours of every node ``a`` to the smallest node around it."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = links.join(smallest, "a")
    if only_larger:
        return moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.select("b", "low").union(moved.select("a", "low")).toDF("a", "b")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has the node columns a and b. Alternating large-star and small-star steps
    shorten all paths to the smallest node until nothing changes; the number of rounds grows
    with the logarithm of the graph. Nodes are never gathered: minima are combined before each
    shuffle, and joins on busy nodes can be split. Returns node and component; nodes with no
    other link than to themselves are left out.
    """
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state = None
    while True:
        down = saved(down)
        last, state = state, down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == last or not state[0]:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                down.select("b", "b").distinct())
        both = down.union(down.select("b", "a"))
        larger = _towards_smallest(both, only_larger=True).where("a > b").distinct()
        down = _towards_smallest(larger, only_larger=False).where("a > b").distinct()
