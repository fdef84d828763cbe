"""Graph algorithms as iterative DataFrame jobs.

The co-star graph links two actors that share a film. Components and
distances are computed on the actor–film bipartite graph (``member`` rows of
(node, group)), so co-star pairs are never materialised for them: each round
is two grouped aggregations and two joins over the membership rows, which grow
linearly with the data. PageRank needs the pair edges themselves.

Every few rounds the working frame is checkpointed into the session's
checkpoint folder (a reliable checkpoint on shared storage), which bounds the
plan lineage and lets a lost executor's work be recomputed from the last
checkpoint instead of from the first round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.session import shared_dir

CHECKPOINT_EVERY = 4


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == 0:
        shared_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def costar_pairs(members: DataFrame, node: str = "actor_id", group: str = "film_id") -> DataFrame:
    """Pairs of distinct nodes sharing a group, with the number of distinct shared groups.

    A film's cast is small (a handful of actors), so the self-join emits a
    bounded number of pairs per film; the result is the pair set itself.
    """
    m = members.select(node, group).distinct()
    a = m.select(F.col(node).alias("actor_a"), group)
    b = m.select(F.col(node).alias("actor_b"), group)
    return (a.join(b, group).where(F.col("actor_a") < F.col("actor_b"))
            .groupBy("actor_a", "actor_b").agg(F.count(F.lit(1)).alias("shared_films")))


def connected_components(nodes: DataFrame, members: DataFrame, node: str = "actor_id",
                         group: str = "film_id") -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Two nodes are connected when they share a group. Each round pushes the
    smallest label through the groups (node → group minimum → node minimum) and
    then short-cuts each label to its own label ("pointer jumping"), which
    roughly halves the remaining distance per round. Labels only decrease and
    always name a node of the same component, so the loop ends at the unique
    fixed point.
    """
    m = members.select(node, group).distinct()
    labels = nodes.select(F.col(node).alias("v")).distinct().withColumn("label", F.col("v"))
    labels = _cut(labels, 0)
    for round_no in count(1):
        via_group = (m.join(labels.withColumnRenamed("v", node), node)
                     .groupBy(group).agg(F.min("label").alias("g_label")))
        pushed = (m.join(via_group, group).groupBy(node).agg(F.min("g_label").alias("cand"))
                  .withColumnRenamed(node, "v"))
        step = (labels.join(pushed, "v", "left")
                .select("v", F.least("label", F.coalesce("cand", "label")).alias("label")))
        jumped = (step.join(step.select(F.col("v").alias("label"), F.col("label").alias("l2")), "label", "left")
                  .select("v", F.least("label", F.coalesce("l2", "label")).alias("label")))
        jumped = _cut(jumped, round_no).cache()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "v")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels.unpersist()
        labels = jumped
        if changed == 0:
            break
    return labels.select(F.col("v").alias(node), F.col("label").alias("component"))


def bfs_hops(nodes: DataFrame, members: DataFrame, source, node: str = "actor_id",
             group: str = "film_id") -> DataFrame:
    """Least number of co-membership links from ``source`` to every reachable node.

    Frontier expansion: the frontier's groups, then those groups' unvisited
    members form the next frontier. A source that is not a node gives no rows.
    """
    m = members.select(node, group).distinct()
    src = nodes.select(node).distinct().where(F.col(node) == F.lit(source))
    visited = src.select(F.col(node), F.lit(0).alias("hops"))
    frontier = src.select(node)
    for hop in count(1):
        groups = m.join(frontier, node, "left_semi").select(group).distinct()
        reached = (m.join(groups, group, "left_semi").select(node).distinct()
                   .join(visited.select(node), node, "left_anti"))
        reached = reached.cache()
        if reached.isEmpty():
            reached.unpersist()
            break
        visited = _cut(visited.unionByName(reached.select(node, F.lit(hop).alias("hops"))), hop)
        if frontier is not src:
            frontier.unpersist()
        frontier = reached
    return visited.select(node, F.col("hops").cast("int").alias("hops"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-6,
             node: str = "actor_id") -> DataFrame:
    """PageRank on an undirected, unweighted graph; dangling nodes spread evenly.

    ``edges`` holds each undirected edge once as (actor_a, actor_b). The rank
    of a node with no edge is redistributed over all N nodes every round, so
    ranks always sum to 1. Iterates until no node's rank changes by more than
    ``tol`` relative to itself; the remaining error of every node is then below
    ``tol * damping / (1 - damping)`` relative, whatever the number of nodes.

    The edge list and the rank table are hash-partitioned the same way on the
    source node and kept so, so each round shuffles only the per-destination
    contributions; one small aggregate per round gives both the convergence
    test and the next round's dangling mass.
    """
    spark = nodes.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = nodes.select(F.col(node).alias("v")).distinct()
    both = (edges.select(F.col("actor_a").alias("v"), F.col("actor_b").alias("dst"))
            .unionByName(edges.select(F.col("actor_b").alias("v"), F.col("actor_a").alias("dst"))))
    out_edges = both.repartition(parts, "v").cache()
    deg = out_edges.groupBy("v").agg(F.count(F.lit(1)).alias("deg"))
    n = float(v.count())
    state = (v.join(deg, "v", "left").select("v", F.coalesce("deg", F.lit(0)).alias("deg"),
                                             F.lit(1.0 / n).alias("rank"))
             .repartition(parts, "v"))
    state = _cut(state, 0).cache()
    held = state
    dangling = state.agg(F.coalesce(F.sum(F.when(F.col("deg") == 0, F.col("rank"))), F.lit(0.0))).first()[0]
    for round_no in count(1):
        share = state.where(F.col("deg") > 0).select("v", (F.col("rank") / F.col("deg")).alias("share"))
        incoming = (out_edges.join(share, "v").groupBy("dst").agg(F.sum("share").alias("inc"))
                    .withColumnRenamed("dst", "v"))
        base = (1 - damping) / n + damping * dangling / n
        new = (state.join(incoming, "v", "left")
               .select("v", "deg", F.col("rank").alias("old"),
                       (F.lit(base) + damping * F.coalesce("inc", F.lit(0.0))).alias("rank")))
        new = _cut(new, round_no).cache()
        delta, dangling = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")),
            F.coalesce(F.sum(F.when(F.col("deg") == 0, F.col("rank"))), F.lit(0.0))).first()
        held.unpersist()
        held = new
        state = new.select("v", "deg", "rank")
        if (delta or 0.0) < tol:
            break
    out_edges.unpersist()
    return state.select(F.col("v").alias(node), "rank")
