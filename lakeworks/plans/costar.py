"""The actor co-star graph: pairs, connected groups, distances and centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.operators import graph
from lakeworks.session import load_table


def actor_nodes(actor: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Every actor id found in ``actor`` or ``film_actor``."""
    return actor.select("actor_id").unionByName(film_actor.select("actor_id")).distinct()


def actor_costar_pairs(film_actor: DataFrame) -> DataFrame:
    return graph.costar_pairs(film_actor)


def actor_costar_components(actor: DataFrame, film_actor: DataFrame) -> DataFrame:
    return graph.connected_components(actor_nodes(actor, film_actor), film_actor)


def actor_costar_distance(actor: DataFrame, film_actor: DataFrame, source=None) -> DataFrame:
    """Hops from ``source`` (default: the smallest actor id in ``actor``) to each reachable actor."""
    if source is None:
        source = actor.agg(F.min("actor_id")).first()[0]
        if source is None:
            return actor.sparkSession.createDataFrame([], "actor_id bigint, hops int")
    return graph.bfs_hops(actor_nodes(actor, film_actor), film_actor, source)


def actor_pagerank(actor: DataFrame, film_actor: DataFrame) -> DataFrame:
    edges = graph.costar_pairs(film_actor).select("actor_a", "actor_b")
    return graph.pagerank(actor_nodes(actor, film_actor), edges)


def _tables(spark, root):
    return load_table(spark, root, "actor"), load_table(spark, root, "film_actor")


def actor_costar_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return actor_costar_pairs(load_table(spark, root, "film_actor"))


def actor_costar_components_job(spark: SparkSession, root: str) -> DataFrame:
    return actor_costar_components(*_tables(spark, root))


def actor_costar_distance_job(spark: SparkSession, root: str) -> DataFrame:
    return actor_costar_distance(*_tables(spark, root))


def actor_pagerank_job(spark: SparkSession, root: str) -> DataFrame:
    return actor_pagerank(*_tables(spark, root))


# Reference SQL (DuckDB dialect) for the pair counts.
ACTOR_COSTAR_PAIRS_SQL = """
WITH m AS (SELECT DISTINCT actor_id, film_id FROM film_actor)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS shared_films
FROM m a JOIN m b ON a.film_id = b.film_id AND a.actor_id < b.actor_id
GROUP BY 1, 2
"""
