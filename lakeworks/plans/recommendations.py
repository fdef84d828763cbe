"""Film recommendations per rental customer from who rented which film.

A film's score is the chance that the customer's next rental is this film: the share of a
category in the customer's rentals times the film's share of the category's rentals, by the
category where that is highest. Each customer is recommended the ``k`` unrented films with the
highest scores, then the most rented ones of all other films, so a list is short only when
the customer has rented nearly every film.

Within a category, scores follow rentals. The top ``k`` unrented films are always among the
top ``k + r`` films of some category or of all films, where ``r`` is how many of those the
customer already rented. Each customer therefore asks for exactly these rank slots (an explode
bounded by its own rental history) and meets the ranked films on an equi-join of (category, rank):
the result is exact, and no customer is paired with a whole category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.operators.relational import latest_per_key, top_k_per_group
from lakeworks.plans.rentals import Rentals, film_category_names

# Candidate rows that one task sorts, and the longest ranking that every task gets whole.
ROWS_PER_TASK = 500_000
MOST_SENT = 100_000


def film_recommendations(film: DataFrame, film_category: DataFrame, category: DataFrame,
                         inventory: DataFrame, rental: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` ranked film recommendations for every customer with a rental.

    ``category`` is the one that a film is recommended for; for films outside the customer's
    categories it is the film's first by name, or null.
    """
    names = film_category_names(film_category, category).distinct()
    taken = (rental.select("customer_id", "inventory_id")
             .join(inventory.select("inventory_id", "film_id"), "inventory_id")
             .groupBy("customer_id", "film_id").agg(F.count(F.lit(1)).alias("n")))
    # Every film is in its categories' pools and in the pool of all films, which adds no score.
    pools = names.select("film_id", "name", F.struct(F.lit(1).alias("scored"), "name").alias("pool")).unionByName(
        film.select("film_id").distinct().join(names.groupBy("film_id").agg(F.min("name").alias("name")), "film_id", "left")
        .select("film_id", "name", F.struct(F.lit(0).alias("scored"), F.lit("").alias("name")).alias("pool")))
    tastes = (taken.join(pools, "film_id").groupBy("customer_id", "pool")
              .agg((F.sum("n") * F.first("pool.scored")).alias("n"), F.count(F.lit(1)).alias("films_rented")))
    popularity = taken.groupBy("film_id").agg(F.sum("n").alias("rentals"))
    # The deepest slot any customer asks for; ranking stops there, so a pool's
    # films are cut to that many per task before the shuffle (a WindowGroupLimit).
    sizes = tastes.agg(F.max("films_rented").alias("deepest"), F.sum(F.col("films_rented") + k).alias("slots"),
                       F.count_distinct("pool").alias("pools")).first()
    deepest, asked = (sizes["deepest"] or 0) + k, sizes["slots"] or 0
    by_appeal = Window.partitionBy("pool").orderBy(F.col("rentals").desc(), F.col("film_id").asc())
    ranked = (pools.join(film.select("film_id", "title"), "film_id")
              .join(popularity, "film_id", "left")
              .withColumn("rentals", F.coalesce("rentals", F.lit(0)))
              .withColumn("slot", F.row_number().over(by_appeal))
              .where(F.col("slot") <= deepest))
    # Every customer asks for the first slots. A short ranking is sent to the customers, so that they needn't meet there.
    if sizes["pools"] * deepest <= MOST_SENT:
        ranked = F.broadcast(ranked)
    totals = pools.join(popularity, "film_id").groupBy("pool").agg(F.sum("rentals").alias("total"))
    slots = tastes.join(totals, "pool").select(
        "customer_id", "pool", "n", "total",
        F.explode(F.sequence(F.lit(1), F.col("films_rented") + F.lit(k))).alias("slot"))
    # A customer's rentals are the same in all its scores, so they needn't be divided by.
    candidates = slots.join(ranked, ["pool", "slot"]).select(
        "customer_id", "film_id", "title", "name", "rentals", F.col("pool.scored").alias("scored"),
        (F.col("n") * F.col("rentals") / F.col("total")).alias("score"), F.lit(False).alias("rented"))
    # A film that the customer has rented comes before its candidates, and is then left out with them.
    # Candidates compress well, so tasks are sized by rows: sized by bytes, one would hold far too many.
    films = latest_per_key(
        candidates.unionByName(taken.select("customer_id", "film_id", F.lit(True).alias("rented")), allowMissingColumns=True)
        .repartition(asked // ROWS_PER_TASK + 1, "customer_id"),
        ["customer_id", "film_id"],
        [F.col("rented").desc(), F.col("score").desc(), F.col("scored").desc(), F.col("name").asc()]).where(~F.col("rented"))
    best = top_k_per_group(films, ["customer_id"], [F.col("score").desc(), F.col("rentals").desc(), F.col("film_id").asc()], k)
    return best.select("customer_id", "rank", "film_id", "title", F.col("name").alias("category"),
                       F.col("rentals").cast("bigint").alias("film_rentals"))


def film_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    t = Rentals(spark, root)
    return film_recommendations(t.film, t.film_category, t.category, t.inventory, t.rental)
