"""Daily rental demand forecast per film category.

The forecast for a category on a future day is the mean of that category's
daily rentals on the same weekday over the last ``weeks`` weeks of history
(a seasonal average; days without rentals count as zero). Rentals are reduced
per (film, day) before the category bridge join, and the calendars are
generated from the history's last day, so every step is an aggregation or a
join of small per-day tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.plans.rentals import Rentals, film_category_names


def daily_category_rentals(rental: DataFrame, inventory: DataFrame, film_category: DataFrame,
                           category: DataFrame) -> DataFrame:
    """Rentals per (category name, rental day); a film in two categories counts in both."""
    per_film_day = (rental.select("inventory_id", F.to_date("rental_date").alias("day"))
                    .join(inventory.select("inventory_id", "film_id"), "inventory_id")
                    .groupBy("film_id", "day").agg(F.count(F.lit(1)).alias("n")))
    return (per_film_day.join(film_category_names(film_category, category), "film_id")
            .groupBy(F.col("name").alias("category"), "day").agg(F.sum("n").alias("rentals")))


def rental_demand_forecast(rental: DataFrame, inventory: DataFrame, film_category: DataFrame,
                           category: DataFrame, horizon: int = 30, weeks: int = 4) -> DataFrame:
    """Forecast rentals per category for each of the ``horizon`` days after the history ends."""
    daily = daily_category_rentals(rental, inventory, film_category, category)
    last = rental.agg(F.max(F.to_date("rental_date"))).scalar()
    window_days = weeks * 7
    recent = F.sequence(F.date_sub(last, window_days - 1), last)
    future = F.sequence(F.date_add(last, 1), F.date_add(last, horizon))
    categories = daily.select("category").distinct()
    grid = categories.select("category", F.explode(recent).alias("day"))
    filled = (grid.join(daily, ["category", "day"], "left")
              .select("category", "day", F.coalesce("rentals", F.lit(0)).alias("rentals")))
    profile = filled.groupBy("category", F.dayofweek("day").alias("dow")).agg(
        F.avg("rentals").alias("forecast_rentals"))
    days = (categories.select("category", F.explode(future).alias("day"))
            .withColumn("dow", F.dayofweek("day")))
    return days.join(profile, ["category", "dow"]).select("category", "day", "forecast_rentals")


def rental_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    t = Rentals(spark, root)
    return rental_demand_forecast(t.rental, t.inventory, t.film_category, t.category)
