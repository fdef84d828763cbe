"""Rental analytics against their reference SQL, plus the tie and namesake cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from row_checks import duck_rows, rows_of
from lakeworks.plans import rentals as R
from lakeworks.plans import rentals_sql as S

CASES = {
    "films_per_category": (R.films_per_category_job, S.FILMS_PER_CATEGORY),
    "film_links_per_category": (R.film_links_per_category_job, S.FILM_LINKS_PER_CATEGORY),
    "unstocked_films": (R.unstocked_films_job, S.UNSTOCKED_FILMS),
    "actor_appearances_per_category": (R.actor_appearances_per_category_job, S.ACTOR_APPEARANCES_PER_CATEGORY),
    "top_actors_per_category": (R.top_actors_per_category_job, S.TOP_ACTORS_PER_CATEGORY),
    "category_revenue_by_month": (R.category_revenue_by_month_job, S.CATEGORY_REVENUE_BY_MONTH),
    "store_daily_rentals": (R.store_daily_rentals_job, S.STORE_DAILY_RENTALS),
    "film_rental_counts": (R.film_rental_counts_job, S.FILM_RENTAL_COUNTS),
    "customer_rental_summary": (R.customer_rental_summary_job, S.CUSTOMER_RENTAL_SUMMARY),
    "films_never_rented": (R.films_never_rented_job, S.FILMS_NEVER_RENTED),
    "store_category_stock": (R.store_category_stock_job, S.STORE_CATEGORY_STOCK),
    "top_films_per_category": (R.top_films_per_category_job, S.TOP_FILMS_PER_CATEGORY),
    "rentals_without_payment": (R.rentals_without_payment_job, S.RENTALS_WITHOUT_PAYMENT),
    "rental_time_anomalies": (R.rental_time_anomalies_job, S.RENTAL_TIME_ANOMALIES),
    "overdue_rentals": (R.overdue_rentals_job, S.OVERDUE_RENTALS),
    "rental_table_counts": (R.rental_table_counts_job, S.RENTAL_TABLE_COUNTS),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale, name):
    job, sql = CASES[name]
    root = f"{data_root}/{scale}"
    assert rows_of(job(spark, root)) == duck_rows(root, sql)


def test_ordered_outputs(spark, sf01):
    counts = [r.film_count for r in R.films_per_category_job(spark, sf01).collect()]
    assert counts == sorted(counts, reverse=True)
    links = [(-r.films_cnt, r.category) for r in R.film_links_per_category_job(spark, sf01).collect()]
    assert links == sorted(links)
    ids = [r.film_id for r in R.unstocked_films_job(spark, sf01).collect()]
    assert ids == sorted(ids)


def _tiny(spark):
    # Made-up rental rows: two namesake actors, an orphan bridge row and a revenue tie.
    actor = spark.createDataFrame([(1, "ANN", "LEE"), (2, "ANN", "LEE"), (3, "BO", "KIM")],
                                  "actor_id bigint, first_name string, last_name string")
    film = spark.createDataFrame([(10, "A"), (11, "B"), (12, "C")], "film_id bigint, title string")
    category = spark.createDataFrame([(1, "Children"), (2, "Drama"), (3, "Empty")],
                                     "category_id bigint, name string")
    film_category = spark.createDataFrame([(10, 1), (11, 2), (99, 1)], "film_id bigint, category_id bigint")
    film_actor = spark.createDataFrame([(1, 10), (2, 10), (3, 11), (3, 10)], "actor_id bigint, film_id bigint")
    inventory = spark.createDataFrame([(100, 10), (101, 11)], "inventory_id bigint, film_id bigint")
    rental = spark.createDataFrame([(1000, 100), (1001, 101)], "rental_id bigint, inventory_id bigint")
    payment = spark.createDataFrame([(1000, "5.00"), (1001, "5.00"), (None, "9.00")],
                                    "rental_id bigint, amount string").withColumn(
        "amount", F.col("amount").cast("decimal(5,2)"))
    return actor, film, category, film_category, film_actor, inventory, rental, payment


def test_namesakes_orphans_and_ties(spark):
    actor, film, category, film_category, film_actor, inventory, rental, payment = _tiny(spark)
    r1 = rows_of(R.films_per_category(film, film_category, category))
    r2 = rows_of(R.film_links_per_category(film_category, category))
    assert r1 == [("Children", 1), ("Drama", 1)] and r2 == [("Children", 2), ("Drama", 1)]
    names = rows_of(R.top_actor_names_in_category(actor, film_actor, film_category, category))
    ids = rows_of(R.top_actors_in_category(actor, film_actor, film_category, category))
    assert names == [("ANN", "LEE", 2), ("BO", "KIM", 1)]
    assert ids == [(1, "ANN", "LEE", 1), (2, "ANN", "LEE", 1), (3, "BO", "KIM", 1)]
    tied = rows_of(R.top_revenue_categories(category, film_category, film, inventory, rental, payment))
    assert [r[0] for r in tied] == ["Children", "Drama"]
    one = R.top_revenue_category(payment, rental, inventory, film_category, category).collect()
    assert [r.category for r in one] == ["Children"]
    assert R.top_actors_in_category(actor, film_actor, film_category, category, name="CHILDREN").count() == 0
    assert R.top_actor_names_in_category(actor, film_actor, film_category, category,
                                         name="CHILDREN").count() == 0


def test_actor_ranks_and_unstocked_films(spark):
    actor, film, _, _, film_actor, inventory, rental, _ = _tiny(spark)
    # Film 10 was rented once with all three actors, film 11 once with BO KIM alone.
    assert [tuple(r) for r in R.top_actors_by_rentals(actor, film_actor, inventory, rental).collect()] == [
        (3, "BO", "KIM", 2), (1, "ANN", "LEE", 1), (2, "ANN", "LEE", 1)]
    assert [tuple(r) for r in R.top_actor_names_by_rentals(actor, film_actor, inventory, rental).collect()] == [
        ("ANN", "LEE", 2), ("BO", "KIM", 2)]
    assert rows_of(R.unstocked_titles(film, inventory)) == [("C",)]
    assert rows_of(R.unstocked_films(film, inventory)) == [(12, "C")]


def test_monthly_revenue_adds_up_to_daily(spark, sf01):
    total = lambda job: rows_of(job(spark, sf01).groupBy("store_id").agg(F.sum("revenue")))
    assert total(R.store_monthly_revenue_job) == total(R.store_daily_rentals_job) != []


def test_duplicate_category_name_fails(spark):
    actor, film, category, film_category, film_actor, *_ = _tiny(spark)
    doubled = category.unionByName(spark.createDataFrame([(4, "Children")], "category_id bigint, name string"))
    with pytest.raises(Exception):
        R.top_actor_names_in_category(actor, film_actor, film_category, doubled).collect()
