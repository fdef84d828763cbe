"""Film recommendations against a brute-force ranking of every unrented film."""

from __future__ import annotations

import pandas as pd
import pytest

from lakeworks.plans import recommendations


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_brute_force(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    film = pd.read_parquet(f"{root}/film.parquet")
    fc = pd.read_parquet(f"{root}/film_category.parquet")
    cat = pd.read_parquet(f"{root}/category.parquet")
    inv = pd.read_parquet(f"{root}/inventory.parquet")
    rental = pd.read_parquet(f"{root}/rental.parquet")
    names = fc.merge(cat, on="category_id")[["film_id", "name"]].drop_duplicates()
    taken = rental.merge(inv, on="inventory_id").groupby(["customer_id", "film_id"]).size().rename("n").reset_index()
    pop = taken.groupby("film_id").n.sum()
    per_cat = taken.merge(names, on="film_id").groupby(["customer_id", "name"]).n.sum().to_dict()
    totals = names.assign(n=names.film_id.map(pop)).groupby("name").n.sum().to_dict()
    of_film = names.groupby("film_id").name.apply(sorted).to_dict()
    films = [(int(f), t, int(pop.get(f, 0)), of_film.get(f, [])) for f, t in zip(film.film_id, film.title)]
    rented = taken[taken.film_id.isin(film.film_id)].groupby("customer_id").film_id.apply(set).to_dict()
    expected = []
    for cid, seen in rented.items():
        pool = []
        for f, title, n, cats in films:
            if f not in seen:
                scores = [(-per_cat[cid, c] * n / totals[c], c) for c in cats if (cid, c) in per_cat]
                score, name = min(scores, default=(0.0, cats[0] if cats else None))
                pool.append((score, -n, f, title, name))
        for i, (score, n, f, title, name) in enumerate(sorted(pool, key=lambda r: r[:3])[:10], start=1):
            expected.append((int(cid), i, f, title, name if score else None, -n))
    got = [tuple(r) for r in recommendations.film_recommendations_job(spark, root).collect()]
    # A film without a score may be listed under any of its categories.
    scored = {r[:2] for r in expected if r[4]}
    got = [r if r[:2] in scored else (*r[:4], None, r[5]) for r in got]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_lists_are_filled_from_other_categories(spark):
    films = spark.range(1, 7).selectExpr("id as film_id", "concat('film ', id) as title")
    film_category = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 2), (5, 3)], "film_id long, category_id long")
    category = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "category_id long, name string")
    inventory = films.selectExpr("film_id as inventory_id", "film_id")
    rental = spark.createDataFrame([(1, 1), (1, 1), (1, 3), (2, 2), (2, 4), (2, 5), (2, 5)], "customer_id long, inventory_id long")
    got = recommendations.film_recommendations(films, film_category, category, inventory, rental, 4).where("customer_id = 1")
    assert [(r["film_id"], r["category"]) for r in got.orderBy("rank").collect()] == [(2, "A"), (4, "B"), (5, "C"), (6, None)]


def test_tasks_are_sized_by_candidates(spark, monkeypatch):
    films = spark.range(1, 9).selectExpr("id as film_id", "concat('film ', id) as title")
    links = spark.range(1, 9).selectExpr("id as film_id", "id % 2 as category_id")
    category = spark.createDataFrame([(0, "A"), (1, "B")], "category_id long, name string")
    inventory = films.selectExpr("film_id as inventory_id", "film_id")
    rental = spark.range(60).selectExpr("id % 20 as customer_id", "id % 7 + 1 as inventory_id")
    run = lambda: recommendations.film_recommendations(films, links, category, inventory, rental, 3)
    expected = sorted(run().collect())
    monkeypatch.setattr(recommendations, "ROWS_PER_TASK", 40)
    monkeypatch.setattr(recommendations, "MOST_SENT", 0)  # a long ranking is joined, not sent
    got = run()
    assert got.rdd.getNumPartitions() > 5
    assert sorted(got.collect()) == expected and len(expected) == 60
