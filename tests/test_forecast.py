"""Demand forecast against a pandas computation of the same weekday averages."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from lakeworks.plans import forecast


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_matches_brute_force(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    rental = pd.read_parquet(f"{root}/rental.parquet")
    inv = pd.read_parquet(f"{root}/inventory.parquet")
    fc = pd.read_parquet(f"{root}/film_category.parquet")
    cat = pd.read_parquet(f"{root}/category.parquet")
    rental["day"] = pd.to_datetime(rental.rental_date).dt.date
    links = fc.merge(cat, on="category_id")[["film_id", "name"]]
    m = rental.merge(inv, on="inventory_id").merge(links, on="film_id")
    last = rental.day.max()
    daily = m.groupby(["name", "day"]).size()
    recent = [last - dt.timedelta(days=i) for i in range(28)]
    expected = {}
    for c in m.name.unique():
        for i in range(1, 31):
            d = last + dt.timedelta(days=i)
            same = [x for x in recent if x.weekday() == d.weekday()]
            expected[(c, d)] = sum(daily.get((c, x), 0) for x in same) / len(same)
    got = {(r.category, r.day): r.forecast_rentals for r in forecast.rental_demand_forecast_job(spark, root).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in expected)
