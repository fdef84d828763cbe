"""Peak rentals and products bought together against brute-force counts over small random tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest

from lakeworks.plans.rentals import film_peak_rentals
from lakeworks.plans.sales_reports import products_bought_together


def test_film_peaks(spark):
    draw, start = random.Random(4), dt.datetime(2022, 1, 1)
    copies = [(i, 1 + i % 2, i // 8) for i in range(40)]
    hours = lambda low, high: dt.timedelta(hours=draw.randint(low, high))
    rentals = []
    for i in range(900):
        out = start + hours(0, 400)
        back = None if i % 50 == 0 else out + hours(-2, 90)
        rentals.append((i, out, draw.choice([0, 0, 0, *range(32), 99]), back))
    by_film = defaultdict(list)
    for _, out, copy, back in rentals:
        if copy < 40 and (back is None or back > out):
            by_film[copies[copy][1:]].append((out, back))
    expected = {}
    for film, held in Counter(c[1:] for c in copies).items():
        moments = {at: sum(out <= at and (back is None or at < back) for out, back in by_film[film]) for at, _ in by_film[film]}
        most = max(moments.values(), default=0)
        expected[film] = (held, most, min((at for at, n in moments.items() if n == most), default=None))
    got = film_peak_rentals(
        spark.createDataFrame(copies, "inventory_id long, store_id long, film_id long"),
        spark.createDataFrame(rentals, "rental_id long, rental_date timestamp_ntz, inventory_id long, return_date timestamp_ntz"))
    assert {(r.store_id, r.film_id): tuple(r)[2:] for r in got.collect()} == expected


def test_product_pairs(spark):
    draw = random.Random(6)
    names = ["Lamp", "lamp", "TV", "é", "", None, "desk", "Zoo"]
    sales = [(draw.randint(1, 9), dt.date(2022, 1, draw.randint(1, 5)), draw.choice(names)) for _ in range(150)]
    baskets = defaultdict(set)
    for client, day, name in sales:
        if name:
            baskets[client, day].add(name.lower())
    single = Counter(name for basket in baskets.values() for name in basket)
    pairs = Counter(pair for basket in baskets.values() for pair in itertools.combinations(sorted(basket), 2))
    got = products_bought_together(spark.createDataFrame(sales, "client_id long, purchase_date date, product_name string"))
    rows = {(r.product_a, r.product_b): tuple(r)[2:] for r in got.collect()}
    assert rows == {(a, b): (n, single[a], single[b], pytest.approx(n * len(baskets) / (single[a] * single[b])))
                    for (a, b), n in pairs.items()}
