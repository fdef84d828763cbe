"""Settling loose payments against a plain queue per customer, over small random tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from lakeworks.plans.settlement import payment_rental_matching

RENTAL = "rental_id long, customer_id long, rental_date timestamp_ntz"
PAYMENT = "payment_id long, customer_id long, rental_id long, amount decimal(5,2), payment_date timestamp_ntz"


def settled_one_by_one(rentals, payments) -> set[tuple]:
    named = {p[2] for p in payments}
    unpaid = sorted((r for r in rentals if r[0] not in named), key=lambda r: (r[2], r[0]))
    rows = set()
    for number, customer, rental, amount, date in sorted(payments, key=lambda p: (p[4], p[0])):
        if rental is None:
            found = next((r for r in unpaid if r[1] == customer and r[2] <= date), None)
            if found:
                unpaid.remove(found)
            rows.add((customer, number, found and found[0], amount, "settled" if found else "open payment"))
    return rows | {(r[1], None, r[0], None, "unpaid rental") for r in unpaid}


@pytest.mark.parametrize("seed", range(4))
def test_payments_settle_the_earliest_rental(spark, seed):
    draw, start = random.Random(seed), dt.datetime(2022, 1, 1)
    moment = lambda: start + dt.timedelta(hours=draw.randint(0, 24 * draw.choice([1, 5, 40])))  # with many ties
    customer = lambda: draw.choice([1, 1, 1, 2, 3, *range(4, 12)])
    rentals = [(i, customer(), moment()) for i in range(250)]
    payments = [(i, customer(), draw.choice([None, None, draw.randrange(300)]), Decimal(draw.randint(0, 900)) / 100, moment())
                for i in range(200)]
    got = payment_rental_matching(spark.createDataFrame(rentals, RENTAL), spark.createDataFrame(payments, PAYMENT)).collect()
    expected = settled_one_by_one(rentals, payments)
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_empty_tables(spark):
    one = spark.createDataFrame([(1, 7, dt.datetime(2022, 1, 1))], RENTAL)
    none = spark.createDataFrame([], PAYMENT)
    assert [tuple(r) for r in payment_rental_matching(one, none).collect()] == [(7, None, 1, None, "unpaid rental")]
    assert payment_rental_matching(one.limit(0), none).collect() == []
