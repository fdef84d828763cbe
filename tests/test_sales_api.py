"""The sales API source: paging, end and failure rules, token handling, and landing what it fetched."""

from __future__ import annotations

import json
import os
import sys

import pytest
from pyspark import cloudpickle

from lakeworks.plans import api_ingest
from lakeworks.sources import landing, sales_api

DAY = "2023-01-31"
SALE = {"client": "user_7", "purchase_date": DAY, "product": "lamp", "price": 12}


class MemoryTransport:
    """Made-up responses by (shop, date, page); notes every request in a file, as tasks run elsewhere."""

    def __init__(self, responses: dict, log: str):
        self.responses, self.log = responses, log

    def get(self, shop_id, date, page, token):
        with open(self.log, "a") as log:
            log.write(f"{shop_id} {date} {page} {token}\n")
        if (shop_id, date, page) not in self.responses:
            raise ConnectionError("nobody answers")
        return self.responses[shop_id, date, page]

    def requests(self) -> list[str]:
        return sorted(open(self.log).read().splitlines()) if os.path.exists(self.log) else []


# Python workers cannot import this test module, so its classes travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_reads_pages_in_order_up_to_the_first_end(workdir):
    transport = MemoryTransport({
        (1, DAY, 1): (200, json.dumps({"data": [SALE, SALE]})), (1, DAY, 2): (200, json.dumps([SALE])),
        (1, DAY, 3): (204, None), (1, DAY, 4): (200, json.dumps([SALE]))}, f"{workdir}/log")
    assert [row[2:4] for row in sales_api.fetch_day(transport, 1, DAY, "t")] == [(1, 200), (2, 200), (3, 204)]
    assert transport.requests() == [f"1 {DAY} {page} t" for page in (1, 2, 3)]


@pytest.mark.parametrize("status,body", [
    (500, None), (202, "[]"), (200, "[{"), (200, '{"x": 1}'), (204, None), (404, None), (200, None), (200, "{}"),
    (200, "null"), (200, "0"), (200, '""'), (200, '{"data": false}'), (200, "[1]"), (200, '{"data": {"a": 1}}')])
def test_no_request_after_an_end_or_a_failure(status, body):
    assert not sales_api.has_sales(status, body)


def test_live_days_land_by_the_rules_of_captured_pages(spark, workdir):
    other = "2023-02-01"
    responses = {(1, DAY, 1): (200, json.dumps([SALE, {**SALE, "price": None}])), (1, DAY, 2): (200, "null"),
                 (1, other, 1): (200, json.dumps([SALE])), (1, other, 2): (200, "[]"),  # sales of another day
                 (2, DAY, 1): (200, json.dumps({"data": [SALE]})),  # its second page is not answered
                 (2, other, 1): (404, None)}
    transport, out = MemoryTransport(responses, f"{workdir}/log"), f"{workdir}/landing"
    days = [(shop, day) for shop in (1, 2, 3) for day in (DAY, other)]
    for _ in range(2):
        verdicts = api_ingest.ingest_live_sales(spark, transport, days, out, token="secret-word")
        assert {(r.shop_id, r.batch_date): r.reason for r in verdicts.collect()} == {
            (1, DAY): None, (1, other): "date", (2, DAY): "status", (2, other): None,
            (3, DAY): "status", (3, other): "status"}
        assert sorted(r.price or 0 for r in landing.landed_records(spark, out).collect()) == [0, 12]
    asked = [f"{shop} {day} {page} secret-word" for shop, day, pages in [
        (1, DAY, 2), (1, other, 2), (2, DAY, 2), (2, other, 1), (3, DAY, 1), (3, other, 1)] for page in range(1, pages + 1)]
    assert transport.requests() == sorted(asked * 2)
    shared = spark.conf.get("spark.checkpoint.dir")
    written = [os.path.join(folder, name) for root in (workdir, shared) for folder, _, names in os.walk(root)
               for name in names if name != "log"]
    assert written and not any(b"secret-word" in open(path, "rb").read() for path in written)


def test_missing_arguments_fail_before_any_request(spark, workdir, monkeypatch):
    monkeypatch.delenv("AUTH_TOKEN", raising=False)
    transport = MemoryTransport({}, f"{workdir}/log")
    for days, out, token in [([(1, DAY)], "out", None), ([], "out", "t"), (None, "out", "t"), ([(1, DAY)], "", "t")]:
        with pytest.raises(ValueError):
            api_ingest.ingest_live_sales(spark, transport, days, out, token)
    assert transport.requests() == []


def test_days_are_fetched_in_parallel(spark, workdir):
    pages = sales_api.fetch_pages(spark, [(1, DAY), (1, DAY), (2, DAY)], MemoryTransport({}, f"{workdir}/log"), "t0ken")
    assert pages.rdd.getNumPartitions() == 2
    assert "t0ken" not in pages._jdf.queryExecution().toString()


def test_many_days_share_tasks(spark, workdir):
    transport = MemoryTransport({}, f"{workdir}/log")
    days = [(shop, DAY) for shop in range(1000)]
    pages = sales_api.fetch_pages(spark, days, transport, "t")
    assert pages.rdd.getNumPartitions() <= sales_api.MOST_TASKS
    assert sorted(row.shop_id for row in pages.select("shop_id").collect()) == list(range(1000))


def test_tasks_do_not_carry_the_days_of_others(spark, workdir):
    transport = MemoryTransport({}, f"{workdir}/log")
    few, many = (cloudpickle.dumps(sales_api._Reader([(shop, DAY) for shop in range(n)], transport, "t"))
                 for n in (10, 10_000))
    assert len(few) == len(many)
