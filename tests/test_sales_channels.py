"""CSV and API sales in one dataset: cleaning, repeated loads and untouched CSV files."""

from __future__ import annotations

import datetime as dt
import glob
import json
from decimal import Decimal

import pytest

from lakeworks.plans import sales_channels
from lakeworks.sources.versioned import VersionedTables
from row_checks import rows_of

DAY = dt.date(2022, 8, 1)
PAGE = ("shop_id long, batch_date string, page int, status int, response_id long, fetched_at timestamp_ntz, body string")


def sale(client, product="tv", price=5, date="2022-08-01") -> dict:
    return {"client": client, "purchase_date": date, "product": product, "price": price}


def answers(spark, days: dict[tuple[int, str], list[dict]], first: int = 0):
    """Made-up responses: one page of sales for each day and the empty page that ends it."""
    at = dt.datetime(2022, 9, 1)
    rows = [(*day, page, 200, first + 2 * number + page, at, json.dumps(sales if page == 1 else []))
            for number, (day, sales) in enumerate(days.items()) for page in (1, 2)]
    return spark.createDataFrame(rows, PAGE)


@pytest.fixture()
def tables(spark, workdir):
    tables = VersionedTables(spark, f"{workdir}/silver")
    csv = [(7, DAY, "tv", Decimal("1.50")), (7, DAY, "tv", Decimal("1.50")), (8, dt.date(2022, 8, 2), None, None)]
    sales_channels.load_csv_sales(tables, spark.createDataFrame(
        csv, "client_id long, purchase_date date, product_name string, price decimal(10,2)"))
    return tables


def api_rows(tables) -> list[tuple]:
    return rows_of(sales_channels.read_sales(tables).where("channel = 'api'").drop("channel"))


def test_api_sales_take_the_form_of_silver(spark, workdir, tables):
    sales = [sale("user_12", " tv "), sale("user_12", " tv "), sale("user_3", "", 99_999_999), sale("user_3", None, 100_000_000),
             sale("user_04", price=None), sale("user_"), sale("User_1"), sale("user_1 "), sale("user_99999999999999999999"), sale(None)]
    sales_channels.load_api_sales(tables, answers(spark, {(1, "2022-08-01"): sales}), f"{workdir}/landing")
    five = Decimal("5.00")
    assert api_rows(tables) == sorted([(1, 12, DAY, "tv", five), (1, 12, DAY, "tv", five), (1, 3, DAY, "", Decimal("99999999.00")),
                                       (1, 3, DAY, None, None), (1, 4, DAY, "tv", None)], key=repr)


def test_loading_again_replaces_only_that_shop_day(spark, workdir, tables):
    csv = lambda: rows_of(sales_channels.read_sales(tables).where("channel = 'csv'"))
    before, files = csv(), set(glob.glob(f"{workdir}/silver/silver_sales/**/*.parquet", recursive=True))
    load = lambda days, first: sales_channels.load_api_sales(tables, answers(spark, days, first), f"{workdir}/landing")
    load({(1, "2022-08-01"): [sale("user_1")], (2, "2022-08-01"): [sale("user_2")], (3, "2022-08-01"): [sale("user_3")]}, 0)
    load({(1, "2022-08-01"): [sale("user_4")], (2, "2022-08-01"): [],
          (3, "2022-08-01"): [sale("user_5", date="2022-08-02")]}, 100)  # the last day fails its date check
    assert [row[:2] for row in api_rows(tables)] == [(1, 4), (3, 3)]
    assert csv() == before and len(before) == 3
    kept = {part for group, parts in tables.begin().parts["silver_sales"].items() if "." not in group for part in parts}
    assert len(kept) == 1 and all(next(iter(kept)) in path for path in files)
    assert sales_channels.read_sales(tables, first=dt.date(2022, 8, 2)).count() == 1


def test_folders_do_not_grow_with_the_shops(spark, workdir, tables):
    shops = range(1, 4 * sales_channels.SHOP_GROUPS)
    load = lambda days, first: sales_channels.load_api_sales(tables, answers(spark, days, first), f"{workdir}/landing")
    load({(shop, "2022-08-01"): [sale(f"user_{shop}")] for shop in shops}, 0)
    load({(1, "2022-08-01"): [sale("user_100")]}, 1000)
    assert [row[:2] for row in api_rows(tables)] == sorted([(1, 100), *((shop, shop) for shop in shops[1:])], key=repr)
    assert len([g for g in tables.begin().parts["silver_sales"] if "." in g]) == sales_channels.SHOP_GROUPS
