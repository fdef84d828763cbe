"""The paged sales API as a Spark data source: one row per response.

The pages of a shop's date are requested from 1 upward until the date ends or fails, because the
end is only known on reaching it; shops and dates are fetched in parallel, by a bounded number of
tasks that each take neighbouring days. The rows have the
columns of captured responses, so ``api_pages`` judges live and captured pages alike. A request
that fails without an answer gives a row with status 0, which fails its day and no other.

The token is read once on Spark's driver (a missing token fails before any request) and travels
inside the pickled source, never in options, plans, logs or rows. The transport is any
object with ``get(shop_id, date, page, token)`` that returns a status and a body.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "shop_id long, batch_date string, page int, status int, body string, fetched_at timestamp"
NO_ANSWER = 0
# More tasks than this would mostly wait to be started.
MOST_TASKS = 256


class HttpTransport:
    """Requests pages over HTTP; ``{shop_id}`` in the base address stands for the shop."""

    def __init__(self, base_url: str, timeout: float = 30.0):
        self.base_url, self.timeout = base_url.rstrip("/"), timeout

    def get(self, shop_id: int, date: str, page: int, token: str) -> tuple[int, str | None]:
        query = urllib.parse.urlencode({"date": date, "page": page})
        address = f"{self.base_url.replace('{shop_id}', str(shop_id))}/sales?{query}"
        request = urllib.request.Request(address, headers={"Authorization": token})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as answer:
                return answer.status, answer.read().decode("utf-8")
        except urllib.error.HTTPError as error:
            return error.code, None


def has_sales(status: int, body: str | None) -> bool:
    """Whether a response holds sales, so that the next page has to be requested."""
    if status != 200 or body is None:
        return False
    try:
        content = json.loads(body)
    except ValueError:
        return False
    if isinstance(content, dict):
        content = content.get("data")
    return isinstance(content, list) and content != [] and all(isinstance(sale, dict) for sale in content)


def fetch_day(transport, shop_id: int, date: str, token: str) -> Iterator[tuple]:
    """The responses of one shop's date up to the one that ends or fails it, in the order of ``SCHEMA``."""
    page, more = 1, True
    while more:
        try:
            status, body = transport.get(shop_id, date, page, token)
        except OSError:  # no connection, no name, or no answer in time
            status, body = NO_ANSWER, None
        yield shop_id, date, page, status, body, dt.datetime.now(dt.timezone.utc)
        more, page = has_sales(status, body), page + 1


class _Days(InputPartition):
    def __init__(self, days: list):
        super().__init__(days)
        self.days = days


class _Reader(DataSourceReader):
    def __init__(self, days: list, transport, token: str):
        self.days, self.transport, self.token = days, transport, token

    def __getstate__(self) -> dict:
        """Every task gets a copy of the reader, but its days come with its partition."""
        return {**self.__dict__, "days": []}

    def partitions(self) -> list[_Days]:
        size = -(-len(self.days) // MOST_TASKS)
        return [_Days(self.days[i:i + size]) for i in range(0, len(self.days), size)]

    def read(self, partition: _Days) -> Iterator[tuple]:
        for shop_id, date in partition.days:
            yield from fetch_day(self.transport, shop_id, date, self.token)


class SalesApiSource(DataSource):
    """Takes the option ``days``: a JSON array of [shop_id, date] pairs."""

    _token: str | None = None
    _transport = None

    @classmethod
    def name(cls) -> str:
        return "sales_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> _Reader:
        return _Reader(json.loads(self.options["days"]), self._transport, self._token)


def fetch_pages(spark: SparkSession, days: Iterable[tuple[int, str]], transport, token: str | None = None,
                token_env: str = "AUTH_TOKEN") -> DataFrame:
    """The responses for every (shop_id, date), each requested when the frame is read.

    The token comes from ``token`` or from the environment variable ``token_env`` on Spark's driver.
    """
    token = token or os.environ.get(token_env)
    if not token:
        raise ValueError(f"{token_env} is not set: the sales API needs a token")
    days = sorted({(int(shop_id), str(date)) for shop_id, date in days})
    if not days:
        raise ValueError("at least one day is required")
    source = type("SalesApi", (SalesApiSource,), {"_token": token, "_transport": transport})
    spark.dataSource.register(source)
    pages = spark.read.format(source.name()).option("days", json.dumps(days)).load()
    # A response is known by its day and page: each is requested once.
    return pages.select(F.xxhash64("shop_id", "batch_date", "page").alias("response_id"), "*")
