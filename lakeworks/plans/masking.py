"""Copy the customer tables with personal details replaced, so that reports run without real people.

Replacements are keyed hashes (HMAC-SHA256): equal values get equal ones in every table, and nobody
can trace them back without the secret. The hashing runs in Python workers because a key inside a
Spark expression would appear in query plans and event logs.
"""

from __future__ import annotations

import hmac
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.plans import retail
from lakeworks.session import run_dir
from lakeworks.sources.sinks import write_parquet

# Words are parted by the white space at which silver profiles split names.
WORD = re.compile(r"[^ \t-\r]+")
WHOLE = re.compile(r".+", re.DOTALL)
LETTERS = str.maketrans("0123456789", "ghijklmnop")

KINDS = {
    "name": (WORD, lambda digest: digest.hex().translate(LETTERS).capitalize()),
    "email": (WHOLE, lambda digest: f"{digest.hex()}@example.com"),
    "phone": (WHOLE, lambda digest: f"{int.from_bytes(digest):039d}"),
}
COLUMN_KINDS = {"first_name": "name", "last_name": "name", "full_name": "name", "email": "email", "phone_number": "phone"}


def replacer(secret: str, kind: str) -> Callable[[str | Column], Column]:
    """A function that replaces the values of a column, or the words of names, without regard to case.

    NULL, empty text and the white space between words stay. Each replacement shows 128 bits of the
    hash, so different values get different ones.
    """
    key = hmac.digest(secret.encode(), kind.encode(), "sha256")
    pattern, shown = KINDS[kind]

    def hashed(found: re.Match) -> str:
        return shown(hmac.digest(key, found.group().lower().encode(), "sha256")[:16])

    @F.pandas_udf("string")
    def replaced(values: pd.Series) -> pd.Series:
        return values.map(lambda value: pattern.sub(hashed, value), na_action="ignore")

    return replaced


def masked(table: DataFrame, secret: str) -> DataFrame:
    """The same rows and columns with names, e-mails and phone numbers replaced and birth dates cut to their year."""
    if not secret:
        raise ValueError("a secret is required to mask personal details")
    replace = {kind: replacer(secret, kind) for kind in KINDS}

    def column(name: str) -> Column:
        if name == "birth_date":
            return F.trunc(name, "year").alias(name)
        return replace[COLUMN_KINDS[name]](name).alias(name) if name in COLUMN_KINDS else F.col(name)

    return table.select(*map(column, table.columns))


def write_masked_copy(customers: DataFrame, profiles: DataFrame, secret: str, out: str) -> DataFrame:
    """Write masked silver customers and profiles, and the gold table made of them, below ``out``; returns gold."""
    spark = customers.sparkSession
    copies = [masked(customers, secret), masked(profiles, secret)]
    written = [spark.read.parquet(write_parquet(copy, f"{out}/{name}"))
               for copy, name in zip(copies, ["silver_customers", "silver_user_profiles"])]
    gold = retail.gold_profiles_enriched(*written)
    return spark.read.parquet(write_parquet(gold, f"{out}/gold_user_profiles_enriched"))


def masked_lake_copy_job(spark: SparkSession, root: str, secret: str, out: str | None = None) -> DataFrame:
    """Mask the customer tables made from the raw tables below ``root``."""
    return write_masked_copy(retail.silver_customers_from(spark, root), retail.silver_profiles_from(spark, root),
                             secret, out or run_dir(spark, "masked_lake"))
