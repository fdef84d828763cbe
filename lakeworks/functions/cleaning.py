"""Column expressions that clean raw text into typed values.

Each helper returns a native Spark ``Column``: nothing here is a Python UDF, so
every expression stays inside whole-stage code generation. The ``try_``
functions keep the helpers safe under ANSI mode, where a plain cast of junk text
would fail the job instead of giving NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, and an optional dot followed by digits.
_ID_PATTERN = r"^([+-]?[0-9]+)([.][0-9]+)?\z"
# A four-digit year, then a one- or two-digit month and day, nothing else.
_YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# A four-digit year, a two-digit month and a one- or two-digit day.
_SNAPSHOT_DIR_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{1,2}$"
# 'yyyy', 'yyyy-M' or 'yyyy-M-d'; only a whole date may be followed by a space or 'T' and anything.
_LOOSE_DATE_PATTERN = r"^([0-9]{4}(?:-[0-9]{1,2})?\z|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?=[ T]|\z))"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Trim outer spaces; an empty result becomes NULL. Case is kept."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def normalize_email(c: str | Column) -> Column:
    """``clean_text`` and then lower-case; no format check."""
    return F.lower(clean_text(c))


def clean_id(c: str | Column) -> Column:
    """Integer id from text: the integer part of a signed decimal, else NULL.

    ``' 12 '`` gives 12, ``'12.7'`` gives 12, ``'-3.9'`` gives -3; ``'1e3'``,
    ``'x'`` and values outside the bigint range give NULL.
    """
    digits = F.regexp_extract(F.trim(_col(c)), _ID_PATTERN, 1)
    return digits.try_cast("bigint")


def clean_price(c: str | Column) -> Column:
    """Price from text: drop every character but digits and dots, read as decimal(10,2).

    Signs and decimal commas are lost on purpose (``'-5'`` gives 5.00 and
    ``'12,50'`` gives 1250.00); ``price_cleaning_audit`` reports such rows.
    Rounds half up; NULL when nothing readable remains or it overflows.
    """
    return F.regexp_replace(_col(c), r"[^0-9.]", "").try_cast("decimal(10,2)")


def clean_purchase_date(c: str | Column) -> Column:
    """Date from untrimmed ``yyyy-M-d`` text; any other shape or an impossible date is NULL."""
    c = _col(c)
    return F.when(c.rlike(_YMD_PATTERN), c.try_cast("date"))


def clean_loose_date(c: str | Column) -> Column:
    """Date from trimmed ``yyyy``, ``yyyy-M`` or ``yyyy-M-d`` text; only a whole date may have a tail.

    ``'2022-08-05 junk'`` gives 2022-08-05 and ``'2022'`` gives 2022-01-01;
    ``'2022 junk'``, ``'2022/09/01'``, ``'unknown'`` and impossible dates give NULL.
    """
    t = F.trim(_col(c))
    return F.regexp_extract(t, _LOOSE_DATE_PATTERN, 1).try_cast("date")


def snapshot_date_from_dir(c: str | Column) -> Column:
    """Snapshot date from a ``yyyy-MM-d`` directory name; a one-digit month gives NULL."""
    c = _col(c)
    return F.when(c.rlike(_SNAPSHOT_DIR_PATTERN), F.try_to_date(c, "yyyy-MM-d"))


def name_token(full_name: str | Column, position: int) -> Column:
    """Token ``position`` (1-based) of a name split at runs of whitespace; NULL if absent."""
    return F.get(F.split(_col(full_name), r"\s+"), position - 1)


def name_part(full_name: str | Column, position: int) -> Column:
    """Part ``position`` (1-based) of a trimmed name split at single spaces; '' if absent."""
    return F.split_part(F.trim(_col(full_name)), F.lit(" "), F.lit(position))


def fill_blank(primary: str | Column, fallback: str | Column) -> Column:
    """The trimmed primary value unless it is NULL or blank, else the fallback as it is."""
    return F.coalesce(F.nullif(F.trim(_col(primary)), F.lit("")), _col(fallback))


def age_in_years(birth: str | Column, at: str | Column) -> Column:
    """Calendar-year difference: ``year(at) - year(birth)``."""
    return F.year(_col(at)) - F.year(_col(birth))


def landing_date_from_path(c: str | Column) -> Column:
    """Landing day from a ``raw/sales/<yyyy-MM-dd>/`` path segment."""
    day = F.regexp_extract(_col(c), r"(?:^|/)raw/sales/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd")
