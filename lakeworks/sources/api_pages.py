"""Captured responses of the paged sales API: page classification, day verdicts and records.

A day is one ``(shop_id, batch_date)``. Its pages are read from 1 upward: 204
or 404 ends the day; a 200 body without content (``null``, ``false``, ``0``,
``""``, ``[]``, ``{}``, or an object whose ``data`` is one of these) ends it too;
another array, bare or under ``data``, gives records and the walk goes on. Any
other status, a body that is not JSON, any other JSON shape, or a page number
never captured before the end fails the day. If a page was captured more than
once, its latest response counts.
A day that ends cleanly still fails when a record's ``purchase_date`` is missing
or differs from the batch date.

The plan keeps the bodies where they are: each body is classified and parsed
where it is read, the verdicts are computed over small body-less rows, and the
records of passing pages are exploded from the parsed bodies joined to the
(small) list of chosen pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = ["shop_id", "batch_date"]
RECORD_FIELDS = ["client", "purchase_date", "product", "price"]
RECORD_COLUMNS = DAY + RECORD_FIELDS

# The sale record as read from JSON: non-integer prices read as NULL.
SALE_ARRAY = "array<struct<client:string,purchase_date:string,product:string,price:int>>"
SALE_ENVELOPE = f"struct<data:{SALE_ARRAY}>"


def parse_sales(text: Column, envelope: bool = False) -> Column:
    """Sale records of a JSON array (or of an object's ``data`` array) with the codegen'd JSON reader.

    Missing fields give NULL and extra keys are ignored; an array holding a
    non-object element parses to NULL as a whole (callers treat that as a bad
    shape or bad records).
    """
    if envelope:
        return F.from_json(text, SALE_ENVELOPE)["data"]
    return F.from_json(text, SALE_ARRAY)


def is_one_json_value(text: Column) -> Column:
    """Whether the text holds one JSON value and nothing else.

    The JSON functions stop after the first value, so text behind it is looked for separately.
    """
    return F.coalesce((F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
                      & (F.size(F.json_object_keys(F.concat(F.lit('{"p":'), text, F.lit("}")))) == 1), F.lit(False))


def _no_content(value: Column) -> Column:
    """Whether a JSON scalar's text is false or a zero."""
    return F.coalesce((value == "false") | (value.try_cast("double") == 0), F.lit(False))


def classify_pages(pages: DataFrame) -> DataFrame:
    """One row per distinct response with ``kind`` and the parsed ``records``.

    ``kind`` is ``end``, ``records``, ``status``, ``json`` or ``shape``.
    Identical captured copies (same ``response_id``) count once. Shapes are
    told apart with the cheap JSON functions (array length, object keys, the
    ``data`` member), and records are read by the JSON reader.
    """
    body, arr_len, keys, data, data_len = map(F.col, ["body", "_len", "_keys", "_data", "_data_len"])
    # Each of these is asked for several times below; as columns they are read from the text once.
    read = (pages.dropDuplicates([*DAY, "page", "response_id"])
            .select(*DAY, "page", "status", "response_id", "fetched_at", "body",
                    F.json_array_length("body").alias("_len"), F.json_object_keys("body").alias("_keys"),
                    F.get_json_object("body", "$.data").alias("_data")))
    recs = F.when(arr_len.isNotNull(), parse_sales(body)).otherwise(parse_sales(body, envelope=True))
    parsed = read.select("*", F.json_array_length("_data").alias("_data_len"), recs.alias("_recs"))
    has_data = F.array_contains(keys, "data")
    # A text such as "[]" reads like an array; only these rare answers need the full parser.
    quoted = F.expr("schema_of_variant(try_variant_get(try_parse_json(body), '$.data', 'variant'))") == "STRING"
    kind = (F.when(F.col("status").isin(204, 404), "end")
            .when(F.col("status") != 200, "status")
            .when(~is_one_json_value(body), "json")
            .when(arr_len.isNotNull(),
                  F.when(arr_len == 0, "end").when(F.col("_recs").isNull(), "shape").otherwise("records"))
            .when(keys.isNotNull(),
                  F.when(F.size(keys) == 0, "end")
                  .when(~has_data, "shape")
                  .when(data.isNull(), "end")
                  .when(data == "", "end")
                  .when((data_len == 0) | (F.size(F.json_object_keys(data)) == 0) | _no_content(data),
                        F.when(quoted, "shape").otherwise("end"))
                  .when(data_len.isNull() | F.get_json_object(body, "$.data[0]").isNull(), "shape")
                  .when(F.col("_recs").isNull(), "shape").otherwise("records"))
            .when(F.trim(body).isin("null", '""') | _no_content(F.trim(body)), "end")
            .otherwise("shape"))
    return (parsed.select(*DAY, "page", "status", "response_id", "fetched_at", kind.alias("kind"), "_recs")
            .select(*DAY, "page", "status", "response_id", "fetched_at", "kind",
                    F.when(F.col("kind") == "records", F.col("_recs")).alias("records")))


def page_sales(classified: DataFrame) -> DataFrame:
    """One row per sale of every page that holds sales: its day, ``page``, ``pos`` and the sale's fields.

    An inner explode would first filter on the parsed records, and so judge and parse every page twice.
    """
    return (classified.select(*DAY, "page", F.posexplode_outer("records").alias("pos", "r"))
            .where(F.col("pos").isNotNull())
            .select(*DAY, "page", "pos", *[F.col("r")[f].alias(f) for f in RECORD_FIELDS]))


def _bad_dates(records: Column, batch_date: Column) -> Column:
    return F.size(F.filter(records, lambda r: r["purchase_date"].isNull()
                           | (r["purchase_date"] != batch_date)))


def latest_responses(classified: DataFrame) -> DataFrame:
    """One small row (no body) per page: the latest capture if different responses share the page."""
    small = classified.where(F.col("page") >= 1).select(
        *DAY, "page", "kind", "response_id", "fetched_at",
        F.coalesce(F.size("records"), F.lit(0)).alias("n"),
        F.coalesce(_bad_dates(F.col("records"), F.col("batch_date")), F.lit(0)).alias("n_bad"))
    return (small.groupBy(*DAY, "page")
            .agg(F.max_by(F.struct("kind", "response_id", "n", "n_bad"),
                          F.struct("fetched_at", "response_id")).alias("w"))
            .select(*DAY, "page", "w.*"))


def day_verdicts(latest: DataFrame) -> DataFrame:
    """Per-day verdicts over the latest responses, which are read several times here.

    One row per day with ``passed``, ``reason``, ``page`` (the failing page), ``bad_records``,
    ``end_page`` and ``records`` (record count of a passing day). Every step is an aggregation or a
    join keyed by (day, page) or by day, with map-side partial aggregation, so a day with very many
    pages is not sorted by a single task.
    """
    ends = (latest.where(F.col("kind") != "records").groupBy(*DAY)
            .agg(F.min(F.struct("page", "kind")).alias("s"))
            .select(*DAY, F.col("s.page").alias("_stop"), F.col("s.kind").alias("_stop_kind")))
    # The first page never captured: 1 when page 1 is missing, else the smallest
    # p + 1 that is missing for a captured page p (the end of the first run).
    present = latest.select(*DAY, "page")
    after = (present.select(*DAY, (F.col("page") + 1).alias("page"))
             .join(present, [*DAY, "page"], "left_anti"))
    first_missing = (present.groupBy(*DAY).agg(F.min("page").alias("_low"))
                     .where(F.col("_low") > 1).select(*DAY, F.lit(1).alias("page")))
    gaps = after.unionByName(first_missing).groupBy(*DAY).agg(F.min("page").alias("_gap"))
    sums = (latest.join(ends.select(*DAY, "_stop"), DAY).where(F.col("page") < F.col("_stop"))
            .groupBy(*DAY).agg(F.sum("n_bad").alias("_bad"), F.sum("n").alias("_n")))
    per_day = gaps.join(ends, DAY, "left").join(sums, DAY, "left")
    gap = F.col("_gap")
    stop = F.col("_stop")
    missing = stop.isNull() | (gap < stop)
    reason = (F.when(missing, "missing_page")
              .when(F.col("_stop_kind") != "end", F.col("_stop_kind"))
              .when(F.coalesce(F.col("_bad"), F.lit(0)) > 0, "date"))
    return per_day.select(
        *DAY,
        reason.isNull().alias("passed"),
        reason.alias("reason"),
        F.when(missing, gap).when(F.col("_stop_kind") != "end", stop).cast("int").alias("page"),
        F.when(reason == "date", F.col("_bad")).cast("bigint").alias("bad_records"),
        F.when(reason.isNull(), stop).cast("int").alias("end_page"),
        F.when(reason.isNull(), F.coalesce(F.col("_n"), F.lit(0))).cast("bigint").alias("records"),
    )


def chosen_pages(latest: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The ``response_id`` of every page of passing days that holds sales and comes before the day's end."""
    passing = verdicts.where("passed").select(*DAY, "end_page")
    return (latest.where(F.col("kind") == "records").join(passing, DAY)
            .where(F.col("page") < F.col("end_page")).select("response_id", *DAY, "page"))


def day_records(classified: DataFrame, chosen: DataFrame) -> DataFrame:
    """Records of the chosen pages, with ``page`` and ``pos`` (position in the page)."""
    return page_sales(classified.join(chosen, ["response_id", *DAY, "page"], "left_semi"))


def ingest(pages: DataFrame, days: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Verdicts and records (with page and position) for the requested days (default all)."""
    if days is not None:
        pages = pages.join(days.select(*DAY).distinct(), DAY, "left_semi")
    classified = classify_pages(pages)
    latest = latest_responses(classified)
    verdicts = day_verdicts(latest)
    return verdicts, day_records(classified, chosen_pages(latest, verdicts))
