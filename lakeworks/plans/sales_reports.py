"""Reports over silver sales, silver customers and the gold table.

Sales are the one table that grows without bound, and one client holds about a
tenth of them. Every report therefore reduces sales to one row per client (and
the report's own keys) with a map-side partial aggregation before it meets the
customer or gold tables, so the join moves per-client totals, not raw sales, and
no join task receives the hot client's raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions import cleaning as C
from lakeworks.operators.relational import top_k_per_group
from lakeworks.plans import retail
from lakeworks.session import load_table, run_dir
from lakeworks.sources.sinks import write_parquet

RAW_COLUMNS = retail.SALES_RAW_COLUMNS + ["source_file"]


def _named_product(sales: DataFrame) -> DataFrame:
    """Sales with a usable product name, the product lower-cased."""
    return (sales.where(F.col("product_name").isNotNull() & (F.col("product_name") != ""))
            .withColumn("product", F.lower("product_name")))


def sales_daily_summary(sales: DataFrame) -> DataFrame:
    """Purchases, distinct buyers, revenue and unpriced purchases per purchase day."""
    per_client = sales.groupBy("purchase_date", "client_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("spent"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("unpriced"))
    return daily_summary_from_pairs(per_client)


def daily_summary_from_pairs(per_client: DataFrame) -> DataFrame:
    """Day totals from per (purchase_date, client_id) totals ``n``, ``spent`` and ``unpriced``."""
    return per_client.groupBy("purchase_date").agg(
        F.sum("n").cast("bigint").alias("purchases"),
        F.count(F.lit(1)).alias("buyers"),
        F.sum("spent").cast("decimal(20,2)").alias("revenue"),
        F.sum("unpriced").cast("bigint").alias("unpriced"))


def customer_purchase_summary(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buying client: purchases, first and last day, total spent, known customer or not."""
    per_client = sales.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
        F.sum("price").cast("decimal(20,2)").alias("spent"))
    known = customers.select("client_id", F.lit(True).alias("_known"))
    return (per_client.join(known, "client_id", "left")
            .select("client_id", "purchases", "first_purchase", "last_purchase", "spent",
                    F.coalesce("_known", F.lit(False)).alias("known")))


def unknown_buyers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Clients of silver sales with no silver customer row, with their purchase counts."""
    per_client = sales.groupBy("client_id").agg(F.count(F.lit(1)).alias("purchases"))
    return per_client.join(customers.select("client_id"), "client_id", "left_anti")


def top_products_per_state(sales: DataFrame, customers: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most bought products (lower-cased) per customer state; ties by product."""
    per_client = (_named_product(sales).groupBy("client_id", "product")
                  .agg(F.count(F.lit(1)).alias("n")))
    per_state = (per_client.join(customers.select("client_id", "state"), "client_id")
                 .groupBy("state", "product").agg(F.sum("n").cast("bigint").alias("purchases")))
    ranked = top_k_per_group(per_state, ["state"], [F.col("purchases").desc(), F.col("product").asc()], k)
    return ranked.select("state", "rank", "product", "purchases")


def distinct_buyers_per_state(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct buyers per customer state.

    Sales collapse to their distinct clients (a map-side partial aggregation),
    and each client has one state, so a plain count per state is exact; it is
    returned as ``buyers_estimate`` and is trivially within any error bound.
    """
    buyers = sales.select("client_id").distinct()
    return (buyers.join(customers.select("client_id", "state"), "client_id")
            .groupBy("state").agg(F.count(F.lit(1)).cast("double").alias("buyers_estimate")))


def buyer_age_bands_by_state(sales: DataFrame, gold: DataFrame) -> DataFrame:
    """Purchases per gold state and ten-year age band of the buyer at purchase."""
    per_client = sales.groupBy("client_id", F.year("purchase_date").alias("y")).agg(
        F.count(F.lit(1)).alias("n"))
    people = gold.where(F.col("birth_date").isNotNull()).select("client_id", "state", "birth_date")
    age = F.col("y") - F.year("birth_date")
    band = (F.floor(age / F.lit(10)) * 10).cast("int")
    return (per_client.join(people, "client_id")
            .groupBy("state", band.alias("age_band"))
            .agg(F.sum("n").cast("bigint").alias("purchases")))


def registration_cohort_purchases(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers, purchases and revenue per registration-month cohort and purchase month."""
    per_client = sales.groupBy("client_id", F.date_format("purchase_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("spent"))
    cohorts = (customers.where(F.col("registration_date").isNotNull())
               .select("client_id", F.date_format("registration_date", "yyyy-MM").alias("cohort")))
    return (per_client.join(cohorts, "client_id")
            .groupBy("cohort", "month")
            .agg(F.count(F.lit(1)).alias("buyers"), F.sum("n").cast("bigint").alias("purchases"),
                 F.sum("spent").cast("decimal(20,2)").alias("revenue")))


def sales_quarantine(raw_sales: DataFrame) -> DataFrame:
    """Raw rows silver cleaning drops, unchanged, with the reason they were dropped."""
    id_bad = C.clean_id("CustomerId").isNull()
    date_bad = C.clean_purchase_date("PurchaseDate").isNull()
    reason = (F.when(id_bad & date_bad, "both").when(id_bad, "client_id")
              .when(date_bad, "purchase_date"))
    return (raw_sales.select(*RAW_COLUMNS, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def sales_late_arrivals(raw_sales: DataFrame) -> DataFrame:
    """Kept sales rows landed in a file dated after their purchase day, per (landing, purchase) day."""
    kept = raw_sales.select(
        C.clean_id("CustomerId").alias("client_id"),
        C.clean_purchase_date("PurchaseDate").alias("purchase_date"),
        C.landing_date_from_path("source_file").alias("landing_date"),
    ).where(F.col("client_id").isNotNull() & F.col("purchase_date").isNotNull())
    return (kept.where(F.col("landing_date") > F.col("purchase_date"))
            .groupBy("landing_date", "purchase_date")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("landing_date", "purchase_date",
                    F.datediff("landing_date", "purchase_date").alias("days_late"), "rows"))


def raw_sales_repeats(raw_sales: DataFrame) -> DataFrame:
    """Raw lines delivered more than once (all five columns equal, NULL equal to NULL).

    Few lines repeat, so counting before the shuffle would only keep whole input splits in memory.
    """
    return (raw_sales.repartition(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def price_cleaning_audit(raw_sales: DataFrame) -> DataFrame:
    """Raw price texts of kept rows that clean to NULL or lose a sign or a comma."""
    kept = raw_sales.where(C.clean_id("CustomerId").isNotNull()
                           & C.clean_purchase_date("PurchaseDate").isNotNull()
                           & F.col("Price").isNotNull())
    per_text = kept.groupBy(F.col("Price").alias("raw_price")).agg(F.count(F.lit(1)).alias("rows"))
    price = C.clean_price("raw_price")
    issue = (F.when(price.isNull(), "unreadable").when(F.col("raw_price").contains("-"), "sign_dropped")
             .when(F.col("raw_price").contains(","), "comma_dropped"))
    return (per_text.select("raw_price", price.alias("price"), issue.alias("issue"), "rows")
            .where(F.col("issue").isNotNull()))


def price_quantiles_per_product(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile price per lower-cased product.

    ``percentile_approx`` merges bounded quantile summaries built on the map
    side; its rank error is at most n/accuracy and it returns prices that occur.
    """
    priced = _named_product(sales).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (priced.groupBy("product").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("product", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most purchased lower-cased products in one scan.

    Counting is a partial (map-side) aggregation followed by a top-k that never
    sorts the whole table, so the counts are exact and within any error bound.
    """
    return (_named_product(sales).groupBy("product").agg(F.count(F.lit(1)).alias("purchases_estimate"))
            .orderBy(F.col("purchases_estimate").desc(), F.col("product").asc())
            .limit(k))


def stratified_sample(rows: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept with probability ``fraction``, so every group of rows keeps about that share.

    ``rows`` comes straight from files: a row is drawn by a hash of the seed, its file's name and its
    place in the file. The same seed and files therefore give the same rows however the scan is
    split, repeated copies of a row are separate draws, and nothing is shuffled.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index")), F.lit(1_000_000))
    return rows.where(draw < round(fraction * 1_000_000))


def customer_segments(sales: DataFrame, reference_day=None) -> DataFrame:
    """Recency, frequency and monetary (RFM) segments of buying clients.

    Each measure is scored 1-5 against global quintile cut points. The cut
    points and the reference day come from one aggregate over the per-client
    totals (a single row of a dozen numbers, read on the driver), so scoring
    is a map-only step: no global sort and no single-task window.
    """
    per_client = sales.groupBy("client_id").agg(
        F.max("purchase_date").alias("last_purchase"), F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("monetary"))
    day_no = F.datediff("last_purchase", F.lit("1970-01-01"))
    qs = [0.2, 0.4, 0.6, 0.8]
    stats = per_client.agg(
        F.max(day_no).alias("last_day"),
        F.percentile_approx(day_no, qs, 1000).alias("day_cut"),
        F.percentile_approx("frequency", qs, 1000).alias("f_cut"),
        F.percentile_approx("monetary", qs, 1000).alias("m_cut")).first()
    if stats["last_day"] is None:
        return per_client.select("client_id", F.lit(None).cast("int").alias("recency_days"), "frequency",
                                 "monetary", *[F.lit(None).cast("int").alias(c)
                                               for c in ("r_score", "f_score", "m_score")],
                                 F.lit(None).cast("string").alias("segment"))
    ref_no = (reference_day - dt.date(1970, 1, 1)).days if reference_day else stats["last_day"]
    recency_cut = sorted(ref_no - d for d in stats["day_cut"])

    def score(col: str, cuts: list, lower_is_better: bool) -> F.Column:
        above = sum((F.col(col) > F.lit(c)).cast("int") for c in cuts)
        return (F.lit(5) - above) if lower_is_better else (above + F.lit(1))

    scored = per_client.withColumn("recency_days", F.lit(ref_no) - day_no).select(
        "client_id", "recency_days", "frequency", "monetary",
        score("recency_days", recency_cut, True).alias("r_score"),
        score("frequency", list(stats["f_cut"]), False).alias("f_score"),
        score("monetary", list(stats["m_cut"]), False).alias("m_score"))
    fm = (F.col("f_score") + F.col("m_score")) / 2
    segment = (F.when((F.col("r_score") >= 4) & (fm >= 4), "champions")
               .when((F.col("r_score") >= 3) & (fm >= 3), "loyal")
               .when((F.col("r_score") >= 4) & (fm < 3), "new_or_promising")
               .when((F.col("r_score") <= 2) & (fm >= 3), "at_risk")
               .when(F.col("r_score") <= 2, "lapsed")
               .otherwise("needs_attention"))
    return scored.withColumn("segment", segment)


# ----------------------------------------------------------------- jobs

def _sales(spark, root):
    return retail.silver_sales_from(spark, root)


def sales_daily_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_daily_summary(_sales(spark, root))


def customer_purchase_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_purchase_summary(_sales(spark, root), retail.silver_customers_from(spark, root))


def unknown_buyers_job(spark: SparkSession, root: str) -> DataFrame:
    return unknown_buyers(_sales(spark, root), retail.silver_customers_from(spark, root))


def top_products_per_state_job(spark: SparkSession, root: str) -> DataFrame:
    return top_products_per_state(_sales(spark, root), retail.silver_customers_from(spark, root))


def approx_distinct_buyers_per_state_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_buyers_per_state(_sales(spark, root), retail.silver_customers_from(spark, root))


def buyer_age_bands_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return buyer_age_bands_by_state(_sales(spark, root), retail.gold_from(spark, root))


def registration_cohort_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    return registration_cohort_purchases(_sales(spark, root), retail.silver_customers_from(spark, root))


def sales_quarantine_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the quarantined raw rows beside silver sales and return them."""
    out = out or run_dir(spark, "sales_quarantine")
    write_parquet(sales_quarantine(load_table(spark, root, "raw_sales")), out)
    return spark.read.parquet(out)


def sales_late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_late_arrivals(load_table(spark, root, "raw_sales"))


def raw_sales_repeats_job(spark: SparkSession, root: str) -> DataFrame:
    return raw_sales_repeats(load_table(spark, root, "raw_sales"))


def price_cleaning_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return price_cleaning_audit(load_table(spark, root, "raw_sales"))


def approx_price_quantiles_per_product_job(spark: SparkSession, root: str) -> DataFrame:
    return price_quantiles_per_product(_sales(spark, root))


def approx_top_products_job(spark: SparkSession, root: str) -> DataFrame:
    return top_products(_sales(spark, root))


def sales_stratified_sample_job(spark: SparkSession, root: str) -> DataFrame:
    return retail.sales_silver(stratified_sample(load_table(spark, root, "raw_sales")))


def customer_segments_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_segments(_sales(spark, root))


# ---------------------------------------------------------------- baskets

def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that one client bought on one day, and how much more often than chance.

    Equal baskets are counted before pairs are made of them. Every basket also holds the empty name,
    which no product has: its pairs count the baskets of each product, and all baskets.
    """
    product = F.lower("product_name")
    baskets = (sales.select("client_id", "purchase_date", product.alias("product")).where("product != ''")
               .groupBy("client_id", "purchase_date").agg(F.array_sort(F.collect_set("product")).alias("products"))
               .groupBy("products").agg(F.count(F.lit(1)).alias("baskets"))
               .select("baskets", F.concat(F.array(F.lit("")), "products").alias("names")))
    pairs = (baskets.select("baskets", "names", F.posexplode("names").alias("at", "product_a"))
             .select("baskets", "product_a", F.explode(F.slice("names", F.col("at") + 1, F.size("names"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("baskets").alias("baskets")))
    single = pairs.where("product_a = ''")
    total = single.where("product_b = ''").select("baskets").scalar()
    of = lambda side: single.select(F.col("product_b").alias(f"product_{side}"), F.col("baskets").alias(f"baskets_{side}"))
    return (pairs.where("product_a != '' AND product_a != product_b").join(of("a"), "product_a").join(of("b"), "product_b")
            .select("product_a", "product_b", "baskets", "baskets_a", "baskets_b",
                    (F.col("baskets").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b")))
                    .alias("lift")))


def products_bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together(retail.silver_sales_from(spark, root))
