"""Rental analytics over the film-rental schema.

Facts (rentals, payments) are reduced to per-film or per-rental aggregates
before they meet the bridge tables, so a film with many copies, or a busy actor,
never multiplies raw fact rows through a join. Dimensions (film, category,
actor) are left to adaptive execution, which broadcasts them when their runtime
size is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.operators.relational import rows_at_max, top_k_per_group
from lakeworks.session import load_table

RENTAL_TABLES = ["film", "category", "film_category", "actor", "film_actor", "inventory",
                 "rental", "payment"]
DEFAULT_AS_OF = "2022-10-01 00:00:00"


class Rentals:
    """The rental tables of one folder, loaded lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RENTAL_TABLES:
            return load_table(self.spark, self.root, name)
        raise AttributeError(name)


# ------------------------------------------------------ shared reductions

def rentals_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Number of rentals of each film's copies (films with rentals only)."""
    per_copy = rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id").agg(F.sum("n").alias("rentals")))


def payments_per_rental(payment: DataFrame) -> DataFrame:
    """Total amount and number of payments per non-NULL rental_id."""
    return (payment.where(F.col("rental_id").isNotNull())
            .groupBy("rental_id")
            .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("payments")))


def revenue_per_film(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payment total per film, through the payment's rental and that rental's copy."""
    per_rental = payments_per_rental(payment)
    return (per_rental.join(rental.select("rental_id", "inventory_id"), "rental_id")
            .join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .groupBy("film_id").agg(F.sum("amount").alias("amount")))


def film_category_names(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """(film_id, category name) for every bridge row whose category exists."""
    return (film_category.select("film_id", "category_id")
            .join(category.select("category_id", F.col("name")), "category_id")
            .select("film_id", "name"))


# -------------------------------------------------------- category counts

def films_per_category(film: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Bridge rows of existing films per category name, largest first."""
    links = film_category.join(film.select("film_id"), "film_id", "left_semi")
    return (film_category_names(links, category)
            .groupBy("name").agg(F.count(F.lit(1)).alias("film_count"))
            .orderBy(F.col("film_count").desc()))


def film_links_per_category(film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Bridge rows per category name without checking that films exist; ties by name."""
    links = film_category.where(F.col("film_id").isNotNull())
    return (film_category_names(links, category)
            .groupBy(F.col("name").alias("category"))
            .agg(F.count("film_id").alias("films_cnt"))
            .orderBy(F.col("films_cnt").desc(), F.col("category").asc()))


# ------------------------------------------------------------ actors

def actor_rentals(actor: DataFrame, film_actor: DataFrame, inventory: DataFrame,
                  rental: DataFrame) -> DataFrame:
    """Rental chains per existing actor: (actor_id, first_name, last_name, rentals)."""
    per_film = rentals_per_film(rental, inventory)
    per_actor = (film_actor.select("actor_id", "film_id").join(per_film, "film_id")
                 .groupBy("actor_id").agg(F.sum("rentals").alias("rentals")))
    return per_actor.join(actor.select("actor_id", "first_name", "last_name"), "actor_id")


def top_actor_names_by_rentals(actor, film_actor, inventory, rental, k: int = 10) -> DataFrame:
    """The ``k`` actor names with most rentals; namesakes merge, ties by name."""
    return (actor_rentals(actor, film_actor, inventory, rental)
            .groupBy("first_name", "last_name")
            .agg(F.sum("rentals").cast("bigint").alias("rental_count"))
            .orderBy(F.col("rental_count").desc(), "first_name", "last_name")
            .limit(k))


def top_actors_by_rentals(actor, film_actor, inventory, rental, k: int = 10) -> DataFrame:
    """The ``k`` actors (by id) with most rentals; ties by actor id."""
    return (actor_rentals(actor, film_actor, inventory, rental)
            .select("actor_id", "first_name", "last_name",
                    F.col("rentals").cast("bigint").alias("rentals_cnt"))
            .orderBy(F.col("rentals_cnt").desc(), "actor_id")
            .limit(k))


def actor_appearances_per_category(actor, film_actor, film_category, category) -> DataFrame:
    """Films per (actor, category name); a film in two categories counts in both."""
    links = film_category_names(film_category, category)
    per_film_actor = film_actor.select("actor_id", "film_id").join(
        actor.select("actor_id"), "actor_id", "left_semi")
    counts = (per_film_actor.join(links, "film_id")
              .groupBy("actor_id", F.col("name").alias("category"))
              .agg(F.count(F.lit(1)).alias("appearances")))
    return counts.join(actor.select("actor_id", "first_name", "last_name"), "actor_id").select(
        "actor_id", "first_name", "last_name", "category", "appearances")


def top_actors_per_category(actor, film_actor, film_category, category, k: int = 3) -> DataFrame:
    """The ``k`` actors with most appearances in every category; ties by actor id."""
    ranked = top_k_per_group(actor_appearances_per_category(actor, film_actor, film_category, category),
                             ["category"], [F.col("appearances").desc(), F.col("actor_id").asc()], k)
    return ranked.select("category", "rank", "actor_id", "first_name", "last_name", "appearances")


def top_actor_names_in_category(actor, film_actor, film_category, category,
                                name: str = "Children", k: int = 3) -> DataFrame:
    """Top ``k`` actor names by films in the one category called ``name`` (exact match).

    The category id comes from a scalar subquery: no such category gives no
    rows and several categories of that name fail the query.
    """
    category_id = category.where(F.col("name") == F.lit(name)).select("category_id").scalar()
    films = film_category.where(F.col("category_id") == category_id).select("film_id")
    return (film_actor.select("actor_id", "film_id").join(films, "film_id")
            .join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
            .groupBy("first_name", "last_name").agg(F.count(F.lit(1)).alias("film_count"))
            .orderBy(F.col("film_count").desc(), "first_name", "last_name")
            .limit(k))


def top_actors_in_category(actor, film_actor, film_category, category,
                           name: str = "Children", k: int = 3) -> DataFrame:
    """Top ``k`` actors (by id) by films in categories named ``name``; ties by actor id."""
    kept = film_category.join(category.where(F.col("name") == F.lit(name)).select("category_id"),
                              "category_id").select("film_id")
    return (film_actor.select("actor_id", "film_id").join(kept, "film_id")
            .groupBy("actor_id").agg(F.count("film_id").alias("appearances_cnt"))
            .join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
            .select("actor_id", "first_name", "last_name", "appearances_cnt")
            .orderBy(F.col("appearances_cnt").desc(), "actor_id")
            .limit(k))


# ------------------------------------------------------------ revenue

def category_revenue(payment, rental, inventory, film_category, category,
                     film: DataFrame | None = None) -> DataFrame:
    """Exact payment total per category name; with ``film`` only existing films count."""
    per_film = revenue_per_film(payment, rental, inventory)
    if film is not None:
        per_film = per_film.join(film.select("film_id"), "film_id", "left_semi")
    return (per_film.join(film_category_names(film_category, category), "film_id")
            .groupBy("name").agg(F.sum("amount").cast("decimal(15,2)").alias("amount")))


def top_revenue_categories(category, film_category, film, inventory, rental, payment) -> DataFrame:
    """Every category name tied for the highest unrounded payment total.

    The totals have one row per category name, bounded by the fixed category
    table, so the maximum is taken over them in one pass.
    """
    return rows_at_max(category_revenue(payment, rental, inventory, film_category, category, film),
                       "amount", bounded=True)


def top_revenue_category(payment, rental, inventory, film_category, category) -> DataFrame:
    """The single category with the highest rounded total; ties by name; films not checked."""
    totals = category_revenue(payment, rental, inventory, film_category, category)
    return (totals.select(F.col("name").alias("category"),
                          F.round("amount", 2).cast("decimal(15,2)").alias("total_amount"))
            .orderBy(F.col("total_amount").desc(), F.col("category").asc())
            .limit(1))


def category_revenue_by_month(payment, rental, inventory, film_category, category) -> DataFrame:
    """Payment revenue and count per category name and payment month ('yyyy-MM')."""
    attributed = (payment.where(F.col("rental_id").isNotNull())
                  .join(rental.select("rental_id", "inventory_id"), "rental_id")
                  .join(inventory.select("inventory_id", "film_id"), "inventory_id")
                  .groupBy("film_id", F.date_format("payment_date", "yyyy-MM").alias("month"))
                  .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n")))
    return (attributed.join(film_category_names(film_category, category), "film_id")
            .groupBy(F.col("name").alias("category"), "month")
            .agg(F.sum("amount").cast("decimal(15,2)").alias("revenue"),
                 F.sum("n").cast("bigint").alias("payments")))


def store_daily_rentals(rental, inventory, payment) -> DataFrame:
    """Rentals and payment revenue per store and rental day."""
    paid = payments_per_rental(payment).select("rental_id", "amount")
    return (rental.select("rental_id", "inventory_id", F.to_date("rental_date").alias("day"))
            .join(inventory.select("inventory_id", "store_id"), "inventory_id")
            .join(paid, "rental_id", "left")
            .groupBy("store_id", "day")
            .agg(F.count(F.lit(1)).alias("rentals"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(15,2)").alias("revenue")))


def store_monthly_revenue(payment, rental, inventory) -> DataFrame:
    """Payments and their revenue per store of the rented copy and month of payment."""
    return (payment.select("rental_id", "amount", F.date_format("payment_date", "yyyy-MM").alias("month"))
            .join(rental.select("rental_id", "inventory_id"), "rental_id")
            .join(inventory.select("inventory_id", "store_id"), "inventory_id")
            .groupBy("store_id", "month")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(15,2)").alias("revenue")))


def film_rental_counts(film, inventory, rental, payment) -> DataFrame:
    """Rentals and payment revenue of every film, zero for films never rented."""
    return (film.select("film_id", "title")
            .join(rentals_per_film(rental, inventory), "film_id", "left")
            .join(revenue_per_film(payment, rental, inventory), "film_id", "left")
            .select("film_id", "title",
                    F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
                    F.coalesce("amount", F.lit(0)).cast("decimal(15,2)").alias("revenue")))


def customer_rental_summary(rental, payment) -> DataFrame:
    """Per customer of rental or payment: rentals, first and last rental time, total paid."""
    r = rental.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.min("rental_date").alias("first_rental_at"),
        F.max("rental_date").alias("last_rental_at"))
    p = payment.groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    return r.join(p, "customer_id", "full").select(
        "customer_id", F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        "first_rental_at", "last_rental_at",
        F.coalesce("paid", F.lit(0)).cast("decimal(15,2)").alias("paid"))


# ------------------------------------------------------------ inventory

def unstocked_titles(film, inventory) -> DataFrame:
    """Titles of films with no inventory copy; repeated titles kept, no order."""
    return film.join(inventory.select("film_id"), "film_id", "left_anti").select("title")


def unstocked_films(film, inventory) -> DataFrame:
    """Id and title of every film with no inventory copy, ordered by id."""
    return (film.select("film_id", "title")
            .join(inventory.select("film_id").distinct(), "film_id", "left_anti")
            .orderBy("film_id"))


def films_never_rented(film, inventory, rental) -> DataFrame:
    """Stocked films none of whose copies was ever rented, with their number of copies."""
    copies = inventory.select("inventory_id", "film_id")
    rented = copies.join(rental.select("inventory_id"), "inventory_id", "left_semi").select("film_id")
    per_film = copies.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    return (film.select("film_id", "title").join(per_film, "film_id")
            .join(rented, "film_id", "left_anti"))


def store_category_stock(inventory, film_category, category) -> DataFrame:
    """Copies and distinct films per store and category name."""
    names = film_category_names(film_category, category).distinct()
    per_film = (inventory.groupBy("store_id", "film_id").agg(F.count(F.lit(1)).alias("n"))
                .join(names, "film_id"))
    return (per_film.groupBy("store_id", F.col("name").alias("category"))
            .agg(F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("films")))


def top_films_per_category(film, film_category, category, inventory, rental, k: int = 3) -> DataFrame:
    """The ``k`` most rented films of every category name; ties by film id."""
    films = (film_category_names(film_category, category).distinct()
             .join(film.select("film_id", "title"), "film_id"))
    counted = (films.join(rentals_per_film(rental, inventory), "film_id", "left")
               .select(F.col("name").alias("category"), "film_id", "title",
                       F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals")))
    ranked = top_k_per_group(counted, ["category"], [F.col("rentals").desc(), F.col("film_id").asc()], k)
    return ranked.select("category", "rank", "film_id", "title", "rentals")


# -------------------------------------------------------- data quality

def rentals_without_payment(rental, payment) -> DataFrame:
    """Rentals that no payment names."""
    paid = payment.where(F.col("rental_id").isNotNull()).select("rental_id")
    return (rental.join(paid, "rental_id", "left_anti")
            .select("rental_id", "rental_date", "customer_id", "staff_id"))


def rental_time_anomalies(rental, payment) -> DataFrame:
    """Returns before rentals and payments before their rental."""
    early_return = (rental.where(F.col("return_date") < F.col("rental_date"))
                    .select(F.lit("return_before_rental").alias("kind"), F.col("rental_id").alias("id"),
                            "rental_id", F.col("rental_date").alias("at"),
                            F.col("return_date").alias("other_at")))
    early_payment = (payment.select("payment_id", "rental_id", "payment_date")
                     .join(rental.select("rental_id", "rental_date"), "rental_id")
                     .where(F.col("payment_date") < F.col("rental_date"))
                     .select(F.lit("payment_before_rental").alias("kind"), F.col("payment_id").alias("id"),
                             "rental_id", F.col("rental_date").alias("at"),
                             F.col("payment_date").alias("other_at")))
    return early_return.unionByName(early_payment)


def overdue_rentals(rental, inventory, film, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rentals returned after, or still out beyond, their film's rental duration at ``as_of``."""
    cutoff = F.to_timestamp_ntz(F.lit(as_of))
    joined = (rental.select("rental_id", "inventory_id", "rental_date", "return_date")
              .join(inventory.select("inventory_id", "film_id"), "inventory_id")
              .join(film.select("film_id", "rental_duration"), "film_id"))
    due = F.expr("timestampadd(DAY, rental_duration, rental_date)")
    end = F.coalesce(F.col("return_date"), cutoff)
    return (joined.select("rental_id", "film_id", due.alias("due_at"), end.alias("_end"),
                          F.col("return_date").isNotNull().alias("returned"))
            .where(F.col("_end") > F.col("due_at"))
            .select("rental_id", "film_id", "due_at", "returned",
                    F.datediff(F.to_date("_end"), F.to_date("due_at")).alias("days_late")))


def rental_table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every rental table, one row each."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def rental_duration_quantiles(rental, inventory, film_category, category,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile rental duration in hours per category.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group
    (partial on the map side, merged after the shuffle) and returns values that
    occur in the data; rank error is at most 1/accuracy of the group size.
    """
    hours = F.expr("timestampdiff(MICROSECOND, rental_date, return_date)") / F.lit(3_600_000_000.0)
    done = (rental.where(F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("rental_date")))
            .select("inventory_id", hours.alias("hours"))
            .join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(film_category_names(film_category, category), "film_id"))
    return done.groupBy(F.col("name").alias("category")).agg(
        F.count(F.lit(1)).alias("rentals"),
        F.percentile_approx("hours", 0.5, accuracy).alias("median_hours"),
        F.percentile_approx("hours", 0.9, accuracy).alias("p90_hours"))


# ----------------------------------------------------------------- jobs

def _job(fn, *names, **kw):
    def run(spark: SparkSession, root: str) -> DataFrame:
        t = Rentals(spark, root)
        return fn(*[getattr(t, n) for n in names], **kw)
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"Run ``{fn.__name__}`` over the rental tables stored in ``root``."
    return run


films_per_category_job = _job(films_per_category, "film", "film_category", "category")
film_links_per_category_job = _job(film_links_per_category, "film_category", "category")
top_actor_names_by_rentals_job = _job(top_actor_names_by_rentals, "actor", "film_actor", "inventory", "rental")
top_actors_by_rentals_job = _job(top_actors_by_rentals, "actor", "film_actor", "inventory", "rental")
top_revenue_categories_job = _job(top_revenue_categories, "category", "film_category", "film", "inventory",
                                  "rental", "payment")
top_revenue_category_job = _job(top_revenue_category, "payment", "rental", "inventory", "film_category",
                                "category")
unstocked_titles_job = _job(unstocked_titles, "film", "inventory")
unstocked_films_job = _job(unstocked_films, "film", "inventory")
top_actor_names_in_category_job = _job(top_actor_names_in_category, "actor", "film_actor", "film_category",
                                       "category")
top_actors_in_category_job = _job(top_actors_in_category, "actor", "film_actor", "film_category", "category")
actor_appearances_per_category_job = _job(actor_appearances_per_category, "actor", "film_actor",
                                          "film_category", "category")
top_actors_per_category_job = _job(top_actors_per_category, "actor", "film_actor", "film_category", "category")
category_revenue_by_month_job = _job(category_revenue_by_month, "payment", "rental", "inventory",
                                     "film_category", "category")
store_daily_rentals_job = _job(store_daily_rentals, "rental", "inventory", "payment")
film_rental_counts_job = _job(film_rental_counts, "film", "inventory", "rental", "payment")
customer_rental_summary_job = _job(customer_rental_summary, "rental", "payment")
films_never_rented_job = _job(films_never_rented, "film", "inventory", "rental")
store_category_stock_job = _job(store_category_stock, "inventory", "film_category", "category")
top_films_per_category_job = _job(top_films_per_category, "film", "film_category", "category", "inventory",
                                  "rental")
rentals_without_payment_job = _job(rentals_without_payment, "rental", "payment")
rental_time_anomalies_job = _job(rental_time_anomalies, "rental", "payment")
overdue_rentals_job = _job(overdue_rentals, "rental", "inventory", "film")
approx_rental_duration_quantiles_job = _job(rental_duration_quantiles, "rental", "inventory", "film_category",
                                            "category")


def rental_table_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each of the eight rental tables stored in ``root``."""
    return rental_table_counts({n: load_table(spark, root, n) for n in RENTAL_TABLES})


def store_monthly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return store_monthly_revenue(*[load_table(spark, root, t) for t in ("payment", "rental", "inventory")])


# ------------------------------------------------------------- peak demand

def film_peak_rentals(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per store and stocked film: its copies, the most rentals out at one moment, and when that was first so.

    A rental is out from its start up to, not including, its return. Starts and returns are netted per
    moment and added up within each day; the days' sums then tell how many were out when a day
    began. So the rentals of a busy film are spread over as many groups as it has days.
    """
    film = ["store_id", "film_id"]
    out = rental.where(F.col("return_date").isNull() | (F.col("return_date") > F.col("rental_date"))).join(
        inventory.select("inventory_id", *film), "inventory_id")
    moment = lambda at, change: F.struct(F.col(at).cast("timestamp_ntz").alias("at"), F.lit(change).alias("change"))
    moments = (out.select(*film, F.inline(F.array(moment("rental_date", 1), moment("return_date", -1))))
               .where("at IS NOT NULL").groupBy(*film, "at").agg(F.sum("change").alias("change"))
               .withColumn("day", F.to_date("at")))
    within = Window.partitionBy(*film, "day").orderBy("at")
    early = F.timestamp_diff("MICROSECOND", F.col("at"), F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")))
    days = (moments.withColumn("out", F.sum("change").over(within)).groupBy(*film, "day")
            .agg(F.sum("change").alias("change"), F.max("out").alias("most"), F.max_by("at", F.struct("out", early)).alias("at")))
    earlier = Window.partitionBy(*film).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    peaks = (days.withColumn("out", F.col("most") + F.coalesce(F.sum("change").over(earlier), F.lit(0)))
             .groupBy(*film).agg(F.max("out").alias("peak_out"), F.max_by("at", F.struct("out", F.datediff(
                 F.lit("1970-01-01"), "day"))).alias("peak_at")))
    copies = inventory.groupBy(*film).agg(F.count(F.lit(1)).alias("copies"))
    return copies.join(peaks, film, "left").select(
        *film, "copies", F.coalesce("peak_out", F.lit(0)).cast("bigint").alias("peak_out"), "peak_at")


def film_peak_rentals_job(spark: SparkSession, root: str) -> DataFrame:
    r = Rentals(spark, root)
    return film_peak_rentals(r.inventory, r.rental)
