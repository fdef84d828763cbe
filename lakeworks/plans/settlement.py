"""Match payments that name no rental with the rentals that nobody has paid for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.plans.rentals import Rentals


def _moments(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Unpaid rentals (change 1) and payments without a rental (change -1) in one frame."""
    unpaid = rental.join(payment.select("rental_id"), "rental_id", "left_anti")
    loose = payment.where(F.col("rental_id").isNull())
    date = lambda name: F.col(name).cast("timestamp_ntz").alias("at")
    none = lambda type_: F.lit(None).cast(type_)
    return unpaid.select("customer_id", date("rental_date"), F.lit(1).alias("change"), F.col("rental_id").alias("id"),
                         none("decimal(5,2)").alias("amount")).unionByName(
        loose.select("customer_id", date("payment_date"), F.lit(-1).alias("change"), F.col("payment_id").alias("id"), "amount"))


def payment_rental_matching(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Settle each customer's loose payments, oldest first, against their earliest unpaid rental of that moment.

    As the earliest open rental always goes first, a customer's n-th payment that finds one settles
    their n-th unpaid rental, so both sides only have to be numbered. A payment finds none when
    payments outnumber rentals more than at any time before. These counts are taken within
    each day and then carried over the days' totals, so a busy customer is spread over as many
    groups as they have days. Ties go by id, and a rental comes before a payment of the same moment.

    One row per loose payment and per rental left unpaid; ``status`` is 'settled', 'open payment' or
    'unpaid rental'. Amounts are not compared.
    """
    day = Window.partitionBy("customer_id", "day").orderBy("at", F.col("change").desc(), "id")
    paid = (F.col("change") < 0).cast("long")
    moments = (_moments(rental, payment).withColumn("day", F.to_date("at"))
               .withColumn("payments", F.sum(paid).over(day)).withColumn("rentals", F.sum(1 - paid).over(day))
               .withColumn("balance", F.col("rentals") - F.col("payments"))
               .withColumn("low", F.min("balance").over(day))
               .withColumn("low_before", F.min("balance").over(day.rowsBetween(Window.unboundedPreceding, -1))))
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0))
    days = (moments.groupBy("customer_id", "day").agg(
                F.min("balance").alias("low"), F.max("payments").alias("payments"), F.max("rentals").alias("rentals"))
            .withColumn("paid_earlier", earlier("payments")).withColumn("rented_earlier", earlier("rentals"))
            .withColumn("start", F.col("rented_earlier") - F.col("paid_earlier"))
            .withColumn("low_earlier", F.least(F.lit(0), F.min(F.col("start") + F.col("low")).over(before)))
            .select("customer_id", "day", "start", "low_earlier", "paid_earlier", "rented_earlier"))
    # The lowest balance so far, below zero, is the number of payments that have found no rental.
    lowest = lambda name: F.least("low_earlier", F.col("start") + F.col(name))
    is_open = F.col("start") + F.col("balance") < lowest("low_before")
    number = (F.when(F.col("change") > 0, F.col("rented_earlier") + F.col("rentals"))
              .when(is_open, lowest("low")).otherwise(F.col("paid_earlier") + F.col("payments") + lowest("low")))
    numbered = moments.join(days, ["customer_id", "day"]).withColumn("number", number)
    of = lambda change, name: F.max(F.when(F.col("change") == change, F.col(name)))
    pairs = numbered.groupBy("customer_id", "number").agg(
        of(-1, "id").alias("payment_id"), of(1, "id").alias("rental_id"), of(-1, "amount").alias("amount"))
    return pairs.select("customer_id", "payment_id", "rental_id", "amount",
                        F.when(F.col("payment_id").isNull(), "unpaid rental").when(F.col("rental_id").isNull(), "open payment")
                        .otherwise("settled").alias("status"))


def payment_rental_matching_job(spark: SparkSession, root: str) -> DataFrame:
    tables = Rentals(spark, root)
    return payment_rental_matching(tables.rental, tables.payment)
