"""TV purchase propensity for enriched customers.

At a cutoff day ``t`` a customer is described by its age at ``t``, its state
and its purchases up to ``t`` (count, TV purchases, spend, days since the
last purchase); the label is whether it buys a TV in the ten days after ``t``.
Earlier cutoffs, spaced ten days apart, give the training rows; the newest
labelled cutoff is held out to measure the model (area under the ROC curve),
and every customer is scored at the last sales day for the next ten days.

Sales are reduced to one row per (client, day) first; each such row is then
spread over the few cutoffs it belongs to (a bounded explode against a list of
cutoff dates derived from the sales' own date range), so no step joins sales
to cutoffs or customers to cutoffs by a cross product. The model is Spark
ML's logistic regression, trained across the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.plans import retail

HORIZON_DAYS = 10
FEATURES = ["age", "purchases", "tv_purchases", "spend", "days_since_last"]


def cutoff_days(first: dt.date, last: dt.date, horizon: int = HORIZON_DAYS, warmup: int = 20) -> list[dt.date]:
    """Cutoffs ``warmup`` days after the first sale, every ``horizon`` days, then the last day."""
    days, t = [], first + dt.timedelta(days=warmup)
    while t + dt.timedelta(days=horizon) <= last:
        days.append(t)
        t += dt.timedelta(days=horizon)
    return days + [last]


def customer_base(gold: DataFrame) -> DataFrame:
    """One row per enriched customer: its state and birth date (smallest when gold rows differ)."""
    return gold.groupBy("client_id").agg(F.min("state").alias("state"), F.min("birth_date").alias("birth_date"))


def window_features(sales: DataFrame, base: DataFrame, cutoffs: list[dt.date],
                    pattern: str = retail.TV_PATTERN, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Features and label of every customer at every cutoff."""
    cut = F.array(*[F.lit(c) for c in cutoffs])
    daily = sales.groupBy("client_id", "purchase_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.lower("product_name").contains(pattern), 1)).alias("tv"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("spent"))
    history = (daily.select("*", F.explode(F.filter(cut, lambda t: t >= F.col("purchase_date"))).alias("cutoff"))
               .groupBy("client_id", "cutoff")
               .agg(F.sum("n").alias("purchases"), F.sum("tv").alias("tv_purchases"),
                    F.sum("spent").alias("spend"), F.max("purchase_date").alias("last_day")))
    ahead = (daily.where(F.col("tv") > 0)
             .select("client_id", F.explode(F.filter(
                 cut, lambda t: (F.col("purchase_date") > t)
                 & (F.col("purchase_date") <= F.date_add(t, horizon)))).alias("cutoff"))
             .distinct().withColumn("label", F.lit(1.0)))
    grid = base.select("*", F.explode(cut).alias("cutoff"))
    return (grid.join(history, ["client_id", "cutoff"], "left").join(ahead, ["client_id", "cutoff"], "left")
            .select("client_id", "cutoff", F.coalesce("state", F.lit("unknown")).alias("state"),
                    (F.year("cutoff") - F.year("birth_date")).cast("double").alias("age"),
                    F.coalesce("purchases", F.lit(0)).cast("double").alias("purchases"),
                    F.coalesce("tv_purchases", F.lit(0)).cast("double").alias("tv_purchases"),
                    F.coalesce("spend", F.lit(0.0)).alias("spend"),
                    F.coalesce(F.datediff("cutoff", "last_day"), F.lit(365)).cast("double")
                    .alias("days_since_last"),
                    F.coalesce("label", F.lit(0.0)).alias("label")))


def _model() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="state", outputCol="state_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="state_idx", outputCol="state_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_f" for c in FEATURES] + ["age_known", "state_vec"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def _prepared(df: DataFrame) -> DataFrame:
    """Numeric model inputs; a customer without a birth date gets age 0 and ``age_known`` 0."""
    return df.select("*", F.col("age").isNotNull().cast("double").alias("age_known"),
                     *[F.coalesce(F.col(c), F.lit(0.0)).alias(f"{c}_f") for c in FEATURES])


def tv_buyer_propensity(sales: DataFrame, gold: DataFrame) -> DataFrame:
    """Per enriched customer: probability of a TV purchase in the ten days after the last sales day.

    Adds the held-out area under the ROC curve of the model as ``holdout_auc``.
    """
    first, last = sales.agg(F.min("purchase_date"), F.max("purchase_date")).first()
    if first is None:
        return sales.sparkSession.createDataFrame(
            [], "client_id bigint, state string, age double, tv_probability double, holdout_auc double")
    cutoffs = cutoff_days(first, last)
    rows = _prepared(window_features(sales, customer_base(gold), cutoffs)).cache()
    labelled = cutoffs[:-1]
    train = rows.where(F.col("cutoff").isin(labelled[:-1]) if len(labelled) > 1 else F.col("cutoff").isin(labelled))
    test = rows.where(F.col("cutoff") == (labelled[-1] if labelled else last))
    model = _model().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    final = _model().fit(rows.where(F.col("cutoff").isin(labelled)))
    scored = final.transform(rows.where(F.col("cutoff") == last))
    rows.unpersist()
    return scored.select("client_id", "state", "age",
                         vector_to_array("probability")[1].alias("tv_probability"),
                         F.lit(float(auc)).alias("holdout_auc"))


def tv_buyer_propensity_job(spark: SparkSession, root: str) -> DataFrame:
    return tv_buyer_propensity(retail.silver_sales_from(spark, root), retail.gold_from(spark, root))
