"""Mix sources to target weights along a time-varying curriculum.

Every source has a weight schedule over training time from 0 to 1. Its integral sets
the source's share of all words; the share is met by reading the source's documents in
a fixed random order, several times if needed. A document is trained at the time when
the source's cumulative demand reaches the words before it, so inverting the demand
gives its position, and sorting by position gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.shared import WORD, saved, whole_text
from lakeworks.session import load_table

# Weight schedules as (time, weight) knots, joined by straight lines. They integrate to
# 5, 2 and 1: the largest sources fade out while the others grow.
CURRICULUM = (
    ((0.0, 6.0), (1.0, 4.0)),
    ((0.0, 1.0), (0.5, 2.0), (1.0, 3.0)),
    ((0.0, 0.5), (1.0, 1.5)),
)
MAX_REPEATS = 3


def schedule_area(knots: Sequence[tuple[float, float]]) -> float:
    """The integral of a piecewise linear weight schedule."""
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(knots, knots[1:]))


def _segments(knots: Sequence[tuple[float, float]]) -> Column:
    """The schedule's pieces, each with the share of the demand that lies before and up to it."""
    area, before, pieces = schedule_area(knots), 0.0, []
    for (t0, w0), (t1, w1) in zip(knots, knots[1:]):
        upto = before + (t1 - t0) * (w0 + w1) / 2 / area
        pieces.append(F.struct(*[F.lit(float(v)).alias(n) for n, v in {
            "start": t0, "weight": w0 / area, "slope": (w1 - w0) / (t1 - t0) / area,
            "before": before, "upto": upto}.items()]))
        before = upto
    return F.array(*pieces)


def position_at(demand: Column, segments: Column) -> Column:
    """The training time at which the given share of a source's demand is reached."""
    piece = F.coalesce(F.try_element_at(F.filter(segments, lambda s: demand < s.upto), F.lit(1)),
                       F.element_at(segments, -1))
    rest = demand - piece.before
    root = F.sqrt(F.greatest(F.lit(0.0), piece.weight * piece.weight + 2 * piece.slope * rest))
    return piece.start + F.when(rest <= 0, F.lit(0.0)).otherwise(2 * rest / (piece.weight + root))


def source_targets(sources: DataFrame, curriculum=CURRICULUM, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share all words among sources: (source_key, source_size) in, target and schedule out.

    Sources in order of their names take the schedules in turn. A target stops at
    ``max_repeats`` times its source's size and the excess goes to the others by weight:
    with sources sorted by limit over weight, the level at which the first source stays
    below its limit is the level of all that follow. One row per source, so one task is enough.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy("source_key")) - 1, F.lit(len(curriculum)))
    pick = lambda values: F.element_at(F.array(*values), (turn + 1).cast("int"))
    weighed = (sources.withColumn("weight", pick([F.lit(schedule_area(k)) for k in curriculum]))
               .withColumn("segments", pick([_segments(k) for k in curriculum]))
               .withColumn("most", (F.col("source_size") * max_repeats).cast("double")))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    everything = Window.partitionBy()
    capped = F.sum("most").over(by_limit) - F.col("most")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(by_limit) + F.col("weight")
    level = (F.sum("source_size").over(everything) - capped) / open_weight
    return (weighed.withColumn("level", level)
            .withColumn("level", F.min(F.when(
                F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level")))
                .over(everything)["level"])
            .withColumn("target", F.coalesce(F.least("most", F.col("level") * F.col("weight")), F.col("most")))
            .select("source_key", "source_size", "target", "segments"))


def _row_key() -> Column:
    """Names a row by its content, as ids may be null or repeated; rows with equal keys are interchangeable."""
    return F.xxhash64("doc_id", whole_text(), "source")


def plan_mix(docs: DataFrame, curriculum=CURRICULUM, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Decide for every document how many of its words the mix takes, and when.

    Size is the number of words; null and empty texts have none and are never taken.
    A source is read in whole passes and then up to the word that meets its target, so at
    most one document per source is taken in part. The order within a source follows a
    hash of the id, so reruns agree. Returns row_key (see below), doc_id, source, size, source_size,
    target, taken, first_word (words of its source before it) and segments.
    """
    rows = saved(docs.select(
        _row_key().alias("row_key"), "doc_id", "source", F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("a"), F.col("source").cast("string")), F.lit("b")).alias("source_key"),
        F.xxhash64("doc_id").alias("draw")))
    # About as many runs as rows in a run: neither a source's rows nor its runs gather in one task.
    runs = max(1, round(rows.count() ** 0.5))
    rows = rows.withColumn("run", F.pmod("draw", F.lit(runs)))
    per_run = rows.groupBy("source_key", "run").agg(F.sum("size").alias("run_size"))
    earlier = Window.partitionBy("source_key").orderBy("run")
    per_run = per_run.withColumn("run_start", F.sum("run_size").over(earlier) - F.col("run_size"))
    targets = source_targets(per_run.groupBy("source_key").agg(F.sum("run_size").alias("source_size")),
                             curriculum, max_repeats)
    within = Window.partitionBy("source_key", "run").orderBy("draw", "doc_id", "row_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    last = F.floor(F.col("target") - passes * F.col("source_size"))
    return (rows.join(per_run.join(targets, "source_key"), ["source_key", "run"])
            .withColumn("first_word", F.col("run_start") + F.sum("size").over(within) - F.col("size"))
            .withColumn("taken", (F.col("size") * passes + F.greatest(
                F.lit(0), F.least("size", last - F.col("first_word")))).cast("long"))
            .select("row_key", "doc_id", "source", "size", "source_size", "target", "taken", "first_word", "segments"))


def mix_documents(docs: DataFrame, curriculum=CURRICULUM, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents in training order, repeated as often as the mix reads them.

    A document that the mix takes in part appears whole. Documents beyond their source's
    target are left out; those without words stay once, at their place in the order. Rows that
    repeat an id are planned one by one. Adds the column ``position``, the training time from 0 to 1 at
    which a row is read, as stored tables don't keep an order; a column of that name is replaced.
    """
    copy = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    plan = (plan_mix(docs, curriculum, max_repeats).withColumn("copy", copy)
            .where((F.col("taken") > 0) | (F.col("size") == 0)))
    reads = F.greatest(F.lit(1), F.ceil(F.col("taken") / F.greatest("size", F.lit(1)))).cast("int")
    plan = plan.select("row_key", "copy", F.transform(
        F.sequence(F.lit(0), reads - 1),
        lambda n: position_at((F.col("first_word") + n * F.col("source_size")) / F.greatest("target", F.lit(1.0)),
                              F.col("segments"))).alias("positions"))
    rows = docs.drop("position").select(F.struct("*").alias("row"), _row_key().alias("row_key")).withColumn("copy", copy)
    return (rows.join(plan, ["row_key", "copy"]).select("row", F.explode("positions").alias("position"))
            .repartitionByRange("position").sortWithinPartitions("position").select("row.*", "position"))


def source_mix_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken from every document, in order of first training position."""
    plan = plan_mix(load_table(spark, sf_dir, "documents"))
    position = position_at(F.col("first_word") / F.greatest("target", F.lit(1.0)), F.col("segments"))
    return (plan.withColumn("position", F.when(F.col("taken") > 0, position))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "position")
            .repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id"))
