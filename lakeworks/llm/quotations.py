"""Build reply-ordered conversations from messages that quote each other.

Quoted lines are told by their leading '>' signs, one per level. Each quoted passage is
normalised, hashed and traced to the latest earlier message of the conversation that wrote it,
which links the quoting message to the one that it answers. Messages then come without quotes,
ordered by thread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.llm.shared import SPACE_RUNS, saved

QUOTE = r"^(?:[\x20\t]*>)+"


def quote_level(line: Column) -> Column:
    """The number of '>' signs before a line's text, 0 for a line of the author."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), "[^>]", ""))


def passage_hash(line: Column) -> Column:
    """A hash of a passage without quote signs, case and spacing; null for a blank one."""
    plain = F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, QUOTE, "")), SPACE_RUNS, " "))
    return F.when(plain != "", F.xxhash64(plain))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\r?\n")


def link_quotes(messages: DataFrame) -> DataFrame:
    """Which earlier message each message quotes: conv_id, turn, reply_to.

    A message answers the latest of the earlier messages whose own passages it quotes at the first
    level, or at the outermost level that is found. The latest writer before the quote counts as a
    passage's source, so a passage that thousands share makes one candidate per quote.
    """
    passages = (messages.select("conv_id", "turn", F.explode(_lines(F.col("text"))).alias("line"))
                .select("conv_id", "turn", quote_level(F.col("line")).alias("level"),
                        passage_hash(F.col("line")).alias("passage")).where("passage is not null"))
    earlier = Window.partitionBy("conv_id", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    return (passages.withColumn("source", F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier))
            .where("level > 0 and source is not null")
            .groupBy("conv_id", "turn").agg(F.max(F.struct(-F.col("level"), "source"))["source"].alias("reply_to")))


def find_threads(links: DataFrame) -> DataFrame:
    """The first message of each reply's thread and the number of replies between them.

    Every round doubles the distance that is known, so long threads take few rounds.
    """
    known = saved(links.select("conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(1).alias("depth")))
    while True:
        upper = known.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("above"),
                             F.col("depth").alias("more"))
        further = known.join(upper, ["conv_id", "thread"], "left")
        step = saved(further.select("conv_id", "turn", F.coalesce("above", "thread").alias("thread"),
                                    (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                                    F.col("above").isNotNull().alias("moved")))
        known = step.drop("moved")
        if step.where("moved").isEmpty():
            return known


def order_by_replies(messages: DataFrame) -> DataFrame:
    """Messages without quotes, sorted by conversation, thread and turn.

    ``messages`` has conv_id, turn, role and text; rows without conv_id or turn are left out, and
    rows that repeat both count once. A message that quotes nothing starts a thread. Adds reply_to
    (null at a thread's start), thread (its first turn) and depth. Long conversations are spread over tasks.
    """
    messages = messages.select("conv_id", "turn", "role", "text").where(
        "conv_id is not null and turn is not null").dropDuplicates(["conv_id", "turn"])
    links = saved(link_quotes(messages))
    own = F.filter(_lines(F.col("text")), lambda line: quote_level(line) == 0)
    return (messages.join(links, ["conv_id", "turn"], "left").join(find_threads(links), ["conv_id", "turn"], "left")
            .select("conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "reply_to",
                    F.coalesce("depth", F.lit(0)).alias("depth"), "role",
                    F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "").alias("text"))
            .repartitionByRange("conv_id", "thread", "turn").sortWithinPartitions("conv_id", "thread", "turn"))
