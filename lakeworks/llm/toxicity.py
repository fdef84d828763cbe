"""Toxicity scores from a weighted lexicon.

The lexicon is learned from labelled documents: beginnings of words that are much more
frequent in toxic texts, weighted by their log odds, and phrases that mark harmless
uses. Texts are folded first, so look-alike letters and digits written for letters
match as well. An Aho-Corasick automaton finds all terms in one pass over a text.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from lakeworks.llm.shared import saved
from lakeworks.session import load_table

# Letters of other scripts that look like Latin ones, and digits or signs written for letters.
LOOK_ALIKES = str.maketrans("аеіјорсухѕԁԛԝᴀɡɩοανικρτυχ", "aeijopcyxsdqwagioavikptux")
LEET = str.maketrans("013457@$", "oieastas")
LEET_SIGN = re.compile(r"[013457@$](?:(?<=[^\W\d_].)|(?=[^\W\d_]))")
OTHER_SCRIPT = re.compile("[\u0250-\u058f\u1d00-\u1dbf]")

STEM_LENGTHS = (4, 5, 6, 7, 8)
# Labelled documents that the lexicon is learned from, at most.
TRAINING_ROWS = 8000
MAX_TERMS = 500
# Documents that score this much are rejected.
THRESHOLD = 0.7


def fold(text: str) -> str:
    """Lower-case a text and undo look-alike letters, and digits inside words."""
    text = text.lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
        if OTHER_SCRIPT.search(text):
            text = text.translate(LOOK_ALIKES)
    return LEET_SIGN.sub(lambda m: m[0].translate(LEET), text)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word beginnings, exception phrases, and the logistic curve over a text's evidence."""

    terms: dict[str, float]
    exceptions: tuple[str, ...]
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        if len(found):
            found.make_automaton()
        return found


def evidence(text: str, automaton: ahocorasick.Automaton) -> float:
    """Summed weights of the terms at word beginnings, per square root of the text's length.

    A word counts once with its heaviest term, and not at all inside an exception phrase.
    """
    if not text or not len(automaton):
        return 0.0
    folded = fold(text)
    words: dict[int, float] = {}
    excused: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if start and folded[start - 1].isalnum():
            continue
        if weight is None:
            excused.append((start, end))
        else:
            words[start] = max(weight, words.get(start, 0.0))
    for first, last in excused:
        for start in [s for s in words if first <= s <= last]:
            del words[start]
    return sum(words.values()) / math.sqrt(1 + len(folded) / 1000)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\W\d_]+", fold(text or ""))


@F.pandas_udf(ArrayType(StringType()))
def word_beginnings(texts: pd.Series) -> pd.Series:
    """The distinct word beginnings of each text."""
    return texts.map(lambda t: sorted({w[:n] for w in set(_words(t)) for n in STEM_LENGTHS if len(w) >= n}))


def phrases_around(terms: dict[str, float], texts: Column) -> Column:
    """The distinct pairs of neighbouring words of which one begins with a term."""
    stems = tuple(terms)

    def pairs(text: str | None) -> list[str]:
        words = _words(text)
        return sorted({f"{a} {b}" for a, b in zip(words, words[1:]) if a.startswith(stems) or b.startswith(stems)})

    @F.pandas_udf(ArrayType(StringType()))
    def phrases(batch: pd.Series) -> pd.Series:
        return batch.map(pairs)

    return phrases(texts)


def _counted(training: DataFrame, terms: Column, least: int, order: Column) -> list:
    """Documents with each term by label; only the leading terms reach Spark's driver."""
    return (training.select("toxic", F.explode(terms).alias("term")).groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
            .where(F.col("toxic") + F.col("clean") >= least)
            .orderBy(order, "term").limit(20 * MAX_TERMS).collect())


def _lexicon(training: DataFrame, toxic: int, clean: int, least: int) -> dict[str, float]:
    """Word beginnings that speak for toxic texts; of overlapping ones the most telling."""
    scored = []
    for r in _counted(training, word_beginnings("text"), least, F.desc(F.col("toxic") - 3 * F.col("clean"))):
        odds = (math.log((r["toxic"] + 0.5) / (toxic - r["toxic"] + 0.5))
                - math.log((r["clean"] + 0.5) / (clean - r["clean"] + 0.5)))
        error = math.sqrt(1 / (r["toxic"] + 0.5) + 1 / (r["clean"] + 0.5))
        if r["toxic"] >= least and odds > 2 * max(1.0, error):
            scored.append((-odds * math.sqrt(r["toxic"]), -len(r["term"]), r["term"], odds))
    terms: dict[str, float] = {}
    for _, _, term, odds in sorted(scored):
        if len(terms) < MAX_TERMS and not any(term.startswith(t) or t.startswith(term) for t in terms):
            terms[term] = odds
    return terms


def _curve(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through (value, label), by Newton's method with a small penalty."""
    x = np.column_stack([values, np.ones(len(values))])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (labels - p) - 0.01 * beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn lexicon, exceptions and curve from at most ``rows`` labelled documents.

    ``labels`` has doc_id and toxic (0 or 1); the rows with the smallest id hashes are used,
    so a rerun learns the same. Without toxic examples nothing is learned and every text scores near 0.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    training = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"))
    toxic, clean = training.agg(F.coalesce(F.sum("toxic"), F.lit(0)),
                                F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    least = max(3, toxic // 200)
    terms = _lexicon(training, toxic, clean, least) if toxic else {}
    if not terms:
        return ToxicityModel({}, (), 0.0, -5.0)
    harmless = [r["term"] for r in _counted(training, phrases_around(terms, F.col("text")), least, F.desc("clean"))
                if r["clean"] >= 4 * r["toxic"]]
    model = ToxicityModel(terms, tuple(harmless[:MAX_TERMS]))
    seen = training.select("toxic", _apply(model, evidence)("text").alias("value")).toPandas()
    slope, offset = _curve(seen["value"].to_numpy(), seen["toxic"].to_numpy())
    return ToxicityModel(terms, model.exceptions, slope, offset)


def _apply(model: ToxicityModel, measure: Callable[[str, ahocorasick.Automaton], float]):
    """A column function that measures texts with the model's automaton, built once per task."""

    @F.pandas_udf(DoubleType())
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = model.automaton()
        for texts in batches:
            yield texts.map(lambda t: measure(t, automaton)).astype("float64")

    return measured


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The chance from 0 to 1 that a text is toxic; null counts as empty."""
    value = _apply(model, evidence)(F.coalesce(text.cast("string"), F.lit("")))
    return 1 / (1 + F.exp(-(F.lit(model.slope) * value + F.lit(model.offset))))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with unchanged columns."""
    model = fit_toxicity(docs, labels)
    rows = docs.select(F.struct("*").alias("row"))
    return rows.where(toxicity_score(model, F.col("row.text")) < threshold).select("row.*")


def held_out(doc_id: Column) -> Column:
    """True for the third of documents whose labels are kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model that never saw the held-out labels."""
    docs = load_table(spark, sf_dir, "documents")
    labels = load_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    score = toxicity_score(fit_toxicity(docs, labels), F.col("text"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
