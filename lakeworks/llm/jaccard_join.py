"""Join documents whose sets of word shingles are alike, without losing a link.

Each set is cut into segments by hash, more of them than two similar sets can differ in,
so similar sets agree in a whole segment. Documents of about the same size that share segments
form candidate groups, and a signature tree finds the true links within each group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.llm.components import connected_components
from lakeworks.llm.shared import release_memory, release_shuffles, saved, whole_text
from lakeworks.llm.shingles import mixed, shingle_sets
from lakeworks.llm.signature_tree import connect_similar
from lakeworks.session import load_table

# Shingles of a candidate group that one task compares at once; larger groups are tiled.
TILE_SHINGLES = 2_000_000
# Shingles from which a compared group's memory is given back at once; that takes as long as comparing many small groups.
LARGE_GROUP = 200_000
FILTER_BITS = 1 << 23
# Signatures that a task sorts at once.
HELD_SIGNATURES = 1_000_000
# Times that a set with too many empty segments is cut by other hashes.
CUTS = 4


@cache
def size_classes(percent: int, upto: int) -> np.ndarray:
    """Lower bounds of size classes: similar sets lie in the same class or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] <= upto:
        bounds.append(max(bounds[-1] + 1, 100 * (bounds[-1] - 1) // percent + 1))
    return np.array(bounds)


@cache
def segment_count(low: int, high: int, percent: int) -> tuple[int, int]:
    """Segments for sets of ``low`` to ``high`` shingles, and how many may be empty; (0, 0) if only equal sets are similar.

    Similar sets differ in at most (100 - percent) / percent * high shingles. With one segment more
    than that, and one more for each that may be empty, they agree in a segment that is not empty.
    """
    differ = (100 - percent) * high // percent
    if not differ:
        return 0, 0
    expected = (differ + 1) * math.exp(-low / (differ + 1))
    spare = math.ceil(2 * expected) if expected > 0.1 else 0
    return differ + 1 + spare, spare


def size_class_of(size: int, percent: int) -> int:
    """The size class of a set with ``size`` shingles; -1 for an empty one."""
    return int(np.searchsorted(size_classes(percent, 1 << int(size).bit_length()), size, "right")) - 1


def segment_signatures(found: np.ndarray, percent: int) -> dict[int, np.ndarray]:
    """Hashes of a set's segments by size class; two similar, unequal sets have one in common at least.

    Similar sets lie in the same size class or in neighbouring ones, so a set is cut for its own
    class and for the one below. Empty segments say nothing: a set with more of them than may be
    is cut again by another hash, and so is any set that depends on it.
    """
    classes = size_classes(percent, 1 << int(len(found)).bit_length())
    own = size_class_of(len(found), percent)
    signatures = {}
    for size_class in {own, max(0, own - 1)}:
        segments, spare = segment_count(int(classes[size_class]), int(classes[size_class + 1]) - 1, percent)
        if not segments:
            continue
        parts = []
        edges = (np.arange(segments + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(segments)
        for cut in range(CUTS):
            keys = found if not cut else np.sort(mixed(found, 50 + cut))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(keys, 7))])
            at = np.searchsorted(keys >> np.uint64(32), edges)
            full = at[1:] > at[:-1]
            names = mixed(np.arange(segments, dtype=np.uint64), 100 + size_class * CUTS + cut)
            values = mixed(sums[at[1:]] - sums[at[:-1]] + names)
            enough = (~full).sum() <= spare
            parts.append(values[full] if enough or cut < CUTS - 1 else values)
            if enough:
                break
        signatures[size_class] = np.concatenate(parts)
    return signatures


def _set_hashes(found: np.ndarray) -> tuple[int, int]:
    with np.errstate(over="ignore"):
        return (int(mixed(found, 1).sum(dtype=np.uint64).astype(np.int64)),
                int(mixed(found, 2).sum(dtype=np.uint64).astype(np.int64)))


def _row_key() -> Column:
    """Names a row by its id and text, as ids may be null or repeated."""
    return F.xxhash64("doc_id", whole_text())


def describe_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, size class and 128-bit hash of every document's shingle set.

    Returns doc_id, key, n_shingles, size_class, set_a and set_b.
    """
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), size_class_of(len(s), percent), *_set_hashes(s))
                    for s in shingle_sets(batch.column("text"), words)]
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), *map(pa.array, columns)],
                                             ["doc_id", "key", "n_shingles", "size_class", "set_a", "set_b"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", _row_key().alias("key"), whole_text().alias("text")).mapInArrow(
        described, f"doc_id {id_type}, key long, n_shingles long, size_class long, set_a long, set_b long")


def shared_segments(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all sets which share a segment of one size class.

    A set is one node in each class that it is cut for, named by its first hash XOR the class, so
    chance agreements don't chain sets of very different sizes into one group.
    """
    def passed_on(keys: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        # Of sets that share a segment here only the first passes it on; the others hang on that set.
        first = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
        centre = nodes[np.flatnonzero(first)[np.cumsum(first) - 1]] if len(keys) else nodes
        hung = np.unique(np.stack([centre, nodes], axis=1)[~first], axis=0)
        centres = np.unique(hung[:, 0])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([keys[first], hung[:, 0], centres])),
             pa.array(np.concatenate([nodes[first], hung[:, 1], centres]))], ["key", "node"])

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes, seen, held = [], [], set(), 0
        for batch in batches:
            for found in shingle_sets(batch.column("text"), words):
                name = _set_hashes(found)[0] if len(found) else None
                if name is not None and name not in seen:
                    seen.add(name)
                    for size_class, signatures in segment_signatures(found, percent).items():
                        keys.append(signatures.view(np.int64))
                        nodes.append(np.full(len(signatures), name ^ size_class))
                        held += len(signatures)
                if held >= HELD_SIGNATURES:
                    yield passed_on(np.concatenate(keys), np.concatenate(nodes))
                    keys, nodes, seen, held = [], [], set(), 0
        if held:
            yield passed_on(np.concatenate(keys), np.concatenate(nodes))
        keys, nodes = [], []
        release_memory()

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([last, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            same = (rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] != rows[1, :-1])
            last = rows[:, -1:]
            yield pa.RecordBatch.from_arrays([pa.array(rows[1, 1:][same]), pa.array(rows[1, :-1][same])], ["a", "b"])

    keyed = docs.select(whole_text().alias("text")).mapInArrow(signed, "key long, node long")
    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(neighbours, "a long, b long").distinct())


def _only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows whose key may be wanted, by a bitmap of at most a megabyte, so most texts need no shuffle."""
    place = F.pmod(F.xxhash64("key"), F.lit(FILTER_BITS))
    words = (wanted.select(place.alias("place"))
             .groupBy(F.shiftright("place", 5).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 31 as int))")).alias("bits")))
    return docs.join(F.broadcast(words), (F.shiftright(place, 5).cast("int") == F.col("word")) & (
        F.expr(f"shiftright(bits, cast(pmod(xxhash64(key), {FILTER_BITS}) & 31 as int)) & 1") == 1), "left_semi")


def _linked_sets(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """True links within candidate groups; texts has key, text, group and parts, the group's number of tiles."""
    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        sets = list(shingle_sets(pa.array(rows["text"], pa.string()), words))
        side = (rows["part"] != rows["part"].min()).to_numpy().astype(int)
        first = connect_similar(sets, side, percent)
        keys = rows["key"].to_numpy()
        large = sum(map(len, sets)) >= LARGE_GROUP
        del sets
        if large:
            release_memory()
        return pd.DataFrame({"a": keys, "b": keys[first]})

    part = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least(F.col("part"), other).alias("low"), F.greatest(F.col("part"), other).alias("high")))
    return (texts.withColumn("part", part).withColumn("tile", F.explode(tiles))
            .groupBy("group", "tile").applyInPandas(compared, "a long, b long").where("a != b"))


def _first(doc_id: str) -> Column:
    """Id and key of the row with the smallest id; rows without an id come last."""
    return F.min(F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), "key"))


def _label_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Describe every row and add ``first``, the id and key of the first row that it reaches; null without words."""
    described = saved(describe_sets(docs, words, percent))
    same = ["n_shingles", "set_a", "set_b"]
    sets = described.where("n_shingles > 0").groupBy(*same).agg(
        _first("doc_id").alias("own"), F.first("size_class").alias("size_class")).withColumn("key", F.col("own.key"))
    links = saved(shared_segments(docs, words, percent))
    release_shuffles(docs.sparkSession)  # the segments take more room than the texts
    groups = connected_components(links)
    cut_for = F.array_distinct(F.array("size_class", F.greatest(F.lit(0), F.col("size_class") - 1)))
    candidates = saved(sets.select("key", "n_shingles", "set_a", F.explode(cut_for).alias("cut"))
                       .join(groups, F.col("set_a").bitwiseXOR(F.col("cut")) == F.col("node"))
                       .select("key", "n_shingles", F.col("component").alias("group")))
    parts = candidates.groupBy("group").agg(
        F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("parts"))
    # A set is in two groups at most.
    places = candidates.join(parts, "group").groupBy("key").agg(
        F.collect_set(F.struct("group", "parts")).alias("places"))
    texts = (_only(docs.select(_row_key().alias("key"), whole_text().alias("text")), candidates)
             .dropDuplicates(["key"]).join(places, "key").select("key", "text", F.inline("places")))
    links = saved(_linked_sets(texts, words, percent))
    del texts
    release_shuffles(docs.sparkSession)
    linked = connected_components(links).withColumnRenamed("node", "key")
    firsts = (linked.join(sets.select("key", F.col("own.id").alias("id")), "key")
              .groupBy("component").agg(_first("id").alias("first")))
    labels = sets.join(linked.join(firsts, "component").select("key", "first"), "key", "left").select(
        *same, F.coalesce("first", "own").alias("first"))
    return described.join(labels, same, "left")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Label every document with the smallest doc_id that it reaches through similar documents.

    Two documents are linked when their shingle sets overlap in at least ``percent`` percent of
    their union. Ids are integers; they may be null or repeated, as documents are told apart by
    their texts. Documents without words are linked with nothing. Equal sets are compared once,
    however many documents have them. Returns doc_id, n_shingles and component_id, one row per input row.
    """
    return _label_rows(docs, words, percent).select(
        "doc_id", "n_shingles", F.coalesce("first.id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones; columns stay as they are.

    A document without an id is kept if none in its group has one. Of rows that repeat both id and text one stays.
    """
    kept = (_label_rows(docs, words, percent)
            .where(F.coalesce("first.key", "key") == F.col("key")).select("key").distinct())
    one = Window.partitionBy("key").orderBy("key")
    rows = docs.select(F.struct("*").alias("row"), _row_key().alias("key"))
    return (rows.join(kept, "key", "left_semi")
            .withColumn("copy", F.row_number().over(one)).where("copy = 1").select("row.*"))


def jaccard_groups_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree in nine tenths or more."""
    return similar_documents(load_table(spark, sf_dir, "documents"), words=3, percent=90)
