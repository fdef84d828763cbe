"""Exact copies and similar documents against plain Python."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from lakeworks.llm import exact_dedup, jaccard_join
from lakeworks.llm.components import connected_components
from lakeworks.llm.shared import release_shuffles
from lakeworks.llm.signature_tree import connect_similar


def test_exact_copies(odd_docs, no_docs):
    got = {r["row"]["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.mark_copies(odd_docs).collect()}
    assert got[1] == (1, 2, True) and got[2] == (1, 2, False) and got[5] == (5, 1, True)
    assert got[3] == (3, 2, True) and got[4] == (3, 2, False) and got[9] == (9, 1, True)
    assert got[6][2] and got[7] == (6, 2, False)
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 3, 5, 6, 8, 9, 10]
    assert exact_dedup.drop_copies(no_docs).count() == 0


def test_large_groups_are_spread_but_stay_one(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same text', concat('text ', id)) as text")
    rows = exact_dedup.mark_copies(docs).where("group_size > 1").collect()
    assert len(rows) == 1000 and {(r["keep_id"], r["group_size"]) for r in rows} == {(0, 1000)}
    assert [r["row"]["doc_id"] for r in rows if r["kept"]] == [0]


def _shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def _groups(sets, percent):
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(spark, words, percent):
    rng, rows = random.Random(5), []
    for base in range(12):
        text = [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(rng.choice([2, 9, 12, 40, 200]))]
        for _ in range(8):  # versions with a few words changed, added or cut
            version = list(text)
            for _ in range(rng.randint(0, 1 + len(text) // 25)):
                at = rng.randrange(len(version))
                version[at:at + rng.randint(0, 1)] = [rng.choice("xyz")]
            rows.append((len(rows), " ".join(version)))
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), words, percent).collect()
    sets = {i: _shingles(t, words) for i, t in rows}
    expected = _groups(sets, percent)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), expected[i]) for i in sets}


def test_odd_documents_join(odd_docs, no_docs):
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_documents(odd_docs, 3, 90).collect()}
    assert got[2] == got[5] == 1 and got[7] == 6 and all(got[i] == i for i in (3, 4, 8, 9, 10))
    kept = jaccard_join.drop_similar(odd_docs, 3, 90)
    assert kept.columns == odd_docs.columns and kept.where("doc_id = 8").count() == 1
    assert jaccard_join.drop_similar(no_docs).count() == 0


def test_unlike_documents_stay_whatever_their_ids(spark):
    text = lambda name, last="": " ".join(f"{name}{i}" for i in range(60)) + last
    rows = [(None, text("a")), (None, text("b")), (None, text("b", " more")), (7, text("c")), (7, text("d")), (7, text("d")),
            (8, text("d", " more")), (None, text("c", " more")), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r["doc_id"], r["text"].split(" ")[0]) for r in jaccard_join.drop_similar(docs).collect()]
    assert sorted(kept, key=str) == [(7, "c0"), (7, "d0"), (None, ""), (None, "a0"), (None, "b0")]


def test_tree_finds_links_between_two_sides_only_where_asked():
    base = np.arange(1, 101, dtype=np.uint64) * np.uint64(2**57 + 12345)
    sets = [np.sort(np.delete(base, i)) for i in range(40)] + [np.sort(base + np.uint64(1))]
    first = connect_similar(sets, np.array([0] * 20 + [1] * 21), 90)
    assert set(first[:40]) == {0} and first[40] == 40


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([*((i, i - 1) for i in range(1, 300)), (900, 901)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(chain).collect()}
    assert got == {**dict.fromkeys(range(300), 0), 900: 900, 901: 900}


def test_shuffles_are_deleted_when_no_longer_needed(spark):
    docs = spark.range(300).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(0, 40), i -> hash(i, id div 3))) as text")
    tracker = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    known = lambda: tracker.shuffleStatuses().size()
    release_shuffles(spark)
    time.sleep(2)
    before = known()
    links = jaccard_join.shared_segments(docs, 5, 80)
    links.collect()
    assert known() > before
    del links
    release_shuffles(spark)
    deadline = time.time() + 20
    while known() > before and time.time() < deadline:
        time.sleep(0.2)
    assert known() <= before
