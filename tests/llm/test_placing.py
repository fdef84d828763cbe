"""Shards, source mix, toxicity, fingerprints, archives and quotations on small rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from lakeworks.llm import fingerprints, mixing, quotations, sharding, toxicity, web_archive


def test_shards_are_balanced_and_numbered(spark, odd_docs, no_docs):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id % 3 = 0, 'copied', repeat('x', int(id % 90))) as text")
    rows = sharding.assign_shards(docs).collect()
    assert len(rows) == 4000
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(8)]
    assert max(sizes) - min(sizes) < 0.03 * sum(sizes) / 8 + 100
    for shard in range(8):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert sharding.assign_shards(odd_docs).count() == odd_docs.count()
    assert sharding.assign_shards(no_docs).count() == 0


def test_mix_meets_targets(spark, odd_docs, no_docs):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('w ', int(id % 7) + 1) as text",
                                        "if(id < 100, 'a', if(id < 1500, 'b', null)) as source")
    rows = mixing.plan_mix(docs).collect()
    total = sum(r["size"] for r in rows)
    by = {r["source"]: (r["source_size"], r["target"]) for r in rows}
    # Weights 5, 2 and 1; the first source stops at three times its size.
    assert by["a"][1] == pytest.approx(3 * by["a"][0])
    assert by["b"][1] == pytest.approx((total - 3 * by["a"][0]) * 2 / 3)
    for source, (_, target) in by.items():
        assert abs(sum(r["taken"] for r in rows if r["source"] == source) - target) <= 1
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == [*docs.columns, "position"] and mixed.where("source = 'a'").count() == 300
    assert mixing.mix_documents(odd_docs).columns == [*odd_docs.columns, "position"]
    assert mixing.mix_documents(no_docs).count() == 0


def test_order_and_repeats_survive_writing(spark, workdir):
    # Two rows share an id: the mix reads one source three times and the other in part.
    docs = spark.createDataFrame([(1, "a a", "small"), (1, "b " * 9, "big"), (2, "c " * 400, "big"), (3, "d " * 300, "other")],
                                 "doc_id long, text string, source string")
    plan = {(r.doc_id, r.source): -(-r.taken // r["size"]) for r in mixing.plan_mix(docs).collect()}
    mixing.mix_documents(docs).write.parquet(f"{workdir}/mix")
    rows = spark.read.parquet(f"{workdir}/mix").orderBy("position").collect()
    assert {key: sum((r.doc_id, r.source) == key for r in rows) for key in plan} == plan
    assert len({(r.text, r.position) for r in rows}) == len(rows) and all(0 <= r.position <= 1 for r in rows)


def test_positions_invert_the_schedule(spark):
    knots = ((0.0, 1.0), (0.5, 2.0), (1.0, 3.0))
    shares = [i / 20 for i in range(21)]
    rows = spark.createDataFrame([(s,) for s in shares], "share double").select(
        mixing.position_at(F.col("share"), mixing._segments(knots)).alias("t")).collect()
    for share, row in zip(shares, rows):
        assert (row["t"] + row["t"] ** 2) / 2 == pytest.approx(share)  # the integral of (1 + 2 t) / 2


def test_toxicity_learns_disguised_words(spark, odd_docs, no_docs):
    # Made-up insults stand for real ones.
    docs = spark.range(600).selectExpr(
        "id as doc_id", "concat('some plain words ', id, if(id % 5 = 0, ' you grobnik', ''), ' and more') as text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 = 0) as toxic")
    model = toxicity.fit_toxicity(docs, labels)
    texts = ["you gr0bnik", "GRОBNIK!", "plain words", "", None]
    scores = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(
        toxicity.toxicity_score(model, F.col("t"))).collect()]
    assert min(scores[:2]) > 0.7 > 0.3 > max(scores[2:])
    assert toxicity.drop_toxic(docs, labels).count() == 480
    assert toxicity.drop_toxic(odd_docs, labels.where("toxic = 0")).count() == odd_docs.count()
    assert toxicity.drop_toxic(no_docs, labels).count() == 0


def _passages(text):
    return {p for p in re.split(r"(?<=[.!?])[\x20\x09-\x0D]+|[\x0A-\x0D]+", text) if p}


def test_fingerprints_of_edited_texts(spark):
    texts = ["One. Two. Three. Four.", "", "Five!\nSix? Seven.", "One. Two. Three. Four.", "é", None]
    rows = spark.createDataFrame([(10 * i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, own string")
    got = {r["doc_id"]: r for r in fingerprints.compare_with_edits(rows.union(rows.limit(1))).collect()}
    whole = [t or "" for t in texts]
    for i, text in enumerate(whole):
        after, half = whole[(i + 1) % len(whole)], len(text) // 2
        edited, row = text[:len(text) - half] + after[:half], got[10 * i]
        like = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and row["n_chars"] == len(text)
        assert row["near_edited"] == pytest.approx(like(_passages(text), _passages(edited)))
        assert row["near_next"] == pytest.approx(like(_passages(text), _passages(after)))
    assert got[0]["fingerprint"] == got[30]["fingerprint"] != got[20]["fingerprint"]


@pytest.mark.parametrize("space,letters", [(" ", "abcdefgh"), ("", "abcdefgh"), ("", "中文字😀😁好人大")])
def test_an_edit_changes_only_the_pieces_of_a_long_passage_around_it(spark, space, letters):
    rng = random.Random(3)
    words = ["".join(rng.choices(letters, k=4)) for _ in range(1500)]
    text, edited = space.join(words), space.join([*words[:700], "new", *words[701:]])
    same, other = "again " * 3000, "again " * 1500 + "new " + "again " * 1499
    row = spark.createDataFrame([(text, edited, same, other)], "a string, b string, c string, d string").select(
        *[fingerprints.passages(F.col(c)).alias(c) for c in "abcd"]).first()
    assert all(piece in text for piece in row["a"]) and all(piece in edited for piece in row["b"])
    assert len(row["a"]) > 100 and len(set(row["a"]) ^ set(row["b"])) <= 8
    assert set(row["c"]) & set(row["d"])


def test_a_long_passage_with_a_new_second_half_stays_near(spark):
    texts = [" ".join(f"{name}{i}" for i in range(400)) for name in "ab"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in fingerprints.compare_with_edits(rows).collect():
        assert 0.2 < row["near_edited"] < 0.5 and row["near_next"] == 0


def test_peeling_recovers_entangled_digests_with_larger_tables(spark):
    left = F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: fingerprints.passage_digest(i.cast("string")))
    cells = F.lit(8).cast("bigint")
    table = fingerprints.subtract(fingerprints.lookup_table(left, cells), fingerprints.lookup_table(F.slice(left, 1, 20), cells))
    row = spark.range(1).select(fingerprints.peel(table, cells).alias("small"),
                                fingerprints.differing_passages(left, F.slice(left, 1, 20)).alias("found"),
                                F.slice(left, 21, 40).alias("expected")).first()
    assert row["small"] is None and sorted(row["found"]) == sorted(row["expected"])


def test_archives_round_trip(spark, workdir):
    # Made-up pages; one contains the text that begins a record.
    body = "WARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5 + "é" * 60
    pages = [(1, "http://a/ b", body), (2, None, body), (3, "u", None), (4, "u", "short"), (5, "u", "short"),
             (5, "u", "short"), (None, "u", "lost"), (6, "u", "x" * 3_000_000)]
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{workdir}/w", "2024-01-01T00:00:00Z")
    captures = web_archive.assemble_captures(web_archive.read_archives(spark, f"{workdir}/w")).collect()
    got = {bytes(r["metadata"]["payload"]).decode().strip(): r for r in captures}
    assert sorted(got) == [f"page-id: {i}" for i in range(1, 7)]
    assert bytes(got["page-id: 1"]["response"]["payload"]).decode() == body
    assert got["page-id: 2"]["response"]["record_type"] == "revisit"
    assert got["page-id: 2"]["response"]["refers_to"] == got["page-id: 1"]["capture_id"]
    assert got["page-id: 5"]["response"]["record_type"] == "response" and len(got["page-id: 6"]["response"]["payload"]) == 3_000_000
    assert all(r["request"]["payload"] is not None for r in captures)


def test_quotes_of_a_repeated_line_answer_its_latest_writer(spark):
    # Made-up turns: three people say the same before and after it is quoted.
    rows = [(1, 0, "a", "ok"), (1, 1, "b", "Shall we?"), (1, 2, "a", "> Shall we?\nok"), (1, 3, "b", "> ok\nGood."),
            (1, 4, "c", "> ok\nok"), (1, 5, "b", "> OK\nBye.")]
    got = quotations.order_by_replies(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r["turn"]: (r["reply_to"], r["thread"], r["depth"]) for r in got} == {
        0: (None, 0, 0), 1: (None, 1, 0), 2: (1, 1, 1), 3: (2, 1, 2), 4: (2, 1, 2), 5: (4, 1, 3)}


def test_quotes_link_messages(spark):
    # Made-up mails: turn 2 answers turn 0, turn 3 answers turn 2 and carries its quote along.
    rows = [(1, 0, "user", "When do we meet?\nAnd where?"), (1, 1, "user", "Other topic"),
            (1, 2, "assistant", "> when do  we meet?\nAt noon."), (1, 3, "user", ">> When do we meet?\n> At noon.\nFine."),
            (1, 3, "user", ">> When do we meet?\n> At noon.\nFine."), (2, 0, "user", None), (2, 1, "user", "> At noon.\nWhat?"),
            (None, 1, "user", "x")]
    got = quotations.order_by_replies(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert [(r["conv_id"], r["thread"], r["turn"], r["reply_to"], r["depth"], r["text"]) for r in got] == [
        (1, 0, 0, None, 0, "When do we meet?\nAnd where?"), (1, 0, 2, 0, 1, "At noon."), (1, 0, 3, 2, 2, "Fine."),
        (1, 1, 1, None, 0, "Other topic"), (2, 0, 0, None, 0, ""), (2, 1, 1, None, 0, "What?")]
