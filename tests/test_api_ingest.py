"""API ingestion against a plain-Python walk of the captured pages, plus landing and staging rules."""

from __future__ import annotations

import json
import os
import shutil
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from row_checks import rows_of
from lakeworks.plans import api_ingest as A
from lakeworks.sources import api_pages, landing


def _walk(pages: pd.DataFrame):
    """Brute-force day walk: returns ({day: verdict}, {day: [records]})."""
    pages = pages.drop_duplicates(subset=["response_id"])
    by_day = defaultdict(dict)
    for r in pages.sort_values(["fetched_at", "response_id"]).itertuples():
        by_day[(r.shop_id, r.batch_date)][r.page] = r
    verdicts, records = {}, {}
    for day, pmap in by_day.items():
        recs, verdict, k = [], None, 1
        while verdict is None:
            if k not in pmap:
                verdict = ("missing_page", k, None)
                break
            r = pmap[k]
            if r.status in (204, 404):
                break
            if r.status != 200:
                verdict = ("status", k, None)
                break
            try:
                body = json.loads(r.body) if r.body is not None else None
                if r.body is None:
                    raise ValueError
            except ValueError:
                verdict = ("json", k, None)
                break
            items = body["data"] if isinstance(body, dict) and "data" in body else body
            if not items:
                break
            if not isinstance(items, list) or any(not isinstance(i, dict) for i in items):
                verdict = ("shape", k, None)
                break
            for i in items:
                price = i.get("price")
                recs.append((day[0], day[1], i.get("client"), i.get("purchase_date"), i.get("product"),
                             price if isinstance(price, int) and not isinstance(price, bool) else None))
            k += 1
        if verdict is None:
            bad = sum(1 for x in recs if x[3] != day[1])
            if bad:
                verdict = ("date", None, bad)
        verdicts[day] = verdict
        if verdict is None:
            records[day] = recs
    return verdicts, records


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_root):
    root = f"{data_root}/{request.param}"
    return root, _walk(pd.read_parquet(f"{root}/api_sale_pages.parquet"))


def test_failures_match_walk(spark, scale):
    root, (verdicts, _) = scale
    expected = sorted(((s, d, v[0], v[1], v[2]) for (s, d), v in verdicts.items() if v), key=repr)
    assert rows_of(A.api_ingest_failures_job(spark, root)) == expected


def test_ingest_lands_exactly_the_walked_records(spark, scale, workdir):
    root, (_, records) = scale
    expected = sorted((r for recs in records.values() for r in recs), key=repr)
    got = A.ingest_sales_api_job(spark, root, out=f"{workdir}/landing")
    assert rows_of(got) == expected
    again = A.ingest_sales_api_job(spark, root, out=f"{workdir}/landing")
    assert rows_of(again) == expected
    days = {(r.shop_id, r.batch_date) for r in landing.complete_days(spark, f"{workdir}/landing").collect()}
    assert days == set(records)


def test_daily_totals_and_product_revenue(spark, scale):
    root, (_, records) = scale
    exp = []
    for (s, d), recs in records.items():
        prices = [r[5] for r in recs if r[5] is not None]
        exp.append((s, d, len(recs), len({r[2] for r in recs if r[2] is not None}),
                    sum(prices) if prices else None, sum(1 for r in recs if r[5] is None)))
    assert rows_of(A.api_daily_sales_totals_job(spark, root)) == sorted(exp, key=repr)
    per = defaultdict(list)
    for recs in records.values():
        for r in recs:
            per[r[4]].append(r[5])
    exp2 = [(p, len(v), sum(x for x in v if x is not None) if any(x is not None for x in v) else None)
            for p, v in per.items()]
    assert rows_of(A.api_product_revenue_job(spark, root)) == sorted(exp2, key=repr)


def test_staging_round_trip(spark, scale, workdir):
    root, (_, records) = scale
    staged = A.stage_sales_avro_job(spark, root, stage_root=f"{workdir}/stage")
    ok = {d: recs for d, recs in records.items()
          if all(None not in (r[2], r[3], r[4], r[5]) for r in recs)}
    assert rows_of(staged) == sorted((r for recs in ok.values() for r in recs), key=repr)
    empty_days = [d for d, recs in ok.items() if not recs]
    for s, d in empty_days:
        assert os.listdir(f"{workdir}/stage/shop_id={s}/batch_date={d}")


def _pages(spark, rows):
    return spark.createDataFrame(
        [(i, 1, d, p, st, b, None) for i, (d, p, st, b) in enumerate(rows)],
        "response_id bigint, shop_id bigint, batch_date string, page int, status int, body string, "
        "fetched_at timestamp_ntz")


def _sale(day, client="A", price=1):
    return {"client": client, "purchase_date": day, "product": "P", "price": price}


def test_page_rules(spark):
    d1, d2, d3, d4, d5, d6 = "2022-08-01", "2022-08-02", "2022-08-03", "2022-08-04", "2022-08-05", "2022-08-06"
    rows = [
        (d1, 1, 200, json.dumps({"data": [_sale(d1)]})), (d1, 2, 200, json.dumps([_sale(d1, "B")])),
        (d1, 3, 200, "{}"), (d1, 4, 500, None),                       # page after the end is ignored
        (d2, 1, 200, json.dumps([_sale(d2)])), (d2, 2, 202, "[]"),   # 202 fails the day
        (d3, 1, 200, '[{"client": "A"'),                              # truncated JSON
        (d4, 1, 200, json.dumps([_sale(d4)])), (d4, 3, 204, None),   # page 2 never captured
        (d5, 1, 200, json.dumps([_sale(d5), _sale("2022-01-01")])), (d5, 2, 404, None),
        (d6, 1, 200, '{"x": 1}'),
    ]
    verdicts, records = api_pages.ingest(_pages(spark, rows))
    got = {r.batch_date: (r.reason, r.page, r.bad_records) for r in verdicts.collect()}
    assert got == {d1: (None, None, None), d2: ("status", 2, None), d3: ("json", 1, None),
                   d4: ("missing_page", 2, None), d5: ("date", None, 1), d6: ("shape", 1, None)}
    assert sorted(r.client for r in records.collect()) == ["A", "B"]


def test_failed_day_keeps_old_landing_and_empty_day_lands_brackets(spark, workdir):
    out = f"{workdir}/land"
    day = "2022-08-01"
    A.ingest_sales_api(_pages(spark, [(day, 1, 200, json.dumps([_sale(day)])), (day, 2, 204, None)]), out)
    A.ingest_sales_api(_pages(spark, [(day, 1, 500, None)]), out)
    assert [r.client for r in landing.landed_records(spark, out).collect()] == ["A"]
    A.ingest_sales_api(_pages(spark, [(day, 1, 200, json.dumps({"data": None}))]), out)
    files = os.listdir(f"{out}/shop_id=1/batch_date={day}")
    texts = [open(f"{out}/shop_id=1/batch_date={day}/{f}").read() for f in files if f.endswith(".json")]
    assert texts == ["[]\n"] or texts == ["[]"]
    with pytest.raises(ValueError):
        A.ingest_sales_api(_pages(spark, []), "")
    with pytest.raises(ValueError):
        A.ingest_sales_api(_pages(spark, []), out, days=[])


def test_no_passing_day_gives_no_rows(spark, workdir):
    pages = _pages(spark, [("2022-08-01", 1, 500, None)])
    A.ingest_sales_api(pages, f"{workdir}/land")
    assert landing.landed_records(spark, f"{workdir}/land").collect() == []
    assert A.sales_api_to_avro(spark, pages, f"{workdir}/l", f"{workdir}/s", f"{workdir}/r").collect() == []


def test_day_that_no_longer_stages_gives_no_rows(spark, workdir):
    day, out = "2022-08-01", [f"{workdir}/{x}" for x in "lsr"]
    good, unpriced = ([(day, 1, 200, json.dumps([_sale(day, price=price)])), (day, 2, 204, None)] for price in (1, None))
    assert A.sales_api_to_avro(spark, _pages(spark, good), *out).count() == 1
    assert A.sales_api_to_avro(spark, _pages(spark, unpriced), *out).collect() == []
    assert landing.read_avro(spark, out[1]).count() == 1


def test_ingest_judges_days_once_and_resume_reads_the_pages_days_once(spark, workdir, monkeypatch):
    days = ["2022-08-01", "2022-08-02"]
    pages = _pages(spark, [row for d in days for row in ((d, 1, 200, json.dumps([_sale(d)])), (d, 2, 204, None))])
    pages.write.parquet(f"{workdir}/pages")
    plans = []
    land_days = landing.land_days
    monkeypatch.setattr(landing, "land_days", lambda records, verdicts, root: plans.append(
        records._jdf.queryExecution().optimizedPlan().toString()) or land_days(records, verdicts, root))
    got = A.resume_ingest(spark.read.parquet(f"{workdir}/pages"), f"{workdir}/land")
    assert sorted(r.batch_date for r in got.collect()) == days
    # What was judged before the landing is read back: no join on missing pages is in the plan again.
    assert len(plans) == 1 and "Join LeftAnti" not in plans[0]
    assert not any(f"{workdir}/pages" in path for path in got.inputFiles())


def test_days_without_shop_or_date_fail_and_copies_count_once(spark, workdir):
    # Made-up responses: a day without a date, one without a shop, and one whose page was captured twice.
    day, sales = "2022-08-01", json.dumps([_sale("2022-08-01"), _sale("2022-08-01")])
    rows = [(1, 1, None, 1, 200, sales), (2, 1, None, 2, 204, None), (3, None, day, 1, 200, sales), (4, None, day, 2, 204, None),
            (5, 1, day, 1, 200, sales), (5, 1, day, 1, 200, sales), (6, 1, day, 2, 204, None)]
    pages = spark.createDataFrame(rows, "response_id bigint, shop_id bigint, batch_date string, page int, status int, "
                                        "body string").withColumn("fetched_at", F.lit(None).cast("timestamp"))
    verdicts = A.ingest_sales_api(pages, f"{workdir}/land")
    assert rows_of(verdicts.select("shop_id", "batch_date", "reason", "page", "records")) == sorted(
        [(1, None, "missing_page", 2, None), (None, day, "missing_page", 2, None), (1, day, None, None, 2)], key=repr)
    assert landing.landed_records(spark, f"{workdir}/land").count() == 2


def test_landed_files_are_parsed_once_for_their_records(spark, workdir):
    folder = f"{workdir}/land/shop_id=1/batch_date=2022-08-01"
    os.makedirs(folder)
    # Made-up files: a record that is null, an empty array and a text that is no array.
    for name, text in (("a", json.dumps([_sale("2022-08-01"), None])), ("b", "[]"), ("c", "x")):
        with open(f"{folder}/{name}.json", "w") as fh:
            fh.write(text)
    records = landing.landed_records(spark, f"{workdir}/land")
    assert sorted(str(r.client) for r in records.collect()) == ["A", "None"]
    assert records._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_days_to_resume_do_not_follow_the_day_log(spark, workdir, monkeypatch):
    days, out = ["2022-08-01", "2022-08-02"], f"{workdir}/land"
    pages = _pages(spark, [row for d in days for row in ((d, 1, 200, json.dumps([_sale(d)])), (d, 2, 204, None))])
    A.ingest_sales_api(pages, out, [(1, days[0])])
    asked, ingest = [], A.ingest_sales_api
    monkeypatch.setattr(A, "ingest_sales_api", lambda pages, out, todo: asked.append(todo) or ingest(pages, out, todo))
    assert A.resume_ingest(pages, out).count() == 2
    # Otherwise each logging would have the pages read and parsed again, and the days to land would change meanwhile.
    assert not any(landing.DAY_LOG in path for path in asked[0].inputFiles())
    assert [r.batch_date for r in asked[0].collect()] == days[1:]


def test_resume_redoes_a_day_stopped_while_it_was_replaced(spark, workdir):
    out, days = f"{workdir}/land", ["2022-08-01", "2022-08-02"]
    # A made-up name with characters that a delimited file would quote or trim.
    client = ' "a",\\b\n\u0001é '
    pages = _pages(spark, [row for d in days for row in ((d, 1, 200, json.dumps([_sale(d, client)])), (d, 2, 204, None))])
    A.ingest_sales_api(pages, out)
    landing._log_days(spark.createDataFrame([(1, days[0])], "shop_id bigint, batch_date string"), out, "started")
    shutil.rmtree(f"{out}/shop_id=1/batch_date={days[0]}")
    assert [r.batch_date for r in landing.complete_days(spark, out).collect()] == days[1:]
    got = A.resume_ingest(pages, out).collect()
    assert sorted((r.batch_date, r.client) for r in got) == [(d, client) for d in days]


def test_stage_rejects_bad_files(spark, workdir):
    land = f"{workdir}/land"
    good, bad_obj, zero = [f"{land}/shop_id=1/batch_date=2022-08-0{i}" for i in (1, 2, 3)]
    for d in (good, bad_obj, zero):
        os.makedirs(d)
    with open(f"{good}/sales_2022-08-01.json", "w") as fh:
        json.dump([_sale("2022-08-01"), _sale("2022-08-01", "B")], fh)
    with open(f"{bad_obj}/a.json", "w") as fh:
        json.dump(_sale("2022-08-02"), fh)
    open(f"{zero}/a.json", "w").close()
    good_rows, verdicts, failures = A.stage_days(spark, land)
    bad = {r.batch_date: r.bad_file for r in failures.collect()}
    assert set(bad) == {"2022-08-02", "2022-08-03"} and all(v.endswith("a.json") for v in bad.values())
    assert sorted(r.client for r in good_rows.collect()) == ["A", "B"]
    stage = f"{workdir}/stage"
    A.stage_sales_avro(spark, land, stage)
    back = landing.read_avro(spark, stage)
    assert sorted(r.client for r in back.collect()) == ["A", "B"]
    schema = spark.read.format(landing.AVRO_FORMAT).load(stage).schema
    assert [f.name for f in schema.fields][:4] == ["client", "purchase_date", "product", "price"]


def test_rerun_is_stable_counts(spark, sf01, workdir):
    a = A.sales_api_to_avro(spark, A._pages(spark, sf01), f"{workdir}/l", f"{workdir}/s", f"{workdir}/r")
    first = Counter(tuple(r) for r in a.collect())
    b = A.sales_api_to_avro(spark, A._pages(spark, sf01), f"{workdir}/l", f"{workdir}/s", f"{workdir}/r")
    assert Counter(tuple(r) for r in b.collect()) == first
    assert spark.read.parquet(f"{workdir}/r").where(F.col("step") == "ingest").count() > 0


@pytest.mark.parametrize("body,kind", [
    ('[{"client": "a"}] more', "json"), ('{"data": []} {}', "json"), ('{"data": "[]"}', "shape"), ('{"data": "{}"}', "shape"),
    ('{"data": "[{}]"}', "shape"), ('{"data": {}}', "end"), ('{"data": []}', "end"), ("[]", "end"), ("{}", "end"),
    ('{"data": {"x": 1}}', "shape"), ('{"data": [{"client": "a"}]}', "records"), ("3", "shape"), ("[{", "json"),
    ("null", "end"), ("false", "end"), (" 0 ", "end"), ("0.0", "end"), ('""', "end"), ("true", "shape"), ('"0"', "shape"),
    ('{"data": null}', "end"), ('{"data": false}', "end"), ('{"data": 0}', "end"), ('{"data": ""}', "end"),
    ('{"data": "0"}', "shape"), ('{"data": "false"}', "shape"), ('{"data": true}', "shape"), ("", "json"), ("0x", "json")])
def test_kind_of_a_body(spark, body, kind):
    # Made-up responses.
    page = spark.createDataFrame([(1, 1, "2023-01-31", 1, 200, body)], "response_id long, shop_id long, batch_date string, "
                                 "page int, status int, body string").withColumn("fetched_at", F.current_timestamp())
    assert api_pages.classify_pages(page).first()["kind"] == kind


def test_latest_response_of_a_page_counts(spark):
    day = "2022-08-01"
    pages = [(1, 1, day, 1, 200, json.dumps([_sale(day, "old")]), 5), (9, 1, day, 1, 200, json.dumps([_sale(day, "new")]), 6),
             (3, 1, day, 1, 200, json.dumps([_sale(day, "lower id")]), 6), (4, 1, day, 2, 404, None, 1)]
    frame = spark.createDataFrame(pages, "response_id bigint, shop_id bigint, batch_date string, page int, status int, "
                                         "body string, at int").withColumn("fetched_at", F.timestamp_seconds("at"))
    assert [r.client for r in api_pages.ingest(frame)[1].collect()] == ["new"]


def test_text_behind_a_landed_array_fails_its_day(spark, workdir):
    folder = f"{workdir}/land/shop_id=1/batch_date=2022-08-01"
    os.makedirs(folder)
    with open(f"{folder}/a.json", "w") as fh:
        fh.write(json.dumps([_sale("2022-08-01")]) + " more")
    assert [r.reason for r in A.stage_days(spark, f"{workdir}/land")[2].collect()] == ["file"]


def test_empty_days_are_staged_in_one_write(spark, workdir):
    context = spark.sparkContext
    days = [f"2022-08-{number:02d}" for number in range(1, 21)]

    def stage(group: str) -> int:
        """Stage the landing and count the Spark jobs that it takes."""
        context.setJobGroup(group, "staging")
        A.stage_sales_avro(spark, f"{workdir}/land", f"{workdir}/avro")
        context.setLocalProperty("spark.jobGroup.id", None)
        return len(context.statusTracker().getJobIdsForGroup(group))

    A.ingest_sales_api(_pages(spark, [row for d in days for row in ((d, 1, 200, json.dumps([_sale(d)])), (d, 2, 204, None))]),
                       f"{workdir}/land")
    jobs = stage("days with sales")
    assert landing.read_avro(spark, f"{workdir}/avro").count() == 20
    A.ingest_sales_api(_pages(spark, [(d, 1, 204, None) for d in days[1:]]), f"{workdir}/land")
    assert stage("empty days") < jobs + len(days) // 2
    assert [row.batch_date for row in landing.read_avro(spark, f"{workdir}/avro").collect()] == days[:1]
    for day in days[1:]:
        files = spark.read.format(landing.AVRO_FORMAT).load(f"{workdir}/avro/shop_id=1/batch_date={day}")
        assert files.columns == A.RECORD_FIELDS and files.count() == 0


def _checksums(folder: str) -> list[str]:
    return [name for path, _, names in os.walk(folder) if "batch_date=" in path for name in names if name.endswith(".crc")]


def test_landed_days_have_no_checksum_files(spark, sf001, workdir):
    A.ingest_sales_api_job(spark, sf001, out=f"{workdir}/landing")
    assert _checksums(f"{workdir}/landing") == []


def test_staged_days_have_no_checksum_files(spark, sf001, workdir):
    A.stage_sales_avro_job(spark, sf001, stage_root=f"{workdir}/staging")
    assert os.listdir(f"{workdir}/staging") and _checksums(f"{workdir}/staging") == []


def test_pages_are_parsed_once_for_their_sales(spark):
    sale = {"client": "c", "purchase_date": "2023-01-31", "product": "lamp", "price": 3}
    bodies = [json.dumps([sale, {}]), json.dumps({"data": [sale]}), json.dumps([None, sale]), "[]", "[1]", "x", None]
    pages = spark.createDataFrame([(n, 1, "2023-01-31", n, 200, body, None) for n, body in enumerate(bodies)],
                                  "response_id long, shop_id long, batch_date string, page int, status int, "
                                  "body string, fetched_at timestamp")
    classified = api_pages.classify_pages(pages)
    sales = api_pages.day_records(classified, classified.select("response_id", "shop_id", "batch_date", "page"))
    assert sorted((row.page, row.pos, row.price) for row in sales.collect() if row.price) == [(0, 0, 3), (1, 0, 3), (2, 1, 3)]
    assert sales.count() == 5
    # One parser for a bare array and one for an array under "data"; a page goes through one of them.
    plan = sales.select("page", "price")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 2
