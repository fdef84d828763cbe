"""Propensity features against pandas, and the model output's shape."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from lakeworks.plans import propensity, retail


def test_cutoffs():
    days = propensity.cutoff_days(dt.date(2022, 8, 1), dt.date(2022, 9, 30))
    assert days == [dt.date(2022, 8, 21), dt.date(2022, 8, 31), dt.date(2022, 9, 10), dt.date(2022, 9, 20),
                    dt.date(2022, 9, 30)]


def test_features_match_pandas(spark, sf01):
    sales = retail.silver_sales_from(spark, sf01)
    gold = retail.gold_from(spark, sf01)
    cut = [dt.date(2022, 8, 21), dt.date(2022, 9, 10)]
    got = {(r.client_id, r.cutoff): r for r in
           propensity.window_features(sales, propensity.customer_base(gold), cut).collect()}
    s = sales.toPandas()
    s["tv"] = s.product_name.fillna("").str.lower().str.contains("tv")
    for cid in list({k[0] for k in got})[:40]:
        mine = s[s.client_id == cid]
        for t in cut:
            before = mine[mine.purchase_date <= t]
            after = mine[(mine.purchase_date > t) & (mine.purchase_date <= t + dt.timedelta(days=10))]
            r = got[(cid, t)]
            assert r.purchases == len(before) and r.tv_purchases == before.tv.sum()
            assert abs(r.spend - float(pd.to_numeric(before.price).fillna(0).sum())) < 1e-6
            assert r.label == (1.0 if after.tv.any() else 0.0)


def test_scores_every_customer(spark, sf01):
    out = propensity.tv_buyer_propensity_job(spark, sf01)
    rows = out.collect()
    gold_clients = retail.gold_from(spark, sf01).select("client_id").distinct().count()
    assert len(rows) == gold_clients
    assert all(0.0 <= r.tv_probability <= 1.0 for r in rows)
    assert 0.0 <= rows[0].holdout_auc <= 1.0
