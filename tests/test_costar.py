"""Co-star graph jobs against brute-force graph code over the same rows."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pandas as pd
import pytest

from row_checks import duck_rows, rows_of
from lakeworks.plans import costar


def _graph(root):
    fa = pd.read_parquet(f"{root}/film_actor.parquet")
    actors = pd.read_parquet(f"{root}/actor.parquet")
    nodes = set(actors.actor_id) | set(fa.actor_id)
    by_film = defaultdict(set)
    for a, f in zip(fa.actor_id, fa.film_id):
        by_film[f].add(a)
    adj = defaultdict(set)
    for cast in by_film.values():
        for a in cast:
            adj[a] |= cast - {a}
    return sorted(nodes), adj, actors


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def setup(request, data_root):
    root = f"{data_root}/{request.param}"
    return root, _graph(root)


def test_pairs(spark, setup):
    root, _ = setup
    assert rows_of(costar.actor_costar_pairs_job(spark, root)) == duck_rows(root, costar.ACTOR_COSTAR_PAIRS_SQL)


def test_components(spark, setup):
    root, (nodes, adj, _) = setup
    comp = {}
    for n in nodes:
        if n in comp:
            continue
        seen, q = {n}, deque([n])
        while q:
            for m in adj[q.popleft()]:
                if m not in seen:
                    seen.add(m)
                    q.append(m)
        low = min(seen)
        for m in seen:
            comp[m] = low
    assert rows_of(costar.actor_costar_components_job(spark, root)) == sorted(comp.items(), key=repr)


def test_distance(spark, setup):
    root, (nodes, adj, actors) = setup
    src = int(actors.actor_id.min())
    hops, q = {src: 0}, deque([src])
    while q:
        v = q.popleft()
        for m in adj[v]:
            if m not in hops:
                hops[m] = hops[v] + 1
                q.append(m)
    assert rows_of(costar.actor_costar_distance_job(spark, root)) == sorted(hops.items(), key=repr)


def test_pagerank(spark, setup):
    root, (nodes, adj, _) = setup
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    r = np.full(n, 1.0 / n)
    deg = np.array([len(adj[v]) for v in nodes], dtype=float)
    for _ in range(500):
        new = np.full(n, 0.15 / n) + 0.85 * r[deg == 0].sum() / n
        for v in nodes:
            for u in adj[v]:
                new[idx[v]] += 0.85 * r[idx[u]] / deg[idx[u]]
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    got = {row.actor_id: row.rank for row in costar.actor_pagerank_job(spark, root).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) <= 1e-3 * r[idx[v]]


def test_unknown_source_gives_no_rows(spark, sf001):
    from lakeworks.session import load_table
    actor, fa = load_table(spark, sf001, "actor"), load_table(spark, sf001, "film_actor")
    assert costar.actor_costar_distance(actor, fa, source=-1).count() == 0
