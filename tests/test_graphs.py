"""Graph analytics against straightforward in-memory versions on small inputs."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators.graph import connected_components
from quarry.operators.dedup import keep_first
from quarry.plans import graphs


def _first_docs(spark, source, table, key):
    return keep_first(spark.read.parquet(f"{source}/{table}.parquet"), key, "_id").collect()


def brute_pagerank(lists, d=0.85):
    nodes = sorted({p for ps in lists for p in (ps or []) if p is not None})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for ps in lists:
        ps = ps or []
        for a, b in zip(ps, ps[1:]):
            if a is not None and b is not None and a != b:
                w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        has = out > 0
        contrib = (r[has, None] * w[has] / out[has, None]).sum(axis=0)
        new = (1 - d) / n + d * (contrib + r[~has].sum() / n)
        if np.abs(new - r).sum() < 1e-15:
            r = new
            break
        r = new
    ins = (w > 0).sum(axis=0)
    outs = (w > 0).sum(axis=1)
    return {p: (r[i], int(ins[i]), int(outs[i])) for p, i in idx.items()}


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_pagerank_matches_power_iteration(spark, request, where):
    source = request.getfixturevalue(where)
    docs = _first_docs(spark, source, "user_sessions_src", "session_id")
    expected = brute_pagerank([d.pages_visited for d in docs])
    got = {r.page: (r.pagerank, r.in_links, r.out_links) for r in graphs.page_rank_sessions(spark, source).collect()}
    assert set(got) == set(expected)
    assert sum(v[0] for v in got.values()) == pytest.approx(1.0, abs=1e-9)
    for page, (rank, ins, outs) in expected.items():
        assert got[page][0] == pytest.approx(rank, rel=1e-7, abs=1e-12)
        assert got[page][1:] == (ins, outs)


def brute_components(lists):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for items in lists:
        items = [i for i in (items or []) if i is not None]
        for i in items:
            parent.setdefault(i, i)
        for a, b in zip(items, items[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_components_match_union_find(spark, request, where):
    source = request.getfixturevalue(where)
    docs = _first_docs(spark, source, "user_recommendations_src", "user_id")
    expected = brute_components([d.recommended_products for d in docs])
    got = {r.product_id: (r.component_id, r.component_size)
           for r in graphs.product_co_recommendation_components(spark, source).collect()}
    assert got == expected


def test_components_on_a_chain(spark, scratch):
    # made-up recommendation lists forming a chain a-b, b-c, c-d and a separate pair x-y, plus a loner
    rows = [("1", "u1", ["b", "a"], None), ("2", "u2", ["c", "b"], None), ("3", "u3", ["d", "c", "d"], None),
            ("4", "u4", ["y", "x"], None), ("5", "u5", ["solo"], None), ("6", "u6", [None], None)]
    path = str(scratch / "chain")
    spark.createDataFrame(rows, "_id string, user_id string, recommended_products array<string>, last_updated string") \
        .write.mode("overwrite").parquet(f"{path}/user_recommendations_src.parquet")
    got = {r.product_id: (r.component_id, r.component_size)
           for r in graphs.product_co_recommendation_components(spark, path).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "x": ("x", 2), "y": ("x", 2),
                   "solo": ("solo", 1)}


def test_long_chain_is_one_component(spark):
    rows = [(g, i) for g in range(300) for i in (g, g + 1)]
    found = connected_components(spark.createDataFrame(rows, "group long, item long")).collect()
    assert {(r.component, r.component_size) for r in found} == {(0, 301)} and len(found) == 301
