"""Call-graph algorithms against plain Python versions of the same definitions."""

from __future__ import annotations

import numpy as np

from subscriber_reports.operators.graph import connected_components, pagerank
from subscriber_reports.plans import graph_reports as gr
from subscriber_reports.plans.usage_reports import call_pairs
from subscriber_reports.sources.tables import read_table


def _edges(spark, folder):
    pairs = call_pairs(read_table(spark, folder, "usage_records"), read_table(spark, folder, "subscribers"))
    return [(r.caller_id, r.callee_id, r.n_calls + r.n_messages) for r in pairs.collect()
            if r.caller_id != r.callee_id]


def test_components_match_union_find(spark, sf_dir):
    edges = _edges(spark, sf_dir)
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict[int, list[int]] = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    expected = {n: (min(m), len(m)) for m in members.values() for n in m}
    got = {r.subscriber_id: (r.component_id, r.component_size)
           for r in gr.call_graph_components(spark, sf_dir).collect()}
    assert got == expected


def test_components_of_a_long_chain(spark):
    # A made-up chain 0-1-...-40 plus a separate pair 100-101.
    rows = [(i, i + 1) for i in range(40)] + [(101, 100)]
    labels = {r.node: r.component for r in connected_components(
        spark.createDataFrame(rows, "src long, dst long")).collect()}
    assert all(labels[i] == 0 for i in range(41)) and labels[100] == labels[101] == 100


def test_pagerank_matches_power_iteration(spark, sf_dir):
    edges = _edges(spark, sf_dir)
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, weight in edges:
        w[index[a], index[b]] += weight
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = rank[out == 0].sum()
        inflow = (rank[out > 0] / out[out > 0]) @ w[out > 0]
        new = 0.15 / n + 0.85 * (inflow + dangling / n)
        if np.abs(new - rank).max() < 1e-12:
            rank = new
            break
        rank = new
    got = {r.subscriber_id: r.rank for r in gr.call_graph_pagerank(spark, sf_dir).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[x] - rank[index[x]]) for x in nodes) < 1e-8


def test_pagerank_of_a_small_graph(spark):
    # A made-up triangle with one dangling node.
    df = spark.createDataFrame([(1, 2, 1), (2, 3, 1), (3, 1, 2), (3, 4, 1)], "src long, dst long, weight long")
    ranks = {r.node: r.rank for r in pagerank(df).collect()}
    assert abs(sum(ranks.values()) - 1.0) < 1e-9
