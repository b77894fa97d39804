"""Graph algorithms against brute-force versions, and the estimates against exact counts."""

import os
from collections import defaultdict

import numpy as np
import pytest

from mailsift.operators import analytics, approx, graph


def mail(spark, folder):
    return spark.read.parquet(os.path.join(folder, "mail_archive.parquet"))


def components_brute(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    out = {}
    for group in members.values():
        smallest = min(group, key=lambda s: s.encode())
        for x in group:
            out[x] = smallest
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components(spark, tables, scale):
    edges = graph.communication_edges(mail(spark, tables(scale))).cache()
    pairs = [(r["sender"], r["recipient"]) for r in edges.collect()]
    got = {r["address"]: r["component"] for r in graph.connected_components(edges).collect()}
    assert got == components_brute(pairs)


def test_components_long_chain(spark):
    # A made-up chain and a separate pair: the rounds must join the whole chain.
    names = [f"n{i:03d}" for i in range(60)]
    rows = [(names[i + 1], names[i], 1) for i in range(59)] + [("z1", "z2", 1), ("self", "self", 1)]
    edges = spark.createDataFrame(rows, "sender string, recipient string, messages long")
    got = {r["address"]: r["component"] for r in graph.connected_components(edges).collect()}
    assert all(got[n] == "n000" for n in names)
    assert got["z1"] == got["z2"] == "z1" and got["self"] == "self"


def test_pagerank(spark, tables):
    edges = graph.communication_edges(mail(spark, tables("sf0.01"))).cache()
    rows = edges.collect()
    nodes = sorted({r["sender"] for r in rows} | {r["recipient"] for r in rows})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out_w = defaultdict(float)
    for r in rows:
        out_w[r["sender"]] += r["messages"]
    m = np.zeros((n, n))
    for r in rows:
        m[idx[r["recipient"]], idx[r["sender"]]] += r["messages"] / out_w[r["sender"]]
    dangling = np.array([1.0 if out_w.get(x, 0) == 0 else 0.0 for x in nodes])
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = 0.15 / n + 0.85 * (m @ rank + dangling @ rank / n)
        if np.abs(new - rank).max() < 1e-16:
            rank = new
            break
        rank = new
    got = {r["address"]: r["rank"] for r in graph.pagerank(edges).collect()}
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("mailsift_pagerank_links_")]
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for x in nodes:
        assert abs(got[x] - rank[idx[x]]) <= 1e-6 * rank[idx[x]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_within_bounds(spark, tables, scale):
    m = mail(spark, tables(scale))
    exact = analytics.distinct_sender_count(m).first()["count"]
    est = approx.approx_distinct_senders(m).first()["senders"]
    assert abs(est - exact) <= 0.05 * exact
    n = m.count()
    counts = {r["from"]: r["count"] for r in analytics.sender_counts(m).collect()}
    heavy = {r["from"]: r["approx_count"] for r in approx.heavy_senders(m, 0.01).collect()}
    assert all(s in heavy for s, c in counts.items() if c >= 0.01 * n)
    assert all(counts[s] >= 0.005 * n and abs(c - counts[s]) <= 0.001 * n for s, c in heavy.items())
    lengths = sorted(len(r["body"]) for r in m.select("body").collect())
    q = {r["p"]: r["length"] for r in approx.body_length_quantiles(m).collect()}
    assert sorted(q) == [0.5, 0.9, 0.99, 0.999]
    for p, v in q.items():
        assert v in lengths
        lo, hi = lengths.index(v), len(lengths) - 1 - lengths[::-1].index(v)
        assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n


def test_a_busy_sender_is_split_and_limits_are_errors(spark, monkeypatch):
    star = [("hub", f"leaf{i:03d}", 1 + i % 3) for i in range(200)] + [(f"leaf{i:03d}", "hub", 1) for i in range(0, 200, 2)] + [("x", "y", 1)]
    edges = spark.createDataFrame(star, "sender string, recipient string, messages long")
    whole = {r.address: r.rank for r in graph.pagerank(edges).collect()}
    monkeypatch.setattr(graph, "LINKS_PER_PIECE", 10)
    split = {r.address: r.rank for r in graph.pagerank(edges).collect()}
    assert set(split) == set(whole) and all(abs(split[a] - whole[a]) < 1e-9 for a in whole)
    assert max(whole, key=whole.get) == "hub"
    parts = {r.address: r.component for r in graph.connected_components(edges).collect()}
    assert parts["leaf199"] == parts["hub"] == "hub" and parts["y"] == "x"
    with pytest.raises(RuntimeError):
        graph.pagerank(edges, max_rounds=2)
    with pytest.raises(RuntimeError):
        chain = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)], "sender string, recipient string")
        graph.connected_components(chain, max_rounds=1)
