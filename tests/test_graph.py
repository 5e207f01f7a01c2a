import numpy as np

from pulseboard.operators import graph


def brute_pagerank(edges, damping=0.85, tol=1e-12):
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = {}
    for a, b in set(edges):
        out.setdefault(a, []).append(b)
    r = np.full(n, 1.0 / n)
    while True:
        new = np.full(n, (1 - damping) / n)
        dangling = sum(r[ix[v]] for v in nodes if v not in out)
        new += damping * dangling / n
        for a, targets in out.items():
            for b in targets:
                new[ix[b]] += damping * r[ix[a]] / len(targets)
        if np.abs(new - r).max() <= tol:
            return dict(zip(nodes, new))
        r = new


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "c"), ("e", "d"), ("a", "f"), ("b", "f"),
             ("g", "h"), ("a", "b")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.rank for r in graph.pagerank(df, tol=1e-12).collect()}
    want = brute_pagerank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def test_pagerank_deals_the_edges_once(spark):
    ring = spark.range(50).selectExpr("concat('U', id) AS src", "concat('U', (id + 1) % 50) AS dst")
    ranks = graph.pagerank(ring)
    assert {round(r.rank, 9) for r in ranks.collect()} == {0.02}
    # A round joins ranks to edges that stay in place, and copies no rows.
    assert "explode" not in ranks._jdf.queryExecution().optimizedPlan().toString()


def test_connected_components_against_union_find(spark):
    edges = [("u3", "u1"), ("u1", "u2"), ("u9", "u8"), ("u5", "u4"), ("u4", "u6"), ("u6", "u5"),
             ("u7", "u8")]
    df = spark.createDataFrame(edges, "src string, dst string")
    rows = {r.node: (r.component, r.size) for r in graph.connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    for root, members in groups.items():
        for v in members:
            assert rows[v] == (min(members), len(members))


def test_long_chain_is_one_component(spark):
    chain = spark.range(1500).selectExpr("id AS src", "id + 1 AS dst")
    assert graph.component_labels(chain).groupBy("component").count().collect() == [(0, 1501)]
