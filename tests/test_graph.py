"""Golden cases and brute-force checks for edges, wedges and triangle counts."""

import itertools
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkmining.operators import graph
from sparkmining.sources import edges as esrc
from sparkmining.sources.tables import EDGE_LINES

GOLDEN = "1 2, 2 1, 1 3, 3 1, 2 3, 3 2, 1 2, 2 10, 10 3, 1 10, 4 4, 10 11, 3 7, 7 10, 0 1, 0 2".split(", ")


def edges_df(spark, lines):
    rows = [("c.txt", i + 1, line, None) for i, line in enumerate(lines)]
    return esrc.valid_edges(esrc.parse_edge_lines(spark.createDataFrame(rows, EDGE_LINES))).select("src", "dst")


def count(df):
    return df.first()["triangles"]


def brute_triangles(pairs):
    adj = {}
    for a, b in pairs:
        if a != b:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
    return sum(1 for x, y, z in itertools.combinations(sorted(adj), 3) if y in adj[x] and z in adj[x] and z in adj[y])


def test_golden_counts(spark):
    e = edges_df(spark, GOLDEN)
    simple = graph.undirected_edges(e)
    assert simple.count() == 11
    assert count(graph.triangle_count(simple)) == 6
    mutual = graph.mutual_edges(e)
    assert mutual.count() == 3
    assert count(graph.triangle_count(mutual)) == 1


def test_string_order_wedges_and_closed(spark):
    simple = graph.undirected_edges(edges_df(spark, GOLDEN))
    assert graph.wedges(simple).count() == 10
    closed = {(r["v"], r["w"]): r["n"] for r in graph.closed_wedges(simple).collect()}
    assert closed == {("1", "2"): 1, ("10", "2"): 1, ("10", "3"): 1, ("2", "3"): 2, ("3", "7"): 1}


def test_partitioned_counts(spark):
    numeric = edges_df(spark, GOLDEN).selectExpr("CAST(src AS BIGINT) src", "CAST(dst AS BIGINT) dst")
    simple = graph.undirected_edges(numeric)
    rows = graph.partitioned_triangle_count(simple, 4, 3).orderBy("p1", "p2", "p3").collect()
    got = [(r["p1"], r["p2"], r["p3"], r["n_local"], r["n_owned"]) for r in rows]
    assert got == [(0, 1, 2, 2, 2), (0, 1, 3, 5, 3), (0, 2, 3, 2, 0), (1, 2, 3, 1, 1)]
    edges_per = {(r["p1"], r["p2"], r["p3"]): 0 for r in rows}
    for r in graph.partition_subgraphs(simple, 4, 3).collect():
        edges_per[(r["p1"], r["p2"], r["p3"])] += 1
    assert edges_per == {(0, 1, 2): 6, (0, 1, 3): 9, (0, 2, 3): 7, (1, 2, 3): 4}


def test_special_graphs(spark):
    assert count(graph.triangle_count(graph.undirected_edges(edges_df(spark, ["# only a comment"])))) == 0
    star = [f"0 {i}" for i in range(1, 8)]
    assert count(graph.triangle_count(graph.undirected_edges(edges_df(spark, star)))) == 0
    k5 = [f"{a} {b}" for a, b in itertools.combinations(range(5), 2)]
    assert count(graph.triangle_count(graph.undirected_edges(edges_df(spark, k5)))) == 10
    cycle = edges_df(spark, ["1 2", "2 3", "3 1"])
    assert count(graph.triangle_count(graph.undirected_edges(cycle))) == 1
    assert count(graph.triangle_count(graph.mutual_edges(cycle))) == 0


def test_edge_line_rules(spark):
    # Made-up crawl lines, one per rule.
    lines = ["1\t2", "1  2", " 1 2", "1 2 ", "1 2 3 4", "#x y", "1", "", "007 7\r", "a b", "1 2\r\r"]
    parsed = esrc.parse_edge_lines(spark.createDataFrame([("c", i, l, None) for i, l in enumerate(lines)], EDGE_LINES))
    got = [(r["is_comment"], r["reason"]) for r in parsed.orderBy("line_no").collect()]
    assert got == [
        (False, "too_few_fields"), (False, "empty_id"), (False, "empty_id"), (False, None), (False, None),
        (True, None), (False, "too_few_fields"), (False, "too_few_fields"), (False, None), (False, None),
        (False, None),
    ]
    numeric = esrc.numeric_edges(parsed).orderBy("line_no").collect()
    assert [(r["src"], r["dst"], r["reason"]) for r in numeric] == [
        (1, 2, None), (1, 2, None), (7, 7, None), (None, None, "non_numeric_id"), (None, None, "non_numeric_id")
    ]


def test_support_clustering_truss_agree(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randrange(30), rnd.randrange(30)) for _ in range(160)]
    e = spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "src string, dst string")
    simple = graph.undirected_edges(e)
    total = brute_triangles([(str(a), str(b)) for a, b in pairs])
    support = graph.edge_support(simple).collect()
    assert sum(r["support"] for r in support) == 3 * total
    lcc = graph.local_clustering(simple).collect()
    assert sum(r["triangles"] for r in lcc) == 3 * total
    truss = graph.k_truss(simple, 4).collect()
    kept = {(r["src"], r["dst"]): r["support"] for r in truss}
    assert kept == brute_truss({(r["src"], r["dst"]) for r in simple.collect()}, 4)


def brute_truss(edges, k):
    """Peel edges in fewer than k - 2 triangles until none is left to peel."""
    edges = set(edges)
    while True:
        adj = {}
        for a, b in edges:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
        support = {(a, b): len(adj[a] & adj[b]) for a, b in edges}
        weak = {e for e, s in support.items() if s < k - 2}
        if not weak:
            return support
        edges -= weak


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14)), max_size=60))
def test_counts_match_brute_force(spark, pairs):
    e = spark.createDataFrame([(str(a), str(b)) for a, b in pairs] or [], "src string, dst string")
    simple = graph.undirected_edges(e)
    expected = brute_triangles([(str(a), str(b)) for a, b in pairs])
    assert count(graph.triangle_count(simple)) == expected
    closed = graph.closed_wedges(simple).collect()
    assert sum(r["n"] for r in closed) == expected


def test_estimate_of_an_empty_graph_is_zero(spark):
    empty = graph.undirected_edges(spark.createDataFrame([], "src string, dst string"))
    assert graph.approx_triangle_count(empty).first()["triangles_est"] == 0


def test_buckets_of_18_digit_ids(spark):
    """One triangle of ids that a double can't tell apart from the next bucket's first."""
    width, top = 250_000_000_000_000_000, 999_999_999_999_999_999
    simple = spark.createDataFrame([(1, top), (top - 1, top), (1, top - 1)], "src long, dst long")
    assert graph.partitioned_triangle_count(simple, 4, width).agg({"n_owned": "sum"}).first()[0] == 1
    assert graph.partition_subgraphs(simple, 4, width).count() > 0


def test_sampled_estimates_are_close(spark):
    rnd = random.Random(11)
    pairs = set()
    for block in range(12):
        members = [block * 20 + i for i in range(20)]
        for a, b in itertools.combinations(members, 2):
            if rnd.random() < 0.6:
                pairs.add((str(a), str(b)))
    e = spark.createDataFrame(sorted(pairs), "src string, dst string")
    simple = graph.undirected_edges(e)
    exact = count(graph.triangle_count(simple))
    found = [graph.approx_triangle_count(simple, seed=s, pilot=2000).first()["triangles_est"] for s in range(6)]
    assert len(set(found)) > 1
    assert all(abs(est - exact) <= 0.05 * exact for est in found)


def test_estimate_where_few_wedges_close(spark):
    """All pairs of two groups, which close no wedge, and 40 triangles apart from them."""
    pairs = [(f"a{i}", f"b{j}") for i in range(60) for j in range(60)]
    pairs += [(f"t{i}{x}", f"t{i}{y}") for i in range(40) for x, y in ("xy", "yz", "xz")]
    simple = graph.undirected_edges(spark.createDataFrame(pairs, "src string, dst string"))
    found = [graph.approx_triangle_count(simple, seed=s, pilot=10).first()["triangles_est"] for s in range(4)]
    assert all(abs(est - 40) <= 2 for est in found), found


def test_pagerank_is_the_stationary_share(spark):
    draw = np.random.default_rng(6)
    follows = {(int(a), int(b)) for a, b in draw.integers(0, 30, (60, 2)) if a != b and a > 3}  # 0 to 3 follow nobody
    rows = spark.createDataFrame([(str(a), str(b)) for a, b in follows], "src string, dst string")
    nodes = sorted({n for f in follows for n in f})
    step = np.zeros((len(nodes), len(nodes)))
    for a, b in follows:
        step[nodes.index(b), nodes.index(a)] = 1
    step = np.where(step.sum(axis=0) > 0, step / np.maximum(step.sum(axis=0), 1), 1 / len(nodes))
    expected = np.linalg.solve(np.eye(len(nodes)) - 0.85 * step, np.full(len(nodes), 0.15 / len(nodes)))
    found = {int(r.node): r.pagerank for r in graph.pagerank(rows).collect()}
    assert sorted(found) == nodes and np.allclose([found[n] for n in nodes], expected, rtol=1e-5)
    assert graph.pagerank(rows.limit(0)).count() == 0
