"""Golden cases for dense matrices, transposition and cosine similarity."""

import numpy as np
import pandas as pd

from sparkmining.operators import nearest

VECTORS = [(10, [1.0, 0.0]), (20, [0.0, 1.0]), (30, [3.0, 4.0]), (40, [-1.0, 0.0]), (50, [0.0, 0.0])]


def test_blocked_cosine_golden(spark):
    vecs = spark.createDataFrame(VECTORS, "id long, features array<double>")
    got = nearest.top_k_cosine(vecs, k=2, block_rows=2).collect()
    top = {(r["item_id"], r["rank"]): (r["neighbor_id"], round(r["similarity"], 9)) for r in got}
    assert top[(30, 1)] == (20, 0.8) and top[(30, 2)] == (10, 0.6)
    assert top[(10, 1)] == (30, 0.6) and top[(10, 2)] == (20, 0.0)
    assert not any(item == 50 or n == 50 for (item, _), (n, _) in top.items())


def test_blocked_cosine_matches_numpy(spark):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(300, 6))
    data[::37] = np.round(data[::37])  # a few repeated directions make ties
    vecs = spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(data)], "id long, features array<double>")
    got = {}
    for r in nearest.top_k_cosine(vecs, k=5, block_rows=64).collect():
        got.setdefault(r["item_id"], []).append((r["rank"], r["neighbor_id"], r["similarity"]))
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    sims = unit @ unit.T
    for i in range(len(data)):
        order = sorted((j for j in range(len(data)) if j != i), key=lambda j: (-sims[i, j], j))[:5]
        mine = [n for _, n, _ in sorted(got[i])]
        assert [round(sims[i, j], 9) for j in mine] == [round(sims[i, j], 9) for j in order]


def test_cosine_search_with_copies_and_clusters(spark, scratch):
    # Clusters, and one vector shared by a third of all rows: copies tie, smaller ids win.
    rng = np.random.default_rng(8)
    data = np.repeat(rng.normal(size=(10, 4)), 30, axis=0) + rng.normal(scale=0.01, size=(300, 4))
    data[::3] = data[0]
    vecs = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(data)], "id long, features array<double>")
    got = {}
    for r in nearest.top_k_cosine(vecs, k=4, block_rows=16).orderBy("rank").collect():
        got.setdefault(r["item_id"], []).append(r["neighbor_id"])
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    sims = np.round(unit @ unit.T, 12)
    for i in range(len(data)):
        assert got[i] == sorted((j for j in range(len(data)) if j != i), key=lambda j: (-sims[i, j], j))[:4]


def test_far_blocks_are_not_visited():
    pivots = np.eye(3)
    groups = pd.DataFrame({"pivot": [0, 1, 2], "cuts": [1, 2, 1], "reach": [0.1, 0.1, 1.5]})
    asked = pd.DataFrame({"point": [7, 8], "unit": [[1.0, 0.0, 0.0]] * 2, "block": [0, 0], "bar": [0.9, -2.0]})
    visits = pd.concat(nearest._blocks_within_reach(pivots, groups)([asked]))
    assert list(zip(visits["point"], visits["block"])) == [(7, 3), (8, 1), (8, 2), (8, 3)]
