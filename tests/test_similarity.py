"""Cosine pairs and top-k neighbours agree with DuckDB within float tolerance."""

import pytest

from sparkmining.plans import model_jobs, model_sql
from tests.conftest import data_dir
from tests.oracle import run_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cosine_pairs_and_top_k(spark, folder):
    tables = data_dir(folder)
    got = {(r["id_a"], r["id_b"]): r["similarity"] for r in model_jobs.cosine_pairs(spark, tables).collect()}
    ref = {(a, b): s for a, b, s in run_sql(model_sql.COSINE_PAIRS_SQL, tables)}
    assert got.keys() == ref.keys()
    assert all(abs(got[p] - ref[p]) <= 1e-9 for p in ref)
    neighbours = {}
    for (a, b), s in ref.items():
        neighbours.setdefault(a, []).append((s, b))
        neighbours.setdefault(b, []).append((s, a))
    for r in model_jobs.top_k_similar(spark, tables).collect():
        ranked = sorted(neighbours[r["item_id"]], key=lambda x: (-x[0], x[1]))
        assert len(ranked) >= r["rank"]
        assert abs(ranked[r["rank"] - 1][0] - r["similarity"]) <= 1e-9


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sampled_neighbours_recall_and_exactness(spark, folder):
    tables = data_dir(folder)
    exact_pairs = {(a, b): s for a, b, s in run_sql(model_sql.COSINE_PAIRS_SQL, tables)}
    kth = {}
    n_exact = 0
    for r in model_jobs.top_k_similar(spark, tables).collect():
        kth[r["item_id"]] = min(kth.get(r["item_id"], 2.0), r["similarity"])
        n_exact += 1
    matched = 0
    for r in model_jobs.approx_similar_items(spark, tables).collect():
        pair = tuple(sorted((r["item_id"], r["neighbor_id"])))
        assert pair in exact_pairs
        assert abs(exact_pairs[pair] - r["similarity"]) <= 1e-9 * max(1.0, abs(exact_pairs[pair]))
        assert 1 <= r["rank"] <= 5
        matched += r["similarity"] >= kth[r["item_id"]] - 1e-12
    assert matched >= 0.9 * n_exact
