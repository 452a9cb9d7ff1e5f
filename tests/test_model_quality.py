"""Model quality and keyed-table laws on the sf0.01 tables."""

from sparkmining.plans import model_jobs, text_jobs
from tests.conftest import data_dir


def test_als_beats_item_mean(spark):
    tables = data_dir("sf0.01")
    model_rmse = model_jobs.rmse(spark, tables).first()["rmse"]
    baseline = model_jobs.item_mean_baseline_rmse(spark, tables).first()["rmse"]
    assert model_rmse < baseline


def test_upsert_keeps_other_cells_and_rises(spark):
    tables = data_dir("sf0.001")
    before = {tuple(r[:3]): (r["value"], r["version"]) for r in text_jobs.scan_term_cells(spark, tables).collect()}
    after = {tuple(r[:3]): (r["value"], r["version"]) for r in text_jobs.upsert_term_stats(spark, tables).collect()}
    means = {r["term"]: r["avg_tf"] for r in text_jobs.build_filtered_index(spark, tables).collect()}
    top = max(v for _, v in before.values())
    for cell, (value, version) in after.items():
        term, family, qualifier = cell
        if family == "content" and qualifier == "count" and term in means:
            assert float(value) == means[term] and version > top
        else:
            assert before[cell] == (value, version)


def test_best_model_serves_all_requests_without_another_fit(spark, monkeypatch):
    tables = data_dir("sf0.001")
    chosen = model_jobs.fit_best_als(spark, tables).collect()
    assert len(chosen) == 1 and chosen[0].iters > 0
    monkeypatch.delattr(model_jobs.alsops, "train_als")
    first = model_jobs.served_answers(spark, tables).collect()
    assert model_jobs.als_recommend(spark, tables).count() == sum(r.call == "user" for r in first)
    assert {r.call for r in first} == {"user", "item"}
