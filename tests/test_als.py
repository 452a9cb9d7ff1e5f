"""Evaluation golden cases and ALS invariants on a planted low-rank matrix."""

import os

import numpy as np
from pyspark.sql import functions as F

from sparkmining.operators import als


def test_rmse_golden(spark):
    preds = spark.createDataFrame([(4.0, 5.0), (3.0, 3.0), (1.0, 3.0)], "prediction double, rating double")
    assert abs(als.rmse(preds).first()["rmse"] - 1.290994) < 1e-6
    clamped = spark.createDataFrame([(1.4, 1.0), (-0.2, 0.0), (0.5, 1.0)], "prediction double, rating double")
    assert abs(als.rmse(clamped, clamp=True).first()["rmse"] - 0.288675) < 1e-6


def test_center_and_binarize(spark):
    df = spark.createDataFrame([(1, 1, 1.0), (1, 2, 2.5), (1, 3, 4.0)], "user_id int, item_id int, rating double")
    rows = als.binarize_ratings(als.center_ratings(df)).orderBy("item_id").collect()
    assert [(r["rating"], r["label"]) for r in rows] == [(-1.5, 0.0), (0.0, 0.0), (1.5, 1.0)]


def _planted(spark):
    rows = [(u, i, 5.0 if u % 2 == i % 2 else 1.0) for u in range(40) for i in range(30)]
    return spark.createDataFrame(rows, "user_id int, item_id int, rating double")


def test_planted_low_rank(spark):
    ratings = _planted(spark)
    split = als.split_ratings(ratings).persist()
    model = als.train_als(split.filter(F.col("split") == "train"))
    preds = als.predict(model, split.filter(F.col("split") == "test"))
    assert als.rmse(preds).first()["rmse"] < 0.5
    # Predictions are the dot products of the factors.
    users = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    for r in preds.limit(20).collect():
        assert abs(r["prediction"] - float(users[r["user_id"]] @ items[r["item_id"]])) < 1e-4
    # Nearest items share parity.
    for r in als.similar_items(model, 5).collect():
        assert r["item_id"] % 2 == r["neighbor_id"] % 2
    # Top-k agrees with NumPy on the same factors.
    recs = als.recommend(model, 3).filter(F.col("user_id") == 0).orderBy("rank").collect()
    scores = {i: float(users[0] @ v) for i, v in items.items()}
    best = sorted(scores, key=lambda i: (-scores[i], i))[:3]
    assert {r["item_id"] for r in recs} == set(best)
    unseen = als.recommend_unseen(als.recommend(model, 3), ratings)
    assert unseen.count() == 0


def test_tuning_picks_lowest(spark):
    split = als.split_ratings(_planted(spark))
    trials = als.tune(split, grid=[(2, 1.0, 5), (4, 0.1, 10)], parallelism=2)
    rows = trials.orderBy("grid_index").collect()
    assert [r["grid_index"] for r in rows] == [0, 1]
    best = als.best_trial(trials)
    assert best["rmse"] == min(r["rmse"] for r in rows)


def test_a_longer_fit_leaves_no_more_shuffle_files(spark):
    ratings = _planted(spark).persist()

    def left(iters: int) -> int:
        """Shuffle files that a fit leaves in this machine's block folders."""
        def files() -> set[str]:
            folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
            return {f for top in folders for _, _, names in os.walk(top) for f in names if f.startswith("shuffle_") and f.endswith(".data")}
        before = files()
        als.train_als(ratings, rank=2, iters=iters, blocks=2)
        return len(files() - before)

    assert left(9) <= left(2) + 2
