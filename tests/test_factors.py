"""Best items, added users and ranking figures against plain versions of themselves."""

import numpy as np
import pytest

from sparkmining.operators import als, evaluation
from sparkmining.plans import model_jobs
from sparkmining.sources import ratings as rsrc
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_new_users_are_served_by_date(spark, tables):
    lines = rsrc.valid_ratings(rsrc.parse_rating_lines(spark.read.parquet(f"{data_dir(tables)}/rating_lines.parquet")))
    early = {r.user_id for r in rsrc.int_id_ratings(lines).filter("received_at < '2026-03-01'").collect()}
    everyone = {r.user_id for r in rsrc.int_id_ratings(lines).collect()}
    found = model_jobs.new_user_recommendations(spark, data_dir(tables)).collect()
    assert {r.user_id for r in found} <= everyone - early
    assert len({(r.user_id, r["rank"]) for r in found}) == len(found)


def test_recommenders_are_compared_on_held_out_items(spark):
    """Popularity and all figures by a plain computation on the same split."""
    split = als.split_ratings(model_jobs.als_ratings(spark, data_dir("sf0.001"))).toPandas()
    train, test = split[split.split == "train"], split[(split.split == "test") & (split.rating > 2.5)]
    seen = train.groupby("user_id")["item_id"].agg(set)
    relevant = {u: items for u, items in test.groupby("user_id")["item_id"].agg(set).items() if u in seen}
    order = sorted(train.groupby("item_id").size().items(), key=lambda x: (-x[1], x[0]))
    hits = {u: len(set([i for i, _ in order if i not in seen[u]][:10]) & items) for u, items in relevant.items()}
    row = model_jobs.compare_recommenders(spark, data_dir("sf0.001")).first()
    assert row.n_users == len(relevant) > 5
    assert abs(row.popular_precision - np.mean([h / 10 for h in hits.values()])) < 1e-9
    assert abs(row.popular_recall - np.mean([h / len(relevant[u]) for u, h in hits.items()])) < 1e-9
    assert 0 < row.itemcf_recall <= 1 and 0 <= row.als_recall <= 1
    nobody = spark.createDataFrame([], "user_id int, item_id int")
    assert tuple(evaluation.precision_and_recall({"x": nobody}, nobody).first()) == (0, None, None)
