"""Matrix-factorisation and matrix jobs over the raw rating lines."""

from __future__ import annotations

from hashlib import sha256

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmining.operators import als as alsops
from sparkmining.operators import evaluation, factors, itemcf, matrix
from sparkmining.session import new_run_dir, save_table, shared_root
from sparkmining.sources import ratings as rsrc
from sparkmining.sources import stages, text_sinks
from sparkmining.sources.tables import read_table


def als_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rsrc.als_ratings(rsrc.read_ratings(spark, tables_dir))


def rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _summary(als_ratings(spark, tables_dir))


def _summary(als: DataFrame) -> DataFrame:
    return als.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
    )


def approx_rating_summary(spark: SparkSession, tables_dir: str, error: float = 0.004) -> DataFrame:
    """Exact rating count, with user and item counts estimated at a relative standard error of ``error``."""
    return als_ratings(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.approx_count_distinct("user_id", error).alias("n_users"),
        F.approx_count_distinct("item_id", error).alias("n_items"),
    )


def split_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seeded 80/20 split; each side's size is written next to it."""
    out = new_run_dir(spark, "split")
    split = save_table(alsops.split_ratings(als_ratings(spark, tables_dir)), f"{out}/split")
    alsops.split_sizes(split).write.mode("error").json(f"{out}/sizes")
    return split


def center_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alsops.center_ratings(als_ratings(spark, tables_dir))


def binarize_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alsops.binarize_ratings(alsops.center_ratings(als_ratings(spark, tables_dir)))


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alsops.split_ratings(als_ratings(spark, tables_dir))


def _train_model(spark: SparkSession, tables_dir: str):
    split = _split(spark, tables_dir).persist()
    model = alsops.train_als(split.filter(F.col("split") == "train"))
    return split, model


def train_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "als_factors")
    split, model = _train_model(spark, tables_dir)
    split.unpersist()
    return save_table(alsops.factors(model), f"{out}/factors")


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "als_predictions")
    split, model = _train_model(spark, tables_dir)
    preds = save_table(alsops.predict(model, split.filter(F.col("split") == "test")), f"{out}/predictions")
    split.unpersist()
    return preds


def rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alsops.rmse(predict_ratings(spark, tables_dir))


def item_mean_baseline_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alsops.item_mean_baseline(_split(spark, tables_dir))


def tune_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alsops.tune(_split(spark, tables_dir))


def _shelf(spark: SparkSession, tables_dir: str, blocks: int) -> str:
    """Where the models of these ratings and settings are kept.

    The name holds the number and the summed hashes of the ratings and everything
    that a fit depends on, so changed input or settings get a model of their own.
    """
    hashed = F.sum(F.xxhash64("user_id", "item_id", "rating").cast("decimal(38,0)"))
    n, ratings = als_ratings(spark, tables_dir).agg(F.count(F.lit(1)), hashed).first()
    settings = repr((alsops.default_grid(), alsops.SEED, alsops.TRAIN_FRACTION, blocks))
    return f"{shared_root(spark)}/sparkmining/als_models/{n}_{ratings}_{sha256(settings.encode()).hexdigest()[:16]}"


def fit_best_als(spark: SparkSession, tables_dir: str, blocks: int = alsops.BLOCKS) -> DataFrame:
    """Tune, pick the lowest held-out RMSE, refit on all ratings and keep the model for later requests.

    The table of the chosen setting names the model's folder and is written last, so a
    half-saved model is never used. ``blocks`` is the number of tasks a fit is dealt over.
    """
    shelf, out = _shelf(spark, tables_dir, blocks), new_run_dir(spark, "als_model")
    als = als_ratings(spark, tables_dir).persist()
    split = alsops.split_ratings(als)
    alsops.split_sizes(split).write.mode("error").json(f"{out}/split_sizes")
    trials = save_table(alsops.tune(split, blocks=blocks), f"{out}/trials")
    best = alsops.best_trial(trials)
    model = alsops.train_als(als, best["rank"], best["reg"], best["iters"], blocks=blocks)
    als.unpersist()
    model.write().save(f"{out}/model")
    chosen = trials.filter(F.col("grid_index") == best["grid_index"])
    setting = stages.new_stage_path(spark, shelf, "setting")
    return save_table(chosen.withColumn("model", F.lit(f"{out}/model")), setting).drop("model")


def saved_model(spark: SparkSession, tables_dir: str, blocks: int = alsops.BLOCKS) -> ALSModel:
    """The newest tuned and refitted model of these ratings, fitted only if none is saved."""
    shelf = _shelf(spark, tables_dir, blocks)
    if not stages.find_stage(spark, shelf, "setting"):
        fit_best_als(spark, tables_dir, blocks)
    return ALSModel.load(spark.read.parquet(stages.find_stage(spark, shelf, "setting")).first()["model"])


def new_user_recommendations(
    spark: SparkSession, tables_dir: str, since: str = "2026-03-01T00:00:00Z", k: int = 5, reg: float = 0.1
) -> DataFrame:
    """Recommend items to users who first appeared at or after ``since``, without a fit that includes them.

    The model is fitted on all other users and saved; new users are then served from
    its stored item vectors and their own ratings alone.
    """
    out = new_run_dir(spark, "als_new_users")
    lines = rsrc.valid_ratings(rsrc.parse_rating_lines(read_table(spark, tables_dir, "rating_lines")))
    arrived = rsrc.int_id_ratings(lines).groupBy("user_id").agg(F.min("received_at").alias("first_seen"))
    new = arrived.filter(F.col("first_seen") >= F.to_timestamp(F.lit(since))).select("user_id")
    new = save_table(new, f"{out}/new_users")
    ratings = als_ratings(spark, tables_dir)
    alsops.train_als(ratings.join(new, "user_id", "left_anti"), reg=reg).write().save(f"{out}/model")
    items = ALSModel.load(f"{out}/model").itemFactors
    users = save_table(factors.fold_in(items, ratings.join(new, "user_id", "left_semi"), reg), f"{out}/vectors")
    return factors.best_items(users, items, k)


def compare_recommenders(spark: SparkSession, tables_dir: str, k: int = 10, liked_from: float = alsops.MIDPOINT) -> DataFrame:
    """Precision and recall of item-based, popular and model recommendations on held-out ratings.

    All three see the training side only, and list up to k items that a user has not
    rated there. A held-out item is relevant if its rating is above ``liked_from``.
    """
    out = new_run_dir(spark, "compare_recommenders")
    split = save_table(_split(spark, tables_dir), f"{out}/split")
    train = split.filter("split = 'train'").drop("split")
    seen = train.groupBy("user_id").agg(F.collect_list("item_id").alias("seen"))
    liked = split.filter((F.col("split") == "test") & (F.col("rating") > liked_from)).select("user_id", "item_id")
    relevant = save_table(liked.join(seen, "user_id", "left_semi"), f"{out}/relevant")
    users = relevant.select("user_id").distinct()
    model = alsops.train_als(train)
    judged = model.userFactors.join(users.join(seen, "user_id").withColumnRenamed("user_id", "id"), "id")
    lists = {
        "itemcf": itemcf.recommend(train, k, users=users),
        "popular": evaluation.popular_items(train, users, k),
        "als": factors.best_items(judged, model.itemFactors, k),
    }
    lists = {name: save_table(listed.select("user_id", "item_id"), f"{out}/{name}") for name, listed in lists.items()}
    return evaluation.precision_and_recall(lists, relevant, k)


def served_answers(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each user's best items and each item's nearest ones, both from the saved model."""
    model = saved_model(spark, tables_dir)
    users = alsops.recommend(model, k).select(
        F.lit("user").alias("call"), F.col("user_id").alias("id"), "rank", F.col("item_id").alias("match_id"), "score"
    )
    items = alsops.similar_items(model, k).select(
        F.lit("item"), "item_id", "rank", "neighbor_id", "similarity"
    )
    return users.unionAll(items)


def als_recommend(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    out = new_run_dir(spark, "als_recommend")
    return save_table(alsops.recommend(saved_model(spark, tables_dir), k), f"{out}/recommendations")


def als_recommend_unseen(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return alsops.recommend_unseen(als_recommend(spark, tables_dir, k), als_ratings(spark, tables_dir))


def als_similar_items(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Count, take the tuned model (fitted if none is saved), then list each item's nearest items in one sorted file."""
    out = new_run_dir(spark, "als_similar")
    als = als_ratings(spark, tables_dir)
    _summary(als).write.mode("error").json(f"{out}/counts")
    similar = save_table(alsops.similar_items(saved_model(spark, tables_dir), k), f"{out}/similar")
    text_sinks.write_ranked_lists(similar, f"{out}/ranked")
    return similar


def als_implicit_train_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implicit ALS on centred ratings, judged by clamped predictions of 0/1 labels."""
    split = _split(spark, tables_dir).persist()
    train = alsops.center_ratings(split.filter(F.col("split") == "train"))
    test = alsops.binarize_ratings(alsops.center_ratings(split.filter(F.col("split") == "test")))
    model = alsops.train_als(train, implicit=True)
    scored = model.transform(test).select(F.col("prediction").cast("double"), "label")
    judged = save_table(alsops.rmse(scored, clamp=True, label="label"), new_run_dir(spark, "als_implicit"))
    split.unpersist()
    return judged


def user_dense_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix.dense_index(rsrc.read_ratings(spark, tables_dir), "user_id")


def profile_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix.rating_profiles(als_ratings(spark, tables_dir))


def matrix_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix.matrix_entries(profile_matrix(spark, tables_dir))


def matrix_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix.matrix_rows(matrix_entries(spark, tables_dir))


def transpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix.transpose(profile_matrix(spark, tables_dir))


def cosine_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix.cosine_pairs(als_ratings(spark, tables_dir))


def similarity_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matrix.similarity_lists(cosine_pairs(spark, tables_dir))


def top_k_similar(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return matrix.top_k_similar(cosine_pairs(spark, tables_dir), k)


def approx_similar_items(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return matrix.sampled_similar_items(als_ratings(spark, tables_dir), k)


def ranked_list_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "ranked_lists")
    similar = save_table(top_k_similar(spark, tables_dir), f"{out}/similar")
    return text_sinks.write_ranked_lists(similar, f"{out}/ranked")
