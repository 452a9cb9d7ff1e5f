"""Matrix factorisation by alternating least squares, with evaluation and tuning.

Ratings are integer ids with one rating per (user, item). The train/test split
is a hash of the seed and the ids, so it does not depend on partitioning. Fits
use Spark ML's ALS; tuning fits the grid concurrently from a small thread pool,
each fit being an ordinary distributed Spark job.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmining.operators.factors import best_items
from sparkmining.operators.nearest import top_k_cosine
from sparkmining.session import ensure_checkpoint_dir

SEED = 111
TRAIN_FRACTION = 0.8
# Grid order: rank, then regularisation, then iterations (fastest varying).
RANKS = (10, 25, 50)
REGS = (1.0, 0.1, 0.01)
ITERS = (10, 20)
# Scale midpoint subtracted for implicit-feedback training.
MIDPOINT = 2.5


# Blocks that users and items are each dealt over. The layout is part of a fit's
# exact result, so it follows neither the input's size nor the cluster's. Raise it for
# inputs whose factors or ratings do not fit eight tasks.
BLOCKS = 8
# Settings fitted at the same time when tuning.
CONCURRENT_FITS = 4


def default_grid() -> list[tuple[int, float, int]]:
    return list(itertools.product(RANKS, REGS, ITERS))


def split_ratings(als: DataFrame, train: float = TRAIN_FRACTION, seed: int = SEED) -> DataFrame:
    """Tag each rating 'train' or 'test' by the MD5 of ``seed:user:item``.

    The first 8 hex digits, read as an unsigned 32-bit number, are compared with
    ``train * 2^32``.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string"), F.col("item_id").cast("string"))
    bucket = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    side = F.when(bucket < F.lit(train * 2.0**32), F.lit("train")).otherwise(F.lit("test"))
    return als.select("user_id", "item_id", "rating", side.alias("split"))


def split_sizes(split: DataFrame) -> DataFrame:
    return split.groupBy("split").agg(F.count(F.lit(1)).alias("n"))


def center_ratings(als: DataFrame, offset: float = MIDPOINT) -> DataFrame:
    return als.withColumn("rating", F.col("rating") - F.lit(offset))


def binarize_ratings(centered: DataFrame) -> DataFrame:
    return centered.withColumn("label", F.when(F.col("rating") > 0, 1.0).otherwise(0.0))


def train_als(
    ratings: DataFrame,
    rank: int = 10,
    reg: float = 0.1,
    iters: int = 10,
    implicit: bool = False,
    seed: int = SEED,
    blocks: int = BLOCKS,
) -> ALSModel:
    """Fit ALS on user_id, item_id, rating; unknown ids are dropped at prediction.

    Each iteration is checkpointed, for Spark then deletes its shuffle files at once.
    Else they would add up over all iterations and fits.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    als = ALS(
        userCol="user_id",
        itemCol="item_id",
        ratingCol="rating",
        rank=rank,
        regParam=reg,
        maxIter=iters,
        implicitPrefs=implicit,
        seed=seed,
        coldStartStrategy="drop",
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        checkpointInterval=1,
    )
    return als.fit(ratings)


def factors(model: ALSModel) -> DataFrame:
    """side ('user' or 'item'), id and features of a fitted model."""
    return model.userFactors.select(F.lit("user").alias("side"), "id", "features").unionAll(
        model.itemFactors.select(F.lit("item").alias("side"), "id", "features")
    )


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """user_id, item_id, rating and the factor dot product for known users and items."""
    return model.transform(pairs.select("user_id", "item_id", "rating")).select(
        "user_id", "item_id", "rating", F.col("prediction").cast("double").alias("prediction")
    )


def rmse(predictions: DataFrame, clamp: bool = False, label: str = "rating") -> DataFrame:
    """One row: rmse and n. ``clamp`` limits predictions to [0, 1] first."""
    p = F.col("prediction")
    if clamp:
        p = F.greatest(F.least(p, F.lit(1.0)), F.lit(0.0))
    err = p - F.col(label)
    return predictions.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n")
    )


def item_mean_baseline(split: DataFrame) -> DataFrame:
    """RMSE of predicting each test rating by its item's mean training rating."""
    means = split.filter(F.col("split") == "train").groupBy("item_id").agg(F.avg("rating").alias("prediction"))
    test = split.filter(F.col("split") == "test")
    return rmse(test.join(means, "item_id"))


def tune(split: DataFrame, grid=None, parallelism: int = CONCURRENT_FITS, blocks: int = BLOCKS) -> DataFrame:
    """Held-out RMSE of each (rank, reg, iters) setting on one split.

    Rows: grid_index, rank, reg, iters, rmse. The split is cached once. Fits
    run concurrently from a thread pool, each an ordinary distributed job.
    """
    spark = split.sparkSession
    grid = list(grid or default_grid())
    cached = split.persist()
    train = cached.filter(F.col("split") == "train")
    test = cached.filter(F.col("split") == "test")

    def score(i: int) -> tuple:
        rank, reg, iters = grid[i]
        model = train_als(train, rank, reg, iters, blocks=blocks)
        value = rmse(predict(model, test)).first()["rmse"]
        return (i, rank, float(reg), iters, float(value) if value is not None else None)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(score, range(len(grid))))
    cached.unpersist()
    return spark.createDataFrame(rows, "grid_index int, rank int, reg double, iters int, rmse double")


def best_trial(trials: DataFrame):
    """The trial with the lowest rmse, lowest grid_index on a tie."""
    return trials.orderBy(F.col("rmse").asc_nulls_last(), "grid_index").first()


def recommend(model: ALSModel, k: int = 5) -> DataFrame:
    """Top k items per user by predicted rating: user_id, item_id, score, rank."""
    return best_items(model.userFactors, model.itemFactors, k)


def recommend_unseen(recs: DataFrame, als: DataFrame) -> DataFrame:
    """Drop rated items after the cut and renumber ranks in the original order."""
    kept = recs.join(als.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("rank")
    return kept.withColumn("rank", F.row_number().over(w).cast("int")).select("user_id", "item_id", "score", "rank")


def similar_items(model: ALSModel, k: int = 5) -> DataFrame:
    """Each item's k nearest items by cosine of their factors."""
    items = model.itemFactors.select(F.col("id"), F.col("features"))
    ranked = top_k_cosine(items, k)
    return ranked.select(
        F.col("item_id").cast("int"), F.col("neighbor_id").cast("int"), "similarity", "rank"
    )
