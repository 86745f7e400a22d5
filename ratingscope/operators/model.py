"""Explicit-feedback matrix factorisation and per-user top-k scoring.

The model is MLlib's blocked alternating least squares (Zhou et al., 2008): users and items are
hash-partitioned into blocks and each iteration shuffles factor blocks, never a users x items
matrix.  Top-k scoring is exact (:mod:`ratingscope.operators.scoring`); ties go to the smaller item, also at
the last place.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.operators.scoring import best_items
from ratingscope.session import checkpoint_root

# Model settings of the recommender: factor rank, iterations, regularisation and seed.
RANK = 8
MAX_ITER = 10
REG_PARAM = 0.1
SEED = 42
# User and item blocks.  MLlib draws the first factors block by block, so the count is part of the
# model: it never follows the cluster's cores.  It grows only with the ratings.  More blocks leave fewer ratings to
# a task, but a user's factors are sent to every block: so the count follows the square root of the ratings, until
# a block would hold more than RATINGS_PER_BLOCK of them.
BLOCKS, RATINGS_PER_BLOCK, RATINGS_PER_PAIR = 10, 1 << 24, 1 << 19


def block_count(n_ratings: int) -> int:
    """User and item blocks for so many training ratings."""
    return max(BLOCKS, -(-n_ratings // RATINGS_PER_BLOCK), ceil(sqrt(n_ratings / RATINGS_PER_PAIR)))


def fit_als(train: DataFrame, rank: int = RANK, max_iter: int = MAX_ITER,
            reg_param: float = REG_PARAM, seed: int = SEED, user_blocks: int | None = None,
            item_blocks: int | None = None, checkpoint_interval: int = 5) -> ALSModel:
    """Fit on ``user, item, rating``; predictions are left unclipped.

    Iterations are checkpointed to the session's shared checkpoint folder every
    ``checkpoint_interval`` iterations, so a lost executor does not replay the whole lineage.
    The same ratings, seed and block counts give the same model on any cluster; block counts left
    out follow from the number of ratings.
    """
    checkpoint_root(train.sparkSession)
    if user_blocks is None or item_blocks is None:
        blocks = block_count(train.count())
        user_blocks, item_blocks = user_blocks or blocks, item_blocks or blocks
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed,
              userCol="user", itemCol="item", ratingCol="rating",
              numUserBlocks=user_blocks, numItemBlocks=item_blocks,
              checkpointInterval=checkpoint_interval, coldStartStrategy="nan",
              nonnegative=False, implicitPrefs=False)
    return als.fit(train.select("user", "item", "rating"))


def save_model(model: ALSModel, path: str) -> None:
    """Keep a fitted model at a new path for later scoring and evaluation."""
    model.save(path)


def load_model(path: str) -> ALSModel:
    """A model kept by :func:`save_model`."""
    return ALSModel.load(path)


def flatten_recs(recs: DataFrame, user_col: str = "user",
                 array_col: str = "recommendations", score_field: str = "score") -> DataFrame:
    """One row per array element: ``user, rank, item, score`` with ``rank`` = position + 1."""
    # The outer form, as Spark tests the arrays of the other one for emptiness far below, where it may make them
    # once more for every row that they come from.
    exploded = recs.select(F.col(user_col).alias("user"),
                           F.posexplode_outer(array_col).alias("_pos", "_rec")).where(F.col("_pos").isNotNull())
    return exploded.select(
        F.col("user").cast("int").alias("user"), (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_rec.item").cast("int").alias("item"),
        F.col(f"_rec.{score_field}").cast("float").alias("score"))


def user_vectors(model: ALSModel) -> DataFrame:
    """The learned factors of each user, as ``user, features``."""
    return model.userFactors.select(F.col("id").alias("user"), "features")


def item_vectors(model: ALSModel) -> DataFrame:
    """The learned factors of each item, as ``item, features``."""
    return model.itemFactors.select(F.col("id").alias("item"), "features")


def top_k_for_users(model: ALSModel, users: DataFrame, k: int) -> DataFrame:
    """The ``k`` best-scoring training items for each given user the model knows.

    Users unknown to the model get no rows.  ``users`` needs a ``user`` column and may repeat.
    """
    subset = users.select(F.col("user").cast("int").alias("user")).distinct()
    return best_items(user_vectors(model).join(subset, "user", "left_semi"), item_vectors(model), k)


def recommend_candidates(model: ALSModel, new_users: DataFrame, pool: int = 400) -> DataFrame:
    """The ``pool`` best items for each new user, already-rated items included."""
    return top_k_for_users(model, new_users, pool)


def recommend_test_users(model: ALSModel, profile: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` best items for each held-out user that has training rows."""
    return top_k_for_users(model, profile.where(~F.col("cold")), k)


def factors(model: ALSModel) -> tuple[DataFrame, DataFrame]:
    """User and item factors as ``id int, features array<float>``."""
    return model.userFactors, model.itemFactors


def holdout_error(model: ALSModel, test: DataFrame) -> DataFrame:
    """One row of prediction error on held-out ratings: ``n_rows, n_users, rmse, mae``.

    Only rows whose user and item the model knows are scored (cold rows are dropped); the
    prediction is the dot product of the two factor vectors, unclipped.  Scoring joins the
    held-out rows with the factor tables on their ids, so no users x items pairs are formed.
    """
    scored = (model.copy().setColdStartStrategy("drop")
              .transform(test.select("user", "item", "rating")))
    err = F.col("prediction") - F.col("rating")
    return scored.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.count_distinct("user").alias("n_users"),
                      F.sqrt(F.avg(err * err)).alias("rmse"),
                      F.avg(F.abs(err)).alias("mae"))
