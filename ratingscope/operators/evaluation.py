"""Judging suggestions against held-out ratings, per user and in summary.

Two strategies are compared: the model (its top-k items per user, judged on whether the predicted
like or dislike agrees with the rating) and popularity (the most-rated items for everyone, good
when the user liked the item).  Only held-out rows that meet a suggestion are judged, so the two
strategies may cover different users; the coverage report shows how many.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.judging import LIKE, RECOMMEND, agrees, liked, recommended

STRATEGIES = ("model", "popularity")


def join_test_recs(test: DataFrame, recs: DataFrame) -> DataFrame:
    """Held-out rows whose (user, item) was suggested to that user, with the score.

    Suggestions are first reduced to one row per (user, item); repeated test rows stay.  Both sides grow
    with the users, so neither is broadcast, however small Spark takes computed suggestions to be."""
    scores = recs.groupBy("user", "item").agg(F.max("score").alias("score")).hint("merge")
    return (test.select("user", "item", "rating").join(scores, ["user", "item"])
            .select("user", "item", F.col("rating").cast("float").alias("rating"),
                    F.col("score").cast("float").alias("score")))


def judge_model(matched: DataFrame, like: float = LIKE, recommend: float = RECOMMEND) -> DataFrame:
    """Add ``liked``, ``recommended`` and ``good`` (they agree)."""
    return matched.select(
        "user", "item", "rating", "score",
        liked("rating", like).alias("liked"),
        recommended("score", recommend).alias("recommended"),
        agrees("rating", "score", like, recommend).alias("good"))


def join_test_popular(test: DataFrame, popular: DataFrame, like: float = LIKE) -> DataFrame:
    """Held-out rows of the popular items, good when the user liked the item.

    The popular list is a top-n (at most n rows), so broadcasting it is bounded by n."""
    top = F.broadcast(popular.select("item", "rank"))
    return (test.select("user", "item", "rating").join(top, "item")
            .select("user", "item", F.col("rating").cast("float").alias("rating"), "rank",
                    liked("rating", like).alias("good")))


def good_rate(judged: DataFrame, keys: list[str]) -> DataFrame:
    """Matched rows, good rows and their percentage per group."""
    return (judged.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_matched"), F.count_if("good").alias("n_good"))
            .withColumn("good_pct", F.lit(100.0) * F.col("n_good") / F.col("n_matched")))


def user_good_rate(model_judged: DataFrame | None, popular_judged: DataFrame | None) -> DataFrame:
    """Per strategy and user: ``n_matched, n_good, good_pct``."""
    parts = []
    if model_judged is not None:
        parts.append(model_judged.select(F.lit("model").alias("strategy"), "user", "good"))
    if popular_judged is not None:
        parts.append(popular_judged.select(F.lit("popularity").alias("strategy"), "user", "good"))
    judged = parts[0]
    for p in parts[1:]:
        judged = judged.unionByName(p)
    return good_rate(judged, ["strategy", "user"])


def strategy_summary(rates: DataFrame) -> DataFrame:
    """Unweighted mean of per-user percentages per strategy, with user and row counts."""
    return rates.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("n_matched").cast("bigint").alias("n_rows"),
        F.avg("good_pct").alias("mean_pct"),
        F.min("good_pct").alias("min_pct"),
        F.max("good_pct").alias("max_pct"))


def score_histogram(rates: DataFrame, bins: int = 25) -> DataFrame:
    """Density histogram of ``good_pct`` per strategy on bins shared by all strategies.

    Edges span the minimum and maximum over all strategies (widened by 0.5 each way when
    equal); the last bin is closed.  Empty bins are listed; each strategy integrates to one.
    """
    span = rates.agg(F.min("good_pct").alias("lo"), F.max("good_pct").alias("hi"))
    span = span.select(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    lo = span.select("lo").scalar()
    hi = span.select("hi").scalar()
    width = (hi - lo) / F.lit(bins)
    b = F.least(F.floor((F.col("good_pct") - lo) / width), F.lit(bins - 1)).cast("int")
    counts = rates.groupBy("strategy", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    users = rates.groupBy("strategy").agg(F.count(F.lit(1)).alias("_n"))
    grid = users.select("strategy", "_n",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["strategy", "bin"], "left")
            .select("strategy", "bin",
                    (lo + F.col("bin") * width).alias("bin_lo"),
                    F.when(F.col("bin") == bins - 1, hi)
                    .otherwise(lo + (F.col("bin") + 1) * width).alias("bin_hi"),
                    F.coalesce(F.col("count"), F.lit(0)).alias("count"),
                    (F.coalesce(F.col("count"), F.lit(0)) / (F.col("_n") * width)).alias("density")))


def score_density(rates: DataFrame, points: int = 1000) -> DataFrame:
    """Gaussian kernel density of ``good_pct`` per strategy on ``points`` grid points.

    Bandwidth is Scott's rule, ``stddev_samp * n^(-1/5)``; the grid runs from
    ``min - range/2`` to ``max + range/2``.  Users are first reduced to distinct percentages with
    their counts, so each distinct value contributes to every grid point once.  Strategies with
    fewer than two users or no spread give no rows.
    """
    stats = (rates.groupBy("strategy")
             .agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("good_pct").alias("_sd"),
                  F.min("good_pct").alias("_lo"), F.max("good_pct").alias("_hi"))
             .where((F.col("_n") >= 2) & (F.col("_sd") > 0))
             .withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
             .withColumn("_from", F.col("_lo") - (F.col("_hi") - F.col("_lo")) / 2)
             .withColumn("_step", 2 * (F.col("_hi") - F.col("_lo")) / F.lit(points - 1)))
    values = rates.groupBy("strategy", "good_pct").agg(F.count(F.lit(1)).alias("_c"))
    # One row per strategy: broadcast size is bounded by the number of strategies.
    terms = (values.join(F.broadcast(stats), "strategy")
             .select("strategy", "good_pct", "_c", "_n", "_h", "_from", "_step",
                     F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")))
    x = F.col("_from") + F.col("point") * F.col("_step")
    z = (x - F.col("good_pct")) / F.col("_h")
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return (terms.groupBy("strategy", "point")
            .agg(F.first(x).alias("x"), F.first("_h").alias("bandwidth"),
                 F.sum(F.col("_c") * F.exp(-z * z / 2) / norm).alias("density"))
            .select("strategy", F.col("point").cast("int").alias("point"), "x", "bandwidth",
                    "density"))


def evaluation_coverage(profile: DataFrame, test: DataFrame, rates: DataFrame,
                        strategies: tuple[str, ...] = STRATEGIES) -> DataFrame:
    """Per strategy: held-out users and rows, how many the metric scores and how many it skips."""
    n_users = profile.select(F.count(F.lit(1))).scalar()
    n_rows = test.select(F.count(F.lit(1))).scalar()
    spark = rates.sparkSession
    names = spark.createDataFrame([(s,) for s in strategies], "strategy string")
    scored = rates.groupBy("strategy").agg(F.count(F.lit(1)).alias("n_scored_users"),
                                           F.sum("n_matched").alias("n_matched_rows"))
    out = names.join(F.broadcast(scored), "strategy", "left")
    scored_users = F.coalesce(F.col("n_scored_users"), F.lit(0)).cast("bigint")
    matched = F.coalesce(F.col("n_matched_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "strategy", n_users.cast("bigint").alias("n_test_users"),
        scored_users.alias("n_scored_users"),
        (n_users - scored_users).cast("bigint").alias("n_unscored_users"),
        n_rows.cast("bigint").alias("n_test_rows"), matched.alias("n_matched_rows"),
        F.when(n_rows > 0, matched / n_rows).alias("matched_share"))
