"""Offline evaluation: the model against a most-popular baseline on a time split.

The model is fitted on the training side only.  For each held-out user it knows, its ``k`` best
items are joined to the user's held-out ratings; a matched row is good when the predicted like
or dislike agrees with the rating.  The baseline shows everyone the ``k`` most-rated training
items; a matched row is good when the user liked the item.  Results are per-user percentages,
their summary and the chart data (histogram and kernel density).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame

from ratingscope.operators.evaluation import (
    join_test_popular, join_test_recs, judge_model, score_density, score_histogram,
    strategy_summary, user_good_rate)
from ratingscope.operators.model import fit_als, top_k_for_users
from ratingscope.operators.popularity import item_popularity, most_popular
from ratingscope.operators.split import resolve_bounds, train_test


@dataclass
class Evaluation:
    """Per-user scores of both strategies and the figures drawn from them."""
    scores: DataFrame
    summary: DataFrame
    histogram: DataFrame
    density: DataFrame


def popularity_scores(train: DataFrame, test: DataFrame, n: int = 100) -> DataFrame:
    """Judged held-out rows of the ``n`` most-rated training items."""
    return join_test_popular(test, most_popular(item_popularity(train), n))


def judge_fitted(model: ALSModel, test: DataFrame, k: int = 100) -> DataFrame:
    """Judged held-out rows among each known test user's ``k`` best items of a fitted model."""
    return judge_model(join_test_recs(test, top_k_for_users(model, test, k)))


def model_scores(train: DataFrame, test: DataFrame, k: int = 100, **als_options) -> DataFrame:
    """:func:`judge_fitted` of a model fitted on ``train``."""
    return judge_fitted(fit_als(train, **als_options), test, k)


def evaluate_model_vs_popularity(ratings: DataFrame, k: int = 100, n_popular: int = 100,
                                 split_options: dict | None = None,
                                 **als_options) -> DataFrame:
    """Per strategy and user: ``n_matched, n_good, good_pct``.

    The split's date range is resolved once up front: the fit, the scoring and the joins are
    separate Spark queries, and each would otherwise rescan the ratings for it."""
    options = dict(split_options or {})
    start, end = resolve_bounds(ratings, options.pop("start", None), options.pop("end", None))
    train, test = train_test(ratings, start=start, end=end, **options)
    return user_good_rate(model_scores(train, test, k, **als_options),
                          popularity_scores(train, test, n_popular))


def evaluation_report(scores: DataFrame) -> Evaluation:
    """Summary, histogram and density of per-user scores."""
    return Evaluation(scores, strategy_summary(scores), score_histogram(scores),
                      score_density(scores))


def write_evaluation(report: Evaluation, dest: str) -> None:
    """Store the per-user scores and the three figures below ``dest``.

    The scores are written first and read back, so the figures do not refit the model.
    """
    spark = report.scores.sparkSession
    base = dest.rstrip("/")
    report.scores.write.mode("overwrite").parquet(f"{base}/scores")
    stored = evaluation_report(spark.read.parquet(f"{base}/scores"))
    stored.summary.write.mode("overwrite").parquet(f"{base}/summary")
    stored.histogram.write.mode("overwrite").parquet(f"{base}/histogram")
    stored.density.write.mode("overwrite").parquet(f"{base}/density")
