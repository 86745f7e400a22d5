"""Item popularity: the baseline that recommends the most-rated items to everyone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.operators.ranking import consecutive_rank


def item_popularity(train: DataFrame) -> DataFrame:
    """Rating rows per item, whatever their value (partial counts are combined map-side, so a
    hot item does not load one task)."""
    return train.groupBy("item").agg(F.count(F.lit(1)).alias("n_ratings"))


def most_popular(popularity: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most-rated items, ties by smaller item, ranked from 1.

    The limit is a top-k (each task keeps its own best ``n``), so at most ``n`` rows meet in the
    final window.
    """
    order = [F.col("n_ratings").desc(), F.col("item").asc()]
    top = popularity.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "item", "n_ratings")


def least_popular(popularity: DataFrame, fraction: float = 0.1, n: int | None = None) -> DataFrame:
    """The least-rated ``k`` items, ``k = n`` or ``floor(fraction * items)``, ranked from 1.

    ``k`` grows with the item count, so the ranking is distributed rather than a top-k.
    """
    k = (F.lit(int(n)) if n is not None else
         popularity.select(F.floor(F.lit(float(fraction)) * F.count(F.lit(1)))).scalar())
    ranked = consecutive_rank(popularity, [F.col("n_ratings").asc(), F.col("item").asc()], "rank")
    return ranked.where(F.col("rank") <= k).select("rank", "item", "n_ratings")
