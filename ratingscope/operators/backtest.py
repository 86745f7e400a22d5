"""Replay of the popularity baseline month by month.

Each month's list holds the items with the most ratings before it.  Running counts change only where an item
was rated, so an item has one run of months for each count.  A run enters a month's list only if its count
reaches a lower bound of the list's last place, which never falls from month to month.  So few runs are spread
over their months, and there is never a row for every item and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions.judging import LIKE, liked


def _least_counts(runs: DataFrame, months: DataFrame, n: int) -> Column:
    """For each month a lower bound of its list's smallest count: one array, as long as the calendar."""
    place = F.row_number().over(Window.partitionBy("since").orderBy(F.desc("total")))
    full = (runs.select("since", "total", place.alias("place")).where(F.col("place") == n)
            .agg(F.collect_list(F.struct("since", "total")).alias("full")).select("full").scalar())
    # n items reached this count when the month began, and counts only grow.
    least = lambda month: F.coalesce(F.array_max(F.transform(
        F.filter("full", lambda x: x["since"] <= month), lambda x: x["total"])), F.lit(0))
    return (months.agg(F.collect_set("month").alias("months")).withColumn("full", full)
            .select(F.transform("months", lambda m: F.struct(m.alias("month"), least(m).alias("least")))).scalar())


def monthly_lists(ratings: DataFrame, n: int = 100) -> DataFrame:
    """``month, item``: for each month with ratings, the ``n`` items with the most ratings before it.

    ``ratings`` has ``item`` and ``month``, its first day.  Ties go to the smaller item.
    """
    counts = ratings.groupBy("item", "month").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("item").orderBy("month")
    runs = counts.select("item", F.add_months("month", 1).alias("since"), F.lead("month").over(order).alias("last"),
                         F.sum("n").over(order).alias("total"))
    months = _least_counts(runs, counts.select("month"), n)
    fits = lambda m: ((m["month"] >= F.col("since")) & F.coalesce(m["month"] <= F.col("last"), F.lit(True))
                      & (m["least"] <= F.col("total")))
    listed = runs.withColumn("months", months).select("item", "total", F.explode(F.filter("months", fits)).alias("m"))
    best = Window.partitionBy("month").orderBy(F.desc("total"), "item")
    return (listed.select("m.month", "item", "total").withColumn("place", F.row_number().over(best))
            .where(F.col("place") <= n).select("month", "item"))


def backtest_popularity(ratings: DataFrame, n: int = 100, like: float = LIKE) -> DataFrame:
    """How well each month's list would have pleased its users: one row per month but the earliest.

    A rating is matched when its item is in the month's list, and good when above ``like``.  ``mean_pct`` is
    the mean of the users' good percentages, null in a month without a matched rating.
    """
    # At most n rows a month of the calendar.
    listed = F.broadcast(monthly_lists(ratings, n).withColumn("listed", F.lit(True)))
    first = ratings.select(F.min("month")).scalar()
    matched = F.col("listed").isNotNull()
    users = (ratings.where(F.col("month") > first).join(listed, ["month", "item"], "left").groupBy("month", "user")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(matched).alias("matched"),
                  F.count_if(matched & liked("rating", like)).alias("good")))
    scored = F.col("matched") > 0
    return users.groupBy("month").agg(
        F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"), F.sum("matched").alias("n_matched"),
        F.count_if(scored).alias("n_scored_users"),
        F.avg(F.when(scored, 100.0 * F.col("good") / F.col("matched"))).alias("mean_pct"))
