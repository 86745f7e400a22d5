"""Time-based split of ratings into a training side and a held-out test side.

``boundary = end - floor(fraction * days(end - start))``.  Rows dated on or before the boundary
form the earlier side.  By default the earlier side trains and the last ``fraction`` of the time
span is held out; ``train_on="later"`` reverses the sides.  The bounds default to the day before
the earliest rating and the latest rating: a scalar subquery inside one query, or resolved once
with :func:`resolve_bounds` by jobs that run several queries over the same split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.ratings import parse_cutoff, truncate_stars
from ratingscope.operators.ratings import conform_ratings


def split_boundary(ratings: DataFrame, start: str | dt.date | None = None,
                   end: str | dt.date | None = None, fraction: float = 0.25) -> Column:
    """The boundary day as a column (a literal, or a scalar subquery over ``ratings``)."""
    s, e = parse_cutoff(start), parse_cutoff(end)
    if s is not None and e is not None:
        days = (e - s).days
        return F.lit(e - dt.timedelta(days=int(fraction * days // 1)))
    start_c = F.lit(s) if s is not None else F.date_sub(F.min("date"), 1)
    end_c = F.lit(e) if e is not None else F.max("date")
    held = F.floor(F.lit(float(fraction)) * F.datediff(end_c, start_c)).cast("int")
    return ratings.select(F.date_sub(end_c, held)).scalar()


def resolve_bounds(ratings: DataFrame, start=None, end=None) -> tuple:
    """``(start, end)`` as dates, filling the defaults from one aggregate over ``ratings``.

    Jobs that run several Spark queries over the same split (fit, score, join) resolve the
    bounds once, so the ratings are not rescanned for their date range by every query.  Empty
    ratings give ``(None, None)``.
    """
    s, e = parse_cutoff(start), parse_cutoff(end)
    if s is None or e is None:
        first, last = ratings.agg(F.min("date"), F.max("date")).first()
        if first is None:
            return None, None
        s = s if s is not None else first - dt.timedelta(days=1)
        e = e if e is not None else last
    return s, e


def temporal_split(ratings: DataFrame, start=None, end=None, fraction: float = 0.25,
                   train_on: str = "earlier") -> DataFrame:
    """Every rating with ``side`` = ``train`` or ``test``."""
    if train_on not in ("earlier", "later"):
        raise ValueError("train_on must be 'earlier' or 'later'")
    boundary = split_boundary(ratings, start, end, fraction)
    earlier = F.col("date") <= boundary
    side = (F.when(earlier, "train").otherwise("test") if train_on == "earlier"
            else F.when(earlier, "test").otherwise("train"))
    return ratings.select("user", "item", "rating", "date", side.alias("side"))


def train_test(ratings: DataFrame, start=None, end=None, fraction: float = 0.25,
               train_on: str = "earlier") -> tuple[DataFrame, DataFrame]:
    """The two sides of :func:`temporal_split` as separate frames.

    Each side is a plain date filter, so with known bounds (see :func:`resolve_bounds`) it reaches
    the scan and skips months of a stored table.  A rating without a date is on neither side.
    """
    if train_on not in ("earlier", "later"):
        raise ValueError("train_on must be 'earlier' or 'later'")
    boundary = split_boundary(ratings, start, end, fraction)
    rows = ratings.select("user", "item", "rating", "date")
    earlier, later = rows.where(F.col("date") <= boundary), rows.where(F.col("date") > boundary)
    return (earlier, later) if train_on == "earlier" else (later, earlier)


def split_sizes(ratings: DataFrame, **kwargs) -> DataFrame:
    """Rows, users, items and date range per side, with the boundary and the test users that
    have no training row."""
    split = temporal_split(ratings, **kwargs)
    boundary = split_boundary(ratings, kwargs.get("start"), kwargs.get("end"),
                              kwargs.get("fraction", 0.25))
    sides = split.groupBy("side").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user").alias("n_users"),
        F.count_distinct("item").alias("n_items"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    new_users = (test_user_profile(split).where("cold").select(F.count(F.lit(1))).scalar())
    return sides.select(
        "side", boundary.alias("boundary"), "n_rows", "n_users", "n_items", "first_date",
        "last_date",
        F.when(F.col("side") == "test", new_users).otherwise(F.lit(0)).cast("bigint")
        .alias("n_new_test_users"))


def test_user_profile(split: DataFrame) -> DataFrame:
    """Held-out users with their test and training row counts; ``cold`` when never trained on."""
    per_user = split.groupBy("user").agg(
        F.count_if(F.col("side") == "test").alias("n_test_rows"),
        F.count_if(F.col("side") == "train").alias("n_train_rows"))
    return (per_user.where(F.col("n_test_rows") > 0)
            .select("user", "n_test_rows", "n_train_rows",
                    (F.col("n_train_rows") == 0).alias("cold")))


def training_set(train: DataFrame, new_rows: DataFrame, truncate: bool = False) -> DataFrame:
    """Training side plus new users' rows, all with the declared types; repeats kept.

    New rows always train, whatever their date.  ``truncate`` turns every rating into whole
    stars.
    """
    rows = conform_ratings(train).unionByName(conform_ratings(new_rows))
    if truncate:
        rows = rows.withColumn("rating", truncate_stars("rating").cast("float"))
    return rows
