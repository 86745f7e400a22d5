"""Clean ratings and the summaries drawn from them.

Clean ratings are the rows of the flat ratings table whose four fields are all present, typed as
``user int, item int, rating float, date date``.  Nothing else is checked: repeated rows, repeated
(user, item) pairs, stars outside 1..5 and items missing from the catalog all stay, because
training keeps them too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.ratings import parse_cutoff

RAW_COLUMNS = ["user_id", "rating", "rated_on", "item_id"]


def clean_ratings(rating_rows: DataFrame, cutoff: str | dt.date | None = None) -> DataFrame:
    """Typed ratings without incomplete rows, optionally only those dated after ``cutoff``.

    The not-null and date predicates are written on the stored columns so that they reach the
    Parquet scan as pushed filters.  Ids outside the 32-bit range count as unparseable.
    """
    rows = rating_rows.where(" AND ".join(f"{c} IS NOT NULL" for c in RAW_COLUMNS))
    day = parse_cutoff(cutoff)
    if day is not None:
        first_kept = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        rows = rows.where(F.col("rated_on") >= F.lit(first_kept).cast("timestamp_ntz"))
    typed = rows.select(
        F.col("user_id").try_cast("int").alias("user"),
        F.col("item_id").try_cast("int").alias("item"),
        F.col("rating").cast("float").alias("rating"),
        F.col("rated_on").cast("date").alias("date"))
    return typed.where(F.col("user").isNotNull() & F.col("item").isNotNull())


def conform_ratings(df: DataFrame) -> DataFrame:
    """Shape any rating rows as ``user int, item int, rating float, date date``."""
    return df.select(F.col("user").cast("int").alias("user"),
                     F.col("item").cast("int").alias("item"),
                     F.col("rating").cast("float").alias("rating"),
                     F.col("date").cast("date").alias("date"))


def ratings_after(ratings: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Ratings dated strictly after ``cutoff``; a rating on the cutoff day is dropped."""
    return ratings.where(F.col("date") > F.lit(parse_cutoff(cutoff)))


def distinct_items(ratings: DataFrame) -> DataFrame:
    """The set of rated items (partially aggregated before the shuffle)."""
    return ratings.select("item").distinct()


def repeated_user_item_pairs(ratings: DataFrame) -> DataFrame:
    """(user, item) pairs rated more than once, with how their ratings and dates vary."""
    return (ratings.groupBy("user", "item")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 # A pair has few distinct ratings; a set of them needs no second shuffle.
                 F.size(F.collect_set("rating")).cast("bigint").alias("n_distinct_ratings"),
                 F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"))
            .where(F.col("n_rows") >= 2))


def dataset_counts(ratings: DataFrame, selectable: DataFrame) -> DataFrame:
    """One row summarising the loaded data.

    The rating figures come from one aggregate over one scan; the catalog figures are scalar
    subqueries over the (small) selectable catalog.
    """
    n_entries = selectable.select(F.count(F.lit(1))).scalar()
    n_labels = selectable.select(F.count_distinct("label")).scalar()
    return ratings.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user").alias("n_users"),
        F.count_distinct("item").alias("n_items"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ).select("n_ratings", "n_users", "n_items",
             n_entries.alias("n_catalog_entries"), n_labels.alias("n_labels"),
             "first_date", "last_date")


def item_rating_stats(ratings: DataFrame, like: float = 2.0) -> DataFrame:
    """Per item: rating rows, distinct users, mean rating and the share of ratings above
    ``like``.  Combined map-side; the distinct users of a hot item still cost a row each."""
    return ratings.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        (F.count_if(F.col("rating") > like) / F.count(F.lit(1))).alias("liked_share"))


def user_activity_profile(ratings: DataFrame) -> DataFrame:
    """Per user: rating rows, distinct items, first and last day rated."""
    return ratings.groupBy("user").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("item").alias("n_items"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
