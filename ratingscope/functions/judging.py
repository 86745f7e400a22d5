"""Rules that judge a suggestion against the rating the user actually gave."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rating above LIKE means the user liked the item; a predicted score of at least RECOMMEND means
# the model recommends it.
LIKE = 2.0
RECOMMEND = 2.5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def liked(rating: Column | str, like: float = LIKE) -> Column:
    return _col(rating) > F.lit(like)


def recommended(score: Column | str, recommend: float = RECOMMEND) -> Column:
    return _col(score) >= F.lit(recommend)


def agrees(rating: Column | str, score: Column | str,
           like: float = LIKE, recommend: float = RECOMMEND) -> Column:
    """Good when the prediction's like or dislike matches the rating: a correctly predicted
    dislike is as good as a correctly predicted like."""
    return liked(rating, like) == recommended(score, recommend)


def non_empty(c: Column | str) -> Column:
    """True for a string with at least one character; null counts as empty."""
    return F.coalesce(_col(c), F.lit("")) != F.lit("")
