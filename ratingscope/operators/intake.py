"""Rating-form submissions: checking labels, reading star values and turning sessions into users.

A submission is ``session_id, seq, label, rating (text), submitted_at``.  Each session is a new
visitor.  Its accepted ratings become training rows under a user id above every existing user.
All steps are set-based, so any number of sessions is handled in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.labels import label_title, label_year
from ratingscope.functions.ratings import parse_star_value, truncate_stars
from ratingscope.operators.catalog import resolve_labels
from ratingscope.operators.ranking import consecutive_rank


def validate_submissions(forms: DataFrame, selectable: DataFrame,
                         keep: list[str] | None = None) -> DataFrame:
    """Accept or reject each distinct (session, seq) by exact label match.

    ``reason`` is ``ok``, ``missing`` (null or empty label) or ``unknown``.  ``keep`` names further
    columns of the submissions to carry along.
    """
    keep = keep or []
    labels = selectable.select("label").distinct().withColumn("_known", F.lit(True))
    subs = (forms.select("session_id", "seq", "label", *keep)
            .dropDuplicates(["session_id", "seq"]))
    checked = subs.join(labels, "label", "left")
    missing = F.col("label").isNull() | (F.col("label") == "")
    accepted = F.coalesce(F.col("_known"), F.lit(False)) & ~missing
    return checked.select(
        "session_id", "seq", "label", accepted.alias("accepted"),
        F.when(accepted, "ok").when(missing, "missing").otherwise("unknown").alias("reason"),
        *keep)


def coerce_form_ratings(forms: DataFrame) -> DataFrame:
    """Each distinct posted rating text with its value (one decimal) and whole stars."""
    texts = forms.where(F.col("rating").isNotNull()).select(
        F.col("rating").alias("rating_text")).distinct()
    value = parse_star_value("rating_text")
    return texts.select("rating_text", value.alias("value"), truncate_stars(value).alias("stars"))


def parse_form_labels(forms: DataFrame) -> DataFrame:
    """Each distinct submitted label split into a title and an optional trailing year."""
    labels = forms.where(F.col("label").isNotNull()).select("label").distinct()
    return labels.select("label", label_title("label").alias("title"),
                         label_year("label").alias("year"))


def latest_form_ratings(forms: DataFrame) -> DataFrame:
    """One row per (session, label): the submission with the largest ``seq``.

    Exact repeated posts share their ``seq``, so they neither change the winner nor the count of
    distinct submissions.
    """
    latest = F.max_by(F.struct("seq", "rating", "submitted_at"), "seq")
    return (forms.where(F.col("label").isNotNull())
            .groupBy("session_id", "label")
            .agg(latest.alias("_w"), F.count_distinct("seq").alias("n_submissions"))
            .select("session_id", "label", F.col("_w.seq").alias("seq"),
                    F.col("_w.rating").alias("rating_text"),
                    parse_star_value(F.col("_w.rating")).alias("value"),
                    F.col("_w.submitted_at").alias("submitted_at"), "n_submissions"))


def label_items(selectable: DataFrame) -> DataFrame:
    """``label, item``: each selectable label and the smallest item carrying it."""
    return resolve_labels(selectable).select("label", "item")


def accepted_submissions(forms: DataFrame, items: DataFrame) -> DataFrame:
    """Submissions whose label is selectable and whose rating reads as a number, with the item
    the label resolves to.  ``items`` is :func:`label_items` of the selectable catalog."""
    return (forms.select("session_id", "seq", "label",
                         parse_star_value("rating").alias("value"), "submitted_at")
            .where(F.col("value").isNotNull())
            .join(items, "label"))


def next_user_id(ratings: DataFrame) -> Column:
    """Scalar subquery: one above the largest existing user id (1 when there are none)."""
    return ratings.select(F.coalesce(F.max("user"), F.lit(0)) + 1).scalar()


def allocate_user_ids(sessions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Give each distinct session a new user id: consecutive from max(user) + 1 in session order.

    The ids are ranked across sorted partitions, so no single task sees every session.
    """
    distinct = sessions.select(F.col("session")).distinct()
    return consecutive_rank(distinct, [F.col("session").asc()], "user",
                            start=next_user_id(ratings)).select("session", "user")


def intake_submissions(forms: DataFrame, selectable: DataFrame, ratings: DataFrame,
                       keep: str = "last", truncate: bool = False,
                       as_of=None) -> DataFrame:
    """Training rows for new users: ``session, user, item, rating, date``.

    ``keep="last"`` keeps, per session and label, only the accepted submission with the largest
    ``seq`` (what the form shows back); ``keep="all"`` keeps every accepted submission, one row
    per distinct (session, seq).  ``truncate`` turns ratings into whole stars.  A submission
    without a time is dated ``as_of`` (default: today).
    """
    accepted = accepted_submissions(forms, label_items(selectable))
    if keep == "last":
        # Rows sharing (session, seq) are copies, so each field can be taken by its own
        # fixed-width max_by, which aggregates by hashing rather than sorting.
        kept = (accepted.groupBy("session_id", "label")
                .agg(F.max_by("item", "seq").alias("item"), F.max_by("value", "seq").alias("value"),
                     F.max_by("submitted_at", "seq").alias("submitted_at"))
                .select(F.col("session_id").alias("session"), "item", "value", "submitted_at"))
    elif keep == "all":
        kept = (accepted.dropDuplicates(["session_id", "seq"])
                .select(F.col("session_id").alias("session"), "item", "value", "submitted_at"))
    else:
        raise ValueError("keep must be 'last' or 'all'")
    ids = allocate_user_ids(kept, ratings)
    rating = truncate_stars("value") if truncate else F.col("value")
    return kept.join(ids, "session").select(
        "session", F.col("user").cast("int").alias("user"), F.col("item").cast("int").alias("item"),
        rating.cast("float").alias("rating"),
        F.coalesce(F.col("submitted_at").cast("date"),
                   F.lit(as_of).cast("date") if as_of is not None else F.current_date())
        .alias("date"))


def rejected_submissions(forms: DataFrame, selectable: DataFrame) -> DataFrame:
    """Submissions that train nothing, with why: an unknown or missing label, or a rating that
    is not a number."""
    out = validate_submissions(forms, selectable, keep=["rating"])
    bad_value = parse_star_value("rating").isNull()
    return (out.where(~F.col("accepted") | bad_value)
            .select("session_id", "seq", "label", F.col("rating").alias("rating_text"),
                    F.when(~F.col("accepted"), F.col("reason"))
                    .otherwise(F.lit("not_a_number")).alias("reason")))
