"""Turning scored candidates into what a visitor is shown.

Candidates are ``user, rank, item, score`` rows.  They pass, in order: removal of items the user
already rated, catalog labels, cached details, the "something to show" filter and a per-user
top-n.  Every step is a join or a per-user window, so all users are served in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions.judging import non_empty
from ratingscope.functions.links import DEFAULT_SEARCH_BASE, search_link

CANDIDATE_COLUMNS = ["user", "rank", "item", "score"]
SERVED_COLUMNS = CANDIDATE_COLUMNS + ["label", "tagline", "overview", "poster_url", "page_url"]


def exclude_rated(candidates: DataFrame, rated: DataFrame, on: str = "item",
                  catalog: DataFrame | None = None) -> DataFrame:
    """Drop candidates the user has already rated.

    ``on="item"`` compares items.  ``on="label"`` compares catalog labels, so items sharing a
    label go together; candidates missing from the catalog are then kept.
    """
    cols = candidates.columns
    if on == "item":
        return candidates.join(rated.select("user", "item").distinct(), ["user", "item"],
                               "left_anti").select(*cols)
    if on != "label":
        raise ValueError("on must be 'item' or 'label'")
    if catalog is None:
        raise ValueError("on='label' needs the catalog")
    labels = catalog.select("item", "label")
    rated_labels = rated.select("user", "item").join(labels, "item").select("user", "label")
    cand = candidates.join(labels, "item", "left")
    return (cand.join(rated_labels.distinct(), ["user", "label"], "left_anti").select(*cols))


def label_items(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the catalog label; items the catalog lacks drop out, ranks are kept."""
    return candidates.join(catalog.select("item", "label"), "item").select(
        *candidates.columns, "label")


def enrich_items(labelled: DataFrame, details: DataFrame,
                 search_base: str = DEFAULT_SEARCH_BASE) -> DataFrame:
    """Attach cached details by label (empty strings when uncached); a missing page link falls
    back to a web search for the label.  ``details`` has one row per label."""
    d = details.select("label", "tagline", "overview", "poster_url", "page_url")
    out = labelled.join(d, "label", "left")
    page = F.when(non_empty("page_url"), F.col("page_url")).otherwise(
        search_link("label", search_base))
    return out.select(*labelled.columns,
                      F.coalesce("tagline", F.lit("")).alias("tagline"),
                      F.coalesce("overview", F.lit("")).alias("overview"),
                      F.coalesce("poster_url", F.lit("")).alias("poster_url"),
                      page.alias("page_url"))


def require_details(enriched: DataFrame) -> DataFrame:
    """Keep suggestions with a tagline, overview or poster; a page link alone does not count."""
    return enriched.where(non_empty("tagline") | non_empty("overview") | non_empty("poster_url"))


def top_n_per_user(eligible: DataFrame, n: int = 10, order_by: str = "score") -> DataFrame:
    """Each user's first ``n`` rows, ranked again from 1.

    ``order_by="score"``: score descending, then item; ``"item"``: item ascending.  The filter on
    ``row_number`` lets Spark cut each user's group to ``n`` rows before the final sort.
    """
    if order_by == "score":
        order = [F.col("score").desc(), F.col("item").asc()]
    elif order_by == "item":
        order = [F.col("item").asc()]
    else:
        raise ValueError("order_by must be 'score' or 'item'")
    w = Window.partitionBy("user").orderBy(*order)
    rest = [c for c in eligible.columns if c != "rank"]
    return (eligible.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n)
            .select(*rest, F.col("_rn").cast("int").alias("rank")))


def serving_coverage(sessions: DataFrame, candidates: DataFrame, new_rows: DataFrame,
                     catalog: DataFrame, details: DataFrame, n: int = 10) -> DataFrame:
    """Per session, how many of its user's candidates are left after each serving step.

    ``sessions`` has every ``session``, also those without a training row in ``new_rows``: their
    user is null and their counts are 0.  ``details`` has one row per label with ``has_details``.
    """
    rated = new_rows.select("user", "item").distinct().withColumn("_rated", F.lit(True))
    shown = catalog.select("item", "label").join(details.select("label", "has_details"), "label", "left")
    unseen = F.col("_rated").isNull()
    labelled = unseen & F.col("label").isNotNull()
    steps = (candidates.select("user", "item").join(rated, ["user", "item"], "left")
             .join(shown, "item", "left").groupBy("user")
             .agg(F.count(F.lit(1)).alias("n_candidates"), F.count_if(unseen).alias("n_unseen"),
                  F.count_if(labelled).alias("n_labelled"),
                  F.count_if(labelled & F.col("has_details")).alias("n_detailed"))
             .withColumn("n_served", F.least("n_detailed", F.lit(n))))
    users = new_rows.groupBy("session", "user").agg(F.count(F.lit(1)).alias("n_ratings"))
    counts = ["n_ratings", "n_candidates", "n_unseen", "n_labelled", "n_detailed", "n_served"]
    return (sessions.select("session").distinct().join(users, "session", "left")
            .join(steps, "user", "left")
            .select("session", "user",
                    *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts)))
