"""Serving: suggestions for every submitting session.

From the clean ratings, the catalog, the submissions and the details cache:

1. the submissions become training rows of new users (one user per session);
2. the model is fitted once on the training side plus all new rows;
3. each new user's best ``pool`` items are scored;
4. items the session rated and items missing from the catalog are removed, details attached,
   suggestions without anything to show dropped, and the best ``n`` kept per user.

:func:`serve_from_scores` is steps 4 alone, for any table of scored candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratingscope.functions.links import DEFAULT_SEARCH_BASE
from ratingscope.operators.metadata import new_title_details, read_title_details
from ratingscope.operators.model import fit_als, recommend_candidates
from ratingscope.operators.serving import (
    enrich_items, exclude_rated, label_items, require_details, top_n_per_user)
from ratingscope.operators.split import resolve_bounds, train_test, training_set

SERVED = ["session", "user", "rank", "item", "score", "label", "tagline", "overview",
          "poster_url", "page_url"]


def serve_from_scores(candidates: DataFrame, new_rows: DataFrame, catalog: DataFrame,
                      details_cache: DataFrame, n: int = 10, exclude_on: str = "item",
                      order_by: str = "score",
                      search_base: str = DEFAULT_SEARCH_BASE) -> DataFrame:
    """Up to ``n`` unseen, detailed titles per session from scored ``candidates``.

    ``new_rows`` are the intake rows (``session, user, item, ...``): they say what each user
    rated and which session a user belongs to.  Titles are labelled and given their details once
    each, not once per candidate: the texts join only the ``n`` suggestions that are served.
    """
    unseen = exclude_rated(candidates, new_rows, on=exclude_on, catalog=catalog)
    titles = label_items(catalog.select("item").distinct(), catalog)
    shown = require_details(enrich_items(titles, read_title_details(details_cache), search_base))
    top = top_n_per_user(unseen.join(shown.select("item", "label"), "item"), n=n, order_by=order_by)
    sessions = new_rows.select("user", "session").distinct()
    return (top.join(shown.drop("item").distinct(), "label").join(sessions, "user")
            .select(*SERVED))


def recommend_for_sessions(ratings: DataFrame, new_rows: DataFrame, catalog: DataFrame,
                           details_cache: DataFrame, n: int = 10, pool: int = 400,
                           train_on: str = "earlier", search_base: str = DEFAULT_SEARCH_BASE,
                           provider_hits: DataFrame | None = None, image_base: str = "",
                           page_base: str = "", **als_options) -> DataFrame:
    """Fit once for all sessions and serve each up to ``n`` suggestions.

    ``train_on="all"`` trains on every rating instead of the training side of the time split.
    With ``provider_hits``, labels missing from the cache are first filled from the provider's
    search hits (blank rows for misses), as :func:`ratingscope.plans.details.refresh_title_details`
    would store them.
    """
    if provider_hits is not None:
        details_cache = details_cache.unionByName(
            new_title_details(details_cache, catalog, provider_hits, image_base, page_base))
    if train_on == "all":
        train = ratings
    else:
        # Resolved once: the fit and the scoring are separate Spark queries over the split.
        start, end = resolve_bounds(ratings)
        train, _ = train_test(ratings, start=start, end=end, train_on=train_on)
    model = fit_als(training_set(train, new_rows), **als_options)
    cands = recommend_candidates(model, new_rows.select("user"), pool)
    return serve_from_scores(cands, new_rows, catalog, details_cache, n=n,
                             search_base=search_base)


def write_served(served: DataFrame, dest: str) -> None:
    """Store served suggestions, one folder per run, replacing an earlier table at ``dest``."""
    served.write.mode("overwrite").parquet(dest)
