"""Runnable jobs over a folder of the service's Parquet tables.

Each job takes ``(spark, tables)``, where ``tables`` is a folder holding ``rating_rows.parquet``,
``film_titles.parquet`` and the other tables, and returns a DataFrame.  Jobs that store tables
write below the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.links import DEFAULT_SEARCH_BASE
from ratingscope.operators import backtest as bt
from ratingscope.operators import catalog as cat
from ratingscope.operators import comparison as cmp
from ratingscope.operators import evaluation as ev
from ratingscope.operators import intake as ik
from ratingscope.operators import metadata as md
from ratingscope.operators import model as ml
from ratingscope.operators import popularity as pop
from ratingscope.operators import ratings as rt
from ratingscope.operators import similarity as sim
from ratingscope.operators import serving as sv
from ratingscope.operators import split as sp
from ratingscope.operators.bootstrap import model_gain
from ratingscope.plans import evaluate as evaluate_plan
from ratingscope.plans import kept_model as kept
from ratingscope.plans import recommend as recommend_plan
from ratingscope.session import checkpoint_root, scratch_path
from ratingscope.sources import dumps
from ratingscope.sources.store import read_rating_table
from ratingscope.sources.store import write_rating_table as store_ratings
from ratingscope.sources.tables import read_table, table_path
from ratingscope.streaming import intake as si
from ratingscope.streaming import visitors as sv_stream

DEFAULT_CUTOFF = "2005-06-30"
# The last day of the regular exports; a few ratings carry later dates.
LAST_DAY = "2005-12-31"


# Inputs shared by many jobs ---------------------------------------------------------------------

def clean(spark: SparkSession, tables: str, cutoff=None) -> DataFrame:
    return rt.clean_ratings(read_table(spark, tables, "rating_rows"), cutoff)


def catalog(spark: SparkSession, tables: str) -> DataFrame:
    return cat.catalog_from_table(read_table(spark, tables, "film_titles"))


def selectable(spark: SparkSession, tables: str) -> DataFrame:
    return cat.rated_titles(catalog(spark, tables), clean(spark, tables))


def split(spark: SparkSession, tables: str) -> DataFrame:
    return sp.temporal_split(clean(spark, tables))


def sides(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Training and held-out ratings; the bounds are read once, so both are date filters."""
    ratings = clean(spark, tables)
    start, end = sp.resolve_bounds(ratings)
    return sp.train_test(ratings, start=start, end=end)


def train_side(spark: SparkSession, tables: str) -> DataFrame:
    return sides(spark, tables)[0]


def new_user_rows(spark: SparkSession, tables: str) -> DataFrame:
    return ik.intake_submissions(read_table(spark, tables, "rating_forms"),
                                 selectable(spark, tables), clean(spark, tables))


# Ratings ----------------------------------------------------------------------------------------

def load_rating_table(spark: SparkSession, tables: str) -> DataFrame:
    """Clean ratings: typed rows of the flat ratings table with no missing field."""
    return clean(spark, tables)


def ratings_after_cutoff(spark: SparkSession, tables: str) -> DataFrame:
    """Clean ratings dated strictly after 2005-06-30."""
    return rt.ratings_after(clean(spark, tables), DEFAULT_CUTOFF)


def distinct_rated_items(spark: SparkSession, tables: str) -> DataFrame:
    """Items with at least one clean rating."""
    return rt.distinct_items(clean(spark, tables))


def repeated_user_item_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """(user, item) pairs rated more than once."""
    return rt.repeated_user_item_pairs(clean(spark, tables))


def item_rating_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per item: clean ratings, users, mean rating and share of ratings above 2."""
    return rt.item_rating_stats(clean(spark, tables))


def user_activity_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per user: clean ratings, distinct items, first and last day rated."""
    return rt.user_activity_profile(clean(spark, tables))


def dataset_counts(spark: SparkSession, tables: str) -> DataFrame:
    """One-row start-up summary of ratings and selectable catalog entries."""
    return rt.dataset_counts(clean(spark, tables), selectable(spark, tables))


def write_rating_table(spark: SparkSession, tables: str) -> DataFrame:
    """Store clean ratings partitioned by month (replacing any earlier table) and read back."""
    dest = scratch_path(spark, "ratings")
    store_ratings(clean(spark, tables), dest)
    return read_rating_table(spark, dest).select("user", "item", "rating", "date", "month")


# Dumps from the lines table ---------------------------------------------------------------------

def flatten_rating_blocks(spark: SparkSession, tables: str) -> DataFrame:
    """Every line of the dumps under a valid header, with the header's item."""
    return dumps.flatten_rating_blocks(read_table(spark, tables, "dump_lines"))


def rejected_dump_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Dump lines that yield no rating, with the reason."""
    return dumps.rejected_dump_lines(read_table(spark, tables, "dump_lines"))


def dump_file_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per dump file: lines, blocks, empty blocks, valid, kept and rejected lines."""
    return dumps.dump_file_counts(read_table(spark, tables, "dump_lines"), DEFAULT_CUTOFF)


# Catalog ----------------------------------------------------------------------------------------

def rated_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog items with at least one clean rating."""
    return selectable(spark, tables)


def title_listing(spark: SparkSession, tables: str) -> DataFrame:
    """The pick list of selectable titles with positions."""
    return cat.title_listing(selectable(spark, tables))


def search_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Labels matching each typed search term, with their pick-list position."""
    return cat.search_titles(read_table(spark, tables, "title_searches"),
                             cat.title_listing(selectable(spark, tables)))


def search_term_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Per distinct typed term (lower-cased): searches typing it and labels it matches."""
    return cat.search_term_hits(read_table(spark, tables, "title_searches"),
                                cat.title_listing(selectable(spark, tables)))


def resolve_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Each selectable label's item and how many items share it."""
    return cat.resolve_labels(selectable(spark, tables))


def shared_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog labels carried by more than one item."""
    return cat.shared_labels(catalog(spark, tables))


def build_search_links(spark: SparkSession, tables: str) -> DataFrame:
    """Fallback web-search link of every catalog label."""
    return cat.build_search_links(catalog(spark, tables), DEFAULT_SEARCH_BASE)


def uncached_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Selectable labels missing from the details cache."""
    return cat.uncached_labels(selectable(spark, tables), read_table(spark, tables, "title_details"),
                               clean(spark, tables))


# Details cache and provider ---------------------------------------------------------------------

def read_title_details(spark: SparkSession, tables: str) -> DataFrame:
    """The details cache, one row per label, earliest entry winning."""
    return md.read_title_details(read_table(spark, tables, "title_details"))


def match_provider(spark: SparkSession, tables: str) -> DataFrame:
    """Each catalog label's first matching provider hit."""
    return md.match_provider(md.label_keys(catalog(spark, tables)),
                             read_table(spark, tables, "provider_hits")).select(
        "label", "provider_id")


# Submissions ------------------------------------------------------------------------------------

def validate_submissions(spark: SparkSession, tables: str) -> DataFrame:
    """Each submission accepted or rejected by its label."""
    return ik.validate_submissions(read_table(spark, tables, "rating_forms"),
                                   selectable(spark, tables))


def latest_form_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Latest submission per session and label."""
    return ik.latest_form_ratings(read_table(spark, tables, "rating_forms"))


def parse_form_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Submitted labels split into title and year."""
    return ik.parse_form_labels(read_table(spark, tables, "rating_forms"))


def coerce_form_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Posted rating texts read as numbers."""
    return ik.coerce_form_ratings(read_table(spark, tables, "rating_forms"))


def intake_submissions(spark: SparkSession, tables: str) -> DataFrame:
    """Training rows of new users from the submissions; the rejected submissions are reported
    (stored below the checkpoint folder) with their labels."""
    from ratingscope.plans.intake import intake
    # The rows and the report both look labels up; the titles are catalog-sized and found once.
    report = scratch_path(spark, "rejected-submissions")
    titles = selectable(spark, tables).checkpoint()
    result = intake(read_table(spark, tables, "rating_forms"), titles, clean(spark, tables), report_dest=report)
    return result.rows


def allocate_user_ids(spark: SparkSession, tables: str) -> DataFrame:
    """New user id of every session that keeps a row."""
    rows = new_user_rows(spark, tables)
    return rows.select("session", "user").distinct()


# Split and popularity ---------------------------------------------------------------------------

def temporal_split(spark: SparkSession, tables: str) -> DataFrame:
    """Clean ratings with their side of the time split."""
    return split(spark, tables)


def split_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Boundary, rows, users, items and dates of both sides."""
    return sp.split_sizes(clean(spark, tables))


def test_user_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out users with their test and training row counts."""
    return sp.test_user_profile(split(spark, tables))


def training_set(spark: SparkSession, tables: str) -> DataFrame:
    """Training side plus new users' rows."""
    return sp.training_set(train_side(spark, tables), new_user_rows(spark, tables))


def item_popularity(spark: SparkSession, tables: str) -> DataFrame:
    """Training rows per item."""
    return pop.item_popularity(train_side(spark, tables))


def most_popular_items(spark: SparkSession, tables: str) -> DataFrame:
    """The 100 most-rated training items."""
    return pop.most_popular(pop.item_popularity(train_side(spark, tables)), 100)


def least_popular_items(spark: SparkSession, tables: str) -> DataFrame:
    """The least-rated tenth of the training items."""
    return pop.least_popular(pop.item_popularity(train_side(spark, tables)), fraction=0.1)


def join_test_popular(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out rows of the 100 most-rated items, judged."""
    train, test = sides(spark, tables)
    return evaluate_plan.popularity_scores(train, test, 100)


def popularity_baseline_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Per held-out user, the good percentage of the popularity baseline."""
    return ev.good_rate(join_test_popular(spark, tables), ["user"])


def popularity_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One-row summary of the popularity baseline.

    The held-out rows are read once: each is matched against the broadcast top-100 list, then
    counted per user (test rows, matched, good) and over users, so held-out users without a
    match are counted in the same pass.
    """
    train, test = sides(spark, tables)
    top = F.broadcast(pop.most_popular(pop.item_popularity(train), 100).select(
        "item", F.lit(True).alias("_top")))
    per_user = (test.join(top, "item", "left")
                .groupBy("user")
                .agg(F.count_if(F.col("_top").isNotNull()).alias("n_matched"),
                     F.count_if(F.col("_top").isNotNull() & (F.col("rating") > 2)).alias("n_good")))
    matched = F.col("n_matched") > 0
    return per_user.agg(
        F.count_if(matched).alias("n_users"),
        F.coalesce(F.sum("n_matched"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.avg(F.when(matched, 100.0 * F.col("n_good") / F.col("n_matched"))).alias("mean_pct"),
        F.count(F.lit(1)).alias("n_test_users"),
        F.count_if(~matched).alias("n_unmatched_users"))


# Model ------------------------------------------------------------------------------------------

def fit_rating_model(spark: SparkSession, tables: str) -> DataFrame:
    """Fit on the training set and return the learned factors (``side, id, features``)."""
    model = ml.fit_als(sp.training_set(train_side(spark, tables), new_user_rows(spark, tables)))
    users, items = ml.factors(model)
    return (users.select(F.lit("user").alias("side"), "id", "features")
            .unionByName(items.select(F.lit("item").alias("side"), "id", "features")))


def recommend_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """The 400 best items for each new user."""
    rows = new_user_rows(spark, tables).checkpoint()
    model = ml.fit_als(sp.training_set(train_side(spark, tables), rows))
    return ml.recommend_candidates(model, rows.select("user"), 400)


def recommend_test_users(spark: SparkSession, tables: str) -> DataFrame:
    """The 100 best items for each known held-out user."""
    train, test = sides(spark, tables)
    return ml.top_k_for_users(ml.fit_als(train), test, 100)


def recommend_for_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Up to ten suggestions per submitting session; the served table is stored.

    The new users' rows feed the training set, the scored users, the already-rated filter and
    the session lookup, so they are checkpointed once (they are small: one row per rated title
    per session)."""
    rows = new_user_rows(spark, tables).checkpoint()
    served = recommend_plan.recommend_for_sessions(
        clean(spark, tables), rows, catalog(spark, tables),
        read_table(spark, tables, "title_details"), n=10, pool=400)
    dest = scratch_path(spark, "served")
    recommend_plan.write_served(served, dest)
    return spark.read.parquet(dest)


def evaluate_model_vs_popularity(spark: SparkSession, tables: str) -> DataFrame:
    """Per-user good percentages of the model and of popularity; all figures are stored."""
    scores = evaluate_plan.evaluate_model_vs_popularity(clean(spark, tables))
    dest = scratch_path(spark, "evaluation")
    evaluate_plan.write_evaluation(evaluate_plan.evaluation_report(scores), dest)
    return spark.read.parquet(f"{dest}/scores")


def _stored_scores(spark: SparkSession, tables: str) -> DataFrame:
    scores = evaluate_plan.evaluate_model_vs_popularity(clean(spark, tables))
    dest = scratch_path(spark, "evaluation-scores")
    scores.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def model_strategy_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Users, matched rows and mean good percentage per strategy, from the fitted model."""
    return ev.strategy_summary(_stored_scores(spark, tables)).select(
        "strategy", "n_users", "n_rows", "mean_pct")


def model_score_distributions(spark: SparkSession, tables: str) -> DataFrame:
    """Histogram and kernel density of per-user good percentages, from the fitted model.

    One long table: ``chart`` is ``histogram`` (``x`` to ``x_hi``, ``count``, ``value`` =
    density) or ``density`` (``x``, ``value`` = density).
    """
    scores = _stored_scores(spark, tables)
    hist = ev.score_histogram(scores).select(
        "strategy", F.lit("histogram").alias("chart"), F.col("bin").alias("point"),
        F.col("bin_lo").alias("x"), F.col("bin_hi").alias("x_hi"), "count",
        F.col("density").alias("value"))
    dens = ev.score_density(scores).select(
        "strategy", F.lit("density").alias("chart"), "point", "x",
        F.lit(None).cast("double").alias("x_hi"), F.lit(None).cast("bigint").alias("count"),
        F.col("density").alias("value"))
    return hist.unionByName(dens)


def recommend_known_users(spark: SparkSession, tables: str) -> DataFrame:
    """Ten unseen, detailed titles for every user of the training side, from a model that is kept.

    The same kept model is evaluated against popularity; suggestions and summary are stored."""
    train, test = sides(spark, tables)
    model = kept.keep_model(train, scratch_path(spark, "rating-model"))
    dest = scratch_path(spark, "known-users")
    kept.suggest_known_users(model, clean(spark, tables), catalog(spark, tables),
                             read_title_details(spark, tables)).write.parquet(f"{dest}/suggestions")
    scores = ev.user_good_rate(evaluate_plan.judge_fitted(model, test),
                               evaluate_plan.popularity_scores(train, test))
    ev.strategy_summary(scores).write.parquet(f"{dest}/summary")
    return spark.read.parquet(f"{dest}/suggestions")


def tune_rating_model(spark: SparkSession, tables: str) -> DataFrame:
    """Validation error of models of different rank and regularisation; the best one is stored."""
    train = train_side(spark, tables)
    tuning = kept.tune_model(train)
    kept.keep_best_model(train, tuning, scratch_path(spark, "tuned-model"))
    return tuning


def refresh_kept_model(spark: SparkSession, tables: str) -> DataFrame:
    """Whether a model fitted on newer ratings too predicts the latest ones no worse, and is published.

    The newer ratings are the held-out side, split by time once more up to the end of 2005, so that a few
    stray later dates do not move the boundary."""
    train, test = sides(spark, tables)
    register = scratch_path(spark, "model-register")
    path = scratch_path(spark, "rating-model")
    kept.keep_model(train, path)
    kept.publish_model(spark, register, path)
    start, end = sp.resolve_bounds(test, end=LAST_DAY)
    newer, judging = sp.train_test(test, start=start, end=end)
    return kept.refresh_model(spark, register, scratch_path(spark, "rating-model"), train, newer, judging)


def compare_recommenders(spark: SparkSession, tables: str) -> DataFrame:
    """How well ten titles by the model, by popularity and by similarity meet what users like later."""
    train, test = sides(spark, tables)
    items = catalog(spark, tables).select("item").join(train.select("item").distinct(), "item", "left_semi")
    checkpoint_root(spark)
    relevant = cmp.relevant_items(train, test, items).checkpoint()
    users = relevant.select("user").distinct()
    lists = {"model": cmp.model_lists(ml.fit_als(train), users, items, train),
             "popularity": cmp.popular_lists(users, items, train),
             "similar": cmp.similar_lists(users, items, train)}
    return cmp.list_quality({name: rows.checkpoint() for name, rows in lists.items()}, relevant)


def similar_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Per selectable title, the ten others most often liked by the same users."""
    return sim.similar_titles(clean(spark, tables), catalog(spark, tables))


def backtest_popularity_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """How well each month's 100 most-rated items so far would have pleased that month's users.

    The dumps' ratings are first stored by month; the replay reads that table."""
    dest = scratch_path(spark, "dump-ratings")
    store_ratings(dumps.rating_rows_of(dumps.classify_lines(read_table(spark, tables, "dump_lines"))), dest)
    return bt.backtest_popularity(read_rating_table(spark, dest))


# Streams ----------------------------------------------------------------------------------------

def stream_submission_intake(spark: SparkSession, tables: str) -> DataFrame:
    """Read the submissions table as a stream, one file per micro-batch, keeping each session's
    current training rows; returns the state once everything available is processed."""
    store = scratch_path(spark, "intake-state")
    query = si.start_submission_intake(spark, _forms_stream(spark, tables), _stored_labels(spark, tables, store),
                                       _first_new_user(spark, tables), store,
                                       scratch_path(spark, "intake-checkpoint"), available_now=True)
    query.awaitTermination()
    return si.current_intake(spark, store)


def _stored_labels(spark: SparkSession, tables: str, store: str) -> DataFrame:
    """The label-to-item map, stored once for all batches of a stream."""
    ik.label_items(selectable(spark, tables)).write.parquet(f"{store}/labels")
    return spark.read.parquet(f"{store}/labels")


def _first_new_user(spark: SparkSession, tables: str) -> int:
    return (clean(spark, tables).agg(F.max("user")).first()[0] or 0) + 1


def _forms_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The submissions table as a stream, one file per micro-batch."""
    # A glob naming just the table's file: a stream source lists a folder or a pattern.
    pattern = table_path(tables, "rating_forms").replace("rating_forms.", "rating_form[s].")
    return spark.readStream.schema(si.FORMS_SCHEMA).option("maxFilesPerTrigger", "1").parquet(pattern)


def _serve_stream(spark: SparkSession, tables: str) -> tuple[str, DataFrame]:
    """Serve all submissions from a kept model; returns the store and the model's item factors."""
    model = kept.keep_model(train_side(spark, tables), scratch_path(spark, "rating-model"))
    store = scratch_path(spark, "live-visitors")
    servable = kept.servable_items(model, catalog(spark, tables), read_title_details(spark, tables)).checkpoint()
    sv_stream.start_serving(
        _forms_stream(spark, tables), store, scratch_path(spark, "live-checkpoint"), available_now=True,
        labels=_stored_labels(spark, tables, store), first_user=_first_new_user(spark, tables),
        known=ml.item_vectors(model), servable=servable).awaitTermination()
    return store, ml.item_vectors(model)


def serve_live_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Ten titles for every visitor with a rating of a known title, served while the ratings stream in."""
    store, _ = _serve_stream(spark, tables)
    return (sv_stream.current_suggestions(spark, store).join(catalog(spark, tables).select("item", "label"), "item")
            .select("session", "rank", "item", "score", "label"))


def explain_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    """How much each of a visitor's ratings adds to the score of each title suggested to them."""
    store, known = _serve_stream(spark, tables)
    labels = catalog(spark, tables).select(F.col("item").alias("rated_item"), F.col("label").alias("rated_label"))
    return (sv_stream.explain_suggestions(spark, store, known).join(labels, "rated_item")
            .select("session", "rank", "item", "score", "reason_rank", "rated_item", "rated_label", "rating", "share"))


def model_gain_interval(spark: SparkSession, tables: str) -> DataFrame:
    """The model's mean gain in good suggestions over popularity, with a 95 % confidence interval."""
    return model_gain(_stored_scores(spark, tables))


def rejected_submissions(spark: SparkSession, tables: str) -> DataFrame:
    """Submissions that train nothing, with their label, rating text and the reason."""
    return ik.rejected_submissions(read_table(spark, tables, "rating_forms"),
                                   selectable(spark, tables))


def model_holdout_rmse(spark: SparkSession, tables: str) -> DataFrame:
    """Prediction error of the model fitted on the training side, on held-out ratings of users
    and items it knows: ``n_rows, n_users, rmse, mae``."""
    train, test = sides(spark, tables)
    return ml.holdout_error(ml.fit_als(train), test)


def items_by_title(spark: SparkSession, tables: str) -> DataFrame:
    """Every selectable item that a submitted title can mean, whatever its year."""
    return cat.items_by_title(parse_form_labels(spark, tables), selectable(spark, tables))


def session_serving_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per submitting session, how many suggestions survive each serving step: why a list is short."""
    rows = new_user_rows(spark, tables).checkpoint()
    model = ml.fit_als(sp.training_set(train_side(spark, tables), rows))
    sessions = read_table(spark, tables, "rating_forms").select(F.col("session_id").alias("session"))
    return sv.serving_coverage(
        sessions, ml.recommend_candidates(model, rows.select("user"), 400), rows,
        catalog(spark, tables), read_title_details(spark, tables), n=10)
