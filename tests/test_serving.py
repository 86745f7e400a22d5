"""Serving: already-rated items, labels, details, the detail filter and per-user top-n."""

from ratingscope.operators import serving as sv
from ratingscope.plans import jobs
from ratingscope.plans.recommend import serve_from_scores
from tests import fixtures as fx

# Made-up cached details: (entry_no, label, tagline, overview, poster_url, page_url).
DETAILS = [
    (1, "Orbit - The Return - 1987", "t", "o", "p", "https://pages.example/60"),
    (2, "Café Nocturne - 2003", "", 'Night, a "quiet" café\nand rain', None, ""),
    (3, "Untitled Reel", "", None, "", "https://pages.example/30"),
    (4, "Harbor Lights - 1999", "A tagline", "", "", None),
    (5, "Salt, Smoke, and Rain - 2001", None, "", "https://img.example/40.jpg", ""),
    (6, "Harbor Lights - 2003", "t", "o", "p", "https://pages.example/20"),
    (7, "Harbor Lights - 1999", "later entry loses", "", "", ""),
]
# Candidates of user 4 (who rated items 20 and 60).
CANDIDATES = [(4, 1, 60, 4.9), (4, 2, 50, 4.6), (4, 3, 30, 4.4), (4, 4, 10, 4.2), (4, 5, 40, 4.2),
              (4, 6, 20, 2.0), (4, 7, 99, 4.0)]


def _frames(spark):
    cands = spark.createDataFrame(CANDIDATES, "user int, rank int, item int, score float")
    rated = spark.createDataFrame([("a", 4, 20), ("a", 4, 60)], "session string, user int, item int")
    details = spark.createDataFrame(
        DETAILS, "entry_no bigint, label string, tagline string, overview string, "
                 "poster_url string, page_url string")
    return cands, rated, details


def test_exclude_by_item_and_by_label(spark):
    cands, rated, _ = _frames(spark)
    by_item = {r.item for r in sv.exclude_rated(cands, rated).collect()}
    assert by_item == {50, 30, 10, 40, 99}
    by_label = {r.item for r in sv.exclude_rated(cands, rated, "label", fx.catalog(spark)).collect()}
    assert by_label == {50, 30, 10, 40, 99}
    rated10 = spark.createDataFrame([(4, 20)], "user int, item int")
    # Item 10 shares a title but not a label with item 20, so it stays.
    assert 10 in {r.item for r in sv.exclude_rated(cands, rated10, "label",
                                                    fx.catalog(spark)).collect()}


def test_serving_chain(spark):
    cands, rated, details = _frames(spark)
    served = serve_from_scores(cands, rated, fx.catalog(spark), details, n=2)
    rows = served.orderBy("rank").collect()
    assert [(r.session, r.rank, r.item) for r in rows] == [("a", 1, 50), ("a", 2, 10)]
    assert rows[0].page_url == "https://www.google.com/search?q=Caf%C3%A9+Nocturne+2003"
    by_item = serve_from_scores(cands, rated, fx.catalog(spark), details, n=2, order_by="item")
    assert [r.item for r in by_item.orderBy("rank").collect()] == [10, 40]
    assert serve_from_scores(cands, rated, fx.catalog(spark), details, n=10).count() == 3


def test_label_items_drops_unknown_items(spark):
    cands, _, _ = _frames(spark)
    assert 99 not in {r.item for r in sv.label_items(cands, fx.catalog(spark)).collect()}


def test_recommend_plan_with_provider_hits(spark):
    from ratingscope.operators.intake import intake_submissions
    from ratingscope.plans.recommend import recommend_for_sessions
    from tests.test_provider import HITS, HITS_SCHEMA
    rows = intake_submissions(fx.forms(spark), fx.catalog(spark), fx.ratings(spark))
    empty = spark.createDataFrame([], "entry_no bigint, label string, tagline string, "
                                      "overview string, poster_url string, page_url string")
    served = recommend_for_sessions(fx.ratings(spark), rows, fx.catalog(spark), empty,
                                    train_on="all", max_iter=2,
                                    provider_hits=spark.createDataFrame(HITS, HITS_SCHEMA),
                                    image_base="IMG", page_base="PAGE/")
    got = {}
    for r in served.collect():
        got.setdefault(r.session, set()).add(r.item)
    assert got == {"a": {10, 30}, "b": {10, 20}}


def test_coverage_counts_what_each_step_leaves(spark):
    new_rows = spark.createDataFrame([("a", 4, 10), ("a", 4, 20), ("b", 5, 30)],
                                     "session string, user int, item int")
    candidates = spark.createDataFrame(
        [(u, i) for u in (4, 5) for i in (10, 20, 30, 40, 99)], "user int, item int")
    details = spark.createDataFrame([("Untitled Reel", True), ("Harbor Lights - 1999", True),
                                     ("Harbor Lights - 2003", False)],
                                    "label string, has_details boolean")
    sessions = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "session string")
    got = {tuple(r) for r in sv.serving_coverage(sessions, candidates, new_rows, fx.catalog(spark),
                                              details, n=10).collect()}
    assert got == {("a", 4, 2, 5, 3, 2, 1, 1), ("b", 5, 1, 5, 4, 3, 1, 1),
                   ("c", None, 0, 0, 0, 0, 0, 0)}


def test_served_counts_agree_with_the_served_table(spark, sf001):
    rows = jobs.session_serving_coverage(spark, sf001).collect()
    assert rows and all(r.n_candidates >= r.n_unseen >= r.n_labelled >= r.n_detailed >= r.n_served
                        for r in rows)
    served = dict(map(tuple, jobs.recommend_for_sessions(spark, sf001).groupBy("session").count().collect()))
    assert {r.session: r.n_served for r in rows if r.n_served} == served
