"""Laws the jobs must keep, checked on generated and on given data."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratingscope.operators import catalog as cat
from ratingscope.operators import ratings as rt
from ratingscope.operators import split as sp
from ratingscope.plans import jobs
from tests import fixtures as fx

DAYS = st.dates(min_value=dt.date(2004, 1, 1), max_value=dt.date(2006, 12, 31))


@settings(max_examples=10, deadline=None)
@given(st.lists(DAYS, min_size=1, max_size=30), DAYS, DAYS)
def test_later_cutoff_keeps_a_subset(spark, days, a, b):
    a, b = min(a, b), max(a, b)
    rows = spark.createDataFrame([(i, i % 3, 3.0, d) for i, d in enumerate(days)],
                                 "user int, item int, rating float, date date")
    after_a = {r.user for r in rt.ratings_after(rows, a).collect()}
    after_b = {r.user for r in rt.ratings_after(rows, b).collect()}
    assert after_b <= after_a
    assert after_a == {i for i, d in enumerate(days) if d > a}


@settings(max_examples=10, deadline=None)
@given(st.lists(DAYS, min_size=1, max_size=30), st.floats(min_value=0.0, max_value=1.0),
       st.sampled_from(["earlier", "later"]))
def test_every_row_on_exactly_one_side(spark, days, fraction, train_on):
    rows = spark.createDataFrame([(i, 1, 3.0, d) for i, d in enumerate(days)],
                                 "user int, item int, rating float, date date")
    split = sp.temporal_split(rows, fraction=fraction, train_on=train_on).collect()
    assert sorted(r.user for r in split) == list(range(len(days)))
    start, end = min(days) - dt.timedelta(days=1), max(days)
    boundary = end - dt.timedelta(days=int(fraction * (end - start).days))
    earlier = "train" if train_on == "earlier" else "test"
    assert all((r.side == earlier) == (r.date <= boundary) for r in split)


TERMS = st.text(alphabet="abcdeHLORSTéÉ -,", min_size=0, max_size=6)


@settings(max_examples=15, deadline=None)
@given(TERMS)
def test_search_laws(spark, term):
    listing = cat.title_listing(fx.catalog(spark))
    variants = [term, term.upper(), term.lower(), term + "a", term[:-1] if term else term]
    searches = spark.createDataFrame(list(enumerate(variants)), "search_id bigint, term string")
    got = {}
    for r in cat.search_titles(searches, listing).collect():
        got.setdefault(r.search_id, set()).add(r.label)
    hits = [got.get(i, set()) for i in range(len(variants))]
    # Case does not matter (for letters whose case maps both ways).
    if term.lower() == term.upper().lower():
        assert hits[0] == hits[1] == hits[2]
    # A longer term matches a subset of what its prefix matches, once the prefix is long enough
    # to match anything at all (two characters).
    if len(term) >= 2:
        assert hits[3] <= hits[0]
    if len(term) >= 3:
        assert hits[0] <= hits[4]


def test_given_tables_split_and_counts_agree(spark, sf001):
    sizes = {r.side: r for r in jobs.split_sizes(spark, sf001).collect()}
    total = jobs.load_rating_table(spark, sf001).count()
    assert sizes["train"].n_rows + sizes["test"].n_rows == total
    assert sizes["train"].boundary == sizes["test"].boundary
    assert sizes["train"].last_date <= sizes["train"].boundary < sizes["test"].first_date
    counts = jobs.dataset_counts(spark, sf001).first()
    assert counts.n_ratings == total
    profile = jobs.test_user_profile(spark, sf001)
    assert profile.agg(F.sum("n_test_rows")).first()[0] == sizes["test"].n_rows
