"""Time split and popularity."""

import datetime as dt

from pyspark.sql import functions as F

from ratingscope.operators import popularity as pop
from ratingscope.operators import split as sp
from tests import fixtures as fx


def test_boundary_and_sides(spark):
    s = sp.temporal_split(fx.ratings(spark), start="2005-06-30", end="2005-12-31")
    got = sorted((r.user, r.item, r.side) for r in s.collect())
    assert got == [(1, 30, "test"), (2, 10, "train"), (2, 40, "test"), (3, 10, "train")]
    coded = sp.temporal_split(fx.ratings(spark), start="2005-06-30", end="2005-12-31",
                              train_on="later")
    assert sorted((r.user, r.item, r.side) for r in coded.collect()) == [
        (1, 30, "train"), (2, 10, "test"), (2, 40, "train"), (3, 10, "test")]


def test_default_bounds(spark):
    b = fx.ratings(spark).select(sp.split_boundary(fx.ratings(spark)).alias("b")).first().b
    # start = 2005-06-30, end = 2005-12-31: 184 days, 46 held out.
    assert b == dt.date(2005, 11, 15)


def test_sides_partition_the_rows(spark, sf001):
    from ratingscope.plans import jobs
    clean = jobs.clean(spark, sf001)
    s = sp.temporal_split(clean)
    assert s.count() == clean.count()
    assert s.where(F.col("side").isin("train", "test")).count() == clean.count()


def test_popularity_tie_break_and_least(spark):
    train = spark.createDataFrame([(u, i, 3.0) for u, i in
                                   [(1, 5), (2, 5), (1, 3), (2, 3), (1, 9), (3, 7)]],
                                  "user int, item int, rating float")
    p = pop.item_popularity(train)
    assert [(r.rank, r.item) for r in pop.most_popular(p, 3).collect()] == [(1, 3), (2, 5), (3, 7)]
    assert [(r.rank, r.item) for r in pop.least_popular(p, n=2).orderBy("rank").collect()] == [
        (1, 7), (2, 9)]
    assert pop.least_popular(p, fraction=0.1).count() == 0


def test_resolved_bounds_give_the_same_split(spark, sf001):
    from ratingscope.plans import jobs
    clean = jobs.clean(spark, sf001)
    start, end = sp.resolve_bounds(clean)
    a = sp.temporal_split(clean).groupBy("side").count().collect()
    b = sp.temporal_split(clean, start=start, end=end).groupBy("side").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    empty = clean.where("false")
    assert sp.resolve_bounds(empty) == (None, None)
