"""Matrix factorisation on a planted structure, and top-k invariants."""

from pyspark.sql import functions as F

from ratingscope.operators import evaluation as ev
from ratingscope.operators import model as ml
from ratingscope.operators import split as sp
from ratingscope.plans.evaluate import model_scores, popularity_scores


def _planted(spark):
    # Made-up ratings: 5 when user and item share parity, else 1.
    rows = [(u, i, 5.0 if u % 2 == i % 2 else 1.0, "test" if (u + i) % 5 == 0 else "train")
            for u in range(40) for i in range(20)]
    df = spark.createDataFrame(rows, "user int, item int, rating float, side string")
    return df.withColumn("date", F.lit("2005-01-01").cast("date"))


def test_top_items_recover_parity(spark):
    split = _planted(spark)
    model = ml.fit_als(split.where("side = 'train'"))
    users, items = ml.factors(model)
    assert len(users.first().features) == 8
    top = ml.top_k_for_users(model, split.select("user"), 10).collect()
    by_user = {}
    for r in top:
        by_user.setdefault(r.user, []).append(r)
    assert len(by_user) == 40
    for u, rs in by_user.items():
        assert {r.item % 2 for r in rs} == {u % 2}
        ordered = sorted(rs, key=lambda r: r.rank)
        assert [r.rank for r in ordered] == list(range(1, 11))
        assert all(a.score >= b.score for a, b in zip(ordered, ordered[1:]))


def test_model_beats_popularity_on_planted_data(spark):
    split = _planted(spark).select("user", "item", "rating", "date", "side")
    train = split.where("side = 'train'").drop("side")
    test = split.where("side = 'test'").drop("side")
    rates = ev.user_good_rate(model_scores(train, test, 10), popularity_scores(train, test, 100))
    summary = {r.strategy: r.mean_pct for r in ev.strategy_summary(rates).collect()}
    assert summary == {"model": 100.0, "popularity": 50.0}


def test_k_rows_per_known_user_and_repeatable(spark):
    split = _planted(spark)
    train = split.where("side = 'train'")
    a = ml.top_k_for_users(ml.fit_als(train), sp.test_user_profile(split).where(~F.col("cold")), 25)
    b = ml.top_k_for_users(ml.fit_als(train), sp.test_user_profile(split).where(~F.col("cold")), 25)
    counts = {r[1] for r in a.groupBy("user").count().collect()}
    assert counts == {20}
    assert sorted((r.user, r.item) for r in a.collect()) == sorted(
        (r.user, r.item) for r in b.collect())


def test_flatten_recs_ranks_from_one(spark):
    arr = spark.createDataFrame([(7, [(3, 4.5), (1, 4.0)]), (8, [])],
                                "user int, recommendations array<struct<item:int, score:float>>")
    got = [tuple(r) for r in ml.flatten_recs(arr).collect()]
    assert got == [(7, 1, 3, 4.5), (7, 2, 1, 4.0)]


def test_evaluation_popularity_side_is_the_exact_baseline(spark, sf001):
    from ratingscope.plans import jobs
    scores = jobs.evaluate_model_vs_popularity(spark, sf001)
    popular = scores.where("strategy = 'popularity'").drop("strategy")
    baseline = jobs.popularity_baseline_scores(spark, sf001)
    assert sorted(map(tuple, popular.collect())) == sorted(map(tuple, baseline.collect()))
    model = scores.where("strategy = 'model'").collect()
    assert model and all(0 <= r.good_pct <= 100 and r.n_good <= r.n_matched for r in model)
    summary = {r.strategy: r for r in jobs.model_strategy_summary(spark, sf001).collect()}
    pop_summary = jobs.popularity_summary(spark, sf001).first()
    assert summary["popularity"].n_users == pop_summary.n_users
    assert abs(summary["popularity"].mean_pct - pop_summary.mean_pct) < 1e-9


def test_holdout_error_matches_factor_dot_products(spark):
    import numpy as np
    split = _planted(spark)
    train = split.where("side = 'train'").drop("side")
    test = split.where("side = 'test'").drop("side")
    model = ml.fit_als(train)
    got = ml.holdout_error(model, test).first()
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    errs = [float(users[r.user] @ items[r.item]) - r.rating for r in test.collect()
            if r.user in users and r.item in items]
    assert got.n_rows == len(errs)
    assert abs(got.rmse - float(np.sqrt(np.mean(np.square(errs))))) < 1e-4
    assert abs(got.mae - float(np.mean(np.abs(errs)))) < 1e-4
    # The planted structure is learnable: held-out ratings are predicted within a star.
    assert got.rmse < 1.0


def test_model_does_not_depend_on_parallelism_and_can_be_kept(spark, workdir):
    rows = [(u, i, float(1 + (u * i) % 5)) for u in range(30) for i in range(20) if (u + i) % 3]
    ratings = spark.createDataFrame(rows, "user int, item int, rating float")
    users = ratings.select("user")
    best = lambda model: sorted(map(tuple, ml.top_k_for_users(model, users, 5).select("user", "rank", "item").collect()))
    model = ml.fit_als(ratings.repartition(3))
    assert best(model) == best(ml.fit_als(ratings.repartition(17)))
    ml.save_model(model, f"{workdir}/model")
    assert best(ml.load_model(f"{workdir}/model")) == best(model)


def test_ties_at_the_last_place_go_to_the_smaller_item(spark):
    rows = [(u, i, 5.0 if (u + i) % 2 else 1.0) for u in range(1, 21) for i in range(1, 41)]
    model = ml.fit_als(spark.createDataFrame(rows, "user int, item int, rating float"))
    top = ml.top_k_for_users(model, spark.createDataFrame([(1,)], "user int"), 5).orderBy("rank").collect()
    assert [r.item for r in top] == [2, 4, 6, 8, 10]


def test_blocks_grow_with_the_ratings_only():
    assert [ml.block_count(n) for n in (0, 10 ** 6, 10 << 24, (10 << 24) + 1, 40 << 24)] == [10, 10, 18, 18, 40]
