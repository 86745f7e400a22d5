"""Judging, per-user rates, summary, histogram, density and coverage on a hand-made case."""

import math

import numpy as np

from ratingscope.operators import evaluation as ev

# Made-up held-out ratings and model scores.
TEST = [(1, 10, 5.0), (1, 20, 2.0), (1, 30, 3.0), (2, 10, 1.0), (2, 40, 4.0), (3, 50, 4.0)]
RECS = [(1, 10, 4.0), (1, 20, 2.5), (1, 30, 2.4), (2, 10, 1.0), (2, 40, 2.5), (3, 10, 4.5)]
POPULAR = [(1, 10), (2, 20), (3, 50)]


def _rates(spark):
    test = spark.createDataFrame(TEST, "user int, item int, rating float")
    recs = spark.createDataFrame(RECS, "user int, item int, score float")
    popular = spark.createDataFrame(POPULAR, "rank int, item int")
    model = ev.judge_model(ev.join_test_recs(test, recs))
    pop = ev.join_test_popular(test, popular)
    return test, ev.user_good_rate(model, pop)


def test_per_user_and_summary(spark):
    _, rates = _rates(spark)
    got = {(r.strategy, r.user): round(r.good_pct, 4) for r in rates.collect()}
    assert got == {("model", 1): 33.3333, ("model", 2): 100.0, ("popularity", 1): 50.0,
                   ("popularity", 2): 0.0, ("popularity", 3): 100.0}
    summary = {r.strategy: r for r in ev.strategy_summary(rates).collect()}
    assert round(summary["model"].mean_pct, 4) == 66.6667
    assert summary["popularity"].mean_pct == 50.0
    assert summary["popularity"].n_rows == 4


def test_histogram_bins(spark):
    _, rates = _rates(spark)
    h = ev.score_histogram(rates).collect()
    assert len(h) == 50
    nonempty = {(r.strategy, r.bin): round(r.density, 6) for r in h if r["count"]}
    assert nonempty == {("model", 8): 0.125, ("model", 24): 0.125, ("popularity", 0): 0.083333,
                        ("popularity", 12): 0.083333, ("popularity", 24): 0.083333}
    for s in ("model", "popularity"):
        assert math.isclose(sum(r.density * (r.bin_hi - r.bin_lo) for r in h if r.strategy == s), 1)


def test_density_matches_numpy(spark):
    _, rates = _rates(spark)
    d = ev.score_density(rates).collect()
    for s, xs in (("model", [100 / 3, 100.0]), ("popularity", [50.0, 0.0, 100.0])):
        xs = np.array(xs)
        h = xs.std(ddof=1) * len(xs) ** -0.2
        r = xs.max() - xs.min()
        grid = np.linspace(xs.min() - r / 2, xs.max() + r / 2, 1000)
        want = np.exp(-((grid[:, None] - xs[None, :]) / h) ** 2 / 2).sum(1) / (
            len(xs) * h * math.sqrt(2 * math.pi))
        rows = sorted((r.point, r.x, r.bandwidth, r.density) for r in d if r.strategy == s)
        assert len(rows) == 1000
        assert np.allclose([r[1] for r in rows], grid)
        assert np.allclose([r[3] for r in rows], want)
        assert math.isclose(rows[0][2], h)
    assert round([r.bandwidth for r in d if r.strategy == "model"][0], 6) == 41.038147


def test_density_skips_single_value_strategies(spark):
    rates = spark.createDataFrame([("model", 1, 1, 1, 50.0)],
                                  "strategy string, user int, n_matched bigint, n_good bigint, "
                                  "good_pct double")
    assert ev.score_density(rates).count() == 0
    h = ev.score_histogram(rates).collect()
    assert [(r.bin, r["count"]) for r in h if r["count"]] == [(12, 1)]
    assert min(r.bin_lo for r in h) == 49.5


def test_coverage(spark):
    test, rates = _rates(spark)
    profile = spark.createDataFrame([(1,), (2,), (3,), (4,)], "user int")
    got = {r.strategy: r for r in ev.evaluation_coverage(profile, test, rates).collect()}
    assert (got["model"].n_scored_users, got["model"].n_unscored_users) == (2, 2)
    assert got["popularity"].n_matched_rows == 4
    assert math.isclose(got["model"].matched_share, 5 / 6)


def test_suggestions_are_never_broadcast(spark):
    test = spark.createDataFrame(TEST, "user int, item int, rating float")
    recs = spark.createDataFrame(RECS, "user int, item int, score float")
    plan = ev.join_test_recs(test, recs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
