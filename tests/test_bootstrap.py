"""The bootstrap interval against all possible draws, and on a planted gain."""

from itertools import product

import pytest

from ratingscope.operators import bootstrap


def _interval(spark, values, **options):
    df = spark.createDataFrame([(float(x),) for x in values], "gain double")
    return bootstrap.mean_interval(df, "gain", **options).first()


@pytest.mark.parametrize("values", [[0, 0, 100], [-50, 10, 10, 40], [5, 1, 2, 8, 3]])
def test_ends_lie_in_the_exact_distribution(spark, values):
    got = _interval(spark, values)
    means = [sum(x) / len(values) for x in product(values, repeat=len(values))]
    share = lambda test: sum(map(test, means)) / len(means)
    near = 1e-9
    assert share(lambda m: m < got.low - near) <= 0.035 and share(lambda m: m <= got.low + near) >= 0.015
    assert share(lambda m: m > got.high + near) <= 0.035 and share(lambda m: m >= got.high - near) >= 0.015
    assert got.mean == pytest.approx(sum(values) / len(values)) and got.low <= got.mean <= got.high


def test_groups_of_values_change_nothing_but_chance(spark, monkeypatch):
    values = [(k * 37) % 101 for k in range(400)]
    one = _interval(spark, values)
    monkeypatch.setattr(bootstrap, "VALUES", 9)
    many = _interval(spark, values)
    assert (many.low, many.high) == pytest.approx((one.low, one.high), abs=0.2)


def test_equal_and_missing_values(spark):
    third = 100 / 3
    assert tuple(_interval(spark, [third] * 7)) == (7, third, third, third)
    assert tuple(_interval(spark, [])) == (0, None, None, None)


def test_gain_counts_users_of_both_strategies(spark):
    rates = [("model", u, 60.0 + u % 5) for u in range(50)] + [("popularity", u, 50.0) for u in range(10, 90)]
    df = spark.createDataFrame(rates, "strategy string, user int, good_pct double")
    got = bootstrap.model_gain(df).first()
    assert got.n_users == 40 and got.low <= 12.0 <= got.high and got.better
    assert tuple(bootstrap.model_gain(df.where("strategy = 'model'")).first()) == (0, None, None, None, False)
