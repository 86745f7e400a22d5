"""The monthly replay of the popularity baseline, on made-up ratings."""

import datetime as dt
import random
from collections import Counter

import pytest

from ratingscope.operators.backtest import backtest_popularity, monthly_lists


def _ratings(months=14, seed=2):
    # A quiet month without ratings, items that stop being rated, and many equal counts.
    rng = random.Random(seed)
    return [(rng.randint(1, 25), int(30 * rng.random() ** 2) + 2 * (m // 5), float(rng.randint(1, 5)),
             dt.date(2004 + m // 12, m % 12 + 1, 1))
            for m in range(months) if m != 6 for _ in range(rng.randint(1, 60))]


def _lists(rows, n):
    out = set()
    for month in sorted({r[3] for r in rows})[1:]:
        counts = Counter(item for _, item, _, m in rows if m < month)
        out |= {(month, item) for item in sorted(counts, key=lambda i: (-counts[i], i))[:n]}
    return out


@pytest.mark.parametrize("n", [1, 5, 100])
def test_lists_equal_counting_anew_each_month(spark, n):
    rows = _ratings()
    df = spark.createDataFrame(rows, "user int, item int, rating float, month date")
    got = [tuple(r) for r in monthly_lists(df, n).collect()]
    assert set(got) == _lists(rows, n) and len(got) == len(set(got))


def test_later_months_change_nothing(spark):
    schema = "user int, item int, rating float, month date"
    rows = _ratings()
    whole = {tuple(r) for r in backtest_popularity(spark.createDataFrame(rows, schema), 5).collect()}
    early = [r for r in rows if r[3] < dt.date(2004, 9, 1)]
    part = {tuple(r) for r in backtest_popularity(spark.createDataFrame(early, schema), 5).collect()}
    assert part == {r for r in whole if r[0] < dt.date(2004, 9, 1)} and len(part) == 6


def test_one_month_or_none(spark):
    schema = "user int, item int, rating float, month date"
    assert backtest_popularity(spark.createDataFrame([(1, 1, 4.0, dt.date(2005, 1, 1))], schema)).count() == 0
    assert backtest_popularity(spark.createDataFrame([], schema)).count() == 0
