"""Bootstrap confidence interval of a mean over any number of users.

Resampling n users with replacement only needs how often each distinct value is drawn.  So users are first
reduced to distinct values with their counts; the draws are then shared out between groups of values, and
within each group between its values, which is the same as drawing users one by one.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.session import checkpoint_root

RESAMPLES, SEED = 10_000, 42
#: Distinct values that one task draws from, and resamples it holds at once.
VALUES, AT_ONCE = 2048, 500


def mean_interval(values: DataFrame, column: str, resamples: int = RESAMPLES, seed: int = SEED,
                  level: float = 0.95) -> DataFrame:
    """One row: ``n``, the plain ``mean``, and the ``low`` and ``high`` ends of its percentile interval.

    Without values ``n`` is 0 and the rest null.  Null values do not count.
    """
    import numpy as np

    spark = values.sparkSession
    checkpoint_root(spark)
    column_value = F.col(column).cast("double")
    counts = (values.where(F.col(column).isNotNull()).groupBy(column_value.alias("value"))
              .agg(F.count(F.lit(1)).alias("times")).checkpoint())
    distinct, total, base = counts.agg(F.count(F.lit(1)), F.sum("times"), F.min("value")).first()
    if not distinct:
        return spark.createDataFrame([(0, None, None, None)], "n bigint, mean double, low double, high double")
    groups = -(-distinct // VALUES)
    grouped = counts.withColumn("part", F.pmod(F.xxhash64("value"), F.lit(groups)))
    # One number for each group of values.
    sizes = dict(map(tuple, grouped.groupBy("part").agg(F.sum("times")).collect()))
    parts = sorted(sizes)
    shares = np.array([sizes[x] for x in parts], float) / total

    def draw(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("value")
        part = int(group["part"].iloc[0])
        own, times = np.random.default_rng((seed, 1, part)), group["times"].to_numpy(float)
        above = group["value"].to_numpy() - base
        sums = []
        for start in range(0, resamples, AT_ONCE):
            # Every task draws the same numbers here, so that all groups' draws add up to n.
            every = np.random.default_rng((seed, 0, start)).multinomial(total, shares, min(AT_ONCE, resamples - start))
            sums.append(own.multinomial(every[:, parts.index(part)], times / times.sum()) @ above)
        return pd.DataFrame({"resample": range(resamples), "above": np.concatenate(sums)})

    means = (grouped.groupBy("part").applyInPandas(draw, "resample int, above double")
             .groupBy("resample").agg((base + F.sum("above") / total).alias("mean")))
    mean = counts.agg((base + F.sum((F.col("value") - base) * F.col("times")) / total).alias("mean"))
    end = lambda share: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY mean)")
    ends = means.agg(end((1 - level) / 2).alias("low"), end((1 + level) / 2).alias("high"))
    return ends.select(F.lit(total).cast("bigint").alias("n"), mean.scalar().alias("mean"), "low", "high")


def model_gain(rates: DataFrame, **options) -> DataFrame:
    """The mean gain of the model over popularity, with its interval: ``n_users, mean_gain, low, high, better``.

    ``rates`` has ``strategy, user, good_pct``; only users scored by both strategies count, each once.
    """
    one = lambda name: F.max(F.when(F.col("strategy") == name, F.col("good_pct")))
    gains = (rates.groupBy("user").agg((one("model") - one("popularity")).alias("gain")))
    return mean_interval(gains, "gain", **options).select(
        F.col("n").alias("n_users"), F.col("mean").alias("mean_gain"), "low", "high",
        F.coalesce(F.col("low") > 0, F.lit(False)).alias("better"))
