"""Stored ratings (Parquet or CSV), the flat ratings CSV and the CSV details cache."""

import os

from pyspark.sql import functions as F
from ratingscope.sources.store import read_rating_table, read_ratings_csv, write_rating_table
from tests import fixtures as fx


def test_flat_csv_drops_unparseable_rows(spark, workdir):
    path = os.path.join(workdir, "ratings.csv")
    with open(path, "w") as fh:
        fh.write("user,rating,date,item\n1,5,2005-07-01,10\n2,x,2005-07-01,10\n3,4,,10\n"
                 "4,9,2005-07-01,10\n")
    got = sorted((r.user, r.rating) for r in read_ratings_csv(spark, path).collect())
    assert got == [(1, 5.0), (4, 9.0)]


def test_parquet_and_csv_round_trip_by_month(spark, workdir):
    ratings = fx.ratings(spark).unionByName(fx.ratings(spark))
    want = sorted(tuple(r) for r in ratings.collect())
    write_rating_table(ratings, workdir + "/pq")
    assert sorted(d for d in os.listdir(workdir + "/pq") if d.startswith("month=")) == [
        "month=2005-07-01", "month=2005-11-01", "month=2005-12-01"]
    got = read_rating_table(spark, workdir + "/pq").drop("month")
    assert sorted(tuple(r) for r in got.collect()) == want
    write_rating_table(ratings, workdir + "/csv", fmt="csv")
    back = read_ratings_csv(spark, workdir + "/csv")
    assert sorted(tuple(r) for r in back.collect()) == want
    # Writing again replaces the whole table.
    write_rating_table(fx.ratings(spark), workdir + "/pq")
    assert read_rating_table(spark, workdir + "/pq").count() == 4


def test_reading_after_a_day_prunes_months(spark, workdir):
    write_rating_table(fx.ratings(spark), workdir + "/pq")
    df = read_rating_table(spark, workdir + "/pq", after="2005-11-15")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "month#" in plan
    assert sorted((r.user, r.item) for r in df.collect()) == [(1, 30), (2, 40)]


def test_csv_keeps_fractional_ratings(spark, workdir):
    rows = fx.ratings(spark).limit(1).withColumn("rating", F.lit(4.5).cast("float")).unionByName(
        fx.ratings(spark).where("item = 40"))
    for k, by_month in enumerate((True, False)):
        write_rating_table(rows, f"{workdir}/csv{k}", partition_by_month=by_month, fmt="csv")
        assert sorted(r.rating for r in read_ratings_csv(spark, f"{workdir}/csv{k}").collect()) == [1.0, 4.5]
        assert "1" in {r.rating for r in spark.read.option("header", True).csv(f"{workdir}/csv{k}").collect()}
