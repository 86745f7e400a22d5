"""The stored ratings table.

Ratings are stored as Parquet, partitioned by month so that date filters prune whole folders.
A write replaces the table as a whole; the committer's ``_SUCCESS`` marker tells a complete
table from one left by an interrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.ratings import parse_cutoff
from ratingscope.session import path_exists

SUCCESS_MARKER = "_SUCCESS"

# Column order of the flat ratings CSV file.
CSV_SCHEMA = "user int, rating float, date timestamp, item int"


# Columns of the stored ratings table, and those it may be partitioned by.
RATING_SCHEMA = "user int, item int, rating float, date date"
PARTITION_COLUMNS = ("month date", "source_file string")


def with_month(ratings: DataFrame) -> DataFrame:
    """Add ``month``: the first day of the rating's month."""
    return ratings.withColumn("month", F.trunc("date", "month"))


def write_rating_table(ratings: DataFrame, dest: str, partition_by_month: bool = True,
                       fmt: str = "parquet") -> None:
    """Replace the table at ``dest`` (any Hadoop URI) with ``ratings``.

    Rows are rebalanced by month before writing: each task writes one month, so files stay few
    per month, and adaptive execution splits a large month over several tasks (and merges small
    ones) to the advisory partition size, so no month lands in a single task.  ``fmt="csv"``
    writes the flat ``user,rating,date,item`` layout with a header line in every file.
    """
    if fmt == "csv":
        # Whole stars are written as whole numbers.
        stars = F.regexp_replace(F.col("rating").cast("string"), r"\.0\z", "")
        out = ratings.select("user", stars.alias("rating"),
                             F.date_format("date", "yyyy-MM-dd").alias("date"), "item")
        writer = out.write.mode("overwrite").option("header", True)
        if partition_by_month:
            out = out.withColumn("month", F.trunc(F.col("date").cast("date"), "month"))
            writer = (out.hint("rebalance", "month").write.mode("overwrite")
                      .option("partitionOverwriteMode", "static").option("header", True)
                      .partitionBy("month"))
        writer.csv(dest)
        return
    if fmt != "parquet":
        raise ValueError("fmt must be 'parquet' or 'csv'")
    if partition_by_month:
        out = with_month(ratings).hint("rebalance", "month")
        # Static overwrite: the whole earlier table goes, whatever the session's default mode.
        (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("month").parquet(dest))
    else:
        ratings.write.mode("overwrite").parquet(dest)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed scan of a flat ratings CSV with a header (``user,rating,date,item``).

    Fields that do not parse become nulls and the row is dropped, like a missing field; there is
    no range check and no de-duplication.
    """
    raw = (spark.read.option("header", True).option("mode", "PERMISSIVE")
           .schema(CSV_SCHEMA).csv(path))
    return raw.dropna(subset=["user", "rating", "date", "item"]).select(
        "user", "item", F.col("rating").cast("float").alias("rating"),
        F.col("date").cast("date").alias("date"))


def read_rating_table(spark: SparkSession, dest: str, after=None) -> DataFrame:
    """Read a stored ratings table back with its declared types.

    ``after`` keeps ratings dated strictly after that day.  On a month-partitioned table the
    months before it are pruned from the listing, so their folders are never opened.
    """
    # Declared, as a table without rows has no file to take the types from.
    df = spark.read.schema(RATING_SCHEMA + _partition_column(spark, dest)).parquet(dest)
    if after is not None:
        day = parse_cutoff(after)
        if "month" in df.columns:
            df = df.where(F.col("month") >= F.lit(day.replace(day=1)))
        df = df.where(F.col("date") > F.lit(day))
    return df


def _partition_column(spark: SparkSession, dest: str) -> str:
    """The declared column of the folders a stored table is split into, if any."""
    jvm = spark.sparkContext._jvm
    for column in PARTITION_COLUMNS:
        folders = jvm.org.apache.hadoop.fs.Path(f"{dest.rstrip('/')}/{column.split()[0]}=*")
        fs = folders.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.globStatus(folders):
            return f", {column}"
    return ""


def is_complete(spark: SparkSession, dest: str) -> bool:
    """True when ``dest`` holds a table whose writing job committed."""
    return path_exists(spark, dest.rstrip("/") + "/" + SUCCESS_MARKER)
