"""Declared schemas of the library's tables.

Every reader casts to these types; nothing is inferred.  Ratings are floats because matrix
factorisation trains on them and submitted ratings may be fractional.
"""

from pyspark.sql import types as T

RATINGS = T.StructType([
    T.StructField("user", T.IntegerType()),
    T.StructField("item", T.IntegerType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("date", T.DateType()),
])

RATINGS_WITH_SOURCE = T.StructType(RATINGS.fields + [T.StructField("source_file", T.StringType())])

CATALOG = T.StructType([
    T.StructField("item", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("label", T.StringType()),
])

DUMP_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TITLE_DETAILS = T.StructType([
    T.StructField("entry_no", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("tagline", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("poster_url", T.StringType()),
    T.StructField("page_url", T.StringType()),
])

SCORES = T.StructType([
    T.StructField("user", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("item", T.IntegerType()),
    T.StructField("score", T.FloatType()),
])

DETAIL_COLUMNS = ["tagline", "overview", "poster_url", "page_url"]
