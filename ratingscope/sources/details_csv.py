"""The title-details cache kept as a CSV file.

The file has the header ``movie,tagline,overview,posterpath,moviepage``; overviews may hold
commas, quotes and line breaks, so it is read as multi-line CSV.  Rows keep their file order as
``entry_no`` so that, for a label cached twice, the earlier row wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_COLUMNS = {"movie": "label", "tagline": "tagline", "overview": "overview",
               "posterpath": "poster_url", "moviepage": "page_url"}


def read_details_csv(spark: SparkSession, path: str) -> DataFrame:
    """Cache rows ``entry_no, label, tagline, overview, poster_url, page_url`` in file order.

    A multi-line CSV file is not split, so each file is read by one task in order and the
    increasing id taken at the scan orders its rows.
    """
    schema = ", ".join(f"{c} string" for c in CSV_COLUMNS)
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .schema(schema).csv(path))
    return raw.select(F.monotonically_increasing_id().alias("entry_no"),
                      *[F.col(src).alias(dst) for src, dst in CSV_COLUMNS.items()])


def write_details_csv(cache: DataFrame, path: str) -> None:
    """Write cache rows in ``entry_no`` order as one CSV file with the cache's header."""
    out = cache.orderBy("entry_no").select(
        *[F.col(dst).alias(src) for src, dst in CSV_COLUMNS.items()])
    out.coalesce(1).write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
