"""The headerless ISO-8859-1 title catalog file, ``id,year,title`` per line.

Titles may hold commas, so a line is split at its first two commas only.  The text source keeps
the file's bytes unchanged in its string column, so casting back to binary and decoding as
ISO-8859-1 recovers every accented letter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.labels import catalog_year, format_label
from ratingscope.functions.ratings import strip_trailing_cr


def read_catalog_text(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Typed catalog rows ``item, year, title, label`` from the text file(s) at ``path``."""
    raw = spark.read.option("lineSep", "\n").text(path)
    line = strip_trailing_cr(F.decode(F.col("value").cast("binary"), encoding))
    parts = F.split(line, ",", 3)
    year = catalog_year(F.get(parts, 1))
    return (raw.select(F.get(parts, 0).alias("_id"), year.alias("year"),
                       F.get(parts, 2).alias("title"))
            .where(F.col("title").isNotNull())
            .select(F.trim("_id").try_cast("int").alias("item"), "year", "title",
                    format_label(F.col("title"), F.col("year")).alias("label")))


def catalog_lines(film_titles: DataFrame) -> DataFrame:
    """Catalog table rows as the file's lines, ``id,year,title`` (year text kept as stored)."""
    return film_titles.select(F.concat_ws(",", F.col("item_id").cast("string"), F.col("year"),
                                          F.col("title")).alias("value"))


def write_catalog_text(film_titles: DataFrame, path: str, encoding: str = "ISO-8859-1") -> None:
    """Write a catalog table as the headerless text file format, encoded as ``encoding``.

    The encoded bytes are stored through a string column, which the text writer copies as is.
    """
    (catalog_lines(film_titles)
     .select(F.encode("value", encoding).cast("string").alias("value"))
     .write.mode("overwrite").text(path))
