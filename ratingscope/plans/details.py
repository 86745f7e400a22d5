"""Refreshing the stored title-details cache from provider search hits.

Labels of the catalog that the cache lacks are matched against the provider's hits; every label
gets a row (a blank row for a miss, so it is not looked up again).  New rows are appended to the
stored cache; existing rows are never rewritten, and a second run finds nothing to add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.judging import non_empty
from ratingscope.functions.links import DEFAULT_SEARCH_BASE, search_link
from ratingscope.operators.metadata import (
    DETAIL_FIELDS, answered_details, new_title_details, number_entries, read_title_details)


def refresh_title_details(spark: SparkSession, cache_path: str, catalog: DataFrame,
                          hits: DataFrame, image_base: str, page_base: str) -> DataFrame:
    """Append rows for uncached labels to the cache at ``cache_path`` and return the whole cache.

    The new rows are computed from the cache itself, so they are checkpointed (to the session's
    shared checkpoint folder) before the append; the write then never reads what it writes.
    """
    cache = spark.read.parquet(cache_path)
    new = new_title_details(cache, catalog, hits, image_base, page_base).checkpoint()
    if not new.isEmpty():
        new.write.mode("append").parquet(cache_path)
    return spark.read.parquet(cache_path).select(
        "entry_no", "label", "tagline", "overview", "poster_url", "page_url")


def picked_title_details(spark: SparkSession, cache_path: str, picked: DataFrame, answers: DataFrame,
                         hits: DataFrame, image_base: str, page_base: str,
                         search_base: str = DEFAULT_SEARCH_BASE) -> DataFrame:
    """Details of every picked label (distinct ``label``, with its item's ``title, year``).

    Labels that the cache at ``cache_path`` lacks are looked up in the provider's answers and added to it,
    misses as blank rows, so no label is looked up twice.  A missing page link falls back to a web search.
    """
    cache = spark.read.parquet(cache_path)
    todo = picked.join(cache.select("label").distinct(), "label", "left_anti").select("label", "title", "year")
    new = number_entries(cache, answered_details(todo, answers, hits, image_base, page_base)).checkpoint()
    if not new.isEmpty():
        new.write.mode("append").parquet(cache_path)
    page = F.when(non_empty("page_url"), F.col("page_url")).otherwise(search_link("label", search_base))
    return (picked.select("label").join(read_title_details(spark.read.parquet(cache_path)), "label")
            .withColumn("page_url", page).select("label", *DETAIL_FIELDS, "has_details"))
