"""Reading the service's tables from a folder of Parquet tables.

Each table is ``<root>/<name>.parquet``.  Only the columns a job selects are read, and filters on
stored columns reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("rating_rows", "dump_lines", "film_titles", "rating_forms", "title_details",
          "provider_hits", "provider_answers", "title_searches")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` below ``root``."""
    return spark.read.parquet(table_path(root, name))
