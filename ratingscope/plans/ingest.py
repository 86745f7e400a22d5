"""Dump ingest: raw block-structured dump files to the stored, clean ratings table.

Three entry points share one parser:

* :func:`ingest_rating_dumps` always rebuilds the stored table;
* :func:`ingest_dumps_if_missing` reuses a complete stored table unless asked to refresh;
* :func:`ingest_new_dump_files` adds only files not ingested before, restartably.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.sources.dumps import (
    classify_dump_text, list_dump_files, rating_rows_of, read_dump_files)
from ratingscope.sources.store import is_complete, read_rating_table, write_rating_table
from ratingscope.session import path_exists

DEFAULT_CUTOFF = "2005-06-30"
DEFAULT_PATTERN = "*"


def parse_dump_files(spark: SparkSession, folder: str, pattern: str = DEFAULT_PATTERN,
                     cutoff: str | dt.date | None = DEFAULT_CUTOFF,
                     with_source: bool = False) -> DataFrame:
    """Valid ratings of the matching dump files dated after ``cutoff`` (lazy; nothing stored)."""
    return rating_rows_of(classify_dump_text(read_dump_files(spark, folder, pattern)),
                          cutoff, with_source)


def ingest_rating_dumps(spark: SparkSession, folder: str, dest: str,
                        pattern: str = DEFAULT_PATTERN,
                        cutoff: str | dt.date | None = DEFAULT_CUTOFF) -> DataFrame:
    """Parse the matching dump files, replace the stored table at ``dest`` and read it back.

    Stops with ``FileNotFoundError`` when no file matches ``pattern``.
    """
    rows = parse_dump_files(spark, folder, pattern, cutoff)
    write_rating_table(rows, dest)
    return read_rating_table(spark, dest).drop("month")


def ingest_dumps_if_missing(spark: SparkSession, folder: str, dest: str,
                            pattern: str = DEFAULT_PATTERN,
                            cutoff: str | dt.date | None = DEFAULT_CUTOFF,
                            refresh: bool = False) -> DataFrame:
    """The stored table at ``dest`` if it is complete and ``refresh`` is false; otherwise ingest
    and replace it.  A table without the commit marker (an interrupted run) counts as missing."""
    if not refresh and is_complete(spark, dest):
        return read_rating_table(spark, dest).drop("month")
    return ingest_rating_dumps(spark, folder, dest, pattern, cutoff)


def ingested_files(spark: SparkSession, dest: str) -> DataFrame | None:
    """The ledger of file names already ingested into ``dest``, or None before the first run."""
    ledger = f"{dest.rstrip('/')}/_ingested_files"
    if not path_exists(spark, ledger):
        return None
    return spark.read.schema("file_name string").parquet(ledger)


def ingest_new_dump_files(spark: SparkSession, folder: str, dest: str,
                          pattern: str = DEFAULT_PATTERN,
                          cutoff: str | dt.date | None = DEFAULT_CUTOFF) -> DataFrame:
    """Add the rows of dump files not ingested before to the table at ``dest``.

    The table is partitioned by ``source_file``.  New files are written with dynamic partition
    overwrite, so a file's partition is replaced, never appended to: if a run stops after its
    data is written but before the ledger records the files, the next run rewrites the same
    partitions instead of adding the rows twice.  The ledger (``_ingested_files``, ignored by
    readers of the table) is appended only after the data is committed.
    """
    paths = list_dump_files(spark, folder, pattern)
    ledger = ingested_files(spark, dest)
    new = paths
    if ledger is not None and paths:
        listed = spark.createDataFrame([(p, p.rsplit("/", 1)[-1]) for p in paths],
                                       "path string, file_name string")
        new = [r.path for r in listed.join(ledger, "file_name", "left_anti").orderBy("path").collect()]
    if new:
        rows = rating_rows_of(classify_dump_text(read_dump_files(spark, folder, files=new)),
                              cutoff, with_source=True)
        write_by_source_file(rows, dest)
        names = [p.rsplit("/", 1)[-1] for p in new]
        (spark.createDataFrame([(n,) for n in names], "file_name string")
         .coalesce(1).write.mode("append").parquet(f"{dest.rstrip('/')}/_ingested_files"))
    if not path_exists(spark, dest):
        return spark.createDataFrame([], "user int, item int, rating float, date date, "
                                         "source_file string")
    rows = read_rating_table(spark, dest)
    if "source_file" not in rows.columns:  # no file has had a rating after the cutoff yet
        rows = rows.withColumn("source_file", F.lit(None).cast("string"))
    return rows.select("user", "item", "rating", "date", "source_file")


def write_by_source_file(rows: DataFrame, dest: str) -> None:
    """Replace, at ``dest``, the partitions of the source files present in ``rows``.

    Rows are rebalanced by source file: adaptive execution splits a large file's rows over
    several tasks to the advisory partition size, so no file lands in a single task, and each
    task writes few output files.
    """
    (rows.hint("rebalance", "source_file").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_file").parquet(dest))
