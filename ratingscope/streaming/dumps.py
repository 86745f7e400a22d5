"""Dump files ingested continuously as they land in a folder.

The folder is a file stream source: each micro-batch takes whole files (a file is never split
between batches), so a block never continues across batches.  Each batch is parsed with the batch
parser and written to the stored ratings table, partitioned by ``source_file``, with dynamic
partition overwrite.  A batch replayed after a stop rewrites the same files' partitions rather
than appending them again, and the stream's checkpoint records which files are done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingscope.functions.ratings import strip_trailing_cr
from ratingscope.plans.ingest import write_by_source_file
from ratingscope.schemas import RATINGS_WITH_SOURCE
from ratingscope.session import path_exists
from ratingscope.sources.dumps import classify_dump_text, rating_rows_of

DEFAULT_CUTOFF = "2005-06-30"


def dump_stream(spark: SparkSession, folder: str, pattern: str = "*",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of dump files as they arrive, with file path, name and split offset."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (reader.load(folder.rstrip("/") + "/" + pattern)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("_seg"),
                    strip_trailing_cr("value").alias("text")))


def write_dump_batch(batch: DataFrame, dest: str,
                     cutoff: str | dt.date | None = DEFAULT_CUTOFF) -> None:
    """Parse one micro-batch of whole files and replace those files' partitions at ``dest``."""
    raw = batch.withColumn("_at", F.monotonically_increasing_id())
    rows = rating_rows_of(classify_dump_text(raw), cutoff, with_source=True)
    write_by_source_file(rows, dest)


def start_dump_ingest(spark: SparkSession, folder: str, dest: str, checkpoint: str,
                      pattern: str = "*", cutoff: str | dt.date | None = DEFAULT_CUTOFF,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = False,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start the stream.  ``available_now`` processes what has landed and stops."""
    stream = dump_stream(spark, folder, pattern, max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, _batch_id: write_dump_batch(df, dest, cutoff))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested(spark: SparkSession, dest: str) -> DataFrame:
    """The stored table written by the stream (empty before the first file)."""
    if not path_exists(spark, dest):
        return spark.createDataFrame([], RATINGS_WITH_SOURCE)
    return (spark.read.schema(RATINGS_WITH_SOURCE).parquet(dest)
            .select("user", "item", "rating", "date", "source_file"))
