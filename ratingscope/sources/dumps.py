"""Block-structured rating dumps.

A dump file is a sequence of lines.  A line containing ``:`` is a header; the text before its
first ``:`` is the item of the block it opens, valid when it is one or more ASCII digits.  Each
other non-empty line belongs to the nearest header above it in the same file and should read
``user,rating,YYYY-MM-DD``.  Line order carries data, so the parser needs each line's position
within its file.

Attaching headers is a forward fill.  One window per file would put a whole file in one task, so
lines are cut into bounded segments (byte splits of a text scan, or fixed ranges of line numbers
of a lines table).  A window over ``(file, segment)`` fills headers and numbers lines inside each
segment; a small table with one row per segment carries the last header and the line count from
one segment to the next.  Joining it back reuses the window's partitioning, so the lines are
shuffled once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.functions.ratings import parse_cutoff, strip_trailing_cr

# Lines per segment when a lines table is cut for the forward fill.
SEGMENT_LINES = 1 << 20

_RATING_LINE = r"^([0-9]+),([0-9]+),([0-9]{4}-[0-9]{2}-[0-9]{2})\z"
_DIGITS = r"^[0-9]+\z"

REASONS = ("empty", "bad_header", "before_header", "under_bad_header", "malformed")


def list_dump_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Paths of the files in ``folder`` whose names match the glob ``pattern``."""
    jvm = spark.sparkContext._jvm
    glob = jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/" + pattern)
    fs = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(glob) or []
    return sorted(str(s.getPath().toString()) for s in statuses if s.isFile())


def require_dump_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Like :func:`list_dump_files`, but stop with an error when nothing matches."""
    files = list_dump_files(spark, folder, pattern)
    if not files:
        raise FileNotFoundError(f"no dump files matching {pattern!r} in {folder}")
    return files


def _header_code(text: F.Column) -> F.Column:
    """For a header line, its item, or -1 when the text before the first ``:`` is not digits (or
    does not fit an int); null for any other line.  Ints keep the aggregates hash-based."""
    own = F.substring_index(text, ":", 1)
    return F.when(F.instr(text, ":") > 0,
                  F.when(own.rlike(_DIGITS), F.coalesce(own.try_cast("int"), F.lit(-1)))
                  .otherwise(F.lit(-1)))


def _fill(df: DataFrame, file_col: str, seg_col: str, order_col: str,
          number_lines: bool) -> DataFrame:
    """Attach to each line the nearest header at or above it: its position ``_hdr_pos`` and its
    code ``_hdr_code`` (see :func:`_header_code`), both null before the first header; and, when
    ``number_lines``, the line's 1-based ``line_no`` in its file.  ``df`` has ``text`` (the line
    without its trailing carriage return) and the three ordering columns."""
    df = df.withColumn("_code", _header_code(F.col("text")))
    df = df.withColumn("_own_pos", F.when(F.col("_code").isNotNull(), F.col(order_col)))
    w = Window.partitionBy(file_col, seg_col).orderBy(order_col)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = (df.withColumn("_local_pos", F.last("_own_pos", ignorenulls=True).over(upto))
          .withColumn("_local_code", F.last("_code", ignorenulls=True).over(upto)))
    if number_lines:
        df = df.withColumn("_pos", F.row_number().over(w))

    # One row per segment: its line count and last header.  This aggregate reads the stored
    # columns again rather than the window's output: it is a hash aggregate that combines
    # map-side, so it shuffles one row per segment per task instead of every line again.
    seg = df.groupBy(file_col, seg_col).agg(
        F.count(F.lit(1)).alias("_n"), F.max("_own_pos").alias("_last_pos"),
        F.max_by("_code", "_own_pos").alias("_last_code"))
    before = (Window.partitionBy(file_col).orderBy(seg_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = seg.select(file_col, seg_col,
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                       F.last("_last_pos", ignorenulls=True).over(before).alias("_carried_pos"),
                       F.last("_last_code", ignorenulls=True).over(before).alias("_carried_code"))
    out = df.join(carry, [file_col, seg_col], "left")
    out = (out.withColumn("_hdr_pos", F.coalesce("_local_pos", "_carried_pos"))
           .withColumn("_hdr_code", F.coalesce("_local_code", "_carried_code")))
    if number_lines:
        out = out.withColumn("line_no", (F.col("_offset") + F.col("_pos")).cast("bigint"))
    return out.drop("_own_pos", "_local_pos", "_local_code", "_pos", "_offset", "_carried_pos",
                    "_carried_code")


def _classify(filled: DataFrame) -> DataFrame:
    """Add ``kind`` (``header``, ``rating`` or a rejection reason), ``item`` of the block and the
    parsed ``user``, ``rating`` and ``date`` of rating lines."""
    text = F.col("text")
    code = F.col("_code")
    block_ok = F.col("_hdr_code") >= 0
    parts = [F.regexp_extract(text, _RATING_LINE, i) for i in (1, 2, 3)]
    date = F.try_to_date(parts[2], "yyyy-MM-dd")
    good_line = (text.rlike(_RATING_LINE) & date.isNotNull()
                 & parts[0].try_cast("int").isNotNull())
    kind = (F.when(text == "", "empty")
            .when(code >= 0, "header")
            .when(code.isNotNull(), "bad_header")
            .when(F.col("_hdr_pos").isNull(), "before_header")
            .when(~block_ok, "under_bad_header")
            .when(good_line, "rating")
            .otherwise("malformed"))
    rating_line = kind == "rating"
    return filled.select(
        "*", kind.alias("kind"),
        F.when(block_ok, F.col("_hdr_code")).alias("item"),
        F.when(rating_line, parts[0].try_cast("int")).alias("user"),
        F.when(rating_line, parts[1].cast("float")).alias("rating"),
        F.when(rating_line, date).alias("date"))


def classify_lines(lines: DataFrame, segment_lines: int = SEGMENT_LINES) -> DataFrame:
    """Every line of a ``file_name, line_no, line`` table with its kind, block and parse.

    Columns: ``file_name, line_no, line, text, kind, block, item, user, rating, date``; ``block``
    is the line number of the governing header.
    """
    df = lines.select("file_name", "line_no", "line",
                      strip_trailing_cr("line").alias("text"),
                      F.floor(F.col("line_no") / segment_lines).alias("_seg"))
    filled = _fill(df, "file_name", "_seg", "line_no", number_lines=False)
    return (_classify(filled)
            .select("file_name", "line_no", "line", "text", "kind",
                    F.col("_hdr_pos").alias("block"), "item", "user", "rating", "date"))


def read_dump_files(spark: SparkSession, folder: str, pattern: str = "*",
                    files: list[str] | None = None) -> DataFrame:
    """Lines of the dump files matching ``pattern`` (or of exactly ``files``), raw for
    :func:`classify_dump_text`, which numbers them within each file across splits.

    Columns: ``file_path, file_name, _seg, _at, text`` (text without its trailing carriage
    return).  Lines are split on ``\\n`` only.  The order of lines inside a split comes from a
    monotonically increasing id taken at the scan; the split's byte offset orders the splits.
    """
    paths = files if files is not None else require_dump_files(spark, folder, pattern)
    if not paths:
        raise FileNotFoundError(f"no dump files to read in {folder}")
    raw = (spark.read.option("lineSep", "\n").text(paths)
           .select(F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_seg"),
                   F.monotonically_increasing_id().alias("_at"),
                   strip_trailing_cr("value").alias("text")))
    return raw


def classify_dump_text(raw: DataFrame) -> DataFrame:
    """Classify the lines of :func:`read_dump_files` (or of a streamed batch of whole files)."""
    filled = _fill(raw, "file_path", "_seg", "_at", number_lines=True)
    return (_classify(filled)
            .select("file_name", "line_no", F.col("text").alias("line"), "text", "kind",
                    F.col("_hdr_pos").alias("block"), "item", "user", "rating", "date"))


def rating_rows_of(classified: DataFrame, cutoff: str | dt.date | None = None,
                   with_source: bool = False) -> DataFrame:
    """Valid rating lines as ``user, item, rating, date`` rows dated strictly after ``cutoff``."""
    rows = classified.where(F.col("kind") == "rating")
    day = parse_cutoff(cutoff)
    if day is not None:
        rows = rows.where(F.col("date") > F.lit(day))
    cols = [F.col("user"), F.col("item"), F.col("rating"), F.col("date")]
    if with_source:
        cols.append(F.col("file_name").alias("source_file"))
    return rows.select(*cols)


def flatten_rating_blocks(lines: DataFrame, segment_lines: int = SEGMENT_LINES) -> DataFrame:
    """Each non-empty, non-header line under a valid header with the header's item.

    Columns: ``file_name, line_no, item, line`` (line without its trailing carriage return).
    """
    c = classify_lines(lines, segment_lines)
    return (c.where(F.col("kind").isin("rating", "malformed"))
            .select("file_name", "line_no", "item", F.col("text").alias("line")))


def rejected_dump_lines(lines: DataFrame, segment_lines: int = SEGMENT_LINES) -> DataFrame:
    """Lines that yield no rating and are not valid headers, with the first reason that applies."""
    c = classify_lines(lines, segment_lines)
    return (c.where(F.col("kind").isin(*REASONS))
            .select("file_name", "line_no", F.col("kind").alias("reason"),
                    F.col("text").alias("line")))


def dump_file_counts(lines: DataFrame, cutoff: str | dt.date | None = "2005-06-30",
                     segment_lines: int = SEGMENT_LINES) -> DataFrame:
    """Per file: lines, valid blocks, empty blocks, valid and kept ratings, rejected lines.

    ``n_lines = n_valid + n_rejected + n_blocks``.  A block is empty when no non-empty line
    follows its header before the next header or the end of the file.
    """
    c = classify_lines(lines, segment_lines)
    day = parse_cutoff(cutoff)
    kept = (F.col("kind") == "rating") & (F.col("date") > F.lit(day)) if day else (
        F.col("kind") == "rating")
    # One pass: a block counts as filled when it holds a non-empty line (rating or malformed).
    filled = F.when(F.col("kind").isin("rating", "malformed"), F.col("block"))
    per_file = c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("kind") == "header").alias("n_blocks"),
        F.count_distinct(filled).alias("_filled"),
        F.count_if(F.col("kind") == "rating").alias("n_valid"),
        F.count_if(kept).alias("n_kept"),
        F.count_if(F.col("kind").isin(*REASONS)).alias("n_rejected"))
    return (per_file
            .select("file_name", "n_lines", "n_blocks",
                    (F.col("n_blocks") - F.col("_filled")).alias("n_empty_blocks"),
                    "n_valid", "n_kept", "n_rejected"))
