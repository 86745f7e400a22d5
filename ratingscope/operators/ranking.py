"""Positions in a total order without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.  Here the rows are
range-partitioned by a global sort; each row takes its index inside its sorted partition from
``monotonically_increasing_id`` (partition index in the upper bits), and a per-partition count,
one row per partition, gives each partition's offset.

The ids and the counts must come from the same sorted partitions.  Two branches that each plan
their own range exchange could sample different range bounds, so the sorted, tagged rows are
frozen into one checkpointed RDD (written to the session's shared checkpoint folder) that both
branches scan.  That also cuts the lineage: a lost executor re-reads the checkpoint rather than
re-running the sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def consecutive_rank(df: DataFrame, order: list[Column], name: str = "position",
                     start: Column | int = 1) -> DataFrame:
    """Add ``name``: ``start``, ``start`` + 1, ... in the order given, which must be total.

    ``start`` may be a column, for example a scalar subquery giving the next free id.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_rk_id", F.monotonically_increasing_id())
              .withColumn("_rk_part", F.shiftright("_rk_id", 33))
              .withColumn("_rk_in", F.col("_rk_id").bitwiseAND(F.lit(_LOW_BITS)))
              .checkpoint(eager=False))
    # One row per sorted partition: its size bound is the shuffle partition count.
    counts = tagged.groupBy("_rk_part").agg(F.count(F.lit(1)).alias("_rk_n"))
    before = Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_rk_part", F.coalesce(F.sum("_rk_n").over(before), F.lit(0)).alias("_rk_base"))
    first = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), "_rk_part")
            .withColumn(name, (first + F.col("_rk_base") + F.col("_rk_in")).cast("int"))
            .drop("_rk_id", "_rk_part", "_rk_in", "_rk_base"))
