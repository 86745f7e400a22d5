"""Connected components of a graph given as edges, by alternating star contractions.

Each round links a node's neighbours to the smallest of them, first the larger ones, then the smaller
ones, until every component is a star around its smallest node.  Rounds grow with the logarithm of a
component's width, and no list of neighbours is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.common import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link all neighbours ``b`` of each ``a``, and ``a`` itself, to the smallest of them all."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return edges.join(least, "a")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    linked = _to_smallest(edges)  # every edge points from the larger to the smaller node
    return (linked.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                                            F.struct("a", F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a > b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, of all nodes of edges (a, b).

    Edges may repeat and point either way; loops and edges with a null end are ignored.  A node that
    is its own component's smallest has no row, so an empty table gives an empty one.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y"))
                 .where("x > y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "edges")
    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    last = mark(now)
    while last[0]:
        now = stored(_small_star(_large_star(now).distinct()).distinct(), "edges")
        if (this := mark(now)) == last:
            break
        last = this
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
