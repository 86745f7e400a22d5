"""Near-duplicate vectors by comparing all clusters that can share links.

Equal vectors are first merged.  The others are dealt to the cluster of their nearest centre.  A vector
can only link across the border of two clusters if it lies near enough to that border, so clusters that
no vector can link are never compared.  The others are compared whole, in blocks of bounded size and in
double precision.  Every pair of vectors meets at most once, and every link is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.common import map_rows, ship_package, stored
from ratingscope.llm.components import connected_components

#: Vectors per cluster on average, the most that are compared as one block, and the sample that centres
#: are fitted on.
CLUSTER_ROWS, BLOCK_ROWS, CENTRE_SAMPLE = 4000, 6000, 50_000


def centres(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of ``k`` clusters of unit vectors."""
    found = x[np.random.default_rng(7).choice(len(x), k, replace=False)]
    for _ in range(rounds):
        near = np.argmax(x @ found.T, axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, near, x)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(size > 0, sums / np.where(size > 0, size, 1), found)
    return found


def groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column of a table of links the first row of its connected group, or -1."""
    row, column = np.full(len(linked), -1), np.full(linked.shape[1], -1)
    for first in np.flatnonzero(linked.any(1)):
        new = np.array([first]) if row[first] < 0 else np.empty(0, int)
        while len(new):
            row[new] = first
            reached = np.flatnonzero(linked[new].any(0) & (column < 0))
            column[reached] = first
            new = np.flatnonzero(linked[:, reached].any(1) & (row < 0))
    return row, column


def _bordering(nodes: DataFrame, middle: np.ndarray, least: float) -> DataFrame:
    """Pairs (a, b) of clusters, a <= b, that vectors of both sides could link.

    The border of two clusters is the plane between their centres.  Linked vectors on its two sides are no
    nearer to each other than each is to the plane.
    """
    most = np.sqrt(max(0, 2 - 2 * least))

    def reach(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            near = np.array(batch.column("x").to_pylist()) @ middle.T
            own = near.argmax(1)
            apart = np.sqrt(np.maximum(0, 2 - 2 * middle[own] @ middle.T))
            row, other = np.nonzero(near.max(1)[:, None] - near <= most * apart + 1e-6)
            pairs = np.unique(own[row] * len(middle) + other)
            yield {"a": pairs // len(middle), "b": pairs % len(middle)}

    pairs = map_rows(nodes, ["x"], reach, "a long, b long", 1024).distinct()
    return (pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).count()
            .where("a = b or count = 2").select("a", "b"))


def _blocks(nodes: DataFrame, middle: np.ndarray) -> DataFrame:
    """The vectors of each cluster in one row, or in several rows (parts) if there are many."""
    def deal(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            near = np.array(batch.column("x").to_pylist()) @ middle.T
            yield {**{c: batch.column(c) for c in ("node", "copies", "x")}, "cluster": near.argmax(1)}

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"cluster": group["cluster"][:1], "part": group["part"][:1],
                             **{c: [np.stack(group[c]).tobytes()] for c in ("node", "copies", "x")}})

    dealt = stored(map_rows(nodes, ["node", "copies", "x"], deal,
                            "node long, copies long, x array<double>, cluster long", 1024), "clusters")
    parts = dealt.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    return stored(dealt.join(F.broadcast(parts), "cluster")
                  .withColumn("part", F.expr("pmod(xxhash64(node), parts)")).drop("parts")
                  .groupBy("cluster", "part")
                  .applyInPandas(pack, "cluster long, part long, node binary, copies binary, x binary"), "blocks")


def _links(blocks: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """Rows (node, root, links) of linked vectors: how many others a block holds, and one of their group."""
    def compare(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            for one in batch.to_pylist():
                s, t = (np.frombuffer(one[k], np.int64) for k in ("s_node", "t_node"))
                x, y = (np.frombuffer(one[k]).reshape(len(n), -1) for k, n in (("s_x", s), ("t_x", t)))
                linked = np.concatenate([x[k:k + 512] @ y.T >= least for k in range(0, len(x), 512)])
                row, column = groups(linked)
                if one["same"]:  # only now, as the diagonal ties a vector's row to its column
                    np.fill_diagonal(linked, False)
                sides = [(s, row, linked, one["t_copies"])]
                if not one["same"]:
                    sides.append((t, column, linked.T, one["s_copies"]))
                for node, group, links, copies in sides:
                    some = np.flatnonzero(links.any(1))
                    yield {"node": node[some], "root": s[group[some]],
                           "links": [np.frombuffer(copies, np.int64)[links[k]].sum() for k in some]}

    side = lambda name, cluster: blocks.select(F.col("cluster").alias(cluster), F.col("part").alias(f"{name}_part"),
                                               *[F.col(c).alias(f"{name}_{c}") for c in ("node", "copies", "x")])
    both = (pairs.join(side("s", "a"), "a").join(side("t", "b"), "b").where("a < b or s_part <= t_part")
            .withColumn("same", F.expr("a = b and s_part = t_part")))
    return map_rows(both, ["same", *[f"{s}_{c}" for s in "st" for c in ("node", "copies", "x")]], compare,
                    "node long, root long, links long", 1)


def _nodes(vectors: DataFrame, key: str, column: str) -> tuple[DataFrame, DataFrame]:
    """All rows with their node, and the distinct unit vectors with their number of copies."""
    x = F.transform(column, lambda v: v.cast("double"))
    usable = F.col(column).isNotNull() & F.forall(
        column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    peak = F.aggregate("raw", F.lit(0.0), lambda a, v: F.greatest(a, F.abs(v)))
    rows = (vectors.select(F.col(key).alias("vec_id"), F.when(usable, x).alias("raw"))
            .withColumn("peak", peak)
            .withColumn("raw", F.when(F.col("vec_id").isNotNull() & (F.col("peak") > 0), F.col("raw"))))
    same = rows.where("raw is not null").groupBy("raw").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("peak").alias("peak"))
    # Dividing by the largest component first keeps the squares of extreme values finite.
    scaled = F.transform("raw", lambda v: v / F.col("peak"))
    norm = F.sqrt(F.aggregate("s", F.lit(0.0), lambda a, v: a + v * v))
    unit = same.withColumn("s", scaled).withColumn("n", norm).withColumn(
        "x", F.transform("s", lambda v: v / F.col("n")))
    return rows, unit.select("raw", "node", "copies", "x")


def link_vectors(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", least: float = 0.95
                 ) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept (it is its component's smallest).

    Two vectors link when their cosine is ``least`` or more.  Null, zero and non-finite vectors link
    with nothing, nor do rows without an id.  A repeated row counts as another vector.  Vectors must be
    of one width; an empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    rows, nodes = _nodes(vectors, key, column)
    nodes = stored(nodes, "nodes")
    n = nodes.count()
    sample = np.array([r[0] for r in nodes.select("x").orderBy(F.xxhash64("node")).limit(CENTRE_SAMPLE)
                       .collect()])
    links = nodes.select("node", F.lit(0).cast("long").alias("links"))
    roots = nodes.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    if n > 1:
        middle = centres(sample, min(len(sample), -(-n // CLUSTER_ROWS)))
        found = stored(_links(_blocks(nodes, middle), _bordering(nodes, middle, least), least), "links")
        links = links.union(found.select("node", "links")).groupBy("node").agg(F.sum("links").alias("links"))
        roots = found.select(F.col("node").alias("a"), F.col("root").alias("b"))
    parts = connected_components(roots)
    known = (nodes.join(links, "node").join(parts, "node", "left")
             .select("raw", (F.col("links") + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return rows.join(known, "raw", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
