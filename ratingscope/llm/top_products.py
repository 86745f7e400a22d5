"""Exact top-k search by inner product over all vectors.

Vectors are sorted by descending length and cut into blocks.  A rotation by the singular vectors of
the whole table puts most of a product into its first coordinates, so a partial sum plus the
Cauchy-Schwarz bound of the rest rules out most candidates; only the others get their exact product.
The block of the longest vectors is searched first: each query's k-th score there is its starting limit
in all other blocks, and blocks too short to reach it are not sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.llm.common import map_rows, stored

BLOCK_ROWS = 8192
#: Coordinates of the rotated vectors in the partial sum, as a share of all.
HEAD_SHARE = 0.25
#: Integer products are exact in double precision up to here.
EXACT = float(1 << 53)


def quantised(vectors: DataFrame, key: str, column: str, scale: float) -> DataFrame:
    """Rows with ``floor(scale * x)`` of each component, as doubles, and the vector's length.

    Vectors that are null or hold null or non-finite components are left out.
    """
    x = F.transform(F.col(column), lambda v: F.floor(v.cast("double") * scale).cast("double"))
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return (vectors.where(F.col(column).isNotNull() & finite).select(F.col(key).alias("id"), x.alias("x"))
            .withColumn("norm", F.sqrt(F.aggregate("x", F.lit(0.0), lambda a, v: a + v * v))))


def rotation(rows: DataFrame) -> np.ndarray:
    """Singular vectors of the whole table, from its d x d matrix of products."""
    def products(batches: Iterator) -> Iterator[dict]:
        total = None
        for batch in batches:
            x = np.array(batch.column("x").to_pylist(), np.float64)
            total = x.T @ x + (0 if total is None else total)
        if total is not None:
            yield {"m": [total.ravel().tolist()]}

    flat = (map_rows(rows, ["x"], products, "m array<double>", 4096)
            .select(F.posexplode("m")).groupBy("pos").agg(F.sum("col").alias("v")).collect())
    size = int(round(len(flat) ** 0.5))
    matrix = np.zeros(len(flat))
    for pos, value in flat:
        matrix[pos] = value
    return np.linalg.eigh(matrix.reshape(size, size))[1][:, ::-1] if size else np.zeros((0, 0))


def search_block(queries: np.ndarray, query_ids: np.ndarray, limits: np.ndarray, items: np.ndarray,
                 item_ids: np.ndarray, turn: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` best items of one block, ties to the smaller id, without the query itself.

    Items that score less than the query's limit may be left out.
    """
    head = max(1, int(len(turn) * HEAD_SHARE))
    norms = np.linalg.norm(items, axis=1)
    order = np.lexsort((item_ids, -norms))
    items, item_ids, norms = items[order], item_ids[order], norms[order]
    rotated, asked = items @ turn, queries @ turn
    rest = np.linalg.norm(rotated[:, head:], axis=1)
    asked_rest, asked_norm = np.linalg.norm(asked[:, head:], axis=1), np.linalg.norm(queries, axis=1)
    # The longest vectors give a first k-th score, which the bounds are held against.
    first = min(len(items), max(64, 4 * k))
    opening = queries @ items[:first].T
    opening[query_ids[:, None] == item_ids[None, :first]] = -np.inf
    floor = np.maximum(limits, np.partition(opening, -k, axis=1)[:, -k]) if first >= k else limits
    out = []
    for q in range(len(queries)):
        slack = 1e-9 * (1 + asked_norm[q] * norms[0])
        reach = int(np.searchsorted(-norms * asked_norm[q], slack - floor[q], "right"))
        bound = rotated[:reach, :head] @ asked[q, :head] + rest[:reach] * asked_rest[q]
        some = np.flatnonzero(bound + slack >= floor[q])
        some = some[item_ids[some] != query_ids[q]]
        if asked_norm[q] * norms[0] < EXACT:
            score = (items[some] @ queries[q]).astype(np.int64)
        else:
            whole = [int(x) for x in queries[q]]
            score = np.array([sum(int(a) * b for a, b in zip(row, whole)) for row in items[some]], object)
        best = sorted(zip((-score).tolist(), item_ids[some].tolist()))[:k]
        out += [(int(query_ids[q]), item, -negative) for negative, item in best]
    return pd.DataFrame(out, columns=["query_id", "id", "score"])


def top_products(vectors: DataFrame, key: str, column: str, is_query, k: int = 5, scale: float = 256.0
                 ) -> DataFrame:
    """For each query row its ``k`` highest integer products with all other rows.

    ``is_query`` is a condition on ``id``.  Returns query_id, rank, vec_id and score, all rows if
    there are fewer than ``k``; ties go to the smaller id.  Vectors that are null or not finite take no
    part, nor do rows without an id.  A row that repeats counts once.  Vectors of another width than
    the longest count as padded with zeros.
    """
    rows = stored(quantised(vectors, key, column, scale).where("id is not null").dropDuplicates(["id"]),
                  "vectors")
    width, n = rows.agg(F.max(F.size("x")), F.count("*")).first()
    if not n:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    zeros = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("x"))
    rows = rows.withColumn("x", F.concat("x", zeros))
    turn = rotation(rows)
    blocks = -(-n // BLOCK_ROWS)
    # Sorted by length, so that the vectors of a block have similar bounds.
    items = (rows.repartitionByRange(blocks, F.desc("norm"), "id")
             .withColumn("block", F.spark_partition_id()))
    asked = rows.where(is_query).withColumn("ask", F.pmod(F.hash("id"), F.lit(-(-n // (BLOCK_ROWS * 16)))))
    left = stored(items.groupBy("block").agg(F.max("norm").alias("longest"),
                                             F.collect_list(F.struct("id", "x")).alias("rows")), "blocks")

    def search(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_pylist():
                split = lambda some: (np.array([x["x"] for x in some], np.float64).reshape(len(some), width),
                                      np.array([x["id"] for x in some], np.int64))
                limits = np.array([-np.inf if x["least"] is None else x["least"] for x in row["asked"]], np.float64)
                found = search_block(*split(row["asked"]), limits, *split(row["rows"]), turn, k)
                yield {"query_id": found["query_id"].tolist(), "vec_id": found["id"].tolist(),
                       "score": found["score"].tolist()}

    def search_all(some: DataFrame, queries: DataFrame) -> DataFrame:
        """Each pair of a block and a group of queries is one row: a stated set of queries against all rows."""
        # No product exceeds the lengths' product, so a block this much too short holds no answer.
        needed = F.coalesce(F.try_divide("least", "norm"), F.lit(float("-inf")))
        right = queries.groupBy("ask").agg(F.min(needed).alias("needed"),
                                           F.collect_list(F.struct("id", "x", "least")).alias("asked"))
        pairs = some.join(right, F.col("longest") * (1 + 1e-9) >= F.col("needed")).repartition(blocks, "block", "ask")
        return map_rows(pairs, ["rows", "asked"], search, "query_id long, vec_id long, score long", 1)

    top = left.agg(F.min("block")).first()[0]
    opening = stored(search_all(left.where(F.col("block") == top), asked.withColumn("least", F.lit(None).cast("long"))),
                     "opening")
    limits = (opening.groupBy(F.col("query_id").alias("id")).agg(F.min("score").alias("least"), F.count("*").alias("n"))
              .where(F.col("n") == k).drop("n"))
    others = search_all(left.where(F.col("block") > top), asked.join(limits, "id", "left"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (opening.unionByName(others)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
