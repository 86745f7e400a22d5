"""Vector operators against brute force on small made-up rows."""

import numpy as np

from ratingscope.llm import top_products, vector_links
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, x string, id string"


def _rows():
    rng = np.random.default_rng(8)
    base = rng.normal(size=(300, 16))
    near = base[rng.integers(0, 40, 300)] + rng.normal(scale=0.05, size=(300, 16))
    x = np.concatenate([base, near, base[:5]]).astype(np.float32)
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    return [(k, v.tolist(), "clash", None) for k, v in enumerate(x)] + [
        (len(x) + k, v, None, None) for k, v in enumerate(odd)], x.astype(np.float64)


def test_links_reach_the_audited_recall_and_no_false_one(spark):
    rows, x = _rows()
    found = {r.vec_id: r for r in vector_links.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    true = (unit @ unit.T >= 0.95).sum(1) - 1
    links = np.array([found[k].n_links for k in range(len(x))])
    assert (links <= true).all() and links.sum() >= 0.9 * true.sum() > 0
    for k in range(len(x), len(rows)):
        assert (found[k].n_links, found[k].component_id, found[k].kept) == (0, k, True)


def test_links_of_a_group_split_over_many_clusters_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CLUSTER_ROWS", 40)
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", 30)
    rng = np.random.default_rng(3)
    group = rng.normal(size=16) + rng.normal(scale=0.2, size=(400, 16))
    angle = rng.permutation(20) * 0.3  # a chain: each links with the next one only
    chain = np.stack([np.cos(angle), np.sin(angle)] + [0 * angle] * 14, 1)
    x = np.concatenate([group, chain, rng.normal(size=(400, 16))])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    first = np.arange(len(x))
    for _ in x:
        first = np.where(linked, first, len(x)).min(1)
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    found = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        k: (linked[k].sum() - 1, first[k]) for k in range(len(x))}
    assert linked[:400].sum() > 50_000


def test_top_products_equal_brute_force(spark):
    rows, x = _rows()
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_products.top_products(
        spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", F.col("id") % 20 == 0).collect()}
    whole = np.floor(x * 256).astype(np.int64)
    expected = {}
    # The zero vector takes part with a score of 0 to every query.
    ids = np.array([*range(len(x)), len(x) + 1])
    whole = np.concatenate([whole, np.zeros((1, 16), np.int64)])
    for q in range(0, len(ids)):
        if ids[q] % 20 == 0:
            score = whole @ whole[q]
            best = [k for k in np.lexsort((ids, -score)) if k != q][:5]
            expected |= {(ids[q], n): (ids[k], score[k]) for n, k in enumerate(best, 1)}
    assert found == expected


def test_limits_pass_between_blocks_without_losing_an_answer(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(6)
    x = np.round(rng.normal(size=(900, 8)) * rng.choice([0.02, 0.2, 1, 5], (900, 1)), 2)
    x[300:420] = x[300]  # ties across blocks
    x[14] = 0
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    found = top_products.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                      "vec_id", "embedding", F.col("id") % 7 == 0).collect()
    whole = np.floor(x * 256).astype(np.int64)
    expected = set()
    for q in range(0, len(x), 7):
        score = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(len(x)), -score)) if k != q][:5]
        expected |= {(q, n, k, score[k]) for n, k in enumerate(best, 1)}
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_links.link_vectors(none).count() == 0
    assert top_products.top_products(none, "vec_id", "embedding", F.lit(True)).count() == 0
