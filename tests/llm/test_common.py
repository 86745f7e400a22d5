"""Tests of the helpers that all operators of the subpackage share."""

from __future__ import annotations

import pyarrow as pa

from ratingscope.llm.common import map_rows, small_batches


def test_each_step_gets_its_own_batch_size(spark):
    def sizes(batches):
        for batch in batches:
            yield {"n": [len(batch)]}

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    rows = spark.range(0, 1000, 1, 1)
    few, many = (map_rows(rows, ["id"], sizes, "n long", n) for n in (3, 400))
    assert {r.n for r in few.collect()} == {3, 1} and [r.n for r in many.collect()] == [400, 400, 200]
    assert spark.conf.get(setting) == before


def test_batches_are_bounded_by_bytes():
    texts = ["x" * 1000] * 50 + ["y" * 100_000] + [None, ""]
    parts = list(small_batches([pa.record_batch({"text": texts}), pa.record_batch({"text": texts[:0]})], 20, 8000))
    assert [x for part in parts for x in part.column("text").to_pylist()] == texts
    assert all(len(part) == 1 or part.nbytes <= 8000 for part in parts)
