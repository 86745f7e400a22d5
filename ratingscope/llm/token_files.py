"""Write a corpus as grammar-compressed token ids, and read it back.

Texts are sorted by document id into shards, one per partition.  A shard is a run of blocks of
about ``BLOCK_TOKENS`` ids; each block keeps its documents' ids and lengths, its symbols and its
own rules, so any block can be decoded alone.  The files are Parquet, written through Spark, so a
lost executor's shard is simply written again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.llm.chunk_encoder import file_encoder
from ratingscope.llm.common import map_rows, texts_of
from ratingscope.llm.repair import Grammar, compress

BLOCK_TOKENS = 1 << 20
SCHEMA = ("shard int, block int, start long, n_ids long, doc_ids array<long>, doc_lengths array<int>, "
          "vocabulary int, rules binary, symbols binary")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, vocabulary: int, end_id: int
                      ) -> None:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order and store the ids under ``path``.

    A null text counts as empty and an empty text holds only ``end_id``.  A null doc_id sorts
    first.  Repeated rows are each stored.  An empty table stores no block.
    """
    end = np.array([end_id], "<u4").tobytes()

    def block(shard: int, number: int, start: int, docs: list, ids: list[bytes]) -> dict:
        flat = np.frombuffer(b"".join(ids), "<u4")
        symbols, grammar = compress(flat, vocabulary)
        return {"shard": [shard], "block": [number], "start": [start], "n_ids": [len(flat)],
                "doc_ids": [docs], "doc_lengths": [[len(x) // 4 for x in ids]],
                "vocabulary": [vocabulary], "rules": [grammar.pairs.tobytes()],
                "symbols": [symbols.tobytes()]}

    def encode(batches: Iterator) -> Iterator[dict]:
        from pyspark import TaskContext

        shard, number, start, size = TaskContext.get().partitionId(), 0, 0, 0
        docs, ids = [], []
        for batch in batches:
            texts = file_encoder(tokenizer, True).encode(texts_of(batch))
            for doc, one in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                docs.append(doc)
                ids.append(one + end)
                size += len(ids[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block(shard, number, start, docs, ids)
                    number, start, size, docs, ids = number + 1, start + size, 0, [], []
        if docs:
            yield block(shard, number, start, docs, ids)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id")
               .sortWithinPartitions("doc_id"))
    map_rows(ordered, ["doc_id", "text"], encode, SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode stored ids: one row per document with its ids' count, position and checksum.

    ``start`` counts the ids of all documents before this one.
    """
    blocks = spark.read.schema(SCHEMA).parquet(path)
    # One row per shard, so the running total is bounded by the number of partitions written.
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    placed = blocks.join(F.broadcast(offsets), "shard").withColumn(
        "start", F.col("start") + F.col("offset"))

    def decode(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], np.uint16).reshape(-1, 2)
                ids = Grammar(row["vocabulary"], rules).expand(np.frombuffer(row["symbols"], np.uint16))
                ends = np.cumsum(row["doc_lengths"], dtype=np.int64)
                starts, data = ends - row["doc_lengths"], memoryview(ids.astype("<u4").tobytes())
                yield {"doc_id": row["doc_ids"], "start": starts + row["start"],
                       "n_tokens": np.array(row["doc_lengths"], np.int64),
                       "ids_crc32": [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts, ends)]}

    return map_rows(placed, ["start", "doc_ids", "doc_lengths", "vocabulary", "rules", "symbols"],
                    decode, "doc_id long, start long, n_tokens long, ids_crc32 long", batch_rows=1)
