"""Exact Jaccard self-join of documents on word shingles, using relations between sets.

An inverted index holds each set's rarest shingles with their positions.  Its lists are cut into
blocks by position, and a set skips the blocks whose sets could not share enough with it.  Sets that
are much alike have much the same answers, so these are computed once: each list first compares its
members with one pivot, and whoever links to a pivot takes over its component.  After that only pairs
that could still join two components are compared.  A short parity sketch of each set proves most pairs
too different; the others are compared exactly, by their whole sets.  Equal sets count as one from the
start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import xor

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.common import (bitmap, blank_words, map_rows, marked, mix, pack_sorted, stored,
                                    texts_of, unpack_sorted, word_hashes)
from ratingscope.llm.components import connected_components

#: Sets link when 100 * intersection >= LEAST * union.
LEAST = 90
#: Shingle hashes are kept to 48 bits; their counts are kept in a table of fixed size.
KEY_BITS, COUNT_BITS, COUNT_SLICES = 48, 20, 64
#: Blocks that the positions of an index list are cut into, over the whole length of a set.
BLOCKS = 40


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size``-word shingles; fewer words make one shingle together."""
    words = blank_words(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = word_hashes(words, len(words))
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = mix(total ^ hashes[k:len(hashes) - width + k + 1]) + np.uint64(k)
    return np.unique(total >> np.uint64(64 - KEY_BITS))


def parity_sketch(keys: np.ndarray) -> bytes:
    """For each of about ``len(keys)`` groups of shingles, whether the set holds an odd number of them."""
    width = max(64, 1 << (len(keys).bit_length() - 1))
    groups = (keys & np.uint64(width - 1)).astype(np.int64)
    return np.packbits(np.bincount(groups, minlength=width) & 1, bitorder="little").tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """How many shingles two sets must at least not share, by their sketches."""
    width = min(len(x), len(y))
    return reduce(xor, (int.from_bytes(s[k:k + width]) for s in (x, y) for k in range(0, len(s), width))).bit_count()


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """Each document's shingle set; ``node`` names the set, so equal sets share it."""
    def build(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            sets = [shingles(x, size) for x in texts_of(batch)]
            yield {"doc_id": batch.column("doc_id"), "n": [len(x) for x in sets],
                   "node": [xxhash.xxh3_64_intdigest(x.tobytes()) - (1 << 63) if len(x) else None for x in sets],
                   "keys": [pack_sorted(x) for x in sets]}

    return map_rows(docs, ["doc_id", "text"], build, "doc_id long, n long, node long, keys binary")


def _rarity(sets: DataFrame) -> np.ndarray:
    """For each of ``2 ** COUNT_BITS`` groups of shingles, how often they occur, on a log scale."""
    def count(batches: Iterator) -> Iterator[dict]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            keys = np.concatenate([unpack_sorted(x) for x in batch.column("keys").to_pylist()] or [np.empty(0, np.uint64)])
            total += np.bincount((keys >> np.uint64(KEY_BITS - COUNT_BITS)).astype(np.int64), minlength=len(total))
        parts = total.astype("<u4").reshape(COUNT_SLICES, -1)
        yield {"slice": range(COUNT_SLICES), "counts": [x.tobytes() for x in parts]}

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, "<u4").astype(np.int64) for x in group["counts"])
        return pd.DataFrame({"slice": group["slice"][:1], "level": [(6 * np.log2(total + 1)).astype(np.uint8).tobytes()]})

    rows = (map_rows(sets, ["keys"], count, "slice int, counts binary").groupBy("slice")
            .applyInPandas(add, "slice int, level binary").orderBy("slice").collect())
    if not rows:
        return np.zeros(1 << COUNT_BITS, np.uint8)
    return np.frombuffer(b"".join(r[1] for r in rows), np.uint8)


def _prefixes(sets: DataFrame, rarity: np.ndarray, least: int) -> DataFrame:
    """One row per distinct set with its sketch and its rarest shingles, rarest first.

    Two sets that link share one of these.
    """
    def cut(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            prefixes, sketches = [], []
            for data, n in zip(batch.column("keys").to_pylist(), batch.column("n").to_pylist()):
                keys = unpack_sorted(data)
                order = np.argsort(rarity[keys >> np.uint64(KEY_BITS - COUNT_BITS)], kind="stable")
                prefixes.append(keys[order[:n + (-least * n // 100) + 1]].tobytes())
                sketches.append(parity_sketch(keys))
            yield {"node": batch.column("node"), "n": batch.column("n"), "prefix": prefixes, "sketch": sketches}

    found = map_rows(sets, ["node", "n", "keys"], cut, "node long, n long, prefix binary, sketch binary")
    return found.groupBy("node").agg(*(F.first(c).alias(c) for c in ("n", "prefix", "sketch")))


def _index(prefixes: DataFrame) -> DataFrame:
    """Index entries (token, node, n, pos) of all tokens that at least two sets hold."""
    def tokens(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            yield {"token": np.frombuffer(b"".join(batch.column("prefix").to_pylist()), np.int64)}

    counts = map_rows(prefixes, ["prefix"], tokens, "token long", 2048).groupBy("token").count()
    shared = stored(counts.where("count > 1").select("token"), "tokens")
    wanted = bitmap(shared, "token", 1 << 21)

    def entries(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            data = batch.column("prefix").to_pylist()
            sizes = np.array([len(x) // 8 for x in data])
            token = np.frombuffer(b"".join(data), np.int64)
            pos = np.arange(len(token)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            keep = marked(wanted, token)
            yield {"token": token[keep], "pos": pos[keep],
                   **{c: np.repeat(np.asarray(batch.column(c)), sizes)[keep] for c in ("node", "n")}}

    found = map_rows(prefixes, ["node", "n", "prefix"], entries, "token long, node long, n long, pos long", 2048)
    return found.join(shared, "token", "left_semi")


def _may_link(a: str, b: str, least: int) -> str:
    """Whether the shingles after the shared one leave room for enough in common."""
    need = f"{least} * ({a}.n + {b}.n)"
    return (f"{100 + least} * ({a}.n - {a}.pos) >= {need} and {100 + least} * ({b}.n - {b}.pos) >= {need}")


def _possible(pairs: DataFrame, prefixes: DataFrame, least: int) -> DataFrame:
    """The distinct pairs (a, b) that their sketches do not prove too different to link."""
    def check(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            apart = [least_difference(x, y) for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
            keep = np.flatnonzero((100 + least) * np.array(apart, np.int64)
                                  <= (100 - least) * np.asarray(batch.column("total")))
            yield {c: batch.column(c).take(keep) for c in ("a", "b")}

    side = lambda node, sketch, n: prefixes.select(F.col("node").alias(node), F.col("sketch").alias(sketch), F.col("n").alias(n))
    both = pairs.distinct().join(side("a", "x", "n"), "a").join(side("b", "y", "m"), "b")
    return map_rows(both, ["a", "b", "x", "y", (F.col("n") + F.col("m")).alias("total")], check, "a long, b long", 4096)


def _links(pairs: DataFrame, prefixes: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets link, by their whole sets."""
    pairs = stored(_possible(pairs, prefixes, least), "pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = bitmap(nodes, "node")

    def thin(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            keep = np.flatnonzero(marked(wanted, np.asarray(batch.column("node"))))
            yield {c: batch.column(c).take(keep) for c in ("node", "keys")}

    def verify(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            found = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = unpack_sorted(x), unpack_sorted(y)
                both = len(np.intersect1d(x, y, assume_unique=True))
                found.append(100 * both >= least * (len(x) + len(y) - both))
            keep = np.flatnonzero(found)
            yield {c: batch.column(c).take(keep) for c in ("a", "b")}

    involved = stored(map_rows(sets, ["node", "keys"], thin, "node long, keys binary")
                      .join(nodes, "node", "left_semi").groupBy("node").agg(F.first("keys").alias("keys")), "sets")
    side = lambda node, keys: involved.select(F.col("node").alias(node), F.col("keys").alias(keys))
    return stored(map_rows(pairs.join(side("a", "x"), "a").join(side("b", "y"), "b"), ["a", "b", "x", "y"], verify,
                           "a long, b long"), "links")


def _pivot_pairs(index: DataFrame, least: int) -> DataFrame:
    """Each member of a list with the list's pivot: the set for which the token is rarest."""
    pivots = index.groupBy("token").agg(F.min(F.struct("pos", "node", "n")).alias("p")).select("token", "p.*")
    return (index.alias("s").join(pivots.alias("p"), "token").where("s.node != p.node")
            .where(_may_link("s", "p", least))
            .select(F.least("s.node", "p.node").alias("a"), F.greatest("s.node", "p.node").alias("b")))


def _open_pairs(index: DataFrame, parts: DataFrame, least: int) -> DataFrame:
    """Pairs of sets of different components that share a token and could link.

    The smaller set probes the larger ones.  From its own position it knows how large these may be, and
    from that the last block of positions worth a look.
    """
    known = index.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = known.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    known = stored(known.join(mixed.select("token"), "token", "left_semi"), "index")
    largest = F.expr(f"(n - pos) * {100 + least} / {least} - n")
    last = F.floor(BLOCKS * (1 - F.lit(least) / (100 + least) * (1 + F.col("n") / largest)) + 1e-6)
    probes = (known.withColumn("most", F.floor(largest + 1e-6)).where("most >= n")
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.greatest(last, F.lit(0)).cast("int")))))
    blocks = known.withColumn("block", F.floor(F.col("pos") * BLOCKS / F.col("n")).cast("int"))
    return (probes.alias("s").join(blocks.alias("t"), ["token", "block"])
            .where("s.component != t.component and (t.n > s.n or t.n = s.n and t.node > s.node) and t.n <= s.most")
            .where(_may_link("s", "t", least))
            .select(F.least("s.node", "t.node").alias("a"), F.greatest("s.node", "t.node").alias("b")))


def link_documents(docs: DataFrame, size: int = 3, least: int = LEAST) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents link when ``least`` hundredths of their united shingles are shared.  A null or blank
    text has no shingles and links with nothing.  A text of fewer than ``size`` words is one shingle.
    Repeated rows link with each other.  A row without a doc_id joins its component but names none.
    """
    every = stored(_sets(docs, size), "shingles")
    sets = every.where("node is not null")
    prefixes = stored(_prefixes(sets, _rarity(sets), least), "prefixes")
    index = stored(_index(prefixes), "index")
    links = _links(_pivot_pairs(index, least), prefixes, sets, least)
    parts = stored(connected_components(links), "parts")
    more = _links(_open_pairs(index, parts, least), prefixes, sets, least)
    joined = parts.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)
    whole = connected_components(joined)
    rows = every.select("doc_id", "n", "node").join(whole, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    first = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
    return rows.join(first, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"))
