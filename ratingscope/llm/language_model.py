"""Score texts with a word-pair model by deleted interpolation.

The chance of a word mixes its share after the previous word with its share overall.  How much either
counts depends on how often the previous word was seen: words are bucketed by that count, and each
bucket's weight is learned by expectation-maximisation on training documents that the pair counts leave
out.

Counting is done for blocks of text.  A block sends its distinct words and pairs, sorted and split into
hash ranges; each range adds up all blocks' counts and answers every block.  So no task holds the
whole vocabulary, and a frequent word costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.common import (blank_words, map_rows, mix, pack_sorted, ship_package, stored, texts_of,
                                    unpack_sorted, word_hashes)

#: Words of a block, and of the text behind one hash range.
BLOCK_WORDS, RANGE_WORDS = 1 << 19, 1 << 20
#: One training document in ``ASIDE`` is left out of the pair counts and teaches the mixture weights.
ASIDE = 10
#: The end of a text; white space keeps it apart from all words.
END = xxhash.xxh3_64_intdigest(b" end ")
PAIR_BITS = 48
#: Context counts are bucketed by powers of two; ratios of the two shares by eighths of a power.
BUCKETS, RATIOS, RATIO_STEP, LEAST_RATIO = 48, 1024, 8, -32
EM_ROUNDS = 60

_BLOCK = ("block long, size long, doc_ids array<long>, kinds binary, lengths binary, vocabulary binary, words binary")


def _small(data: bytes) -> bytes:
    """Compressed here rather than by Spark, so that rows also take little memory on their way."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _full(data: bytes) -> bytes:
    return pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _planes(values: np.ndarray) -> bytes:
    """32-bit integers by byte planes, as the upper ones are mostly zero."""
    return _small(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def _whole(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(_full(data), np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _keys(values: np.ndarray) -> bytes:
    """Sorted 64-bit keys."""
    return _small(pack_sorted(values))


def _unpacked(data: bytes) -> np.ndarray:
    return unpack_sorted(_full(data))


def _blocks(docs: DataFrame) -> DataFrame:
    """Runs of documents as indexes into the block's own sorted vocabulary of word hashes.

    A document's kind is 0 if it is only scored, 1 if it is counted, and 2 if it teaches the weights.
    """
    def block(number: int, ids: list, kinds: list, hashes: list[np.ndarray]) -> dict:
        vocabulary, words = np.unique(np.concatenate(hashes), return_inverse=True)
        return {"block": [number], "size": [len(words)], "doc_ids": [ids], "kinds": [bytes(kinds)],
                "lengths": [_planes(np.array([len(x) for x in hashes]))],
                "vocabulary": [_keys(vocabulary)], "words": [_planes(words)]}

    def build(batches: Iterator) -> Iterator[dict]:
        from pyspark import TaskContext

        number, size, ids, kinds, hashes = TaskContext.get().partitionId() << 32, 0, [], [], []
        for batch in batches:
            for doc, training, text in zip(batch.column("doc_id").to_pylist(),
                                           batch.column("training").to_pylist(), texts_of(batch)):
                words = blank_words(text)
                ids.append(doc)
                aside = xxhash.xxh3_64_intdigest(str(doc).encode()) % ASIDE == 0
                kinds.append((2 if aside else 1) if training else 0)
                hashes.append(np.append(word_hashes(words, len(words)), np.uint64(END)))
                size += len(words) + 1
                if size >= BLOCK_WORDS:
                    yield block(number, ids, kinds, hashes)
                    number, size, ids, kinds, hashes = number + 1, 0, [], [], []
        if ids:
            yield block(number, ids, kinds, hashes)

    return map_rows(docs, ["doc_id", "training", "text"], build, _BLOCK)


def _tokens(row: dict) -> tuple[np.ndarray, ...]:
    """A block's vocabulary, each token's word, previous word and kind, and the documents' starts."""
    words, lengths = _whole(row["words"]), _whole(row["lengths"])
    vocabulary = _unpacked(row["vocabulary"])
    starts = np.cumsum(lengths) - lengths
    before = np.roll(words, 1)
    before[starts] = np.searchsorted(vocabulary, np.uint64(END))
    return vocabulary, words, before, np.repeat(np.frombuffer(row["kinds"], np.uint8), lengths), starts


def _pairs(vocabulary: np.ndarray, before: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of neighbouring words, and each token's place among them."""
    keys = mix(vocabulary[before] + np.uint64(0x9E3779B97F4A7C15)) ^ vocabulary[words]
    return np.unique(mix(keys) >> np.uint64(64 - PAIR_BITS), return_inverse=True)


def _split(keys: np.ndarray, bits: int, ranges: int) -> list[slice]:
    """Slices of sorted keys by equal ranges of their values."""
    edges = [(k << bits) // ranges for k in range(1, ranges)]
    at = [0, *np.searchsorted(keys, np.array(edges, np.uint64)).tolist(), len(keys)]
    return [slice(a, b) for a, b in zip(at, at[1:])]


def _questions(blocks: DataFrame, ranges: int) -> DataFrame:
    """What each block holds in each hash range: keys, and their counts in its training documents."""
    def ask(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_pylist():
                vocabulary, words, before, kinds, _ = _tokens(row)
                pairs, place = _pairs(vocabulary, before, words)
                count = lambda x, n: np.bincount(x, minlength=n)
                every = count(words[kinds > 0], len(vocabulary))
                main, both = count(words[kinds == 1], len(vocabulary)), count(place[kinds == 1], len(pairs))
                a, b = _split(vocabulary, 64, ranges), _split(pairs, PAIR_BITS, ranges)
                yield {"range": range(ranges), "block": [row["block"]] * ranges,
                       "words": [_keys(vocabulary[x]) for x in a], "every": [_planes(every[x]) for x in a],
                       "main": [_planes(main[x]) for x in a],
                       "pairs": [_keys(pairs[x]) for x in b], "both": [_planes(both[x]) for x in b]}

    return map_rows(blocks, ["block", "kinds", "lengths", "vocabulary", "words"], ask, "range int, block long, "
                    "words binary, every binary, main binary, pairs binary, both binary", 1)


def _answer(group: pd.DataFrame) -> pd.DataFrame:
    """Add up one hash range over all blocks and tell each block the totals of its keys."""
    out = {"range": group["range"], "block": group["block"]}
    size = None
    for keys, names in (("words", ("every", "main")), ("pairs", ("both",))):
        parts = [_unpacked(x) for x in group[keys]]
        ends = np.cumsum([len(x) for x in parts])[:-1]
        distinct, place = np.unique(np.concatenate(parts), return_inverse=True)
        for name in names:
            total = np.bincount(place, np.concatenate([_whole(x) for x in group[name]]), len(distinct))
            out[name] = [_planes(x) for x in np.split(total[place], ends)]
            if name != "both":
                size = (*(size or ()), int(total.sum()), int((total > 0).sum()))
    out = pd.DataFrame(out)
    # The range's own sums ride on one of its rows.
    for name, value in zip(("n_every", "v_every", "n_main"), size):
        out[name] = [value] + [0] * (len(out) - 1)
    return out


_ANSWER = ("range int, block long, every binary, main binary, both binary, n_every long, v_every long, n_main long")


def _shares(row: dict, sums: tuple[int, int, int]) -> tuple[np.ndarray, ...]:
    """Per token: count, share overall, share after the previous word, that word's bucket, and kind."""
    vocabulary, words, before, kinds, starts = _tokens(row)
    _, place = _pairs(vocabulary, before, words)
    answers = sorted(row["answers"], key=lambda x: x["range"])
    every, main, both = (np.concatenate([_whole(x[c]) for x in answers]) for c in ("every", "main", "both"))
    _, v_every, n_main = sums
    context = main[before]
    overall = (main[words] + 0.5) / (n_main + 0.5 * (v_every + 1))
    after = both[place] / np.maximum(context, 1)
    bucket = np.where(context > 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1, 0)
    return every[words], overall, after, np.minimum(bucket, BUCKETS - 1), kinds, starts


def mixture_weights(counts: np.ndarray) -> np.ndarray:
    """Each bucket's weight of the pair share, by expectation-maximisation.

    ``counts[bucket, r]`` tells how many held-out words had the ratio ``r`` of pair share to overall share;
    ratio 0 stands for pairs never seen.  A bucket without words gets weight 0.
    """
    ratio = 2.0 ** (np.arange(RATIOS) / RATIO_STEP + LEAST_RATIO)
    ratio[0] = 0
    weights = np.full(BUCKETS, 0.5)
    for _ in range(EM_ROUNDS):
        part = weights[:, None] * ratio
        share = part / (part + 1 - weights[:, None])
        weights = (counts * share).sum(1) / np.maximum(counts.sum(1), 1)
        weights = np.minimum(weights, 1 - 1e-6)
    weights[0] = 0  # an unseen context says nothing
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per document with its log10 probability by single words and by the mixed model.

    ``docs`` has doc_id, text and training (null: false); the model learns from training rows only.  Tokens are
    the text's lower-cased words and one end, so a null or empty text has one token.  Repeated rows each
    count and each give a row.  Without training rows all words are equally unknown.
    """
    ship_package(docs.sparkSession)
    blocks = stored(_blocks(docs), "blocks")
    size = blocks.agg(F.sum("size")).first()[0] or 0
    answers = stored(_questions(blocks, int(-(-size // RANGE_WORDS)) or 1).groupBy("range")
                     .applyInPandas(_answer, _ANSWER), "answers")
    sums = tuple(x or 0 for x in answers.agg(F.sum("n_every"), F.sum("v_every"), F.sum("n_main")).first())
    mine = answers.groupBy("block").agg(F.collect_list(F.struct("range", "every", "main", "both")).alias("answers"))
    answered = stored(blocks.join(mine, "block"), "answered")

    def ratios(batches: Iterator) -> Iterator[dict]:
        total = np.zeros(BUCKETS * RATIOS)
        for batch in batches:
            for row in batch.to_pylist():
                _, overall, after, bucket, kinds, _ = _shares(row, sums)
                aside = kinds == 2
                with np.errstate(divide="ignore"):
                    level = np.round(RATIO_STEP * (np.log2(after[aside] / overall[aside]) - LEAST_RATIO))
                total += np.bincount(bucket[aside] * RATIOS + np.clip(level, 0, RATIOS - 1).astype(np.int64),
                                     minlength=len(total))
        at = np.flatnonzero(total)
        yield {"at": at, "n": total[at]}

    columns = ["kinds", "lengths", "vocabulary", "words", "answers"]
    counts = np.zeros(BUCKETS * RATIOS)
    for at, n in map_rows(answered, columns, ratios, "at int, n double", 1).groupBy("at").agg(F.sum("n")).collect():
        counts[at] = n
    weights = mixture_weights(counts.reshape(BUCKETS, RATIOS))
    n_every, v_every, _ = sums

    def score(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_pylist():
                count, overall, after, bucket, _, starts = _shares(row, sums)
                add = lambda x: np.add.reduceat(x, starts)
                weight = weights[bucket]
                yield {"doc_id": row["doc_ids"], "n_tokens": _whole(row["lengths"]),
                       "n_known": add((count > 0).astype(np.int64)), "train_tokens": np.full(len(starts), n_every),
                       "base_score": add(np.log10((count + 0.5) / (n_every + 0.5 * (v_every + 1)))),
                       "score": add(np.log10(weight * after + (1 - weight) * overall))}

    return map_rows(answered, ["doc_ids", *columns], score, "doc_id long, n_tokens long, n_known long, "
                    "train_tokens long, base_score double, score double", 1)
