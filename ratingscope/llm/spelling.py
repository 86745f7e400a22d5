"""Group spelling variants: words one letter apart, each led to its most frequent spelling.

Every word of the vocabulary generates its neighbours: all words with one letter left out, and all with one
letter replaced.  Nearly all of them do not exist, so they are first looked up in blocked Bloom filters, one
for each word length, which every executor holds.  Only words that a filter lets through are shuffled, to a
join with the vocabulary itself, which takes out the false ones.  So the result is exact, and what travels
grows with the variants found, not with the neighbours tried.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.common import lower_ascii, map_rows, mix, ship_package, stored, texts_of

#: Letters of a word, once A to Z are in lower case.
ALPHABET = "".join(map(chr, [*range(0x61, 0x7B), *range(0xC0, 0x100)]))
WORD = re.compile("[a-zÀ-ÿ]+")
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 200_000
#: Filters take this many bits a word, up to a size that is safe to broadcast.  A vocabulary beyond it only
#: lets more false words through to the join.
BITS_PER_WORD, FILTER_BYTES = 24, 1 << 25
#: Words of this length or more share one filter.
LONGEST = 64
#: 64-bit blocks of the filters that one task puts together.
SEGMENT = 1 << 16
#: Neighbours looked up at once.
PROBES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LETTERS = mix(np.arange(1, len(ALPHABET) + 1, dtype=np.uint64) * _BASE)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, A to Z in lower case."""
    def count(batches: Iterator) -> Iterator[dict]:
        seen = Counter()
        for batch in batches:
            for text in texts_of(batch):
                seen.update(WORD.findall(lower_ascii(text).decode("utf-8", "surrogatepass")))
                if len(seen) > COUNTED_WORDS:
                    yield {"word": list(seen), "n": list(seen.values())}
                    seen = Counter()
        yield {"word": list(seen), "n": list(seen.values())}

    return map_rows(docs, ["text"], count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _codes(words: list[str]) -> np.ndarray:
    """Words of one length as rows of alphabet indexes."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)
    return np.where(points < 0x80, points - 0x61, points - 0xC0 + 26).astype(np.int64)


def _parts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each letter's share of its word's hash, and the weight of its place."""
    weights = np.multiply.accumulate(np.full(codes.shape[1], _BASE))
    return _LETTERS[codes] * weights, weights


class Filters:
    """Blocked Bloom filters in one array of 64-bit blocks, a stretch of it for each word length."""

    def __init__(self, counts: dict[int, int]):
        wanted = {k: 1 + n * BITS_PER_WORD // 64 for k, n in sorted(counts.items())}
        share = min(1.0, FILTER_BYTES / 8 / max(1, sum(wanted.values())))
        self.sizes = {k: max(1, int(n * share)) for k, n in wanted.items()}
        starts = np.cumsum([0, *self.sizes.values()]).tolist()
        self.starts, self.size = dict(zip(self.sizes, starts)), starts[-1]

    def places(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash, and its four bits there."""
        length = min(length, LONGEST)
        mixed = mix(hashes)
        bits = np.zeros_like(mixed)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
        block = (mixed >> np.uint64(24)) % np.uint64(self.sizes[length])
        return block.astype(np.int64) + self.starts[length], bits


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        yield length, np.flatnonzero(lengths == length)


def build_filters(vocabulary: DataFrame) -> tuple[Filters, np.ndarray]:
    """Filters of all words: their layout and their blocks, at most ``FILTER_BYTES`` in all."""
    size = F.least(F.char_length("word"), F.lit(LONGEST))
    filters = Filters(dict(map(tuple, vocabulary.groupBy(size.alias("k")).count().collect())))

    def mark(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            for length, rows in _by_length(words):
                hashes = _parts(_codes([words[x] for x in rows]))[0].sum(1, dtype=np.uint64)
                block, bits = filters.places(hashes, length)
                yield {"block": block, "bits": bits.view(np.int64)}

    def join(group: pd.DataFrame) -> pd.DataFrame:
        part = np.zeros(SEGMENT, np.int64)
        part[group["block"] % SEGMENT] = group["bits"]
        return pd.DataFrame({"segment": group["block"][:1] // SEGMENT, "bits": [part.tobytes()]})

    ship_package(vocabulary.sparkSession)
    marks = map_rows(vocabulary, ["word"], mark, "block long, bits long", 4096)
    parts = (marks.groupBy("block").agg(F.bit_or("bits").alias("bits"))
             .groupBy(F.expr(f"block div {SEGMENT}")).applyInPandas(join, "segment long, bits binary"))
    blocks = np.zeros(-(-filters.size // SEGMENT) * SEGMENT, np.uint64)
    for segment, bits in parts.collect():
        blocks[segment * SEGMENT:(segment + 1) * SEGMENT] = np.frombuffer(bits, np.uint64)
    return filters, blocks


def _neighbours(words: list[str], filters: Filters, blocks: np.ndarray) -> Iterator[tuple[int, str]]:
    """For words of one length: each one's index and a neighbour that the filters let through.

    Two words that differ in one letter are found from the one whose letter comes first in the alphabet, and
    two words of different length from the longer one, so each pair is found once.
    """
    def known(hashes: np.ndarray, length: int) -> np.ndarray:
        block, bits = filters.places(hashes, length)
        return blocks[block] & bits == bits

    codes, length = _codes(words), len(words[0])
    parts, weights = _parts(codes)
    total = parts.sum(1, dtype=np.uint64)[:, None]
    if min(length - 1, LONGEST) in filters.sizes:
        before = np.cumsum(parts, 1, dtype=np.uint64)
        shorter = before - parts + (total - before) * _BACK
        # Leaving out any letter of a run of equal ones gives the same word.
        first = np.diff(codes, axis=1, prepend=-1) != 0
        for row, at in np.argwhere(first & known(shorter.ravel(), length - 1).reshape(first.shape)).tolist():
            yield row, words[row][:at] + words[row][at + 1:]
    letters = np.arange(len(ALPHABET))
    step = max(1, PROBES // (len(words) * len(ALPHABET)))
    for start in range(0, length, step):
        here = slice(start, start + step)
        row, at, new = np.nonzero(codes[:, here, None] < letters)
        at += start
        hashes = total[row, 0] - parts[row, at] + _LETTERS[new] * weights[at]
        hit = known(hashes, length)
        for row, at, new in zip(row[hit].tolist(), at[hit].tolist(), new[hit].tolist()):
            yield row, words[row][:at] + ALPHABET[new] + words[row][at + 1:]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, once each.

    ``vocabulary`` has distinct words of :data:`ALPHABET` and their counts.  Returns ``word, n, other, other_n``.
    """
    spark = vocabulary.sparkSession
    filters, blocks = build_filters(vocabulary)
    shared = spark.sparkContext.broadcast(blocks)

    def probe(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            words, n = batch.column("word").to_pylist(), batch.column("n").to_pylist()
            for _, rows in _by_length(words):
                for start in range(0, len(rows), 256):
                    some = rows[start:start + 256]
                    found = list(_neighbours([words[x] for x in some], filters, shared.value))
                    yield {"word": [words[some[x]] for x, _ in found], "n": [n[some[x]] for x, _ in found],
                           "other": [x for _, x in found]}

    tried = map_rows(vocabulary.where("word <> ''"), ["word", "n"], probe, "word string, n long, other string", 4096)
    return tried.join(vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` by its ``form``, as ``word, root``.

    Each pass doubles the steps taken.  Forms must not lead in circles; a form without a row ends the way.
    """
    now = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not now.where("moved").isEmpty():
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = stored(now.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return now.select("word", "root")


def group_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Each word of the texts with the spelling it most likely stands for.

    Words are runs of Latin letters, A to Z in lower case, of at least ``least_length`` letters and
    ``least_count`` occurrences in all texts; repeated rows count each time.  Missing and empty texts have no
    words, and an empty table gives no rows.  A word's ``form`` is the most frequent word one letter away, ties
    going to the first in code-point order, if it occurs at least ``ratio`` times as often; else it is null.
    ``root`` is the last word reached from form to form.  ``ratio`` must be above 1, so that forms never
    lead in circles.  Returns ``word, form, root, n, n_near, form_n``.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    counted = count_words(docs.select("text")).where(
        (F.char_length("word") >= least_length) & (F.col("n") >= least_count))
    vocabulary = stored(counted, "vocabulary")
    pairs = stored(near_words(vocabulary), "near-words")
    both = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"),
                                          F.col("word").alias("other"), F.col("n").alias("other_n")))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"),
                                    F.min(F.struct((-F.col("other_n")).alias("order"), "other")).alias("best"))
    often = -F.col("best.order")
    forms = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often >= ratio * F.col("n"), F.struct(F.col("best.other").alias("word"), often.alias("n")))
        .alias("form")), "forms")
    roots = follow_forms(forms.where("form is not null").select("word", F.col("form.word").alias("form")))
    return forms.join(roots, "word", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        F.col("form.n").alias("form_n"))
