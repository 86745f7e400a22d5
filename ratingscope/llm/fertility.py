"""Quality rules from what public tokenizers make of a text.

A vocabulary learned from ordinary text cuts ordinary text into few, long and varied tokens.  Three measures
tell how far a text departs from that: its characters per token, the share of its tokens that stand for single
bytes because the vocabulary lacks the character, and the entropy of its tokens.  What is ordinary depends on
the language and the script, and entropy on the length, so the bands in which a text may lie come from all
texts of the same language, script and length class.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.common import gather, map_rows, mix, stored, texts_of, word_hashes

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Words kept with their tokens by one Python worker; the cache starts anew beyond that.
CACHED_WORDS = 400_000
#: A measure may depart from its group's median by this many times the distance of the nearer quartile.
SPREADS = 5
#: It may always depart by a share of the median, and by more in short texts, whose figures vary by chance: many
#: near copies of one text bring the quartiles together.
LEAST_SHARE, SHORT_TEXT_SHARE = 0.08, 0.8
#: Single bytes are rare in most texts, so their share may rise by this much in any group.
LEAST_BYTES = 0.05
#: Groups of fewer texts tell too little about what is ordinary; their texts stay.
LEAST_TEXTS = 30
#: Groups whose figures are sent to every executor; more are joined by a shuffle.
SENT_GROUPS = 50_000
#: Split rule of the byte-level vocabulary; it matters only inside a word here.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MEASURES = ("chars_per_token", "chars_per_byte_token", "byte_share", "entropy")
_SCHEMA = ("doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, script string, n_tokens long, " + ", ".join(f"{x} double" for x in MEASURES))


class WordTokens:
    """Tokens of words under two public vocabularies, each distinct word being encoded once."""

    def __init__(self, pieces_file: str, ranks_file: str):
        import sentencepiece
        import tiktoken

        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        self.is_byte = np.array([self.pieces.is_byte(x) for x in range(self.pieces.get_piece_size())])
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.bytes = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._clear()

    def _clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.starts, self.lengths, self.byte_tokens = [np.zeros(0, np.uint16)], [], [], []
        self.total, self.arrays = 0, None

    def look_up(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """Each text's words as indexes into the arrays of :meth:`tables`."""
        if len(self.known) > CACHED_WORDS:
            self._clear()
        new = list(set().union(*texts).difference(self.known))
        if new:
            words = [x.decode("utf-8", "replace") for x in new]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            for ids in self.pieces.encode(words, num_threads=1):
                self.ids.append(np.array(ids, np.uint16))
                self.starts.append(self.total)
                self.lengths.append(len(ids))
                self.total += len(ids)
            self.byte_tokens += [len(self.bytes.encode_ordinary(" " + x)) for x in words]
            self.arrays = None
        return [np.fromiter(map(self.known.__getitem__, x), np.int64, len(x)) for x in texts]

    def tables(self) -> tuple[np.ndarray, ...]:
        """All tokens, and each word's start and number of tokens under both vocabularies."""
        if self.arrays is None:
            self.ids = [np.concatenate(self.ids)]
            self.arrays = self.ids[0], *(np.array(x, np.int64) for x in (self.starts, self.lengths, self.byte_tokens))
        return self.arrays


@lru_cache(maxsize=1)
def _word_tokens(pieces_file: str, ranks_file: str) -> WordTokens:
    return WordTokens(pieces_file, ranks_file)


def _repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur at least twice in the text."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return 0
    hashes, windows = word_hashes(words, len(words)), np.zeros(count, np.uint64)
    for k in range(WINDOW):
        windows = mix(windows + hashes[k:k + count])
    _, place, times = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(times[place] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def _repeated_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


@lru_cache(maxsize=1 << 16)
def _letter_script(letter: str) -> str:
    return unicodedata.name(letter, "OTHER").split()[0] if letter.isalpha() else ""


def main_script(text: str) -> str:
    """The script of most letters of a text, by the names of its characters; empty without letters."""
    scripts = Counter()
    for letter, n in Counter(text).items():
        scripts[_letter_script(letter)] += n
    del scripts[""]
    return min(scripts, key=lambda x: (-scripts[x], x), default="")


def measure_texts(docs: DataFrame, pieces_file: str, ranks_file: str) -> DataFrame:
    """Word, line and token figures of each text, one row per row of ``docs``; null counts as empty.

    The token measures are null for texts without words.
    """
    def measure(batches: Iterator) -> Iterator[dict]:
        tokens = _word_tokens(pieces_file, ranks_file)
        for batch in batches:
            texts = texts_of(batch)
            words = [x.encode("utf-8", "surrogatepass").split() for x in texts]
            rows = tokens.look_up(words)
            ids, starts, lengths, byte_tokens = tokens.tables()
            out = {x.split()[0]: [] for x in _SCHEMA.split(", ")}
            out["doc_id"], out["lang"] = batch.column("doc_id"), batch.column("lang")
            for text, split, row in zip(texts, words, rows):
                chars = len(text) - sum(map(text.count, " \t\n\x0b\x0c\r"))
                found = gather(ids, starts[row], lengths[row])
                n, counts = len(found), np.bincount(found)
                share = counts[counts > 0] / max(n, 1)
                out["n_words"].append(len(split))
                out["word_chars"].append(chars)
                out["n_symbols"].append(sum(map(text.count, SYMBOLS)))
                out["n_dup_lines"].append(_repeated_lines(text))
                out["n_repeat_words"].append(_repeated_words(split))
                out["script"].append(main_script(text))
                out["n_tokens"].append(n)
                out["chars_per_token"].append(chars / n if n else None)
                out["chars_per_byte_token"].append(chars / int(byte_tokens[row].sum()) if n else None)
                out["byte_share"].append(float(tokens.is_byte[found].mean()) if n else None)
                out["entropy"].append(float(-(share * np.log2(share)).sum()) if n else None)
            yield out

    return map_rows(docs, [F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                           "text"], measure, _SCHEMA)


def ordinary_figures(measured: DataFrame, group: list[str]) -> DataFrame:
    """For each group, an array ``usual_`` of the quartiles of every measure; groups of few texts have none.

    Texts with the same figures count once, so copies do not decide what is ordinary.  Quartiles are estimated
    in one mergeable pass, so a group of any size is never gathered in one task.
    """
    quartiles = [F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f"usual_{x}")
                 for x in MEASURES]
    return (measured.where("n_tokens > 0").select(*group, "n_tokens", *MEASURES).distinct()
            .groupBy(*group).agg(F.count("*").alias("texts"), *quartiles)
            .where(F.col("texts") >= LEAST_TEXTS).drop("texts"))


def _departs(name: str) -> Column:
    """Whether a measure lies outside the band of its group; null when there is none."""
    value, (low, middle, high) = F.col(name), (F.col(f"usual_{name}")[k] for k in range(3))
    least = (F.lit(LEAST_BYTES) if name == "byte_share" else
             middle * (LEAST_SHARE + SHORT_TEXT_SHARE / F.sqrt("n_tokens")))
    return ((value < middle - F.greatest(SPREADS * (middle - low), least))
            | (value > middle + F.greatest(SPREADS * (high - middle), least)))


def judge_texts(docs: DataFrame, pieces_file: str, ranks_file: str) -> DataFrame:
    """Which texts to keep, with the figures that decide it; one row per row of ``docs``.

    A text fails the base rules with fewer than 10 words, or if over a fifth of its words lie in repeated
    five-word windows.  Any other is kept if all token measures lie in the bands of its language, script and
    length.  A missing language is a group of its own; an empty table gives no rows.  Adds ``base_failed``,
    ``kept`` and ``outside``, the measures that left their band.
    """
    lengths = F.floor(F.log2(F.greatest("n_tokens", F.lit(1))) / 2).cast("int")
    measured = stored(measure_texts(docs, pieces_file, ranks_file).withColumn("length_class", lengths)
                      .withColumn("language", F.coalesce("lang", F.lit(""))), "fertility")
    group = ["language", "script", "length_class"]
    usual = stored(ordinary_figures(measured, group), "ordinary-figures")
    # Most texts may share one language and length, so the shuffle is avoided where the size allows it.
    judged = measured.join(F.broadcast(usual) if usual.count() <= SENT_GROUPS else usual, group, "left")

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    outside = F.array_compact(F.array(*(F.when(_departs(x), F.lit(x)) for x in MEASURES)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.size(outside) == 0)).alias("kept"),
                         F.array_join(outside, ",").alias("outside"), "script", "n_tokens", *MEASURES)
