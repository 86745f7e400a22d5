"""Grammar compression of token ids after Re-Pair: frequent pairs become nonterminals.

Each round gives the most frequent neighbouring pairs of a block a new symbol each and replaces them
from left to right, until no pair is frequent or no symbol is left.  Once all frequent pairs are replaced, only
pairs beside a new symbol can become frequent, so later rounds count those alone.  A rule stores its two symbols; its expansion length
lets a reader find and decode any range of ids without expanding the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ratingscope.llm.common import gather

#: Symbols are 16 bits wide on disk, so a vocabulary leaves room for this many rules at most.
SYMBOLS = 1 << 16
#: A round takes at most this share of the symbols left, so that longer passages find some, too; the last few go at once.
ROUND_SHARE, LAST_SYMBOLS = 0.25, 256
_BINS = 1 << 20


@dataclass
class Grammar:
    """Rules of one block: symbol ``first + k`` stands for ``pairs[k]``."""

    first: int
    pairs: np.ndarray

    def lengths(self) -> np.ndarray:
        """How many ids each symbol expands to."""
        size = np.ones(self.first + len(self.pairs), np.int64)
        for k, (a, b) in enumerate(self.pairs.tolist(), self.first):
            size[k] = size[a] + size[b]
        return size

    def expand(self, symbols: np.ndarray, size: np.ndarray | None = None) -> np.ndarray:
        """All ids of a run of symbols."""
        size = self.lengths() if size is None else size
        starts = np.concatenate([[0], np.cumsum(size)[:-1]])
        flat = np.empty(int(size.sum()), np.uint32)
        flat[:self.first] = np.arange(self.first)
        for k, (a, b) in enumerate(self.pairs.tolist(), self.first):
            at, half = starts[k], starts[k] + size[a]
            flat[at:half] = flat[starts[a]:starts[a] + size[a]]
            flat[half:at + size[k]] = flat[starts[b]:starts[b] + size[b]]
        return gather(flat, starts[symbols], size[symbols])

    def slice(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop``, expanding only the symbols that cover them."""
        size = self.lengths()
        ends = np.cumsum(size[symbols])
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        before = int(ends[a - 1]) if a else 0
        return self.expand(symbols[a:b], size)[start - before:stop - before]


def _bins(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 20-bit hash of each pair."""
    return (left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA6B)) >> np.uint32(12)


def _frequent_pairs(keys: np.ndarray, bins: np.ndarray, most: int, least: int) -> tuple[np.ndarray, bool]:
    """Sorted keys of the most frequent pairs, and whether other frequent ones were left out."""
    counts = np.bincount(bins, minlength=_BINS)
    # A pair occurs at most as often as its bin, so bins under the limit hold no frequent pair.
    often = counts[counts >= least]
    limit = int(np.partition(often, -most)[-most]) if len(often) > most else least
    found, n = np.unique(keys[(counts >= limit)[bins]], return_counts=True)
    order = np.lexsort((found, -n))
    order = order[n[order] >= least]
    return np.sort(found[order[:most]]), limit > least or len(order) > most


def _matches(hit: np.ndarray) -> np.ndarray:
    """Positions to replace: in a run of overlapping matches every other one, from the left."""
    at = np.flatnonzero(hit)
    if not len(at):
        return at
    new_run = np.diff(at, prepend=at[0] - 2) != 1
    run_start = at[np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))]
    return at[(at - run_start) % 2 == 0]


def compress(ids: np.ndarray, vocabulary: int, least: int = 16) -> tuple[np.ndarray, Grammar]:
    """Symbols (16 bits each) and rules of a block of ids below ``vocabulary``.

    Pairs that occur fewer than ``least`` times get no rule, as storing it would cost more.
    """
    if vocabulary >= SYMBOLS:
        raise ValueError(f"a vocabulary of {vocabulary} leaves no room for rules")
    symbols, rules, first = ids.astype(np.uint32), [], vocabulary
    at = np.arange(len(symbols) - 1)  # where pairs may be frequent
    while len(at) and first < SYMBOLS:
        left, right = symbols[at], symbols[at + 1]
        keys, bins = left << np.uint32(16) | right, _bins(left, right)
        free = SYMBOLS - first
        pairs, more = _frequent_pairs(keys, bins, max(int(free * ROUND_SHARE), min(free, LAST_SYMBOLS)), least)
        if not len(pairs):
            break
        halves = pairs >> np.uint32(16), pairs & np.uint32(0xFFFF)
        replaced = np.zeros(_BINS, bool)
        replaced[_bins(*halves)] = True
        some = np.flatnonzero(replaced[bins])
        rule = np.minimum(np.searchsorted(pairs, keys[some]), len(pairs) - 1)
        same = pairs[rule] == keys[some]
        hit = np.zeros(len(symbols), np.uint32)
        hit[at[some[same]]] = first + rule[same]
        chosen = _matches(hit > 0)
        symbols[chosen] = hit[chosen]
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        symbols = symbols[keep]
        rules.append(np.stack(halves, 1))
        if more:
            at = np.arange(len(symbols) - 1)
        else:
            new = symbols >= first
            at = np.flatnonzero(new[:-1] | new[1:])
        first += len(pairs)
    pairs = np.concatenate(rules) if rules else np.empty((0, 2))
    return symbols.astype(np.uint16), Grammar(vocabulary, pairs.astype(np.uint16))
