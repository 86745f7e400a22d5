"""Pack token pieces into fixed-length training sequences: best fit, then swap-based search.

Texts are encoded and only those longer than a sequence are cut.  Pieces are dealt at random to
packs of about ``PACK_PIECES``; each pack is filled by best fit, and a local search then exchanges
pieces between underfull sequences so that some run empty.  Each pack leaves
at most a few open sequences, whatever the size of the corpus.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.chunk_encoder import file_encoder
from ratingscope.llm.common import map_rows, stored, texts_of

SEQUENCE_TOKENS = 2048
PACK_PIECES = 20_000


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, room: int = SEQUENCE_TOKENS
               ) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and the checksum of its ids.

    A null text counts as empty and gives one piece that holds only ``end_id``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            out = defaultdict(list)
            texts = file_encoder(tokenizer, False).encode(texts_of(batch))
            for doc, ids in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                ids += end
                for k in range(0, len(ids), 4 * room):
                    piece = ids[k:k + 4 * room]
                    for name, x in (("doc_id", doc), ("piece", k // (4 * room)), ("start", k // 4),
                                    ("length", len(piece) // 4), ("ids_crc32", zlib.crc32(piece))):
                        out[name].append(x)
            if out:
                yield out

    return map_rows(docs, ["doc_id", "text"], cut,
                    "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, room: int, order: np.ndarray | None = None) -> list[list[int]]:
    """Indexes of the pieces of each bin: longest first or in ``order``, each into the fullest bin it fits."""
    bins: list[list[int]] = []
    open_bins: list[list[int]] = [[] for _ in range(room + 1)]  # by free space
    free_sizes = 0  # a bit for each free space that some bin has
    for k in (np.argsort(-lengths, kind="stable") if order is None else order).tolist():
        need = int(lengths[k])
        fits = free_sizes >> need
        if fits:
            free = need + (fits & -fits).bit_length() - 1
            at = open_bins[free].pop()
            if not open_bins[free]:
                free_sizes &= ~(1 << free)
        else:
            free, at = room, len(bins)
            bins.append([])
        bins[at].append(k)
        open_bins[free - need].append(at)
        free_sizes |= 1 << (free - need)
    return bins


def _offers(own: list[int], size: np.ndarray) -> tuple[dict, dict]:
    """One or two pieces of a bin for each total length that they can have."""
    some: dict[int, list[int]] = defaultdict(list)
    for x in own:
        if len(some[int(size[x])]) < 2:
            some[int(size[x])].append(x)
    flat = [x for same in some.values() for x in same]
    pairs = {int(size[x] + size[y]): (x, y) for i, x in enumerate(flat) for y in flat[i + 1:]}
    return {n: (same[0],) for n, same in some.items()}, pairs


def improve(bins: list[list[int]], lengths: np.ndarray, room: int) -> list[list[int]]:
    """Exchange pieces between underfull bins until no change raises the squared fill.

    A bin moves one of its pieces to another bin, or gives one or two of them for one of the other's;
    the change that raises the sum of squared fills most is made.  Every underfull bin gets its turn as the
    giver, the emptiest first, and they go round again while anything changes.  Bins that run empty are dropped.
    """
    size = np.asarray(lengths, np.int64)
    members = [list(x) for x in bins]
    fill = np.array([size[x].sum() for x in bins], np.int64)
    where = np.zeros(len(size), np.int64)
    for number, some in enumerate(bins):
        where[some] = number
    fewest = -(-int(fill.sum()) // room)  # even perfect filling needs as many
    used, changed = len(bins), True
    while changed and used > fewest:
        changed = False
        open_pieces = np.flatnonzero(fill[where] < room)
        sizes = size[open_pieces]
        for giver in np.argsort(fill, kind="stable").tolist():
            while used > fewest and 0 < fill[giver] < room:
                own = members[giver]
                singles, pairs = _offers(own, size)
                free = np.where(fill > 0, room - fill, -1)
                free[giver] = -1
                ahead = fill - fill[giver]
                best, change = 0, None
                for total, given in singles.items():
                    rise = np.where(total <= free, total * (ahead + total), 0)
                    taker = int(rise.argmax())
                    if rise[taker] > best:
                        best, change = rise[taker], (given, None, taker)
                holder = where[open_pieces]
                free, ahead = free[holder], ahead[holder]
                for total, given in (pairs | singles).items():
                    gain = total - sizes
                    rise = np.where((gain > 0) & (gain <= free), gain * (ahead + gain), 0)
                    at = int(rise.argmax())
                    if rise[at] > best:
                        best, change = rise[at], (given, int(open_pieces[at]), int(holder[at]))
                if change is None:
                    break
                changed = True
                given, back, taker = change
                moves = [(x, giver, taker) for x in given] + ([] if back is None else [(back, taker, giver)])
                for x, source, target in moves:
                    members[source].remove(x)
                    members[target].append(x)
                    where[x] = target
                    fill[source] -= size[x]
                    fill[target] += size[x]
                used -= not own
    return [x for x in members if x]


def fill_bins(lengths: np.ndarray, room: int) -> list[list[int]]:
    """Few bins for all pieces: the better local search of two best-fit packings.

    Longest first is nearly perfect on mixed lengths.  Where many pieces are alike it leaves pairs that the search
    cannot part, and pieces taken in a shuffled order end in fewer bins.
    """
    found = improve(best_fit(lengths, room), lengths, room)
    if len(found) * room - int(lengths.sum()) >= room:
        shuffled = np.random.default_rng(0).permutation(len(lengths))
        found = min(found, improve(best_fit(lengths, room, shuffled), lengths, room), key=len)
    return found


def pack(pieces: DataFrame, room: int = SEQUENCE_TOKENS, pack_pieces: int = PACK_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the sequence that holds a piece and its place there.

    ``pieces`` must be a stored table, as it is counted first.  Rows with equal ids are each
    placed.  Pieces longer than ``room`` are an error of the caller; an empty table packs to none.
    """
    packs = -(-pieces.count() // pack_pieces) or 1
    keys = pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(packs)))

    def one(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], ignore_index=True)
        lengths = group["length"].to_numpy()
        sequence, offset = np.zeros(len(group), np.int64), np.zeros(len(group), np.int64)
        for number, members in enumerate(fill_bins(lengths, room)):
            sequence[members] = number
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        group["sequence_id"] = group["pack"] * (1 << 32) + sequence
        group["offset"] = offset
        return group.drop(columns="pack")

    schema = pieces.schema.simpleString()[7:-1] + ",sequence_id:bigint,offset:bigint"
    return keys.groupBy("pack").applyInPandas(one, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, room: int = SEQUENCE_TOKENS
                   ) -> DataFrame:
    """Encode, cut and pack whole documents; see :func:`cut_pieces` and :func:`pack`."""
    return pack(stored(cut_pieces(docs, tokenizer, end_id, room), "pieces"), room)
