"""Byte-level BPE as a transducer: read bytes, emit a token once no continuation can change it.

Greedy merging has a useful property: a sequence of tokens is the encoding of its bytes exactly if
each neighbouring pair is.  So a prefix's last token is fixed by the encoding of the shorter prefix
before it.  The transducer's state is the longest end of the bytes read that some token begins with; it knows
the tokens that may end there, and one of them fits.  What all positions that a token may still start from agree
on is emitted, so the lookahead is bounded by the longest token and ``HELD_BYTES``.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import regex
from pyspark.sql import DataFrame

from ratingscope.llm.chunk_encoder import ChunkEncoder, cut_before_spaces
from ratingscope.llm.common import map_rows, texts_of

_SPACE = r"\t-\r \x85\xa0  -     　"
#: The split rule of the vocabulary; white space is spelled out, as libraries differ on it.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + _SPACE + r"\p{L}\p{N}]+"
    r"|[" + _SPACE + r"]+(?![^" + _SPACE + r"])|[" + _SPACE + r"]+")
#: Bytes held between two emissions.
HELD_BYTES = 1024
#: Transitions, and pairs of tokens known to fit or not, that are kept before they are found anew.
MAX_KNOWN = 500_000
_START = -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


class Transducer:
    """Encodes byte strings by merge ranks; ``ranks`` must hold every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, ...]] = {}
        #: What a token may begin with; tokens themselves are among it.
        self.beginnings = {token[:k] for token in ranks for k in range(1, len(token))}
        self._forget()

    def _forget(self) -> None:
        self.fitting: dict[tuple[int, int], bool] = {}
        self.steps: dict[int, int] = {}
        # For each state: the bytes it stands for, and the tokens that end them with their lengths.
        self.states, self.ends, self.numbers = [b""], [()], {b"": 0}

    def merge(self, data: bytes, below: int | None = None) -> list[int]:
        """The definition: merge the neighbours of lowest rank, leftmost first, while any merge.

        ``below`` leaves out merges of that rank and above.
        """
        below = len(self.ranks) if below is None else below
        parts = [data[k:k + 1] for k in range(len(data))]
        while len(parts) > 1:
            rank, k = min((self.ranks.get(a + b, len(self.ranks)), k)
                          for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return [self.ranks[x] for x in parts]

    def _halves(self, token: int) -> tuple[int, ...]:
        """The two tokens whose merge makes ``token``; one for a byte, more if no merge makes it."""
        if (known := self.halves.get(token)) is None:
            known = self.halves[token] = tuple(self.merge(self.tokens[token], token))
        return known

    def _fits(self, last: int, token: int) -> bool:
        """Whether ``token`` can follow ``last`` in an encoding.

        It can unless some merge crosses their border.  Undoing the latest merge on either side, step by
        step, shows every two parts that ever met there; they merge if no other merge takes one of them first.
        """
        key = (last, token)
        if (known := self.fitting.get(key)) is None:
            known = self.fitting[key] = len(self._halves(token)) < 3 and (
                last == _START or not self._border_merges(last, token))
        return known

    def _border_merges(self, left: int, right: int) -> bool:
        left_taken = right_taken = never = len(self.ranks)
        while True:
            rank = self.ranks.get(self.tokens[left] + self.tokens[right], never)
            if rank < left_taken and rank <= right_taken and rank < never:
                return True
            a, b = self._halves(left), self._halves(right)
            if len(a) == len(b) == 1:
                return False
            if len(b) == 1 or len(a) > 1 and left > right:
                left_taken, left = left, a[-1]
            else:
                right_taken, right = right, b[0]

    def _step(self, state: int, byte: int) -> int:
        """Build one transition."""
        read = self.states[state] + bytes((byte,))
        while read not in self.ranks and read not in self.beginnings:
            read = read[1:]
        if read not in self.numbers:
            self.numbers[read] = len(self.states)
            self.states.append(read)
            self.ends.append(tuple((self.ranks[read[k:]], len(read) - k)
                                   for k in range(len(read)) if read[k:] in self.ranks))
        self.steps[state << 8 | byte] = self.numbers[read]
        return self.numbers[read]

    def stream(self, data: Iterable[int]) -> Iterator[int]:
        """Emit the tokens of a stream of bytes once they are certain."""
        steps, ends, fitting = self.steps, self.ends, self.fitting
        # For each position held: the last token up to there, and its length.
        last, sizes, at, state = [_START], [0], 0, 0
        for byte in data:
            at += 1
            if (after := steps.get(state << 8 | byte)) is None:
                after = self._step(state, byte)
            state = after
            for token, size in ends[state]:
                before = last[at - size]
                if (fits := fitting.get((before, token))) is None:
                    fits = self._fits(before, token)
                if fits:
                    break
            last.append(token)
            sizes.append(size)
            if at > HELD_BYTES:
                read = self.states[state]
                agreed = {at} | {at - len(read) + k for k in range(len(read)) if read[k:] in self.beginnings}
                while len(agreed) > 1:
                    latest = max(agreed)
                    agreed.remove(latest)
                    agreed.add(latest - sizes[latest])
                done = agreed.pop()
                yield from self._path(last, sizes, done)
                last, sizes, at = last[done:], sizes[done:], at - done
                sizes[0] = 0
        yield from self._path(last, sizes, at)

    @staticmethod
    def _path(last: list[int], sizes: list[int], end: int) -> list[int]:
        """The tokens from the first position held to ``end``."""
        out = []
        while end:
            out.append(last[end])
            end -= sizes[end]
        return out[::-1]

    def encode(self, data: bytes) -> list[int]:
        """The tokens of one piece; a piece that is itself a token stays whole."""
        if (whole := self.ranks.get(data)) is not None:
            return [whole]
        if len(self.steps) > MAX_KNOWN or len(self.fitting) > MAX_KNOWN:
            self._forget()
        return list(self.stream(data))

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Decode a stream of ids: characters split over tokens are held back until complete."""
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        for some in batched(ids, 4096):
            yield characters.decode(b"".join(map(self.tokens.__getitem__, some)))
        yield characters.decode(b"", final=True)


@lru_cache(maxsize=1)
def _encoder(path: str) -> tuple[Transducer, ChunkEncoder]:
    transducer = Transducer(read_ranks(path))

    def encode(pieces: list[str]) -> list[bytes]:
        return [np.array([y for x in SPLIT.findall(piece) for y in transducer.encode(x.encode())],
                         "<u4").tobytes() for piece in pieces]

    return transducer, ChunkEncoder(encode, cut_before_spaces)


def encode_and_decode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode whole texts, decode the ids again, and return counts and digests of both.

    A null or empty text has no tokens.  Repeated rows each give a row.
    """
    def run(batches: Iterator) -> Iterator[dict]:
        transducer, encoder = _encoder(ranks_file)
        names = {x: str(x) for x in transducer.tokens}
        for batch in batches:
            out = {"doc_id": batch.column("doc_id"), "n_tokens": [], "ids_sha256": [],
                   "decoded_sha256": []}
            for data in encoder.encode(texts_of(batch)):
                ids = np.frombuffer(data, "<u4").tolist()
                out["n_tokens"].append(len(ids))
                written = ",".join(map(names.__getitem__, ids))
                out["ids_sha256"].append(hashlib.sha256(written.encode()).hexdigest())
                decoded = hashlib.sha256()
                for text in transducer.decode(ids):
                    decoded.update(text.encode())
                out["decoded_sha256"].append(decoded.hexdigest())
            yield out

    return map_rows(docs, ["doc_id", "text"], run,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
