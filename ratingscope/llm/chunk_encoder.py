"""Encode whole texts with a public tokenizer, running it once for each distinct chunk.

Running text repeats its words, so a text is cut where the tokenizer's own split rule always cuts
too.  The tokenizer then sees each distinct chunk once, and a text's ids are the joined ids of its
chunks: the same ids as for the whole text, several times faster.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import batched

import regex

#: Distinct chunks kept by one Python worker; the cache starts anew beyond that.
CACHE_CHUNKS = 1_000_000

_OTHER_BLANKS = [chr(x) for x in range(0x3001) if chr(x).isspace() and x != 32]
_CUT = re.compile(r"(?<=\S) (?=\S)")
#: A piece ends with a letter that neither a letter nor a combining mark follows.
_PIECES = regex.compile(r"(?s).*?\p{L}(?![\p{L}\p{M}])|.+\Z")
_MARKS = ".,;:!?"
#: Words given to the tokenizer as one text, and the digit that parts them there.
WORDS_JOINED, _BETWEEN = 1000, "7"


def cut_before_spaces(text: str) -> list:
    """Chunks that start with their space, cut only at single spaces between other characters.

    Byte-level split patterns attach one space to the word that follows it, so they always cut here.
    The space is left out of the list; the first chunk, which has none, is a tuple instead.
    """
    # At a space beside other white space a split rule may not cut.
    uneven = text[:1] == " " or text[-1:] == " " or any(
        c in text and (c + " " in text or " " + c in text) for c in _OTHER_BLANKS) or "  " in text
    parts = _CUT.split(text) if uneven else text.split(" ")
    parts[0] = (parts[0],)
    return parts


def _written(chunk: str | tuple[str]) -> str:
    return chunk[0] if isinstance(chunk, tuple) else " " + chunk


def _pieces(chunk: str) -> list[str]:
    """A chunk cut after each run of letters; a plain word with its marks needs no search for them."""
    word = chunk.rstrip(_MARKS)
    if word[word[:1] == " ":].isalpha():
        return [word, chunk[len(word):]] if len(word) < len(chunk) else [chunk]
    return _PIECES.findall(chunk)


def cut_out_blanks(text: str) -> list[str]:
    """Chunks between spaces and line feeds, for tokenizers that drop white space."""
    return text.replace("\n", " ").split(" ")


class ChunkEncoder:
    """Ids of whole texts from a tokenizer that is asked once for each distinct piece of a chunk.

    Chunks that are not known yet are cut once more, after each run of letters, since the same word
    comes with many kinds of punctuation.  ``encode_pieces`` turns a list of pieces into a list of
    little-endian 32-bit id buffers.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]],
                 cut: Callable[[str], list], limit: int = CACHE_CHUNKS):
        self.encode_pieces, self.cut, self.limit = encode_pieces, cut, limit
        self.chunks: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        cut = [self.cut(x) for x in texts]
        if len(self.chunks) > self.limit:
            self.chunks = {}
        if len(self.pieces) > self.limit:
            self.pieces = {}
        written = _written if self.cut is cut_before_spaces else str
        new = {x: _pieces(written(x)) for x in set().union(*cut).difference(self.chunks)}
        unknown = list(set().union(*new.values()).difference(self.pieces))
        self.pieces.update(zip(unknown, self.encode_pieces(unknown), strict=True))
        piece = self.pieces.__getitem__
        self.chunks.update((x, piece(y[0]) if len(y) == 1 else b"".join(map(piece, y))) for x, y in new.items())
        return [b"".join(map(self.chunks.__getitem__, x)) for x in cut]


@lru_cache(maxsize=2)
def file_encoder(path: str, keeps_blanks: bool) -> ChunkEncoder:
    """The encoder of a tokenizers file, kept by a Python worker for all its tasks."""
    return ChunkEncoder(tokenizer_pieces(path), cut_before_spaces if keeps_blanks else cut_out_blanks)


def tokenizer_pieces(path: str) -> Callable[[list[str]], list[bytes]]:
    """Encode pieces with a tokenizers file; special tokens' strings count as ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import numpy as np
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    between = tokenizer.encode(_BETWEEN, add_special_tokens=False).ids

    def encode(pieces: list[str]) -> list[bytes]:
        # Split rules part letters from digits, so words joined by a digit keep their own ids.
        words = [k for k, x in enumerate(pieces) if x[x[:1] == " ":].isalpha()] if len(between) == 1 else []
        out = [b""] * len(pieces)
        for some in batched(words, WORDS_JOINED):
            joined = _BETWEEN.join([pieces[k] for k in some])
            (found,) = tokenizer.encode_batch_fast([joined], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            ends = np.flatnonzero(ids == between[0])
            data, start = ids.tobytes(), 0
            for k, end in zip(some, (4 * np.append(ends, len(ids))).tolist(), strict=True):
                out[k] = data[start:end]
                start = end + 4
        others = sorted(set(range(len(pieces))).difference(words))
        for k, x in zip(others, tokenizer.encode_batch_fast([pieces[k] for k in others], add_special_tokens=False)):
            out[k] = np.array(x.ids, "<u4").tobytes()
        return out

    return encode
