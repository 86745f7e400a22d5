"""Token operators against the public libraries and exact round trips."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from ratingscope.llm import byte_bpe, packing, repair, token_files
from ratingscope.llm.chunk_encoder import (ChunkEncoder, cut_before_spaces, cut_out_blanks, file_encoder,
                                           tokenizer_pieces)
from ratingscope.llm.queries import tokenizer_file
from ratingscope.session import scratch_path

TEXTS = ["", " ", "One two  three.\n\nFour", " a\tb\x1cc \x85d ", "it's we'll 'she", "é ́x İ Σς", "漢字 かな 😀😀",
         "<|endoftext|> x", "1234 56,7***", "\x00\x1f y", "word " * 3000, "x" * 5000]
SCHEMA = "doc_id long, text string, start string"
ROWS = [(k * 3, x, "clash") for k, x in enumerate(TEXTS)] + [(100, None, None), (100, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.mark.parametrize("name, blanks", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_chunked_ids_equal_whole_text_ids(name, blanks):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(tokenizer_file(name))
    whole.encode_special_tokens = True
    found = file_encoder(tokenizer_file(name), blanks).encode(TEXTS)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [
        whole.encode(x, add_special_tokens=False).ids for x in TEXTS]


@pytest.mark.parametrize("name, blanks", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_new_words_reach_the_tokenizer_in_few_texts(monkeypatch, name, blanks):
    import tokenizers
    given = []

    class Counting:
        def __init__(self, real):
            self.real, self.encode = real, real.encode

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return self.real.encode_batch_fast(texts, **options)

        @staticmethod
        def from_file(path):
            return Counting(real.from_file(path))

    real = tokenizers.Tokenizer
    monkeypatch.setattr(tokenizers, "Tokenizer", Counting)
    encoder = ChunkEncoder(tokenizer_pieces(tokenizer_file(name)), cut_before_spaces if blanks else cut_out_blanks)
    rng = random.Random(4)  # made-up words, some with digits or marks
    word = lambda: "".join(rng.choice(["an", "Be", "é", "Σ", "ö", "st", "漢"]) for _ in range(rng.randint(3, 8)))
    text = " ".join(word() + rng.choice(["", "", ".", ","]) for _ in range(4000)) + " a7b 7 77 'S x\u03017"
    whole = real.from_file(tokenizer_file(name))
    whole.encode_special_tokens = True
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert len(given) < 30


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(1)
    for ids in (np.tile([5, 6, 7, 5, 6], 400), np.full(999, 3), rng.integers(0, 10, 5000), np.array([], int)):
        symbols, grammar = repair.compress(ids.astype("<u4"), 50257)
        assert grammar.expand(symbols).tolist() == ids.tolist()
        if len(ids):
            assert len(symbols) < len(ids)
            assert grammar.slice(symbols, 17, 391).tolist() == ids[17:391].tolist()


def test_pairs_are_replaced_until_none_is_frequent():
    rng = np.random.default_rng(2)
    passage = rng.integers(0, 50_000, 100)
    ids = np.concatenate([x for _ in range(200) for x in (passage, rng.integers(0, 60, rng.integers(1, 90)))])
    for vocabulary in (50_257, (1 << 16) - 300, (1 << 16) - 1):  # ample, few and a single symbol for rules
        symbols, grammar = repair.compress(ids, vocabulary)
        assert grammar.expand(symbols).tolist() == ids.tolist()
        assert vocabulary + len(grammar.pairs) <= 1 << 16
        counts = np.unique(np.stack([symbols[:-1], symbols[1:]]), axis=1, return_counts=True)[1]
        assert counts.max() < 16 or vocabulary + len(grammar.pairs) == 1 << 16
        if vocabulary == 50_257:
            assert grammar.lengths().max() >= 100


def test_token_files_return_what_was_written(spark, docs):
    from tokenizers import Tokenizer
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), 50257, 2)
    found = sorted(map(tuple, token_files.read_token_files(spark, path).collect()), key=lambda r: r[1])
    whole, start = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), 0
    whole.encode_special_tokens = True
    for row, (doc, text, _) in zip(found, sorted(ROWS, key=lambda r: r[0]), strict=True):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert row == (doc, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packing_fills_sequences_without_gaps(spark, docs):
    rows = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 0).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) == -(-sum(r.length for r in rows) // 2048)


def test_search_empties_bins_that_best_fit_leaves():
    lengths = np.array([6, 4, 4, 3, 3, 2, 2, 2, 2, 2])  # 30 tokens: three bins of ten
    bins = packing.improve([[0, 1], [2, 3], [4, 5, 6], [7, 8, 9]], lengths, 10)
    assert len(bins) == 3 and sorted(sum(bins, [])) == list(range(10))
    assert max(sum(lengths[x]) for x in bins) <= 10


def test_bins_of_many_lengths():
    rng = np.random.default_rng(3)
    cases = [rng.integers(500, 1001, 4000), rng.integers(1, 5, 3000), np.full(300, 700), np.zeros(0, int),
             np.minimum(rng.lognormal(5.5, 1, 3000).astype(int) + 1, 2048)]
    for lengths in cases:
        bins = packing.fill_bins(lengths, 2048)
        assert sorted(sum(bins, [])) == list(range(len(lengths)))
        assert max((lengths[x].sum() for x in bins), default=0) <= 2048
    # Triples of short pieces and pairs of long ones need 39 % as many bins as there are pieces.
    assert len(packing.fill_bins(cases[0], 2048)) <= 0.3898 * 4000
    assert len(packing.fill_bins(cases[-1], 2048)) <= -(-cases[-1].sum() // 2048) + 1


def test_transducer_equals_merging_and_the_public_library(spark, docs):
    import tiktoken
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    own = byte_bpe.Transducer(ranks)
    rng = random.Random(3)
    for _ in range(300):
        data = bytes(rng.choice(b"thenorisa \xc3\xa9\xe6\xbc") for _ in range(rng.randint(1, 30)))
        assert own.encode(data) == ([ranks[data]] if data in ranks else own.merge(data))
    library = tiktoken.Encoding("own", mergeable_ranks=ranks, special_tokens={}, pat_str=r"""'s|'t|'re|'ve|'m|"""
                                r"""'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
    found = {r[0]: tuple(r[1:]) for r in byte_bpe.encode_and_decode(docs, path).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for doc, text, _ in ROWS:
        ids = library.encode_ordinary(text or "")
        assert found[doc] == (len(ids), digest(",".join(map(str, ids))), digest(text or "")), text


def test_transducer_knows_most_steps_of_new_words_and_emits_early():
    own = byte_bpe.Transducer(byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    rng = random.Random(5)
    parts = ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "at", "en", "es", "of", "or", "nt"]
    words = ["".join(rng.choices(parts, k=8)).encode() for _ in range(6000)]
    for word in words[:3000]:
        assert len(own.encode(word)) > 1
    known = len(own.steps)
    for word in words[3000:]:
        own.encode(word)
    assert len(own.steps) - known < 0.01 * sum(map(len, words[3000:]))

    read = []
    data = b"".join(words)[:20_000]
    first = next(own.stream(read.append(x) or x for x in data))
    assert len(read) < 1100 and first == own.encode(data)[0]
    assert list(own.stream(data[:3000])) == own.merge(data[:3000])


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(none, path, tokenizer_file("byte_bpe_50k.json"), 50257, 2)
    assert token_files.read_token_files(spark, path).count() == 0
    assert packing.pack_documents(none, tokenizer_file("word_bpe_49k.json"), 0).count() == 0
    assert byte_bpe.encode_and_decode(none, tokenizer_file("byte_bpe_multi_50k.tiktoken")).count() == 0
