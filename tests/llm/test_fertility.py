"""Fertility rules against plain Python and the whole texts' tokens."""

import math
import random
import re
from collections import Counter

import pytest

from ratingscope.llm import fertility
from ratingscope.llm.queries import tokenizer_file

FILES = tokenizer_file("piece_bpe_32k.model"), tokenizer_file("byte_bpe_50k.tiktoken")
TEXTS = [None, "", " \n\t", "one", "a b c d e f g h i", "a b c d e f g h i j", "a b c d e " * 4, "x\n\nx\n x\nx\r\n",
         "*#a| <b>\n" * 3, "\x1c\x85 \xa0", "Ελληνικά και русский русский", "漢字 😀" * 30, "w " * 5000, "y" * 3000]


def _base(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {k + i for k, x in enumerate(windows) if often[x] > 1 for i in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def _docs(spark, texts, lang="en"):
    rows = [(k, x, lang, "clash", 1) for k, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, n_words int")


def test_base_figures(spark):
    rng = random.Random(5)
    texts = TEXTS + [" ".join(rng.choices("abcdefg", k=rng.randint(5, 60))) for _ in range(100)]
    found = {x.doc_id: x for x in fertility.judge_texts(_docs(spark, texts), *FILES).collect()}
    for k, text in enumerate(texts):
        r = found[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == _base(text), text
        assert not (r.kept and r.base_failed)


def test_measures_equal_whole_texts_tokens(spark):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=FILES[0])
    texts = ["The cat sat on the mat, and purred.", "Ein Satz über Größe 😀", "a\nb c"]
    for row, text in zip(fertility.measure_texts(_docs(spark, texts), *FILES).orderBy("doc_id").collect(), texts):
        ids = library.encode(text.replace("\n", " "))
        share = [n / len(ids) for n in Counter(ids).values()]
        assert row.n_tokens == len(ids)
        assert row.chars_per_token == pytest.approx(len("".join(text.split())) / len(ids))
        assert row.byte_share == pytest.approx(sum(map(library.is_byte, ids)) / len(ids))
        assert row.entropy == pytest.approx(-sum(x * math.log2(x) for x in share))


def test_bands_reject_what_departs_from_its_language(spark):
    rng = random.Random(6)
    common = ("the of and to in is that for it was on are with they be at from this have or by one had not but what "
              "all were when we there can an your which their said if do will each about how up out them then she").split()
    plain = [" ".join(rng.choices(common, k=rng.randint(60, 90))) for _ in range(150)]
    # Letters drawn at random, as left by a broken decoder; made up for this test.
    noise = [" ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(30)) for _ in range(10)]
    copies = [plain[0]] * 70
    found = {x.doc_id: x.kept for x in fertility.judge_texts(_docs(spark, plain + copies + noise), *FILES).collect()}
    kept = [found[k] for k in range(len(found))]
    assert all(kept[:220]) and not any(kept[220:])


def test_few_texts_stay_and_empty_tables(spark):
    # No band is known from a single text, nor for a missing language.
    noise = " ".join(f"qx{k}zj" for k in range(40))
    assert [x.kept for x in fertility.judge_texts(_docs(spark, [noise], None), *FILES).collect()] == [True]
    assert fertility.judge_texts(_docs(spark, []), *FILES).count() == 0
