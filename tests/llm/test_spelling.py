"""Spelling variants against all pairs of words."""

import random
import re
from collections import Counter

import numpy as np

from ratingscope.llm import spelling


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _expected(texts, least_length=5, least_count=3):
    low = lambda x: re.sub("[A-Z]", lambda m: m.group().lower(), x or "")
    counts = Counter(w for x in texts for w in re.findall("[a-zÀ-ÿ]+", low(x)))
    counts = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: [x for x in counts if _near(w, x)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return rows


def _found(spark, texts):
    docs = spark.createDataFrame([(x, "clash", 1) for x in texts], "text string, word string, n long")
    rows = [tuple(x) for x in spelling.group_variants(docs).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def _texts():
    rng = random.Random(4)
    letters = "abé×Éÿz"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(3, 7))) for _ in range(60)]
    for word in list(words):
        for _ in range(6):
            at = rng.randrange(len(word))
            words.append(word[:at] + rng.choice(["", rng.choice(letters), rng.choice(letters) + word[at]]) + word[at + 1:])
    # A chain of forms, each twice as frequent as the one before, and very long words.
    chain = [("abcde" + "fghijklm"[:k], 3 * 2 ** k) for k in range(8)]
    long = "xy" * 3000
    texts = [" ".join(rng.choices(words, k=400)).title() for _ in range(20)]
    return texts + [" ".join([w] * n) for w, n in chain] + [f"{long} {long[1:]}, {long}z"] * 4 + [None, "", "漢字 12-34", "a"]


def test_variants_equal_all_pairs(spark):
    texts = _texts()
    expected = _expected(texts)
    assert _found(spark, texts) == expected
    assert max(n for *_, n, _ in expected) > 3 and any(form != root and form for _, form, root, *_ in expected)


def test_full_filters_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FILTER_BYTES", 64)
    texts = _texts()[:12]
    assert _found(spark, texts) == _expected(texts)


def test_no_words(spark):
    assert _found(spark, []) == set() == _found(spark, [None, "two words", "a b c"])


def test_filters_hold_few_false_words(spark):
    rng = np.random.default_rng(1)
    words = ["".join(map(chr, x)) for x in rng.integers(97, 123, (4000, 9))]
    rows = spark.createDataFrame([(x,) for x in words[:2000]], "word string")
    filters, blocks = spelling.build_filters(rows)
    hashes = spelling._parts(spelling._codes(words))[0].sum(1, dtype=np.uint64)
    block, bits = filters.places(hashes, 9)
    known = blocks[block] & bits == bits
    assert known[:2000].all() and known[2000:].mean() < 0.01
