"""Text operators against brute force on small made-up rows."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ratingscope.llm import language_model, license_scan, personal_data, quality, shingle_join
from ratingscope.llm.components import connected_components

SCHEMA = "doc_id long, text string, node string, score string"


def _docs(spark, texts):
    return spark.createDataFrame([(k, x, "clash", None) for k, x in enumerate(texts)], SCHEMA)


def _words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(bytes(range(65)) + bytes(range(97, 123))
                                                                          + bytes(range(91, 256))))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 160)] + [(5, 5), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{k: 10 for k in range(11, 41)}, **{k: 100 for k in range(101, 160)}}


def test_similar_documents_equal_all_pairs(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "One", "one", "one two", "one  TWO", "one three"]
    for length in (12, 60, 150):
        for _ in range(4):
            base = [f"w{rng.randint(0, 400)}" for _ in range(length)]
            texts.append(" ".join(base))
            for _ in range(8):
                copy = list(base)
                for _ in range(rng.randint(0, 3)):
                    copy[rng.randrange(length)] = f"x{rng.randint(0, 99)}"
                texts.append(" ".join(copy[rng.randint(0, 2):]))
    sets = []
    for text in texts:
        w = _words(text)
        sets.append({tuple(w[k:k + 3]) for k in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set())
    first = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    first[a] = first[b] = min(first[a], first[b])
    found = {r[0]: (r[1], r[2]) for r in shingle_join.link_documents(_docs(spark, texts)).collect()}
    assert found == {k: (len(sets[k]), first[k]) for k in range(len(texts))}
    assert len(set(first)) < len(texts) - 20


def test_licence_phrases_and_notices(spark):
    notice = license_scan.NOTICES[3][1]
    texts = [None, "", "MIT License, mit-license; CC BY", "Apache  license\n" * 3, "gnu general public", "x " + notice,
             "Licensed under the Apache License, Version 2.0.", "y" * 100_000]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(_docs(spark, texts)).collect()}
    assert [rows[k].n_base for k in range(8)] == [0, 0, 3, 3, 0, 0, 1, 0]
    assert (rows[2].first_word, rows[2].last_word, rows[2].base_labels) == (0, 4, "cc-by,mit")
    assert rows[5].labels == "mit-notice" and rows[5].base_labels == ""
    assert rows[6].labels == "apache,apache-2.0"
    assert rows[0].first_word is None and rows[0].score == 0 and 0 < rows[5].score < 1


def test_notices_survive_added_missing_and_changed_words():
    notices = {label: text for label, text, _ in license_scan.NOTICES}
    index = license_scan.RareWordIndex(10, {})
    labels = lambda text: [index.templates[n].label for n, _, _ in index.find(license_scan.license_words(text))
                           if not index.templates[n].phrase]
    for label, text in notices.items():
        assert labels(f"some words before {text} and after") == [label]
        assert labels(f"{text} then {text}") == [label, label]
    mit = notices["mit-notice"]
    assert labels(mit.replace("any person", "any natural person")) == ["mit-notice"]
    assert labels(mit.replace("free of charge ", "")) == ["mit-notice"]
    assert labels(mit.replace("obtaining", "getting").replace("associated", "related")) == ["mit-notice"]
    assert labels(mit.replace("hereby", "not")) == labels(" ".join(sorted(mit.split()))) == []


def test_phrases_equal_brute_force():
    rng = random.Random(8)
    pool = "gnu general public license apache mit cc by the".split()
    index = license_scan.RareWordIndex(5, {b"license": 4, b"the": 5})
    for _ in range(200):
        words = rng.choices(pool, k=rng.randint(0, 60)) + rng.choice(list(license_scan.PHRASES)).split()
        expected = [(label, k) for phrase, label in license_scan.PHRASES.items() for k in range(len(words))
                    if words[k:k + len(phrase.split())] == phrase.split()]
        found = [(index.templates[n].label, at) for n, at, _ in index.find([w.encode() for w in words])]
        assert sorted(found) == sorted(expected)


def test_personal_data_is_found_and_taken_out(spark):
    # All addresses and numbers here are made up for the test.
    texts = [None, "", "mail a.b@c.example.com, 10.0.0.255 or 10.0.0.256", "card 4111 1111 1111 1111 or 4111111111111112",
             "call +1 (212) 555-0100.", "@@ a@b c@d.e@f.g", "1" * 50_000 + "a" * 50_000]
    rows = {r.doc_id: r for r in personal_data.span_report(
        personal_data.scan_personal_data(_docs(spark, texts))).collect()}
    assert rows[2].spans == "email:5:22,ip:24:34" and rows[3].spans == "card:5:24"
    assert rows[4].spans == "phone:5:22" and rows[5].n_email == 1 and rows[6].spans == rows[0].spans == ""
    clean = {r.doc_id: r.text for r in personal_data.sanitise(_docs(spark, texts)).collect()}
    assert clean[0] is None and clean[2] == "mail [EMAIL], [IP] or 10.0.0.256" and clean[4] == "call [PHONE]."


def test_addresses_with_endless_parts():
    zeros = "0" * 5000
    assert personal_data.find_personal_data(f"1.2.{zeros}.4") == [(0, 1, 5006)]
    assert personal_data.find_personal_data(f"1.2.9{zeros}.4") == []


def test_terms_that_only_stand_beside_an_entity_disclose_it(spark):
    # The name and the address are made up for the test.
    texts = [f"filler{k} the zorbla the x{k}@q.example the word{k}" if k % 2 else f"the same old{k} words" for k in range(40)]
    texts += [f"so{k} the quimby wrote the qq@q.example more{k}" for k in range(6)]
    clean = [r.text for r in personal_data.sanitise(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert clean[40] == "so0 the   the [EMAIL] more0"
    assert clean[1] == "filler1 the zorbla the [EMAIL] the word1"


def test_disclosing_terms_go_wherever_they_stand_in_the_text(spark):
    # The names and the address are made up for the test.
    gap = "the old the same the old the same"
    texts = [f"{gap} words{k}" for k in range(40)]
    texts += [f"so{k} Quimby {gap} qq@q.example {gap} more{k} quimby" for k in range(6)]
    clean = [r.text for r in personal_data.sanitise(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert clean[40] == f"so0  {gap} [EMAIL] {gap} more0 " and clean[:40] == texts[:40]


def test_marks_beside_a_disclosing_name_do_not_hide_it(spark):
    # The name and the address are made up for the test.
    marks = [",", ".", ";", "!", "?", ":", ")"]
    texts = [f"the same old{k}, the same words." for k in range(40)]
    texts += [f"so{k} (“Quimby{x} wrote - the qq@q.example more{k}" for k, x in enumerate(marks)]
    clean = [r.text for r in personal_data.sanitise(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert clean[:40] == texts[:40] and not any("Quimby" in x for x in clean)
    assert clean[40].startswith("so0 (“, ")


def test_model_counts_and_probabilities(spark):
    rng = random.Random(4)
    texts = [None, "", "Alpha beta"] + [" ".join(["alpha beta", "gamma delta"][rng.random() < 0.5] for _ in range(20))
                                        for _ in range(80)]
    docs = _docs(spark, texts).selectExpr("doc_id", "text", "doc_id % 4 != 1 as training", "score")
    rows = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    tokens = [[*_words(x), None] for x in texts]
    counts = Counter(x for k, some in enumerate(tokens) if k % 4 != 1 for x in some)
    total, distinct = sum(counts.values()), len(counts)
    for k, some in enumerate(tokens):
        base = sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (distinct + 1))) for x in some)
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (
            len(some), sum(x in counts for x in some), total)
        assert rows[k].base_score == pytest.approx(base)
    aside = [k for k in range(5, 80, 4)]
    assert sum(rows[k].score for k in aside) > 0.7 * sum(rows[k].base_score for k in aside)


def test_quality_is_learned_from_text_alone(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice(["an", "be", "co", "du", "er"]) for _ in range(3))
    texts = [" ".join(word() + ("***" if k % 3 == 0 else "") for _ in range(60)) for k in range(600)] + [None, ""]
    docs = _docs(spark, texts)
    labelled = docs.where("doc_id < 400").selectExpr("doc_id as key", "text", "cast(doc_id % 3 != 0 as int) as quality")
    rows = quality.score_quality(docs, labelled.union(labelled.limit(9))).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 3 != 0) for r in rows if 400 <= r.doc_id < 600]
    assert sum(right) > 0.95 * len(right) and all(0 <= r.score <= 1 for r in rows)
    assert quality.score_quality(docs, labelled.limit(0)).where("score != 0.5").count() == 0


def test_network_learns_from_features_far_from_zero():
    rng = np.random.default_rng(8)
    y = rng.random(14000) < 0.87
    x = 0.8 + rng.normal(0, 0.004, (len(y), 97)) + np.where(y[:, None], 0.004, -0.004) * (np.arange(97) < 9)
    network = quality.fit(x, y.astype(int), np.arange(len(y)) % 5 == 0)
    assert ((network.probability(x) >= 0.5) == y)[::5].mean() > 0.97


def test_training_rows_are_chosen_by_key_alone(spark, monkeypatch):
    monkeypatch.setattr(quality, "MAX_TRAINING_ROWS", 50)
    rows = spark.range(5000).selectExpr("id as key", "string(id) as text", "int(id % 4) as quality")
    found = quality.training_rows(rows.union(rows))
    keys = [r.key for r in found.collect()]
    assert len(keys) == len(set(keys)) == 50 and all(k % 4 < 2 for k in keys)
    assert {r.key for r in quality.training_rows(rows).collect()} == set(keys)


def test_empty_tables(spark):
    none = _docs(spark, ["x"]).limit(0)
    assert shingle_join.link_documents(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    assert personal_data.sanitise(none).count() == 0
    assert language_model.score_texts(none.selectExpr("doc_id", "text", "true as training")).count() == 0


def test_sketches_never_overstate_the_difference():
    rng = np.random.default_rng(5)
    pool = np.unique(rng.integers(0, 1 << 48, 6000).astype(np.uint64))
    for n, m, shared in [(1, 1, 0), (1, 1, 1), (70, 64, 60), (900, 950, 890), (900, 3000, 0), (2500, 2500, 2499)]:
        x, y = pool[:n], np.concatenate([pool[:shared], pool[n:n + m - shared]])
        apart = shingle_join.least_difference(shingle_join.parity_sketch(x), shingle_join.parity_sketch(y))
        assert apart <= n + m - 2 * shared
        assert shared or n < 2 or apart > min(n, m) / 8  # unlike sets are told apart


def test_counts_and_keys_of_a_block_are_stored_small():
    counts, keys = np.arange(1, 50_001) % 7, np.arange(50_000, dtype=np.uint64) * np.uint64(1 << 30)
    small, sorted_keys = language_model._planes(counts), language_model._keys(keys)
    assert len(small) < 2 * len(counts) and len(sorted_keys) < len(keys)
    assert language_model._whole(small).tolist() == counts.tolist()
    assert language_model._unpacked(sorted_keys).tolist() == keys.tolist()
    assert len(language_model._whole(language_model._planes(counts[:0]))) == 0
