"""Find licence notices with a positional index of the rarest licence words.

Each template is a run of words with its key phrases.  Document frequencies over the whole corpus tell
how rare each licence word is.  For each text and template, the rarest of the template's words that the
text holds are looked up: their postings give the place where the template would start.  Where enough of
them agree, give or take a few words, text and template are aligned, so that added, missing or changed
words do not hide a notice; every key phrase must stand there in full.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.common import map_rows, texts_of

#: Phrases that name a licence on their own, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
           "mit license": "mit"}
#: Opening words of well-known licence notices: label, words, and the phrases that must be there.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", ["apache license version 2 0"]),
    ("gpl-2.0", "this program is free software you can redistribute it and or modify it under the "
     "terms of the gnu general public license as published by the free software foundation either "
     "version 2 of the license", ["gnu general public license", "version 2 of the license"]),
    ("gpl-3.0", "this program is free software you can redistribute it and or modify it under the "
     "terms of the gnu general public license as published by the free software foundation either "
     "version 3 of the license", ["gnu general public license", "version 3 of the license"]),
    ("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of "
     "this software and associated documentation files", ["permission is hereby granted"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
     "permitted provided that the following conditions are met", ["source and binary forms"]),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
     ["mozilla public license v 2 0"]),
    ("cc-by-4.0", "this work is licensed under a creative commons attribution 4 0 international "
     "license", ["creative commons attribution 4 0"]),
    ("cc-by-sa-4.0", "this work is licensed under a creative commons attribution sharealike 4 0 international "
     "license", ["creative commons attribution sharealike 4 0"]),
    ("lgpl-2.1", "this library is free software you can redistribute it and or modify it under the terms of "
     "the gnu lesser general public license as published by the free software foundation either version 2 1 "
     "of the license", ["gnu lesser general public license", "version 2 1 of the license"]),
    ("lgpl-3.0", "this library is free software you can redistribute it and or modify it under the terms of "
     "the gnu lesser general public license as published by the free software foundation either version 3 "
     "of the license", ["gnu lesser general public license", "version 3 of the license"]),
    ("agpl-3.0", "this program is free software you can redistribute it and or modify it under the terms of "
     "the gnu affero general public license as published by the free software foundation either version 3 "
     "of the license", ["gnu affero general public license", "version 3 of the license"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
     "is hereby granted provided that the above copyright notice and this permission notice appear in all "
     "copies", ["with or without fee is hereby granted"]),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     ["free and unencumbered software"]),
]
#: Rare words of a notice that are looked up, how many must agree, the share of a notice's words that must
#: match, and how many words may be added before or inside it.
RARE_WORDS, AGREEING, LEAST_MATCH, ADDED_WORDS = 6, 2, 0.8, 8

#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
_WORDS = bytes(ord(chr(x).lower()) if chr(x).isalnum() else 32 for x in range(128)) \
    + bytes(range(128, 256))


def license_words(text: str) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.encode("utf-8", "surrogatepass").translate(_WORDS).split()


@dataclass
class Template:
    label: str
    words: list[bytes]
    keys: list[list[bytes]]
    phrase: bool


def templates() -> list[Template]:
    """The phrases and notices as word lists, with the phrases that must stand in full."""
    split = lambda text: text.encode().split()
    return [Template(label, split(phrase), [split(phrase)], True) for phrase, label in PHRASES.items()] + [
        Template(label, split(text), [split(x) for x in phrases], False) for label, text, phrases in NOTICES]


def document_frequencies(docs: DataFrame) -> tuple[int, dict[bytes, int]]:
    """In how many texts each licence word occurs, and the number of texts.

    The result has one entry per word of the templates, whatever the size of the corpus.
    """
    vocabulary = frozenset(w for t in templates() for w in t.words)

    def count(batches: Iterator) -> Iterator[dict]:
        seen: dict[bytes, int] = defaultdict(int)
        for batch in batches:
            for text in texts_of(batch):
                seen[b""] += 1
                for word in vocabulary.intersection(license_words(text)):
                    seen[word] += 1
        yield {"word": list(seen), "n": list(seen.values())}

    rows = map_rows(docs, ["text"], count, "word binary, n long").groupBy("word").agg(F.sum("n")).collect()
    counts = {bytes(word): n for word, n in rows}
    return counts.pop(b"", 0), counts


def _holds(words: list[bytes], phrase: list[bytes]) -> bool:
    return any(words[k:k + len(phrase)] == phrase for k in range(len(words) - len(phrase) + 1))


class RareWordIndex:
    """Places of the words of each template, the rarest words first."""

    def __init__(self, texts: int, frequencies: dict[bytes, int]):
        self.templates = templates()
        idf = lambda word: math.log((1 + texts) / (1 + frequencies.get(word, 0)))
        self.places: list[dict[bytes, list[int]]] = []
        for one in self.templates:
            places = defaultdict(list)
            for k, word in sorted(enumerate(one.words), key=lambda x: (-idf(x[1]), x[0])):
                places[word].append(k)
            self.places.append(dict(places))
        self.vocabulary = frozenset(w for places in self.places for w in places)

    def find(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """(template, start, share of its words found) wherever a template stands in a text.

        A phrase must stand there in full; a notice needs its key phrases and most of its words.
        """
        present = self.vocabulary.intersection(words)
        lookups = {}
        for number, (one, places) in enumerate(zip(self.templates, self.places)):
            held = sum(len(at) for word, at in places.items() if word in present)
            if held >= len(one.words) * (1 if one.phrase else LEAST_MATCH):
                rarest = [w for w in places if w in present]
                lookups[number] = rarest[:1 if one.phrase else RARE_WORDS]
        if not lookups:
            return []
        wanted, postings = {w for some in lookups.values() for w in some}, defaultdict(list)
        for at, word in enumerate(words):
            if word in wanted:
                postings[word].append(at)
        found = []
        for number, some in lookups.items():
            starts = sorted((at - place, word) for word in some for at in postings[word]
                            for place in self.places[number][word])
            if self.templates[number].phrase:
                size = len(self.templates[number].words)
                found += [(number, start, 1.0) for start, _ in starts
                          if start >= 0 and words[start:start + size] == self.templates[number].words]
            else:
                found += self._notices(number, starts, words)
        return found

    def _notices(self, number: int, starts: list[tuple[int, bytes]], words: list[bytes]
                 ) -> Iterator[tuple[int, int, float]]:
        """Align a notice wherever enough of its rare words agree on its start."""
        one, past, stop = self.templates[number], 0, 0
        for k, (start, _) in enumerate(starts):
            while stop < len(starts) and starts[stop][0] <= start + ADDED_WORDS:
                stop += 1
            if start < past or len({word for _, word in starts[k:stop]}) < AGREEING:
                continue
            first = max(start, 0)
            here = words[first:max(start + len(one.words) + 2 * ADDED_WORDS, 0)]
            if not all(_holds(here, key) for key in one.keys):
                continue
            same = [x for x in SequenceMatcher(None, one.words, here, False).get_matching_blocks() if x.size]
            match = sum(x.size for x in same) / len(one.words)
            if match >= LEAST_MATCH:
                yield number, first + same[0].b, match
                past = first + same[-1].b + same[-1].size


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: licence phrases, their places, and the labels of all notices found.

    ``score`` is 0 without a match and nears 1 with the number of words of the longest match.
    A null text counts as empty and has no words, labels or places.  Repeated rows each give a row.
    """
    index = RareWordIndex(*document_frequencies(docs))

    def scan(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            out = defaultdict(list)
            for text in texts_of(batch):
                words = license_words(text)
                found = index.find(words)
                base = [(n, at) for n, at, _ in found if index.templates[n].phrase]
                label = lambda some: ",".join(sorted({index.templates[x[0]].label for x in some}))
                longest = max((len(index.templates[n].words) * m for n, _, m in found), default=0)
                for name, x in (("n_words", len(words)), ("n_base", len(base)),
                                ("first_word", min((x[1] for x in base), default=None)),
                                ("last_word", max((x[1] for x in base), default=None)),
                                ("base_labels", label(base)), ("labels", label(found)),
                                ("score", longest / (1 + longest))):
                    out[name].append(x)
            yield {"doc_id": batch.column("doc_id"), **out}

    return map_rows(docs, ["doc_id", "text"], scan,
                    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                    "base_labels string, labels string, score double")
