"""Find personal data, and the terms in the same texts that would still give it away.

Emails, IP addresses, card and phone numbers are found by their form.  Each distinct value is a
protected entity.  Corpus statistics then tell how much a term of the same text says about it: the
pointwise mutual information of term and entity, as a share of the entity's own information content.  A
term that says more than the disclosure threshold is generalised (numbers) or removed (other words)
wherever it stands in a text that holds the entity.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.common import bitmap, lower_ascii, map_rows, marked, mix, stored, texts_of

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
#: Words on each side of an entity or a term that make its context.
WINDOW = 4
#: Share of an entity's information that a term may disclose, and the distinct contexts to judge from.
DISCLOSURE, CONTEXTS = 0.8, 3

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behinds only skip starts inside a run of digits that its first digit has already tried.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\t-\r]+")
#: Marks at the ends of a word that are not part of the term.
_MARKS = string.punctuation + "“”‘’„«»‹›…–—¿¡、。"


def _luhn(digits: str) -> bool:
    doubled = [2 * int(x) for x in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(x // 10 + x % 10 for x in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost emails; looking outwards from each @ keeps long texts linear."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = last + len(text[last:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            yield start, last
        at = text.find("@", last)


def find_personal_data(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all matches, in order of their start, then kind."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(x) <= 3 and int(x or 0) <= 255
                     for x in (part.lstrip("0") for part in m.group().split(".")))]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text)
              if 12 <= len(d := digits(m)) <= 19 and _luhn(d)]
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return sorted(found)


def _hash(data: str | bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def _entities(text: str, spans: list[tuple[int, int, int]], most: int) -> list[dict]:
    """Each entity with the words around it, at its first ``most`` places in the text."""
    found, places = [], Counter()
    for start, _, end in spans:
        entity = _hash(text[start:end].lower())
        if places[entity] < most:
            before = _WORD.findall(text, max(0, start - 64 * WINDOW), start)[-WINDOW:]
            after = [m.group() for m, _ in zip(_WORD.finditer(text, end, end + 64 * WINDOW), range(WINDOW))]
            found.append({"entity": entity, "place": places[entity], "context": _hash(" ".join(before + after))})
            places[entity] += 1
    return found


def _terms(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and (start, end) of all words that are not part of an entity, without marks at their ends."""
    found, spans, at, last = [], find_personal_data(text), 0, 0
    for m in _WORD.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            last = max(last, spans[at][2])
            at += 1
        if last <= m.start() and (term := m.group().strip(_MARKS)):
            start = text.index(term, m.start())
            found.append((start, start + len(term)))
    terms = np.fromiter((_hash(lower_ascii(text[a:b])) for a, b in found), np.int64, len(found))
    return terms, np.array(found, np.int64).reshape(-1, 2)


def _places(terms: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct term at its first ``most`` places: the term, the place's number, the words around it."""
    padded = np.pad(terms.view(np.uint64), WINDOW)
    around = np.zeros(len(terms), np.uint64)
    for k in range(2 * WINDOW + 1):
        if k != WINDOW:
            around = mix(around ^ padded[k:k + len(terms)]) + np.uint64(k)
    order = np.argsort(terms, kind="stable")
    ordered = terms[order]
    place = np.arange(len(terms)) - np.searchsorted(ordered, ordered)
    keep = place < most
    return ordered[keep], place[keep], around[order][keep].view(np.int64)


def _detect(docs: DataFrame, contexts: int = CONTEXTS) -> DataFrame:
    """The form-based findings of each text, and the entities they are."""
    def detect(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            texts = texts_of(batch)
            spans = [find_personal_data(x) for x in texts]
            yield {"doc_id": batch.column("doc_id"), "text_key": [_hash(x) for x in texts],
                   "spans": [[{"start": a, "kind": k, "end": b} for a, k, b in x] for x in spans],
                   "entities": [_entities(x, y, contexts) for x, y in zip(texts, spans)]}

    return map_rows(docs, ["doc_id", "text"], detect, "doc_id long, text_key long, "
                    "spans array<struct<start: int, kind: int, end: int>>, "
                    "entities array<struct<entity: long, place: int, context: long>>")


def _words_of(docs: DataFrame, texts: np.ndarray, contexts: int) -> DataFrame:
    """The terms of all texts that the bitmap ``texts`` marks, each at its first places."""
    def words(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            some = texts_of(batch)
            keys = np.fromiter(map(_hash, some), np.int64, len(some))
            for k in np.flatnonzero(marked(texts, keys)):
                term, place, around = _places(_terms(some[k])[0], contexts)
                yield {"text_key": np.full(len(term), keys[k]), "term": term, "place": place, "around": around}

    return map_rows(docs, ["text"], words, "text_key long, term long, place int, around long").distinct()


def _spans_of(docs: DataFrame, telling: DataFrame) -> DataFrame:
    """All places (start and end) of each text's disclosing terms, given as (text_key, found)."""
    texts = bitmap(telling, "text_key")

    def thin(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            keys = np.fromiter(map(_hash, texts_of(batch)), np.int64, len(batch))
            keep = np.flatnonzero(marked(texts, keys))
            yield {"text_key": keys[keep], "text": batch.column("text").take(keep)}

    def find(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            spans = []
            for text, wanted in zip(texts_of(batch), batch.column("found").to_pylist()):
                terms, places = _terms(text)
                spans.append([{"start": a, "end": b} for a, b in places[np.isin(terms, wanted)].tolist()])
            yield {"text_key": batch.column("text_key"), "terms": spans}

    some = map_rows(docs, ["text"], thin, "text_key long, text string").dropDuplicates(["text_key"])
    return map_rows(some.join(telling, "text_key"), ["text_key", "text", "found"], find,
                    "text_key long, terms array<struct<start: int, end: int>>")


def _term_counts(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """In how many texts each term occurs, counted over all texts.

    ``wanted`` marks hashes of terms worth counting in a bitmap of fixed size.
    """
    def count(batches: Iterator) -> Iterator[dict]:
        seen: Counter = Counter()
        for batch in batches:
            for text in texts_of(batch):
                words = {lower_ascii(x.strip(_MARKS)) for x in set(_WORD.findall(text))}
                hashes = np.fromiter(map(_hash, words), np.int64, len(words))
                seen.update(hashes[marked(wanted, hashes)].tolist())
        yield {"term": list(seen), "n": list(seen.values())}

    return map_rows(docs, ["text"], count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n_term"))


def disclosing_terms(docs: DataFrame, found: DataFrame, disclosure: float = DISCLOSURE,
                     contexts: int = CONTEXTS) -> DataFrame:
    """Spans of terms that disclose an entity of their text: text_key, terms (start and end).

    PMI(term, entity) / IC(entity) is 1 for a term that only occurs with the entity, and 0 for one that
    is spread evenly.  Pairs seen in fewer than ``contexts`` different contexts are not judged: copies of
    a text repeat their contexts and prove nothing, and any rare word would seem to disclose an entity
    that it met once.
    """
    total = found.count()
    held = (found.where(F.size("entities") > 0).groupBy("text_key")
            .agg(F.count("*").alias("copies"), F.first("entities").alias("entities"))
            .select("text_key", "copies", F.inline("entities")))
    entities = held.groupBy("entity").agg(F.sum(F.when(F.col("place") == 0, F.col("copies"))).alias("n_entity"),
                                          F.count("*").alias("places")).where(F.col("places") >= contexts)
    held = stored(held.join(entities.drop("places"), "entity"), "entities")
    words = stored(_words_of(docs, bitmap(held, "text_key"), contexts), "words")
    often = stored(words.groupBy("term").count().where(F.col("count") >= contexts).select("term"), "terms")
    counts = _term_counts(docs, bitmap(often, "term")).join(often, "term", "left_semi")
    # A term that is too common to disclose an entity, even if it stood in all its texts, meets none.
    information = disclosure * F.log(F.lit(total) / F.col("n_entity"))
    pairs = stored(words.join(counts, "term").join(held, ["text_key", "place"])
                   .where(F.log(F.lit(total) / F.col("n_term")) >= information - 1e-9), "pairs")
    shared = F.log(F.col("n_both") * total / (F.col("n_entity") * F.col("n_term")))
    telling = (pairs.groupBy("entity", "term", "n_entity", "n_term")
               .agg(F.sum(F.when(F.col("place") == 0, F.col("copies"))).alias("n_both"),
                    F.count_distinct("context", "around").alias("contexts"))
               .where((F.col("contexts") >= contexts) & (shared >= information)).select("entity", "term"))
    by_text = pairs.where("place = 0").join(telling, ["entity", "term"], "left_semi").groupBy("text_key").agg(
        F.collect_set("term").alias("found"))
    return _spans_of(docs, stored(by_text, "telling"))


def scan_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE, contexts: int = CONTEXTS) -> DataFrame:
    """One row per document: doc_id, text_key, the findings by form, and disclosing terms.

    A null text counts as empty and holds nothing.  Repeated rows each give a row.  For ``disclosure`` and
    ``contexts`` see :func:`disclosing_terms`.
    """
    found = stored(_detect(docs, contexts), "found")
    return found.join(disclosing_terms(docs, found, disclosure, contexts), "text_key", "left").select(
        "doc_id", "text_key", "spans", F.sort_array(F.coalesce("terms", F.array())).alias("terms"))


def span_report(scanned: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the findings by form, and all spans written as kind:start:end."""
    def report(batches: Iterator) -> Iterator[dict]:
        names = (*KINDS, TERM)
        for batch in batches:
            out = {"doc_id": batch.column("doc_id"), "base_sha256": [], "spans": [],
                   **{f"n_{x}": [] for x in names}}
            for spans, terms in zip(batch.column("spans").to_pylist(), batch.column("terms").to_pylist()):
                base = [(x["start"], x["kind"], x["end"]) for x in spans]
                write = lambda some: ",".join(f"{names[k]}:{a}:{b}" for a, k, b in sorted(some))
                out["base_sha256"].append(hashlib.sha256(write(base).encode()).hexdigest())
                every = base + [(x["start"], len(KINDS), x["end"]) for x in terms]
                out["spans"].append(write(every))
                for number, name in enumerate(names):
                    out[f"n_{name}"].append(sum(k == number for _, k, _ in every))
            yield out

    return map_rows(scanned, ["doc_id", "spans", "terms"], report, "doc_id long, n_email long, n_ip long, "
                    "n_card long, n_phone long, base_sha256 string, spans string, n_term long", 4096)


def sanitise_text(text: str, terms: list[tuple[int, int]]) -> str:
    """The text with each finding replaced by its kind, numbers that disclose one generalised to
    ``[NUMBER]``, and other disclosing terms removed."""
    marks = [(a, b, f"[{KINDS[k].upper()}]") for a, k, b in find_personal_data(text)]
    marks += [(a, b, "[NUMBER]" if any(x.isdigit() for x in text[a:b]) else "") for a, b in terms]
    out, at = [], 0
    for a, b, mark in sorted(marks):
        if a >= at:
            out += [text[at:a], mark]
        at = max(at, b)
    return "".join([*out, text[at:]])


def sanitise(docs: DataFrame, disclosure: float = DISCLOSURE, contexts: int = CONTEXTS) -> DataFrame:
    """``docs`` with personal data and disclosing terms taken out of ``text``; null stays null.

    A term goes if it discloses the share ``disclosure`` of an entity's information.  Terms met with the
    entity in fewer than ``contexts`` different contexts stay, as they may have met it by chance.
    """
    scanned = scan_personal_data(docs, disclosure, contexts)
    terms = scanned.where(F.size("terms") > 0).select("text_key", "terms").dropDuplicates(["text_key"])
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")

    def keys(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            yield {"row": batch.column("row"), "text_key": [_hash(x) for x in texts_of(batch)]}

    def clean(batches: Iterator) -> Iterator[dict]:
        for batch in batches:
            spans = [[(x["start"], x["end"]) for x in some or ()] for some in batch.column("terms").to_pylist()]
            yield {"row": batch.column("row"),
                   "clean": [None if x is None else sanitise_text(x, y)
                             for x, y in zip(batch.column("text").to_pylist(), spans)]}

    fields = docs.schema.simpleString()
    keyed = map_rows(docs, [row, "text"], keys, f"row {fields}, text_key long").join(terms, "text_key", "left")
    done = map_rows(keyed, ["row", F.col("row.text").alias("text"), "terms"], clean,
                    f"row {fields}, clean string")
    return done.select(*[F.col("clean").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
