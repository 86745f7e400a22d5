"""The manifest against a tree built in plain Python."""

import hashlib
import random

from ratingscope.llm.manifest import prove_documents, write_manifest
from ratingscope.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received string, at string, tree string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc, source, lang, n_chars, text):
    return _hash(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc, source, lang, n_chars, text)))


def _tree(nodes):
    """The root, and each leaf's siblings (before, after) level by level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            first = at - at % 16
            path.append((nodes[first:at], nodes[at + 1:first + 16]))
        nodes = [_hash(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
        places = [x // 16 for x in places]
    return nodes[0], paths


def _expected(rows):
    sources = {}
    for doc, text, lang, source, n_chars, received, *_ in rows:
        sources.setdefault(source, []).append(
            (doc is not None, doc or 0, _leaf(doc, source, lang, n_chars, text),
             _leaf(doc, source, lang, n_chars, received), doc))
    names = sorted(sources, key=lambda x: (x is not None, (x or "").encode()))
    trees = [_tree([x[2] for x in sorted(sources[name])]) for name in names]
    root, above = _tree([x[0] for x in trees])
    out = []
    for name, (subroot, paths), top in zip(names, trees, above):
        for (_, _, leaf, received, doc), path in zip(sorted(sources[name]), paths):
            folded = received
            for before, after in path + top:
                folded = _hash(*before, folded, *after)
            proof = _hash(*(x for level in path + top for side in level for x in side))
            out.append((doc, leaf, subroot, root, proof, folded, folded == root))
    return out


def _check(spark, rows):
    path = scratch_path(spark, "manifest")
    write_manifest(spark.createDataFrame(rows, SCHEMA), path, received="received")
    found = [tuple(x) for x in prove_documents(spark, path).collect()]
    assert sorted(found, key=str) == sorted(_expected(rows), key=str)


def _rows(counts, seed=1):
    rng, rows = random.Random(seed), []
    for source, count in counts.items():
        for _ in range(count):
            text = rng.choice([None, "", "Größe: 3\n", "A b " * rng.randint(1, 50)])
            received = text.lower() if text and rng.random() < 0.3 else text
            rows.append((len(rows), text, rng.choice([None, "de"]), source, rng.choice([None, 7]), received, "x", "y"))
    rng.shuffle(rows)
    return rows


def test_trees_of_all_heights(spark):
    # One leaf, exact and uneven runs, and trees that rise one, two, three and four levels.
    _check(spark, _rows({None: 1, "": 16, "a": 17, "b": 256, "ä": 257, "c": 4200, "B": 300}))


def test_many_sources(spark):
    _check(spark, _rows({f"s{k}": 1 + k % 3 for k in range(300)}))


def test_repeated_rows_and_missing_ids(spark):
    rows = _rows({"a": 40, None: 3})
    _check(spark, rows + rows[:20] + [(None, "x", None, "a", 1, "x", None, None)] * 2)


def test_single_and_no_document(spark):
    _check(spark, _rows({"a": 1}))
    path = scratch_path(spark, "manifest")
    write_manifest(spark.createDataFrame([], SCHEMA), path)
    assert prove_documents(spark, path).count() == 0
