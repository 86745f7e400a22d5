"""Catalog reading, the selectable subset, the pick list and searches."""

import os
from collections import Counter

from ratingscope.operators import catalog as cat
from ratingscope.sources.catalog_text import read_catalog_text, write_catalog_text
from tests import fixtures as fx


def test_latin1_file_round_trip(spark, workdir):
    path = workdir + "/catalog"
    write_catalog_text(fx.film_titles(spark), path)
    raw = b"".join(open(f"{path}/{f}", "rb").read() for f in os.listdir(path)
                   if f.startswith("part-"))
    assert "Café".encode("latin-1") in raw
    got = sorted(tuple(r) for r in read_catalog_text(spark, path).collect())
    want = sorted(tuple(r) for r in fx.catalog(spark).collect())
    assert got == want
    labels = {r.item: r.label for r in read_catalog_text(spark, path).collect()}
    assert labels[30] == "Untitled Reel"
    assert labels[40] == "Salt, Smoke, and Rain - 2001"
    assert labels[60] == "Orbit - The Return - 1987"


def test_rated_titles_keeps_rated_items(spark):
    got = sorted(r.item for r in cat.rated_titles(fx.catalog(spark), fx.ratings(spark)).collect())
    assert got == [10, 30, 40]


def test_title_listing_order(spark):
    listing = cat.title_listing(fx.catalog(spark))
    got = [r.item for r in listing.orderBy("position").collect()]
    assert got == [30, 50, 20, 40, 10, 60]
    assert [r.position for r in listing.orderBy("position").collect()] == [1, 2, 3, 4, 5, 6]


def test_consecutive_positions_over_many_partitions(spark):
    from pyspark.sql import functions as F
    from ratingscope.operators.ranking import consecutive_rank
    df = spark.range(0, 5000, 1, 17).select((F.col("id") * 7919 % 5003).alias("k"))
    ranked = consecutive_rank(df, [F.col("k").desc()], "pos", start=100)
    got = [r.pos for r in ranked.orderBy(F.col("k").desc()).collect()]
    assert got == list(range(100, 5100))


def test_search_terms(spark):
    listing = cat.title_listing(fx.catalog(spark))
    searches = spark.createDataFrame(
        [(1, "HAR"), (2, "h"), (3, "café"), (4, "cafe"), (5, " - "), (6, ""), (7, "zz")],
        "search_id bigint, term string")
    got = sorted((r.search_id, r.label, r.position)
                 for r in cat.search_titles(searches, listing).collect())
    assert got == [
        (1, "Harbor Lights - 1999", 5), (1, "Harbor Lights - 2003", 3),
        (3, "Café Nocturne - 2003", 2),
        (5, "Café Nocturne - 2003", 2), (5, "Harbor Lights - 1999", 5),
        (5, "Harbor Lights - 2003", 3), (5, "Orbit - The Return - 1987", 6),
        (5, "Salt, Smoke, and Rain - 2001", 4)]


def test_search_matches_brute_force(spark):
    listing = cat.title_listing(fx.catalog(spark))
    labels = [(r.label, r.position) for r in listing.collect()]
    terms = ["ar", "ARB", "o", "or", "orbit - the", "Rain", "n -", "é", "ét", "ht", "s, s"]
    searches = spark.createDataFrame(list(enumerate(terms)), "search_id bigint, term string")
    got = sorted(tuple(r) for r in cat.search_titles(searches, listing).collect())
    want = sorted((i, lab, pos) for i, t in enumerate(terms) for lab, pos in labels
                  if len(t) >= 2 and t.lower() in lab.lower())
    assert got == want


def test_search_does_not_shuffle_matches(spark):
    searches = spark.createDataFrame([(1, "ar"), (2, "AR"), (None, "ar")], "search_id bigint, term string")
    found = cat.search_titles(searches, cat.title_listing(fx.catalog(spark)))
    above = found._jdf.queryExecution().executedPlan().toString().partition("Contains(")[0]
    assert "Generate inline" in above and "Exchange" not in above
    by_search = Counter(r.search_id for r in found.collect())
    assert by_search[1] == by_search[2] == by_search[None] > 0


def test_shared_and_resolved_labels(spark):
    dup = spark.createDataFrame(fx.CATALOG_ROWS + [(70, "1999", "Harbor Lights")],
                                "item_id bigint, year string, title string")
    c = cat.catalog_from_table(dup)
    shared = [tuple(r) for r in cat.shared_labels(c).collect()]
    assert shared == [("Harbor Lights - 1999", 2, [10, 70])]
    resolved = {r.label: (r.item, r.n_items) for r in cat.resolve_labels(c).collect()}
    assert resolved["Harbor Lights - 1999"] == (10, 2)
    assert resolved["Harbor Lights - 2003"] == (20, 1)


def test_resolve_items_by_label_or_title(spark):
    requests = spark.createDataFrame([("Harbor Lights - 2003",), ("Harbor Lights",),
                                      ("Nothing",)], "requested string")
    by_label = sorted(tuple(r) for r in cat.resolve_items(requests, fx.catalog(spark)).collect())
    assert by_label == [("Harbor Lights - 2003", 20)]
    by_title = sorted(tuple(r) for r in cat.resolve_items(requests, fx.catalog(spark),
                                                          on="title").collect())
    assert by_title == [("Harbor Lights", 10), ("Harbor Lights", 20)]


def test_items_by_title_tells_remakes_apart(spark, odd):
    from ratingscope.operators.catalog import items_by_title
    from ratingscope.plans import jobs
    selectable = spark.createDataFrame(
        [(1, 1950, "Dawn", "Dawn - 1950"), (2, 1999, "Dawn", "Dawn - 1999"), (3, None, "dawn", "dawn")],
        "item int, year int, title string, label string")
    titles = spark.createDataFrame([("Dawn",), ("Dawn",), ("Dusk",), (None,)], "title string")
    found = sorted(map(tuple, items_by_title(titles, selectable).collect()))
    assert found == [("Dawn", 1, 1950, "Dawn - 1950", 2), ("Dawn", 2, 1999, "Dawn - 1999", 2)]
    rows = jobs.items_by_title(spark, odd)
    assert rows.count() > 0 and rows.groupBy("title").agg({"n_items": "max", "*": "count"}).where(
        "`max(n_items)` != `count(1)`").count() == 0


def test_search_ignores_the_form_of_a_final_sigma(spark):
    listing = spark.createDataFrame([(1, 5, "ΟΣΑ - 1999"), (2, 6, "ΛΟΓΟΣ")], "position int, item int, label string")
    terms = spark.createDataFrame([(k, x) for k, x in enumerate(["ΟΣ", "οσ", "ος", "λογοσ"])], "search_id bigint, term string")
    got = {(r.search_id, r.label) for r in cat.search_titles(terms, listing).collect()}
    assert got == {(k, x) for k in range(3) for x in ("ΟΣΑ - 1999", "ΛΟΓΟΣ")} | {(3, "ΛΟΓΟΣ")}
