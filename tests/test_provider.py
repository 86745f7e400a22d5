"""Provider matching and the details-cache refresh."""
from ratingscope.plans.details import refresh_title_details
from tests import fixtures as fx

# Made-up provider search hits.
HITS = [
    (901, "Harbor Lights", "2003-05-02", 1, "tag 901", "ov 901", "/901.jpg"),
    (902, "  harbor lights ", "1999-10-08", 2, None, "ov 902", None),
    (903, "Harbor Lights", "1999-01-15", 3, "tag 903", "", "/903.jpg"),
    (904, "UNTITLED REEL", "", 1, "", "ov 904", "/904.jpg"),
    (905, "Café Nocturne", "2004-02-01", 1, "x", "y", "/905.jpg"),
]
HITS_SCHEMA = ("provider_id bigint, title string, release_date string, search_rank int, "
               "tagline string, overview string, poster_path string")
CACHE_SCHEMA = ("entry_no bigint, label string, tagline string, overview string, "
                "poster_url string, page_url string")


def test_refresh_from_empty_cache_is_idempotent(spark, workdir):
    path = workdir + "/cache"
    spark.createDataFrame([], CACHE_SCHEMA).write.parquet(path)
    hits = spark.createDataFrame(HITS, HITS_SCHEMA)
    first = refresh_title_details(spark, path, fx.catalog(spark), hits, "IMG", "PAGE/")
    rows = {r.label: r for r in first.collect()}
    assert len(rows) == 6
    assert sorted(r.entry_no for r in rows.values()) == [1, 2, 3, 4, 5, 6]
    assert rows["Café Nocturne - 2003"].entry_no == 1
    assert rows["Harbor Lights - 1999"].poster_url == ""
    assert rows["Harbor Lights - 1999"].page_url == "PAGE/902"
    assert rows["Untitled Reel"].poster_url == "IMG/904.jpg"
    blank = rows["Salt, Smoke, and Rain - 2001"]
    assert (blank.tagline, blank.overview, blank.poster_url, blank.page_url) == ("", "", "", "")
    again = refresh_title_details(spark, path, fx.catalog(spark), hits, "IMG", "PAGE/")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in first.collect())


def test_refresh_keeps_existing_rows(spark, workdir):
    path = workdir + "/cache"
    spark.createDataFrame([(7, "Untitled Reel", "kept", "", "", "")], CACHE_SCHEMA).write.parquet(path)
    hits = spark.createDataFrame(HITS, HITS_SCHEMA)
    out = {r.label: r for r in refresh_title_details(spark, path, fx.catalog(spark), hits,
                                                       "IMG", "PAGE/").collect()}
    assert out["Untitled Reel"].tagline == "kept" and out["Untitled Reel"].entry_no == 7
    assert min(r.entry_no for r in out.values() if r.label != "Untitled Reel") == 8
