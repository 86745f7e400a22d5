"""Column functions on small hand-made values, including odd ones."""

import urllib.parse

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratingscope.functions import (
    agrees, catalog_year, form_encode, format_label, label_title, label_year, parse_star_value,
    search_link, truncate_stars)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_format_label_skips_null_year(spark):
    df = spark.createDataFrame([("Harbor Lights", 1999), ("Untitled Reel", None)],
                               "title string, year int")
    got = [r[0] for r in df.select(format_label("title", "year")).collect()]
    assert got == ["Harbor Lights - 1999", "Untitled Reel"]


def test_catalog_year(spark):
    values = ["1999", "NULL", " 1999", "99", "19999", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(catalog_year("v")).collect()] == [1999, None, None, None,
                                                                       None, None]


def test_label_parsing_uses_last_separator(spark):
    cases = {
        "A - B - 1999": ("A - B", 1999),
        "Harbor Lights - 2003": ("Harbor Lights", 2003),
        "Untitled Reel": ("Untitled Reel", None),
        "Title - 12345": ("Title - 12345", None),
        "Title -1999": ("Title -1999", None),
        "": ("", None),
        "Orbit - The Return - 1987": ("Orbit - The Return", 1987),
    }
    df = spark.createDataFrame([(k,) for k in cases], "label string")
    got = {r[0]: (r[1], r[2]) for r in df.select("label", label_title("label"),
                                                  label_year("label")).collect()}
    assert got == cases


def test_star_values_round_half_even_as_decimals(spark):
    cases = {"4": 4.0, " 5 ": 5.0, "3.5": 3.5, "4.25": 4.2, "4.35": 4.4, "-1": -1.0, "+2": 2.0,
             "7": 7.0, "four": None, "4,5": None, "": None, ".5": None, "5.": None, "1e3": None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r[0]: r[1] for r in df.select("v", parse_star_value("v")).collect()}
    assert got == cases


def test_truncate_stars_toward_zero(spark):
    df = spark.createDataFrame([(3.9,), (-1.5,), (None,)], "v double")
    assert [r[0] for r in df.select(truncate_stars("v")).collect()] == [3, -1, None]


def _python_form_encode(s: str) -> str:
    # Java's form encoding keeps '*' and encodes '~'; Python's keeps '~'.
    return urllib.parse.quote_plus(s, safe="*").replace("~", "%7E")


@settings(max_examples=60, deadline=None)
@given(st.text(min_size=0, max_size=30))
def test_form_encode_matches_a_direct_encoder(spark, text):
    got = _one(spark, form_encode(F.col("v")), text)
    assert got == _python_form_encode(text)
    assert urllib.parse.unquote_plus(got) == text


def test_search_link_drops_dash_space(spark):
    got = _one(spark, search_link(F.col("v"), "S?q="), "Café Nocturne - 2003")
    assert got == "S?q=Caf%C3%A9+Nocturne+2003"


def test_judging_counts_predicted_dislikes_as_good(spark):
    rows = [(5.0, 4.0, True), (2.0, 2.5, False), (3.0, 2.4, False), (1.0, 1.0, True),
            (4.0, 2.5, True)]
    df = spark.createDataFrame(rows, "rating double, score double, want boolean")
    assert all(r[0] == r[1] for r in df.select(agrees("rating", "score"), "want").collect())


def test_star_values_of_any_length(spark):
    texts = {"4.2500000000000000001": 4.3, "4.25" + "0" * 40: 4.2, "4.3499999999999999999999": 4.3,
             "1" + "0" * 24: 1e24, "-0.05000000000000000000001": -0.1, "0" * 50 + "3.5": 3.5}
    df = spark.createDataFrame([(x,) for x in texts], "v string")
    assert {r[0]: r[1] for r in df.select("v", parse_star_value("v")).collect()} == texts
