"""Small hand-made tables shared by the operator tests.  All titles, users and details are made
up for the tests."""

import datetime as dt

from ratingscope.operators.catalog import catalog_from_table

D = dt.date

# Catalog lines ``id, year text, title``: shared titles, an unknown year, commas, a Latin-1
# letter and a separator inside a title.
CATALOG_ROWS = [
    (10, "1999", "Harbor Lights"),
    (20, "2003", "Harbor Lights"),
    (30, "NULL", "Untitled Reel"),
    (40, "2001", "Salt, Smoke, and Rain"),
    (50, "2003", "Café Nocturne"),
    (60, "1987", "Orbit - The Return"),
]

# Ratings kept after the 2005-06-30 cutoff: (user, item, rating, date).
RATINGS = [
    (2, 10, 3.0, D(2005, 7, 1)),
    (3, 10, 4.0, D(2005, 11, 15)),
    (1, 30, 2.0, D(2005, 11, 16)),
    (2, 40, 1.0, D(2005, 12, 31)),
]

# Submissions: (session_id, seq, label, rating text, submitted_at).
FORMS = [
    ("a", 1, "Harbor Lights - 2003", "4", dt.datetime(2006, 1, 2, 10, 0)),
    ("a", 2, "Orbit - The Return - 1987", "5", dt.datetime(2006, 1, 2, 10, 1)),
    ("a", 3, "Harbor Lights - 2003", "2", dt.datetime(2006, 1, 2, 10, 2)),
    ("a", 3, "Harbor Lights - 2003", "2", dt.datetime(2006, 1, 2, 10, 2)),
    ("b", 1, "Untitled Reel", "3", dt.datetime(2006, 1, 3, 9, 0)),
    ("b", 2, "No Such Film - 1990", "4", dt.datetime(2006, 1, 3, 9, 1)),
    ("b", 3, "Café Nocturne - 2003", "four", dt.datetime(2006, 1, 3, 9, 2)),
    ("c", 1, None, "4", dt.datetime(2006, 1, 4, 9, 0)),
    ("c", 2, "", "4", dt.datetime(2006, 1, 4, 9, 1)),
]

FORMS_SCHEMA = ("session_id string, seq bigint, label string, rating string, "
                "submitted_at timestamp_ntz")


def film_titles(spark):
    return spark.createDataFrame(CATALOG_ROWS, "item_id bigint, year string, title string")


def catalog(spark):
    return catalog_from_table(film_titles(spark))


def ratings(spark):
    return spark.createDataFrame(RATINGS, "user int, item int, rating float, date date")


def forms(spark):
    return spark.createDataFrame(FORMS, FORMS_SCHEMA)
