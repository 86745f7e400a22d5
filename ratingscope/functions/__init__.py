"""Column expressions shared by the operators.  All are built-in Spark SQL functions, so they run
inside whole-stage code generation with no Python evaluation."""

from ratingscope.functions.labels import format_label, label_title, label_year, catalog_year
from ratingscope.functions.ratings import (
    parse_star_value, truncate_stars, day_of, parse_cutoff, strip_trailing_cr)
from ratingscope.functions.links import form_encode, search_link, poster_link, page_link
from ratingscope.functions.judging import liked, recommended, agrees, non_empty

__all__ = [
    "format_label", "label_title", "label_year", "catalog_year",
    "parse_star_value", "truncate_stars", "day_of", "parse_cutoff", "strip_trailing_cr",
    "form_encode", "search_link", "poster_link", "page_link",
    "liked", "recommended", "agrees", "non_empty",
]
