"""Links shown beside a suggestion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default base of the fallback web search link; a query string is appended.
DEFAULT_SEARCH_BASE = "https://www.google.com/search?q="


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def form_encode(text: Column | str) -> Column:
    """``application/x-www-form-urlencoded`` in UTF-8: ``A-Z a-z 0-9 . - * _`` kept, space as
    ``+``, every other byte as ``%XX`` in upper-case hex."""
    return F.url_encode(_col(text))


def search_link(label: Column | str, base: str = DEFAULT_SEARCH_BASE) -> Column:
    """Web search for a label: the label with every ``"- "`` removed, form-encoded."""
    return F.concat(F.lit(base), form_encode(F.replace(_col(label), F.lit("- "), F.lit(""))))


def poster_link(path: Column | str, base: str) -> Column:
    """Image base plus the provider's poster path; empty when there is no path."""
    p = _col(path)
    return F.when(p.isNull(), F.lit("")).otherwise(F.concat(F.lit(base), p))


def page_link(provider_id: Column | str, base: str) -> Column:
    """Page base plus the provider id."""
    return F.concat(F.lit(base), _col(provider_id).cast("string"))
