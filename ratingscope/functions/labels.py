"""Display labels of catalog items.

A label is ``"<title> - <year>"``, or the bare title when the year is unknown.  It is the key a
visitor types and sees, so it is built by one function everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A label ending in " - " and exactly four ASCII digits carries a year; the greedy title group
# makes the last separator the one that counts.
_TRAILING_YEAR = r"(?s)^(.*) - ([0-9]{4})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_label(title: Column | str, year: Column | str) -> Column:
    """``title - year``, or the title alone when ``year`` is null (``concat_ws`` skips nulls)."""
    return F.concat_ws(" - ", _col(title), _col(year).cast("string"))


def catalog_year(year_text: Column | str) -> Column:
    """Year text of the catalog as an int; ``NULL`` or anything but four digits gives null."""
    y = _col(year_text)
    return F.when(y.rlike(r"^[0-9]{4}\z"), y.cast("int"))


def label_year(label: Column | str) -> Column:
    """Trailing four-digit year of a label, or null."""
    lab = _col(label)
    return F.when(lab.rlike(_TRAILING_YEAR),
                  F.regexp_extract(lab, _TRAILING_YEAR, 2).cast("int"))


def label_title(label: Column | str) -> Column:
    """Everything before the trailing ``" - YYYY"``, or the whole label when there is none."""
    lab = _col(label)
    return F.when(lab.rlike(_TRAILING_YEAR),
                  F.regexp_extract(lab, _TRAILING_YEAR, 1)).otherwise(lab)
