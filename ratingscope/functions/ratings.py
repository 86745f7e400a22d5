"""Parsing of star values and dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A posted star value: optional sign, digits, optionally a point and more digits.
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_star_value(text: Column | str) -> Column:
    """Posted rating text as a double rounded half-even to one decimal; null if not a number.

    Surrounding white space is removed.  The number is rounded as a decimal, so ``4.35`` gives 4.4
    and ``4.25`` gives 4.2, exactly as written rather than as its nearest binary double, however many
    digits it has.
    """
    t = F.btrim(_col(text), F.lit(" \t\n\x0b\f\r"))
    # Digits after the second decimal only matter by being all zeros or not.
    short = F.regexp_replace(t, r"(\.[0-9]{2})[0-9]*[1-9][0-9]*\z", "$11")
    short = F.regexp_replace(short, r"(\.[0-9]{2})0+\z", "$1")
    exact = F.bround(short.try_cast("decimal(38,3)"), 1).cast("double")
    # A number too long for a decimal has no decimal place left as a double.
    return F.when(t.rlike(_NUMBER), F.coalesce(exact, t.try_cast("double")))


def truncate_stars(value: Column | str) -> Column:
    """Whole stars, truncated toward zero; null stays null."""
    return _col(value).try_cast("int")


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp without time zone."""
    return _col(ts).cast("date")


def parse_cutoff(cutoff: str | dt.date | None) -> dt.date | None:
    """Accept ``YYYY-MM-DD``, ``YYYY/M/D`` or a date."""
    if cutoff is None or isinstance(cutoff, dt.date):
        return cutoff
    parts = [int(p) for p in str(cutoff).replace("/", "-").split("-")]
    return dt.date(*parts)


def strip_trailing_cr(line: Column | str) -> Column:
    """Remove one trailing carriage return, as left by CRLF files read with ``\\n`` as separator."""
    return F.regexp_replace(_col(line), "\r\\z", "")
