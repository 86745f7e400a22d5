"""The dump classifier and the distributed ranking against plain sequential Python."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratingscope.operators.ranking import consecutive_rank
from ratingscope.sources import dumps

# Made-up dump lines: valid and invalid headers, rating lines (some malformed or with impossible
# dates), empty lines and carriage returns.
LINE = st.one_of(
    st.integers(0, 99).map(lambda i: f"{i}:"),
    st.sampled_from(["12x:", ":", " 7:", "3:extra"]),
    st.tuples(st.integers(0, 999), st.integers(0, 9), st.sampled_from(
        ["2005-07-01", "2005-02-31", "2004-02-29", "2005-6-1", "1999-12-31"])).map(
        lambda t: f"{t[0]},{t[1]},{t[2]}"),
    st.sampled_from(["", "1,2", "1,2,2005-01-01,x", "n/a,3,2005-01-01", "#junk"]),
).flatmap(lambda s: st.sampled_from([s, s + "\r"]))


def _is_date(text: str) -> bool:
    try:
        dt.date.fromisoformat(text)
        return True
    except ValueError:
        return False


def sequential_kinds(lines):
    """Line kinds by reading the file top to bottom."""
    kinds, header = [], None
    for raw in lines:
        text = raw[:-1] if raw.endswith("\r") else raw
        if text == "":
            kinds.append("empty")
        elif ":" in text:
            own = text.split(":", 1)[0]
            ok = re.fullmatch(r"[0-9]+", own) is not None
            kinds.append("header" if ok else "bad_header")
            header = ok
        elif header is None:
            kinds.append("before_header")
        elif not header:
            kinds.append("under_bad_header")
        else:
            m = re.fullmatch(r"([0-9]+),([0-9]+),([0-9]{4}-[0-9]{2}-[0-9]{2})", text)
            kinds.append("rating" if m and _is_date(m.group(3)) else "malformed")
    return kinds


@settings(max_examples=12, deadline=None)
@given(st.lists(st.lists(LINE, max_size=40), min_size=1, max_size=3), st.integers(1, 16))
def test_classifier_matches_sequential_reading(spark, files, segment):
    rows = [(f"f{k}", i + 1, line) for k, lines in enumerate(files)
            for i, line in enumerate(lines)]
    if not rows:
        return
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {(r.file_name, r.line_no): r.kind
           for r in dumps.classify_lines(df, segment_lines=segment).collect()}
    for k, lines in enumerate(files):
        for i, kind in enumerate(sequential_kinds(lines)):
            assert got[(f"f{k}", i + 1)] == kind


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(-5, 5), st.text(max_size=3)), min_size=0, max_size=300),
       st.integers(1, 9))
def test_ranking_matches_a_sort(spark, values, parts):
    rows = [(i, a, b) for i, (a, b) in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, a int, b string").repartition(parts)
    ranked = consecutive_rank(df, [F.col("a").desc(), F.col("b").asc(), F.col("id").asc()], "pos")
    got = {r.id: r.pos for r in ranked.collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[2].encode("utf-8"), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}
