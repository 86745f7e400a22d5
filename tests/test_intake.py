"""Submissions: validation, star values, latest ratings and new users."""

from ratingscope.operators import intake as ik
from tests import fixtures as fx


def test_validation_reasons(spark):
    got = {(r.session_id, r.seq): (r.accepted, r.reason)
           for r in ik.validate_submissions(fx.forms(spark), fx.catalog(spark)).collect()}
    assert got[("a", 3)] == (True, "ok")
    assert got[("b", 2)] == (False, "unknown")
    assert got[("c", 1)] == (False, "missing")
    assert got[("c", 2)] == (False, "missing")
    assert len(got) == 8


def test_intake_last_rating_wins(spark):
    rows = ik.intake_submissions(fx.forms(spark), fx.catalog(spark), fx.ratings(spark))
    got = sorted((r.session, r.user, r.item, r.rating) for r in rows.collect())
    assert got == [("a", 4, 20, 2.0), ("a", 4, 60, 5.0), ("b", 5, 30, 3.0)]


def test_intake_keep_all(spark):
    rows = ik.intake_submissions(fx.forms(spark), fx.catalog(spark), fx.ratings(spark),
                                 keep="all")
    got = sorted((r.user, r.item, r.rating) for r in rows.collect())
    assert got == [(4, 20, 2.0), (4, 20, 4.0), (4, 60, 5.0), (5, 30, 3.0)]


def test_rejected_submissions_report(spark):
    got = {(r.session_id, r.seq): r.reason
           for r in ik.rejected_submissions(fx.forms(spark), fx.catalog(spark)).collect()}
    assert got == {("b", 2): "unknown", ("b", 3): "not_a_number", ("c", 1): "missing",
                   ("c", 2): "missing"}


def test_latest_form_ratings_counts_distinct_posts(spark):
    got = {(r.session_id, r.label): (r.seq, r.value, r.n_submissions)
           for r in ik.latest_form_ratings(fx.forms(spark)).collect()}
    assert got[("a", "Harbor Lights - 2003")] == (3, 2.0, 2)
    assert got[("b", "Café Nocturne - 2003")] == (3, None, 1)
    assert ("c", None) not in got


def test_user_ids_are_consecutive_above_existing(spark):
    sessions = spark.createDataFrame([(s,) for s in "zyxabc"], "session string")
    ids = ik.allocate_user_ids(sessions, fx.ratings(spark))
    assert sorted((r.session, r.user) for r in ids.collect()) == [
        ("a", 4), ("b", 5), ("c", 6), ("x", 7), ("y", 8), ("z", 9)]


def test_intake_plan_writes_the_report(spark, workdir):
    from ratingscope.plans.intake import intake
    result = intake(fx.forms(spark), fx.catalog(spark), fx.ratings(spark),
                    report_dest=workdir + "/rejected")
    stored = spark.read.parquet(workdir + "/rejected")
    assert stored.count() == 4
    assert result.rows.count() == 3


def test_missing_time_takes_the_given_day(spark):
    import datetime as dt
    forms = spark.createDataFrame([("s", 1, "Untitled Reel", "3", None)], fx.FORMS_SCHEMA)
    rows = ik.intake_submissions(forms, fx.catalog(spark), fx.ratings(spark),
                                 as_of=dt.date(2006, 3, 1)).collect()
    assert [(r.item, str(r.date)) for r in rows] == [(30, "2006-03-01")]
