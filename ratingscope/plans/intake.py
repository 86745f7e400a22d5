"""Intake: rating-form submissions to training rows of new users, with a report of rejects.

Each submitting session becomes a new user with an id above every existing user (consecutive, in
session order).  Accepted ratings (a selectable label and a numeric rating) become training rows;
by default the last rating of each title wins.  Submissions that train nothing are reported with
their label, rating text and reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ratingscope.operators.intake import intake_submissions, rejected_submissions


@dataclass
class Intake:
    rows: DataFrame
    rejected: DataFrame


def intake(forms: DataFrame, selectable: DataFrame, ratings: DataFrame, keep: str = "last",
           truncate: bool = False, report_dest: str | None = None) -> Intake:
    """New users' rows and the rejected submissions; the report is stored at ``report_dest``
    when given."""
    result = Intake(intake_submissions(forms, selectable, ratings, keep=keep, truncate=truncate),
                    rejected_submissions(forms, selectable))
    if report_dest:
        result.rejected.write.mode("overwrite").parquet(report_dest)
    return result
