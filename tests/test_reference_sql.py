"""Every table job against its reference SQL, at sf0.01 and on the odd tables (nulls, repeated
rows, repeated keys)."""

import pytest

from ratingscope.plans import jobs
from ratingscope.plans.reference_sql import BY_JOB
from tests.compare import diff, duck


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_sql(spark, cons, name, where):
    tables, con = cons[where]
    problem = diff(getattr(jobs, name)(spark, tables), con, BY_JOB[name])
    assert problem is None, problem
