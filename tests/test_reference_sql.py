"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from pricewell.plans import jobs
from pricewell.plans.oracle import reference_sql
from tests.compare import assert_same_rows

CASES = sorted(reference_sql().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_sf001(spark, sf001, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_odd(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql)
