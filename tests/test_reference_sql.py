"""Every job with reference SQL returns exactly what the SQL states, at sf0.01."""

import pytest

from paysplit import jobs
from paysplit.jobs_sql import ORACLE_SQL
from paysplit.testing import compare


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert compare(df, sf001, ORACLE_SQL[name]) == []
