"""Every job that has job SQL returns exactly what the SQL returns."""

import pytest

from tests.compare import duckdb_result, same_rows
from voltspan.plans import jobs
from voltspan.job_sql import all_job_sql

SQL = all_job_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_its_sql(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001).toPandas()
    want = duckdb_result(SQL[name], sf001)
    want.columns = list(got.columns) if len(want.columns) == len(got.columns) else want.columns
    same_rows(got, want)
