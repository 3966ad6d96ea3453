"""Every job with a reference SQL statement gives the same bag of rows as DuckDB."""

from __future__ import annotations

import pytest

from martwright.plans import jobs
from martwright.plans.expected_sql import EXPECTED_SQL
from sqlcheck import compare, duckdb_connection

# Any unique key will do for merged facts, so theirs is left out of the comparison.
OPEN_KEYS = {"fact_crime_merge": "fact_crime_key"}
NAMES = sorted(EXPECTED_SQL)


def _check(found, con, name):
    sql, key = EXPECTED_SQL[name], OPEN_KEYS.get(name)
    if key:
        assert found.select(key).distinct().count() == found.count()
        found, sql = found.drop(key), f"SELECT * EXCLUDE ({key}) FROM ({sql})"
    ok, msg = compare(found, con, sql)
    assert ok, msg


@pytest.fixture(scope="module")
def small_con(small):
    return duckdb_connection(small)


@pytest.fixture(scope="module")
def odd_con(odd):
    return duckdb_connection(odd)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, small, small_con, name):
    _check(getattr(jobs, name)(spark, small), small_con, name)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, odd_con, name):
    _check(getattr(jobs, name)(spark, odd), odd_con, name)
