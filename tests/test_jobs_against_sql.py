"""Tests that every job with a SQL equivalent matches DuckDB row by row."""

import inspect
from concurrent.futures import Future

import pytest

from bidlane.__main__ import find_jobs
from bidlane.operators.windows import SKEW_THRESHOLD_SETTING
from bidlane.plans.sql import load_sql_statements
from tests.comparison import assert_same_rows, run_sql

SQL_STATEMENTS = load_sql_statements()
JOBS = {name: job for name, job in find_jobs().items() if name in SQL_STATEMENTS}


def compare(name: str, spark, data_dir: str, output_dir: str | None = None) -> None:
    output_args = (
        [output_dir] if "output_dir" in inspect.signature(JOBS[name]).parameters else []
    )
    expected = run_sql(SQL_STATEMENTS[name], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, data_dir, *output_args), expected)


@pytest.fixture(scope="module")
def on_awkward_rows(spark, pool, awkward_data) -> dict[str, Future]:
    skew_session = spark.newSession()
    skew_session.conf.set(SKEW_THRESHOLD_SETTING, "60")
    return {
        name: pool.submit(compare, name, skew_session, awkward_data) for name in JOBS
    }


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_edge_cases_with_skewed_keys(on_awkward_rows, name):
    on_awkward_rows[name].result()
