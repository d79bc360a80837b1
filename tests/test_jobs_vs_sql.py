"""Every job that has reference SQL returns the same rows as that SQL.

Run on the sample tables at sf0.01 and on the odd copy (nulls, repeats and
repeated keys), at the jobs' evaluation instant.
"""

from __future__ import annotations

import os

import pytest

from logwarden import jobs
from tests.conftest import assert_same_rows, data_root, duck_for

NAMES = sorted([*jobs.REFERENCE_SQL, *jobs.SUMMARY_SQL])


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf_dir, duck, name):
    df = getattr(jobs, name)(spark, sf_dir)
    assert_same_rows(df, duck, jobs.job_sql(name))


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") if not os.path.isdir(
        os.path.join(data_root(), "odd")
    ) else os.path.join(data_root(), "odd")


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd copy of the tables")
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(df, duck_for(odd_dir), jobs.job_sql(name))
