"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

import pytest

from logwarden.__main__ import available_jobs, main


def test_every_job_is_offered():
    jobs = available_jobs()
    assert "brute_force_logins" in jobs and "run_check_pack" in jobs and "store_for" not in jobs


def test_runs_a_query_into_a_new_folder(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "hot")
    try:
        main(["hot_endpoints", "--tables", small_dir, "--as-of", "2026-03-25T00:00:00Z", "--output", out])
        assert 0 < spark.read.parquet(out).count() <= 20
        # An existing folder is never replaced.
        with pytest.raises(Exception):
            main(["hot_endpoints", "--tables", small_dir, "--output", out])
    finally:
        spark.conf.unset("logwarden.as_of")
