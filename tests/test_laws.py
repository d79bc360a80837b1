"""Laws on the sample tables: higher thresholds never add rows, and the input's
partitioning never changes a result."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from logwarden.plans import  metrics
from logwarden.sources.tables import load_tables

AS_OF = datetime(2026, 3, 30, tzinfo=timezone.utc)
WEEK = timedelta(days=7)


@pytest.fixture(scope="module")
def t(spark, sf_dir):
    return load_tables(spark, sf_dir, ("auth_events", "api_requests"))


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_histogram_accounts_for_every_timed_row(t):
    api = t["api_requests"]
    hist = metrics.request_rate_histogram(api).collect()
    assert sum(r["requests"] * r["groups"] for r in hist) == api.where("event_time is not null").count()
    auth = t["auth_events"]
    fails = metrics.login_failure_histogram(auth).collect()
    want = auth.where("event_type = 'login' and success = false and event_time is not null").count()
    assert sum(r["failures"] * r["groups"] for r in fails) == want
