"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logwarden.plans import approx
from logwarden.sources.tables import load_tables
from tests import builders as b
from tests.builders import T0
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def tables(spark, request):
    return load_tables(spark, os.path.join(data_root(), request.param), ("auth_events", "api_requests"))


def _within(est, exact, rel=0.05, exact_below=100):
    if exact <= exact_below:
        return est == exact
    return abs(est - exact) <= rel * exact


def test_distinct_ips_per_user_daily(tables):
    auth = tables["auth_events"]
    got = approx.approx_distinct_ips_per_user_daily(auth)
    ok = auth.where(
        (F.col("event_type") == "login") & F.col("success") & F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    )
    exact = ok.groupBy(F.to_date("event_time").alias("day"), "user_id").agg(F.count_distinct("ip_address").alias("n"))
    joined = got.join(exact, ["day", "user_id"], "full").collect()
    assert all(r["n"] is not None and r["est_distinct_ips"] is not None for r in joined)
    assert all(_within(r["est_distinct_ips"], r["n"]) for r in joined)


def test_distinct_targets_per_ip(tables):
    auth = tables["auth_events"]
    got = approx.approx_distinct_targets_per_ip(auth)
    exact = (
        auth.where((F.col("event_type") == "login") & F.col("ip_address").isNotNull())
        .groupBy("ip_address")
        .agg(F.count(F.lit(1)).alias("a"), F.count_distinct("user_id").alias("n"))
    )
    joined = got.join(exact, "ip_address", "full").collect()
    assert all(r["attempts"] == r["a"] for r in joined)
    assert all(_within(r["est_targets"], r["n"]) for r in joined)


def test_latency_percentiles_rank_error(tables):
    api = tables["api_requests"]
    got = approx.approx_latency_percentiles(api)
    timed = api.where(F.col("path").isNotNull() & F.col("latency_ms").isNotNull() & F.col("event_time").isNotNull())
    joined = timed.withColumn("day", F.to_date("event_time")).join(got, ["day", "path"])
    checks = []
    for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
        checks.append(
            joined.groupBy("day", "path", "requests")
            .agg(
                F.count_if(F.col("latency_ms") < F.col(col)).alias("below"),
                F.count_if(F.col("latency_ms") <= F.col(col)).alias("upto"),
                F.count(F.lit(1)).alias("n"),
            )
            .where(
                (F.col("n") != F.col("requests"))
                | (F.col("below") > (q + 0.01) * F.col("requests"))
                | (F.col("upto") < (q - 0.01) * F.col("requests"))
            )
            .count()
        )
    assert checks == [0, 0, 0]


def test_heavy_hitters(tables):
    api = tables["api_requests"]
    got = {r["ip_address"]: r for r in approx.approx_heavy_hitter_ips(api).collect()}
    total = api.count()
    exact = {r["ip_address"]: r["n"] for r in api.groupBy("ip_address").agg(F.count(F.lit(1)).alias("n")).collect()}
    for ip, n in exact.items():
        if ip is None:
            continue
        if n >= 0.01 * total:
            assert ip in got
        if n < 0.009 * total:
            assert ip not in got
    for ip, r in got.items():
        assert abs(r["est_requests"] - exact[ip]) <= 0.001 * total
        assert r["share"] == pytest.approx(r["est_requests"] / total)


def test_the_empty_address_counts(spark):
    logins = b.auth(spark, [(i, 1, ip, "agent", "login", True, T0) for i, ip in enumerate(["", "a", "b", "a", None])])
    assert approx.approx_distinct_ips_per_user_daily(logins).first()["est_distinct_ips"] == 3
