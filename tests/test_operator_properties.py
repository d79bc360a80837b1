"""Operators against brute-force versions on generated small inputs."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logwarden.operators.gaps import sequence_gaps
from logwarden.operators.graph import connected_components
from logwarden.operators.novelty import new_keys
from logwarden.operators.sequence import assign_consecutive_ids

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = datetime(2026, 3, 10, tzinfo=timezone.utc)


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=60), max_size=40), st.integers(min_value=1, max_value=9))
def test_gaps_over_ranges_equal_global_gaps(spark, ids, ranges):
    df = spark.createDataFrame([(i,) for i in ids], "audit_id bigint")
    got = sorted(tuple(r) for r in sequence_gaps(df, "audit_id", ranges).collect())
    present = sorted(set(ids))
    want = [(a + 1, b - 1) for a, b in zip(present, present[1:]) if b > a + 1]
    assert got == want


events = st.lists(
    st.tuples(
        st.sampled_from([1, 2, None]),
        st.sampled_from(["a", "b", None]),
        st.integers(min_value=-50, max_value=50),
    ),
    max_size=30,
)


@SETTINGS
@given(events)
def test_new_keys_equal_brute_force(spark, rows):
    as_of = T0
    lookback = timedelta(minutes=10)
    data = [(u, k, T0 + timedelta(minutes=m)) for u, k, m in rows]
    df = spark.createDataFrame(data, "user_id bigint, key string, event_time timestamp")
    got = sorted(
        (tuple(r) for r in new_keys(df, ["user_id", "key"], as_of, lookback).collect()),
        key=lambda r: tuple((v is None, str(v)) for v in r),
    )
    edge = as_of - lookback
    recent = {(u, k) for u, k, t in data if t >= edge}
    seen = {(u, k) for u, k, t in data if t < edge and u is not None and k is not None}
    want = sorted((p for p in recent if p not in seen), key=lambda r: tuple((v is None, str(v)) for v in r))
    assert got == want


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.integers(min_value=0, max_value=3)), max_size=40),
    st.integers(min_value=1, max_value=100),
)
def test_consecutive_ids_follow_order(spark, rows, start):
    df = spark.createDataFrame(rows, "a string, b int")
    out = assign_consecutive_ids(df, "id", [F.asc_nulls_last("a"), F.asc_nulls_last("b")], start, partitions=3).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(start, start + len(rows)))
    ordered = [(r["a"], r["b"]) for r in sorted(out, key=lambda r: r["id"])]
    assert ordered == sorted(rows, key=lambda r: ((r[0] is None, r[0] or ""), r[1]))


@SETTINGS
@given(st.lists(st.tuples(st.integers(min_value=1, max_value=12), st.sampled_from(list("pqrstu"))), max_size=30))
def test_connected_components_equal_union_find(spark, edges):
    if not edges:
        return
    df = spark.createDataFrame(edges, "user_id bigint, ip string")
    got = {r["user_id"]: r["component"] for r in connected_components(df, "user_id", "ip").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_ip = {}
    for u, ip in edges:
        find(u)
        if ip in by_ip:
            ra, rb = find(u), find(by_ip[ip])
            parent[max(ra, rb)] = min(ra, rb)
        else:
            by_ip[ip] = u
    members = {}
    for u in parent:
        members.setdefault(find(u), []).append(u)
    want = {u: min(group) for group in members.values() for u in group}
    assert got == want


def test_long_chain_with_both_small_ids_at_its_ends(spark):
    # A chain of 400 accounts, 1 at one end and 2 at the other, ids rising away from 2: the
    # smallest id has to travel the whole length against the order of the ids.
    chain = [1, *range(400, 1, -1)]
    edges = [(user, f"a{i}") for i, pair in enumerate(zip(chain, chain[1:])) for user in pair]
    got = connected_components(spark.createDataFrame(edges, "user_id long, ip string"), "user_id", "ip").collect()
    assert len(got) == 400 and {r["component"] for r in got} == {1}
