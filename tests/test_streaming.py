"""Alert streams against batch answers, and restarts mid-stream."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logwarden.functions.predicates import is_failed_login, is_successful_login
from logwarden.schemas import ID_COLUMN
from logwarden.sources import store
from logwarden.sources.tables import load_tables
from logwarden.streaming import alerts, first_seen, ingest, latency
from logwarden.streaming.sink import read_batches
from tests import builders as b
from tests.builders import at

CHUNKS = 4


def _stage(spark, df, table, root, chunks=range(CHUNKS), redeliver=True):
    """Write a table as files in id order (one file per id range) under root/table."""
    key = ID_COLUMN[table]
    lo, hi = [int(v) for v in df.agg(F.min(key), F.max(key)).first()]
    step = (hi - lo) // CHUNKS + 1
    out = os.path.join(root, table)
    order = list(chunks)
    if redeliver and 1 in order:
        order.insert(order.index(1) + 1, 1)
    for i in order:
        df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step)).coalesce(1).write.mode(
            "append"
        ).parquet(out)
    return out


@pytest.fixture(scope="module")
def auth(spark, small_dir):
    return load_tables(spark, small_dir, ("auth_events",))["auth_events"]


def _batch_bounds(df, key, width, keys, pred):
    """Per window and key: counts with every row, and with the rows a 3-day lateness rule may drop."""
    rows = df.where(F.col("event_time").isNotNull()).dropDuplicates([key])
    newest_before = F.max("event_time").over(Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1))
    marked = rows.withColumn("droppable", F.col("event_time") < newest_before - F.expr("INTERVAL 3 DAYS")).where(pred)
    grouped = marked.groupBy(F.window("event_time", f"{int(width.total_seconds())} seconds").start.alias("window_start"), *keys)
    return grouped.agg(F.count(F.lit(1)).alias("most"), F.count_if(~F.col("droppable")).alias("least"))


def test_failed_logins_by_ip_stream_matches_batch(spark, auth):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = _stage(spark, auth, "auth_events", root)
    got = alerts.stream_failed_logins_by_ip(spark, src, os.path.join(root, "out"), min_failures=3)
    bounds = _batch_bounds(auth, "event_id", timedelta(minutes=15), ["ip_address"], is_failed_login())
    joined = bounds.join(got, ["window_start", "ip_address"], "full").collect()
    for r in joined:
        if r["failed_logins"] is not None:
            assert r["least"] <= r["failed_logins"] <= r["most"]
            assert r["window_end"] - r["window_start"] == timedelta(minutes=15)
        else:
            assert r["least"] < 3
    assert got.count() == got.select("window_start", "ip_address").distinct().count() > 0


def test_restart_resumes_without_loss_or_doubles(spark, auth):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = os.path.join(root, "out")
    src = _stage(spark, auth, "auth_events", root, chunks=range(2))
    alerts.stream_brute_force_logins(spark, src, out, min_failures=2)
    _stage(spark, auth, "auth_events", root, chunks=range(2, CHUNKS), redeliver=False)
    resumed = alerts.stream_brute_force_logins(spark, src, out, min_failures=2)
    one_run_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    whole = _stage(spark, auth, "auth_events", one_run_root, redeliver=False)
    single = alerts.stream_brute_force_logins(spark, whole, os.path.join(one_run_root, "out"), min_failures=2)
    key = ["window_start", "user_id", "ip_address"]
    assert resumed.count() == resumed.select(*key).distinct().count()
    a = {tuple(r) for r in resumed.select(*key, "failed_attempts").collect()}
    b = {tuple(r) for r in single.select(*key, "failed_attempts").collect()}
    assert a == b


def test_new_login_ips_stream_emits_each_pair_once(spark, auth):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = _stage(spark, auth, "auth_events", root)
    got = first_seen.stream_new_login_ips(spark, src, os.path.join(root, "out"))
    ok = auth.where(is_successful_login() & F.col("user_id").isNotNull() & F.col("ip_address").isNotNull())
    want = ok.groupBy("user_id", "ip_address").agg(F.min("event_id").alias("first_event_id"))
    assert got.count() == want.count() == got.select("user_id", "ip_address").distinct().count()
    assert got.join(want, ["user_id", "ip_address", "first_event_id"]).count() == want.count()


def test_a_pair_is_new_once_and_found_without_python_workers(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out = os.path.join(root, "in"), os.path.join(root, "out")
    for ids in ((5, 3), (3, 8), (9,)):  # a run after each file
        b.auth(spark, [(n, user, "ip", "agent", "login", True, None if n == 3 else at(n)) for n in ids for user in (1, n)]).coalesce(1).write.mode("append").parquet(src)
        got = first_seen.stream_new_login_ips(spark, src, out)
    assert sorted((r["user_id"], r["first_event_id"], r["first_seen"] is None) for r in got.collect()) == [(1, 3, True), (3, 3, True), (5, 5, False), (8, 8, False), (9, 9, False)]
    plan = first_seen.new_login_pairs(alerts.log_stream(spark, src, "auth_events"))._jdf.queryExecution().toString()
    assert "Pandas" not in plan and "Aggregate" in plan


def test_ingest_stores_each_id_once_with_event_date(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    logs = load_tables(spark, small_dir, ("auth_events", "audit_log"))
    sources = {t: _stage(spark, df, t, root) for t, df in logs.items()}
    location = os.path.join(root, "store")
    got = {r["table"]: r["stored"] for r in ingest.stream_ingest_logs(spark, sources, location).collect()}
    again = {r["table"]: r["stored"] for r in ingest.stream_ingest_logs(spark, sources, location).collect()}
    for t, df in logs.items():
        key = ID_COLUMN[t]
        assert got[t] == again[t] == df.select(key).distinct().count()
        stored = store.read_stored(spark, location, t, with_dates=True)
        assert stored.count() == got[t]
        assert stored.where(~F.col("event_date").eqNullSafe(F.to_date("event_time"))).count() == 0


def test_continuous_alert_sink(spark, auth):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = _stage(spark, auth, "auth_events", root, chunks=range(2), redeliver=False)
    out = os.path.join(root, "out")
    stream = alerts.log_stream(spark, src, "auth_events")
    found = alerts.brute_force_alerts(stream, min_failures=2)
    query = alerts.start_alert_sink(found, out, processing_time="1 second")
    try:
        query.processAllAvailable()
        _stage(spark, auth, "auth_events", root, chunks=range(2, CHUNKS), redeliver=False)
        query.processAllAvailable()
    finally:
        query.stop()
    keys = ["user_id", "ip_address"]
    live = alerts.final_alerts(spark, out, keys, found.schema)
    whole_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    whole = _stage(spark, auth, "auth_events", whole_root, redeliver=False)
    once = alerts.stream_brute_force_logins(spark, whole, os.path.join(whole_root, "out"), min_failures=2)
    cols = ["window_start", *keys, "failed_attempts"]
    assert {tuple(r) for r in live.select(*cols).collect()} == {tuple(r) for r in once.select(*cols).collect()}


def test_spraying_and_stuffing_from_account_counts(spark):
    first, second = "2026-03-10 12:00:00", "2026-03-10 12:30:00"
    rows = [(first, second, "ip-a", 1, 3), (first, second, "ip-a", 2, 2), (first, second, "ip-a", None, 4), (first, second, None, 1, 9), (second, second, "ip-a", 3, 9)]
    counts = spark.createDataFrame(rows, "window_start string, window_end string, ip_address string, user_id bigint, logins bigint")
    changed = counts.where("user_id = 2")
    sprayed = alerts.spraying_addresses(changed, counts, min_users=2, min_failures=9)
    assert [tuple(r) for r in sprayed.collect()] == [(first, second, "ip-a", 9, 2)]
    assert alerts.spraying_addresses(changed, counts, min_users=2, min_failures=10).count() == 0
    stuffed = alerts.stuffing_addresses(changed, counts, min_users=2)
    assert [tuple(r) for r in stuffed.collect()] == [(first, second, "ip-a", 2, 9)]
    unknown = alerts.stuffing_addresses(counts.where("ip_address IS NULL"), counts, min_users=1)
    assert [tuple(r) for r in unknown.collect()] == [(first, second, None, 1, 9)]


def test_stuffing_alerts_are_in_the_sink_after_a_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out = os.path.join(root, "in"), os.path.join(root, "out")
    for users in (range(1, 4), range(3, 7)):  # one address, two files, a run after each
        rows = [(10 * u + len(users), u, "ip", "agent", "login", None, at(u)) for u in users]
        b.auth(spark, rows).coalesce(1).write.mode("append").parquet(src)
        got = alerts.stream_credential_stuffing(spark, src, out, min_users=3).collect()
        assert [(r["targeted_users"], r["attempts"]) for r in got] == [(3, 3)] if users[0] == 1 else [(6, 7)]
    raised = read_batches(spark, out, alerts.STUFFING).orderBy("batch_id").collect()
    assert [r["targeted_users"] for r in raised] == [3, 6]


def _slow_windows(rows, sigmas=3):
    """Slow requests per window and path, from every request at once."""
    half_hour, want = timedelta(minutes=30), {}
    seen = {r["request_id"]: r for r in rows if None not in (r["event_time"], r["path"], r["latency_ms"])}.values()
    start = lambda r: r["event_time"] - (r["event_time"] - r["event_time"].replace(hour=0, minute=0, second=0, microsecond=0)) % half_hour
    for key in {(start(r), r["path"]) for r in seen}:
        end = key[0] + half_hour
        base = [r["latency_ms"] for r in seen if r["path"] == key[1] and end - timedelta(hours=24) <= r["event_time"] < end]
        n, total, squares = len(base), sum(base), sum(x * x for x in base)
        own = [r["latency_ms"] for r in seen if (start(r), r["path"]) == key]
        slow = [x for x in own if n * x > total and (n * x - total) ** 2 > sigmas**2 * (n * squares - total**2)]
        if slow:
            want[key] = (len(slow), max(slow), total / n)
    return want


def test_latency_alerts_after_late_rows_and_a_restart(spark):
    draw = random.Random(12)
    minutes = sorted(draw.uniform(0, 3 * 1440) for _ in range(500))
    minutes[100:100], minutes[480:480] = [2000.0] * 3, [1500.0] * 4  # early and late arrivals
    rows = [(n, 1, "ip", "GET", draw.choice(["/a", "/b", None]), 200, draw.choice([90, 100, 110, 100, 2000 if n % 9 == 0 else 95]), at(m)) for n, m in enumerate(minutes)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out = os.path.join(root, "in"), os.path.join(root, "out")
    for part in (rows[:200], rows[150:400], rows[400:]):  # some rows are delivered twice
        b.api(spark, part).coalesce(1).write.mode("append").parquet(src)
        got = latency.stream_latency_outliers(spark, src, out, sigmas=2)
    found = {(r["window_start"], r["path"]): (r["slow_requests"], r["max_latency_ms"], r["mean_ms"]) for r in got.collect()}
    want = _slow_windows(b.api(spark, rows).collect(), 2)
    assert {k: v[:2] for k, v in found.items()} == {k: v[:2] for k, v in want.items()} and len(want) > 5
    assert all(found[k][2] == pytest.approx(want[k][2]) for k in want)


def test_latency_reports_name_only_windows_with_slow_requests_and_those_withdrawn(spark):
    usual = [(n, 1, "ip", "GET", "/a", 200, 100 + n % 3, at(40 * n)) for n in range(30)]
    slow = [(30, 1, "ip", "GET", "/a", 200, 900, at(1200))]
    slower = [(n, 1, "ip", "GET", "/a", 200, 5000, at(1190)) for n in range(31, 41)]  # beside these, 900 is nothing
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out = os.path.join(root, "in"), os.path.join(root, "out")
    for part in (usual, slow, slower):
        b.api(spark, part).coalesce(1).write.mode("append").parquet(src)
        got = latency.stream_latency_outliers(spark, src, out)
    written = read_batches(spark, out, latency.ALERTS).orderBy("batch_id").collect()
    assert [(r["path"], r["slow_requests"], r["max_latency_ms"]) for r in written] == [("/a", 1, 900), ("/a", 0, 900)]
    assert got.count() == 0
